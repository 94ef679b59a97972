"""Upload sessions and log reads against plain Python versions of the same rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from tollgate.operators import logs as L
from tollgate.sources.schemas import schema
from tollgate.sources.tables import load

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def events(spark, rows):
    """rows: (event_id, seconds after T0, key, event_name); made up for the test."""
    full = [
        (eid, T0 + dt.timedelta(seconds=s), T0, "b", k, name, 1, "e", f"{eid:08d}") for eid, s, k, name in rows
    ]
    return spark.createDataFrame(full, schema("object_events"))


def simulate_sessions(pdf: pd.DataFrame, period_s: float, min_objects: int):
    """The session rules step by step, one scope at a time."""
    out = []
    for (bucket, scope), g in pdf.groupby(["bucket", "scope"]):
        present, sess, no = set(), None, 0
        for r in g.sort_values(["event_time", "sequencer", "event_id"]).itertuples():
            if r.op == "put" and r.key not in present:
                present.add(r.key)
            elif r.op == "delete" and r.key in present:
                present.discard(r.key)
            else:
                continue
            t = r.event_time
            if sess is not None and (t - sess[2]).total_seconds() > period_s:
                out.append(sess)
                sess = None
            if sess is None:
                no += 1
                sess = [bucket, scope, t, t, 0, 0, no]
            sess[3], sess[4], sess[5] = t, sess[4] + 1, len(present)
            sess[2] = t
        if sess is not None:
            out.append(sess)
    return {(b, s, no): (n, objs, "success" if objs >= min_objects else "error") for b, s, _, _, n, objs, no in out}


def test_merged_logs_positions(spark, sf001):
    logs = load(spark, sf001, "log_events")
    got = L.merged_logs(logs)
    ev = logs.dropDuplicates(["event_id"]).filter("ts_ms is not null").withColumn("job_name", L.job_name(F.col("log_stream")))
    w = Window.partitionBy("log_group", "job_name").orderBy("ts_ms", "log_stream", "event_id")
    want = ev.select("log_group", "job_name", F.row_number().over(w).cast("long").alias("position"), "event_id")
    a = {tuple(r) for r in got.select("log_group", "job_name", "position", "event_id").collect()}
    assert a == {tuple(r) for r in want.collect()}


def test_resume_and_advance_laws(spark, sf001):
    logs = load(spark, sf001, "log_events")
    pos = L.stream_positions(logs)
    head = pos.filter(F.col("seq") <= 10)
    per_ts = head.groupBy(*L.STREAM, "ts_ms").agg(F.count(F.lit(1)).alias("n"))
    cursors = per_ts.groupBy(*L.STREAM).agg(F.max(F.struct("ts_ms", "n")).alias("l")).select(
        *L.STREAM, F.col("l.ts_ms").alias("ts"), F.col("l.n").cast("long").alias("skip")
    )
    reads = L.resume_logs(pos, cursors)
    after10 = {(r.log_group, r.log_stream, r.event_id) for r in pos.filter(F.col("seq") > 10).collect()}
    assert {(r.log_group, r.log_stream, r.event_id) for r in reads.collect()} == after10
    new = {(r.log_group, r.log_stream): (r.ts, r.skip) for r in L.advance_cursors(cursors, reads).collect()}
    last = pos.groupBy(*L.STREAM).agg(F.max("ts_ms").alias("m"))
    at_last = pos.join(last, L.STREAM).filter(F.col("ts_ms") == F.col("m")).groupBy(*L.STREAM, "m").count()
    want = {(r.log_group, r.log_stream): (r.m, r["count"]) for r in at_last.collect()}
    assert new == want
