"""Recovery plans, critical paths, recurring queries, upload manifests and the kept inventory,
against step-by-step versions. Runs, queries and notifications are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from pyspark.sql import functions as F

from tollgate.functions.statements import query_shape
from tollgate.operators import lineage as LG
from tollgate.plans import sessions
from tollgate.sources.schemas import schema
from tollgate.streaming.inventory import keep_inventory, read_inventory

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def frame(spark, name, rows):
    names = schema(name).fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema(name))


def scanned_shape(text):
    """The shape of a query, found character by character; names keep their case and spaces."""
    out, i = [], 0
    while i < len(text):
        c = text[i]
        if text.startswith("--", i):
            while i < len(text) and text[i] not in "\r\n":
                i += 1
            out.append(" ")
        elif text.startswith("/*", i):
            end = text.find("*/", i + 2)
            i = len(text) if end < 0 else end + 2
            out.append(" ")
        elif c == "'":
            i += 1
            while i < len(text) and (text[i] != "'" or text.startswith("''", i)):
                i += 2 if text[i] == "'" else 1
            i += 1
            out.append("?")
        elif c in '"`':
            end = text.find(c, i + 1)
            end = len(text) if end < 0 else end + 1
            out.append(("name", text[i:end]))
            i = end
        elif c in "0123456789" and not (i and (text[i - 1].isalnum() or text[i - 1] == "_")):
            i += re.match(r"[0-9]+(\.[0-9]+)?", text[i:]).end()
            out.append("?")
        else:
            out.append(c.lower() if c.isascii() else c)
            i += 1
    kept = []
    for c in out:
        c = " " if isinstance(c, str) and c in " \t\r\n" else c
        if c != " " or (kept and kept[-1] != " "):
            kept.append(c)
    if kept and kept[-1] == " ":
        kept.pop()
    return "".join(c if isinstance(c, str) else c[1] for c in kept)


def test_query_shapes_equal_a_scanner(spark):
    r = random.Random(3)
    parts = ["'", "''", '"', "`", "--", "/*", "*/", "-", "/", "*", "\n", "\r\n", " ", "\t", "SELECT", "É", "é1", "x_1", "12", "1.5", ".5", "7a", "_", ",", "?"]
    texts = ["", " ", "'it''s' || 'b'", "a/*/ 'x' */b", '"A  b', "'" + "x''" * 20_000] + ["".join(r.choices(parts, k=r.randint(1, 14))) for _ in range(4000)]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", query_shape(F.col("t")).alias("s")).collect()
    for t, s in got:
        assert s == scanned_shape(t), repr(t[:80])


def test_recurring_queries_add_up(spark):
    def record(i, query, billed, failed=False):
        query_stats = {"totalBytesBilled": billed, "totalSlotMs": "5"}
        body = {"jobReference": {"jobId": f"j{i}"}, "statistics": {"query": query_stats}, "configuration": {"query": {"query": query}}}
        return {"job_id": f"j{i}", "fetched_at": T0, "record": json.dumps(body | ({"status": {"errorResult": {"reason": "x"}}} if failed else {}))}

    rows = [record(1, "SELECT 1 -- a", "10"), record(2, "select  2", "7", True), record(2, "select  2", "7", True), record(3, None, "9"), record(4, "", "x")]
    got = LG.recurring_query_cost(LG.parse_records(frame(spark, "job_records", rows))[0]).collect()
    assert sorted(map(tuple, got)) == [("", 1, 0, 0, 5), ("select ?", 2, 1, 17, 10)]


def random_table(r):
    return {"projectId": r.choice(["p", None]), "datasetId": "d", "tableId": r.choice("abcdef")}


def test_critical_paths_equal_following_each_job(spark):
    r, jobs, rows = random.Random(8), {}, []
    for i in range(400):
        start = r.randint(0, 3000)
        end = start + r.randint(-1, 60)
        ins, out, failed = [random_table(r) for _ in range(r.randint(0, 3))], r.choice([random_table(r), random_table(r), None]), r.random() < 0.1
        text_end = r.choice([f"{end}", f"{end}.7", f"{end}"]) if r.random() < 0.97 else r.choice([None, "soon", "NaN"])
        body = {
            "jobReference": {"jobId": f"j{i}"}, "statistics": {"startTime": str(start), "endTime": text_end, "query": {"referencedTables": ins}},
            "configuration": {"query": {"destinationTable": out}}, "status": {"errorResult": {"reason": "x"} if failed else None},
        }
        rows.append({"job_id": f"r{i}", "fetched_at": T0, "record": json.dumps(body)})
        # An earlier fetch of the same job says something else and does not count.
        rows.append({"job_id": f"r{i}", "fetched_at": T0 - dt.timedelta(hours=1), "record": json.dumps({"jobReference": {"jobId": f"j{i}"}})})
        if not failed and text_end not in (None, "soon", "NaN") and end >= start:
            jobs[f"j{i}"] = (start, end, [t for t in ins if t != out], out)
    want = {}
    for name in jobs:
        chain = [name]
        while True:
            start, _, ins, _ = jobs[chain[-1]]
            before = [(e, j) for j, (_, e, _, out) in jobs.items() if out in ins and out and e < start]
            if not before:
                break
            chain.append(max(before)[1])
        span, run = jobs[name][1] - jobs[chain[-1]][0], sum(jobs[j][1] - jobs[j][0] for j in chain)
        want[name] = (chain[-1], len(chain), span, run, span - run)
    got = LG.critical_paths(LG.parse_records(frame(spark, "job_records", rows))[0]).collect()
    assert {x[0]: tuple(x)[1:] for x in got} == want and len(got) == len(want)
    assert max(x.n_jobs for x in got) > 8


def notifications(r, n):
    rows, at = [], T0
    for i in range(n):
        at += dt.timedelta(seconds=r.choice([0, 1, 60, 600, 3600, 3601, 9000]))
        name = r.choice(["ObjectCreated:Put", "ObjectCreated:Copy", "ObjectRemoved:Delete"])
        put = name.startswith("ObjectC")
        rows.append({"event_id": i, "event_time": at, "received_at": at, "bucket": "b", "key": r.choice(["x/", "y/", ""]) + r.choice("aAé "),
                     "event_name": name, "size": r.choice([i, None]) if put else None, "etag": f"e{i}" if put else None, "sequencer": f"{r.randint(0, 9)}"})
    return rows


def in_order(rows):
    return sorted(rows, key=lambda e: (e["event_time"], e["sequencer"], e["event_id"]))


def test_storing_manifests_again_changes_nothing(spark, sf0001, tmp_path):
    first = sorted(map(repr, sessions.upload_manifests(spark, sf0001, str(tmp_path / "m")).collect()))
    again = sorted(map(repr, sessions.upload_manifests(spark, sf0001, str(tmp_path / "m")).collect()))
    assert first and first == again


def test_inventory_ignores_order_repeats_and_restarts(spark, tmp_path):
    r = random.Random(2)
    rows = notifications(r, 300)
    want = {}
    for e in in_order(rows):
        put = e["event_name"].startswith("ObjectC")
        want[e["key"]] = (e["size"], e["etag"], e["event_time"]) if put else None
    want = {k: v for k, v in want.items() if v}
    arriving = rows + rows[::7]
    r.shuffle(arriving)
    source, store, checkpoint = (str(tmp_path / n) for n in ("source", "store", "checkpoint"))
    assert read_inventory(spark, store).count() == 0
    for i in range(6):
        frame(spark, "object_events", arriving[i::6]).coalesce(1).write.parquet(f"{source}/{i}")
        if i % 2:
            keep_inventory(spark, source, store, checkpoint, fold_every=2)
    got = read_inventory(spark, store).collect()
    assert {x.key: (x.size, x.etag, x.modified_at.astimezone(dt.timezone.utc)) for x in got} == want and len(got) == len(want)
