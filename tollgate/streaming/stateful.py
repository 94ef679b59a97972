"""Stateful streaming jobs: job outcomes, upload sessions and partition gates, each emitted once.

Each keeps a small state per key (a job, an upload scope, a gate) with
``applyInPandasWithState``. Rows at or behind the event-time watermark are dropped by Spark
before they reach the state; everything at or before the watermark is therefore final, which is
when a verdict is emitted. Restarting from the checkpoint restores the state.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tollgate.functions import patterns as P
from tollgate.operators.jobs import SERVICE_STATES, TRAINING_FAILED, TRAINING_OPEN
from tollgate.operators.objects import named_targets
from tollgate.operators.partitions import parse_partition_names

# Python workers run these functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _micros(values: pd.Series) -> list[int]:
    ts = pd.to_datetime(values, utc=True)
    return [int(v.value // 1000) for v in ts]


def _wake_at(state: GroupState, at_us: int) -> None:
    """Ask to be called again once the watermark reaches ``at_us``."""
    ms = max(math.ceil(at_us / 1000) - 1, state.getCurrentWatermarkMs())
    state.setTimeoutTimestamp(ms)


def classify_state(service: str | None, st: str | None) -> str | None:
    """``success``, ``failed`` or ``open`` under a service's rules; None for an unknown service."""
    if service == "training":
        if st is None or st in TRAINING_OPEN:
            return "open"
        return "failed" if st in TRAINING_FAILED else "success"
    if service in SERVICE_STATES:
        ok, bad = SERVICE_STATES[service]
        return "success" if st in ok else "failed" if st in bad else "open"
    return None


JOB_OUT = "job_id STRING, service STRING, decided_state STRING, decided_at TIMESTAMP, status STRING"
JOB_STATE = "done BOOLEAN, obs STRING"


def _job_outcome(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    done, obs = state.get if state.exists else (False, "[]")
    rows = [] if done else json.loads(obs)
    for pdf in pdfs:
        if done or pdf.empty:
            continue
        for t, seq, oid, st, svc in zip(_micros(pdf["observed_at"]), pdf["poll_seq"], pdf["obs_id"], pdf["state"], pdf["service"]):
            rows.append([t, None if pd.isna(seq) else int(seq), int(oid), None if pd.isna(st) else st, None if pd.isna(svc) else svc])
    if done:
        return
    if not rows:
        state.update((False, "[]"))
        return
    rows = sorted({r[2]: r for r in rows}.values(), key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2]))
    service = rows[0][4]
    decided = next((r for r in rows if classify_state(service, r[3]) in ("success", "failed")), None)
    wm_us = state.getCurrentWatermarkMs() * 1000
    if decided is not None and wm_us >= decided[0]:
        state.update((True, "[]"))
        verdict = "success" if classify_state(service, decided[3]) == "success" else "error"
        yield pd.DataFrame(
            {
                "job_id": [key[0]],
                "service": [service],
                "decided_state": [decided[3]],
                "decided_at": [pd.Timestamp(decided[0], unit="us", tz="UTC")],
                "status": [verdict],
            }
        )
        return
    state.update((False, json.dumps(rows)))
    if decided is not None:
        _wake_at(state, decided[0])


def job_outcomes(polls: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Each job's outcome, emitted once when its first terminal poll is behind the watermark."""
    rows = polls.filter(F.col("observed_at").isNotNull() & F.col("job_id").isNotNull())
    rows = rows.withWatermark("observed_at", lateness).select(
        "job_id", "observed_at", "poll_seq", "obs_id", "state", "service"
    )
    return rows.groupBy("job_id").applyInPandasWithState(
        _job_outcome, JOB_OUT, JOB_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


SESSION_OUT = (
    "bucket STRING, scope STRING, session_no INT, started_at TIMESTAMP, last_change_at TIMESTAMP, "
    "ends_at TIMESTAMP, n_changes BIGINT, n_objects BIGINT, status STRING"
)
SESSION_STATE = "s STRING"


def _session_fn(period_s: float, min_objects: int):
    period_us = int(period_s * 1e6)

    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        s = json.loads(state.get[0]) if state.exists else {"present": [], "buffer": [], "session": None, "no": 0}
        present = set(s["present"])
        buffer = s["buffer"]
        for pdf in pdfs:
            for t, seq, eid, k, op in zip(_micros(pdf["event_time"]), pdf["sequencer"], pdf["event_id"], pdf["key"], pdf["op"]):
                buffer.append([t, seq, int(eid), k, op])
        wm_us = state.getCurrentWatermarkMs() * 1000
        buffer.sort(key=lambda r: (r[0], r[1], r[2]))
        ready = [r for r in buffer if r[0] <= wm_us]
        buffer = [r for r in buffer if r[0] > wm_us]
        out = []
        session = s["session"]

        def close(sess):
            ends = sess["last"] + period_us
            out.append(
                (key[0], key[1], sess["no"], sess["start"], sess["last"], ends, sess["n"], sess["after"],
                 "success" if sess["after"] >= min_objects else "error")
            )

        for t, _, _, k, op in ready:
            if op == "put" and k not in present:
                present.add(k)
            elif op == "delete" and k in present:
                present.discard(k)
            else:
                continue
            if session is not None and t - session["last"] > period_us:
                close(session)
                session = None
            if session is None:
                s["no"] += 1
                session = {"no": s["no"], "start": t, "last": t, "n": 0, "after": 0}
            session["last"] = t
            session["n"] += 1
            session["after"] = len(present)
        if session is not None and session["last"] + period_us <= wm_us:
            close(session)
            session = None
        s.update(present=sorted(present), buffer=buffer, session=session)
        state.update((json.dumps(s),))
        wake = [r[0] for r in buffer[:1]] + ([session["last"] + period_us] if session else [])
        if wake:
            _wake_at(state, min(wake))
        if out:
            cols = list(zip(*out))
            yield pd.DataFrame(
                {
                    "bucket": cols[0], "scope": cols[1], "session_no": cols[2],
                    "started_at": [pd.Timestamp(v, unit="us", tz="UTC") for v in cols[3]],
                    "last_change_at": [pd.Timestamp(v, unit="us", tz="UTC") for v in cols[4]],
                    "ends_at": [pd.Timestamp(v, unit="us", tz="UTC") for v in cols[5]],
                    "n_changes": cols[6], "n_objects": cols[7], "status": cols[8],
                }
            )

    return fn


def upload_sessions(events: DataFrame, period_s: float = 3600, min_objects: int = 1, lateness: str = "7 hours") -> DataFrame:
    """Upload sessions per scope from normalized change events, each emitted once the
    watermark passes its end. The state holds the scope's present keys, the open session and
    the events not yet behind the watermark."""
    rows = events.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["event_id"])
    rows = rows.select("bucket", "scope", "event_time", "sequencer", "event_id", "key", "op")
    return rows.groupBy("bucket", "scope").applyInPandasWithState(
        _session_fn(period_s, min_objects), SESSION_OUT, SESSION_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


GATE_OUT = "sensor_id BIGINT, n_names INT, opened_at TIMESTAMP"
GATE_STATE = "opened BOOLEAN, found STRING"


def _gate_fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    opened, found_json = state.get if state.exists else (False, "{}")
    found = json.loads(found_json)
    n_names = None
    for pdf in pdfs:
        if pdf.empty:
            continue
        n_names = int(pdf["n_names"].iloc[0])
        for name, t in zip(pdf["name"], _micros(pdf["created_at"])):
            found[name] = min(t, found.get(name, t))
    if opened:
        return
    if n_names is not None and len(found) >= n_names:
        state.update((True, "{}"))
        yield pd.DataFrame(
            {"sensor_id": [key[0]], "n_names": [n_names], "opened_at": [pd.Timestamp(max(found.values()), unit="us", tz="UTC")]}
        )
        return
    state.update((False, json.dumps(found)))


def expected_partitions(sensors: DataFrame) -> DataFrame:
    """Parsed names of the well-formed named-partition gates, with each gate's name count."""
    names = parse_partition_names(sensors)
    bad = names.filter("malformed").select("sensor_id").distinct()
    good = names.join(bad, "sensor_id", "left_anti")
    counts = good.groupBy("sensor_id").agg(F.count_distinct("name").alias("n_names"))
    return good.join(counts, "sensor_id").select("sensor_id", "name", "db", "tbl", "partition_name", "n_names")


def partition_gates(partitions: DataFrame, sensors: DataFrame) -> DataFrame:
    """Open each gate once, when the last of its named partitions has arrived."""
    expected = expected_partitions(sensors)
    arrived = partitions.select(
        F.col("db_name").alias("db"), F.col("table_name").alias("tbl"), "partition_name", "created_at"
    )
    hits = arrived.join(expected, ["db", "tbl", "partition_name"]).select("sensor_id", "name", "n_names", "created_at")
    return hits.groupBy("sensor_id").applyInPandasWithState(
        _gate_fn, GATE_OUT, GATE_STATE, "append", GroupStateTimeout.NoTimeout
    )


def expected_keys(sensors: DataFrame) -> DataFrame:
    """Distinct targets of key gates, each gate's number of them, and how to find them in a stream.

    Gates with a target that has no bucket are left out, as they can never open.
    """
    targets = named_targets(sensors, "kind").withColumn("wild", F.col("kind") == "s3_key_wildcard").drop("kind")
    bad = targets.filter("tb is null or tk is null").select("sensor_id").distinct()
    good = targets.join(bad, "sensor_id", "left_anti")
    counts = good.groupBy("sensor_id").agg(F.count(F.lit(1)).cast("int").alias("n_names"))
    return good.join(counts, "sensor_id").withColumn("name", F.to_json(F.struct("tb", "tk", "wild")))


FOUND = "name STRING, created_at TIMESTAMP"


def _earliest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The earliest row of each target among those of one task, so that few rows reach the gates' state."""
    found: dict[str, pd.Timestamp] = {}
    for batch in batches:
        for name, at in batch.groupby("name")["created_at"].min().items():
            found[name] = min(at, found.get(name, at))
    if found:
        yield pd.DataFrame({"name": list(found), "created_at": list(found.values())})


def key_gates(listing: DataFrame, sensors: DataFrame) -> DataFrame:
    """Open each key or wildcard gate once, when the listings have shown an object for every target.

    ``listing`` is the stream, ``sensors`` a fixed table. A target counts as found from the
    earliest ``listed_at`` that has come so far, and stays found. A row meets only targets in its
    own folders, and distinct targets are matched once for all gates that share them.
    """
    expected = expected_keys(sensors)
    targets = expected.select("name", "tb", "tk", "wild").dropDuplicates()
    literal = F.when(F.col("wild"), P.literal_prefix(F.col("tk"))).otherwise(F.col("tk"))
    regex = F.when(F.col("wild"), P.wildcard_regex_udf(F.col("tk")))
    targets = targets.withColumns({"literal": literal, "regex": regex, "folder": P.directory_of(literal)})
    seen = listing.select(F.col("bucket").alias("tb"), "key", "listed_at", F.explode(P.directory_prefixes(F.col("key"))).alias("folder"))
    hits = seen.join(targets, ["tb", "folder"]).filter(
        F.col("key").startswith(F.col("literal")) & F.when(F.col("wild"), F.regexp_like("key", F.col("regex"))).otherwise(F.col("key") == F.col("tk"))
    )
    found = hits.select("name", F.col("listed_at").alias("created_at")).mapInPandas(_earliest, FOUND)
    gates = found.join(expected.select("sensor_id", "name", "n_names"), "name")
    opened = gates.groupBy("sensor_id").applyInPandasWithState(_gate_fn, GATE_OUT, GATE_STATE, "append", GroupStateTimeout.NoTimeout)
    return opened.withColumnRenamed("n_names", "n_targets")
