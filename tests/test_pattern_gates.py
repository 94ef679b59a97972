"""Pattern, prefix, size and condition gates against plain loops over all sensors and objects.

Listings and sensors are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import fnmatch
import random
import re

import pytest

from tollgate.functions.patterns import glob_regex
from tollgate.operators import objects as O
from tollgate.plans.objects import nothing_after_marker
from tollgate.sources.schemas import schema

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
PARTS = ["a", "ab", "b", "data", "x y", "é", ".h", "_SUCCESS", "a.csv", "b.csv", "", "[x"]
PATTERNS = ["*", "a*", "a/*", "a/?b*", "a/*.csv", "*/_SUCCESS", "[ab]/*", "[!a]*", "a/ab/*", "[x", "zzz*", "data/", "", "a", "**/a.csv", "a/**"]


@pytest.fixture(scope="module")
def made(spark):
    r = random.Random(2)
    keys = {(r.choice("bc"), "/".join(r.choice(PARTS) for _ in range(r.randint(1, 4)))) for _ in range(400)}
    objects = [(b, k, r.randint(0, 9), T0 + dt.timedelta(minutes=r.randint(0, 30))) for b, k in sorted(keys)]
    names = schema("sensors").fieldNames()
    sensors = []
    for i in range(150):
        prefix = "/b/" if i % 3 == 0 else ""
        targets = r.choice([None, [], [None]]) if i % 20 == 0 else [prefix + r.choice(PATTERNS) for _ in range(r.randint(1, 3))]
        if i % 2 and targets:
            targets = [r.choice(objects)[1]]
        sensors.append({
            "sensor_id": i, "dag_id": "d", "task_id": "t", "kind": "k", "logical_date": T0, "poke_interval_s": 5.0, "schedule_interval_s": 1,
            "timeout_s": 1.0, "bucket": r.choice(["b", "c", "none", None]), "targets": targets, "wildcard_match": r.choice([True, False, None]),
            "recursive": r.choice([True, False, None]), "min_size_bytes": r.choice([0, 5, None]), "size_quantifier": r.choice(["any", "all", "most", None]),
        })
    frame = spark.createDataFrame([tuple(s.get(n) for n in names) for s in sensors], schema("sensors")).repartition(4)
    objects_frame = spark.createDataFrame(objects, "bucket string, key string, size long, last_modified timestamp")
    return sensors, objects, frame, objects_frame


def matched(objects, bucket, pattern, wild=True):
    if bucket is None or pattern is None:
        return []
    return [o for o in objects if o[0] == bucket and (fnmatch.fnmatchcase(o[1], pattern) if wild else o[1] == pattern)]


def test_wildcard_gates(made):
    sensors, objects, frame, objects_frame = made
    got = {r.sensor_id: tuple(r)[1:] for r in O.wildcard_gates(frame, objects_frame).collect()}
    for s in sensors:
        patterns = {t for t in s["targets"] or [] if t is not None}
        found = {p: {o[1] for o in matched(objects, s["bucket"], p)} for p in patterns}
        met = sum(map(bool, found.values()))
        bad = not s["targets"] or s["bucket"] is None
        status = "error" if bad else "success" if met == len(patterns) else "pending"
        assert got[s["sensor_id"]] == (len(patterns), met, len(set().union(*found.values())), status), s
    assert len(got) == len(sensors)


def test_glob_gates(made):
    sensors, objects, frame, objects_frame = made
    got = {r.sensor_id: tuple(r)[1:] for r in O.glob_gates(frame, objects_frame).collect()}
    for s in sensors:
        patterns = {t for t in s["targets"] or [] if t is not None}
        found = [globbed(objects, p, bool(s["recursive"])) for p in patterns]
        status = "error" if not s["targets"] else "success" if patterns and all(found) else "pending"
        assert got[s["sensor_id"]] == (len(set().union(*found)), status), s


def globbed(objects, pattern, recursive):
    """Python has no ``\\x{...}`` escapes, so they become plain escaped characters."""
    regex = re.sub(r"\\x\{([0-9a-f]+)\}", lambda m: re.escape(chr(int(m[1], 16))), glob_regex(pattern, recursive))
    return {f"/{b}/{k}" for b, k, *_ in objects if re.search(regex, f"/{b}/{k}")}


def test_prefix_gates(made):
    sensors, objects, frame, objects_frame = made
    got = {r.sensor_id: tuple(r)[1:] for r in O.prefix_gates(frame, objects_frame).collect()}
    for s in sensors:
        if s["targets"] == [None]:
            continue
        found = [{k for b, k, *_ in objects if b == s["bucket"] and k.startswith(t)} for t in s["targets"] or []]
        status = "error" if not s["targets"] or s["bucket"] is None else "success" if all(found) else "pending"
        assert got[s["sensor_id"]] == (len(set().union(*found)), status), s


def test_size_gates(made):
    sensors, objects, frame, objects_frame = made
    got = {r.sensor_id: tuple(r)[1:] for r in O.size_gates(frame, objects_frame).collect()}
    for s in sensors:
        first = (s["targets"] or [None])[0]
        found = matched(objects, s["bucket"], first, bool(s["wildcard_match"]))
        passing = [o for o in found if s["min_size_bytes"] is not None and o[2] >= s["min_size_bytes"]]
        bad = None in (s["bucket"], first, s["min_size_bytes"]) or s["size_quantifier"] not in ("any", "all")
        holds = found and (passing if s["size_quantifier"] == "any" else len(passing) == len(found))
        assert got[s["sensor_id"]] == (len(found), len(passing), "error" if bad else "success" if holds else "pending"), s


def test_conditions_see_all_matches_together(made):
    sensors, objects, frame, objects_frame = made
    got = {r.sensor_id: tuple(r)[1:] for r in O.condition_gates(frame, objects_frame, nothing_after_marker).collect()}
    for s in sensors:
        found = matched(objects, s["bucket"], (s["targets"] or [None])[0], bool(s["wildcard_match"]))
        marker = max((o[3] for o in found if o[1].rsplit("/", 1)[-1] == "_SUCCESS"), default=None)
        later = sum(o[3] > marker for o in found) if marker else None
        status = "error" if s["bucket"] is None or not s["targets"] else "success" if later == 0 else "pending"
        n, at, n_later, said = got[s["sensor_id"]]
        assert (n, at and at.astimezone(dt.timezone.utc), n_later, said) == (len(found), marker, later, status), s


def test_another_condition(made):
    from pyspark.sql import functions as F

    sensors, objects, frame, objects_frame = made
    few = O.condition_gates(frame, objects_frame, lambda m, by: m.groupBy(*by).agg((F.count(F.lit(1)) < 3).alias("holds")))
    for r in few.collect():
        assert (r.status == "success") == (0 < r.n_matches < 3) or r.status == "error"
