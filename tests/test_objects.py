"""Object gates on small listings made up for the test, including awkward keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tollgate.operators import objects as O
from tollgate.sources.schemas import schema

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def listing(spark, rows):
    """rows: (listing_id, minutes after T0, bucket, prefix, key, size)."""
    full = [
        (lid, T0 + dt.timedelta(minutes=m), b, p, k, s, '"e"', T0, None) for lid, m, b, p, k, s in rows
    ]
    return spark.createDataFrame(full, schema("object_listing"))


def sensors(spark, rows):
    """rows: dicts of sensor fields; the rest are null."""
    names = schema("sensors").fieldNames()
    base = {"dag_id": "d", "task_id": "t", "logical_date": T0, "poke_interval_s": 5.0, "schedule_interval_s": 86400,
            "timeout_s": 60.0}
    return spark.createDataFrame([tuple({**base, **r}.get(n) for n in names) for r in rows], schema("sensors"))


def test_current_objects_take_latest_listing(spark):
    lst = listing(spark, [
        (1, 0, "b", "p/", "p/old", 1), (2, 10, "b", "p/", "p/new", 2), (2, 10, "b", "p/", "p/new", 2),
        (3, 5, "b", "q/", "q/x", 3),
    ])
    cur = {(r.bucket, r.key) for r in O.current_objects(lst).collect()}
    assert cur == {("b", "p/new"), ("b", "q/x")}


def test_key_gates(spark):
    lst = listing(spark, [(1, 0, "b", "", "a b/ünï.csv", 1), (1, 0, "b", "", "k", 1), (2, 0, "c", "", "z", 1)])
    s = sensors(spark, [
        {"sensor_id": 1, "kind": "s3_key", "bucket": "b", "targets": ["a b/ünï.csv", "k"]},
        {"sensor_id": 2, "kind": "s3_key", "bucket": "b", "targets": ["k", "missing"]},
        {"sensor_id": 3, "kind": "s3_key", "bucket": None, "targets": ["s3://c/z"]},
        {"sensor_id": 4, "kind": "s3_key", "bucket": None, "targets": ["z"]},
        {"sensor_id": 5, "kind": "s3_key", "bucket": "b", "targets": []},
        {"sensor_id": 6, "kind": "s3_key", "bucket": "b", "targets": ["K"]},
    ])
    got = {r.sensor_id: (r.n_expected, r.n_found, r.status) for r in O.key_gates(s, O.current_objects(lst)).collect()}
    assert got == {1: (2, 2, "success"), 2: (2, 1, "pending"), 3: (1, 1, "success"), 4: (1, 0, "error"),
                   5: (0, 0, "error"), 6: (1, 0, "pending")}


def test_prefix_and_folder_gates(spark):
    lst = listing(spark, [(1, 0, "b", "", k, 1) for k in ["a/x/1", "a/x/2", "a/y", "a/x/", "c"]])
    cur = O.current_objects(lst)
    s = sensors(spark, [
        {"sensor_id": 1, "kind": "prefix", "bucket": "b", "targets": ["a/", "a/x/"]},
        {"sensor_id": 2, "kind": "prefix", "bucket": "b", "targets": [""]},
        {"sensor_id": 3, "kind": "prefix", "bucket": "b", "targets": ["a/x/", "zzz"]},
    ])
    got = {r.sensor_id: (r.n_matches, r.status) for r in O.prefix_gates(s, cur).collect()}
    assert got == {1: (4, "success"), 2: (5, "success"), 3: (3, "pending")}
    f = sensors(spark, [
        {"sensor_id": 1, "kind": "s3_prefix", "bucket": "b", "targets": ["a/x"]},
        {"sensor_id": 2, "kind": "s3_prefix", "bucket": "b", "targets": ["a/x/"]},
        {"sensor_id": 3, "kind": "s3_prefix", "bucket": "b", "targets": ["a/y"]},
    ])
    got = {r.sensor_id: r.status for r in O.folder_gates(f, cur).collect()}
    assert got == {1: "success", 2: "success", 3: "pending"}


def test_size_update_and_sftp_gates(spark):
    lst = listing(spark, [(1, 0, "b", "", "d/f1.csv", 10), (1, 0, "b", "", "d/f2.csv", 2000), (1, 0, "b", "", "d/sub/f3.csv", 5)])
    cur = O.current_objects(lst)
    s = sensors(spark, [
        {"sensor_id": 1, "kind": "s3_key_size", "bucket": "b", "targets": ["d/*.csv"], "wildcard_match": True,
         "min_size_bytes": 1000, "size_quantifier": "any"},
        {"sensor_id": 2, "kind": "s3_key_size", "bucket": "b", "targets": ["d/*.csv"], "wildcard_match": True,
         "min_size_bytes": 1000, "size_quantifier": "all"},
        {"sensor_id": 3, "kind": "s3_key_size", "bucket": "b", "targets": ["d/f1.csv"], "wildcard_match": False,
         "min_size_bytes": 1, "size_quantifier": "all"},
        {"sensor_id": 4, "kind": "s3_key_size", "bucket": "b", "targets": ["d/*"], "wildcard_match": True,
         "min_size_bytes": 1, "size_quantifier": "most"},
    ])
    got = {r.sensor_id: (r.n_matches, r.n_passing, r.status) for r in O.size_gates(s, cur).collect()}
    assert got == {1: (3, 1, "success"), 2: (3, 1, "pending"), 3: (1, 1, "success"), 4: (3, 3, "error")}

    upd = sensors(spark, [
        {"sensor_id": 1, "kind": "object_update", "bucket": "b", "targets": ["d/f1.csv"], "schedule_interval_s": 0,
         "logical_date": T0 - dt.timedelta(seconds=1)},
        {"sensor_id": 2, "kind": "object_update", "bucket": "b", "targets": ["d/f1.csv"], "schedule_interval_s": 0},
        {"sensor_id": 3, "kind": "object_update", "bucket": "b", "targets": ["nope"], "schedule_interval_s": 0},
    ])
    got = {r.sensor_id: r.status for r in O.update_gates(upd, cur).collect()}
    assert got == {1: "success", 2: "pending", 3: "error"}  # exactly at the cutoff is pending

    sftp = sensors(spark, [
        {"sensor_id": 1, "kind": "sftp", "bucket": "b", "targets": ["d/"], "file_pattern": "*.csv"},
        {"sensor_id": 2, "kind": "sftp", "bucket": "b", "targets": ["d/"], "file_pattern": "*.csv",
         "newer_than": T0 + dt.timedelta(seconds=1)},
        {"sensor_id": 3, "kind": "sftp", "bucket": "b", "targets": ["d/"], "file_pattern": "*.json"},
    ])
    got = {r.sensor_id: (r.chosen_key, r.status) for r in O.sftp_gates(sftp, cur).collect()}
    assert got == {1: ("d/f1.csv", "success"), 2: ("d/f1.csv", "pending"), 3: (None, "pending")}


def test_listing_diff_law(spark, sf001):
    from tollgate.sources.tables import load

    lst = load(spark, sf001, "object_listing")
    diff = O.listing_diff(lst).collect()
    keys = {}
    for r in lst.select("listing_id", "key").distinct().collect():
        keys.setdefault(r.listing_id, set()).add(r.key)
    heads = O.consecutive_listings(lst).collect()
    changes = {}
    for r in diff:
        changes.setdefault(r.listing_id, {"added": set(), "deleted": set()})[r.change].add(r.key)
    for h in heads:
        if h.prev_id is None:
            assert h.listing_id not in changes
            continue
        c = changes.get(h.listing_id, {"added": set(), "deleted": set()})
        assert (keys[h.prev_id] - c["deleted"]) | c["added"] == keys[h.listing_id]


def test_distinct_keys_within_five_percent(spark, sf001):
    from tollgate.sources.tables import load

    ev = load(spark, sf001, "object_events")
    exact = {r.bucket: r.n for r in ev.groupBy("bucket").agg(F.count_distinct("key").alias("n")).collect()}
    for r in O.distinct_keys_approx(ev).collect():
        want = exact.get(r.bucket, 0)
        assert abs(r.approx_keys - want) <= 0.05 * want
        if want < 100:
            assert r.approx_keys == want
