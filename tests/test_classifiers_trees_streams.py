"""Classifiers against NumPy, file trees against the files made, and key gates over a stream that
stops and goes on. Vectors, files and listings are made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
from tollgate.sources.listing import list_objects
from tollgate.sources.schemas import schema
from tollgate.streaming import jobs as SJ

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def vectors(spark, n, seed):
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 4, n)
    values = (rng.integers(0, 4, (n, 5)) + labels[:, None]).astype("f4")
    rows = [(int(i), int(c), v.tolist()) for i, (c, v) in enumerate(zip(labels, values, strict=True))]
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"), labels, values


def test_trees_are_listed_level_by_level(spark, tmp_path):
    files = {"a.txt": 3, "_SUCCESS": 0, ".hidden": 1, "x/y/z/deep.bin": 9, "x/.h/e": 0, "x/ü n/k": 2}
    for root in ("one", "two"):
        for path, size in files.items():
            target = tmp_path / root / path
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(b"x" * size)
        (tmp_path / root / "empty").mkdir()
    roots = spark.createDataFrame([(str(tmp_path / n),) for n in ("one", "two", "missing")], "root string")
    got = sorted((r.root.rsplit("/", 1)[1], r.path, r.size) for r in list_objects(roots).collect())
    assert got == sorted((root, path, size) for root in ("one", "two") for path, size in files.items())


def test_key_gates_open_once_across_a_restart(spark, tmp_path):
    names = schema("sensors").fieldNames()
    targets = {
        1: ("s3_key", "b", ["p/one", "p/two", "p/one"]), 2: ("s3_key_wildcard", "b", ["p/*", "q/?.csv"]), 3: ("s3_key", None, ["s3://c/k"]),
        4: ("s3_key", None, ["k"]), 5: ("s3_key_wildcard", "b", ["none*"]), 6: ("s3_key", "b", []), 7: ("s3_key_wildcard", "b", ["*"]), 8: ("prefix", "b", ["p/"]),
    }
    rows = [{"sensor_id": i, "dag_id": "d", "task_id": "t", "kind": k, "bucket": b, "targets": t, "logical_date": T0} for i, (k, b, t) in targets.items()]
    table, source, sink, checkpoint = (str(tmp_path / n) for n in ("sensors", "source", "sink", "checkpoint"))
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema("sensors")).write.parquet(table)
    arrivals = [[("b", "p/one", 5), ("b", "x", 1), ("b", "p/one", 3)], [("c", "k", 7), ("b", "q/1.csv", 8)], [("b", "p/two", 9), ("b", "p/one", 10), ("c", "k", 11)]]
    opened = []
    for n, part in enumerate(arrivals):
        listed = [(n, T0 + dt.timedelta(minutes=m), b, "", k, 1, "e", T0, None) for b, k, m in part]
        spark.createDataFrame(listed, schema("object_listing")).coalesce(1).write.parquet(f"{source}/arrival={n}")
        SJ.key_arrival_stream(spark, source, table, sink, checkpoint)
        found = spark.read.schema("sensor_id long, n_targets int, opened_at timestamp").parquet(sink).collect()
        opened.append(sorted((r.sensor_id, r.n_targets, (r.opened_at.astimezone(dt.timezone.utc) - T0).seconds // 60) for r in found))
    assert opened == [[(7, 1, 1)], [(2, 2, 8), (3, 1, 7), (7, 1, 1)], [(1, 2, 9), (2, 2, 8), (3, 1, 7), (7, 1, 1)]]
