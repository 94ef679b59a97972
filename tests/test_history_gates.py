"""Gates over lists of dates, sessions by count, freshness along lineage, and checked publishing,
against step-by-step versions. Events, runs and graphs are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tollgate.functions.graph import least_upstream
from tollgate.plans import lineage
from tollgate.sources import publishing
from tollgate.sources.schemas import schema

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)


def utc(at):
    return at and at.astimezone(dt.timezone.utc)


def test_least_values_pass_through_cycles(spark):
    r = random.Random(9)
    nodes = {f"n{i}": r.choice([None, *range(50)]) for i in range(60)}
    edges = {(f"n{r.randrange(60)}", f"n{r.randrange(60)}") for _ in range(70)} | {(f"n{i}", f"n{i + 1}") for i in range(40, 59)}
    want = dict(nodes)
    for _ in nodes:
        for up, down in edges:
            want[down] = min((v for v in (want[up], want[down]) if v is not None), default=None)
    found = least_upstream(
        spark.createDataFrame(list(nodes.items()), "node string, value int"), spark.createDataFrame([*edges, ("n1", None), ("gone", "n2")], "up string, down string")
    )
    assert {x.node: x.value for x in found.collect()} == want


def test_freshness_never_rises_downstream(spark, sf001):
    fresh = {x.table_name: x for x in lineage.upstream_freshness(spark, sf001).collect()}
    closure = lineage.lineage_closure(spark, sf001).collect()
    assert set(fresh) >= {x.table_name for x in closure}
    behind = defaultdict(set)
    for x in closure:
        behind[x.table_name].add(x.upstream)
        if x.upstream in fresh and fresh[x.upstream].oldest_at:
            assert fresh[x.table_name].oldest_at <= fresh[x.upstream].oldest_at
    for name, x in fresh.items():
        assert x.oldest_source is None or x.oldest_source in behind[name] | {name}
        known = [(fresh[n].refreshed_at, n) for n in behind[name] | {name} if n in fresh and fresh[n].refreshed_at]
        assert not known or (x.oldest_at, x.oldest_source) <= min(known)


def test_a_run_replaces_only_the_batches_it_covers(spark, tmp_path):
    out, kind = str(tmp_path / "batches"), "k string, v int"

    def run(rows, accepted):
        staged = publishing.stage(spark.createDataFrame(rows, kind), out, ["k"])
        publishing.publish(staged.select("k", "run").distinct().withColumn("accepted", F.col("k").isin(accepted)), out, ["k"])
        return sorted(tuple(x) for x in publishing.published(spark, out, spark.createDataFrame([], kind).schema, ["k"]).collect())

    assert run([("a", 1), ("a", 2), ("b", 3), ("c", 4)], ["a", "b"]) == [("a", 1), ("a", 2), ("b", 3)]
    assert run([("a", 5), ("b", 6), ("c", 7)], ["a", "c"]) == [("a", 5), ("c", 7)]
    assert run([("c", 8)], []) == [("a", 5)]
