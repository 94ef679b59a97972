"""Job outcomes, the keyed store and k-NN scoring against brute-force versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from tollgate.operators import store as ST
from tollgate.sources.tables import load


def test_upsert_law_and_idempotence(spark, sf001):
    writes = load(spark, sf001, "xcom_values").select(*ST.STORE_KEY, "value", "write_id", "written_at")
    cut = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    current = ST.winners(writes.filter(F.col("written_at") < cut), ST.STORE_KEY, ST.WRITE_ORDER)
    updates = ST.winners(writes.filter(F.col("written_at") >= cut), ST.STORE_KEY, ST.WRITE_ORDER)
    merged = ST.merge_into(current, updates, ST.STORE_KEY)
    everything = ST.winners(writes, ST.STORE_KEY, ST.WRITE_ORDER)

    def rows(d):
        return sorted(tuple(r) for r in d.collect())

    assert rows(merged) == rows(everything)
    assert rows(ST.merge_into(merged, updates, ST.STORE_KEY)) == rows(merged)


def test_spill_and_resolve_exact(spark, sf001, tmp_path):
    writes = load(spark, sf001, "xcom_values")
    side = str(tmp_path / "side")
    rows = ST.spill_values(writes, side, "write_id", limit=1000)
    assert rows.filter("spilled").count() > 0
    resolved = ST.resolve_pointers(spark, rows, [side])
    bad = resolved.join(writes.select("write_id", F.col("value").alias("orig")), "write_id").filter(
        ~F.col("value").eqNullSafe(F.col("orig"))
    )
    assert bad.count() == 0
    assert rows.filter("spilled AND inline_value IS NOT NULL").count() == 0
