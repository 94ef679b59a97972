"""Partition parsing, SQL scripts and bound statements, and table writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tollgate.operators.sql import run_sql, split_statements
from tollgate.sources.schemas import schema

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _sensors(spark, rows):
    names = schema("sensors").fieldNames()
    base = {"dag_id": "d", "task_id": "t", "logical_date": T0, "poke_interval_s": 5.0, "schedule_interval_s": 1, "timeout_s": 1.0}
    return spark.createDataFrame([tuple({**base, **r}.get(n) for n in names) for r in rows], schema("sensors"))


def test_split_statements():
    script = "SELECT 'a;b' AS x; -- c;d\nSELECT \"e;f\" /* g; h */ AS y;;\n  ;"
    assert split_statements(script) == ["SELECT 'a;b' AS x", "-- c;d\nSELECT \"e;f\" /* g; h */ AS y"]
    assert split_statements("BEGIN DECLARE x INT; SET x = 1; END;") == ["BEGIN DECLARE x INT; SET x = 1; END"]


def test_script_stops_at_first_failure(spark):
    spark.sql("DROP VIEW IF EXISTS tg_v")
    with pytest.raises(Exception):
        run_sql(spark, "CREATE TEMP VIEW tg_v AS SELECT 1 AS i; SELECT nope FROM tg_v; CREATE TEMP VIEW tg_w AS SELECT 2")
    assert spark.catalog.tableExists("tg_v") and not spark.catalog.tableExists("tg_w")


def test_bound_values_are_not_pasted(spark):
    spark.createDataFrame([("x'; DROP",), ("x",)], "s STRING").createOrReplaceTempView("tg_bind")
    got = run_sql(spark, ["SELECT s FROM tg_bind WHERE s = :v"], args={"v": "x'; DROP"}).collect()
    assert [r.s for r in got] == ["x'; DROP"]
