"""Quality checks: the jobs against reference SQL, and the checks against hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from duckdb_comparison import assert_same_rows
from pyspark.sql import types as T

from tollgate.operators import checks
from tollgate.plans import quality

CASES = [
    (quality.daily_volume_gate, quality.EVENT_VOLUME_VERDICTS_SQL),
    (quality.log_volume_check, quality.LOG_VOLUME_CHECK_SQL),
    (quality.poll_volume_relative_check, quality.POLL_VOLUME_RELATIVE_CHECK_SQL),
    (quality.dag_summary_truthy, quality.DAG_SUMMARY_TRUTHY_SQL),
    (quality.latest_run_state_check, quality.LATEST_RUN_STATE_CHECK_SQL),
    (quality.daily_run_count_check, quality.DAILY_RUN_COUNT_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def _one(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_truthy_follows_python(spark):
    schema = "i BIGINT, d DOUBLE, s STRING, b BOOLEAN"
    rows = [
        (1, 1.0, "x", True),
        (0, 1.0, "x", True),
        (1, float("nan"), "0", True),
        (1, 1.0, "false", True),
        (1, 1.0, "", True),
        (1, 1.0, "x", False),
        (None, 1.0, "x", True),
    ]
    got = [r.status for r in checks.check_truthy(_one(spark, schema, rows)).collect()]
    want = ["success" if all(v for v in row) else "error" for row in rows]
    assert got == want


@pytest.mark.parametrize(
    "expected,tol,cells,want",
    [
        (2, 1, [0, 4, 5], ["success", "success", "error"]),
        (2.0, 0.5, [1.0, 2.0, 3.0, 0.9, 3.1], ["success", "success", "success", "error", "error"]),
        (-2, 0.5, [-2, -1, -3], ["error", "error", "error"]),
    ],
)
def test_value_tolerance(spark, expected, tol, cells, want):
    df = spark.createDataFrame([(float(c),) for c in cells], "x DOUBLE")
    assert [r.status for r in checks.check_value(df, expected, tolerance=tol).collect()] == want


def test_value_text_and_number_modes(spark):
    df = spark.createDataFrame([("5",), ("5.0",), ("1d",), (None,), ("abc",)], "x STRING")
    assert [r.status for r in checks.check_value(df, "5").collect()] == ["success", "success", "error", "error", "error"]
    df2 = spark.createDataFrame([("abc",), (None,), ("ABC",)], "x STRING")
    assert [r.status for r in checks.check_value(df2, "abc").collect()] == ["success", "error", "error"]
    df3 = spark.createDataFrame([(None,)], "x STRING")
    assert [r.status for r in checks.check_value(df3, "None").collect()] == ["success"]
    df4 = spark.createDataFrame([(True,)], "x BOOLEAN")
    assert [r.status for r in checks.check_value(df4, "True").collect()] == ["success"]


def test_interval_edges(spark):
    from pyspark.sql import functions as F

    d0 = dt.date(2024, 1, 1)
    rows = [("a", d0, 1.0), ("a", d0 + dt.timedelta(days=7), 1.0), ("b", d0, 0.0), ("b", d0 + dt.timedelta(days=7), 0.0),
            ("c", d0, 2.0), ("c", d0 + dt.timedelta(days=7), 3.0)]
    df = spark.createDataFrame(rows, "g STRING, d DATE, v DOUBLE")
    out = checks.check_interval(df, {"v": (F.sum("v"), 1.5)}, day=F.col("d"), by=["g"], long_form=False)
    got = {(r.g, r.day): (r.ratio, r.status) for r in out.collect()}
    assert got[("a", d0 + dt.timedelta(days=7))] == (1.0, "success")
    assert got[("b", d0 + dt.timedelta(days=7))] == (None, "success")
    assert got[("c", d0 + dt.timedelta(days=7))] == (1.5, "error")
    strict = checks.check_interval(df, {"v": (F.sum("v"), 0.0)}, day=F.col("d"), by=["g"], long_form=False)
    assert {r.status for r in strict.filter("g = 'a'").collect()} == {"success", "error"}
    neg = checks.check_interval(
        spark.createDataFrame([("n", d0, -4.0), ("n", d0 + dt.timedelta(days=7), 4.0)], "g STRING, d DATE, v DOUBLE"),
        {"v": (F.sum("v"), 0.5)}, day=F.col("d"), by=["g"], ratio_formula="relative_diff", long_form=False,
    )
    r = neg.filter(F.col("cur") == 4).first()
    assert r.ratio == -2.0 and r.status == "success" and not math.isnan(r.ratio)
