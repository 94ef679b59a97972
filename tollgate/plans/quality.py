"""Data-quality jobs over pipeline state: each builds the checked query and applies one check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.verdict import require
from tollgate.operators import checks
from tollgate.session import configure, work_dir
from tollgate.sources.sinks import write_parquet
from tollgate.sources.tables import load


def event_volume_verdicts(events: DataFrame) -> DataFrame:
    """Event types whose daily row count moved by a factor of 1.5 or more against a week earlier."""
    rows = events.filter(F.col("ts").isNotNull() & F.col("event_type").isNotNull())
    return checks.check_interval(
        rows,
        {"n": (F.count(F.lit(1)), 1.5)},
        day=F.to_date("ts"),
        by=["event_type"],
        days_back=7,
        day_name="ds",
        long_form=False,
    )


def daily_volume_gate(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the daily volume verdicts as a table and return it read back."""
    configure(spark)
    verdicts = event_volume_verdicts(load(spark, folder, "events"))
    return write_parquet(verdicts, out or work_dir(spark, "daily_volume_gate"))


def daily_volume_gate_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The gate as a job: write the verdicts, then fail when any of them is an error."""
    written = daily_volume_gate(spark, folder, out)
    require(written)
    return written


def log_volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows and distinct streams per log group against the same day a week earlier."""
    configure(spark)
    logs = load(spark, folder, "log_events").filter(F.col("ts_ms").isNotNull() & F.col("log_group").isNotNull())
    day = F.to_date(F.timestamp_millis("ts_ms"))
    return checks.check_interval(
        logs,
        {"n_rows": (F.count(F.lit(1)), 1.5), "n_streams": (F.count_distinct("log_stream"), 2.0)},
        day=day,
        by=["log_group"],
        days_back=7,
    ).select("log_group", "day", "metric", "cur", "baseline", "ratio", "status")


def poll_volume_relative_check(spark: SparkSession, folder: str) -> DataFrame:
    """Daily status-poll counts per service against a week earlier, by relative difference."""
    configure(spark)
    polls = load(spark, folder, "job_events").filter(F.col("observed_at").isNotNull() & F.col("service").isNotNull())
    return checks.check_interval(
        polls,
        {"n": (F.count(F.lit(1)), 0.5)},
        day=F.to_date("observed_at"),
        by=["service"],
        days_back=7,
        ratio_formula="relative_diff",
        long_form=False,
    )


def dag_summary_truthy(spark: SparkSession, folder: str) -> DataFrame:
    """A per-DAG summary of task instances, passed only when every cell of its row is truthy."""
    configure(spark)
    ti = load(spark, folder, "task_instances").dropDuplicates()
    summary = ti.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("state") == "success").alias("n_success"),
        F.min("try_number").alias("min_try"),
        F.min("state").alias("min_state"),
        F.max("duration").alias("max_duration"),
    )
    return checks.check_truthy(summary, by=["dag_id"])


def latest_run_state_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each DAG's latest run state must read ``success``."""
    configure(spark)
    runs = load(spark, folder, "dag_runs")
    latest = runs.groupBy("dag_id").agg(
        F.max(F.struct("logical_date", "dag_run_id", "state"))["state"].alias("latest_state")
    )
    return checks.check_value(latest, "success", by=["dag_id"])


def daily_run_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """About one run per DAG and day: expected 1 with tolerance 0.5."""
    configure(spark)
    runs = load(spark, folder, "dag_runs").dropDuplicates(["dag_run_id"])
    per_day = runs.groupBy("dag_id", F.to_date("logical_date").alias("day")).agg(F.count(F.lit(1)).alias("n_runs"))
    return checks.check_value(per_day, 1, by=["dag_id", "day"], tolerance=0.5)


def expected_log_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each log group's volume against the day before, on every day it was expected to log."""
    configure(spark)
    day = F.to_date(F.timestamp_millis("ts_ms"))
    expected = load(spark, folder, "expected_days").select("log_group", "day")
    return checks.check_expected_days(load(spark, folder, "log_events"), expected, day, by=["log_group"], threshold=1.5)


# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

EVENT_VOLUME_VERDICTS_SQL = """
WITH daily AS (
  SELECT event_type, CAST(ts AS DATE) AS ds, COUNT(*) AS cur
  FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2
), pairs AS (
  SELECT c.event_type, c.ds, c.cur, COALESCE(b.cur, 0) AS baseline
  FROM daily c LEFT JOIN daily b ON b.event_type = c.event_type AND b.ds = c.ds - 7
), ratios AS (
  SELECT *, CASE WHEN cur <> 0 AND baseline <> 0
                 THEN CAST(GREATEST(cur, baseline) AS DOUBLE) / LEAST(cur, baseline) END AS ratio
  FROM pairs
)
SELECT event_type, ds, cur, baseline, ratio,
       CASE WHEN ratio IS NULL OR ratio < 1.5 THEN 'success' ELSE 'error' END AS status
FROM ratios
"""

LOG_VOLUME_CHECK_SQL = """
WITH rows_ AS (
  SELECT log_group, CAST(to_timestamp(ts_ms / 1000.0) AS DATE) AS day, log_stream
  FROM log_events WHERE ts_ms IS NOT NULL AND log_group IS NOT NULL
), daily AS (
  SELECT log_group, day, 'n_rows' AS metric, COUNT(*) AS cur, 1.5 AS threshold FROM rows_ GROUP BY 1, 2
  UNION ALL
  SELECT log_group, day, 'n_streams', COUNT(DISTINCT log_stream), 2.0 FROM rows_ GROUP BY 1, 2
), pairs AS (
  SELECT c.log_group, c.day, c.metric, c.cur, COALESCE(b.cur, 0) AS baseline, c.threshold
  FROM daily c LEFT JOIN daily b
    ON b.log_group = c.log_group AND b.metric = c.metric AND b.day = c.day - 7
), ratios AS (
  SELECT *, CASE WHEN cur <> 0 AND baseline <> 0
                 THEN CAST(GREATEST(cur, baseline) AS DOUBLE) / LEAST(cur, baseline) END AS ratio
  FROM pairs
)
SELECT log_group, day, metric, cur, baseline, ratio,
       CASE WHEN ratio IS NULL OR ratio < threshold THEN 'success' ELSE 'error' END AS status
FROM ratios
"""

POLL_VOLUME_RELATIVE_CHECK_SQL = """
WITH daily AS (
  SELECT service, CAST(observed_at AS DATE) AS day, COUNT(*) AS cur
  FROM job_events WHERE observed_at IS NOT NULL AND service IS NOT NULL GROUP BY 1, 2
), pairs AS (
  SELECT c.service, c.day, c.cur, COALESCE(b.cur, 0) AS baseline
  FROM daily c LEFT JOIN daily b ON b.service = c.service AND b.day = c.day - 7
), ratios AS (
  SELECT *, CASE WHEN cur <> 0 AND baseline <> 0
                 THEN CAST(ABS(cur - baseline) AS DOUBLE) / baseline END AS ratio
  FROM pairs
)
SELECT service, day, cur, baseline, ratio,
       CASE WHEN ratio IS NULL OR ratio < 0.5 THEN 'success' ELSE 'error' END AS status
FROM ratios
"""

DAG_SUMMARY_TRUTHY_SQL = """
WITH s AS (
  SELECT dag_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE state = 'success') AS n_success,
         MIN(try_number) AS min_try, MIN(state COLLATE "C") AS min_state, MAX(duration) AS max_duration
  FROM (SELECT DISTINCT * FROM task_instances) GROUP BY dag_id
)
SELECT *, CASE WHEN n <> 0 AND n_success <> 0 AND COALESCE(min_try <> 0, FALSE)
                    AND COALESCE(min_state <> '', FALSE) AND COALESCE(max_duration <> 0, FALSE)
               THEN 'success' ELSE 'error' END AS status
FROM s
"""

LATEST_RUN_STATE_CHECK_SQL = """
SELECT dag_id, latest_state,
       CASE WHEN COALESCE(latest_state, 'None') = 'success' THEN 'success' ELSE 'error' END AS status
FROM (SELECT dag_id, arg_max(state, (logical_date, dag_run_id)) AS latest_state FROM dag_runs GROUP BY dag_id)
"""

DAILY_RUN_COUNT_CHECK_SQL = """
SELECT dag_id, day, n_runs,
       CASE WHEN CAST(n_runs AS DOUBLE) BETWEEN 0.5 AND 1.5 THEN 'success' ELSE 'error' END AS status
FROM (SELECT dag_id, CAST(logical_date AS DATE) AS day, COUNT(DISTINCT dag_run_id) AS n_runs
      FROM dag_runs GROUP BY 1, 2)
"""

EXPECTED_LOG_DAYS_SQL = """
WITH daily AS (
  SELECT log_group, CAST(epoch_ms(ts_ms) AS DATE) AS day, COUNT(*) AS n FROM log_events GROUP BY 1, 2
), v AS (
  SELECT e.log_group, e.day, COALESCE(c.n, 0) AS cur, COALESCE(b.n, 0) AS baseline
  FROM (SELECT DISTINCT log_group, day FROM expected_days) e
  LEFT JOIN daily c ON c.log_group = e.log_group AND c.day = e.day
  LEFT JOIN daily b ON b.log_group = e.log_group AND b.day = e.day - 1
)
SELECT *, CASE WHEN cur > 0 AND baseline > 0 THEN greatest(cur, baseline) / least(cur, baseline) END AS ratio,
       CASE WHEN cur = 0 THEN 'error' WHEN baseline = 0 OR greatest(cur, baseline) / least(cur, baseline) < 1.5
            THEN 'success' ELSE 'error' END AS status
FROM v
"""
