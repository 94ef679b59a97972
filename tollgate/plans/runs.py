"""Scheduler jobs: current task state, cross-DAG gates, run reports and DAG dependencies."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import runs as R
from tollgate.plans.objects import sensors_of_kind
from tollgate.session import configure
from tollgate.sources.tables import load

# Operators whose tasks do nothing but wait for something outside the worker.
WAITING_OPERATORS = ("key_sensor", "partition_sensor", "external_task_sensor", "sql_execute")


def current_task_instances(spark: SparkSession, folder: str) -> DataFrame:
    return R.current_task_instances(load(spark, folder, "task_instances"))


def external_task_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-DAG task sensors against the current task-instance state."""
    configure(spark)
    s = sensors_of_kind(spark, folder, "external_task").filter(F.col("external_task_id").isNotNull())
    return R.task_dependency_gates(s, current_task_instances(spark, folder))


def external_dag_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-DAG sensors without a task against the upstream DAG runs."""
    configure(spark)
    s = sensors_of_kind(spark, folder, "external_task").filter(F.col("external_task_id").isNull())
    return R.dag_dependency_gates(s, load(spark, folder, "dag_runs"))


def week_before(date: Column) -> Column:
    """A date and the same time on the six days before it."""
    return F.transform(F.sequence(F.lit(0), F.lit(6)), lambda i: date - F.make_dt_interval(days=i))


def external_dates_gates(spark: SparkSession, folder: str, dates: Callable[[Column], Column] = week_before) -> DataFrame:
    """Cross-DAG sensors against all upstream dates that the user's rule derives from the target date."""
    configure(spark)
    s = sensors_of_kind(spark, folder, "external_task")
    runs = load(spark, folder, "dag_runs").dropDuplicates()
    return R.date_list_gates(s, current_task_instances(spark, folder), runs, dates(F.col("target_date")))


def task_retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Retried and failed task instances and the highest attempt per DAG task."""
    configure(spark)
    return R.task_retry_report(current_task_instances(spark, folder))


def task_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of durations per DAG task."""
    configure(spark)
    return R.task_duration_percentiles(current_task_instances(spark, folder))


def dag_run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Finished DAG runs per DAG with success count and durations."""
    configure(spark)
    return R.dag_run_durations(load(spark, folder, "dag_runs"))


def dag_dependency_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every DAG each DAG waits on, directly or transitively, with the least hops."""
    configure(spark)
    return R.dag_dependency_closure(sensors_of_kind(spark, folder, "external_task"))


def deferral_savings(spark: SparkSession, folder: str, waiting: Sequence[str] = WAITING_OPERATORS) -> DataFrame:
    """Worker time that tasks of the ``waiting`` operators hold without working, hour by hour."""
    configure(spark)
    return R.slot_time(current_task_instances(spark, folder), F.col("operator").isin(*waiting))


def rerun_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which to recover failed DAG runs and those waiting behind them."""
    configure(spark)
    return R.rerun_plan(load(spark, folder, "dag_runs"), sensors_of_kind(spark, folder, "external_task"))


# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

RETRY_REPORT_SQL = """
WITH cur AS (
  SELECT dag_id, task_id, run_id, map_index,
         arg_max_null({'state': state, 'try': try_number}, (updated_at, ti_id)) AS c
  FROM task_instances GROUP BY 1, 2, 3, 4
)
SELECT dag_id, task_id, COUNT(*) AS n_instances, COUNT(*) FILTER (WHERE c.try > 1) AS n_retried,
       COUNT(*) FILTER (WHERE c.state = 'failed') AS n_failed, MAX(c.try) AS max_try
FROM cur GROUP BY 1, 2
"""

RUN_DURATIONS_SQL = """
SELECT dag_id, COUNT(*) AS n_finished, COUNT(*) FILTER (WHERE state = 'success') AS n_success,
       AVG(date_diff('microsecond', start_date, end_date) / 1e6) AS mean_duration_s,
       MAX(date_diff('microsecond', start_date, end_date) / 1e6) AS max_duration_s
FROM (SELECT DISTINCT ON (dag_run_id) * FROM dag_runs)
WHERE start_date IS NOT NULL AND end_date IS NOT NULL
GROUP BY dag_id
"""


def pool_peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """The most task instances each scheduler pool ran at once, and when."""
    configure(spark)
    return R.pool_peak_concurrency(current_task_instances(spark, folder))

_GATE_STATUS = """CASE WHEN n_failed > 0 THEN 'error' WHEN n > 0 AND n_allowed = n THEN 'success' ELSE 'pending' END"""

EXTERNAL_TASK_GATES_SQL = f"""
WITH s AS (SELECT DISTINCT ON (sensor_id) * FROM sensors WHERE kind = 'external_task' AND external_task_id IS NOT NULL),
cur AS (
  SELECT dag_id, task_id, run_id, map_index, arg_max_null({{'state': state, 'ld': logical_date}}, (updated_at, ti_id)) AS c
  FROM task_instances GROUP BY 1, 2, 3, 4
),
t AS (
  SELECT sensor_id, logical_date - to_seconds(COALESCE(execution_delta_s, 0)) AS target_date, external_dag_id,
         external_task_id, COALESCE(allowed_states, ['success']) AS allowed, COALESCE(failed_states, []::VARCHAR[]) AS failed
  FROM s
),
g AS (
  SELECT t.sensor_id, t.target_date, COUNT(cur.dag_id) AS n,
         COUNT(cur.dag_id) FILTER (WHERE list_contains(t.allowed, cur.c.state)) AS n_allowed,
         COUNT(cur.dag_id) FILTER (WHERE list_contains(t.failed, cur.c.state)) AS n_failed
  FROM t LEFT JOIN cur
    ON cur.dag_id = t.external_dag_id AND cur.task_id = t.external_task_id AND cur.c.ld = t.target_date
  GROUP BY 1, 2
)
SELECT sensor_id, target_date, n AS n_instances, n_allowed, n_failed, {_GATE_STATUS} AS status FROM g
"""

EXTERNAL_DAG_GATES_SQL = f"""
WITH s AS (SELECT DISTINCT ON (sensor_id) * FROM sensors WHERE kind = 'external_task' AND external_task_id IS NULL),
r AS (SELECT DISTINCT * FROM dag_runs),
t AS (
  SELECT sensor_id, logical_date - to_seconds(COALESCE(execution_delta_s, 0)) AS target_date, external_dag_id,
         COALESCE(allowed_states, ['success']) AS allowed, COALESCE(failed_states, []::VARCHAR[]) AS failed
  FROM s
),
g AS (
  SELECT t.sensor_id, t.target_date, COUNT(r.dag_id) AS n,
         COUNT(r.dag_id) FILTER (WHERE list_contains(t.allowed, r.state)) AS n_allowed,
         COUNT(r.dag_id) FILTER (WHERE list_contains(t.failed, r.state)) AS n_failed
  FROM t LEFT JOIN r ON r.dag_id = t.external_dag_id AND r.logical_date = t.target_date
  GROUP BY 1, 2
)
SELECT sensor_id, target_date, n AS n_runs, n_allowed, n_failed, {_GATE_STATUS} AS status FROM g
"""

SLOT_TIME_SQL = f"""
WITH c AS (
  SELECT DISTINCT ON (dag_id, task_id, run_id, map_index) * FROM task_instances
  ORDER BY dag_id, task_id, run_id, map_index, updated_at DESC, ti_id DESC
),
h AS (
  SELECT *, unnest(generate_series(date_trunc('hour', start_date), date_trunc('hour', end_date - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour
  FROM c WHERE end_date > start_date
),
t AS (
  SELECT pool, hour, dag_id, epoch_us(least(end_date, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(start_date, hour)) AS held,
         CASE WHEN operator IN {WAITING_OPERATORS} THEN held ELSE 0 END AS waiting
  FROM h
),
d AS (SELECT pool, hour, dag_id, SUM(held) AS held, SUM(waiting) AS waiting FROM t GROUP BY 1, 2, 3)
SELECT pool, hour, CAST(SUM(held) AS BIGINT) AS held_us, CAST(SUM(waiting) AS BIGINT) AS waiting_us,
       arg_min(dag_id, (-waiting, dag_id)) FILTER (WHERE waiting > 0) AS top_dag_id
FROM d GROUP BY 1, 2
"""
