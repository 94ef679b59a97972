"""One job over every sensor: each kind's gate evaluated against its inputs, one verdict per
sensor, written as a table partitioned by kind; plus the per-run rollup and timeout report.

All gates are unioned into a single plan over shared inputs: the current objects and the current
task-instance state are computed and stored once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.verdict import ERROR, SUCCESS
from tollgate.operators import history
from tollgate.operators import objects as O
from tollgate.operators import partitions as PT
from tollgate.operators import runs as R
from tollgate.operators import sessions as S
from tollgate.session import configure, work_dir
from tollgate.sources.tables import load

AS_OF = dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc)
VERDICT_DDL = "sensor_id BIGINT, dag_id STRING, task_id STRING, status STRING, kind STRING"


def _deadline() -> Column:
    """A sensor's run start plus its timeout."""
    secs = F.col("schedule_interval_s").cast("double") + F.col("timeout_s")
    return F.col("logical_date") + F.make_dt_interval(secs=secs)


def sensor_verdicts(spark: SparkSession, folder: str, as_of=AS_OF, due_by: dt.datetime | None = None) -> DataFrame:
    """``sensor_id, dag_id, task_id, kind, status`` for every distinct sensor, or those due by a time.

    The current objects and task instances are stored once, as most gates read them.
    """
    sensors = load(spark, folder, "sensors").dropDuplicates(["sensor_id"])
    if due_by is not None:
        sensors = sensors.filter(_deadline() <= F.lit(due_by))
    listing = load(spark, folder, "object_listing")
    current = O.current_objects(listing).checkpoint()
    partitions = load(spark, folder, "metastore_partitions")
    catalog = load(spark, folder, "catalog_columns")
    ti = R.current_task_instances(load(spark, folder, "task_instances")).checkpoint()
    runs = load(spark, folder, "dag_runs")
    events = S.normalize_object_events(load(spark, folder, "object_events"))[0]

    def kind(k: str) -> DataFrame:
        return sensors.filter(F.col("kind") == k)

    ext = kind("external_task")
    gates = [
        O.key_gates(kind("s3_key"), current),
        O.wildcard_gates(kind("s3_key_wildcard"), current),
        O.glob_gates(kind("file"), current),
        O.prefix_gates(kind("prefix"), current),
        O.folder_gates(kind("s3_prefix"), current),
        O.size_gates(kind("s3_key_size"), current),
        O.update_gates(kind("object_update"), current),
        O.sftp_gates(kind("sftp"), current),
        S.upload_gates(kind("upload_session"), events, as_of),
        PT.partition_gates(kind("hive_partition"), partitions, catalog),
        PT.named_partition_gates(kind("named_partition"), partitions),
        PT.table_exists_gates(kind("table_exists"), catalog),
        R.task_dependency_gates(ext.filter(F.col("external_task_id").isNotNull()), ti),
        R.dag_dependency_gates(ext.filter(F.col("external_task_id").isNull()), runs),
    ]
    verdicts = gates[0].select("sensor_id", "status")
    for g in gates[1:]:
        verdicts = verdicts.unionByName(g.select("sensor_id", "status"))
    out = sensors.select("sensor_id", "dag_id", "task_id", "kind", "logical_date", "schedule_interval_s", "timeout_s")
    out = out.join(verdicts, "sensor_id", "left")
    return out.withColumn("status", F.coalesce(F.col("status"), F.lit(ERROR)))


def readiness_sweep(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Evaluate every sensor and write the verdicts partitioned by kind, replacing the last run."""
    configure(spark)
    out = out or work_dir(spark, "readiness_sweep")
    v = sensor_verdicts(spark, folder).select("sensor_id", "dag_id", "task_id", "status", "kind")
    (
        v.repartitionByRange("kind", "sensor_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("kind").parquet(out)
    )
    return spark.read.schema(VERDICT_DDL).parquet(out).select("sensor_id", "dag_id", "task_id", "kind", "status")


def dag_readiness_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor verdicts rolled up per DAG run: error if any errs, success if all pass."""
    configure(spark)
    v = sensor_verdicts(spark, folder)
    per = v.groupBy("dag_id", "logical_date").agg(
        F.count(F.lit(1)).alias("n_sensors"),
        F.count_if(F.col("status") == "success").alias("n_success"),
        F.count_if(F.col("status") == "pending").alias("n_pending"),
        F.count_if(F.col("status") == "error").alias("n_error"),
    )
    status = (
        F.when(F.col("n_error") > 0, F.lit(ERROR))
        .when(F.col("n_success") == F.col("n_sensors"), F.lit(SUCCESS))
        .otherwise(F.lit("pending"))
    )
    return per.withColumn("status", status)


def sensor_timeouts(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Sensors not yet successful whose deadline, run start plus timeout, has passed."""
    configure(spark)
    v = sensor_verdicts(spark, folder, as_of, due_by=as_of)
    return v.withColumn("deadline", _deadline()).filter(F.col("status") != SUCCESS).select("sensor_id", "dag_id", "task_id", "kind", "deadline", "status")


def daily_sweeps(first: dt.date, last: dt.date) -> history.Sweeps:
    """One sweep at 00:00 UTC of each day, both days included."""
    start = dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc)
    return history.Sweeps([start + dt.timedelta(days=i) for i in range((last - first).days + 1)])


def gate_history(spark: SparkSession, folder: str, first: dt.date = dt.date(2026, 3, 2), last: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """When each sensor first became ready in a month of daily sweeps, and how long its run had waited."""
    configure(spark)
    names = ("object_listing", "object_events", "metastore_partitions", "catalog_columns", "task_instances", "dag_runs")
    sensors, sweeps = load(spark, folder, "sensors").dropDuplicates(["sensor_id"]), daily_sweeps(first, last)
    open_ = history.open_sweeps(sensors, *[load(spark, folder, name) for name in names], sweeps)
    return history.first_ready(sensors, open_, sweeps)
