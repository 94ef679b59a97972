"""Keyed value-store and current-state jobs: sync, upsert, lookup, size report and spilling."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import runs as R
from tollgate.operators import store as ST
from tollgate.session import configure, work_dir
from tollgate.sources.tables import load

# Writes before this moment form the current store; later writes are the incoming updates.
UPDATE_CUTOFF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
STORE_COLS = [*ST.STORE_KEY, "value", "write_id", "written_at"]
TI_STATE_COLS = ["dag_id", "task_id", "run_id", "map_index", "state", "try_number", "start_date", "end_date", "updated_at"]


def sync_store(spark: SparkSession, writes: DataFrame, root: str, limit: int = ST.INLINE_LIMIT_BYTES) -> tuple[DataFrame, str]:
    """Build the store from ``writes``, spill large values, publish it as a new version.

    Returns the published store and the side dataset holding its spilled values.
    """
    side = f"{root}/spill/{uuid.uuid4().hex}"
    store = ST.store_rows(writes, side, limit)
    return ST.publish_version(store, f"{root}/store"), side


def xcom_store_sync(spark: SparkSession, folder: str, out: str | None = None, limit: int = ST.INLINE_LIMIT_BYTES) -> DataFrame:
    """The keyed store of task values, latest write per key, published as a new version."""
    configure(spark)
    store, _ = sync_store(spark, load(spark, folder, "xcom_values"), out or work_dir(spark, "xcom_store"), limit)
    return store


def xcom_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge later writes into the store built from earlier ones; publish the merged version."""
    configure(spark)
    root = out or work_dir(spark, "xcom_upsert")
    writes = load(spark, folder, "xcom_values").select(*STORE_COLS)
    early = F.col("written_at") < F.lit(UPDATE_CUTOFF)
    current = ST.publish_version(ST.winners(writes.filter(early), ST.STORE_KEY, ST.WRITE_ORDER), root)
    updates = ST.winners(writes.filter(~early | F.col("written_at").isNull()), ST.STORE_KEY, ST.WRITE_ORDER)
    return ST.publish_version(ST.merge_into(current, updates, ST.STORE_KEY), root)


def xcom_lookup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each task instance's return value resolved from the store on all five key parts."""
    configure(spark)
    store, side = sync_store(spark, load(spark, folder, "xcom_values"), out or work_dir(spark, "xcom_lookup"))
    requests = load(spark, folder, "task_instances").select("dag_id", "task_id", "run_id", "map_index").dropDuplicates()
    requests = requests.withColumn("key", F.lit("return_value"))
    return ST.lookup_values(requests, store, spark, [side])


def xcom_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys, value sizes and rewrites per DAG."""
    configure(spark)
    writes = load(spark, folder, "xcom_values")
    won = ST.winners(writes, ST.STORE_KEY, ST.WRITE_ORDER).withColumn("value_bytes", F.octet_length("value"))
    return ST.size_report(writes, won)


def spill_large_values(
    spark: SparkSession, folder: str, out: str | None = None, limit: int = ST.INLINE_LIMIT_BYTES
) -> DataFrame:
    """Every written value kept inline below the limit, else spilled with a pointer."""
    configure(spark)
    side = f"{out or work_dir(spark, 'spill_large_values')}/spill"
    rows = ST.spill_values(load(spark, folder, "xcom_values"), side, "write_id", limit)
    return rows.select("write_id", "value_bytes", "spilled", "inline_value", "pointer")


def task_state_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge task-instance snapshots into a current-state table, one row per task instance.

    Snapshots up to the cutoff form the first version; the rest are merged into a new one.
    The newest snapshot wins on either side, so re-merging or reordering changes nothing.
    """
    configure(spark)
    root = out or work_dir(spark, "task_state")
    snaps = load(spark, folder, "task_instances")
    early = F.col("updated_at") < F.lit(UPDATE_CUTOFF)
    first = ST.publish_version(R.current_task_instances(snaps.filter(early)).select(*TI_STATE_COLS, "ti_id"), root)
    later = R.current_task_instances(snaps.filter(~early)).select(*TI_STATE_COLS, "ti_id")
    merged = ST.merge_into(first, later, R.TASK_INSTANCE_KEY, order=["updated_at", "ti_id"])
    return ST.publish_version(merged, root).select(*TI_STATE_COLS)


# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

XCOM_SIZE_REPORT_SQL = """
WITH w AS (
  SELECT dag_id, task_id, run_id, map_index, key, arg_max_null(value, (written_at, write_id)) AS value
  FROM xcom_values GROUP BY 1, 2, 3, 4, 5
)
SELECT w.dag_id, COUNT(*) AS n_keys, SUM(strlen(value)) AS total_bytes, MAX(strlen(value)) AS max_bytes,
       (SELECT COUNT(*) FROM xcom_values x WHERE x.dag_id = w.dag_id) - COUNT(*) AS n_rewrites
FROM w GROUP BY w.dag_id
"""
