"""A keyed store of task values: latest write per key, spilling of large values, versioned
publishing, merges and lookups.

Parquet has no in-place update, so every merge writes a new version folder next to the old
ones and never over its input. One writer per store is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.sources import storage

STORE_KEY = ["dag_id", "task_id", "run_id", "map_index", "key"]
WRITE_ORDER = ["written_at", "write_id"]
# Largest value kept inline, exclusive: 16 MiB of UTF-8 text.
INLINE_LIMIT_BYTES = 16_777_216


def winners(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one greatest in ``order``. The max combines map-side, so a key with
    many writes never gathers them in one task."""
    rest = [c for c in rows.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("w")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"w.{c}").alias(c) for c in [*order, *rest]]).select(
        *rows.columns
    )


def merge_into(current: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Upsert ``updates`` into ``current`` on ``keys``.

    With ``order`` the newest row per key wins whichever side it is on, so merging again or in
    another order changes nothing. Without it an update replaces the stored row and several
    updates of one key must already be resolved.
    """
    updates = updates.select(*current.columns)
    if order:
        return winners(current.unionByName(updates), keys, order)
    kept = current.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates)


def next_version(spark: SparkSession, root: str) -> str:
    """Path of the next version folder ``v=NNNNNN`` under ``root``."""
    nums = [int(d[2:]) for d in storage.list_dirs(spark, root) if d.startswith("v=") and d[2:].isdigit()]
    return f"{root}/v={(max(nums) + 1 if nums else 1):06d}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    nums = [int(d[2:]) for d in storage.list_dirs(spark, root) if d.startswith("v=") and d[2:].isdigit()]
    return f"{root}/v={max(nums):06d}" if nums else None


def publish_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version of the store at ``root`` and return it read back."""
    spark = df.sparkSession
    path = next_version(spark, root)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spill_values(rows: DataFrame, side_path: str, id_col: str, limit: int = INLINE_LIMIT_BYTES) -> DataFrame:
    """Keep each value inline when its UTF-8 size is below ``limit``; otherwise write it to a
    side dataset at ``side_path`` and keep a pointer ``side_path#id``.

    Adds ``value_bytes``, ``spilled``, ``inline_value`` and ``pointer``. A null value is inline.
    """
    sized = rows.withColumn("value_bytes", F.octet_length("value").cast("long"))
    sized = sized.withColumn("spilled", F.coalesce(F.col("value_bytes") >= limit, F.lit(False)))
    pointer = F.concat(F.lit(side_path + "#"), F.col(id_col).cast("string"))
    sized.filter("spilled").select(pointer.alias("pointer"), "value").write.mode("errorifexists").parquet(side_path)
    return sized.withColumn("inline_value", F.when(~F.col("spilled"), F.col("value"))).withColumn(
        "pointer", F.when(F.col("spilled"), pointer)
    )


def resolve_pointers(spark: SparkSession, rows: DataFrame, side_paths: Sequence[str]) -> DataFrame:
    """Replace each spilled row's value with the exact text its pointer names."""
    if not side_paths:
        return rows.withColumn("value", F.col("inline_value"))
    side = spark.read.schema("pointer STRING, value STRING").parquet(*side_paths).withColumnRenamed("value", "__spilled")
    j = rows.join(side, "pointer", "left")
    return j.withColumn("value", F.coalesce(F.col("inline_value"), F.col("__spilled"))).drop("__spilled")


def store_rows(writes: DataFrame, side_path: str, limit: int = INLINE_LIMIT_BYTES) -> DataFrame:
    """The store: the winning write per key, with large values spilled."""
    won = winners(writes, STORE_KEY, WRITE_ORDER)
    spilled = spill_values(won, side_path, "write_id", limit)
    return spilled.select(
        *STORE_KEY, F.col("inline_value").alias("value"), "value_bytes", "spilled", "pointer", "write_id", "written_at"
    )


def lookup_values(requests: DataFrame, store: DataFrame, spark: SparkSession, side_paths: Sequence[str]) -> DataFrame:
    """Resolve each request on all five key parts; ``found`` says whether the key is stored."""
    s = store.select(*STORE_KEY, F.col("value").alias("inline_value"), "pointer", F.lit(True).alias("found"))
    j = requests.join(s, STORE_KEY, "left")
    j = resolve_pointers(spark, j, side_paths)
    return j.select(
        "dag_id", "task_id", "run_id", "map_index", F.coalesce("found", F.lit(False)).alias("found"), "value"
    )


def size_report(writes: DataFrame, store: DataFrame) -> DataFrame:
    """Per DAG: stored keys, total and largest winning value sizes, and rewrites."""
    per_store = store.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum("value_bytes").cast("long").alias("total_bytes"),
        F.max("value_bytes").cast("long").alias("max_bytes"),
    )
    per_writes = writes.groupBy("dag_id").agg(F.count(F.lit(1)).alias("n_writes"))
    return per_store.join(per_writes, "dag_id").select(
        "dag_id", "n_keys", "total_bytes", "max_bytes", (F.col("n_writes") - F.col("n_keys")).alias("n_rewrites")
    )
