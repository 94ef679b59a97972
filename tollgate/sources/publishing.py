"""Tables whose batches are checked before anyone can read them.

A batch is one combination of values of some columns, such as a group's day. Every run writes its
batches to a staging folder of its own. What readers see is decided by a list of batches and the
runs that hold them: publishing writes the next version of that list, so all accepted batches
appear together, whole, and no data is copied. A run replaces the batches it covers: those it
rejects are gone, and other batches stay as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.operators.store import latest_version, publish_version
from tollgate.sources.sinks import write_partitioned


def stage(df: DataFrame, root: str, by: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to staging and read it back, with the ``run`` that holds it."""
    run = uuid.uuid4().hex
    write_partitioned(df, f"{root}/staged/run={run}", by, order)
    return _staged(df.sparkSession, root, df.schema).filter(F.col("run") == run)


def _staged(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).parquet(f"{root}/staged")


def publish(covered: DataFrame, root: str, by: Sequence[str]) -> None:
    """Replace the batches in ``covered`` by those of them that are ``accepted``.

    ``covered`` has the columns ``by``, never null, ``run`` and ``accepted``, once for each batch.
    """
    spark = covered.sparkSession
    listed = covered.filter("accepted").select(*by, "run")
    before = latest_version(spark, f"{root}/published")
    if before:
        earlier = spark.read.schema(listed.schema).parquet(before)
        listed = earlier.join(covered.select(*by), list(by), "left_anti").select(*by, "run").unionByName(listed)
    publish_version(listed, f"{root}/published")


def published(spark: SparkSession, root: str, schema: T.StructType, by: Sequence[str]) -> DataFrame:
    """The rows of all published batches; ``schema`` is that of the rows, with the columns ``by``."""
    rows, version = _staged(spark, root, schema), latest_version(spark, f"{root}/published")
    if version is None:
        return rows.limit(0).drop("run")
    batches = spark.read.schema(T.StructType([*[schema[c] for c in by], T.StructField("run", T.StringType())])).parquet(version)
    return rows.join(batches, [*by, "run"], "left_semi").select(*schema.fieldNames())
