"""Reading raw tables from a folder of Parquet files, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.sources.schemas import DDL, schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; the declared schema is used when there is one."""
    reader = spark.read
    if name in DDL:
        reader = reader.schema(schema(name))
    return reader.parquet(table_path(folder, name))
