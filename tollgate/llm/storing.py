"""Storing intermediate tables in the shared folder, so that a lost executor repeats little."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tollgate.session import work_dir

ROWS_PER_PART = 50_000


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed and read in parts of about ``ROWS_PER_PART`` rows.

    Steps of an iteration often leave few rows in as many parts as a shuffle has, and each part
    would write files of its own in every later shuffle.
    """
    stored = df.checkpoint()
    return stored.coalesce(stored.count() // ROWS_PER_PART + 1)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as compressed Parquet and read again, for tables that hold text."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
