"""Artifact jobs: each DAG's run frame stored at its keyed path and read back by that path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.session import configure, work_dir
from tollgate.sources import artifacts as A
from tollgate.sources.schemas import schema
from tollgate.sources.tables import load

TASK, RUN = "runs_summary", "manual__export"


def artifact_parquet_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store each DAG's runs as ``dag_id/runs_summary/manual__export/runs.parquet``; read all back."""
    configure(spark)
    root = out or work_dir(spark, "artifact_parquet")
    runs = load(spark, folder, "dag_runs")
    written = A.write_artifacts(runs, root, A.artifact_path(F.col("dag_id"), TASK, RUN, "runs.parquet"))
    written.agg(F.sum("n_rows")).collect()  # every part is written; one row comes back
    return A.read_artifacts(spark, root, f"*/{TASK}/{RUN}/runs.parquet", schema("dag_runs"))


def artifact_json_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store each DAG's runs as gzipped JSON lines with their schema; read back with that schema."""
    configure(spark)
    root = out or work_dir(spark, "artifact_json")
    runs = load(spark, folder, "dag_runs")
    written = A.write_artifacts(runs, root, A.artifact_path(F.col("dag_id"), TASK, RUN, "runs.json.gz"), fmt="json")
    # The aggregate runs every part's write; taking a first row would stop after some of them.
    any_path = written.agg(F.min("artifact_path")).first()[0]
    stored = A.stored_schema(spark, f"{root}/{any_path}") if any_path else schema("dag_runs")
    return A.read_artifacts(spark, root, f"*/{TASK}/{RUN}/runs.json.gz", stored, fmt="json")
