"""Lineage jobs over raw warehouse job records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import lineage as LG
from tollgate.session import configure, work_dir
from tollgate.sources.tables import load

EDGE_COLS = ["job_id", "direction", "project_id", "dataset_id", "table_id", "statement_type", "failed"]


def _good(spark: SparkSession, folder: str) -> DataFrame:
    return LG.parse_records(load(spark, folder, "job_records"))[0]


def lineage_extract(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write table-level lineage edges, and quarantine unreadable records with their raw text.

    Both outputs are overwritten, so a rerun on the same records gives the same table.
    """
    configure(spark)
    out = out or work_dir(spark, "lineage_extract")
    good, bad = LG.parse_records(load(spark, folder, "job_records"))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    edges = LG.lineage_edges(good).select(*EDGE_COLS)
    edges.write.mode("overwrite").parquet(f"{out}/edges")
    return spark.read.schema(edges.schema).parquet(f"{out}/edges")


def lineage_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage edges with the catalog's column names, positions and types."""
    configure(spark)
    return LG.lineage_columns(LG.lineage_edges(_good(spark, folder)), load(spark, folder, "catalog_columns"))


def lineage_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every table each written table depends on, with the least hops."""
    configure(spark)
    return LG.lineage_closure(LG.lineage_edges(_good(spark, folder)))


def upstream_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """The stalest table behind each written table, so that an owner sees what holds it back."""
    configure(spark)
    return LG.upstream_freshness(_good(spark, folder), load(spark, folder, "metastore_partitions"))


def table_last_written(spark: SparkSession, folder: str) -> DataFrame:
    """The latest successful writer of each output table."""
    configure(spark)
    return LG.table_last_written(_good(spark, folder))


def job_cost_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Billed bytes and slot time per destination table and day."""
    configure(spark)
    return LG.job_cost_by_table(_good(spark, folder))


def job_critical_path(spark: SparkSession, folder: str) -> DataFrame:
    """How long each job's data took from its source, and how much of that was waiting."""
    configure(spark)
    return LG.critical_paths(_good(spark, folder))


def recurring_query_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of each recurring query over all its runs."""
    configure(spark)
    return LG.recurring_query_cost(_good(spark, folder))


# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

_VALID_RECORDS = """valid AS (
  SELECT DISTINCT ON (jid) record->>'$.jobReference.jobId' AS jid, record
  FROM job_records
  WHERE json_valid(record) AND json_type(record) = 'OBJECT' AND record->>'$.jobReference.jobId' IS NOT NULL
)"""

LINEAGE_EDGES_SQL = f"""
WITH {_VALID_RECORDS},
facts AS (
  SELECT jid, record, record->>'$.statistics.query.statementType' AS statement_type,
         COALESCE(json_type(record->'$.status.errorResult') <> 'NULL', FALSE) AS failed
  FROM valid
),
ins AS (
  SELECT jid AS job_id, 'input' AS direction, t->>'$.projectId' AS project_id, t->>'$.datasetId' AS dataset_id,
         t->>'$.tableId' AS table_id, statement_type, failed
  FROM facts, unnest(CAST(record->'$.statistics.query.referencedTables' AS JSON[])) AS u(t)
),
outs AS (
  SELECT jid, 'output', record->>'$.configuration.query.destinationTable.projectId',
         record->>'$.configuration.query.destinationTable.datasetId',
         record->>'$.configuration.query.destinationTable.tableId', statement_type, failed
  FROM facts WHERE (record->'$.configuration.query.destinationTable') IS NOT NULL
)
SELECT DISTINCT * FROM (SELECT * FROM ins UNION ALL SELECT * FROM outs)
WHERE dataset_id IS NOT NULL AND table_id IS NOT NULL
"""

LAST_WRITTEN_SQL = f"""
WITH {_VALID_RECORDS},
w AS (
  SELECT jid, record->>'$.configuration.query.destinationTable.projectId' AS project_id,
         record->>'$.configuration.query.destinationTable.datasetId' AS dataset_id,
         record->>'$.configuration.query.destinationTable.tableId' AS table_id,
         epoch_ms(CAST(trunc(TRY_CAST(record->>'$.statistics.endTime' AS DOUBLE)) AS BIGINT)) AS end_time
  FROM valid WHERE COALESCE(json_type(record->'$.status.errorResult') = 'NULL', TRUE)
)
SELECT project_id, dataset_id, table_id, COUNT(DISTINCT jid) AS n_jobs,
       arg_max_null(jid, (end_time IS NOT NULL, end_time, jid)) AS last_job_id, MAX(end_time) AS last_end
FROM w WHERE dataset_id IS NOT NULL AND table_id IS NOT NULL
GROUP BY 1, 2, 3
"""

COST_BY_TABLE_SQL = f"""
WITH {_VALID_RECORDS},
c AS (
  SELECT record->>'$.configuration.query.destinationTable.projectId' AS p,
         record->>'$.configuration.query.destinationTable.datasetId' AS d,
         record->>'$.configuration.query.destinationTable.tableId' AS t,
         CAST(epoch_ms(CAST(trunc(TRY_CAST(record->>'$.statistics.creationTime' AS DOUBLE)) AS BIGINT)) AS DATE) AS day,
         TRY_CAST(record->>'$.statistics.query.totalBytesBilled' AS BIGINT) AS b,
         TRY_CAST(record->>'$.statistics.query.totalSlotMs' AS BIGINT) AS s
  FROM valid
)
SELECT CASE WHEN d IS NOT NULL AND t IS NOT NULL THEN p END AS project_id,
       CASE WHEN d IS NOT NULL AND t IS NOT NULL THEN d END AS dataset_id,
       CASE WHEN d IS NOT NULL AND t IS NOT NULL THEN t END AS table_id,
       day, COUNT(*) AS n_jobs, COALESCE(SUM(b), 0) AS bytes_billed, COALESCE(SUM(s), 0) AS slot_ms
FROM c GROUP BY 1, 2, 3, 4
"""
