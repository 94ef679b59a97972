"""Metastore jobs: partition inventory, missing days, and partition and table gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import partitions as PT
from tollgate.plans.objects import sensors_of_kind
from tollgate.session import configure
from tollgate.sources.tables import load


def partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every partition name parsed into ordered keys and decoded values."""
    configure(spark)
    return PT.partition_inventory(load(spark, folder, "metastore_partitions"))


def partition_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days missing between each day-partitioned table's first and last day."""
    configure(spark)
    return PT.partition_gaps(load(spark, folder, "metastore_partitions"))


def stale_partitions(spark: SparkSession, folder: str, as_of: str = "2026-03-29T00:00:00Z") -> DataFrame:
    """Tables whose next daily partition is overdue, judged by how late each table's usually arrive."""
    configure(spark)
    return PT.stale_partitions(load(spark, folder, "metastore_partitions"), as_of)


def partition_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Partition sensors: some partition of the table agrees with the spec."""
    configure(spark)
    return PT.partition_gates(
        sensors_of_kind(spark, folder, "hive_partition"),
        load(spark, folder, "metastore_partitions"),
        load(spark, folder, "catalog_columns"),
    )


def named_partition_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Named-partition sensors: every fully named partition exists."""
    configure(spark)
    return PT.named_partition_gates(
        sensors_of_kind(spark, folder, "named_partition"), load(spark, folder, "metastore_partitions")
    )


def table_exists_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Table-existence sensors: the fully qualified table is in the catalog."""
    configure(spark)
    return PT.table_exists_gates(sensors_of_kind(spark, folder, "table_exists"), load(spark, folder, "catalog_columns"))


# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

TABLE_EXISTS_GATES_SQL = """
WITH s AS (SELECT DISTINCT ON (sensor_id) sensor_id, targets FROM sensors WHERE kind = 'table_exists'),
p AS (SELECT sensor_id, targets, string_split(targets[1], '.') AS parts FROM s)
SELECT sensor_id,
       CASE WHEN targets IS NULL OR len(targets) = 0 OR parts IS NULL OR len(parts) <> 3 OR list_contains(parts, '')
            THEN 'error'
            WHEN EXISTS (SELECT 1 FROM catalog_columns c
                         WHERE c.table_catalog = parts[1] AND c.table_schema = parts[2] AND c.table_name = parts[3])
            THEN 'success' ELSE 'pending' END AS status
FROM p
"""

PARTITION_GAPS_SQL = r"""
WITH p AS (SELECT DISTINCT * FROM metastore_partitions),
seg AS (SELECT db_name, table_name, unnest(string_split(partition_name, '/')) AS s FROM p),
kv AS (
  SELECT db_name, table_name, split_part(s, '=', 1) AS k,
         CASE WHEN contains(s, '=') THEN substr(s, strpos(s, '=') + 1) END AS v
  FROM seg
),
days AS (
  SELECT DISTINCT db_name, table_name, TRY_CAST(v AS DATE) AS day FROM kv
  WHERE k IN ('ds', 'dt') AND regexp_matches(v, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(v AS DATE) IS NOT NULL
),
span AS (SELECT db_name, table_name, MIN(day) AS lo, MAX(day) AS hi FROM days GROUP BY 1, 2),
every AS (
  SELECT db_name, table_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span
)
SELECT e.db_name, e.table_name, e.day AS missing_day
FROM every e ANTI JOIN days d ON d.db_name = e.db_name AND d.table_name = e.table_name AND d.day = e.day
"""

NAMED_PARTITION_GATES_SQL = r"""
WITH s AS (SELECT DISTINCT ON (sensor_id) sensor_id, targets FROM sensors WHERE kind = 'named_partition'),
n AS (SELECT DISTINCT sensor_id, x AS name FROM s, unnest(targets) AS u(x)),
t AS (
  SELECT sensor_id, name, name IS NULL OR strpos(name, '/') = 0 AS malformed,
         split_part(name, '/', 1) AS table_part, substr(name, strpos(name, '/') + 1) AS part
  FROM n
),
q AS (
  SELECT sensor_id, name, malformed,
         CASE WHEN contains(table_part, '.') THEN split_part(table_part, '.', 1) ELSE 'default' END AS db,
         CASE WHEN contains(table_part, '.') THEN substr(table_part, strpos(table_part, '.') + 1) ELSE table_part END AS tbl,
         array_to_string(list_transform(string_split(part, '/'),
                         lambda seg: regexp_replace(seg, '^([^=]*)=''(.*)''$', '\1=\2')), '/') AS pname
  FROM t
),
h AS (
  SELECT q.*, EXISTS (SELECT 1 FROM metastore_partitions m
                      WHERE m.db_name = q.db AND m.table_name = q.tbl AND m.partition_name = q.pname) AS present
  FROM q
),
per AS (
  SELECT sensor_id, COUNT(*) AS n_names, COUNT(*) FILTER (WHERE present AND NOT malformed) AS n_present,
         bool_or(malformed) AS bad
  FROM h GROUP BY 1
)
SELECT s.sensor_id, CAST(COALESCE(n_names, 0) AS INT) AS n_names, CAST(COALESCE(n_present, 0) AS INT) AS n_present,
       CASE WHEN targets IS NULL OR len(targets) = 0 OR COALESCE(bad, FALSE) THEN 'error'
            WHEN n_present = n_names THEN 'success' ELSE 'pending' END AS status
FROM s LEFT JOIN per USING (sensor_id)
"""

STALE_PARTITIONS_SQL = r"""
WITH seg AS (
  SELECT db_name, table_name, created_at, unnest(string_split(partition_name, '/')) AS s
  FROM metastore_partitions WHERE created_at <= TIMESTAMP '2026-03-29'
), arrivals AS (
  SELECT db_name, table_name, TRY_CAST(substr(s, 4) AS DATE) AS day, MIN(created_at) AS arrived
  FROM seg WHERE regexp_matches(s, '^(ds|dt)=[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(substr(s, 4) AS DATE) IS NOT NULL
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, date_diff('microsecond', CAST(day AS TIMESTAMP), CAST(arrived AS TIMESTAMP)) AS lag,
         ROW_NUMBER() OVER (PARTITION BY db_name, table_name ORDER BY arrived - CAST(day AS TIMESTAMP)) AS place,
         COUNT(*) OVER (PARTITION BY db_name, table_name) AS n_days,
         MAX(day) OVER (PARTITION BY db_name, table_name) AS newest_day
  FROM arrivals
)
SELECT db_name, table_name, n_days, newest_day, lag / 1e6 AS usual_lag_s,
       CAST(newest_day + 1 AS TIMESTAMP) + to_microseconds(lag) AS due_at,
       CASE WHEN CAST(newest_day + 1 AS TIMESTAMP) + to_microseconds(lag) < TIMESTAMP '2026-03-29' THEN 'error' ELSE 'success' END AS status
FROM ranked WHERE place = (9 * n_days + 9) // 10
"""
