"""Object-store jobs: readiness gates per sensor kind and listing analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import objects as O
from tollgate.session import configure
from tollgate.sources.tables import load


def sensors_of_kind(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Sensor rows of one kind, one row per sensor id."""
    return load(spark, folder, "sensors").filter(F.col("kind") == kind).dropDuplicates(["sensor_id"])


def current_objects(spark: SparkSession, folder: str) -> DataFrame:
    return O.current_objects(load(spark, folder, "object_listing"))


def _gate(spark: SparkSession, folder: str, kind: str, gate) -> DataFrame:
    configure(spark)
    return gate(sensors_of_kind(spark, folder, kind), current_objects(spark, folder))


def key_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-key sensors: all expected keys must be in the current listing."""
    return _gate(spark, folder, "s3_key", O.key_gates)


def wildcard_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Wildcard sensors: each shell-style pattern must match a current key."""
    return _gate(spark, folder, "s3_key_wildcard", O.wildcard_gates)


def glob_gates(spark: SparkSession, folder: str) -> DataFrame:
    """File sensors: each path glob must match a current file or a directory holding one."""
    return _gate(spark, folder, "file", O.glob_gates)


def prefix_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix sensors: some current key must start with each prefix."""
    return _gate(spark, folder, "prefix", O.prefix_gates)


def folder_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Folder sensors: the folder must exist one level below its parent."""
    return _gate(spark, folder, "s3_prefix", O.folder_gates)


def size_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Size sensors: a size condition over matched objects, with any or all."""
    return _gate(spark, folder, "s3_key_size", O.size_gates)


def nothing_after_marker(matches: DataFrame, by: list[str]) -> DataFrame:
    """Holds when a ``_SUCCESS`` marker is among the matches and none was modified after the newest one."""
    is_marker = F.substring_index("key", "/", -1) == "_SUCCESS"
    markers = matches.filter(is_marker).groupBy(*by).agg(F.max("last_modified").alias("marker_at"))
    later = matches.join(markers, by).groupBy(*by, "marker_at").agg(F.count_if(F.col("last_modified") > F.col("marker_at")).alias("n_later"))
    return later.withColumn("holds", F.col("n_later") == 0)


def drop_complete_gates(spark: SparkSession, folder: str, condition=nothing_after_marker) -> DataFrame:
    """Size sensors judged by a condition of the user's on all their matches: by default, that a drop is complete."""
    return _gate(spark, folder, "s3_key_size", lambda sensors, objects: O.condition_gates(sensors, objects, condition))


def update_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Update sensors: the object must be modified after the run's cutoff."""
    return _gate(spark, folder, "object_update", O.update_gates)


def sftp_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Remote-directory sensors: first matching name in sorted order, and fresh."""
    return _gate(spark, folder, "sftp", O.sftp_gates)


def listing_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys added and deleted between consecutive listings of each prefix."""
    configure(spark)
    return O.listing_diff(load(spark, folder, "object_listing"))


def listing_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose etag or size changed between consecutive listings."""
    configure(spark)
    return O.listing_rewrites(load(spark, folder, "object_listing"))


def keys_unchanged_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing judged by object count: pending while it moves, success after an idle hour."""
    configure(spark)
    return O.keys_unchanged_polls(load(spark, folder, "object_listing"), period_s=3600, min_objects=1)


def common_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Folders one level below each listed prefix, with the keys beneath each."""
    configure(spark)
    return O.common_prefixes(load(spark, folder, "object_listing"))


def prefix_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Size, count and newest-object age per prefix from its latest listing."""
    configure(spark)
    return O.prefix_freshness(load(spark, folder, "object_listing"))


def distinct_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Events and estimated distinct keys per bucket of the change notifications."""
    configure(spark)
    return O.distinct_keys_approx(load(spark, folder, "object_events"))


# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

_LATEST_LISTING = """latest AS (
  SELECT bucket, prefix, arg_max(listing_id, (listed_at, listing_id)) AS listing_id FROM object_listing GROUP BY 1, 2
)"""

PREFIX_FRESHNESS_SQL = f"""
WITH {_LATEST_LISTING},
rows_ AS (SELECT DISTINCT ON (o.listing_id, o.key) o.* FROM object_listing o JOIN latest l USING (listing_id))
SELECT bucket, prefix, listing_id, listed_at, COUNT(*) AS n_objects, COALESCE(SUM(size), 0) AS total_bytes,
       MAX(last_modified) AS newest_modified,
       date_diff('microsecond', MAX(last_modified), listed_at) / 1e6 AS age_s
FROM rows_ GROUP BY 1, 2, 3, 4
"""

COMMON_PREFIXES_SQL = f"""
WITH {_LATEST_LISTING},
rows_ AS (SELECT DISTINCT o.bucket, o.prefix, o.key FROM object_listing o JOIN latest l USING (listing_id)),
rest AS (SELECT bucket, prefix, key, substr(key, length(prefix) + 1) AS r FROM rows_ WHERE starts_with(key, prefix))
SELECT bucket, prefix, prefix || split_part(r, '/', 1) || '/' AS folder, COUNT(DISTINCT key) AS n_keys
FROM rest WHERE contains(r, '/') GROUP BY 1, 2, 3
"""

LISTING_DIFF_SQL = """
WITH heads AS (SELECT DISTINCT bucket, prefix, listing_id, listed_at FROM object_listing),
ord AS (SELECT *, lag(listing_id) OVER (PARTITION BY bucket, prefix ORDER BY listed_at, listing_id) AS prev_id FROM heads),
keys AS (SELECT DISTINCT listing_id, key FROM object_listing)
SELECT o.bucket, o.prefix, o.listing_id, k.key, 'added' AS change
FROM ord o JOIN keys k ON k.listing_id = o.listing_id
WHERE o.prev_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keys p WHERE p.listing_id = o.prev_id AND p.key = k.key)
UNION ALL
SELECT o.bucket, o.prefix, o.listing_id, p.key, 'deleted'
FROM ord o JOIN keys p ON p.listing_id = o.prev_id
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.listing_id = o.listing_id AND k.key = p.key)
"""

KEYS_UNCHANGED_POLLS_SQL = """
WITH c AS (
  SELECT bucket, prefix, listing_id, listed_at, COUNT(DISTINCT key) AS n_keys FROM object_listing GROUP BY 1, 2, 3, 4
),
s AS (
  SELECT *, n_keys <> COALESCE(lag(n_keys) OVER (PARTITION BY bucket, prefix ORDER BY listed_at, listing_id), 0) AS is_change
  FROM c
),
t AS (
  SELECT *, MAX(CASE WHEN is_change THEN listed_at END) OVER w AS last_change_at, MIN(listed_at) OVER w AS first_at
  FROM s WINDOW w AS (PARTITION BY bucket, prefix ORDER BY listed_at, listing_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT bucket, prefix, listing_id, n_keys, last_change_at,
       CASE WHEN is_change THEN 'pending'
            WHEN date_diff('microsecond', COALESCE(last_change_at, first_at), listed_at) >= 3600e6 AND n_keys >= 1 THEN 'success'
            WHEN date_diff('microsecond', COALESCE(last_change_at, first_at), listed_at) >= 3600e6 THEN 'error'
            ELSE 'pending' END AS status
FROM t
"""

KEY_GATES_SQL = f"""
WITH {_LATEST_LISTING},
cur AS (SELECT DISTINCT o.bucket, o.key FROM object_listing o JOIN latest l USING (listing_id)),
s AS (SELECT DISTINCT ON (sensor_id) sensor_id, bucket, targets FROM sensors WHERE kind = 's3_key'),
t AS (
  SELECT DISTINCT sensor_id,
         CASE WHEN starts_with(x, 's3://') THEN NULLIF(split_part(substr(x, 6), '/', 1), '') ELSE bucket END AS tb,
         CASE WHEN starts_with(x, 's3://')
              THEN CASE WHEN contains(substr(x, 6), '/') THEN substr(substr(x, 6), strpos(substr(x, 6), '/') + 1) ELSE '' END
              ELSE x END AS tk
  FROM s, unnest(targets) AS u(x)
),
per AS (
  SELECT t.sensor_id, COUNT(*) AS n_expected, COUNT(cur.key) AS n_found,
         COUNT(*) FILTER (WHERE tb IS NULL OR tk IS NULL) AS n_bad
  FROM t LEFT JOIN cur ON cur.bucket = t.tb AND cur.key = t.tk GROUP BY 1
)
SELECT s.sensor_id, CAST(COALESCE(n_expected, 0) AS INT) AS n_expected, CAST(COALESCE(n_found, 0) AS INT) AS n_found,
       CASE WHEN targets IS NULL OR len(targets) = 0 OR n_bad > 0 THEN 'error'
            WHEN n_found = n_expected THEN 'success' ELSE 'pending' END AS status
FROM s LEFT JOIN per USING (sensor_id)
"""

PREFIX_GATES_SQL = f"""
WITH {_LATEST_LISTING},
cur AS (SELECT DISTINCT o.bucket, o.key FROM object_listing o JOIN latest l USING (listing_id)),
s AS (SELECT DISTINCT ON (sensor_id) sensor_id, bucket, targets FROM sensors WHERE kind = 'prefix'),
t AS (
  SELECT DISTINCT sensor_id, bucket, x AS prefix FROM s, unnest(targets) AS u(x)
  WHERE x IS NOT NULL AND bucket IS NOT NULL
),
m AS (SELECT t.sensor_id, t.prefix, c.key FROM t JOIN cur c ON c.bucket = t.bucket AND starts_with(c.key, t.prefix)),
per_t AS (
  SELECT t.sensor_id, t.prefix, COUNT(m.key) AS n
  FROM t LEFT JOIN m ON m.sensor_id = t.sensor_id AND m.prefix = t.prefix GROUP BY 1, 2
),
keys AS (SELECT sensor_id, COUNT(DISTINCT key) AS n_matches FROM m GROUP BY 1),
least_t AS (SELECT sensor_id, MIN(n) AS least FROM per_t GROUP BY 1)
SELECT s.sensor_id, COALESCE(n_matches, 0) AS n_matches,
       CASE WHEN targets IS NULL OR len(targets) = 0 OR bucket IS NULL THEN 'error'
            WHEN least > 0 THEN 'success' ELSE 'pending' END AS status
FROM s LEFT JOIN keys USING (sensor_id) LEFT JOIN least_t USING (sensor_id)
"""

UPDATE_GATES_SQL = f"""
WITH {_LATEST_LISTING},
rows_ AS (SELECT o.* FROM object_listing o JOIN latest l USING (listing_id)),
cur AS (
  SELECT bucket, key, arg_max_null(last_modified, (listed_at, listing_id)) AS last_modified FROM rows_ GROUP BY 1, 2
),
s AS (
  SELECT DISTINCT ON (sensor_id) sensor_id, bucket, targets[1] AS key,
         logical_date + to_seconds(schedule_interval_s) AS cutoff
  FROM sensors WHERE kind = 'object_update'
)
SELECT s.sensor_id, s.cutoff, c.last_modified,
       CASE WHEN s.bucket IS NULL OR s.key IS NULL OR c.last_modified IS NULL THEN 'error'
            WHEN c.last_modified > s.cutoff THEN 'success' ELSE 'pending' END AS status
FROM s LEFT JOIN cur c ON c.bucket = s.bucket AND c.key = s.key
"""

FOLDER_GATES_SQL = f"""
WITH {_LATEST_LISTING},
cur AS (SELECT DISTINCT o.bucket, o.key FROM object_listing o JOIN latest l USING (listing_id)),
s AS (
  SELECT DISTINCT ON (sensor_id) sensor_id, bucket, targets, COALESCE(delimiter, '/') AS d
  FROM sensors WHERE kind = 's3_prefix'
),
t AS (
  SELECT DISTINCT sensor_id, bucket,
         CASE WHEN length(d) > 0 AND suffix(x, d) THEN substr(x, 1, length(x) - length(d)) ELSE x END || d AS folder
  FROM s, unnest(targets) AS u(x) WHERE x IS NOT NULL AND bucket IS NOT NULL
),
per_t AS (
  SELECT t.sensor_id, t.folder, COUNT(c.key) AS n
  FROM t LEFT JOIN cur c ON c.bucket = t.bucket AND starts_with(c.key, t.folder) GROUP BY 1, 2
),
least_t AS (SELECT sensor_id, MIN(n) AS least FROM per_t GROUP BY 1)
SELECT s.sensor_id,
       CASE WHEN targets IS NULL OR len(targets) = 0 OR bucket IS NULL THEN 'error'
            WHEN least > 0 THEN 'success' ELSE 'pending' END AS status
FROM s LEFT JOIN least_t USING (sensor_id)
"""
