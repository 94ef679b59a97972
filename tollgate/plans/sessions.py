"""Upload-session jobs over storage change notifications."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import sessions as S
from tollgate.plans.objects import sensors_of_kind
from tollgate.session import configure, work_dir
from tollgate.sources import publishing
from tollgate.sources.sinks import write_partitioned
from tollgate.sources.tables import load

# The moment the verdicts are judged at: the end of the observed period.
AS_OF = dt.datetime(2026, 3, 29, tzinfo=dt.timezone.utc)
NORMALIZED_COLS = ["event_id", "event_time", "bucket", "key", "scope", "op", "size", "sequencer"]


def normalized_events(spark: SparkSession, folder: str) -> DataFrame:
    return S.normalize_object_events(load(spark, folder, "object_events"))[0]


def normalize_object_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean put/delete events written by UTC day, with unknown events quarantined."""
    configure(spark)
    out = out or work_dir(spark, "normalize_object_events")
    good, bad = S.normalize_object_events(load(spark, folder, "object_events"))
    bad.write.mode("append").parquet(f"{out}/quarantine")
    write_partitioned(good.withColumn("ds", F.to_date("event_time")), f"{out}/events", ["ds"], order=["event_time", "event_id"])
    return spark.read.schema(good.schema.add("ds", "date")).parquet(f"{out}/events").select(*NORMALIZED_COLS)


def upload_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each upload folder, ended by an hour without change."""
    configure(spark)
    return S.upload_sessions(normalized_events(spark, folder), period_s=3600, min_objects=1, allow_delete=True, as_of=AS_OF)


def keys_unchanged_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each upload folder by its number of keys alone, looked at every minute."""
    configure(spark)
    return S.count_sessions(normalized_events(spark, folder), period_s=3600, min_objects=1, as_of=AS_OF)


def upload_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Upload-session sensors: when each folder's key set has stopped changing."""
    configure(spark)
    return S.upload_gates(sensors_of_kind(spark, folder, "upload_session"), normalized_events(spark, folder), AS_OF)


def upload_manifests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store what each finished upload changed, and return all stored manifests.

    A run replaces the manifests of each upload folder together, or none of them.
    """
    configure(spark)
    out = out or work_dir(spark, "upload_manifests")
    events = normalized_events(spark, folder)
    sessions = S.upload_sessions(events, period_s=3600, min_objects=1, allow_delete=True, as_of=AS_OF)
    manifests, by = S.upload_manifests(events, sessions), ["bucket", "scope"]
    staged = publishing.stage(manifests, out, ["bucket"], order=["scope", "session_no", "key"])
    publishing.publish(staged.select(*by, "run", F.lit(True).alias("accepted")).dropDuplicates(), out, by)
    return publishing.published(spark, out, manifests.schema, by)


# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the tests.

UPLOAD_SESSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, event_time, bucket, key, regexp_extract(key, '(?s)^(.*/)', 1) AS scope,
         CASE WHEN starts_with(event_name, 'ObjectCreated:') THEN 'put'
              WHEN starts_with(event_name, 'ObjectRemoved:') THEN 'delete' END AS op,
         size, sequencer
  FROM object_events WHERE event_time IS NOT NULL AND bucket IS NOT NULL AND key IS NOT NULL
),
k AS (
  SELECT *, COALESCE(lag(op) OVER (PARTITION BY bucket, scope, key ORDER BY event_time, sequencer, event_id) = 'put',
                     FALSE) AS was
  FROM e WHERE op IS NOT NULL
),
ch AS (
  SELECT * FROM (
    SELECT *, CASE WHEN op = 'put' AND NOT was THEN 1 WHEN op = 'delete' AND was THEN -1 END AS delta FROM k
  ) WHERE delta IS NOT NULL
),
g AS (
  SELECT *,
         CASE WHEN lag(event_time) OVER (PARTITION BY bucket, scope ORDER BY event_time, sequencer, event_id) IS NULL
                OR date_diff('microsecond',
                             lag(event_time) OVER (PARTITION BY bucket, scope ORDER BY event_time, sequencer, event_id),
                             event_time) > 3600000000
              THEN 1 ELSE 0 END AS nw,
         SUM(delta) OVER (PARTITION BY bucket, scope ORDER BY event_time, sequencer, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_after
  FROM ch
),
s AS (
  SELECT *, SUM(nw) OVER (PARTITION BY bucket, scope ORDER BY event_time, sequencer, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM g
),
agg AS (
  SELECT bucket, scope, CAST(session_no AS INT) AS session_no, MIN(event_time) AS started_at,
         MAX(event_time) AS last_change_at, COUNT(*) AS n_changes,
         arg_max(n_after, (event_time, sequencer, event_id)) AS n_objects
  FROM s GROUP BY 1, 2, 3
)
SELECT bucket, scope, session_no, started_at, last_change_at, last_change_at + INTERVAL 3600 SECOND AS ends_at,
       n_changes, n_objects,
       CASE WHEN last_change_at + INTERVAL 3600 SECOND > TIMESTAMPTZ '2026-03-29 00:00:00+00' THEN 'pending'
            WHEN n_objects >= 1 THEN 'success' ELSE 'error' END AS status
FROM agg
"""
