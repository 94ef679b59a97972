"""A current inventory of every bucket, kept from change notifications alone.

The store holds the latest event of each key, deletions included, so that a late notification of
an older change alters nothing. Each micro-batch adds the latest event of the keys it touches.
Every few batches the store is folded into a new version with one row for each key. Which
row of a key is latest depends on the events only: a batch that is written twice, or in another
order, leaves the same inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators.sessions import EVENT_ORDER, normalize_object_events
from tollgate.operators.store import next_version, winners
from tollgate.sources import storage
from tollgate.sources.schemas import schema
from tollgate.streaming.runner import read_files

OBJECT = ["bucket", "key"]
STORED = "bucket STRING, key STRING, event_time TIMESTAMP, sequencer STRING, event_id BIGINT, op STRING, size BIGINT, etag STRING"


def _whole_version(spark: SparkSession, store: str) -> str | None:
    """The newest version that was written to its end."""
    versions = [f"{store}/{d}" for d in storage.list_dirs(spark, store) if d.startswith("v=")]
    return next((v for v in reversed(versions) if storage.exists(spark, f"{v}/_SUCCESS")), None)


def _latest_events(spark: SparkSession, version: str) -> DataFrame:
    return winners(spark.read.schema(STORED).parquet(version), OBJECT, EVENT_ORDER)


def read_inventory(spark: SparkSession, store: str) -> DataFrame:
    """The objects present now, by all notifications stored so far; also while the stream runs."""
    version = _whole_version(spark, store)
    rows = _latest_events(spark, version) if version else spark.createDataFrame([], STORED)
    return rows.filter("op = 'put'").selectExpr("bucket", "key", "size", "etag", "event_time AS modified_at")


def keep_inventory(spark: SparkSession, source: str, store: str, checkpoint: str, fold_every: int = 20) -> None:
    """Bring the inventory at ``store`` up to date with the notifications arriving as files.

    ``fold_every`` is the number of batches after which the store is folded.
    """
    events, _ = normalize_object_events(read_files(spark, source, schema("object_events")), dedupe=False)

    def add(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        version = _whole_version(session, store)
        latest = winners(batch.select(*OBJECT, *EVENT_ORDER, "op", "size", "etag"), OBJECT, EVENT_ORDER)
        latest.write.mode("append").parquet(version or next_version(session, store))
        if version and number % fold_every == fold_every - 1:
            _latest_events(session, version).write.mode("errorifexists").parquet(next_version(session, store))

    query = events.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
