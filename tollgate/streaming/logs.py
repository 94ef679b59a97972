"""Streaming log jobs: exactly-once tailing of every stream, and hourly volume per log group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.sources.schemas import schema
from tollgate.streaming.runner import read_files, run_until_caught_up


def delivered_events(logs: DataFrame) -> DataFrame:
    """Each event once, however late a repeat arrives: the state keeps every delivered id.

    The state is keyed by ``event_id`` and spread over the state-store partitions; on a large
    cluster use the RocksDB state store so it lives on disk.
    """
    return logs.dropDuplicates(["event_id"])


def tail_logs(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Deliver every log event once from a growing folder of export files into ``sink``.

    New streams need no restart: they are just rows in new files. Restarting from
    ``checkpoint`` resumes where the last run stopped, with no event lost or repeated.
    """
    stream = read_files(spark, source, schema("log_events"))
    run_until_caught_up(delivered_events(stream), sink, checkpoint)


def hourly_volume(logs: DataFrame, lateness: str = "48 hours") -> DataFrame:
    """Distinct events per log group in one-hour event-time windows, closed by the watermark."""
    ev = logs.filter(F.col("ts_ms").isNotNull()).withColumn("event_time", F.timestamp_millis("ts_ms"))
    ev = ev.withWatermark("event_time", lateness).dropDuplicates(["event_id", "event_time"])
    counts = ev.groupBy("log_group", F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("n_events"))
    return counts.select("log_group", F.col("window.start").alias("window_start"), "n_events")


def hourly_log_volume(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Append each closed hourly window of log volume to ``sink``."""
    stream = read_files(spark, source, schema("log_events"))
    run_until_caught_up(hourly_volume(stream), sink, checkpoint)
