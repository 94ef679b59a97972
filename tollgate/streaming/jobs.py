"""Streaming jobs over folders of arriving files, each writing its verdicts once to a sink."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tollgate.operators.sessions import normalize_object_events
from tollgate.sources.schemas import schema
from tollgate.streaming import stateful
from tollgate.streaming.runner import read_files, run_until_caught_up


def job_outcomes_stream(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Append each job's outcome once, from status polls arriving as files."""
    polls = read_files(spark, source, schema("job_events"))
    run_until_caught_up(stateful.job_outcomes(polls), sink, checkpoint)


def upload_sessions_stream(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Append each upload session's verdict once, from storage notifications arriving as files."""
    raw = read_files(spark, source, schema("object_events"))
    events, _ = normalize_object_events(raw, dedupe=False)
    run_until_caught_up(stateful.upload_sessions(events), sink, checkpoint)


def partition_arrival_stream(spark: SparkSession, source: str, sensors_table: str, sink: str, checkpoint: str) -> None:
    """Append each named-partition gate once, when its last partition arrives."""
    partitions = read_files(spark, source, schema("metastore_partitions"))
    sensors = spark.read.schema(schema("sensors")).parquet(sensors_table)
    sensors = sensors.filter("kind = 'named_partition'").dropDuplicates(["sensor_id"])
    run_until_caught_up(stateful.partition_gates(partitions, sensors), sink, checkpoint)


def key_arrival_stream(spark: SparkSession, source: str, sensors_table: str, sink: str, checkpoint: str) -> None:
    """Append each key or wildcard gate once, when listings arriving as files have shown all its targets."""
    listing = read_files(spark, source, schema("object_listing"))
    sensors = spark.read.schema(schema("sensors")).parquet(sensors_table)
    sensors = sensors.filter("kind in ('s3_key', 's3_key_wildcard')").dropDuplicates(["sensor_id"])
    run_until_caught_up(stateful.key_gates(listing, sensors), sink, checkpoint)
