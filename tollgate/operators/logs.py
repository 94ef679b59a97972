"""Job logs: merging streams, resumable reads with cursors, stream indexes, ingest lag and
validated ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.ordering import number_within

LOG_COLS = ["event_id", "log_group", "log_stream", "ts_ms", "ingestion_ms", "message"]
STREAM = ["log_group", "log_stream"]


def job_name(stream: Column) -> Column:
    """A stream ``job_name/algo-N-epoch`` belongs to ``job_name``; without a slash, to itself."""
    return F.substring_index(stream, "/", 1)


def distinct_events(logs: DataFrame) -> DataFrame:
    """One row per event: repeated deliveries of an event are copies sharing its ``event_id``."""
    return logs.dropDuplicates(["event_id"])


def merged_logs(logs: DataFrame) -> DataFrame:
    """All streams of each job interleaved by timestamp; ties by stream name, then event id."""
    ev = distinct_events(logs).filter(F.col("ts_ms").isNotNull()).withColumn("job_name", job_name(F.col("log_stream")))
    numbered = number_within(ev, ["log_group", "job_name"], ["ts_ms", "log_stream", "event_id"], "position")
    return numbered.select("log_group", "job_name", "position", "log_stream", "event_id", "ts_ms", "message")


def stream_positions(logs: DataFrame) -> DataFrame:
    """Each distinct event with its place in its stream, by timestamp then event id."""
    ev = distinct_events(logs)
    return number_within(ev, STREAM, ["ts_ms", "event_id"], "seq")


def resume_logs(positions: DataFrame, cursors: DataFrame) -> DataFrame:
    """Read each stream from its cursor ``(ts, skip)``: events at or after ``ts``, minus the first
    ``skip`` of them. A stream without a cursor reads from ``(0, 0)``.

    ``positions`` comes from :func:`stream_positions`. The rows at or after ``ts`` are a suffix
    of the stream, so the first ``skip`` of them end at ``first_seq + skip - 1``, where
    ``first_seq`` is the place of the first event at or after ``ts``.
    """
    c = cursors.select(*STREAM, F.col("ts").alias("c_ts"), F.col("skip").alias("c_skip"))
    rows = positions.join(c, STREAM, "left").withColumn("c_ts", F.coalesce("c_ts", F.lit(0))).withColumn(
        "c_skip", F.coalesce("c_skip", F.lit(0))
    )
    after = rows.filter(F.col("ts_ms").isNotNull() & (F.col("ts_ms") >= F.col("c_ts")))
    first = after.groupBy(*STREAM).agg(F.min("seq").alias("first_seq"))
    read = after.join(first, STREAM).withColumn("read_no", F.col("seq") - F.col("first_seq") + 1 - F.col("c_skip"))
    return read.filter(F.col("read_no") >= 1).select(*STREAM, F.col("read_no").cast("long"), "event_id", "ts_ms", "message")


def advance_cursors(cursors: DataFrame, reads: DataFrame) -> DataFrame:
    """The cursor after a read: the last timestamp read, and the events read at it, plus the
    old skip when the timestamp did not move. A stream with nothing read keeps its cursor."""
    per_ts = reads.groupBy(*STREAM, "ts_ms").agg(F.count(F.lit(1)).alias("n"))
    last = per_ts.groupBy(*STREAM).agg(F.max(F.struct("ts_ms", "n")).alias("l"))
    old = cursors.select(*STREAM, F.col("ts").alias("o_ts"), F.col("skip").alias("o_skip"))
    j = old.join(last, STREAM, "full_outer")
    moved = F.col("l").isNotNull()
    same = F.col("l.ts_ms").eqNullSafe(F.col("o_ts"))
    ts = F.when(moved, F.col("l.ts_ms")).otherwise(F.col("o_ts"))
    skip = F.when(moved & same, F.col("l.n") + F.coalesce("o_skip", F.lit(0))).when(moved, F.col("l.n")).otherwise(
        F.col("o_skip")
    )
    return j.select(*STREAM, ts.cast("long").alias("ts"), skip.cast("long").alias("skip"))


def job_log_streams(logs: DataFrame) -> DataFrame:
    """Streams of each job ranked by name, with first and last event times and counts."""
    per = distinct_events(logs).groupBy(*STREAM).agg(
        F.min("ts_ms").alias("first_ts"), F.max("ts_ms").alias("last_ts"), F.count(F.lit(1)).alias("n_events")
    ).withColumn("job_name", job_name(F.col("log_stream")))
    w = Window.partitionBy("log_group", "job_name").orderBy("log_stream")
    return per.select(
        "log_group", "job_name", "log_stream", F.row_number().over(w).cast("int").alias("stream_rank"),
        "first_ts", "last_ts", "n_events",
    )


def log_ingest_lag(logs: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    """Per log group and day: events, those ingested over ``late_ms`` late, and the worst lag."""
    ev = distinct_events(logs).filter(F.col("ts_ms").isNotNull() & F.col("ingestion_ms").isNotNull())
    lag = F.col("ingestion_ms") - F.col("ts_ms")
    return ev.groupBy("log_group", F.to_date(F.timestamp_millis("ts_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(lag > late_ms).alias("n_late"),
        F.max(lag).alias("max_lag_ms"),
    )


def invalid_reason(logs: DataFrame) -> Column:
    """Why a raw log row cannot be ingested, or null when it can."""
    return (
        F.when(F.col("ts_ms").isNull(), F.lit("null ts_ms"))
        .when(F.col("ingestion_ms").isNull(), F.lit("null ingestion_ms"))
        .when(F.col("message").isNull(), F.lit("null message"))
        .when(F.col("ingestion_ms") < F.col("ts_ms"), F.lit("ingested before its timestamp"))
    )


def split_valid(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (repeats once, with ``ds``) and quarantined rows with a ``reason``."""
    tagged = logs.withColumn("reason", invalid_reason(logs))
    bad = tagged.filter(F.col("reason").isNotNull())
    good = (
        tagged.filter(F.col("reason").isNull())
        .drop("reason")
        .dropDuplicates()
        .withColumn("ds", F.to_date(F.timestamp_millis("ts_ms")))
    )
    return good, bad


def message_pattern(message: Column) -> Column:
    """A message with ``#`` for each word that holds a digit, and single spaces."""
    word = r"(?<![0-9A-Za-z])[A-Za-z]*+[0-9][0-9A-Za-z]*+"
    return F.trim(F.regexp_replace(F.regexp_replace(message, word, "#"), r"[ \t\r\n]+", " "))


def log_patterns(clean: DataFrame) -> DataFrame:
    """Kinds of message per log group: events, streams, first and last time, and the first event.

    Events are summed up per stream first, so streams are counted without gathering their names.
    """
    of = ["log_group", "pattern"]
    per_stream = clean.withColumn("pattern", message_pattern(F.col("message"))).groupBy(*of, "log_stream").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("ts_ms", "event_id")).alias("first"), F.max("ts_ms").alias("last_ms")
    )
    return per_stream.groupBy(*of).agg(
        F.sum("n").alias("n_events"), F.count("log_stream").alias("n_streams"), F.min("first").alias("first"), F.max("last_ms").alias("last_ms")
    ).select(*of, "n_events", "n_streams", F.col("first.ts_ms").alias("first_ms"), "last_ms", F.col("first.event_id").alias("first_event_id"))
