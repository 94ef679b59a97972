"""Table lineage and cost from raw warehouse job records.

Records are JSON text. They are parsed once with a declared schema; a record that is not a JSON
object with a job id is quarantined with its raw text. Nothing parses SQL: inputs and outputs
come from the record's referenced and destination tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.graph import follow_chains, least_upstream, shortest_hops
from tollgate.functions.ordering import scan_within
from tollgate.functions.statements import query_shape

TABLE_REF = "struct<projectId: string, datasetId: string, tableId: string>"
RECORD_SCHEMA = (
    "struct<"
    "jobReference: struct<projectId: string, jobId: string>, "
    "statistics: struct<creationTime: string, startTime: string, endTime: string, "
    f"query: struct<referencedTables: array<{TABLE_REF}>, statementType: string, "
    "totalBytesBilled: string, totalSlotMs: string>>, "
    "status: struct<state: string, errorResult: string>, "
    f"configuration: struct<query: struct<query: string, destinationTable: {TABLE_REF}>>"
    ">"
)
TABLE_COLS = ["project_id", "dataset_id", "table_id"]


def epoch_ms_text(text: Column) -> Column:
    """Epoch milliseconds written as text (possibly with a fraction) as a timestamp."""
    return F.timestamp_millis(text.try_cast("double").cast("long"))


def parse_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid parsed records, the latest per job id, and the quarantined raw records."""
    parsed = records.withColumn("r", F.from_json("record", RECORD_SCHEMA))
    valid = F.col("r.jobReference.jobId").isNotNull()
    bad = parsed.filter(~F.coalesce(valid, F.lit(False))).select(
        "job_id", "fetched_at", "record", F.lit("not a JSON object with a job id").alias("reason")
    )
    latest = F.max_by("r", F.struct("fetched_at", "job_id")).alias("r")
    good = parsed.filter(valid).groupBy(F.col("r.jobReference.jobId").alias("jid")).agg(latest)
    return good, bad


def _ref(col: str) -> list[Column]:
    return [
        F.col(f"{col}.projectId").alias("project_id"),
        F.col(f"{col}.datasetId").alias("dataset_id"),
        F.col(f"{col}.tableId").alias("table_id"),
    ]


def lineage_edges(good: DataFrame) -> DataFrame:
    """Table-level edges: one row per job, direction and table, with statement type and failure."""
    base = good.select(
        F.col("jid").alias("job_id"),
        F.col("r.statistics.query.statementType").alias("statement_type"),
        F.col("r.status.errorResult").isNotNull().alias("failed"),
        F.col("r.statistics.query.referencedTables").alias("inputs"),
        F.col("r.configuration.query.destinationTable").alias("output"),
    )
    ins = base.select("job_id", "statement_type", "failed", F.explode("inputs").alias("t")).select(
        "job_id", F.lit("input").alias("direction"), *_ref("t"), "statement_type", "failed"
    )
    outs = base.filter(F.col("output").isNotNull()).select(
        "job_id", F.lit("output").alias("direction"), *_ref("output"), "statement_type", "failed"
    )
    edges = ins.unionByName(outs).filter(F.col("dataset_id").isNotNull() & F.col("table_id").isNotNull())
    return edges.dropDuplicates(["job_id", "direction", *TABLE_COLS])


def lineage_columns(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each edge with the catalog's columns of its table; an unknown table keeps one row."""
    cols = catalog.select(
        F.col("table_catalog").alias("project_id"), F.col("table_schema").alias("dataset_id"),
        F.col("table_name").alias("table_id"), "column_name", "ordinal_position", "data_type",
    )
    return edges.select("job_id", "direction", *TABLE_COLS).join(cols, TABLE_COLS, "left").select(
        "job_id", "direction", *TABLE_COLS, "column_name", "ordinal_position", "data_type"
    )


def table_name(prefix: str = "") -> Column:
    return F.concat_ws(".", *[F.col(f"{prefix}{c}") for c in TABLE_COLS])


def lineage_steps(edges: DataFrame) -> DataFrame:
    """``up`` and ``down``: tables that a job that did not fail read, and wrote."""
    ok = edges.filter(~F.col("failed"))
    ins = ok.filter(F.col("direction") == "input").select("job_id", table_name().alias("up"))
    outs = ok.filter(F.col("direction") == "output").select("job_id", table_name().alias("down"))
    return ins.join(outs, "job_id").select("up", "down")


def lineage_closure(edges: DataFrame) -> DataFrame:
    """For every written table, all tables it depends on through jobs that did not fail."""
    return shortest_hops(lineage_steps(edges)).select(F.col("down").alias("table_name"), F.col("up").alias("upstream"), "hops")


def upstream_freshness(good: DataFrame, partitions: DataFrame) -> DataFrame:
    """For every written table, the stalest table behind it and when that was refreshed.

    A table is refreshed when its last successful job ends or a partition of it is registered,
    whichever is later. Tables of which neither is known hold nothing back.
    """
    edges = lineage_edges(good)
    written = table_last_written(good).select(*TABLE_COLS, "last_end", F.lit(True).alias("written"))
    registered = partitions.groupBy(F.col("db_name").alias("dataset_id"), F.col("table_name").alias("table_id")).agg(
        F.max("created_at").alias("registered_at")
    )
    read = edges.filter(~F.col("failed")).select(*TABLE_COLS, F.lit(None).cast("timestamp").alias("last_end"), F.lit(False).alias("written"))
    tables = written.unionByName(read).join(registered, ["dataset_id", "table_id"], "left").groupBy(table_name().alias("node")).agg(
        F.max(F.greatest("last_end", "registered_at")).alias("refreshed_at"), F.max("written").alias("written")
    ).checkpoint()
    value = F.when(F.col("refreshed_at").isNotNull(), F.struct("refreshed_at", F.col("node").alias("name")))
    least = least_upstream(tables.select("node", value.alias("value")), lineage_steps(edges))
    return tables.filter("written").join(least, "node").select(
        F.col("node").alias("table_name"), "refreshed_at", F.col("value.name").alias("oldest_source"), F.col("value.refreshed_at").alias("oldest_at")
    )


def table_last_written(good: DataFrame) -> DataFrame:
    """Per written table: how many successful jobs wrote it, and the latest of them."""
    ok = good.filter(F.col("r.status.errorResult").isNull() & F.col("r.configuration.query.destinationTable").isNotNull())
    rows = ok.select(
        F.col("jid").alias("job_id"), *_ref("r.configuration.query.destinationTable"),
        epoch_ms_text(F.col("r.statistics.endTime")).alias("end_time"),
    ).filter(F.col("dataset_id").isNotNull() & F.col("table_id").isNotNull())
    return rows.groupBy(*TABLE_COLS).agg(
        F.count_distinct("job_id").alias("n_jobs"), F.max(F.struct("end_time", "job_id")).alias("l")
    ).select(*TABLE_COLS, "n_jobs", F.col("l.job_id").alias("last_job_id"), F.col("l.end_time").alias("last_end"))


def job_cost_by_table(good: DataFrame) -> DataFrame:
    """Billed bytes and slot time per destination table and UTC day of job creation."""
    dest = "r.configuration.query.destinationTable"
    # A destination without a dataset or table id is no output edge: such jobs count under nulls.
    has_out = F.col(f"{dest}.datasetId").isNotNull() & F.col(f"{dest}.tableId").isNotNull()
    rows = good.select(
        *[F.when(has_out, F.col(f"{dest}.{f}")).alias(c) for f, c in zip(("projectId", "datasetId", "tableId"), TABLE_COLS)],
        F.to_date(epoch_ms_text(F.col("r.statistics.creationTime"))).alias("day"),
        F.col("r.statistics.query.totalBytesBilled").try_cast("long").alias("b"),
        F.col("r.statistics.query.totalSlotMs").try_cast("long").alias("s"),
    )
    return rows.groupBy(*TABLE_COLS, "day").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("bytes_billed"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("slot_ms"),
    )


def whole_ms(text: Column) -> Column:
    """Epoch milliseconds written as text, fractions cut off; null when unreadable."""
    return text.try_cast("double").try_cast("long")


def critical_paths(good: DataFrame) -> DataFrame:
    """For every job that did not fail, the chain of jobs whose outputs it waited for longest.

    A job's predecessor is the last one to finish writing any of its inputs before it started.
    To find it, reads and writes of each table are put in order of time and the writes counted:
    a read meets only the write that bears its count, never all writes of a busy table.
    """
    query = "r.statistics.query.referencedTables"
    jobs = good.filter("r.status.errorResult is null").select(
        F.col("jid").alias("job_id"), whole_ms(F.col("r.statistics.startTime")).alias("start_ms"),
        whole_ms(F.col("r.statistics.endTime")).alias("end_ms"), F.array_distinct(query).alias("inputs"),
        F.col("r.configuration.query.destinationTable").alias("output"),
    ).filter("end_ms >= start_ms").checkpoint()
    reads = jobs.select("job_id", F.col("start_ms").alias("at"), "output", F.explode("inputs").alias("t")).filter(
        ~F.col("t").eqNullSafe(F.col("output"))
    ).select(*_ref("t"), "at", F.lit(0).alias("wrote"), "job_id")
    writes = jobs.select(*_ref("output"), F.col("end_ms").alias("at"), F.lit(1).alias("wrote"), "job_id")
    steps = reads.unionByName(writes).filter("dataset_id is not null and table_id is not null")
    # At one moment reads come first: an input must have been ready before its reader started.
    counted = scan_within(steps, TABLE_COLS, ["at", "wrote", "job_id"], sums={"nth": "wrote"}).checkpoint()
    r, w = counted.filter("wrote = 0 and nth > 0").alias("r"), counted.filter("wrote = 1").alias("w")
    same = F.col("r.nth") == F.col("w.nth")
    for c in TABLE_COLS:
        same &= F.col(f"r.{c}").eqNullSafe(F.col(f"w.{c}"))
    before = r.join(w, same).groupBy(F.col("r.job_id").alias("job_id")).agg(F.max(F.struct("w.at", "w.job_id")).alias("p"))
    links = jobs.join(before, "job_id", "left").select(
        F.col("job_id").alias("node"), F.col("p.job_id").alias("prev"), (F.col("end_ms") - F.col("start_ms")).alias("run_ms")
    )
    chains = follow_chains(links, ["run_ms"])
    starts = jobs.select(F.col("job_id").alias("first"), F.col("start_ms").alias("first_ms"))
    span = F.col("end_ms") - F.col("first_ms")
    return jobs.select(F.col("job_id").alias("node"), "end_ms").join(chains, "node").join(starts, "first").select(
        F.col("node").alias("job_id"), F.col("first").alias("first_job_id"), F.col("n_nodes").alias("n_jobs"),
        span.alias("span_ms"), "run_ms", (span - F.col("run_ms")).alias("wait_ms"),
    )


def recurring_query_cost(good: DataFrame) -> DataFrame:
    """Runs, failures, billed bytes and slot time of each query, whatever literals it ran with."""
    text = "r.configuration.query.query"
    rows = good.filter(F.col(text).isNotNull()).select(
        query_shape(F.col(text)).alias("query_shape"), F.col("r.status.errorResult").isNotNull().alias("failed"),
        F.col("r.statistics.query.totalBytesBilled").try_cast("long").alias("b"),
        F.col("r.statistics.query.totalSlotMs").try_cast("long").alias("s"),
    )
    return rows.groupBy("query_shape").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.count_if("failed").alias("n_failed"),
        F.coalesce(F.sum("b"), F.lit(0)).alias("bytes_billed"), F.coalesce(F.sum("s"), F.lit(0)).alias("slot_ms"),
    )
