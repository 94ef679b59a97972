"""Decoding paged query responses whose cells all arrive as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "struct<schema: struct<fields: array<struct<name: string, type: string, mode: string>>>, "
    "rows: array<struct<f: array<struct<v: string>>>>>"
)

# Response type names and the Spark types their text is cast to.
TYPE_MAP = {
    "INTEGER": "bigint",
    "INT64": "bigint",
    "FLOAT": "double",
    "FLOAT64": "double",
    "NUMERIC": "decimal(38,9)",
    "BOOLEAN": "boolean",
    "BOOL": "boolean",
    "STRING": "string",
    "TIMESTAMP": "timestamp",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
}


def _cast(text: Column, type_name: str) -> Column:
    spark_type = TYPE_MAP.get(type_name.upper(), "string")
    if spark_type == "timestamp":
        numeric = text.rlike(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$")
        return F.when(numeric, F.timestamp_micros((text.cast("double") * 1e6).cast("long"))).otherwise(
            text.try_cast("timestamp")
        )
    return text if spark_type == "string" else text.try_cast(spark_type)


def decode_rows(pages: DataFrame, fields: Sequence[tuple[str, str]] | None = None, column: str = "response") -> DataFrame:
    """Typed rows from JSON response pages: each cell is cast by its field's type, by position.

    ``fields`` is ``[(name, type), ...]``; when omitted it is read from the first page that has
    a schema (one small row to the driver). A page with no rows yields none. Rows are exploded
    in parallel, page by page.
    """
    parsed = pages.select(F.from_json(F.col(column), RESPONSE_SCHEMA).alias("p"))
    if fields is None:
        first = parsed.filter(F.size("p.schema.fields") > 0).select("p.schema.fields").first()
        fields = [(f["name"], f["type"]) for f in first[0]] if first else []
    rows = parsed.select(F.explode("p.rows").alias("r"))
    return rows.select(
        *[_cast(F.get(F.col("r.f"), i)["v"], t).alias(name) for i, (name, t) in enumerate(fields)]
    )
