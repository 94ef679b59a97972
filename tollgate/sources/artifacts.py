"""Keyed artifacts: frames stored at ``dag/task/run/key`` paths, as Parquet or gzipped JSON.

Spark's own writer names partition folders ``col=value``, which is not the artifact layout, so
each artifact is written by the tasks that hold its rows, with Arrow batches and the cluster's
file system. An artifact path is a folder of part files; part names are fixed per task, and each
part is written under a temporary name and then moved into place, so a retried or speculative
task replaces its own part instead of adding a copy. Large artifacts are split over several
tasks by row count.
"""

from __future__ import annotations

import sys
import uuid

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.operators.partitions import decode_escapes

# Python workers run the writer without the package installed: ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_PART = 1_000_000
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
SUMMARY_SCHEMA = "artifact_path STRING, part INT, n_rows BIGINT"


def artifact_path(dag: Column, task: str, run: str, name: str) -> Column:
    """The relative path ``dag/task/run/name`` of an artifact."""
    return F.concat_ws("/", dag, F.lit(task), F.lit(run), F.lit(name))


def _parts(df: DataFrame, path_col: str, rows_per_part: int) -> DataFrame:
    """Tag each row with a part number so no artifact part exceeds ``rows_per_part`` rows."""
    counts = df.groupBy(path_col).agg(F.count(F.lit(1)).alias("__n"))
    n_parts = F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(rows_per_part))).cast("int")
    tagged = df.join(counts, path_col)
    return tagged.withColumn("__part", F.pmod(F.xxhash64(*df.columns), n_parts).cast("int")).drop("__n")


def _writer(root: str, fmt: str, schema_json: str | None):
    def write(table: pa.Table) -> pa.Table:
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        path = table.column("__path")[0].as_py()
        part = table.column("__part")[0].as_py()
        body = table.drop_columns(["__path", "__part"])
        fs, base = pafs.FileSystem.from_uri(root)
        folder = f"{base}/{path}"
        fs.create_dir(folder, recursive=True)
        ext = "parquet" if fmt == "parquet" else "json.gz"
        final = f"{folder}/part-{part:05d}.{ext}"
        tmp = f"{folder}/.part-{part:05d}-{uuid.uuid4().hex}.tmp"
        if fmt == "parquet":
            pq.write_table(body, tmp, filesystem=fs, coerce_timestamps="us", allow_truncated_timestamps=False)
        else:
            text = "\n".join(v.as_py() for v in body.column("__line")) + "\n"
            with fs.open_output_stream(tmp, compression="gzip") as out:
                out.write(text.encode("utf-8"))
            if schema_json is not None:
                with fs.open_output_stream(f"{folder}.schema.json") as out:
                    out.write(schema_json.encode("utf-8"))
        fs.move(tmp, final)
        out_schema = pa.schema([("artifact_path", pa.string()), ("part", pa.int32()), ("n_rows", pa.int64())])
        return pa.table({"artifact_path": [path], "part": [part], "n_rows": [body.num_rows]}, schema=out_schema)

    return write


def write_artifacts(df: DataFrame, root: str, path: Column, fmt: str = "parquet", rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Write the rows of ``df`` as one artifact per distinct ``path`` under ``root``.

    ``fmt`` is ``parquet``, or ``json``: gzipped JSON lines with ISO-8601 UTC timestamps, the
    frame's schema stored beside each artifact folder as ``<path>.schema.json``. Returns one summary row per
    written part; the write happens when the summary is computed.
    """
    cols = df.columns
    keyed = df.withColumn("__path", path)
    keyed = _parts(keyed, "__path", rows_per_part)
    schema_json = None
    if fmt == "json":
        schema_json = df.schema.json()
        line = F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]), {"timestampFormat": JSON_TIMESTAMP_FORMAT})
        keyed = keyed.select("__path", "__part", line.alias("__line"))
    elif fmt != "parquet":
        raise ValueError(f"unknown artifact format {fmt!r}")
    return keyed.groupBy("__path", "__part").applyInArrow(_writer(root, fmt, schema_json), SUMMARY_SCHEMA)


def _relative(file_path: Column, depth: int) -> Column:
    """The artifact path: the ``depth`` path segments above a part file, escapes decoded."""
    seg = "[^/]+"
    pattern = "(" + "/".join([seg] * depth) + ")/[^/]+$"
    return decode_escapes(F.regexp_extract(file_path, pattern, 1))


def read_artifacts(spark: SparkSession, root: str, pattern: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read every artifact whose relative path matches the glob ``pattern``, adding
    ``artifact_path``. Each row comes from the artifact folder that holds it."""
    depth = pattern.count("/") + 1
    glob = f"{root}/{pattern}"
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(glob)
    else:
        df = spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(glob)
    return df.select(_relative(F.col("_metadata.file_path"), depth).alias("artifact_path"), *schema.fieldNames())


def stored_schema(spark: SparkSession, artifact: str) -> T.StructType:
    """The schema stored beside a JSON artifact."""
    import json

    text = "".join(r.value for r in spark.read.text(f"{artifact}.schema.json", wholetext=True).collect())
    return T.StructType.fromJson(json.loads(text))
