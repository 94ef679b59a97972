"""Running a streaming query over a folder of files until it has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_files(spark: SparkSession, source: str, declared: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files under ``source`` in arrival order, with a declared schema.

    Files may sit in sub-folders; each micro-batch takes at most ``files_per_batch`` new files.
    """
    return (
        spark.readStream.schema(declared)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(files_per_batch))
        .parquet(source)
    )


def run_until_caught_up(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop.

    The checkpoint records progress and state, so the next run continues where this one
    stopped; the file sink's own log makes each batch's output appear exactly once.
    """
    q = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
