"""From raw documents to token ids: score, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, folder)`` and returns the documents for the next one with the
columns they came with; the last one returns token ids. ``run`` writes every stage's result as
Parquet in the shared folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import bpe, credentials, mixing, near_text, quality
from tollgate.llm.storing import written
from tollgate.session import configure, work_dir
from tollgate.sources.tables import load


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely junk than clean; texts without words go too."""
    configure(spark)
    return quality.fit(docs).score(docs, "__clean").filter("__clean >= 0.5").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of every class of near-duplicate texts.

    Repeated rows of one document are left once. Different texts are told apart whatever their ids.
    """
    configure(spark)
    kept = near_text.near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("__id"), F.col("digest").alias("__kept")).distinct()
    known = docs.withColumn("__digest", near_text.text_digest("text"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__digest") == F.col("__kept"))
    return known.join(kept, same, "left_semi").dropDuplicates(["doc_id", "__digest"]).select(*docs.columns)


def redact_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials that look live, and count the characters anew."""
    configure(spark)
    redacted = credentials.redact(docs)
    return redacted.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources have their target sizes."""
    configure(spark)
    # Rows are numbered in a stored table, as ids may be null or repeated.
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "mixed_rows")
    copies = mixing.mix_sources(rows.select(F.col("__row").alias("doc_id"), "text", "source")).filter("copies > 0")
    taken = rows.join(copies.select(F.col("doc_id").alias("__row"), F.col("copies").alias("__copies")), "__row")
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text; ids are little-endian unsigned 32-bit integers."""
    configure(spark)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", bpe.encoder(ranks)("text").alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_clean),
    ("near_duplicates", keep_one_of_each),
    ("credentials", redact_credentials),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    configure(spark)
    docs, out = load(spark, folder, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
