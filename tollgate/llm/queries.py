"""Jobs over a folder of Parquet tables, one function ``(spark, folder)`` for each operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import (
    alignment, bpe, credentials, mixing, multi_index, near_text, near_vectors, packing, quality, repeats, token_files, urls,
)
from tollgate.session import configure, work_dir
from tollgate.sources.tables import load


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count and digest the ids of every document, and the bytes those ids decode to."""
    configure(spark)
    ranks = bpe.read_ranks(_vocabulary("byte_bpe_50k.tiktoken"))
    ids = load(spark, folder, "documents").select("doc_id", bpe.encoder(ranks)("text").alias("ids"))
    decoded = ids.withColumn("decoded", bpe.decoder(ranks)("ids"))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to token files; report each one's place and checksum there."""
    configure(spark)
    path = work_dir(spark, "tokens")
    tokenizer = token_files.read_tokenizer(_vocabulary("byte_bpe_50k.json"))
    token_files.write_tokens(load(spark, folder, "documents"), path, tokenizer)
    rows = token_files.read_tokens(spark, path).select(
        "file", "doc_id", "place", F.col("n_tokens").cast("long"), token_files.ids_crc32("ids").alias("ids_crc32")
    )
    return token_files.with_starts(rows, spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with weighted sources takes from every document."""
    configure(spark)
    mixed = mixing.mix_sources(load(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


# Hosts and paths that the page filter decides on its own.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page by its address, or else by the pages it is an alias of."""
    configure(spark)
    judged = urls.judge(load(spark, folder, "pages"), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "alias")


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate credentials in every document, and mark those that look live."""
    configure(spark)
    spans = credentials.scan(load(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != credentials.LIVE)
    return spans.select(
        "doc_id", *[count(kind) for kind in [*credentials.KINDS, credentials.LIVE]],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model taught by heuristics on the same documents."""
    configure(spark)
    docs = load(spark, folder, "documents").select("doc_id", "text")
    scored = quality.fit(docs).score(docs)
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate texts of every document, and whether it is the one to keep."""
    configure(spark)
    classes = near_text.near_duplicates(load(spark, folder, "documents"))
    return classes.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    configure(spark)
    vectors = load(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    index = multi_index.build(vectors)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return multi_index.search(index, vectors.filter(F.col("id") % 50 == 0)).withColumnRenamed("id", "vec_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of nearly equal vectors with the same label, and which one to keep."""
    configure(spark)
    vectors = load(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    linked = near_vectors.near_vectors(vectors)
    return linked.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one already has, and a digest of the rest."""
    configure(spark)
    cut = repeats.remove_repeats(load(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the ids of all documents into training sequences; report every piece's place and checksum."""
    configure(spark)
    path = work_dir(spark, "packed")
    tokenizer = token_files.read_tokenizer(_vocabulary("byte_bpe_50k.json"))
    packing.write_pieces(load(spark, folder, "documents"), path, tokenizer)
    pieces = packing.read_pieces(spark, path).select(
        "file", "nth", "doc_id", "piece", "start", F.col("length").cast("long"), token_files.ids_crc32("ids").alias("ids_crc32")
    )
    return packing.pack(pieces)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align two vocabularies' tokens in every document, and rate the links by the whole corpus."""
    configure(spark)
    with open(_vocabulary("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    tokenizer = token_files.read_tokenizer(_vocabulary("byte_bpe_50k.json"))
    aligned = alignment.align(load(spark, folder, "documents"), tokenizer, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
