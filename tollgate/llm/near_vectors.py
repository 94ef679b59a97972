"""Near-duplicate vectors by rotated binary codes with stored correction factors.

Vectors are rotated at random and reduced to the signs of their components. With the stored
product of a vector and its code, the signs give an unbiased estimate of its inner product with
another vector, and a bound on the error. Only pairs whose bound reaches the threshold are
compared exactly. Bits of further rotations put similar vectors in the same buckets, so vectors
that point elsewhere are never paired.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.components import connected_components
from tollgate.llm.vectors import cosine, dimension, matrix, usable

# Python workers run these functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISSED = 1e-4  # chance that a pair at the threshold shares no bucket
SURE = 5.0  # width of the error bound; the chance to be outside falls as exp(-SURE**2 / 2)
BLOCK = 256  # members of a bucket that are compared at once


def _rotation(size: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _code_rows(size: int, bits: int, bands: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = [_rotation(size, seed + i) for i in range(1 + math.ceil(bits * bands / size))]
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(2))
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            factor = np.abs(x @ turns[0]).sum(1) / math.sqrt(size)  # the vector times its own code
            signs = np.concatenate([x @ t > 0 for t in turns[1:]], axis=1)[:, : bits * bands]
            keys = signs.reshape(len(x), bands, bits) @ (1 << np.arange(bits, dtype=np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * bands, pa.int32()), pa.array(keys.ravel(), pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(factor), lists], names=["row", "label", "vector", "factor", "keys"])

    return run


def _link_rows(size: int, threshold: float, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each group of equal ``band, label, key, i, j`` of a sorted partition."""

    def links(t: pa.Table, turn: np.ndarray) -> pa.RecordBatch:
        group, band, own, across = (t.column(c).to_numpy() for c in ("group", "band", "own", "across"))
        x, factor, keys, row = matrix(t.column("vector")), t.column("factor").to_numpy(), matrix(t.column("keys"), "i8"), t.column("row").to_numpy()
        turned = x @ turn / np.linalg.norm(x, axis=1, keepdims=True)
        codes = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
        error = SURE * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(1, size - 1))
        n, label = np.zeros(len(x), np.int64), np.arange(len(x))
        pairs = []
        for d in range(1, len(x)):
            a = np.flatnonzero(group[d:] == group[:-d])
            if not len(a):
                break
            b = a + d
            a, b = (v[~across[a] | (own[a] != own[b])] for v in (a, b))
            estimate = (codes[a] * turned[b]).sum(1) / factor[a]
            a, b = (v[estimate + error[a] >= threshold] for v in (a, b))
            close = cosine(x[a], x[b]) >= threshold
            a, b = a[close], b[close]
            # A pair that shares several buckets counts in the first.
            first = (keys[a] == keys[b]).argmax(1) == band[a]
            a, b = a[first], b[first]
            np.add.at(n, a, 1)
            np.add.at(n, b, 1)
            pairs.append((a, b))
        if pairs:  # the least member that each one reaches here stands for all its links
            a, b = (np.concatenate(v) for v in zip(*pairs, strict=True))
            while True:
                before = label.copy()
                least = np.minimum(label[a], label[b])
                np.minimum.at(label, a, least)
                np.minimum.at(label, b, least)
                label = label[label]
                if (label == before).all():
                    break
        found = np.flatnonzero(n)
        return pa.RecordBatch.from_arrays([pa.array(row[found]), pa.array(row[label[found]]), pa.array(n[found])], names=["src", "dst", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, held = _rotation(size, seed), None
        for batch in batches:
            t = pa.Table.from_batches([batch])
            held = t if held is None else pa.concat_tables([held, t])
            if not held.num_rows:
                continue
            group = held.column("group").to_numpy()
            cut = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
            if cut:
                yield links(held.slice(0, cut), turn)
                held = held.slice(cut)
        if held is not None and held.num_rows:
            yield links(held, turn)

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93, seed: int = 0) -> DataFrame:
    """Links between vectors (``id``, ``label``, ``vector``) of equal label and at least ``threshold``.

    Returns ``id``, ``n_links``, the other vectors linked directly, and ``component_id``, the
    least id reachable by links, for every row. Vectors with a null label or without a direction,
    and those of another length than most, link with nothing. A bucket's bits grow with the
    logarithm of the rows, and the number of buckets keeps the chance to miss a pair at the
    threshold under ``MISSED``. Large buckets are compared in pairs of blocks. Counts and
    representatives leave a task, not its pairs.
    """
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), "id", "label", F.col("vector").cast("array<double>")).checkpoint()
    size = dimension(rows, "vector")
    good = rows.filter(usable(F.col("vector")) & (F.size("vector") == size) & F.col("label").isNotNull())
    bits = max(8, math.ceil(math.log2(good.count() + 1)) - 4)
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    bands = math.ceil(math.log(MISSED) / math.log(1 - agree))
    if not size:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    kind = vectors.schema["label"].dataType.simpleString()
    coded = good.select("row", "label", "vector").mapInArrow(
        _code_rows(size, bits, bands, seed), f"row long, label {kind}, vector array<double>, factor double, keys array<long>"
    ).checkpoint()
    placed = coded.select("row", "label", F.posexplode("keys").alias("band", "key"))
    bucket = ["label", "band", "key"]
    crowded = placed.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    own = placed.join(crowded, bucket).withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    tasks = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = tasks.select(
        "row", "band", "own", (F.col("own") != F.col("other")).alias("across"),
        F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")).alias("group"),
    )
    grouped = tasks.join(coded.drop("label"), "row").repartition("group").sortWithinPartitions("group")
    links = grouped.select("group", "band", "own", "across", "row", "factor", "vector", "keys").mapInArrow(
        _link_rows(size, threshold, seed), "src long, dst long, n long"
    ).checkpoint()
    counts = links.groupBy(F.col("src").alias("row")).agg(F.sum("n").alias("n_links"))
    parts = connected_components(links.select("src", "dst"))
    out = rows.select("row", "id").join(counts, "row", "left").join(parts.withColumnRenamed("node", "row"), "row", "left")
    out = out.withColumn("component", F.coalesce("component", "row"))
    least = out.groupBy("component").agg(F.min("id").alias("component_id"))
    return out.join(least, "component").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id")
