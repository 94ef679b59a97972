"""Near-duplicate texts by consistent weighted sampling of word shingles.

A text is the weighted set of its runs of five words. A shingle weighs its count in the text times
an inverse document frequency, which lowers runs that very many documents share. Consistent
weighted sampling draws shingles so that two texts draw the same one with a chance equal to their
weighted Jaccard similarity. Samples are joined to bands; texts that share a band are compared.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.components import connected_components
from tollgate.llm.storing import checkpointed, written

# Python workers run these functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5  # texts of similarity 0.8 share a band with a chance of 0.9996
# Document frequencies are counted for groups of shingles, so their table has a fixed size.
FREQUENCY_GROUPS = 1 << 16
# Shingles in fewer documents than this share weigh 1 each time they occur.
COMMON_SHARE, LEAST_WEIGHT = 0.01, 0.5
CHUNK_BYTES = 1 << 20
# Texts of a crowded band that are compared with as many others at once, and their bytes.
BLOCK, BLOCK_BYTES = 256, 1 << 21
COLUMNS = 4096  # shingles that a comparison of blocks holds at once

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LOW = np.uint64((1 << 48) - 1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(32))


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct shingle, ordered by text, then hash.

    Words are runs of bytes other than ASCII white space. A text of one to four words is one
    shingle; a text without words has none. A word's hash comes from sums over all bytes before
    its two ends, so no loop runs over words.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    word = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    n = len(data) + 1
    powers = np.cumprod(np.full(n, _BASE)), np.cumprod(np.full(n, _INVERSE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[0][: n - 1])])
    words = _mix((sums[ends] - sums[starts]) * powers[1][starts])
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    total, length = np.zeros(len(words), np.uint64), np.zeros(len(words), np.int64)
    for k in range(min(WORDS, len(words))):
        inside = np.zeros(len(words), bool)
        inside[: len(words) - k] = text[k:] == text[: len(words) - k]
        total[: len(words) - k] += np.where(inside[: len(words) - k], words[k:] * powers[0][k], np.uint64(0))
        length += inside
    first = np.concatenate([[True], text[1:] != text[:-1]]) if len(words) else np.zeros(0, bool)
    keep = (length == WORDS) | first
    text, hashes = text[keep], _mix(total[keep])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])) if len(text) else np.zeros(0, int)
    return text[new], hashes[new], np.diff(np.append(new, len(text)))


class WeightedSampler:
    """Improved consistent weighted sampling for many texts at once.

    For each shingle and sample a hash picks one of 65,536 drawn triples ``(r, c, b)``, ordered by
    the value they give a shingle of weight 1. For that weight the hash itself then orders the
    shingles, and only other weights need the formula.
    """

    def __init__(self, idf: np.ndarray):
        self.idf = idf
        rng = np.random.default_rng(7)
        r, c, b = rng.gamma(2, 1, 65536), np.log(rng.gamma(2, 1, 65536)), rng.random(65536)
        value = c + r * b - r
        order = np.argsort(value)
        self.r, self.c, self.b, self.value = r[order], c[order], b[order], value[order]
        self.seeds = _mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * _BASE)

    def weights(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return counts * self.idf[hashes >> np.uint64(48)]

    def bands(self, texts: list[bytes]) -> np.ndarray:
        """One hash for each text and band; zeros for a text without words."""
        text, hashes, counts = shingles(texts)
        out = np.zeros((len(texts), BANDS), np.uint64)
        if not len(text):
            return out
        weights = self.weights(hashes, counts)
        odd = np.flatnonzero(weights != 1)
        logs = np.log(weights[odd])
        starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        bands = np.zeros((len(starts), BANDS), np.uint64)
        for k, seed in enumerate(self.seeds):
            keys = _mix(hashes ^ seed) * _BASE
            if len(odd):
                keys[odd] = self._weighted(keys[odd], logs)
            least = np.minimum.reduceat(keys, starts)
            bands[:, k // ROWS] = _mix(bands[:, k // ROWS] * _BASE + least + np.uint64(k // ROWS + 1))
        out[text[starts]] = bands
        return out

    def _weighted(self, keys: np.ndarray, logs: np.ndarray) -> np.ndarray:
        i = keys >> np.uint64(48)
        r, b = self.r[i], self.b[i]
        t = np.floor(logs / r + b)
        place = np.searchsorted(self.value, self.c[i] - r * (t - b) - r).clip(0, 65535).astype(np.uint64)
        other = (place << np.uint64(48)) | (_mix(keys + t.astype(np.int64).astype(np.uint64) * _BASE) & _LOW)
        return np.where(t == 0, keys, other)

    def similarity(self, a: bytes, b: bytes) -> float:
        """The greater of weighted and plain Jaccard similarity of two texts."""
        text, hashes, counts = shingles([a, b])
        if not len(text):
            return 0.0
        weights, cut = self.weights(hashes, counts), np.searchsorted(text, 1)
        _, i, j = np.intersect1d(hashes[:cut], hashes[cut:], assume_unique=True, return_indices=True)
        common = np.minimum(weights[:cut][i], weights[cut:][j]).sum()
        return float(max(common / (weights.sum() - common), len(i) / (len(hashes) - len(i))))


def _chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    chunk, held = [], 0
    for t in texts:
        chunk.append(t.as_py() or b"")
        held += len(chunk[-1])
        if held >= CHUNK_BYTES:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FREQUENCY_GROUPS, np.int64)
    for batch in batches:
        for texts in _chunks(batch.column(0)):
            counts += np.bincount(shingles(texts)[1] >> np.uint64(48), minlength=FREQUENCY_GROUPS)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts[found])], names=["part", "n"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """A weight for each group of shingles, from how many documents hold them.

    All documents are counted. A group's count less the mean of all groups is what its most
    common shingle has; at most ``FREQUENCY_GROUPS`` sums reach the driver.
    """
    rows = texts.mapInArrow(_count_groups, "part int, n long").groupBy("part").agg(F.sum("n")).collect()
    counts = np.zeros(FREQUENCY_GROUPS)
    for part, n in rows:
        counts[part] = n
    share = np.maximum(counts - np.median(counts), 0) / max(1, texts.count())
    with np.errstate(divide="ignore"):
        idf = np.log(share) / np.log(COMMON_SHARE)
    return np.where(share > COMMON_SHARE, idf, 1.0).clip(LEAST_WEIGHT, 1.0)


def _band_rows(sampler: WeightedSampler) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = np.concatenate([sampler.bands(t) for t in _chunks(batch.column(2))] or [np.zeros((0, BANDS), np.uint64)])
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), lists], names=["doc_id", "digest", "size", "bands"])

    return run


def _similar(sampler: WeightedSampler) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(2), batch.column(3), strict=True)
            found = [sampler.similarity(a.as_py(), b.as_py()) for a, b in pairs]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())], names=["src", "dst", "similarity"])

    return run


def _block_links(sampler: WeightedSampler, similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Links from each text of a table (``digest``, ``text``) to the first one it reaches there."""

    def run(t: pa.Table) -> pa.Table:
        digests, n = t.column("digest").to_pylist(), t.num_rows
        text, hashes, counts = shingles(t.column("text").to_pylist())
        # A shingle that occurs c times is c items, so common weights are plain sums over items.
        copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        text, hashes = np.repeat(text, counts), np.repeat(hashes, counts)
        weight, single = sampler.idf[hashes >> np.uint64(48)], copy == 0
        total, distinct = np.bincount(text, weight, n), np.bincount(text, single, n)
        _, item, holders = np.unique(_mix(hashes + copy.astype(np.uint64) * _BASE), return_inverse=True, return_counts=True)
        column = np.cumsum(holders > 1) - 1
        shared = np.flatnonzero(holders[item] > 1)
        shared = shared[np.argsort(column[item[shared]], kind="stable")]
        column = column[item[shared]]
        common, same = np.zeros((n, n)), np.zeros((n, n))
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            part = slice(*np.searchsorted(column, (at, at + COLUMNS)))
            chosen, place = shared[part], (text[shared[part]], column[part] - at)
            held, weighed, once = (np.zeros((n, COLUMNS)) for _ in range(3))
            held[place], weighed[place], once[place] = 1, weight[chosen], single[chosen]
            common += weighed @ held.T
            same += once @ once.T
        near = np.maximum(common / (total[:, None] + total - common), same / (distinct[:, None] + distinct - same)) >= similarity
        a, b = np.nonzero(np.triu(near, 1))
        label, before = np.arange(n), None
        while before is None or (label != before).any():
            before = label.copy()
            least = np.minimum(label[a], label[b])
            np.minimum.at(label, a, least)
            np.minimum.at(label, b, least)
            label = label[label]
        moved = np.flatnonzero(label != np.arange(n))
        ends = [digests[i] for i in moved], [digests[i] for i in label[moved]]
        return pa.table([pa.array(e, pa.binary()) for e in ends], names=["src", "dst"])

    return run


def _crowded_links(members: DataFrame, parts: DataFrame, kept: DataFrame, sampler: WeightedSampler, similarity: float) -> DataFrame:
    """Links between texts that share a band of three or more but are not in one of ``parts``.

    A part with many texts in a band has blocks of its own, which are never compared with each
    other; the texts of small parts share blocks. So the pairs of blocks grow with the texts that
    are still apart, not with the square of a family.
    """
    # What a text takes of a block: long texts fill one sooner.
    share = F.greatest(F.lit(1 / BLOCK), F.col("size") / BLOCK_BYTES)
    placed = members.filter("n > 2").join(parts.withColumnRenamed("node", "digest"), "digest", "left").select(
        "key", "digest", share.alias("share"), F.coalesce("component", "digest").alias("component")
    )
    sizes = placed.groupBy("key", "component").agg(F.sum("share").alias("size"))
    large = F.col("size") > 1
    bands = sizes.groupBy("key").agg(F.count(F.lit(1)).alias("parts"), F.sum(F.when(~large, F.col("size"))).alias("rest")).filter("parts > 1")
    slots = F.ceil(F.when(large, F.col("size")).otherwise(F.col("rest")))
    dealt = checkpointed(placed.join(sizes.join(bands, "key"), ["key", "component"]).select(
        "key", "digest", F.when(large, F.col("component")).alias("owner"), F.pmod(F.xxhash64("digest"), slots).alias("slot")
    ).withColumn("block", F.xxhash64("owner", "slot")))
    blocks = dealt.select("key", "owner", "block").distinct()
    other = blocks.select("key", F.col("owner").alias("owner2"), F.col("block").alias("block2"))
    pairs = blocks.join(other, "key").filter("block <= block2 and (owner is null or owner2 is null or owner != owner2)")
    tasks = pairs.select(
        "key", F.xxhash64("key", "block", "block2").alias("task"), F.explode(F.array_distinct(F.array("block", "block2"))).alias("block")
    )
    compared = dealt.join(tasks, ["key", "block"]).select("task", "digest").join(kept, "digest")
    return compared.groupBy("task").applyInArrow(_block_links(sampler, similarity), "src binary, dst binary")


def text_digest(text: Column | str) -> Column:
    """What ``near_duplicates`` knows a text by; a null text is an empty one."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def _with_parts(tried: DataFrame, parts: DataFrame) -> DataFrame:
    """Add ``together``: whether a text is its own center, or known to be in one class with it."""
    own, other = (parts.select(F.col("node").alias(c), F.col("component").alias(f"{c}_part")) for c in ("digest", "center"))
    known = tried.join(own, "digest", "left").join(other, "center", "left")
    same = F.coalesce(F.col("digest_part") == F.col("center_part"), F.lit(False))
    return known.withColumn("together", same | (F.col("digest") == F.col("center"))).drop("digest_part", "center_part")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id``, ``digest`` and ``kept`` for every row of ``docs``, which needs ``text`` too.

    A class joins equal texts and, link by link, texts of at least ``similarity``; its id is its
    least ``doc_id``, and the row with that id is the one to keep. A class without ids keeps the
    text with the least digest. Repeated rows of the text to keep are all marked.

    Equal texts are one text from the start, so thousands of copies cost no more than one. Null
    texts count as empty, and texts without words are only equal to themselves. Each text is first
    compared with the most central one that it shares a band with, the one that shares bands with
    the most texts; then with the center of every band where it is not yet in one class with it.
    So a family of near copies is never compared pair by pair. Texts of a band that are then still in
    different classes are compared in blocks, so every link between texts that share a band counts.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text_digest("text").alias("digest"), F.encode(text, "UTF-8").alias("text"))
    sampler = WeightedSampler(inverse_frequencies(texts.select("text")))
    rows = written(
        texts.withColumn("size", F.octet_length("text"))
        .mapInArrow(_band_rows(sampler), "doc_id long, digest binary, size int, bands array<long>"),
        "text_bands",
    )
    keys = rows.select("digest", "size", F.explode("bands").alias("key")).filter("key != 0").distinct()
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = checkpointed(keys.join(shared, "key"))
    left = checkpointed(members.groupBy("digest").agg(F.sum("n").alias("shares"), F.collect_list("key").alias("bands")))
    kept = written(
        texts.select("digest", "text").groupBy("digest").agg(F.any_value("text").alias("text"))
        .join(left.select("digest"), "digest", "left_semi"),
        "shared_texts",
    )
    done = docs.sparkSession.createDataFrame([], "src binary, dst binary, similarity double")
    parts = docs.sparkSession.createDataFrame([], "node binary, component binary")
    for only_best in (True, False):
        apart = left.select("digest", "shares", F.explode("bands").alias("key"))
        centers = apart.groupBy("key").agg(F.max(F.struct("shares", "digest")).alias("c"))
        # One row for each text and center, however many bands they share.
        tried = apart.join(centers, "key").groupBy("digest", "c").agg(F.collect_list("key").alias("bands"))
        if only_best:
            tried = tried.groupBy("digest").agg(F.max(F.struct("c", "bands")).alias("t")).select("digest", "t.*")
        tried = _with_parts(tried.select("digest", F.col("c.digest").alias("center"), "bands"), parts)
        tried = checkpointed(tried.withColumns({"src": F.least("digest", "center"), "dst": F.greatest("digest", "center")}))
        pairs = tried.filter("not together").select("src", "dst").distinct().join(done, ["src", "dst"], "left_anti")
        both = pairs.join(kept.select(F.col("digest").alias("src"), F.col("text").alias("a")), "src").join(
            kept.select(F.col("digest").alias("dst"), F.col("text").alias("b")), "dst"
        )
        found = both.select("src", "dst", "a", "b").mapInArrow(_similar(sampler), "src binary, dst binary, similarity double")
        done = checkpointed(done.unionByName(found))
        links = done.filter(F.col("similarity") >= similarity).select("src", "dst")
        parts = checkpointed(connected_components(links))
        if only_best:
            # A text leaves the bands in which it is the center or met one that it is linked to.
            settled = tried.filter("together").unionByName(tried.filter("not together").join(links, ["src", "dst"], "left_semi"))
            left = checkpointed(
                left.join(settled.select("digest", F.col("bands").alias("gone")), "digest", "left")
                .withColumn("bands", F.when(F.col("gone").isNull(), F.col("bands")).otherwise(F.array_except("bands", "gone")))
                .drop("gone").filter(F.size("bands") > 0)
            )
    further = checkpointed(_crowded_links(members, parts, kept, sampler, similarity))
    if not further.isEmpty():
        parts = connected_components(parts.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(further))
    rows = rows.join(parts, F.col("digest") == F.col("node"), "left")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    classes = rows.select("doc_id", "digest", F.coalesce("component", "digest").alias("component"), row.alias("row"))
    least = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.min("row").alias("first"))
    return classes.join(least, "component").select("doc_id", "class_id", "digest", F.col("row").eqNullSafe(F.col("first")).alias("kept"))
