"""Removing passages that an earlier document already has, with sorted suffixes.

A passage counts when it has at least ``LENGTH`` bytes. Sorting every suffix of a corpus would
write each byte ``LENGTH`` times, so suffixes are sorted only from anchors: in each run of
``LENGTH`` bytes the place whose next ``LEAD`` bytes hash lowest. Equal runs have equal anchors,
wherever they stand. Suffixes whose leading bytes occur in one document only are left out; the
others are range-partitioned by those bytes with sampled splitters, and sorted within each part.
Leading bytes that very many documents share are not sorted: their runs are compared by
aggregates and joins, so no task has to hold a passage's documents at once.
Of equal texts only the one with the smallest id takes part; the others are covered whole. What
several steps need, the copies and the shared leading bytes, is stored, so texts are shuffled once.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.storing import checkpointed, written

# Python workers run these functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 50
LEAD = 16
SAMPLED_DOCUMENTS = 2_000  # about so many documents place the splitters
# Leads in this share of the sampled documents, and in LEAST_COMMON of them, count as common.
COMMON_SHARE, LEAST_COMMON = 0.01, 20
JOINED = 4  # neighbouring anchors of a common passage in one row, on average
CROWDED = 20_000  # documents with one lead that a task may sort at once
HASH_BITS = 40  # enough to tell leads apart; shorter hashes take less room in a shuffle
ROWS = 10_000  # rows handed back to Spark at once
CHUNK = 1 << 18  # bytes that are hashed at once, so that arrays stay in the processor's cache

_SPREAD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_REST = np.uint64(64 - HASH_BITS)


def anchors(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``texts``, hashes of anchors' leading bytes, and the first and last start of the runs they serve.

    Runs are all strings of ``LENGTH`` bytes in one text; each has the leftmost of its lowest
    anchors. Starts count from the beginning of the array's data.
    """
    offsets = _offsets(texts)
    parts = [(np.zeros(0, np.int64),) * 4]
    for at in range(int(offsets[0]), int(offsets[-1]) - LENGTH + 1, CHUNK):
        words = _words(np.frombuffer(texts.buffers()[2], np.uint8, min(CHUNK + LENGTH - 1, int(offsets[-1]) - at), at))
        keys = words[:-8] * _SPREAD
        keys = ((keys ^ (keys >> np.uint64(32))) + words[8:]) * _MIX
        keys ^= keys >> np.uint64(29)
        # The place stands in the low bits, so the least number is the leftmost lowest key.
        low = (keys >> _REST << _REST) | np.arange(len(keys), dtype=np.uint64)
        width, want = 1, LENGTH - LEAD + 1
        while width < want:
            shift = min(width, want - width)
            low = np.minimum(low[shift:], low[:-shift])
            width += shift
        # Runs end with their text: cut where one begins, and where too little of it is left.
        edges = np.concatenate([offsets, offsets - LENGTH + 1]) - at
        first = np.unique(np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1, edges[(edges > 0) & (edges < len(low))]]))
        last = np.append(first[1:], len(low)) - 1
        row = np.searchsorted(offsets, first + at, "right") - 1
        whole = first + at + LENGTH <= offsets[row + 1]
        parts.append((row[whole], (low[first[whole]] >> _REST).astype(np.int64), first[whole] + at, last[whole] + at))
    return tuple(np.concatenate(v) for v in zip(*parts, strict=True))


def _offsets(column: pa.BinaryArray) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel()


def _cut_out(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.BinaryArray:
    ends = np.cumsum(size)
    places = np.arange(ends[-1]) + np.repeat(start - ends + size, size)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(data[places])])


def _leads(common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``lead`` and ``doc_id``, once for each document, without ``common`` leads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, keys, _, _ = anchors(batch.column(1))
                found = np.unique((row << HASH_BITS | keys)[~np.isin(keys, common)])
                ids = batch.column(0).to_numpy()[found >> HASH_BITS]
                yield pa.RecordBatch.from_arrays([pa.array(found & ((1 << HASH_BITS) - 1)), pa.array(ids)], names=["lead", "doc_id"])

    return run


def _joined(row: np.ndarray, keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring anchors as one, about ``JOINED`` at a time, so that long passages are few rows.

    Where one ends depends on the bytes there alone, so equal passages are joined equally. The
    outermost anchors also serve runs that reach beyond the passage, and stay alone.
    """
    if not len(row):
        return row, keys, first, last
    follows = np.concatenate([[False], (row[1:] == row[:-1]) & (first[1:] == last[:-1] + 1), [False]])
    inner = follows[:-1] & follows[1:]
    new = np.flatnonzero(~inner | ~np.append(False, inner[:-1]) | (keys % JOINED == 0))
    return row[new], keys[new], first[new], last[np.append(new[1:], len(row)) - 1]


def _suffix_rows(splitters: np.ndarray, common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bytes that the runs of each anchor cover, and their part, for a row's leads and ``common`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, marks, texts, shared = batch.columns
            row, keys, first, last = anchors(texts)
            own = np.repeat(np.arange(len(shared)), np.diff(shared.offsets.to_numpy())) << HASH_BITS | shared.flatten().to_numpy().astype(np.int64)
            chosen = np.isin(row << HASH_BITS | keys, own) | np.isin(keys, common)
            data, base = np.frombuffer(texts.buffers()[2] or bytes(1), np.uint8), _offsets(texts)
            row, keys, first, last = (v[chosen] for v in (row, keys, first, last))
            if len(common):
                row, keys, first, last = _joined(row, keys, first, last)
            for at in range(0, len(row), ROWS):
                of, key, start, end = (v[at : at + ROWS] for v in (row, keys, first, last))
                columns = [np.searchsorted(splitters, key, "right").astype(np.int32), key, ids.to_numpy()[of], marks.to_numpy()[of], start - base[of]]
                columns = [*map(pa.array, columns), _cut_out(data, start, end + LENGTH - start)]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "lead", "doc_id", "mark", "at", "bytes"])

    return run


def _sampled_leads(texts: DataFrame, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """From a sample of documents, leads that cut all into ``parts`` of about equal size, and common leads."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, texts.count()))
    chosen = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= share * (1 << 30))
    none = np.zeros(0, np.int64)
    rows = chosen.select("doc_id", "text").mapInArrow(_leads(none), "lead long, doc_id long").toArrow()
    leads, counts = np.unique(rows.column("lead").to_numpy(), return_counts=True)
    is_common = counts >= max(LEAST_COMMON, COMMON_SHARE * len(rows.column("doc_id").unique()))
    common, leads = leads[is_common], np.repeat(leads[~is_common], counts[~is_common])
    return leads[np.arange(1, parts) * len(leads) // parts] if len(leads) else leads, common


def _common_spans(rows: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of what smaller documents have too, without sorting a lead.

    Bytes that a smaller document has as a whole are covered whole. Only where they come first
    are they cut into runs, and each run is held against the least document that has it.
    """
    places = rows.groupBy("bytes", "doc_id").agg(F.collect_list(F.struct("mark", "at")).alias("places"))
    known = places.join(rows.groupBy("bytes").agg(F.min("doc_id").alias("low")), "bytes")

    def covered(start: Column | int, end: Column) -> Column:
        return F.transform("places", lambda p: _span(p["at"] + start, p["at"] + end, p["mark"]))

    copied = known.filter("doc_id > low").groupBy("doc_id").agg(F.collect_list(covered(0, F.octet_length("bytes"))).alias("spans"))
    starts = F.sequence(F.lit(0), F.octet_length("bytes") - LENGTH)
    runs = known.filter("doc_id = low").select("doc_id", "places", "bytes", F.explode(starts).alias("offset")).select(
        "doc_id", "places", "offset", F.substring("bytes", F.col("offset") + 1, F.lit(LENGTH)).alias("run")
    )
    least = runs.groupBy("run").agg(F.min("doc_id").alias("least"))
    hit = F.when(F.col("doc_id") > F.col("least"), covered(F.col("offset"), F.col("offset") + LENGTH))
    hits = runs.join(least, "run").groupBy("doc_id").agg(F.collect_list(hit).alias("spans"))
    return copied.unionByName(hits).select("doc_id", F.flatten("spans").alias("spans"))


def _span(start: Column | str, end: Column | str, mark: Column | str = "mark") -> Column:
    columns = [F.col(c) if isinstance(c, str) else c for c in (mark, start, end)]
    return F.struct(*[c.cast(kind).alias(name) for c, kind, name in zip(columns, ("int", "long", "long"), ("mark", "start", "end"), strict=True)])


def _covered(rows: pa.Table) -> pa.RecordBatch:
    """Spans of the runs of ``LENGTH`` bytes that a smaller document has too.

    Bytes that a smaller document has as a whole are covered whole. Only the runs of the others
    are sorted, and only where a lead has different ones.
    """
    column = rows.column("bytes").combine_chunks()
    sizes, ids = np.diff(_offsets(column)), rows.column("doc_id").to_numpy()
    mark, at = rows.column("mark").to_numpy(), rows.column("at").to_numpy()
    code = column.dictionary_encode().indices.to_numpy()
    low = np.full(code.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(low, code, ids)
    copied = np.flatnonzero(ids > low[code])
    group = np.unique(rows.column("lead").to_numpy(), return_inverse=True)[1]
    of_code = np.zeros(len(low), np.int64)
    of_code[code] = group
    rest = np.flatnonzero((ids == low[code]) & (np.bincount(of_code)[group] > 1))
    row, start, end = _sorted_runs(column.take(pa.array(rest)), ids[rest]) if len(rest) else (rest, rest, rest)
    row = np.concatenate([copied, rest[row]])
    start, end = np.concatenate([np.zeros(len(copied), np.int64), start]), np.concatenate([sizes[copied], end])
    columns = [ids[row], mark[row], at[row] + start, at[row] + end]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["doc_id", "mark", "start", "end"])


def _sorted_runs(column: pa.BinaryArray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, starts and ends of what other rows with a smaller id have too, by sorting all runs."""
    sizes = np.diff(_offsets(column))
    words = _words(np.frombuffer(b"".join(column.to_pylist()), np.uint8)).byteswap()
    counts = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(np.cumsum(sizes) - sizes, counts) + offset
    # Runs as words of eight bytes; the last one overlaps. Sorted by the first word, then the next.
    words = [words[start + at] for at in (*range(0, LENGTH - 8, 8), LENGTH - 8)]
    order = np.lexsort(words[::-1])
    new = np.concatenate([[True], np.any([w[order][1:] != w[order][:-1] for w in words], axis=0)])
    groups = np.flatnonzero(new)
    ids = ids[row]
    least = np.repeat(np.minimum.reduceat(ids[order], groups), np.diff(np.append(groups, len(order))))
    hit = np.zeros(len(order), bool)
    hit[order] = least < ids[order]
    # Neighbouring starts in one row join to a span.
    hits = np.flatnonzero(hit)
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(hits) != 1) | (np.diff(row[hits]) != 0)])) if len(hits) else hits
    first, last = hits[cut], hits[np.append(cut[1:], len(hits)) - 1] if len(hits) else hits
    return row[first], offset[first], offset[last] + LENGTH


def _sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of each group of equal leads; a group may go on in the next batch."""
    held = None
    for batch in batches:
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        if held.num_rows:
            lead = held.column("lead").to_numpy()
            cut = int(np.searchsorted(lead, lead[-1]))
            if cut:
                yield _covered(held.slice(0, cut).combine_chunks())
                held = held.slice(cut)
    if held is not None and held.num_rows:
        yield _covered(held.combine_chunks())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, mark, text, spans in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            kept, at, merged = [], 0, []
            for start, end in sorted((s["start"], s["end"]) for s in spans or [] if s["mark"] == mark):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            for start, end in merged:
                kept.append(text[at:start])
                at = end
            rows.append((doc_id, len(text), sum(e - s for s, e in merged), len(merged), b"".join([*kept, text[at:]])))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each text without the bytes of passages that a document with a smaller id has too.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty. Passages are judged on the
    texts as given. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the
    remaining bytes, which may cut a character. Documents with a null id are returned whole and
    take nothing from others. Rows with the same id never take from each other.
    """
    texts = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text")).withColumn("mark", F.hash("text"))
    known = texts.filter("doc_id is not null")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters, common = _sampled_leads(known, parts)

    # Which texts are copies of one with a smaller id.
    digests = known.select("doc_id", "mark", F.octet_length("text").cast("long").alias("end"), F.unhex(F.sha2("text", 256)).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = digests.join(firsts, "digest").filter((F.col("doc_id") > F.col("first")) & (F.col("end") >= LENGTH))
    copies = written(copies.select("doc_id", "mark", F.lit(0).cast("long").alias("start"), "end"), "copies")
    originals = known.join(copies.select("doc_id", "mark"), ["doc_id", "mark"], "left_anti").select("doc_id", "mark", "text")

    group = Window.partitionBy("lead")
    shared = originals.select("doc_id", "text").mapInArrow(_leads(common), "lead long, doc_id long").withColumns({
        "low": F.min("doc_id").over(group), "high": F.max("doc_id").over(group), "n": F.count(F.lit(1)).over(group)
    }).filter("low < high")
    crowded = F.col("n") > CROWDED
    wanted = written(shared.groupBy("doc_id").agg(
        F.collect_list(F.when(~crowded, F.col("lead"))).alias("leads"), F.collect_list(F.when(crowded, F.col("lead"))).alias("crowded")
    ), "leads")
    # Each crowded lead stands for more than CROWDED anchors, so there are few.
    more = wanted.select(F.explode("crowded").alias("lead")).distinct().toArrow().column("lead").to_numpy()
    common = np.concatenate([common, more])

    rows = "part int, lead long, doc_id long, mark int, at long, bytes binary"
    by_id = known.repartition("doc_id")
    suffixes = by_id.join(wanted, "doc_id").select("doc_id", "mark", "text", "leads").mapInArrow(_suffix_rows(splitters, common[:0]), rows)
    # Few rows, which are read several times: stored, so that texts are searched for them once.
    held = originals.withColumn("leads", F.array().cast("array<long>")).filter(F.lit(len(common) > 0))
    passages = checkpointed(held.mapInArrow(_suffix_rows(splitters, common), rows).select("doc_id", "mark", "at", "bytes"))
    spans = suffixes.repartitionById(parts, "part").drop("part").sortWithinPartitions("lead").mapInArrow(
        _sorted_parts, "doc_id long, mark int, start long, end long"
    )
    alone = spans.unionByName(copies).groupBy("doc_id").agg(F.collect_list(_span("start", "end")).alias("spans"))
    by_doc = alone.unionByName(_common_spans(passages)).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    covered = by_id.join(by_doc, "doc_id", "left").select("doc_id", "mark", "text", "spans")
    unnamed = texts.filter("doc_id is null").select("doc_id", "mark", "text", F.lit(None).cast(covered.schema["spans"].dataType).alias("spans"))
    return covered.unionByName(unnamed).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
