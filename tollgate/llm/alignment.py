"""Aligning the tokens of two vocabularies over the same bytes, corpus-wide.

Where tokens of both vocabularies end at one byte, a group closes. The tokens that end in any byte
range of a text form a fragment: those up to the first common end, whose group may have begun
earlier, the closed groups after it, and those whose group is still open. Joining two neighbouring
fragments gives the fragment of both ranges, and it does not matter which neighbours are joined
first. So a very long text is cut into ranges that many tasks align, and a tree of joins puts them
together.

How often ids are linked is counted in two steps. Each task numbers the groups of a block of texts,
and counts its links once for all texts of the block; only those counts are summed over the corpus
and handed back to the block.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from struct import pack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.pieces import CUT, Remembered, encode_texts, make_tokenizer, worker_state
from tollgate.llm.storing import written

# Python workers run these functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE = 1 << 16  # characters of a text that one task aligns; longer texts are cut
BLOCK = 1 << 18  # groups of the texts that are counted together
JOINED = 8  # fragments joined at once
MAX_GROUPS = 100_000  # groups a worker numbers before it starts anew with the next block

Tokens = list[tuple[int, int]]  # the byte where each token ends, and its id


class Fragment(NamedTuple):
    """Tokens of both vocabularies that end in one byte range of a text."""

    before: tuple[Tokens, Tokens]  # up to the first common end
    closed: list[str] | None  # the groups after it; None if no common end is known yet
    after: tuple[Tokens, Tokens]  # after the last common end


def group_text(a: Iterable[int], b: Iterable[int]) -> str:
    return f"{','.join(map(str, a))}|{','.join(map(str, b))}"


def fragment(a: Tokens, b: Tokens) -> Fragment:
    """The fragment of tokens in one range, in which nothing is closed yet."""
    groups, i, j = [], 0, 0
    for end in sorted({end for end, _ in a}.intersection(end for end, _ in b)):
        k, m = i, j
        while a[k][0] != end:
            k += 1
        while b[m][0] != end:
            m += 1
        groups.append((a[i : k + 1], b[j : m + 1]))
        i, j = k + 1, m + 1
    if not groups:
        return Fragment((a, b), None, ([], []))
    return Fragment(groups[0], [group_text((t for _, t in x), (t for _, t in y)) for x, y in groups[1:]], (a[i:], b[j:]))


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; joining is associative."""
    open_ = left.before if left.closed is None else left.after
    middle = fragment(open_[0] + right.before[0], open_[1] + right.before[1])
    after = middle.after if right.closed is None else right.after
    if left.closed is None:
        closed = None if middle.closed is None else middle.closed + (right.closed or [])
        return Fragment(middle.before, closed, after)
    if middle.closed is None:
        return Fragment(left.before, left.closed, middle.before)
    first = group_text(*([t for _, t in tokens] for tokens in middle.before))
    return Fragment(left.before, [*left.closed, first, *middle.closed, *(right.closed or [])], after)


class Aligner:
    """Groups of two vocabularies for pieces of text that start with a space.

    The first tokenizer (``tokenizers``) encodes a piece as it stands; the second one
    (``sentencepiece``) puts a space before every text itself. No token of either goes on from
    another character into a space, so pieces are aligned alone.
    """

    def __init__(self, tokenizer: str, model: bytes):
        import sentencepiece

        self.first = make_tokenizer(tokenizer)
        # The alphabet of byte-level vocabularies has one character for each byte.
        self.first_sizes = [0] * (max(self.first.get_vocab().values()) + 1)
        for token, i in self.first.get_vocab().items():
            self.first_sizes[i] = len(token)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in names
        ]
        self.second_sizes = list(map(len, self.second_bytes))
        self.space = self.second.piece_to_id("▁")
        self.numbers: dict[str, int] = {}  # of groups this worker has met

    def ids(self, pieces: list[str]) -> Iterator[tuple[list[int], list[int], bool]]:
        """Ids by both vocabularies, and whether they stand for the same bytes."""
        first = self.first.encode_batch_fast(pieces, add_special_tokens=False)
        second = self.second.encode([p[1:] for p in pieces], num_threads=1)
        for piece, a, b in zip(pieces, first, second, strict=True):
            b = b or [self.space] * bool(piece)
            same = b"".join(map(self.second_bytes.__getitem__, b)) == piece.encode()
            yield a.ids, b, same

    def tokens(self, piece: str, start: int) -> tuple[Tokens, Tokens, bool]:
        ((a, b, same),) = self.ids([piece])
        ends = [(start + np.cumsum([sizes[i] for i in ids])).tolist() for ids, sizes in ((a, self.first_sizes), (b, self.second_sizes))]
        return list(zip(ends[0], a, strict=True)), list(zip(ends[1], b, strict=True)), same

    def number(self, groups: Iterable[str]) -> bytes:
        numbers = self.numbers
        return np.array([numbers.setdefault(g, len(numbers)) for g in groups], "<u4").tobytes()

    def encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Numbers of the groups of each piece; one whose bytes differ has one empty group."""
        sizes, others, numbers = self.first_sizes, self.second_sizes, self.numbers
        for a, b, same in self.ids(pieces):
            if not same:
                yield self.number([""])
                continue
            found, i, j, k, m, ahead = [], 0, 0, 0, 0, 0  # `ahead`: bytes of the first's tokens beyond the second's
            while i < len(a) or j < len(b):
                if ahead <= 0:
                    ahead += sizes[a[i]]
                    i += 1
                if ahead > 0:
                    ahead -= others[b[j]]
                    j += 1
                if not ahead:
                    group = f"{a[k]}|{b[m]}" if i == k + 1 and j == m + 1 else group_text(a[k:i], b[m:j])
                    found.append(numbers.setdefault(group, len(numbers)))
                    k, m = i, j
            yield pack(f"<{len(found)}I", *found)

    def links(self, group: str) -> list[tuple[int, int]]:
        """Ids whose bytes overlap in a group: one pair more for each end inside it."""
        if not group:
            return []
        a, b = ([int(i) for i in ids.split(",")] for ids in group.split("|"))
        i = j = 0
        end, other, found = self.first_sizes[a[0]], self.second_sizes[b[0]], [(a[0], b[0])]
        while end != other or i + 1 < len(a):
            if end < other:
                i += 1
                end += self.first_sizes[a[i]]
            else:
                j += 1
                other += self.second_sizes[b[j]]
            found.append((a[i], b[j]))
        return found


def _aligner(name: str, tokenizer: str, model: bytes) -> Aligner:
    return worker_state(f"aligner {name}", lambda: Aligner(tokenizer, model))


def ranges(text: str, size: int) -> Iterator[tuple[str, int, int, int]]:
    """Byte ranges of ``text``: what to encode for each, where that starts, and the range's two ends.

    A range may end inside a word, which both its sides then encode. Ends with no space since the
    last one are left out, so that no part of a text is encoded more than twice.
    """
    cuts = [0, *(m.start() for m in CUT.finditer(text) if m.start()), len(text)]
    ends, low = [], 0
    for end in range(size, len(text), size):
        at = int(np.searchsorted(cuts, end, "right")) - 1
        if cuts[at] > low:
            ends.append((end, cuts[at], cuts[at + 1]))
            low = end
    slices = zip([(0, 0, 0), *ends], [*ends, (len(text), len(text), len(text))], strict=True)
    done, at = 0, 0  # characters and bytes before the slice
    for (start, low, _), (end, _, high) in slices:
        done, at = low, at + len(text[done:low].encode())
        first = at + len(text[low:start].encode())
        yield text[low:high], at, first, first + len(text[start:end].encode())


def _fragments(name: str, tokenizer: str, model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(name, tokenizer, model)
        for batch in batches:
            found = []
            for text, at, start, end in zip(*(batch.column(c).to_pylist() for c in ("text", "at", "start", "end")), strict=True):
                a, b, same = aligner.tokens(text, at)
                inside = [[t for t in tokens if start < t[0] <= end] for tokens in (a, b)]
                found.append(json.dumps(fragment(*inside) if same else None))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.string())], names=["doc_id", "digest", "no", "fragment"])

    return run


def _joined_rows(rows: pa.Table) -> pa.Table:
    """One row of neighbouring fragments; a null one, whose bytes differ, makes the whole null."""
    rows = rows.sort_by("no")
    parts = [Fragment(*f) if (f := json.loads(x)) else None for x in rows.column("fragment").to_pylist()]
    whole = None if None in parts else parts[0]
    for part in parts[1:] if whole else []:
        whole = joined(whole, part)
    first = rows.slice(0, 1)
    number = pa.array([first.column("no")[0].as_py() // JOINED], pa.int32())
    return first.set_column(2, "no", number).set_column(3, "fragment", pa.array([json.dumps(whole)], pa.string()))


def _range_rows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "digest", "no", "text", "at", "start", "end"]
    kinds = [pa.int64(), pa.binary(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, digest, text in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True):
                rows = [(doc_id, digest, no, *part) for no, part in enumerate(ranges(" " + text, size))]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return run


def _long_texts(docs: DataFrame, name: str, tokenizer: str, model: bytes, size: int) -> DataFrame:
    """``doc_id`` and ``groups`` of texts that several tasks align, range by range."""
    longest = docs.agg(F.max(F.length("text"))).first()[0]
    if longest is None:
        return docs.select("doc_id", F.lit(None).cast("string").alias("groups")).limit(0)
    texts = docs.withColumn("digest", F.unhex(F.sha2("text", 256))).groupBy("doc_id", "digest").agg(
        F.any_value("text").alias("text"), F.count(F.lit(1)).alias("copies")
    )
    parts = texts.select("doc_id", "digest", "text").mapInArrow(
        _range_rows(size), "doc_id long, digest binary, no int, text string, at long, start long, end long"
    )
    schema = "doc_id long, digest binary, no int, fragment string"
    found = parts.repartition("digest", "no").mapInArrow(_fragments(name, tokenizer, model), schema)
    n = longest // size + 1
    while n > 1:
        found = found.groupBy("doc_id", "digest", F.floor(F.col("no") / JOINED).alias("part")).applyInArrow(_joined_rows, schema)
        n = -(-n // JOINED)

    @F.arrow_udf("string")
    def groups(fragments: pa.Array) -> pa.Array:
        def text(whole: Fragment | None) -> str:
            return ";".join([group_text(*([t for _, t in x] for x in whole[0])), *whole[1]]) if whole else ""

        return pa.array([text(json.loads(f.as_py())) for f in fragments], pa.string())

    copies = texts.select(F.col("doc_id").alias("id"), F.col("digest").alias("same"), "copies")
    counted = found.join(copies, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("same")))
    each = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    # Stored, so that the tasks that count links need one Python worker each, not one for every step.
    return written(each.select("doc_id", groups("fragment").alias("groups")), "long_texts")


BLOCKS = (
    "block long, doc_ids array<long>, n_groups array<int>, numbers binary, groups string, "
    "links binary, n_links binary, a array<int>, b array<int>, docs array<long>"
)


def _packed(values: np.ndarray) -> bytes:
    return pa.Codec("zstd").compress(np.ascontiguousarray(values, "<u4").tobytes(), asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.Codec("zstd").decompress(data, 4 * n, asbytes=True), "<u4").astype(np.int64)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places ``starts[i]``, ``starts[i] + 1``, ... of ``sizes[i]`` items, for every i in turn."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _blocks(name: str, tokenizer: str, model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def block(number: int, aligner: Aligner, doc_ids: list, rows: list[bytes]) -> dict[str, object]:
        names = list(aligner.numbers)
        used, numbers = np.unique(np.frombuffer(b"".join(rows), "<u4"), return_inverse=True)
        groups = [names[i] for i in used] or [""]
        sizes = np.array([len(r) // 4 for r in rows], np.int64)
        found = [aligner.links(g) for g in groups]
        n_links = np.array([len(f) for f in found], np.int64)
        pairs = np.array([a << 32 | b for f in found for a, b in f], np.int64)
        pairs, links = np.unique(pairs, return_inverse=True)
        # Every document counts once for each pair it links: first its groups, then their pairs.
        held = np.unique(np.repeat(np.arange(len(rows)), sizes) * len(groups) + numbers)
        doc, group = np.divmod(held, len(groups))
        at = _spread((np.cumsum(n_links) - n_links)[group], n_links[group])
        linked = np.unique(np.repeat(doc, n_links[group]) * max(1, len(pairs)) + links[at])
        return {
            "block": number, "doc_ids": doc_ids, "n_groups": sizes.astype(np.int32), "numbers": _packed(numbers), "groups": ";".join(groups),
            "links": _packed(links), "n_links": _packed(n_links), "a": (pairs >> 32).astype(np.int32), "b": (pairs & 0xFFFFFFFF).astype(np.int32),
            "docs": np.bincount(linked % max(1, len(pairs)), minlength=len(pairs)),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(name, tokenizer, model)
        known = worker_state(f"aligned pieces {name}", Remembered)
        number, doc_ids, rows, held = TaskContext.get().partitionId() << 32, [], [], 0
        schema = pa.schema([
            ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_groups", pa.list_(pa.int32())), ("numbers", pa.binary()),
            ("groups", pa.string()), ("links", pa.binary()), ("n_links", pa.binary()), ("a", pa.list_(pa.int32())),
            ("b", pa.list_(pa.int32())), ("docs", pa.list_(pa.int64())),
        ])
        for batch in batches:
            texts = (t.as_py() for t in batch.column(1))
            encoded = encode_texts((" " + t if t else None for t in texts), known, aligner.encode_pieces)
            for doc_id, groups, numbers in zip(batch.column(0).to_pylist(), batch.column(2), encoded, strict=True):
                doc_ids.append(doc_id)
                rows.append(aligner.number(groups.as_py().split(";")) if groups.is_valid else numbers)
                held += len(rows[-1]) // 4
                if held >= BLOCK:
                    yield pa.RecordBatch.from_pylist([block(number, aligner, doc_ids, rows)], schema)
                    number, doc_ids, rows, held = number + 1, [], [], 0
            if len(aligner.numbers) > MAX_GROUPS:
                if rows:
                    yield pa.RecordBatch.from_pylist([block(number, aligner, doc_ids, rows)], schema)
                    number, doc_ids, rows, held = number + 1, [], [], 0
                aligner.numbers.clear()
                known.forget()
        if rows:
            yield pa.RecordBatch.from_pylist([block(number, aligner, doc_ids, rows)], schema)

    return run


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _scored(rows: pa.Table) -> pa.Table:
    """Each document of a block with its groups, and what the corpus says about their links."""
    block = {c: rows.column(c)[0].as_py() for c in ("doc_ids", "numbers", "groups", "links", "n_links")}
    sizes = np.asarray(rows.column("n_groups")[0].values, np.int64)
    groups = block["groups"].split(";")
    answers = rows.column("answers")[0].values
    order = np.argsort(answers.field("at").to_numpy())
    docs, best = (np.asarray(answers.field(c).to_numpy(zero_copy_only=False), np.int64)[order] for c in ("docs", "best"))
    n_links = _unpacked(block["n_links"], len(groups))
    links = _unpacked(block["links"], int(n_links.sum()))

    def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        total, ends = np.concatenate([[0], np.cumsum(values)]), np.cumsum(sizes)
        return total[ends] - total[ends - sizes]

    numbers = _unpacked(block["numbers"], int(sizes.sum()))
    n_b = np.array([g.count(",", g.find("|")) + 1 for g in groups], np.int64)
    n_a = np.array([g.count(",") + 2 for g in groups], np.int64) - n_b
    each = [n_a, n_b, np.ones(len(groups), np.int64), n_links, sums(best[links], n_links), sums(docs[links], n_links)]
    # An empty group stands for bytes that differ; its document has no tokens at all.
    void = sums(np.array([not g for g in groups], np.int64)[numbers], sizes) > 0
    columns = [np.where(void, 0, sums(values[numbers], sizes)) for values in each]
    ends = np.cumsum(sizes).tolist()
    numbers = numbers.tolist()
    texts = ["" if v else ";".join([groups[i] for i in numbers[s:e]]) for v, s, e in zip(void, [0, *ends[:-1]], ends, strict=True)]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return pa.table([pa.array(block["doc_ids"], pa.int64()), *map(pa.array, columns), pa.array(texts, pa.string())], names=names)


def align(docs: DataFrame, tokenizer: str, model: bytes, size: int = RANGE) -> DataFrame:
    """Align the tokens of two vocabularies in every text, and rate their links by the whole corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and every row, repeated or
    with a null id, gives one. ``tokenizer`` is the text of a byte-level ``tokenizers`` file,
    ``model`` a ``sentencepiece`` model that puts a space before each text; the first one gets that
    space too. Texts longer than ``size`` characters are aligned in ranges. Returns ``doc_id``, the
    tokens by each vocabulary (``n_a``, ``n_b``), ``n_groups``, ``n_links`` (pairs of tokens that
    share a byte), ``n_best`` (links whose ids are linked in as many documents as any other of the
    first id's), ``count_sum`` (those numbers of documents, summed over links) and ``groups``, like
    ``1,2|3;4|5``. Null and empty texts, and texts that a vocabulary does not give back byte by
    byte, have no tokens: zeros and an empty string.
    """
    name = blake2b(tokenizer.encode() + model).hexdigest()
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    is_long = F.coalesce(F.length("text") >= size, F.lit(False))
    long = _long_texts(texts.filter(is_long), name, tokenizer, model, size).select("doc_id", F.lit(None).cast("string").alias("text"), "groups")
    rows = texts.filter(~is_long).withColumn("groups", F.lit(None).cast("string")).unionByName(long)
    blocks = written(rows.mapInArrow(_blocks(name, tokenizer, model), BLOCKS), "aligned_texts")

    links = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "docs")).alias("at", "link")).select("block", "at", "link.*")
    # Sums of ids that are linked: no more rows for one id than the other vocabulary has.
    counts = links.groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    rated = counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))
    answers = links.select("block", "at", "a", "b").join(rated, ["a", "b"]).groupBy("block").agg(
        F.collect_list(F.struct("at", "docs", "best")).alias("answers")
    )
    none = F.array().cast(answers.schema["answers"].dataType)
    texts = blocks.drop("a", "b", "docs").join(answers, "block", "left").withColumn("answers", F.coalesce("answers", none))
    return texts.groupBy("block").applyInArrow(_scored, ALIGNED)
