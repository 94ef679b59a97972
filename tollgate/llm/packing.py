"""Packing encoded documents into few training sequences of a fixed length.

Documents longer than a sequence are cut; everything else stays whole. Which lengths go together is
decided on the counts of the lengths alone, of which there are no more than a sequence has tokens:
the plan takes as long for a thousand documents as for a trillion. It comes from bin completion, a
branch-and-bound search that fills the sequence of the longest piece left in every way that no
other filling beats, and gives up a branch once it wastes more than the best plan so far.

Pieces are written once, numbered within their length by the task that wrote them. A plan is then a
lookup by length and number, so ids are never moved to be packed.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.llm.pieces import worker_state
from tollgate.llm.token_files import BATCH_IDS, LAYOUT, TextEncoder

# Python workers run these functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 2048
# Fillings that the search tries before it settles for the best plan so far.
EFFORT = 5_000
# Fillings of one sequence that are compared before the search goes on with the fullest.
CHOICE = 60

PIECES = "doc_id long, piece int, start long, length int, nth long, ids array<int>"

# Lengths that share a sequence, longest first, and how many sequences are filled like that.
Plan = list[tuple[tuple[int, ...], int]]


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Put every length, longest first, where it leaves the least room; equal sequences move together."""
    open_: dict[int, Counter[tuple[int, ...]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_ if r >= length):
            # As many of this length as fit, in as many of these sequences as it takes.
            for filling, n in list(open_[room].items()):
                each = min(room // length, left)
                if not each:
                    break
                taken = min(n, left // each)
                _move(open_, room, filling, taken, length, each)
                left -= taken * each
        each = capacity // length
        if left >= each:
            open_.setdefault(capacity - each * length, Counter())[(length,) * each] += left // each
        if left % each:
            open_.setdefault(capacity - left % each * length, Counter())[(length,) * (left % each)] += 1
    return [(filling, n) for fillings in open_.values() for filling, n in fillings.items() if n]


def _move(open_: dict[int, Counter], room: int, filling: tuple[int, ...], n: int, length: int, each: int) -> None:
    open_[room][filling] -= n
    if not open_[room][filling]:
        del open_[room][filling]
    open_.setdefault(room - each * length, Counter())[filling + (length,) * each] += n


def _least_sequences(counts: dict[int, int], capacity: int) -> int:
    """No plan needs fewer: by tokens, and by pieces of over half a sequence and what fits beside them."""
    pieces = np.bincount(list(counts), list(counts.values()), capacity + 1).astype(np.int64)
    n, tokens = np.cumsum(pieces), np.cumsum(pieces * np.arange(capacity + 1))
    half, small = capacity // 2, np.arange(1, capacity // 2 + 1)
    # Nothing of `small` or more fits beside the longest pieces; the others of over half leave `room`.
    room = (n[capacity - small] - n[half]) * capacity - (tokens[capacity - small] - tokens[half])
    beyond = tokens[half] - tokens[small - 1] - room
    return max(-(-int(tokens[-1]) // capacity), int(n[-1] - n[half]) + max(0, int((-(-beyond // capacity)).max(initial=0))))


def _dominated(filling: tuple[int, ...], room: int, counts: dict[int, int], lengths: int) -> bool:
    """Whether a length left out fits too, or could replace some chosen ones and fill as much or more.

    ``lengths`` has a bit for each length in ``counts``.
    """
    used, single, several = Counter(filling), 0, 0
    for length in filling:
        several |= (several | single) << length
        single |= 1 << length
    for length, n in used.items():
        lengths &= ~((counts[length] == n) << length)
    return bool((several | (2 << room) - 1) & lengths) or any((single | several) << more & lengths for more in range(1, room + 1))


def _fillings(counts: dict[int, int], room: int) -> Iterator[tuple[int, ...]]:
    """Ways to fill ``room`` that no other way beats, fullest first and fewest pieces first among equals."""
    if counts.get(room):
        yield (room,)
        return
    for length in sorted((x for x in counts if room > x >= room - x), reverse=True):
        if counts.get(room - length, 0) > (2 * length == room):
            yield length, room - length
    lengths = sorted((x for x in counts if x <= room), reverse=True)

    def fill(at: int, room: int, chosen: tuple[int, ...]) -> Iterator[tuple[int, tuple[int, ...]]]:
        whole = True
        for i in range(at, len(lengths)):
            for often in range(min(room // lengths[i], counts[lengths[i]]), 0, -1):
                whole = False
                yield from fill(i + 1, room - often * lengths[i], chosen + (lengths[i],) * often)
        if whole:
            yield room, chosen

    bits = sum(1 << length for length in lengths)
    compared = islice(fill(0, room, ()), CHOICE)
    found = {(left, len(c), c) for left, c in compared if (left or len(c) != 2) and not _dominated(c, left, counts, bits)}
    yield from (chosen for *_, chosen in sorted(found))


def plan(counts: dict[int, int], capacity: int = CAPACITY, effort: int = EFFORT) -> Plan:
    """Fillings of sequences that use up ``counts``, the number of pieces of each length.

    Every length is between 1 and ``capacity``. The plan has the fewest sequences possible unless
    the search ends first; it is never worse than best fit. Lengths that occur often are placed
    together, so the work depends on how many lengths there are, not on how many pieces.
    """
    left = {length: n for length, n in counts.items() if n}
    best = best_fit(left, capacity)
    fewest, least = sum(n for _, n in best), _least_sequences(left, capacity)
    total = sum(length * n for length, n in left.items())

    def branches() -> Iterator[tuple[tuple[int, ...], int]]:
        longest = max(left)
        left[longest] -= 1
        beside = {length: n for length, n in left.items() if n}
        left[longest] += 1
        for filling in _fillings(beside, capacity - longest):
            whole = (longest, *filling)
            often = min(left[length] // n for length, n in Counter(whole).items())
            yield whole, often
            if often > 1:
                yield whole, 1

    def use(filling: tuple[int, ...], often: int) -> None:
        for length in filling:
            left[length] = left.get(length, 0) - often
            if not left[length]:
                del left[length]

    path: Plan = []
    open_, wasted, n = [branches()] if left else [], 0, 0
    while open_ and fewest > least and effort > 0:
        step = next(open_[-1], None)
        if step is None:
            open_.pop()
            if path:
                filling, often = path.pop()
                use(filling, -often)
                wasted, n = wasted - often * (capacity - sum(filling)), n - often
            continue
        effort -= 1
        filling, often = step
        waste = often * (capacity - sum(filling))
        if wasted + waste > (fewest - 1) * capacity - total:
            continue
        use(filling, often)
        path.append(step)
        wasted, n = wasted + waste, n + often
        if left:
            open_.append(branches())
            continue
        best, fewest = list(path), n
        use(filling, -often)
        path.pop()
        wasted, n = wasted - waste, n - often
    return best


def _cut_rows(tokenizer: str, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    name = blake2b(tokenizer.encode()).hexdigest()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_state(f"tokenizer {name}", lambda: TextEncoder(tokenizer))
        seen = np.zeros(capacity + 1, np.int64)

        def batch(rows: list[tuple], data: list[bytes]) -> pa.RecordBatch:
            doc_ids, piece, start, length, nth = zip(*rows, strict=True)
            offsets = pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32())
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(data), "<i4")))
            columns = [pa.array(doc_ids, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64())]
            columns += [pa.array(length, pa.int32()), pa.array(nth, pa.int64()), ids]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "nth", "ids"])

        for b in batches:
            rows, data, held = [], [], 0
            for doc_id, ids in zip(b.column(0).to_pylist(), encode(b.column(1)), strict=True):
                ids += end
                n = len(ids) // 4
                at = 0
                for piece, until in enumerate(range((n - 1) % capacity + 1, n + 1, capacity)):
                    rows.append((doc_id, piece, at, until - at, int(seen[until - at])))
                    seen[until - at] += 1
                    data.append(ids[4 * at : 4 * until])
                    at = until
                held += n
                if held >= BATCH_IDS:
                    yield batch(rows, data)
                    rows, data, held = [], [], 0
            if rows:
                yield batch(rows, data)

    return run


def write_pieces(docs: DataFrame, path: str, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> None:
    """Encode every document, cut those of more than ``capacity`` ids, and write the pieces to ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``end_id`` closes each
    document, so a null or empty text is one piece of one id. Only the first piece of a cut
    document may be shorter than ``capacity``. Repeated rows and null ids are kept. Columns
    written: ``doc_id``, ``piece``, ``start`` (ids of the document before the piece), ``length``,
    ``nth`` (pieces of that length before it in its file) and ``ids``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = rows.mapInArrow(_cut_rows(tokenizer, capacity, end_id), PIECES)
    # One file for each task, as pieces are numbered by task.
    pieces.write.mode("errorifexists").options(**LAYOUT, maxRecordsPerFile=0).parquet(path)


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``write_pieces`` with the ``file`` each came from; unused columns are not read."""
    return spark.read.schema(PIECES).parquet(path).withColumn("file", F.input_file_name())


def _places(fillings: Plan, capacity: int) -> Callable:
    """A column function from a piece's length and number to its sequence and its offset there."""
    slots, base, used = [], 0, Counter()
    for filling, n in fillings:
        offset = 0
        for length in filling:
            slots.append((length, used[length], base, offset))
            used[length] += n
            offset += length
        base += n
    slots.sort()
    lengths, first, sequence, offsets = np.array(slots, np.int64).reshape(-1, 4).T
    cuts = np.searchsorted(lengths, np.arange(capacity + 2))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        at = np.empty(len(length), np.int64)
        for x in np.unique(length):
            same = length == x
            at[same] = cuts[x] + np.searchsorted(first[cuts[x] : cuts[x + 1]], number[same], "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(sequence[at] + number - first[at]), pa.array(offsets[at])], names=["sequence_id", "offset"]
        )

    return place


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, so that few sequences of ``capacity`` ids hold them all.

    ``pieces`` come from ``read_pieces`` and still have ``file``, ``length`` and ``nth``; other
    columns are kept. Sequences are numbered from 0, and their pieces leave no gaps. At most
    ``capacity`` counts reach the driver.
    """
    totals = pieces.groupBy("file", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in totals.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    place = _places(plan(counts, capacity), capacity)
    earlier = Window.partitionBy("length").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("file", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["file", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(*[c for c in pieces.columns if c not in ("file", "nth")], "place.sequence_id", "place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of every sequence, from packed pieces with their ids."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))
