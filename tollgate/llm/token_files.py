"""Token-id datasets: encoded documents in Parquet files laid out for selective reads.

Each row holds a document's ids as a list column. The ids are dictionary-encoded, so a vocabulary
of under 65,536 tokens takes at most 16 bits an id before compression; ids of documents, places
and counts are delta-encoded. Files are sorted by document id, with small row groups and pages and
the page indexes Parquet keeps for them: a filter on ``doc_id`` reads a few pages, and a query on
counts reads no ids at all.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tollgate.llm.pieces import make_tokenizer, worker_state

# Python workers run these functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where a dictionary does not pay
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
}
# Ids handed back to Spark at once.
BATCH_IDS = 2_000_000
# The UTF-8 bytes of every white-space character, as one number each.
WHITE = np.array([int.from_bytes(chr(c).encode()) for c in range(0x3001) if chr(c).isspace()])
WHITE_BYTE = np.isin(np.arange(256), WHITE)


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, which travels with the function that uses it."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def cut_places(data: np.ndarray) -> np.ndarray:
    """Where to cut ``data``, bytes of UTF-8: before each space that follows a character other than white space."""
    at = np.flatnonzero(data[1:] == 32) + 1
    before = data[at - 1]
    white = WHITE_BYTE[before]
    wide = np.flatnonzero(before > 127)
    last = [data[np.maximum(at[wide] - n, 0)].astype(np.int64) << 8 * (n - 1) for n in (1, 2, 3)]
    white[wide] = np.isin(last[0] + last[1], WHITE) | np.isin(sum(last), WHITE)
    return at[~white]


class TextEncoder:
    """Encodes whole texts with the tokenizers library, each distinct piece of a batch only once.

    No token crosses from a character other than white space into a space, so texts are cut there
    and the ids of the pieces joined. Pieces are compared, looked up and joined as Arrow columns.
    The first ones are remembered for later batches, as frequent pieces come early.
    """

    REMEMBERED_BYTES = 16 << 20  # pieces and ids kept between batches; other pieces are encoded again
    JOINED = 256  # new pieces that are encoded as one text, and cut apart by the tokens' byte lengths
    GROUP_BYTES = 100_000  # what the library encodes in one call, which bounds its memory

    def __init__(self, tokenizer: str):
        self.tokenizer = make_tokenizer(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.n_bytes[i] = len(token)  # the alphabet has one character for each byte
        self.pieces, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        texts = texts.cast(pa.string()).fill_null("")
        data, ends = _bytes_and_ends(texts)
        starts = np.zeros(len(data) + 1, bool)
        starts[cut_places(data)] = starts[0] = starts[ends] = True
        offsets = np.flatnonzero(starts)
        pieces = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))
        # Remembered pieces come first in the dictionary, in their order, and new ones follow.
        known, found = len(self.pieces), pa.concat_arrays([self.pieces, pieces]).dictionary_encode()
        ids = pa.concat_arrays([self.ids, self._encode(found.dictionary.slice(known))])
        self._remember(found.dictionary, ids)
        joined, piece_ends = _bytes_and_ends(ids.take(found.indices.slice(known)))
        joined, start = joined.tobytes(), 0
        for end in np.concatenate([[0], piece_ends])[np.searchsorted(offsets, ends)].tolist():
            yield joined[start:end]
            start = end

    def _encode(self, pieces: pa.Array) -> pa.Array:
        data, ends = _bytes_and_ends(pieces)
        starts = np.concatenate([[0], ends])
        apart = np.ones(len(data) + 1, bool)  # also where neighbours would share a token
        apart[cut_places(data)] = False
        apart[starts[:: self.JOINED]] = apart[-1] = True
        bounds = starts[apart[starts]]
        encoded, first = [np.empty(0, "<u4")], 0
        while first < len(bounds) - 1:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + self.GROUP_BYTES, "right")) - 1)
            group = [data[a:b].tobytes().decode() for a, b in zip(bounds[first:last], bounds[first + 1 : last + 1], strict=True)]
            encodings = self.tokenizer.encode_batch_fast(group, add_special_tokens=False)
            encoded += [np.array(e.ids, "<u4") for e in encodings]
            first = last
        ids = np.concatenate(encoded)
        places = np.searchsorted(np.cumsum(self.n_bytes[ids]), starts, "right") * 4
        return pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(places), pa.py_buffer(ids)])

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        # An offset into each column is held as well.
        held = _bytes_and_ends(pieces)[1] + _bytes_and_ends(ids)[1] + 12 * np.arange(1, len(pieces) + 1)
        n = int(np.searchsorted(held, self.REMEMBERED_BYTES, "right"))
        if n > len(self.pieces):
            kept = pa.array(np.arange(n))
            self.pieces, self.ids = pieces.take(kept), ids.take(kept)  # copies, as slices would hold everything


def _bytes_and_ends(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of strings or binaries without nulls, and where each value ends in them."""
    _, offsets, data = values.buffers()
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    wide = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offsets, wide)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]


def _encode_rows(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    name = blake2b(tokenizer.encode()).hexdigest()
    end = np.array([end_id], "<u4").tobytes()

    def batch(doc_ids: list, rows: list[bytes], before: int) -> pa.RecordBatch:
        sizes = np.array([len(r) // 4 for r in rows], np.int64)
        ends = np.cumsum(sizes)
        ids = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4"))
        )
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(before + ends - sizes), pa.array(sizes, pa.int32()), ids],
            names=["doc_id", "place", "n_tokens", "ids"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_state(f"tokenizer {name}", lambda: TextEncoder(tokenizer))
        before = 0
        for b in batches:
            doc_ids, rows, held = [], [], 0
            for doc_id, ids in zip(b.column(0).to_pylist(), encode(b.column(1)), strict=True):
                doc_ids.append(doc_id)
                rows.append(ids + end)
                held += len(rows[-1]) // 4
                if held >= BATCH_IDS:
                    yield batch(doc_ids, rows, before)
                    before, doc_ids, rows, held = before + held, [], [], 0
            if rows:
                yield batch(doc_ids, rows, before)
                before += held

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``text`` of every document and write the ids to new files in ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``end_id`` closes each
    document, so a null or empty text has one id. Files and rows ascend by ``doc_id``, nulls
    first; rows that share a ``doc_id`` are all kept and ordered by their text. Columns written:
    ``doc_id``, ``place`` (ids before the document in its file), ``n_tokens``, ``ids``.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    rows = ordered.mapInArrow(
        _encode_rows(tokenizer, end_id), "doc_id long, place long, n_tokens int, ids array<int>"
    )
    rows.write.mode("errorifexists").options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``write_tokens`` with the ``file`` each came from; unused columns are not read."""
    schema = "doc_id long, place long, n_tokens int, ids array<int>"
    return spark.read.schema(schema).parquet(path).withColumn("file", F.input_file_name())


def with_starts(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Add ``start``, the ids of all documents before each one in the dataset at ``path``.

    ``rows`` come from ``read_tokens`` and still have ``file`` and ``place``. One total per file
    is summed up in file order; no ids are read for it.
    """
    totals = read_tokens(spark, path).groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(starts, "file").withColumn("start", F.col("before") + F.col("place")).drop("before")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    values, ends = np.asarray(ids.values, dtype="<i4"), np.asarray(ids.offsets)
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())
