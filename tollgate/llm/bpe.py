"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into words by the vocabulary's pattern. A word that is itself a token is resolved
by one probe of a minimal perfect hash over the vocabulary. Any other word is merged from its
bytes: they form a linked list, and a heap yields the adjacent pair of lowest rank until no pair
is a token. Ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Callable, Iterator
from hashlib import blake2b
from heapq import heapify, heappop, heappush
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgate.llm.pieces import Remembered, encode_texts, worker_state

# Python workers run these functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The split pattern of the 50k vocabularies: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash from byte strings to their values: as many slots as keys.

    Keys fall into buckets, and each bucket, largest first, gets the first seed that sends all
    its keys to free slots. The key is stored in its slot, so an unknown string gives ``None``.
    """

    def __init__(self, values: dict[bytes, int]):
        self.size = max(1, len(values))
        buckets: list[list[tuple[int, int, bytes]]] = [[] for _ in range(self.size // 2 + 1)]
        for key in values:
            bucket, start, step = self._hash(key)
            buckets[bucket % len(buckets)].append((start, step, key))
        self.seeds = [0] * len(buckets)
        self.slots: list[tuple[bytes, int] | None] = [None] * self.size
        order = sorted(range(len(buckets)), key=lambda i: -len(buckets[i]))
        free = iter(range(self.size))
        for i in order:
            keys = buckets[i]
            if len(keys) > 1:
                seed = 0
                while True:
                    at = {self._slot(start, step, seed) for start, step, _ in keys}
                    if len(at) == len(keys) and all(self.slots[s] is None for s in at):
                        break
                    seed += 1
                self.seeds[i] = seed
                for start, step, key in keys:
                    self.slots[self._slot(start, step, seed)] = (key, values[key])
            elif keys:  # a key alone in its bucket takes any free slot, stored as a negative seed
                slot = next(s for s in free if self.slots[s] is None)
                self.seeds[i] = -slot - 1
                self.slots[slot] = (keys[0][2], values[keys[0][2]])

    def _slot(self, start: int, step: int, seed: int) -> int:
        # The prime keeps steps that share a factor with the size from visiting few slots.
        return (start + seed * step) % 2147483647 % self.size

    @staticmethod
    def _hash(key: bytes) -> tuple[int, int, int]:
        h = hash(key)  # stable within the process, which both builds and asks the table
        return h & 0xFFFFF, h >> 20 & 0x3FFFFF, h >> 42 & 0x3FFFFF

    def get(self, key: bytes) -> int | None:
        h = hash(key)
        seed = self.seeds[(h & 0xFFFFF) % len(self.seeds)]
        if seed < 0:
            found = self.slots[-seed - 1]
        else:
            found = self.slots[((h >> 20 & 0x3FFFFF) + seed * (h >> 42 & 0x3FFFFF)) % 2147483647 % self.size]
        return found[1] if found and found[0] == key else None


class BytePairEncoder:
    """Ids of words by rank, as the public rank files define them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import regex

        self.words = regex.compile(pattern).findall
        self.letters_are_words = pattern == SPLIT_PATTERN
        self.tokens = PerfectHash(ranks)
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        self.base = max(ranks.values()) + 1
        # Every way to put a token together from two others, by the ids of its halves.
        self.merged = {
            ranks[token[:i]] * self.base + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }

    def encode_word(self, word: bytes) -> list[int]:
        whole = self.tokens.get(word)
        return self.merge(word) if whole is None else [whole]

    def merge(self, word: bytes) -> list[int]:
        """Merge bytes pair by pair, lowest rank first and leftmost among equals."""
        get, base, n, byte = self.merged.get, self.base, len(word), self.bytes
        ids = [byte[b] for b in word]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # The rank of the pair that starts at each place; what the heap says otherwise is stale.
        pairs = [get(a * base + b) for a, b in pairwise(ids)]
        pairs.append(None)
        # One number orders by rank, then place.
        heap = [r * n + i for i, r in enumerate(pairs) if r is not None]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), n)
            if pairs[i] != rank:
                continue
            j = after[i]
            ids[i], pairs[i], pairs[j] = rank, None, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                pairs[i] = r = get(rank * base + ids[k])
                if r is not None:
                    heappush(heap, r * n + i)
            if i:
                h = before[i]
                pairs[h] = r = get(ids[h] * base + rank)
                if r is not None:
                    heappush(heap, r * n + h)
        merged, i = [], 0
        while i < n:
            merged.append(ids[i])
            i = after[i]
        return merged

    def encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        for piece in pieces:
            # Letters after a space are the usual case, and one word.
            if self.letters_are_words and piece[:1] == " " and piece[1:].isalpha():
                ids = self.encode_word(piece.encode())
            else:
                ids = [i for word in self.words(piece) for i in self.encode_word(word.encode())]
            yield pack(f"<{len(ids)}I", *ids)


def encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[Column | str], Column]:
    """A column function from text to ids: ``docs.withColumn("ids", encoder(ranks)("text"))``.

    Special tokens have no meaning in a text. A null or empty text gives an empty binary. The
    vocabulary travels with the function; its size does not depend on the data.
    """
    name = blake2b(repr((sorted(ranks.items()), pattern)).encode()).hexdigest()

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = worker_state(f"bpe {name}", lambda: BytePairEncoder(ranks, pattern))
        known = worker_state(f"pieces {name}", Remembered)
        for texts in batches:
            yield pa.array(encode_texts((t.as_py() for t in texts), known, bpe.encode_pieces), pa.binary())

    return encode


def decoder(ranks: dict[bytes, int]) -> Callable[[Column | str], Column]:
    """A column function from ids to the bytes they stand for; null ids give an empty binary.

    The result is binary, as ids cut out of a text may split a character.
    """
    tokens = {rank: token for token, rank in ranks.items()}

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array(
                (b"".join(map(tokens.__getitem__, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in ids),
                pa.binary(),
            )

    return decode
