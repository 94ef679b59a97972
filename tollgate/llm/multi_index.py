"""Nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length 1 and cut into halves. Each half is assigned to the nearest of a few
centroids of its own, so a pair of centroids names a cell and few centroids give many cells. A
query visits cells by the sum of its halves' distances, found in order with a heap, until the
cells hold a given share of all vectors, and enough for its answer. What they hold is then ranked by the exact cosine.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.vectors import cosine, dimension, matrix, usable

# Python workers run these functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAINING_VECTORS = 20_000  # about so many vectors place the centroids; all are indexed
CENTROIDS = 16  # for each half, so 256 cells
VISITED = 0.6  # share of vectors a query meets; random vectors need this much for a recall of 0.9
BLOCK = 4096  # vectors of a cell that one task compares


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids * centroids).sum(1) - 2 * x @ centroids.T


def _centroids(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Lloyd's algorithm from ``k`` of the vectors; an empty centroid stays where it is."""
    centers = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(20):
        near = _distances(x, centers).argmin(1)
        counts = np.bincount(near, minlength=len(centers))
        sums = np.zeros_like(centers)
        np.add.at(sums, near, x)
        centers = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centers)
    return centers


@dataclass
class MultiIndex:
    """Entries ``(cell, block, id, vector)``, both codebooks, and how many entries each cell has."""

    entries: DataFrame
    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray

    @property
    def blocks(self) -> np.ndarray:
        return np.maximum(1, -(-self.sizes // BLOCK))

    def cells(self, vector: np.ndarray, visited: float, least: int) -> list[int]:
        """Cells by the sum of both halves' distances until they hold the share ``visited`` and ``least`` vectors."""
        half, wanted = self.first.shape[1], max(visited * self.sizes.sum(), least)
        a, b = _distances(vector[None, :half], self.first)[0], _distances(vector[None, half:], self.second)[0]
        order_a, order_b = np.argsort(a), np.argsort(b)
        heap, seen, found, held = [(a[order_a[0]] + b[order_b[0]], 0, 0)], {(0, 0)}, [], 0
        while heap and held < wanted:
            _, i, j = heappop(heap)
            cell = int(order_a[i] * len(b) + order_b[j])
            if self.sizes[cell]:
                found.append(cell)
                held += self.sizes[cell]
            for i2, j2 in ((i + 1, j), (i, j + 1)):
                if i2 < len(a) and j2 < len(b) and (i2, j2) not in seen:
                    seen.add((i2, j2))
                    heappush(heap, (a[order_a[i2]] + b[order_b[j2]], i2, j2))
        return found


def build(vectors: DataFrame, centroids: int = CENTROIDS, training_vectors: int = TRAINING_VECTORS, seed: int = 0) -> MultiIndex | None:
    """Index every usable vector of ``vectors`` (``id``, ``vector``); ``None`` if there is none.

    Vectors of another length than most are left out. Centroids come from a sample chosen by a
    hash of the id.
    """
    size = dimension(vectors, "vector")
    if not size:
        return None
    good = vectors.filter(usable(F.col("vector")) & (F.size("vector") == size))
    share = min(1.0, training_vectors / good.count())
    chosen = good.filter(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) <= share * (1 << 30)).select("vector")
    x = _unit(matrix(chosen.toArrow().column(0)))
    rng, half = np.random.default_rng(seed), size // 2
    first, second = _centroids(x[:, :half], centroids, rng), _centroids(x[:, half:], centroids, rng)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _unit(matrix(batch.column(1)))
                cell = _distances(v[:, :half], first).argmin(1) * len(second) + _distances(v[:, half:], second).argmin(1)
                yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), *batch.columns], names=["cell", "id", "vector"])

    entries = good.select("id", F.col("vector").cast("array<double>")).mapInArrow(assign, "cell int, id long, vector array<double>").checkpoint()
    sizes = np.zeros(len(first) * len(second), np.int64)
    for cell, n in entries.groupBy("cell").count().collect():  # one row for each cell
        sizes[cell] = n
    index = MultiIndex(entries, first, second, sizes)
    blocks = F.element_at(F.array(*[F.lit(int(n)) for n in index.blocks]), F.col("cell") + 1)
    index.entries = entries.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    return index


def _visits(index: MultiIndex, visited: float, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    first, second, sizes, blocks = index.first, index.second, index.sizes, index.blocks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = MultiIndex(None, first, second, sizes)
        for batch in batches:
            for i, vector in enumerate(_unit(matrix(batch.column(1))) if batch.num_rows else []):
                places = [(c, b) for c in codebooks.cells(vector, visited, least) for b in range(blocks[c])]
                cell, block = np.array(places, np.int32).reshape(-1, 2).T
                same = batch.take(pa.array(np.full(len(places), i)))
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(block), *same.columns], names=["cell", "block", "query_id", "query"])

    return run


def search(index: MultiIndex, queries: DataFrame, k: int = 5, visited: float = VISITED) -> DataFrame:
    """The ``k`` nearest entries found for each query (``id``, ``vector``), its own id left out.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the cosine of the original
    vectors in double precision; ties go to the smaller id. Queries without a direction or of
    another length get no rows. A cell is compared in blocks, so one that holds very many equal
    vectors is shared between tasks.
    """
    length = index.first.shape[1] + index.second.shape[1]
    good = queries.filter(usable(F.col("vector")) & (F.size("vector") == length))
    visits = good.select("id", F.col("vector").cast("array<double>")).mapInArrow(
        _visits(index, visited, k + 1), "cell int, block int, query_id long, query array<double>"
    )

    def best(entries: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if entries.num_rows and asked.num_rows:
            x, ids = matrix(entries.column("vector")), entries.column("id").to_numpy()
            q, names = matrix(asked.column("query")), asked.column("query_id").to_numpy()
            units = _unit(x).T
            for name, vector in zip(names, q, strict=True):
                near = vector / np.linalg.norm(vector) @ units
                near[ids == name] = -2
                # Rounding differs between columns of a product: keep near ties and score them alike.
                least = np.partition(near, -k)[-k] if len(near) > k else -1.5
                chosen = np.flatnonzero((near >= least - 1e-9) & (near > -2))
                scores = cosine(x[chosen], vector[None])
                top = np.lexsort((ids[chosen], -scores))[:k]
                found += [(name, ids[chosen[t]], scores[t]) for t in top]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "id", "score"])

    found = index.entries.groupBy("cell", "block").cogroup(visits.groupBy("cell", "block")).applyInArrow(
        best, "query_id long, id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
