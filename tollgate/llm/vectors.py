"""Checks and conversions shared by operators on embedding vectors."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python workers run these functions without the package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def dimension(vectors: DataFrame, vector: str) -> int:
    """The most frequent length of usable vectors; 0 if there are none."""
    return vectors.filter(usable(F.col(vector))).agg(F.mode(F.size(vector))).first()[0] or 0


def matrix(column: pa.Array | pa.ChunkedArray, dtype: str = "f8") -> np.ndarray:
    """A list column without nulls as a matrix with one row for each vector."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten()).astype(dtype).reshape(len(column), -1)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the rows of ``a`` with those of ``b`` in double precision, alike for equal rows."""
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))
