"""Vectors held in array columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for vectors that aren't null and hold only finite numbers."""
    return F.coalesce(F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x)
                               & (F.abs(x) < float("inf"))), F.lit(False))


def is_usable(vector: str) -> Column:
    """True for vectors that aren't null or zero and hold only finite numbers."""
    return is_finite(vector) & F.coalesce(F.exists(F.col(vector), lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """Rows of equally long lists as a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors, their places in the column and their rows as a matrix."""
    dims = np.diff(column.offsets.to_numpy())
    for size in np.unique(dims):
        rows = np.flatnonzero(dims == size)
        yield rows, matrix(column.take(pa.array(rows)), int(size))
