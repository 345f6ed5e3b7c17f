"""Whiten vectors: uncorrelated components of equal variance along the directions of most variance.

Vectors become whole numbers, so that their sums and the sums of products are exact in any
order and on any number of executors. The covariance they give is as large as two vectors are
long, whatever the number of rows; its components are found on the driver by contour
integration (see ``eigen``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.eigen import largest_eigenpairs
from feedloom.llm.vectors import by_length, is_finite
from feedloom.session import stage

#: Largest whole number that a vector's component becomes.
MOST = 1 << 50
LONG = (1 << 63) - 1


def whole_numbers(points: np.ndarray, scale: int, offset: int) -> np.ndarray:
    """``floor(scale * c) + offset`` of each component, at most 2**50 in size."""
    return np.clip(np.floor(scale * points) + offset, -MOST, MOST).astype(np.int64)


def products(y: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of the product of each two columns, as Python integers."""
    total = np.zeros((y.shape[1], y.shape[1]), object)
    rows = (1 << 53) // max(1, int(np.abs(y).max(initial=0)) ** 2)
    if rows == 0:
        return y.astype(object).T @ y.astype(object)
    for i in range(0, len(y), rows):
        part = y[i:i + rows].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> dict[int, list[int]]:
    """Sums of the numbers that ``measure`` gives for batches, for each length of vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, points in by_length(batch["vector"]):
                own = measure(points)
                sums[points.shape[1]] = sums.get(points.shape[1], 0) + own
        for dims, own in sums.items():
            yield pa.RecordBatch.from_pydict({
                "dims": pa.array([dims] * len(own), pa.int32()),
                "place": pa.array(range(len(own)), pa.int32()),
                "total": pa.array([Decimal(int(v)) for v in own], pa.decimal128(38, 0))})

    table = (vectors.select("vector").mapInArrow(add, "dims int, place int, total decimal(38,0)")
             .groupBy("dims", "place").agg(F.sum("total").alias("total")).toArrow())
    found: dict[int, dict[int, int]] = {}
    for dims, place, total in zip(*(table[c].to_pylist() for c in ("dims", "place", "total"))):
        found.setdefault(dims, {})[place] = int(total)
    return {dims: [own[i] for i in range(len(own))] for dims, own in found.items()}


@dataclass(frozen=True)
class Whitener:
    """What was learned from ``n`` vectors of equal length.

    ``sums`` adds up their whole numbers. ``axes`` holds a unit eigenvector of their covariance
    in each column and ``variances`` its eigenvalue, falling; ``trace`` is the whole variance.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        """Whitened rows of ``x``, and each row's summed squares of ``n * x - sums``.

        A sum that doesn't fit a long is null.
        """
        middle = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        y = x - middle
        centred = y - rest / self.n
        rough = (centred ** 2).sum(axis=1) * float(self.n) ** 2
        small = rough < 2.0 ** 62
        deviation: list[int | None] = ((y * small[:, None] * self.n - rest) ** 2).sum(axis=1).tolist()
        for i in np.flatnonzero(~small):
            exact = sum((int(v) * self.n - int(r)) ** 2 for v, r in zip(y[i], rest))
            deviation[i] = exact if exact <= LONG else None
        return centred @ self.axes / np.sqrt(self.variances), deviation


def learn_whitening(vectors: DataFrame, components: int = 8, scale: int = 1024,
                    offset: int = 100_000) -> dict[int, Whitener]:
    """Learn from all rows of column ``vector`` (finite numbers), apart for each length.

    The covariance is exact up to one rounding of each entry.
    """
    def numbers(points: np.ndarray) -> np.ndarray:
        return whole_numbers(points, scale, offset)

    sums = _totals(vectors, lambda points: np.append(len(points), numbers(points).astype(object).sum(axis=0)))
    means = {dims: np.array([s // own[0] for s in own[1:]], np.int64) for dims, own in sums.items()}
    pairs = _totals(vectors, lambda points: products(
        numbers(points) - means[points.shape[1]])[np.triu_indices(points.shape[1])])
    found = {}
    for dims, own in pairs.items():
        n, rest = sums[dims][0], [s % sums[dims][0] for s in sums[dims][1:]]
        covariance = np.zeros((dims, dims))
        for (i, j), total in zip(combinations_with_replacement(range(dims), 2), own):
            covariance[i, j] = covariance[j, i] = (n * total - rest[i] * rest[j]) / (n * n)
        variances, axes = largest_eigenpairs(covariance, components)
        found[dims] = Whitener(n, sums[dims][1:], axes, variances, float(np.trace(covariance)))
    return found


def whiten_vectors(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 100_000,
                   id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, dict[int, Whitener]]:
    """Whiten all vectors by the covariance of all of them.

    Each component c counts as the whole number ``floor(scale * c) + offset``, at most 2**50
    in size. Returns one row per vector with ``id``, ``dims``, ``n`` (vectors learned from),
    ``deviation`` (see :class:`Whitener`) and the array ``whitened``, and what was learned for
    each length of vectors. ``whitened`` has ``components`` entries, or as many as the vector.
    Entries along directions without variance are null.

    Vectors that are null, empty or hold null or non-finite entries are left out. Vectors of different
    lengths are whitened apart. Repeated rows count each, null ids stay, and other columns are
    ignored. An empty table gives an empty one.
    """
    table = vectors.where(is_finite(vector) & (F.size(vector) > 0)).select(
        F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
    learned = learn_whitening(table, components, scale, offset)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, points in by_length(batch["vector"]):
                dims = points.shape[1]
                own = learned[dims]
                white, deviation = own.apply(whole_numbers(points, scale, offset))
                missing = [None] * (min(components, dims) - white.shape[1])
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"].take(pa.array(rows)), "dims": pa.array([dims] * len(rows), pa.int32()),
                    "n": pa.array([own.n] * len(rows), pa.int64()), "deviation": pa.array(deviation, pa.int64()),
                    "whitened": pa.array([row + missing for row in white.tolist()], pa.list_(pa.float64()))})

    white = table.mapInArrow(apply, "id long, dims int, n long, deviation long, whitened array<double>")
    return stage(white, "whitened"), learned


def identity_error(white: DataFrame, components: int) -> float:
    """Largest difference between an entry of the whitened vectors' covariance and the identity."""
    def entry(i: int) -> Column:
        return F.get("whitened", F.lit(i))

    pairs = list(combinations_with_replacement(range(components), 2))
    found = white.groupBy("dims").agg(*(F.covar_pop(entry(i), entry(j)).alias(f"{i}_{j}")
                                        for i, j in pairs)).collect()
    return max((abs(row[f"{i}_{j}"] - (i == j)) for row in found for i, j in pairs
                if row[f"{i}_{j}"] is not None), default=0.0)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row each."""
    white, learned = whiten_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    shares = [(dims, i + 1, float(own.variances[i] / own.trace) if i < len(own.variances) else 0.0)
              for dims, own in learned.items() for i in range(min(8, dims))]
    explained = spark.createDataFrame(shares, "dims int, component int, explained double")
    return (white.select("id", "dims", "n", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .withColumn("component", F.col("place") + 1)
            .join(F.broadcast(explained), ["dims", "component"])
            .select(F.col("id").alias("vec_id"), "component", "n", "deviation", "whitened", "explained",
                    F.lit(identity_error(white, 8)).alias("identity_error")))
