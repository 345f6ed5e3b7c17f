"""Cluster vectors around centroids and scan only those that may have changed sides.

Every vector remembers its cluster and a lower bound of its distance to any other centroid.
When centroids move, the bound is loosened by the most that any vector of the cluster can have
come nearer to another centroid. The cluster's vectors lie in a sphere, and the plane through
its centre and the ends of a centroid's move shows how much of that move points towards them:
mostly far less than its whole length. Vectors still nearer to their own centroid than the
bound stay; all others are compared with every centroid. Vectors and centroids are whole
numbers, so distances are exact and the result is that of comparing all with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.vectors import is_finite, matrix
from feedloom.session import stage

#: Squared distances of vectors with smaller components are exact in double precision.
EXACT = 1 << 22
#: Largest component: squared distances of up to 128 of them fit a long.
MOST = 1 << 27
STATE = "id long, x array<int>, cluster int, distance long, others double"


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows ``x`` to every centroid."""
    if max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)) < EXACT:
        a, b = x.astype(np.float64), centroids.astype(np.float64)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def loosening(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, the most that any of its vectors can have come nearer to another centroid.

    ``radius`` holds each cluster's largest distance to its centroid in ``before``. A centroid
    that moves from p to q comes nearer to a vector v by ``2 * |q - p| * h / (|v - p| + |v - q|)``,
    with h the place of v along the move, counted from its middle. Over the sphere, h is at
    most that of the centre plus the radius, and the distances differ from the centre's by at
    most the radius. A result below zero means that all other centroids moved away.
    """
    if len(before) < 2:
        return np.zeros(len(before))
    p, q = before.astype(np.float64), after.astype(np.float64)
    move = np.linalg.norm(q - p, axis=1)
    along = (q - p) / np.maximum(move, 1e-300)[:, None]
    h = p @ along.T - ((p + q) / 2 * along).sum(axis=1) + radius[:, None]
    far = (np.linalg.norm(p[:, None] - p[None], axis=2) + np.linalg.norm(p[:, None] - q[None], axis=2))
    sums = np.where(h > 0, np.maximum(far - 2 * radius[:, None], move), far + 2 * radius[:, None])
    nearer = np.minimum(2 * move * h / np.maximum(sums, 1e-300), move)
    nearer[:, move == 0] = 0
    np.fill_diagonal(nearer, -np.inf)
    rounding = 1e-9 * (1 + np.abs(p).max() + np.abs(q).max())
    return nearer.max(axis=1) + rounding


def reassign(x: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, others: np.ndarray,
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid, squared distance and bound of each vector, and which were scanned.

    ``cluster`` holds the former clusters, ``others`` lower bounds of the distances to all
    other centroids. Ties go to the smaller number.
    """
    cluster, others = cluster.copy(), others.copy()
    distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
    scanned = ~(np.sqrt(distance) * (1 + 1e-9) < others)
    rows = np.flatnonzero(scanned)
    for i in range(0, len(rows), 1024):
        some = rows[i:i + 1024]
        away = squared_distances(x[some], centroids)
        cluster[some] = away.argmin(axis=1)
        distance[some] = away.min(axis=1)
        others[some] = np.sqrt(np.partition(away, 1, axis=1)[:, 1]) if len(centroids) > 1 else np.inf
    return cluster, distance, others, scanned


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray,
            loosen: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = matrix(batch["x"], centroids.shape[1]).astype(np.int64)
        if loosen is None:
            cluster, others = np.zeros(len(x), np.int64), np.zeros(len(x))
        else:
            cluster = batch["cluster"].to_numpy().astype(np.int64)
            others = batch["others"].to_numpy() - loosen[cluster]
        cluster, distance, others, _ = reassign(x, centroids, cluster, others)
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "x": batch["x"],
                                          "cluster": cluster.astype(np.int32),
                                          "distance": distance, "others": others})


def _move(assigned: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each cluster's mean, rounded down, and its radius around the former centroid."""
    dims = centroids.shape[1]
    sums = [F.sum(F.get("x", F.lit(i)).cast("long")).alias(f"s{i}") for i in range(dims)]
    moved, radius = centroids.copy(), np.zeros(len(centroids))
    for row in (assigned.groupBy("cluster")
                .agg(F.count("*").alias("n"), F.max("distance").alias("far"), *sums).collect()):
        moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(dims)]
        radius[row["cluster"]] = row["far"] ** 0.5 * (1 + 1e-9)
    return moved, radius


@dataclass(frozen=True)
class Clusters:
    """``members``: id, cluster and squared distance of each vector; row i of ``centroids``
    is that of cluster i."""

    members: DataFrame
    centroids: np.ndarray


def cluster_vectors(vectors: DataFrame, n_clusters: int = 40, rounds: int = 5, seed: int = 2,
                    dims: int = 64, scale: int = 256, id: str = "vec_id",
                    vector: str = "embedding") -> Clusters:
    """Cluster the vectors with ``dims`` finite components around ``n_clusters`` centroids.

    A component becomes the whole number ``floor(scale * component)``, at most 2**27 in size.
    The first centroids are the vectors whose ``<seed>:<id>`` has the smallest SHA-256; each
    round assigns every vector to the nearest one (ties to the smaller number) and moves each
    centroid to the mean of its vectors, rounded down. A centroid without vectors stays.

    Null vectors, vectors of other lengths and those with null or non-finite components are
    left out. Vectors without an id are clustered, but none starts as a centroid. Repeated
    rows count each. Other columns are ignored. An empty table has no clusters; one with fewer
    vectors than ``n_clusters`` has as many clusters as vectors.
    """
    whole = F.transform(F.col(vector), lambda c: F.greatest(F.lit(-MOST), F.least(
        F.lit(MOST), F.floor(c.cast("double") * scale))).cast("int"))
    table = (vectors.where((F.size(vector) == dims) & is_finite(vector))
             .select(F.col(id).cast("long").alias("id"), whole.alias("x")))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = table.where("id is not null").orderBy(draw, "x").limit(n_clusters).select("x").collect()
    if not first:
        first = table.orderBy("x").limit(1).select("x").collect()
    centroids = np.array([row["x"] for row in first], np.int64).reshape(-1, dims)
    if not len(centroids):
        return Clusters(table.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")),
                        centroids)
    loosen = None
    for nth in range(rounds + 1):
        held = centroids, loosen
        table = stage(table.mapInArrow(lambda b, held=held: _assign(b, *held), STATE), "clusters")
        if nth < rounds:
            moved, radius = _move(table, centroids)
            loosen = loosening(centroids, moved, radius)
            centroids = moved
    return Clusters(table.select("id", "cluster", "distance"), centroids)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with how tight its cluster and the whole result are."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    sums = {r["cluster"]: r["sum"] for r in found.members.groupBy("cluster")
            .agg(F.expr("try_sum(distance)").alias("sum")).collect()}
    total = None if None in sums.values() else sum(sums.values())
    names = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in found.centroids]
    about = spark.createDataFrame([(i, sums.get(i), total, name) for i, name in enumerate(names)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.members.join(F.broadcast(about), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
                    "centroid_sha256"))
