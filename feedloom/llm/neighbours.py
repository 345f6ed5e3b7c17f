"""Find nearest neighbours by inner product with one vantage-point tree per shard.

One extra coordinate lifts all vectors to the same length, so that the largest inner
product is the smallest distance. Each node of a tree parts its points by their distance
from a vantage point. By the triangle inequality a search can skip a side that is farther
away than the neighbours found so far; multiplying their distance by a factor below one
skips more and may miss some. Factor one gives exact results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.vectors import is_usable, matrix
from feedloom.session import stage

SHARD, QUERY_BLOCK, LEAF = 8192, 4096, 256
INDEX = "dims int, shard long, ids array<long>, points binary, inner array<double>, outer array<double>"


@dataclass
class VantageTree:
    """Points in tree order. The node over ``lo:hi`` has its vantage point at ``lo``.

    The nearer half of its other points follows, then the farther half; ``inner[lo]`` and
    ``outer[lo]`` are the largest and smallest distance in them.
    """

    ids: np.ndarray
    points: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> VantageTree:
        order = np.arange(len(ids))
        inner, outer = np.zeros(len(ids)), np.zeros(len(ids))
        open_ = [(0, len(ids))]
        while open_:
            lo, hi = open_.pop()
            if hi - lo <= LEAF:
                continue
            rest = order[lo + 1:hi]
            away = np.linalg.norm(points[rest] - points[order[lo]], axis=1)
            near_first = np.argsort(away, kind="stable")
            order[lo + 1:hi] = rest[near_first]
            middle = (lo + 1 + hi) // 2
            inner[lo], outer[lo] = away[near_first[[middle - lo - 2, middle - lo - 1]]]
            open_ += [(lo + 1, middle), (middle, hi)]
        return cls(ids[order], points[order], inner, outer)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int,
               factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of the query, id and inner product of up to ``k`` neighbours each."""
        n, lengths = len(queries), (queries ** 2).sum(axis=1)
        radius = (self.points[0] ** 2).sum()
        best = np.full((n, k), -np.inf)
        names = np.full((n, k), np.iinfo(np.int64).max)

        def meet(lo: int, hi: int, who: np.ndarray) -> None:
            scores = queries[who] @ self.points[lo:hi].T
            own = query_ids[who][:, None] == self.ids[None, lo:hi]
            q, p = np.nonzero((scores >= best[who, -1][:, None]) & ~own)
            if not len(q):
                return
            touched = np.unique(q)
            row = np.concatenate([np.repeat(touched, k), q])
            score = np.concatenate([best[who[touched]].ravel(), scores[q, p]])
            name = np.concatenate([names[who[touched]].ravel(), self.ids[lo + p]])
            order = np.lexsort((name, -score, row))
            row = row[order]
            first = np.searchsorted(row, touched)
            keep = order[(first[:, None] + np.arange(k)).ravel()]
            best[who[touched]] = score[keep].reshape(-1, k)
            names[who[touched]] = name[keep].reshape(-1, k)

        def reach(who: np.ndarray) -> np.ndarray:
            """Distance within which a point could still be among a query's neighbours."""
            return factor * np.sqrt(np.maximum(0, lengths[who] + radius - 2 * best[who, -1])) + 1e-9

        def visit(lo: int, hi: int, who: np.ndarray) -> None:
            if hi - lo <= LEAF:
                meet(lo, hi, who)
                return
            meet(lo, lo + 1, who)
            away = np.sqrt(np.maximum(0, lengths[who] + radius - 2 * (queries[who] @ self.points[lo])))
            middle = (lo + 1 + hi) // 2
            near = away <= (self.inner[lo] + self.outer[lo]) / 2
            for side, nearest_first in ((near, True), (~near, False)):
                own, d = who[side], away[side]
                for inside in (nearest_first, not nearest_first):
                    if inside != nearest_first:
                        ok = (d - reach(own) <= self.inner[lo]) if inside else (d + reach(own) >= self.outer[lo])
                        own = own[ok]
                    if len(own):
                        visit(*((lo + 1, middle) if inside else (middle, hi)), own)

        visit(0, len(self.ids), np.arange(n))
        row, place = np.nonzero(best > -np.inf)
        return row, names[row, place], best[row, place]


def build_index(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Index every usable vector: one tree per shard of about 8,192 vectors."""
    usable = vectors.where(is_usable(vector) & F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
        F.size(vector).alias("dims"))
    n, longest = usable.agg(F.count("*"), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x * x))).first()

    def build(table: pa.Table) -> pa.Table:
        dims = table["dims"][0].as_py()
        points = matrix(table["vector"], dims)
        lift = np.sqrt(np.maximum(0, longest - (points ** 2).sum(axis=1)))
        order = np.argsort(table["id"].to_numpy(), kind="stable")
        tree = VantageTree.build(table["id"].to_numpy()[order], np.column_stack([points, lift])[order])
        return pa.table({"dims": pa.array([dims], pa.int32()), "shard": table["shard"][:1],
                         "ids": pa.array([tree.ids], pa.list_(pa.int64())),
                         "points": pa.array([tree.points.tobytes()], pa.binary()),
                         "inner": pa.array([tree.inner], pa.list_(pa.float64())),
                         "outer": pa.array([tree.outer], pa.list_(pa.float64()))})

    return stage(usable.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(max(1, -(-n // SHARD)))))
                 .groupBy("dims", "shard").applyInArrow(build, INDEX), "vector-index")


def nearest(index: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0,
            id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` indexed vectors with the largest inner product with each query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller
    id; a query's own id is left out, and there are fewer rows if the index holds fewer
    vectors. Vectors that are null, zero or hold null or non-finite numbers take no part,
    nor do rows without an id; vectors of different lengths don't meet. Equal rows of an id
    count as several vectors. Queries meet each shard in blocks, so no task holds more than
    one shard and one block. Other columns are ignored. Without queries or vectors the result is empty.
    """
    usable = queries.where(is_usable(vector) & F.col(id).isNotNull()).select(
        F.size(vector).alias("dims"), F.col(id).cast("long").alias("query_id"),
        F.col(vector).cast("array<double>").alias("vector"))
    blocks = max(1, -(-usable.count() // QUERY_BLOCK))
    shards = index.select("dims", "shard")
    asked = (usable.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
             .join(F.broadcast(shards.groupBy("dims").agg(F.collect_list("shard").alias("shards"))), "dims")
             .select("dims", F.explode("shards").alias("shard"), "block", "query_id", "vector"))
    trees = index.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            t = left.slice(0, 1).to_pydict()
            dims = t["dims"][0]
            tree = VantageTree(np.array(t["ids"][0]), np.frombuffer(t["points"][0]).reshape(-1, dims + 1),
                               np.array(t["inner"][0]), np.array(t["outer"][0]))
            names = right["query_id"].to_numpy()
            lifted = np.column_stack([matrix(right["vector"], dims), np.zeros(len(names))])
            row, found, scores = tree.search(names, lifted, k, factor)
            names = names[row]
        else:
            names, found, scores = [], [], []
        return pa.table({"query_id": pa.array(names, pa.int64()), "vec_id": pa.array(found, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    key = ["dims", "shard", "block"]
    found = (trees.groupBy(*key).cogroup(asked.groupBy(*key))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all the others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(build_index(vectors), vectors.where("vec_id % 20 = 0"), k=20, factor=0.8)
