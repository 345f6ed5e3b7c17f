"""Group near-equal vectors with spherical k-means and keep one of each group.

Centres learned from a bounded sample part the directions into cells. Every vector lives in
the cell of its nearest centre and is compared with that of each other centre that is not
much farther away. The margin follows from the least cosine, so that of two similar vectors
one always reaches the other's cell. The vectors of a label are dealt to blocks in the order
of their cells, and each pair of blocks is one task. It yields the number of links of each
vector and its links' groups, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.components import connected_components
from feedloom.llm.vectors import is_usable, matrix
from feedloom.session import stage

#: Vectors a centre stands for, most centres, sample rows per centre.
PER_CENTRE, MOST_CENTRES, SAMPLE = 4000, 4096, 50
#: Vectors in a block at least, and numbers in a larger block at most.
BLOCK, BLOCK_NUMBERS = 1500, 1 << 21


def unit(points: np.ndarray) -> np.ndarray:
    """Rows scaled to length one."""
    points = points / np.abs(points).max(axis=1, keepdims=True, initial=0)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def spherical_kmeans(points: np.ndarray, n_centres: int, rounds: int = 10) -> np.ndarray:
    """Centres of unit vectors by cosine; a centre that loses all its points stays."""
    centres = points[np.random.default_rng(7).choice(len(points), n_centres, replace=False)]
    for _ in range(rounds):
        # In blocks of rows, so that memory doesn't grow with points times centres.
        nearest = np.concatenate([(points[i:i + BLOCK] @ centres.T).argmax(axis=1)
                                  for i in range(0, len(points), BLOCK)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _groups(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links lead to, for the ids of both sides."""
    far = np.iinfo(np.int64).max
    a, b = left.copy(), right.copy()
    while True:
        new_a = np.minimum(a, np.where(linked, b[None], far).min(axis=1, initial=far))
        new_b = np.minimum(b, np.where(linked, new_a[:, None], far).min(axis=0, initial=far))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def _reach(points: np.ndarray, home: np.ndarray, centres: np.ndarray, cells: np.ndarray,
           least: float) -> np.ndarray:
    """Whether each vector is compared with the vectors that live in each of ``cells``.

    The plane halfway between two centres parts their cells. Vectors on its two sides with a
    cosine of ``least`` are ``sqrt(2 - 2 * least)`` apart, so one is within half of that.
    """
    homes, at = np.unique(home, return_inverse=True)
    apart = np.linalg.norm(centres[homes][:, None] - centres[cells][None], axis=2)
    behind = (points * centres[home]).sum(axis=1)[:, None] - points @ centres[cells].T
    return behind <= (np.sqrt(max(0.0, 1 - least) / 2) * apart + 1e-6)[at]


def _compare(table: pa.Table, centres: dict[int, np.ndarray], least: float) -> pa.Table:
    """Links between the two blocks of one comparison, or within one block."""
    ids, copies, home, side = (table[c].to_numpy() for c in ("id", "copies", "cell", "side"))
    dims = len(table["vector"][0])
    points = unit(matrix(table["vector"], dims))
    rough = points.astype(np.float32)
    cells, at = np.unique(home, return_inverse=True)
    reach = _reach(points, home, centres.get(dims, np.eye(1, dims)), cells, least)
    within = table["a"][0] == table["b"][0]
    n, ends = np.zeros(len(ids), np.int64), [np.zeros((2, 0), np.int64)]
    for cell in range(len(cells)):
        for own in (0,) if within else (0, 1):
            living = np.flatnonzero((at == cell) & (side == own))
            coming = np.flatnonzero(reach[:, cell] & (side == (own if within else 1 - own)))
            for i, j in product(range(0, len(coming), BLOCK), range(0, len(living), BLOCK)):
                a, b = coming[i:i + BLOCK], living[j:j + BLOCK]
                near = rough[a] @ rough[b].T >= least - 1e-4
                if not near.any():
                    continue
                a, b = a[near.any(axis=1)], b[near.any(axis=0)]
                # Two vectors that reach each other's cells meet twice: once is enough.
                linked = ((points[a] @ points[b].T >= least)
                          & ((a[:, None] < b) | ~reach[b][:, at[a]].T))
                n[a] += linked @ copies[b]
                n[b] += copies[a] @ linked
                for some, root in zip((a, b), _groups(linked, a, b)):
                    ends.append(np.stack([some, root]))
    a, b = np.concatenate(ends, axis=1)
    root = ids.copy()
    while (root[a] != root[b]).any():
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
    found = n > 0
    return pa.table({"id": pa.array(ids[found], pa.int64()), "n": pa.array(n[found], pa.int64()),
                     "root": pa.array(root[found], pa.int64())})


def _learn_centres(vectors: DataFrame, n: int) -> dict[int, np.ndarray]:
    """Centres for each length of vectors."""
    n_centres = int(min(MOST_CENTRES, max(1, n // PER_CENTRE)))
    draw = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 30)) / (1 << 30)
    sample = (vectors.where(draw < min(1.0, n_centres * SAMPLE / max(n, 1)))
              .select("dims", "vector").toPandas())
    return {dims: spherical_kmeans(unit(np.array(rows.tolist(), np.float64)), min(n_centres, len(rows)))
            for dims, rows in sample.groupby("dims")["vector"]}


def _assign(vectors: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """Add ``cell``, the nearest centre."""
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros(batch.num_rows, np.int32)
            dims = batch["dims"].to_numpy()
            for size in np.unique(dims):
                rows = np.flatnonzero(dims == size)
                own = centres.get(size, np.eye(1, size))
                for i in range(0, len(rows), 1024):
                    some = rows[i:i + 1024]
                    cells[some] = (unit(matrix(batch["vector"].take(pa.array(some)), size)) @ own.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], [*batch.schema.names, "cell"])

    return vectors.mapInArrow(nearest, ", ".join(f"{c} {t}" for c, t in vectors.dtypes) + ", cell int")


def group_similar_vectors(vectors: DataFrame, least: float = 0.93, id: str = "vec_id",
                          vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``, and group them.

    Returns for each row its id, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id that links lead to, its own included) and ``kept`` (whether that is its
    own). Vectors that are null, zero or hold null or non-finite numbers, and rows with a
    null label or id, link with nothing. Vectors of different lengths don't link. Repeated
    rows stay and link with each other. Other columns are ignored. An empty table gives an empty one.
    """
    table = vectors.select(
        F.col(id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
        F.when(is_usable(vector) & F.col(label).isNotNull() & F.col(id).isNotNull(),
               F.xxhash64(F.col(label), F.col(vector))).alias("key_a"),
        F.xxhash64(F.lit(1), F.col(vector)).alias("key_b"))
    keys = ["key_a", "key_b"]
    distinct = stage(table.where("key_a is not null").groupBy(*keys)
                     .agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                          F.first("label").alias("label"), F.first("vector").alias("vector"))
                     .withColumn("dims", F.size("vector")), "distinct-vectors")
    vectors = distinct.select("id", "copies", "label", "vector", "dims")
    centres = _learn_centres(vectors, distinct.count())
    placed = stage(_assign(vectors, centres), "vector-cells")
    place = ["label", "dims"]
    by_cell = Window.partitionBy(*place).orderBy("cell")
    sizes = (placed.groupBy(*place, "cell").agg(F.count("*").alias("size"))
             .withColumn("before", F.sum("size").over(by_cell) - F.col("size"))
             .withColumn("all", F.sum("size").over(Window.partitionBy(*place)))
             .withColumn("block_size", F.greatest(F.lit(BLOCK), F.least(
                 F.ceil(F.col("all") / 4), F.expr(f"{BLOCK_NUMBERS} div dims")))))
    dealt = (placed.join(sizes, [*place, "cell"])
             .withColumn("block", F.expr("(before + pmod(xxhash64(id), size)) div block_size"))
             .withColumn("other", F.explode(F.expr("sequence(0L, (all - 1) div block_size)"))))
    met = dealt.select("id", "copies", "vector", "cell", *place, F.least("block", "other").alias("a"),
                       F.greatest("block", "other").alias("b"),
                       (F.col("block") > F.col("other")).cast("int").alias("side"))
    found = stage(met.groupBy(*place, "a", "b").applyInArrow(
        lambda t: _compare(t, centres, least), "id long, n long, root long"), "vector-links")
    groups = connected_components(found.select("id", "root"))
    classes = (distinct.select(*keys, "id", "copies")
               .join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select(*keys, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (table.select("id", *keys).join(classes, keys, "left")
            .select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id).eqNullSafe(F.col("component_id"))))


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all embeddings of equal label with a cosine of 0.93 or more."""
    return group_similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
