"""Clusters and whitening compared with plain numpy over made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from feedloom.llm.centroids import cluster_embeddings, cluster_vectors, loosening, reassign, squared_distances
from feedloom.llm.eigen import largest_eigenpairs
from feedloom.llm.whitening import identity_error, learn_whitening, whiten_vectors

VECTORS = "vec_id long, embedding array<float>, x int, cluster string, label int"


def _blobs(n: int, dims: int, n_blobs: int = 6) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(0, 1, (n_blobs, dims))[rng.integers(0, n_blobs, n)] + rng.normal(0, 0.1, (n, dims))


def _table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v],
                                   7, "other", None) for i, v in zip(ids, vectors)], VECTORS)


def _lloyd(x: np.ndarray, ids: list[int], k: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = x[order[:k]].copy()
    for _ in range(rounds):
        nearest = ((x[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
        for j in range(len(centroids)):
            if (nearest == j).any():
                centroids[j] = x[nearest == j].sum(axis=0) // (nearest == j).sum()
    return centroids, ((x[:, None] - centroids[None]) ** 2).sum(axis=2)


def test_clusters_equal_those_of_comparing_all_with_all(spark):
    points = _blobs(300, 8).astype(np.float32)
    points[40:60] = points[20:40]
    found = cluster_vectors(_table(spark, points), n_clusters=12, rounds=5, dims=8)
    centroids, away = _lloyd(np.floor(256 * points.astype(float)).astype(np.int64), list(range(300)), 12, 5)
    rows = found.members.toPandas().sort_values("id")
    assert (found.centroids == centroids).all()
    assert rows["cluster"].tolist() == away.argmin(axis=1).tolist()
    assert rows["distance"].tolist() == away.min(axis=1).tolist()


def test_bounds_hold_and_spare_most_scans():
    x = np.floor(1000 * _blobs(3000, 6, 30)).astype(np.int64)
    rng = np.random.default_rng(3)
    centroids = x[rng.choice(len(x), 20, replace=False)]
    cluster, distance, others, _ = reassign(x, centroids, np.zeros(len(x), int), np.zeros(len(x)))
    scans = []
    for _ in range(8):
        moved, radius = centroids.copy(), np.zeros(20)
        for j in np.unique(cluster):
            moved[j] = x[cluster == j].mean(axis=0)
            radius[j] = np.sqrt(distance[cluster == j].max())
        loosen = loosening(centroids, moved, radius)
        drift = np.linalg.norm(moved - centroids, axis=1)
        assert (loosen <= drift.max() + 1e-3).all()
        bound = others - loosen[cluster]
        away = np.sqrt(squared_distances(x, moved).astype(float))
        away[np.arange(len(x)), cluster] = np.inf
        assert (bound <= away.min(axis=1) + 1e-6).all()
        cluster, distance, others, scanned = reassign(x, moved, cluster, bound)
        assert (cluster == squared_distances(x, moved).argmin(axis=1)).all()
        scans.append(scanned.mean())
        centroids = moved
    assert scans[-1] < 0.2


def test_a_centroid_loosens_bounds_by_less_than_its_move():
    before = np.array([[0, 0], [100, 0]])
    after = np.array([[0, 0], [100, 60]])
    assert loosening(before, after, np.array([10.0, 10.0]))[0] < 0


def test_large_components_have_exact_distances():
    x = np.array([[1 << 26, -(1 << 26)], [3, 5]])
    assert squared_distances(x, x[::-1])[0, 0] == ((1 << 26) - 3) ** 2 + ((1 << 26) + 5) ** 2


def test_clusters_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[1, 2], [1, 2], None, [1, None], [nan, 1], [inf, 1], [1, 2, 3], [], [1e30, -1e30], [0, 0]]
    found = cluster_vectors(_table(spark, rows, [5, 5, 1, 2, 3, 4, 6, 7, 8, None]), n_clusters=40, dims=2)
    members = {(r["id"], r["cluster"]) for r in found.members.collect()}
    assert {i for i, _ in members} == {5, 8, None} and found.members.count() == 4
    assert len(found.centroids) == 3
    empty = cluster_vectors(_table(spark, []), dims=2)
    assert empty.members.count() == 0 and len(empty.centroids) == 0


def test_cluster_report_of_an_empty_table(spark, tmp_path):
    _table(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert cluster_embeddings(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("case", ["random", "few", "equal", "many", "flat"])
def test_eigenpairs_equal_those_of_a_dense_solver(case):
    rng = np.random.default_rng(2)
    x = rng.standard_normal({"random": (90, 30), "few": (4, 30), "many": (300, 80)}.get(case, (9, 9)))
    a = {"equal": 3 * np.eye(9), "flat": np.zeros((9, 9))}.get(case, x.T @ x)
    n = 50 if case == "many" else 8
    values, axes = largest_eigenpairs(a, n)
    exact = np.linalg.eigvalsh(a)[::-1][:n]
    assert len(values) == {"few": 4, "flat": 0}.get(case, n)
    assert np.allclose(values, exact[:len(values)], rtol=1e-12)
    assert np.allclose(a @ axes, axes * values, atol=1e-12 * a.max())
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_are_uncorrelated_and_exact(spark):
    points = (_blobs(400, 12) * np.arange(1, 13)).astype(np.float32)
    white, learned = whiten_vectors(_table(spark, points).repartition(5))
    x = np.floor(1024 * points.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    rows = white.toPandas().sort_values("id")
    got = np.stack(rows["whitened"])
    assert rows["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    centred = x - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ axes / np.sqrt(variances))[:, ::-1][:, :8]
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.allclose(got.T @ got / n, np.eye(8), atol=1e-10)
    assert identity_error(white, 8) < 1e-10
    assert np.isclose(learned[12].trace, variances.sum())


def test_whitening_odd_rows(spark):
    nan, big = float("nan"), 3e38
    rows = [[1, 2, 0], [2, 4, 0], [2, 4, 0], [5, 1, 0], None, [1, None, 2], [nan, 0, 0], [], [7, 7], [7, 7]]
    white, learned = whiten_vectors(_table(spark, rows, [1, 2, 2, None, 4, 5, 6, 7, 8, 9]))
    found = {(r["id"], r["dims"]): r for r in white.collect()}
    assert white.count() == 6 and learned[3].n == 4 and learned[2].n == 2
    assert found[(1, 3)]["whitened"][2] is None and None not in found[(1, 3)]["whitened"][:2]
    assert found[(8, 2)]["whitened"] == [None, None] and found[(8, 2)]["deviation"] == 0
    far, _ = whiten_vectors(_table(spark, [[big, 0], [-big, 1], [0, 5]]))
    assert [r["deviation"] for r in far.collect()] == [None] * 3 or far.count() == 3
    assert whiten_vectors(_table(spark, []))[0].count() == 0
    assert learn_whitening(_table(spark, []).withColumnRenamed("embedding", "vector")) == {}
