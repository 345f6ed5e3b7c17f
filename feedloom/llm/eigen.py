"""Largest eigenvalues and eigenvectors of a symmetric matrix by contour integration.

A contour around an interval of eigenvalues, integrated numerically over solves with the
shifted matrix, projects random vectors onto the eigenvectors inside (FEAST). Rayleigh-Ritz on
the projected vectors gives the eigenpairs, which are projected again until they stand still.
The signs of the pivots of a shifted matrix (its inertia) tell how many eigenvalues lie below
the shift: they choose the intervals and prove that no eigenvalue in them is missing.
"""

from __future__ import annotations

import numpy as np

#: Places and weights on the upper half of a contour; the lower half mirrors it.
POINTS, WEIGHTS = np.polynomial.legendre.leggauss(12)
#: Eigenvalues in one interval, unless they can't be told apart.
PER_INTERVAL = 16
EPS = np.finfo(np.float64).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the inertia of ``a`` at every shift."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            w = a[k + 1:, k + 1:] @ v * (2 / size)
            w -= v * (w @ v / size)
            a[k + 1:, k + 1:] -= np.outer(v, w) + np.outer(w, v)
            a[k + 1:, k] -= v * (2 * (v @ a[k + 1:, k]) / size)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(bands: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of the shifted matrix."""
    pivot, n = 1.0, 0
    for d, e in zip(bands[0], np.append(0.0, bands[1])):
        pivot = d - shift - e * e / pivot
        if pivot == 0:
            pivot = -EPS * EPS
        n += pivot > 0
    return n


def _cut(bands: tuple[np.ndarray, np.ndarray], low: float, high: float) -> float:
    """A place near the middle of an interval, in a gap between eigenvalues if there is one."""
    middle, room = (low + high) / 2, (high - low) / 1000
    for step in range(200):
        place = middle + room * ((step + 1) // 2) * (-1) ** step
        if count_above(bands, place - room / 2) == count_above(bands, place + room / 2):
            return place
    return middle


def intervals(bands: tuple[np.ndarray, np.ndarray], n: int, high: float) -> list[tuple[float, float, int]]:
    """Intervals that together hold the largest ``n`` eigenvalues or a few more, and their counts."""
    low, top = -high, high
    while count_above(bands, low) > n and top - low > 1e-12 * high:
        middle = _cut(bands, low, top)
        if count_above(bands, middle) >= n:
            low = middle
        else:
            top = middle
    found, waiting = [], [(low, high)]
    while waiting:
        low, high = waiting.pop()
        inside = count_above(bands, low) - count_above(bands, high)
        if inside > PER_INTERVAL and high - low > 1e-10 * abs(high):
            middle = _cut(bands, low, high)
            waiting += [(low, middle), (middle, high)]
        elif inside:
            found.append((low, high, inside))
    return found


def _ritz(a: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rayleigh-Ritz: approximate eigenpairs of ``a`` in the span of ``basis``."""
    q = np.linalg.qr(np.linalg.qr(basis)[0])[0]
    values, vectors = np.linalg.eigh(q.T @ a @ q)
    return values, q @ vectors


def project(a: np.ndarray, low: float, high: float, n: int, rounds: int = 60) -> np.ndarray:
    """Orthonormal eigenvectors of the ``n`` eigenvalues between ``low`` and ``high``."""
    centre, radius, size = (low + high) / 2, (high - low) / 2, len(a)
    angles = np.exp(0.5j * np.pi * (1 + POINTS))
    inverses = [np.linalg.inv((centre + radius * z) * np.eye(size) - a) * z for z in angles]
    contour = radius / 2 * sum(w * inverse.real for w, inverse in zip(WEIGHTS, inverses))
    basis = np.random.default_rng(5).standard_normal((size, min(size, 2 * n + 8)))
    best, found = np.inf, None
    for _ in range(rounds):
        values, vectors = _ritz(a, contour @ basis)
        inside = (values > low) & (values < high)
        if inside.sum() == n:
            own = vectors[:, inside]
            error = np.linalg.norm(a @ own - own * values[inside], axis=0).max()
            if error >= best / 2 and best < 1e3 * size * EPS:
                return found
            if error < best:
                best, found = error, own
        basis = vectors
    raise ArithmeticError(f"{n} eigenvalues lie between {low} and {high}, but not all were found")


def largest_eigenpairs(a: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``n`` eigenvalues, falling, and unit eigenvectors as columns.

    ``a`` is symmetric without negative eigenvalues. Eigenvalues that rounding can't tell from
    zero are left out, so fewer may return.
    """
    scale = float(np.abs(a).sum(axis=1).max(initial=0))
    if scale == 0:
        return np.zeros(0), np.zeros((len(a), 0))
    a = a / scale
    bands = tridiagonal(a)
    n = min(n, count_above(bands, 10 * len(a) * EPS))
    parts = [project(a, *interval) for interval in intervals(bands, n, 1.0 + 1e-6)]
    values, vectors = _ritz(a, np.concatenate(parts, axis=1))
    return values[::-1][:n] * scale, vectors[:, ::-1][:, :n]
