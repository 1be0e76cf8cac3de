"""Eigenpairs of a symmetric matrix in an interval, by contour integration.

The integral of the resolvent (z I - A)^-1 around an interval projects onto the
eigenvectors inside it.  A few solves at complex points of the contour approximate
it, a Rayleigh-Ritz step takes the eigenpairs out of the projected block, and both
are repeated until the residuals vanish.  How many eigenvalues lie in an interval
is known beforehand from the matrix's inertia, so none is missed.
"""

from __future__ import annotations

import numpy as np

# Solves per half contour, turns until giving up, and the eigenpairs of one interval:
# their number and how many times the smallest the largest may be.
NODES = 16
AT_ONCE = 12
RANGE = 50
# Shares of the matrix's size: below ZERO an eigenvalue counts as none, and those
# less than SAME apart aren't parted.
ZERO, SAME = 1e-10, 1e-12
TURNS = 30


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared side diagonal of a congruent tridiagonal matrix, by Householder steps."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size:
            a[i + 1 :] -= np.outer(v, (2 / size) * (v @ a[i + 1 :]))
            a[:, i + 1 :] -= np.outer(a[:, i + 1 :] @ v, (2 / size) * v)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(form: tuple[np.ndarray, np.ndarray], at: float) -> int:
    """How many eigenvalues exceed ``at``: the positive pivots of the shifted matrix."""
    diagonal, side = form
    found, pivot = 0, 1.0
    for value, squared in zip(diagonal - at, np.concatenate([[0.0], side])):
        pivot = value - squared / (pivot or np.finfo(float).tiny)
        found += pivot > 0
    return found


def place_of(form: tuple[np.ndarray, np.ndarray], rank: int, low: float, high: float) -> float:
    """The eigenvalue of this rank, from the largest as 1, halving the interval that holds it."""
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if count_above(form, middle) >= rank else (low, middle)
    return high


def ritz_pairs(matrix: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best eigenpairs in the space of the block's columns, by falling eigenvalue."""
    basis = np.linalg.qr(block)[0]
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1], (basis @ inner)[:, ::-1]


def vectors_between(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The eigenvectors of the ``count`` eigenvalues between two points."""
    size, scale = len(matrix), np.abs(matrix).sum(axis=1).max()
    block = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 4)))
    angles, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (angles + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    for _ in range(TURNS):
        projected = np.zeros_like(block)
        for turn, weight in zip(turns, weights):
            projected += (weight * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, radius * block)).real
        values, block = ritz_pairs(matrix, projected)
        rest = np.linalg.norm(matrix @ block - block * values, axis=0)
        # Columns without a part in the interval are noise, which leaves a residual.
        found = (values > low) & (values < high) & (rest <= 64 * np.finfo(float).eps * scale)
        if found.sum() == count:
            return block[:, found]
    raise ArithmeticError(f"found {found.sum()} of {count} eigenvalues between {low} and {high}")


def largest_pairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are next to nothing beside the largest are left out.  The spectrum is
    cut between eigenvalues that differ, into intervals of about AT_ONCE pairs at most.
    """
    scale = np.abs(matrix).sum(axis=1).max(initial=0)
    zero, top, form = ZERO * scale, 1.01 * scale, tridiagonal(matrix)
    place = lambda rank: place_of(form, rank, -top, top) if rank <= len(matrix) else -top
    positive, done, high = count_above(form, zero) if scale else 0, 0, top
    vectors = [np.zeros((len(matrix), 0))]
    while done < min(most, positive):
        first = place(done + 1)
        until = min(done + AT_ONCE, most, max(done + 1, count_above(form, max(zero, first / RANGE))))
        while (last := place(until)) - (following := place(until + 1)) < SAME * scale:
            until += 1
        # The last interval needn't reach far below its smallest eigenvalue.
        low = max(last + following, last) / 2
        high = min(high, first + max(first - last, last - low))
        vectors.append(vectors_between(matrix, low, high, until - done))
        done, high = until, low
    values, found = ritz_pairs(matrix, np.hstack(vectors))
    return values[:most], found[:, :most]
