"""Whitened embeddings against a plain eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fluxline.llm.contour import largest_pairs
from fluxline.llm.whitening import whitened_vectors


def spectrum(kind: str) -> np.ndarray:
    return {
        "spread": np.linspace(1, 9, 40), "repeated": np.repeat(np.arange(1.0, 11), 4), "one": np.eye(40)[0], "none": np.zeros(40),
        "equal": np.full(40, 2.0), "close": 1 + 1e-7 * np.arange(40), "falling": 10.0 ** -np.linspace(0, 9, 40), "few": np.arange(1.0, 4),
    }[kind]


@pytest.mark.parametrize("kind", ["spread", "repeated", "one", "none", "equal", "close", "falling", "few"])
def test_largest_pairs(kind):
    values = spectrum(kind)
    axes = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))[0]
    matrix = (axes * values) @ axes.T
    found, vectors = largest_pairs((matrix + matrix.T) / 2, 12)
    expected = np.sort(values[values > 0])[::-1][:12]
    assert np.allclose(found, expected, rtol=1e-6, atol=1e-14 * values.max(initial=0))
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max(initial=0) < 1e-12


def test_whitening_of_odd_rows(spark):
    rng = np.random.default_rng(7)
    rows = [(i, (rng.standard_normal(6) * [5, 4, 3, 2, 1, 0] + 3).tolist()) for i in range(300)]
    rows += [rows[5], rows[5], (None, rows[6][1])]
    unusable = [None, [], [1.0] * 5 + [None], [math.nan] * 6, [1.0] * 5 + [math.inf], [1e300] * 6, [1.0, 2.0]]
    odd = [(1000 + i, x) for i, x in enumerate(unusable)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 AS width", "2 AS n").repartition(4)
    found = whitened_vectors(frame, components=4).collect()
    assert len(found) == 4 * len(rows)

    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    near = x - 1_000_192 - (sums - n * 1_000_192) / n
    values, axes = np.linalg.eigh(near.T @ near / n)
    values, axes = values[::-1], axes[:, ::-1]
    by_vector = {}
    for r in found:
        by_vector.setdefault(r.vec_id, {})[r.component] = r
    deviations, signs = ((n * x - sums) ** 2).sum(axis=1), {}
    for place, (vec_id, _) in enumerate(rows):
        for component in range(1, 5):
            r = by_vector[vec_id][component]
            expected = near[place] @ axes[:, component - 1] / math.sqrt(values[component - 1])
            sign = signs.setdefault(component, math.copysign(1, r.whitened * expected))
            assert r.whitened == pytest.approx(sign * expected, abs=1e-9)
            assert (r.n, r.deviation) == (n, deviations[place])
            assert r.explained == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)
            assert r.identity_error < 1e-9


def test_vectors_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    # Wider gaps than a long can hold when squared and summed.
    wide = spark.createDataFrame([(1, [0.0]), (2, [1e13])], "vec_id long, embedding array<double>")
    assert [r.deviation for r in whitened_vectors(wide).collect()] == [None, None]
