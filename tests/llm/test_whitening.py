"""Whitening against a plain eigendecomposition, on small vectors made up for the tests."""

import numpy as np
import pytest

from basketlens.llm import whitening
from basketlens.llm.jacobi_davidson import largest_eigenpairs

SCHEMA = "vec_id long, vector array<double>, component string, n string"
ODD = [(-1, None, "x", "y"), (-2, [], "x", "y"), (-3, [1.0, None], "x", "y"), (-4, [float("nan")] * 6, "x", "y"),
       (-5, [float("inf")] * 6, "x", "y")]


def frame(spark, vectors):
    return spark.createDataFrame([(i, list(map(float, v)), None, "y") for i, v in enumerate(vectors)] + ODD, SCHEMA)


@pytest.mark.parametrize("width,components", [(6, 3), (6, 8), (40, 5)])
def test_whitened_vectors_equal_the_plain_decomposition(spark, width, components):
    rng = np.random.default_rng(width)
    x = np.floor(rng.normal(size=(300, width)) * rng.lognormal(0, 1, width) * 50) + 100_000
    x[20:60] = x[20]  # copies
    rows = frame(spark, [*x, x[0][:4]])
    x = np.vstack([x, np.pad(x[0][:4], (0, width - 4))])
    apart = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(x))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    fitted = whitening.fit_whitening(rows, components)
    got = whitening.whitened_components(rows, fitted).toPandas().sort_values(["vec_id", "component"])
    assert list(got.columns) == ["vec_id", "n", "component", "whitened", "explained"]
    whitened = got["whitened"].to_numpy().reshape(len(x), -1)
    want = apart @ vectors / np.sqrt(values)
    assert np.abs(np.abs(whitened) - np.abs(want)).max() < 1e-8
    assert np.allclose(got["explained"][:len(values)], values / np.trace(np.cov(x.T, bias=True)), rtol=1e-12)
    assert fitted.count == len(x) and fitted.identity_error < 1e-12


def test_vectors_without_variance_have_no_components(spark):
    for vectors in ([], [[1, 2, 3]], [[1, 2, 3]] * 5):
        rows = frame(spark, vectors)
        assert whitening.whitened_components(rows, whitening.fit_whitening(rows)).count() == 0
    flat = frame(spark, [[i, 7, 2 * i] for i in range(9)])
    assert whitening.fit_whitening(flat).variances.shape == (1,)


@pytest.mark.parametrize("spectrum", [[5.0] * 12, [9.0, 9.0, 9.0] + [0.0] * 30, [3.0], np.geomspace(1e6, 1e-6, 60)])
def test_eigenpairs_of_repeated_and_spread_eigenvalues(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[0]
    matrix = turn * spectrum @ turn.T
    values, vectors = largest_eigenpairs(lambda x: matrix @ x, len(spectrum), 8)
    want = np.array([x for x in sorted(spectrum, reverse=True)[:8] if x > 0])
    assert np.allclose(values, want, rtol=1e-6, atol=1e-12 * want[0])
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12 * want[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)))
