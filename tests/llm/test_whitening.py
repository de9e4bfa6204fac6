"""Whitening against NumPy's eigendecomposition of the whole covariance."""

import numpy as np
import pytest

from progression.llm import whitening


def test_components_equal_a_full_decomposition():
    rng = np.random.default_rng(1)
    for dims, spread in ((64, np.linspace(2, 1, 64)), (200, np.r_[1e6, np.linspace(3, 1, 199)]), (30, np.r_[3.0, 2, 1, np.zeros(27)])):
        turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        matrix = (turn * spread) @ turn.T
        values, directions = whitening.leading_components(lambda q: matrix @ q, dims, 8)
        assert values == pytest.approx(spread[:8][spread[:8] > 0], rel=1e-9)
        assert np.abs(matrix @ directions - directions * values).max() <= 1e-13 * spread[0] * dims


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.standard_normal((400, 20)) * np.linspace(90, 10, 20)) + 1e6
    odd = [None, [], [None] + [1.0] * 19, [float("nan")] * 20, [float("-inf")] * 20]  # left out
    rows = [(i, v, "w") for i, v in enumerate([*x.tolist(), *x[:50].tolist(), *odd])]
    vectors = spark.createDataFrame(rows, "id long, embedding array<double>, whitened string")
    model = whitening.fit(vectors, components=6)
    assert (model.size, model.sums.tolist()) == (400, x.sum(0).tolist())
    assert model.identity_error < 1e-9
    got = {r.id: r.whitened for r in whitening.whiten(vectors, model).collect()}
    white = np.array([got[i] for i in range(400)])
    assert np.abs(white.T @ white / 400 - np.eye(6)).max() < 1e-9
    assert all(got[400 + i] == got[i] for i in range(50)) and all(got[450 + i] is None for i in range(5))
    values, _ = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.variances == pytest.approx(values[::-1][:6], rel=1e-9)
    assert model.total == pytest.approx(values.sum(), rel=1e-9)


def test_equal_vectors_have_no_component_and_no_vectors_no_model(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, embedding array<double>")
    model = whitening.fit(same)
    assert (model.size, len(model.variances)) == (1, 0)
    assert [r.whitened for r in whitening.whiten(same, model).collect()] == [[], []]
    assert whitening.fit(same.where("false")) is None
