import numpy as np
import pytest

from pitchmart.llm import whitening


def symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 10, 48),
        np.r_[np.ones(5), np.linspace(2, 3, 20)],
        np.r_[1 + 1e-10 * np.arange(5), np.linspace(2, 3, 20)],
        np.r_[1e-9 * np.arange(4), 5, 5 + 1e-7],
        np.ones(6),
        np.array([3.0]),
    ],
    ids=["apart", "equal", "nearly equal", "near zero", "identity", "one"],
)
def test_eigenvectors_are_exact_to_double_precision(values):
    matrix = symmetric(values)
    found, vectors = whitening.refined_eigen(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-14 * max(values) * len(values), rtol=0)
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 2e-15
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 3e-15 * max(values)


def test_zero_and_empty_matrices():
    assert whitening.refined_eigen(np.zeros((3, 3)))[0].tolist() == [0, 0, 0]
    assert whitening.refined_eigen(np.zeros((0, 0)))[1].shape == (0, 0)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) + 1000
    data = [(i, [float(x) for x in r], "kept") for i, r in enumerate(rows)] + [(700, None, "kept")]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, whitened string").repartition(5)
    model = whitening.fit_whitening(df.select("embedding"))
    assert model.n == 700
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1])
    assert whitening.identity_error(df.select("embedding").where("embedding IS NOT NULL"), model, 12) < 1e-9
    got = {r.vec_id: r.whitened for r in whitening.whiten(df, model, k=5).collect()}
    assert got.pop(700) is None
    white = np.array([got[i] for i in range(700)])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(5), atol=1e-9)
    assert np.abs(white.mean(axis=0)).max() < 1e-9


def test_components_without_variance_are_null(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([3.0, 2.0],), ([5.0],)], "v array<double>").where("size(v) = 2")
    model = whitening.fit_whitening(df)
    assert sorted(r.whitened for r in whitening.whiten(df, model, "v").collect()) in ([[-1.0, None], [1.0, None]],)
    assert whitening.identity_error(df, model, 2) < 1e-12


def test_shorter_vectors_end_in_zeros(spark):
    ragged = spark.createDataFrame([([1.0, 2.0],), ([4.0],), ([],), ([0.0, 7.0],)], "v array<double>")
    model = whitening.fit_whitening(ragged)
    assert model.sums.tolist() == [5.0, 9.0]


def test_no_rows(spark):
    df = spark.createDataFrame([], "v array<double>")
    model = whitening.fit_whitening(df)
    assert model.n == 0 and len(model.variances) == 0
    assert whitening.whiten(df, model, "v").count() == 0
