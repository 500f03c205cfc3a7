import numpy as np
import pytest

from galeframe.llm.whitening import eigenvalues_above, fit_whitening, leading_components, tridiagonal, usable, whiten


def covariance(rng, spectrum):
    basis = np.linalg.qr(rng.standard_normal((len(spectrum), len(spectrum))))[0]
    return (basis * spectrum) @ basis.T


@pytest.mark.parametrize("spectrum", [
    np.linspace(1, 30, 24), np.geomspace(1e-9, 1e5, 24), np.r_[np.ones(20), 5, 5, 5, 9],
    np.r_[np.zeros(20), 1, 2, 2 + 1e-9, 3], np.ones(5), np.array([4.0]), np.array([1.0, 3.0]),
])
def test_components_equal_a_full_decomposition(spectrum):
    matrix = covariance(np.random.default_rng(2), spectrum)
    values, vectors = leading_components(matrix, 6)
    expected = sorted((x for x in spectrum if x > 1e-12 * spectrum.sum()), reverse=True)[:6]
    assert np.allclose(values, expected, rtol=1e-9, atol=1e-12 * spectrum.sum())
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-12 * spectrum.sum()


def test_counts_equal_those_of_known_eigenvalues():
    matrix = covariance(np.random.default_rng(3), np.arange(1.0, 13))
    assert eigenvalues_above(*tridiagonal(matrix), np.array([0.5, 1.5, 6.5, 12.5])).tolist() == [12, 11, 6, 0]


def test_diagonal_and_zero_matrices():
    values, vectors = leading_components(np.diag([1.0, 7.0, 3.0]), 2)
    assert values.tolist() == pytest.approx([7, 3]) and np.abs(vectors).round(9).tolist() == [[0, 1, 0], [0, 0, 1]]
    assert len(leading_components(np.zeros((3, 3)), 2)[0]) == 0


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_whitened_vectors_have_unit_covariance(spark, kind):
    rng = np.random.default_rng(4)
    data = (rng.standard_normal((300, 8)) @ rng.standard_normal((8, 8)) * 20).round() + 1e6
    cast = int if kind == "bigint" else float
    rows = [(i, [cast(x) for x in v], "w") for i, v in enumerate([*data, *data[:1].repeat(200, axis=0), data[3]])]
    df = usable(spark.createDataFrame(rows, f"vec_id long, vector array<{kind}>, whitened string"))
    model, miss = fit_whitening(df, 5)
    assert model.count == 300 and model.sums.tolist() == data.sum(axis=0).tolist() and miss < 1e-9
    centred = data - data.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    found = {r.vec_id: r.whitened for r in whiten(df, model).collect()}
    assert len(found) == len(rows) and found[300] == found[0] and found[500] == found[3]
    expected = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs([found[i] for i in range(300)]), np.abs(expected), atol=1e-8)


def test_unusable_rows_and_empty_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0, None]), (5, [nan, 1.0]), (6, [-inf, 1.0]), (7, [1.0, 2.0, 3.0]),
            (None, [3.0, 2.0]), (8, [1.0, 2.0])]
    df = usable(spark.createDataFrame(rows, "vec_id long, vector array<double>"))
    model, miss = fit_whitening(df)
    assert model.count == 2 and len(model.eigenvalues) == 1 and miss < 1e-12
    assert sorted((r.vec_id or 0, round(abs(r.whitened[0]), 9)) for r in whiten(df, model).collect()) == [(0, 1), (1, 1), (8, 1)]
    for few in (df.where("vec_id = 1"), df.where("vec_id = 99")):
        model, miss = fit_whitening(usable(few))
        assert len(model.eigenvalues) == 0 and miss == 0
        assert all(r.whitened == [] for r in whiten(few, model).collect())
