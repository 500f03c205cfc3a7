"""Blend weights against exact solutions: vertices of the least absolute error over few cells, and the bound that proves it."""

import itertools
import os

import numpy as np
import pytest
from galeframe.operators.blend_fit import game_value, least_absolute_weights


def exact_error(errors):
    """Least mean |errors @ w| over the simplex of three weights: some optimum has two blended errors or weights at zero."""
    lines = np.vstack([errors, np.eye(3)])
    pairs = np.array(list(itertools.combinations(range(len(lines)), 2)))
    w = np.cross(lines[pairs[:, 0]], lines[pairs[:, 1]])
    with np.errstate(divide="ignore", invalid="ignore"):
        w = w / w.sum(axis=1, keepdims=True)
    w = w[np.isfinite(w).all(axis=1) & (w > -1e-12).all(axis=1)]
    return min(np.abs(errors @ w.T).mean(axis=0).min(), np.abs(errors).mean(axis=0).min())


def test_every_lead_reaches_its_exact_optimum(spark):
    rng = np.random.default_rng(11)
    names, rows, exact = ["a", "b", "c"], [], {}
    for h in range(1, 7):
        truth = rng.uniform(0, 20, 40)
        errors = np.column_stack([rng.normal(k * h / 9, 1 + k / 2, 40) for k in range(3)])
        exact[h] = exact_error(errors)
        rows += [(h, *map(float, t + e), float(t)) for t, e in zip(truth, errors)]
    wide = spark.createDataFrame(rows, "hour_ahead INT, a DOUBLE, b DOUBLE, c DOUBLE, y_true DOUBLE")
    fitted = least_absolute_weights(wide, names, True)
    assert set(fitted) == set(exact)
    for h, (w, error, bound) in fitted.items():
        assert w.min() >= 0 and w.sum() == pytest.approx(1)
        assert bound - 1e-9 <= exact[h] <= error + 1e-9 and error <= exact[h] * (1 + 2e-5) + 1e-9


def test_matrix_games():
    assert game_value(np.array([[1.0, -1.0], [-1.0, 1.0]]))[0] == pytest.approx(0)
    assert game_value(np.array([[3.0, 2.0], [3.0, 2.0]]))[0] == pytest.approx(2)
    rng = np.random.default_rng(4)
    for _ in range(50):
        payoff = rng.normal(size=(int(rng.integers(1, 30)), 3)).round(1)
        value, w = game_value(payoff)
        grid = np.array([(i, j, 50 - i - j) for i in range(51) for j in range(51 - i)]) / 50
        assert w.min() >= 0 and w.sum() == pytest.approx(1) and value <= (payoff @ grid.T).max(axis=0).min() + 1e-9
