"""A user's own network scores windows in batches as it would directly; the pressure quartile equals a sorted one."""

import os
from datetime import datetime, timezone

import numpy as np

from galeframe.operators.features import station_low_pressure
from galeframe.operators.networks import dense_network, load_network, save_network, score_windows

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def test_saved_network_scores_like_a_direct_computation(spark, tmp_path):
    rng = np.random.default_rng(3)
    layers = [(rng.normal(size=(12, 7)), rng.normal(size=7)), (rng.normal(size=(7, 5)), rng.normal(size=5))]
    save_network(spark, layers, str(tmp_path / "network"))
    loaded = load_network(spark, str(tmp_path / "network"))
    assert all(np.array_equal(a, b) for one, two in zip(layers, loaded) for a, b in zip(one, two))
    windows = rng.normal(size=(50, 4, 3))
    rows = [(k, T0, [[None if (k, i, j) == (3, 1, 1) else float(windows[k, i, j]) for j in range(3)] for i in range(4)]) for k in range(50)]
    df = spark.createDataFrame(rows, "station_id BIGINT, origin TIMESTAMP, features ARRAY<ARRAY<DOUBLE>>")
    windows[3, 1, 1] = 0.0
    hidden = np.maximum(windows.reshape(50, 12) @ layers[0][0] + layers[0][1], 0)
    expected = hidden @ layers[1][0] + layers[1][1]
    found = score_windows(df, lambda: dense_network(loaded), (4, 3), batch_rows=8).collect()
    assert len(found) == 50 * 5
    assert np.allclose([r.y_pred for r in found], [expected[r.station_id, r.hour_ahead - 1] for r in found])


def test_pressure_quartile_equals_a_sorted_one(spark):
    rng = np.random.default_rng(5)
    values = {k: rng.normal(1000, 9, n).round(k % 3) for k, n in enumerate((1, 2, 3, 4, 5, 100, 1001, 999))} | {9: np.full(7, 1000.1)}
    rows = [(k, float(v)) for k, vs in values.items() for v in vs] + [(5, None), (10, None)]
    found = {r.station_id: r._p25 for r in station_low_pressure(spark.createDataFrame(rows, "station_id BIGINT, pressure DOUBLE")).collect()}
    assert set(found) == set(values) and found[9] == 1000.1
    assert all(abs(found[k] - np.quantile(vs, 0.25)) < 1e-9 for k, vs in values.items())
