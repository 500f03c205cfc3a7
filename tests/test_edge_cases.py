"""Hand-computed cases for thresholds, boundaries and odd rows, built as small DataFrames."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from galeframe.functions.scalar import operating_band, power_curve, wind_category
from galeframe.operators import evaluation as EV
from galeframe.operators import features as FT
from galeframe.operators import runs as R
from galeframe.operators import store_checks as SC
from galeframe.operators.gaps import interpolate_measures
from galeframe.sources.observations import hourly_grid, latest_deliveries

T0 = dt.datetime(2024, 1, 1)


def hours(n, start=T0):
    return [start + dt.timedelta(hours=i) for i in range(n)]


def series_df(spark, values, station=1, col="wind_speed", extra=None):
    rows = [(station, t, v) for t, v in zip(hours(len(values)), values)]
    df = spark.createDataFrame(rows, f"station_id BIGINT, ts TIMESTAMP, {col} DOUBLE")
    for c in extra or []:
        df = df.withColumn(c, F.lit(None).cast("double"))
    return df


def col_of(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_interpolation_by_position_with_edges(spark):
    df = series_df(spark, [None, 2.0, None, None, 8.0, None])
    out = interpolate_measures(df, measures=["wind_speed"])
    assert col_of(out, "wind_speed") == [2.0, 2.0, 4.0, 6.0, 8.0, 8.0]


def test_interpolation_keeps_all_null_station(spark):
    df = series_df(spark, [None, None, None]).unionByName(series_df(spark, [1.0, None, 3.0], station=2))
    out = interpolate_measures(df, measures=["wind_speed"])
    assert col_of(out.filter("station_id = 1"), "wind_speed") == [None, None, None]
    assert col_of(out.filter("station_id = 2"), "wind_speed") == [1.0, 2.0, 3.0]


def test_grid_keeps_latest_delivery_blanks_sentinels_and_fills_hours(spark):
    schema = ("station_id BIGINT, site STRING, ts TIMESTAMP, wind_speed DOUBLE, wind_direction DOUBLE, pressure DOUBLE, "
              "temperature DOUBLE, humidity DOUBLE, source STRING, received_at TIMESTAMP")
    t = hours(4)
    late = T0 + dt.timedelta(days=3)
    rows = [
        (1, "A", t[0], 5.0, 10.0, 1000.0, 5.0, 50.0, "mast", t[0]),
        (1, "A", t[0], 5.0, 10.0, 1000.0, 5.0, 50.0, "mast", t[0]),          # exact re-delivery
        (1, "A", t[0], 6.0, 10.0, 1000.0, 5.0, 50.0, "api", late),            # correction wins
        (1, "A", t[3], -999.0, 10.0, 101325.0, 5.0, 120.0, "api", t[3]),     # sentinel, Pa, humidity > 100
        (1, "A", t[2], float("nan"), 10.0, 1000.0, 5.0, 50.0, "api", t[2]),
    ]
    grid = hourly_grid(spark.createDataFrame(rows, schema)).orderBy("ts").collect()
    assert [r["ts"] for r in grid] == t
    assert [r["wind_speed"] for r in grid] == [6.0, None, None, None]
    assert [r["observed"] for r in grid] == [True, False, True, True]
    assert grid[3]["pressure"] is None and grid[3]["humidity"] is None and grid[3]["wind_direction"] == 10.0
    assert latest_deliveries(spark.createDataFrame(rows, schema)).count() == 3


def test_pressure_spread(spark):
    rows = [(1, T0, 1000.0), (2, T0, 1004.0), (3, T0, 1010.0), (1, T0 + dt.timedelta(hours=1), 1000.0)]
    df = spark.createDataFrame(rows, "station_id BIGINT, ts TIMESTAMP, pressure DOUBLE")
    out = {r["ts"]: (r["spread"], r["stations"]) for r in FT.pressure_by_hour(df).collect()}
    assert out[T0] == (10.0, 3) and out[T0 + dt.timedelta(hours=1)] == (0.0, 1)


def test_derivatives_quartiles_and_stability(spark):
    base = series_df(spark, [1.0, 2.0, 4.0, 8.0]).withColumn("pressure", F.col("wind_speed")).withColumn(
        "temperature", F.col("wind_speed"))
    d = FT.with_families(base, derivatives=True)
    assert col_of(d, "wind_speed_change_1h") == [None, 1.0, 2.0, 4.0]
    assert col_of(d, "wind_speed_accel_1h") == [None, None, 1.0, 2.0]
    assert col_of(d, "wind_speed_pct_change_1h") == [None, 1.0, 1.0, 1.0]
    q = FT.with_families(series_df(spark, [1.0, 2.0, 4.0]).withColumn("pressure", F.lit(1.0)).withColumn(
        "temperature", F.lit(1.0)), quantiles=True).orderBy("ts").collect()[-1]
    assert (q["wind_speed_q25_6h"], q["wind_speed_q75_6h"], q["wind_speed_iqr_6h"]) == (1.5, 3.0, 1.5)
    st = spark.createDataFrame([(1, t, v, tt) for t, v, tt in zip(hours(3), [5.0, 5.0, 7.0], [0.0, 1.0, 2.0])],
                               "station_id BIGINT, ts TIMESTAMP, wind_speed DOUBLE, temperature DOUBLE")
    ri = col_of(FT.with_families(st, stability=True), "richardson_approx")
    assert ri[0] is None and ri[1] == 10.0 and ri[2] == 0.25


def test_zero_denominator_percent_change_is_null(spark):
    base = series_df(spark, [0.0, 3.0]).withColumn("pressure", F.lit(1.0)).withColumn("temperature", F.lit(1.0))
    assert col_of(FT.with_families(base, derivatives=True), "wind_speed_pct_change_1h") == [None, None]


def test_flags_and_regimes_at_exact_thresholds(spark):
    df = series_df(spark, [12.0, 15.5, 2.0, 5.0, None]).withColumn("pressure", F.lit(1000.0)).withColumn(
        "temperature", F.lit(1.0))
    out = FT.with_families(df, flags=True, regimes=True).orderBy("ts").collect()
    assert [r["is_high_wind"] for r in out] == [0.0, 1.0, 0.0, 0.0, 0.0]
    assert out[0]["regime_strong"] == 1.0 and sum(out[4][c] for c in out[4].asDict() if c.startswith("regime")) == 0
    steps = FT.with_families(series_df(spark, [1.0, 4.0, 7.5]).withColumn("pressure", F.lit(1.0)).withColumn(
        "temperature", F.lit(1.0)), flags=True)
    assert col_of(steps, "is_rapid_change") == [0.0, 0.0, 1.0]


def _cells(spark, truth, pred):
    rows = [(1, T0, i + 1, "m", None, "test", t, p) for i, (t, p) in enumerate(zip(truth, pred))]
    df = spark.createDataFrame(rows, "station_id BIGINT, origin TIMESTAMP, hour_ahead INT, model STRING, "
                                     "quantile DOUBLE, split STRING, y_true DOUBLE, y_pred DOUBLE")
    return df.withColumn("e", F.col("y_pred") - F.col("y_true"))


def test_error_metrics_by_hand(spark):
    r = EV.error_metrics(_cells(spark, [0.0, 10.0], [1.0, 8.0])).first()
    assert r["mae"] == 1.5 and math.isclose(r["rmse"], 1.581139, rel_tol=1e-6)
    assert r["mape"] == 20.0 and r["bias"] == -0.5 and r["n"] == 2


def test_high_wind_and_ramps_inclusive(spark):
    c = _cells(spark, [12.0, 9.0, 12.0], [12.0, 9.0, 13.0])
    hw = EV.high_wind_errors(c).first()
    assert hw["count"] == 2 and math.isclose(hw["share"], 2 / 3) and hw["mae"] == 0.5
    ramps = EV.ramp_errors(c).first()
    assert ramps["ramps"] == 2 and math.isclose(ramps["frequency"], 2 / 23)
    empty = EV.high_wind_errors(_cells(spark, [1.0], [2.0]), threshold=50).first()
    assert empty["count"] == 0 and empty["share"] == 0.0 and empty["mae"] is None


def test_pinball_by_hand(spark):
    rows = [(0.1, 10.0, 8.0), (0.5, 10.0, 11.0), (0.9, 10.0, 13.0)]
    df = spark.createDataFrame(rows, "quantile DOUBLE, y_true DOUBLE, y_pred DOUBLE")
    out = {r["quantile"]: r["loss"] for r in EV.pinball_loss(df).collect()}
    assert math.isclose(out[0.1], 0.2) and math.isclose(out[0.5], 0.5) and math.isclose(out[0.9], 0.3)
    assert math.isclose(out[None], 1 / 3)


def test_histogram_closed_last_bin_and_flat(spark):
    c = _cells(spark, [0.0] * 3, [0.0, 1.0, 2.0])
    h = {r["bin"]: r["count"] for r in EV.error_histogram(c).collect()}
    assert h[1] == 1 and h[25] == 0 and h[26] == 1 and h[50] == 1 and sum(h.values()) == 3
    flat = {r["bin"]: r["count"] for r in EV.error_histogram(_cells(spark, [0.0] * 2, [1.0] * 2)).collect()}
    assert flat[1] == 2 and sum(flat.values()) == 2


def test_categories_bands_and_power_boundaries(spark):
    df = spark.createDataFrame([(v,) for v in [0.99, 1.0, 5.0, 10.0, 15.0, 20.0, None]], "v DOUBLE")
    cats = [r[0] for r in df.select(wind_category("v")).collect()]
    assert cats == ["Calm", "Light breeze", "Moderate", "Fresh", "Strong", "Gale", None]
    bands = [r[0] for r in df.select(operating_band("v")).collect()]
    assert bands == ["Low", "Low", "Moderate", "Good", "High", "Gale", None]
    speeds = spark.createDataFrame([(v,) for v in [2.9, 3.0, 7.5, 12.0, 24.9, 25.0, -1.0]], "v DOUBLE")
    power = [r[0] for r in speeds.select(power_curve("v", 3.0, 12.0, 25.0, 1.0)).collect()]
    assert power[:6] == [0.0, 0.0, 0.125, 1.0, 1.0, 0.0] and power[6] == 0.0


def _runs(spark, speeds, run_id=1):
    rows = [(run_id, 10, T0, T0 + dt.timedelta(hours=h), h, v, "v1") for h, v in enumerate(speeds, start=1)]
    return spark.createDataFrame(rows, "run_id BIGINT, station_id BIGINT, generated_at TIMESTAMP, valid_at TIMESTAMP, "
                                       "hour_ahead INT, wind_speed_ms DOUBLE, model_version STRING")


def test_alert_levels_by_hand(spark):
    six = [13.0] * 6 + [11.0] * 18
    seven = [13.0] * 7 + [11.0] * 17
    gale = [11.0] * 23 + [20.0]
    levels = [R.digest(_runs(spark, s)).first()["alert_level"] for s in (six, seven)]
    assert levels == ["LOW", "MEDIUM"]
    g = R.digest(_runs(spark, gale)).first()
    assert g["alert_level"] == "HIGH" and g["gale_hours"] == 1 and g["rapid_change"]
    nulls = R.digest(_runs(spark, [None, None])).first()
    assert nulls["alert_level"] == "LOW" and nulls["avg_wind_speed"] is None and nulls["high_wind_hours"] == 0
    one = R.digest(_runs(spark, [None, 5.0, None])).first()
    assert one["max_hourly_change"] == 0.0
    skip = R.digest(_runs(spark, [1.0, None, 5.5])).first()
    assert skip["max_hourly_change"] == 4.5 and skip["rapid_change"]


def test_extremes_tie_to_first_lead(spark):
    e = R.forecast_extremes(_runs(spark, [5.0, 9.0, 9.0, 1.0, 1.0])).first()
    assert (e["peak_ms"], e["peak_lead"], e["low_ms"], e["low_lead"]) == (9.0, 2, 1.0, 4)


def _wide(spark, truth, members):
    names = list(members)
    rows = [(1, T0, (i % 24) + 1, "val", float(t), *[float(members[n][i]) for n in names]) for i, t in enumerate(truth)]
    schema = "station_id BIGINT, origin TIMESTAMP, hour_ahead INT, split STRING, y_true DOUBLE, " + ", ".join(
        f"{n} DOUBLE" for n in names)
    return spark.createDataFrame(rows, schema), names


def test_latest_forecasts_counts_and_fanout(spark):
    f = spark.createDataFrame([(1, T0, "S", "LOW")], "id BIGINT, timestamp TIMESTAMP, location STRING, alert_level STRING")
    p = spark.createDataFrame([(i, 1) for i in range(24)], "id BIGINT, forecast_id BIGINT")
    a = spark.createDataFrame([(1, 1), (2, 1)], "id BIGINT, forecast_id BIGINT")
    r = SC.latest_forecasts(f, p, a).first()
    assert (r["prediction_count"], r["alert_count"]) == (24, 2)
    r = SC.latest_forecasts(f, p, a, fanout=True).first()
    assert (r["prediction_count"], r["alert_count"]) == (48, 48)


def _stations(spark, rated=12.0):
    return spark.createDataFrame([(10, 3.0, rated, 25.0, 1.0)],
                                 "station_id BIGINT, cut_in_ms DOUBLE, rated_ms DOUBLE, cut_out_ms DOUBLE, rated_power_mw DOUBLE")


@pytest.mark.parametrize("names,fallback,expected", [(None, False, {1, 2}), (["  alpha "], False, {1}),
                                                     (["nope"], False, set()), (["nope"], True, {1})])
def test_station_select(spark, names, fallback, expected):
    from galeframe.plans.observations import station_select_of

    grid = spark.createDataFrame([(1, T0, 1.0), (2, T0, 2.0)], "station_id BIGINT, ts TIMESTAMP, wind_speed DOUBLE")
    st = spark.createDataFrame([(1, "ALPHA"), (2, "Beta")], "station_id BIGINT, station_name STRING")
    got = {r["station_id"] for r in station_select_of(grid, st, names, fallback).collect()}
    assert got == expected
