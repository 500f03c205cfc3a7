"""Joins whose rows grow with the observations are merged: a broadcast would hold all of them on the driver."""

import os
import re

import pytest
from pyspark.sql import functions as F

from galeframe.operators.blocks import with_row_numbers
from galeframe.plans import  runs, verification
from galeframe.sources.observations import GRID_COLUMNS, MEASURES, hourly_grid, hourly_values


def _rows_and_plan(df):
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString()


def test_hours_of_the_grid_are_not_broadcast(spark):
    # Made up for the test: two stations that report every second hour.
    raw = spark.range(40).select(
        (F.col("id") % 2).alias("station_id"), F.lit("a").alias("site"),
        F.timestamp_seconds(F.floor(F.col("id") / 2) * 7200).alias("ts"), *[F.lit(900.0 if m == "pressure" else 5.0).alias(m) for m in MEASURES],
        F.lit("feed").alias("source"), F.timestamp_seconds(F.lit(0)).alias("received_at"))
    rows, plan = _rows_and_plan(hourly_grid(raw).filter("wind_speed IS NOT NULL"))
    assert len(rows) == 40
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_numbered_rows_are_not_broadcast(spark):
    hours = spark.range(2000).select(F.lit(1).alias("station_id"), F.timestamp_seconds(F.col("id") * 3600).alias("ts"))
    rows, plan = _rows_and_plan(with_row_numbers(hours))
    assert sorted((r.ts.timestamp() // 3600 + 1 - r._pos, r._n) for r in rows) == [(0, 2000)] * 2000
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("job", [
     runs.forecast_skill_by_site,
    runs.issued_forecast_verification, verification.balancing_reserve_report, verification.alert_verification])
def test_forecast_cells_are_merged_with_observed_hours(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BroadcastHashJoin \[station_id#\d+L, (_valid|valid_at)", plan)


def test_hourly_values_are_those_of_the_grid(spark):
    # Made up for the test: corrected and repeated deliveries, gaps, an hour off the grid, missing stations and times.
    n = F.col("id")
    raw = spark.range(3000).select(
        F.when(n % 97 > 0, n % 3).alias("station_id"), F.lit("a").alias("site"),
        F.when(n % 89 > 0, F.timestamp_seconds(n * 37 % 1900 * 3600 + F.when(n % 83 == 0, 1800).otherwise(0))).alias("ts"),
        *[F.when(n % 7 > 0, 880.0 + n % 30 if m == "pressure" else (n % 90).cast("double")).alias(m) for m in MEASURES],
        F.lit("feed").alias("source"), F.when(n % 5 > 0, F.timestamp_seconds(n % 11)).alias("received_at"))
    columns = [c for c in GRID_COLUMNS if c not in ("site", "observed")]
    grid, values = hourly_grid(raw).select(columns), hourly_values(raw).select(columns)
    assert grid.count() == values.count() > 3000
    assert grid.exceptAll(values).isEmpty()
