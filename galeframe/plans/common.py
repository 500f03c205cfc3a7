"""Shared inputs of the jobs: the cleaned grid, the interpolated series, run rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.operators.features import LOOKBACK_ROWS
from galeframe.operators.gaps import interpolate_measures
from galeframe.session import ensure_utc
from galeframe.sources.observations import hourly_grid, hourly_values
from galeframe.sources.tables import read_table


def grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned hourly grid per station (lazy)."""
    ensure_utc(spark)
    return hourly_grid(read_table(spark, data_dir, "weather_obs"))


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interpolated hourly series per station (lazy)."""
    ensure_utc(spark)
    return interpolate_measures(hourly_values(read_table(spark, data_dir, "weather_obs")))


def blocked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interpolated series dealt out by station and time block, each with the hours before it that features look back on."""
    ensure_utc(spark)
    raw = read_table(spark, data_dir, "weather_obs")
    return interpolate_measures(hourly_values(raw, LOOKBACK_ROWS), behind=LOOKBACK_ROWS)


def issued_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued forecast rows with identical repeated rows kept once."""
    ensure_utc(spark)
    return read_table(spark, data_dir, "issued_forecasts").dropDuplicates(["run_id", "hour_ahead"])


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def hours(n: int):
    return F.make_dt_interval(F.lit(0), F.lit(n))
