"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference and guarantees column types
even when a folder holds files written by different producers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "stations": (
        "station_id BIGINT, station_name STRING, site STRING, lat DOUBLE, lon DOUBLE, "
        "description STRING, timezone STRING, hub_height_m DOUBLE, cut_in_ms DOUBLE, rated_ms DOUBLE, "
        "cut_out_ms DOUBLE, rated_power_mw DOUBLE, commissioned_at TIMESTAMP"
    ),
    "weather_obs": (
        "station_id BIGINT, site STRING, ts TIMESTAMP, wind_speed DOUBLE, wind_direction DOUBLE, "
        "pressure DOUBLE, temperature DOUBLE, humidity DOUBLE, source STRING, received_at TIMESTAMP"
    ),
    "weather_payloads": (
        "request_id BIGINT, station_id BIGINT, start_date DATE, end_date DATE, requested_at TIMESTAMP, "
        "http_status INT, body STRING"
    ),
    "issued_forecasts": (
        "run_id BIGINT, station_id BIGINT, generated_at TIMESTAMP, valid_at TIMESTAMP, hour_ahead INT, "
        "wind_speed_ms DOUBLE, model_version STRING"
    ),
    "model_predictions": (
        "station_id BIGINT, origin TIMESTAMP, hour_ahead INT, model STRING, quantile DOUBLE, "
        "y_pred DOUBLE, split STRING"
    ),
    "stored_forecasts": (
        "id BIGINT, station_id BIGINT, timestamp TIMESTAMP, location STRING, forecast_start TIMESTAMP, "
        "forecast_end TIMESTAMP, avg_wind_speed DECIMAL(5,2), max_wind_speed DECIMAL(5,2), "
        "min_wind_speed DECIMAL(5,2), high_wind_hours INT, gale_hours INT, max_hourly_change DECIMAL(5,2), "
        "alert_level STRING, created_at TIMESTAMP"
    ),
    "stored_predictions": (
        "id BIGINT, forecast_id BIGINT, timestamp TIMESTAMP, hour_ahead INT, wind_speed_ms DECIMAL(5,2), "
        "wind_speed_kmh DECIMAL(5,2), category STRING, created_at TIMESTAMP"
    ),
    "stored_alerts": (
        "id BIGINT, forecast_id BIGINT, alert_type STRING, alert_level STRING, message STRING, "
        "sent_to STRING, sent_at TIMESTAMP"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def landed_rows(spark: SparkSession, name: str, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` from files that land in ``landing_dir`` or folders below it.

    A micro-batch takes all files that have landed since the last one, or at most ``max_files``.
    """
    limit = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    return spark.readStream.schema(SCHEMAS[name]).options(recursiveFileLookup="true", **limit).parquet(landing_dir)
