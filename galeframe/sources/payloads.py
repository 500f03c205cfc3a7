"""Parsing raw provider responses into hourly observation rows.

A response body carries parallel hourly arrays in local wall-clock time.  It
is parsed with a declared JSON schema (no inference), validated, zipped into
rows with ``arrays_zip`` + ``inline`` and converted to UTC with the body's own
time zone.  Every step is a native expression, so bodies never enter Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURLY_ARRAYS = ["time", "wind_speed_10m", "wind_direction_10m", "pressure_msl", "temperature_2m",
                 "relative_humidity_2m"]
RENAMES = {"wind_speed_10m": "wind_speed", "wind_direction_10m": "wind_direction", "pressure_msl": "pressure",
           "temperature_2m": "temperature", "relative_humidity_2m": "humidity"}

BODY_SCHEMA = (
    "latitude DOUBLE, longitude DOUBLE, timezone STRING, utc_offset_seconds INT, "
    "hourly_units MAP<STRING, STRING>, "
    "hourly STRUCT<time: ARRAY<STRING>, wind_speed_10m: ARRAY<DOUBLE>, wind_direction_10m: ARRAY<DOUBLE>, "
    "pressure_msl: ARRAY<DOUBLE>, temperature_2m: ARRAY<DOUBLE>, relative_humidity_2m: ARRAY<DOUBLE>>"
)
KMH_UNITS = ["km/h", "kmh", "kph"]


def _local_time(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm"))


def parsed(payloads: DataFrame) -> DataFrame:
    """Payloads with the parsed body and a rejection reason (NULL when usable)."""
    body = F.from_json(F.col("body"), BODY_SCHEMA, {"mode": "PERMISSIVE"})
    p = payloads.withColumn("j", body)
    sizes = [F.size(F.col(f"j.hourly.{a}")) for a in HOURLY_ARRAYS]
    equal = F.lit(True)
    for s in sizes[1:]:
        equal = equal & (s == sizes[0])
    reason = (
        F.when(F.col("http_status") != 200, F.format_string("http_status_%d", F.col("http_status")))
        .when(F.col("j").isNull() | F.col("j.hourly").isNull() | F.col("j.timezone").isNull(), F.lit("unparsable_body"))
        .when(F.exists(F.array(*[F.col(f"j.hourly.{a}").isNull() for a in HOURLY_ARRAYS]), lambda x: x),
              F.lit("missing_array"))
        .when(~equal, F.lit("unequal_array_lengths"))
        .when(F.exists("j.hourly.time", lambda text: _local_time(text).isNull()), F.lit("malformed_time"))
    )
    return p.withColumn("reason", reason)


def payload_rows(good: DataFrame) -> DataFrame:
    """One row per array element, local time converted to UTC and km/h converted to m/s."""
    zipped = F.arrays_zip(*[F.col(f"j.hourly.{a}").alias(a) for a in HOURLY_ARRAYS])
    rows = good.select("request_id", "station_id", "requested_at", F.col("j.timezone").alias("tz"),
                       F.lower(F.col("j.hourly_units")["wind_speed_10m"]).alias("wind_unit"),
                       F.inline(zipped))
    local = _local_time(F.col("time"))
    wind = F.when(F.col("wind_unit").isin(*KMH_UNITS), F.col("wind_speed_10m") / F.lit(3.6)).otherwise(F.col("wind_speed_10m"))
    return rows.select(
        "station_id", F.to_utc_timestamp(local, F.col("tz")).alias("ts"), wind.alias("wind_speed"),
        *[F.col(src).alias(dst) for src, dst in RENAMES.items() if dst != "wind_speed"],
        "request_id", "requested_at",
    )


def latest_per_hour(rows: DataFrame) -> DataFrame:
    """One row per (station_id, ts): the latest request wins, then the highest request id."""
    cols = ["wind_speed", "wind_direction", "pressure", "temperature", "humidity", "request_id"]
    pick = F.max_by(F.struct(*cols), F.struct("requested_at", "request_id"))
    return rows.groupBy("station_id", "ts").agg(pick.alias("r")).select("station_id", "ts", "r.*")
