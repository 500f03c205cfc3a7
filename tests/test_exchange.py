"""Observations completed from the provider, and CSV files that load back unchanged."""

from datetime import datetime, timedelta, timezone

from galeframe.operators.gaps import completed_hours
from galeframe.sources import csv_files

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)
HOURLY = "station_id BIGINT, ts TIMESTAMP, wind_speed DOUBLE, wind_direction DOUBLE, pressure DOUBLE, temperature DOUBLE, humidity DOUBLE"


def at(hour):
    return T0 + timedelta(hours=hour)


def test_feed_values_win_and_gaps_take_the_provider(spark):
    feed = spark.createDataFrame([(1, at(0), 5.0, None, 1000.0, None, None), (1, at(3), 7.0, 90.0, 1001.0, 4.0, 50.0)], HOURLY)
    provider = spark.createDataFrame([(1, at(0), 9.0, 180.0, None, None, 60.0), (1, at(1), 6.0, None, None, None, None),
                                      (2, at(5), None, None, None, 3.0, None)], HOURLY)
    rows = {(r.station_id, r.ts.hour): tuple(r)[2:] for r in completed_hours(feed, provider).collect()}
    assert rows == {
        (1, 0): (5.0, 180.0, 1000.0, None, 60.0, 2),
        (1, 1): (6.0, None, None, None, None, 1),
        (1, 2): (None, None, None, None, None, 0),
        (1, 3): (7.0, 90.0, 1001.0, 4.0, 50.0, 0),
        (2, 5): (None, None, None, 3.0, None, 1),
    }


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    sites = [None, "", " ", "  North, \"Sea\"  ", "a\\", "\\N", "\\\\N", "\"", "two\nlines", "two\r\nlines", "a\rb", "Ærø ✓", "#x", "null"]
    rows = [(i, s, at(i), 0.1 + 0.2, None, 1e-300, -0.0, 1 / 3) for i, s in enumerate(sites)]
    df = spark.createDataFrame(rows, csv_files.SCHEMA)
    csv_files.write_observations(df, str(tmp_path / "csv"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        back = csv_files.read_observations(spark, str(tmp_path / "csv")).orderBy("station_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert back == df.orderBy("station_id").collect()
