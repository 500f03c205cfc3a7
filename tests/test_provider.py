"""Requests to the weather provider: only needed ones are sent, and every hour of the asked days has a row."""

import json
import os
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from galeframe.sources import provider

STATIONS = "station_id BIGINT, lat DOUBLE, lon DOUBLE"
BERLIN = ZoneInfo("Europe/Berlin")


def answer(request):
    """A made-up provider: wind counts hours of the day, station 2 is always busy, station 3 answers with nonsense."""
    if request["station_id"] == 2:
        return 503, "busy"
    if request["station_id"] == 3:
        return 200, "<html>"
    days = (request["end_date"] - request["start_date"]).days + 1
    times = [datetime.combine(request["start_date"], datetime.min.time()) + timedelta(hours=h) for h in range(24 * days)]
    none = [None] * len(times)
    return 200, json.dumps({"timezone": "Europe/Berlin", "hourly_units": {"wind_speed_10m": "m/s"}, "hourly": {
        "time": [t.strftime("%Y-%m-%dT%H:%M") for t in times], "wind_speed_10m": [float(t.hour) for t in times],
        "wind_direction_10m": none, "pressure_msl": none, "temperature_2m": none, "relative_humidity_2m": none}})


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_requests_cover_each_day_once_and_grow_with_the_days(spark):
    stations = spark.createDataFrame([(1, 50.0, 8.0), (2, 51.0, 9.0)], STATIONS)
    for first, last in [(date(2024, 2, 27), date(2024, 3, 20)), (date(2023, 12, 30), date(2024, 1, 2)), (date(2024, 3, 4), date(2024, 3, 4))]:
        spans = provider.planned_requests(stations, first, last, [2, 2, 99]).collect()
        days = [s.start_date + timedelta(days=k) for s in spans for k in range((s.end_date - s.start_date).days + 1)]
        assert sorted(days) == [first + timedelta(days=k) for k in range((last - first).days + 1)]
        assert {s.station_id for s in spans} == {2} and len(spans) <= (last - first).days // 7 + 2
    assert provider.planned_requests(stations, date(2024, 3, 2), date(2024, 3, 1)).collect() == []


@pytest.mark.parametrize("day, hours", [(date(2024, 3, 31), 23), (date(2024, 10, 27), 25), (date(2024, 6, 1), 24)])
def test_local_days_have_all_their_hours(spark, day, hours):
    rows = provider.hours_of_days(spark.createDataFrame([(1,)], "station_id BIGINT"), day, day, "Europe/Berlin")
    seconds = sorted(r[0] for r in rows.selectExpr("unix_seconds(ts)").collect())
    start = int(datetime(day.year, day.month, day.day, tzinfo=BERLIN).timestamp())
    assert seconds == [start + 3600 * k for k in range(hours)]
