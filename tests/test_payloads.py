"""Provider responses become hourly rows; unusable ones are set aside with a reason."""

import json
from datetime import datetime, timezone

from galeframe.sources import payloads as PL

NOW = datetime(2024, 3, 20, tzinfo=timezone.utc)


def body(times, unit="km/h", winds=None):
    values = [1.0] * len(times)
    return json.dumps({"timezone": "Europe/Berlin", "hourly_units": {"wind_speed_10m": unit}, "hourly": {
        "time": times, "wind_speed_10m": winds or [36.0] * len(times), "wind_direction_10m": values,
        "pressure_msl": values, "temperature_2m": values, "relative_humidity_2m": values}})


def test_rows_and_reasons(spark):
    # Bodies 3 to 5 are deliberately corrupted for this test.
    rows = [(1, 7, NOW, 200, body(["2024-03-10T00:00"])), (2, 7, NOW, 500, "{}"),
            (3, 7, NOW, 200, body(["2024-03-10T00:00", "yesterday"])), (4, 7, NOW, 200, "<html>"),
            (5, 7, NOW, 200, body(["2024-03-10T00:00"], winds=[1.0, 2.0]))]
    parsed = PL.parsed(spark.createDataFrame(
        rows, "request_id BIGINT, station_id BIGINT, requested_at TIMESTAMP, http_status INT, body STRING"))
    reasons = {r.request_id: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: "http_status_500", 3: "malformed_time", 4: "unparsable_body", 5: "unequal_array_lengths"}
    (row,) = PL.latest_per_hour(PL.payload_rows(parsed.filter("reason IS NULL"))).collect()
    assert row.wind_speed == 10.0 and row.request_id == 1
    assert spark.createDataFrame([row]).selectExpr("unix_seconds(ts)").first()[0] == datetime(2024, 3, 9, 23, tzinfo=timezone.utc).timestamp()
