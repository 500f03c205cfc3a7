"""Saved forecasters are used with the scaling they were trained with."""

import os
from galeframe.streaming.forecasts import newest_issue


def test_newest_issue_replaces_older_ones(spark):
    rows = [(1, "a", 1, 5.0, 0), (1, "a", 1, 9.0, 3), (1, "a", 2, 5.0, 3), (1, "a", 2, None, 7)]
    df = spark.createDataFrame(rows, "station_id long, origin string, hour_ahead int, wind_speed_ms double, issued_batch long")
    assert sorted(map(tuple, newest_issue(df).collect())) == [(1, "a", 1, 9.0, 3), (1, "a", 2, None, 7)]
