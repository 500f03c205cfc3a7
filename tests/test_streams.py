"""Streams with keyed state: results equal the batch jobs after restarts, corrections and re-deliveries."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from galeframe.operators import runs as R
from galeframe.plans.common import issued_rows
from galeframe.sources.observations import MEASURES
from galeframe.sources.tables import SCHEMAS, read_table
from galeframe.streaming import alerts, forecasts, observations

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def landed(df, folder, order, cuts):
    """Write ``df`` to ``folder`` in ``cuts`` chunks by the time column ``order``, one generator step per chunk."""
    low, high = df.agg(F.min(F.unix_micros(order)), F.max(F.unix_micros(order))).first()
    chunk = ((F.unix_micros(order) - low) * cuts / (high - low + 1)).cast("int")
    for k in range(cuts):
        df.filter(chunk == k).coalesce(1).write.parquet(f"{folder}/part-{k}")
        yield k


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_runs_split_over_batches_are_graded_from_all_rows(spark, small, tmp_path):
    issued = read_table(spark, small, "issued_forecasts")
    sites = read_table(spark, small, "stations").select("station_id", "site")
    halves = issued.filter("hour_ahead % 2 = 0"), issued.filter("hour_ahead % 2 = 1")
    start = lambda: alerts.start_alerts(spark, f"{tmp_path}/in", sites, f"{tmp_path}/out", f"{tmp_path}/ck").awaitTermination()
    days = issued.select(F.to_date("generated_at").alias("d")).distinct().orderBy("d").collect()
    for at in range(0, len(days), 7):
        span = [r.d for r in days[at:at + 7]]
        for k, half in enumerate(halves):
            half.filter(F.to_date("generated_at").isin(span)).coalesce(1).write.parquet(f"{tmp_path}/in/{at}-{k}")
            start()
    issued.limit(300).coalesce(1).write.parquet(f"{tmp_path}/in/again")
    start()
    graded = alerts.graded_runs(spark, f"{tmp_path}/out").drop("location")
    expected = R.digest(issued_rows(spark, small)).select(*graded.columns)
    assert graded.count() == expected.count() > 0 and graded.exceptAll(expected).count() == 0
    sent = alerts.outbox(spark, f"{tmp_path}/out")
    loud = expected.filter("alert_level <> 'LOW'").count()
    assert sent.count() == loud * len(R.DEFAULT_CHANNELS) == sent.select("run_id", "channel").distinct().count()


def test_state_of_old_runs_is_dropped(spark, tmp_path):
    sites = spark.createDataFrame([(1, "S")], "station_id BIGINT, site STRING")
    for k, day in enumerate((0, 1, 20, 21)):
        at = T0 + timedelta(days=day)
        rows = [(k, 1, at, at + timedelta(hours=h), h, 5.0 + h, "m") for h in (1, 2)]
        spark.createDataFrame(rows, SCHEMAS["issued_forecasts"]).coalesce(1).write.parquet(f"{tmp_path}/in/{k}")
        query = alerts.start_alerts(spark, f"{tmp_path}/in", sites, f"{tmp_path}/out", f"{tmp_path}/ck")
        query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    assert alerts.graded_runs(spark, f"{tmp_path}/out").count() == 4


def test_files_that_landed_together_are_one_batch(spark, tmp_path):
    # Made up for the test: a station with a delivery for each of 40 hours, in eight files.
    hours = spark.range(40).select(F.lit(1).alias("station_id"), F.lit("S").alias("site"), F.timestamp_seconds(F.col("id") * 3600).alias("ts"),
                                   *[F.lit(880.0 if m == "pressure" else 5.0).alias(m) for m in MEASURES], F.lit("feed").alias("source"),
                                   F.timestamp_seconds(F.col("id") * 3600).alias("received_at"))
    hours.repartition(8).write.parquet(f"{tmp_path}/in/first")
    for k, start in enumerate((observations.start_ingest, forecasts.start_forecasts)):
        query = start(spark, f"{tmp_path}/in", f"{tmp_path}/out-{k}", f"{tmp_path}/ck-{k}")
        query.awaitTermination()
        assert [p["numInputRows"] > 0 for p in query.recentProgress].count(True) == 1
    assert observations.cleaned_grid(spark, f"{tmp_path}/out-0").count() == 40
