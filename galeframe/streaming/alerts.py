"""Streaming digest, grading and storage of forecast runs.

Rows of a run may arrive across several micro-batches and more than once.  A run's leads live in
the stream's state, so every batch grades just the runs it touched, from all their rows so far, and
appends them to a log of grades; the highest revision of a run is the valid one.  Once event time
has passed a run by ``KEEP``, its state is dropped and it counts as closed.  A replayed batch
writes the same rows into its own folder again, so restarts neither lose nor double any.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from galeframe.operators import runs as R
from galeframe.session import checkpoint_dir, ensure_utc
from galeframe.sources.tables import landed_rows

GRADED = "graded_runs"
OUTBOX = "outbox"
KEEP = "7 days"
LEADS = "station_id BIGINT, generated BIGINT, leads ARRAY<INT>, valid ARRAY<BIGINT>, speeds ARRAY<DOUBLE>, revision BIGINT"


def _collect_run(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add arrived leads to a run's state and return the run with all its leads; a closed run leaves the state."""
    if state.hasTimedOut:
        state.remove()
        return
    station = generated = None
    leads: dict[int, tuple[int, float]] = {}
    revision = 0
    if state.exists:
        station, generated, numbers, valid, speeds, revision = state.get
        leads = dict(zip(numbers, zip(valid, speeds)))
    for batch in batches:
        station, generated = int(batch["station_id"].iloc[0]), int(batch["generated"].iloc[0])
        leads |= dict(zip(batch["hour_ahead"].tolist(), zip(batch["valid"].tolist(), batch["wind_speed_ms"].tolist())))
    numbers = sorted(leads)
    valid = [int(leads[n][0]) for n in numbers]
    speeds = [None if leads[n][1] is None or np.isnan(leads[n][1]) else float(leads[n][1]) for n in numbers]
    run = (station, generated, numbers, valid, speeds, revision + 1)
    state.update(run)
    state.setTimeoutTimestamp(max(generated // 1000, state.getCurrentWatermarkMs()) + 1)
    names = [field.split()[0] for field in LEADS.split(", ")]
    yield pd.DataFrame([{"run_id": key[0], **dict(zip(names, run))}])


def runs_of(forecasts: DataFrame) -> DataFrame:
    """Every run that a stream of issued forecasts touches, one row with its leads as arrays."""
    rows = forecasts.withWatermark("generated_at", KEEP).select(
        "run_id", "station_id", "generated_at", F.unix_micros("generated_at").alias("generated"), "hour_ahead",
        F.unix_micros("valid_at").alias("valid"), "wind_speed_ms")
    return rows.groupBy("run_id").applyInPandasWithState(
        _collect_run, f"run_id BIGINT, {LEADS}", LEADS, "append", GroupStateTimeout.EventTimeTimeout)


def grade_batch(spark: SparkSession, batch: DataFrame, batch_id: int, sites: DataFrame, state_dir: str,
                channels=R.DEFAULT_CHANNELS) -> None:
    """Grade the runs of one micro-batch and append them, and their messages, to the logs."""
    batch.persist()
    lead = F.explode(F.arrays_zip("leads", "valid", "speeds")).alias("lead")
    rows = batch.select("run_id", "station_id", F.timestamp_micros("generated").alias("generated_at"), lead).select(
        "run_id", "station_id", "generated_at", F.timestamp_micros("lead.valid").alias("valid_at"),
        F.col("lead.leads").alias("hour_ahead"), F.col("lead.speeds").alias("wind_speed_ms"))
    graded = R.digest(rows).join(sites.withColumnRenamed("site", "location"), "station_id", "left").join(
        batch.select("run_id", "revision"), "run_id")
    path = f"{state_dir}/{GRADED}/batch_id={batch_id}"
    graded.write.mode("overwrite").parquet(path)
    R.alert_messages(spark.read.schema(graded.schema).parquet(path), channels).join(
        batch.select("run_id", "revision"), "run_id").write.mode("overwrite").parquet(f"{state_dir}/{OUTBOX}/batch_id={batch_id}")
    batch.unpersist()


def start_alerts(spark: SparkSession, landing_dir: str, sites: DataFrame, state_dir: str,
                 checkpoint_location: str | None = None, available_now: bool = True,
                 processing_time: str | None = None, max_files_per_trigger: int | None = None):
    """Start grading forecast files that land in ``landing_dir``; returns the StreamingQuery."""
    ensure_utc(spark)
    checkpoint_location = checkpoint_location or f"{checkpoint_dir(spark)}/stream-alerts"
    source = landed_rows(spark, "issued_forecasts", landing_dir, max_files_per_trigger)
    writer = runs_of(source).writeStream.foreachBatch(
        lambda df, batch_id: grade_batch(spark, df, batch_id, sites, state_dir)).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def graded_runs(spark: SparkSession, state_dir: str) -> DataFrame:
    """The valid grade of every run."""
    log = spark.read.parquet(f"{state_dir}/{GRADED}").drop("batch_id")
    newest = log.groupBy("run_id").agg(F.max_by(F.struct(*log.columns), "revision").alias("run"))
    return newest.select("run.*").drop("revision")


def outbox(spark: SparkSession, state_dir: str) -> DataFrame:
    """One message per channel for runs whose valid grade is MEDIUM or HIGH; a run graded LOW again drops out."""
    valid = spark.read.parquet(f"{state_dir}/{GRADED}").groupBy("run_id").agg(F.max("revision").alias("revision"))
    return spark.read.parquet(f"{state_dir}/{OUTBOX}").drop("batch_id").join(valid, ["run_id", "revision"], "left_semi").drop("revision")
