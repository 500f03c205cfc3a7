"""Streaming ingest of the observation feed into the cleaned hourly table.

Files of raw deliveries land in a folder.  Each micro-batch quarantines
invalid rows and merges the batch into a table of latest deliveries per
(station_id, ts), partitioned by date so that a batch rewrites only the
days it touches.  The merge keeps the latest ``received_at`` per key, which
is idempotent: a replayed batch (``foreachBatch`` is at-least-once) or a
re-delivered row changes nothing, and late or corrected rows replace older
values.  The cleaned hourly grid is a plan over that table, equal to the
batch ingest of everything that has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.session import checkpoint_dir, ensure_utc
from galeframe.sources.observations import (
    MEASURES,
    hourly_grid_from_kept,
    latest_deliveries,
    quarantined_rows,
    validated,
)
from galeframe.sources.store import upsert_partitions
from galeframe.sources.tables import landed_rows

LATEST = "latest_deliveries"
QUARANTINE = "quarantine"


def _latest(df: DataFrame) -> DataFrame:
    kept = latest_deliveries(df.drop("date").withColumn("source", F.lit(None).cast("string")))
    return kept.withColumn("date", F.to_date("ts"))


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Quarantine invalid rows of one micro-batch and merge it into the latest-delivery table."""
    quarantined_rows(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
        f"{state_dir}/{QUARANTINE}/batch_id={batch_id}")
    rows = batch.select("station_id", "ts", "site", *MEASURES, "received_at").withColumn("date", F.to_date("ts"))
    upsert_partitions(spark, rows, f"{state_dir}/{LATEST}", "date", _latest)


def start_ingest(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_location: str | None = None,
                 available_now: bool = True, processing_time: str | None = None, max_files_per_trigger: int | None = None):
    """Start the ingest stream; returns the StreamingQuery.

    ``available_now`` processes everything landed so far and stops (the
    scheduled mode); ``processing_time`` keeps running on that interval.
    A batch takes all files that have landed, or ``max_files_per_trigger`` of them: it rewrites every
    day it touches, so many small batches rewrite the same days again and again.
    Progress lives in ``checkpoint_location`` (default: inside the shared
    checkpoint folder), so a restart resumes after the last committed batch.
    """
    ensure_utc(spark)
    checkpoint_location = checkpoint_location or f"{checkpoint_dir(spark)}/stream-observations"
    source = landed_rows(spark, "weather_obs", landing_dir, max_files_per_trigger)
    writer = source.writeStream.foreachBatch(lambda df, bid: merge_batch(spark, df, bid, state_dir)).option(
        "checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def cleaned_grid(spark: SparkSession, state_dir: str) -> DataFrame:
    """The cleaned hourly grid over everything merged so far."""
    latest = spark.read.parquet(f"{state_dir}/{LATEST}")
    kept = latest.select("station_id", "site", "ts", *[validated(m) for m in MEASURES], "received_at")
    return hourly_grid_from_kept(kept)
