"""Fresh persistence forecasts from the observation stream.

Each station's last hours live in the stream's state, so a micro-batch costs what arrived in it,
however long the history is.  A station that it touches gets a new 24-hour forecast from its
cleaned, gap-filled wind; late and corrected rows within the kept hours count too.  Forecasts are
appended to a table with exactly-once writes, and the newest issue of each is the valid one.  Run
it with ``processing_time="6 hours"`` for the schedule or ``available_now`` on demand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from galeframe.functions.scalar import KMH_PER_MS, wind_category
from galeframe.plans.forecasting import HORIZON, LOOKBACK
from galeframe.session import checkpoint_dir, ensure_utc
from galeframe.sources.observations import validated
from galeframe.sources.tables import landed_rows

ISSUED = "issued_forecasts"
# Wind is filled between known hours no further apart than this.
KEPT_HOURS = 14 * 24
STATE = "first BIGINT, hours ARRAY<BIGINT>, winds ARRAY<DOUBLE>, received ARRAY<BIGINT>, issues BIGINT"
ISSUE = "station_id BIGINT, origin_hour BIGINT, hour_ahead INT, wind_speed_ms DOUBLE, issued_batch BIGINT"


def _latest(hours: np.ndarray, winds: np.ndarray, received: np.ndarray) -> list[np.ndarray]:
    """The row delivered last for each hour, in time order."""
    order = np.lexsort((received, hours))
    last = np.append(np.diff(hours[order]) > 0, True)
    return [c[order][last] for c in (hours, winds, received)]


def _issue(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge a station's new hours into its state and repeat its last day as the forecast."""
    first, hours, winds, received, issues = state.get if state.exists else (None, [], [], [], 0)
    known = [np.array(hours, np.int64), np.array(winds, float), np.array(received, np.int64)]
    for batch in batches:
        new = [batch[c].to_numpy() for c in ("hour", "wind", "received")]
        earliest = int(new[0].min())
        first = earliest if first is None else min(first, earliest)
        known = _latest(*(np.concatenate(c) for c in zip(known, new)))
        known = [c[known[0] > known[0][-1] - KEPT_HOURS] for c in known]
    hours, winds, received = known
    last, measured = int(hours[-1]), ~np.isnan(winds)
    state.update((first, hours.tolist(), [None if np.isnan(w) else w for w in winds.tolist()], received.tolist(), issues + 1))
    if last - first + 1 >= LOOKBACK and measured.any():
        day = np.interp(np.arange(last - HORIZON + 1, last + 1), hours[measured], winds[measured])
        yield pd.DataFrame({"station_id": key[0], "origin_hour": last, "hour_ahead": np.arange(1, HORIZON + 1, dtype=np.int32),
                            "wind_speed_ms": day, "issued_batch": issues + 1})


def forecasts_of(observations: DataFrame) -> DataFrame:
    """Forecasts issued from a stream of raw observations; ``issued_batch`` counts the issues of a station."""
    rows = observations.select("station_id", F.expr("unix_seconds(ts) div 3600").alias("hour"), validated("wind_speed").alias("wind"),
                               F.unix_micros("received_at").alias("received"))
    issued = rows.groupBy("station_id").applyInPandasWithState(_issue, ISSUE, STATE, "append", GroupStateTimeout.NoTimeout)
    at = lambda hour: F.timestamp_seconds(hour * 3600)
    speed = F.col("wind_speed_ms")
    return issued.select(
        "station_id", at(F.col("origin_hour")).alias("origin"), "hour_ahead",
        at(F.col("origin_hour") + F.col("hour_ahead")).alias("valid_at"), "wind_speed_ms",
        (speed * KMH_PER_MS).alias("wind_speed_kmh"), wind_category(speed).alias("category"), "issued_batch")


def newest_issue(df: DataFrame) -> DataFrame:
    """Of forecasts for one station, origin and lead, the one issued last."""
    keys = ["station_id", "origin", "hour_ahead"]
    row = F.max_by(F.struct(*df.columns), "issued_batch").alias("row")
    return df.groupBy(*keys).agg(row).select("row.*")


def start_forecasts(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_location: str | None = None,
                    available_now: bool = True, processing_time: str | None = None, max_files_per_trigger: int | None = None):
    """Start the forecast stream over files landing in ``landing_dir``; returns the StreamingQuery."""
    ensure_utc(spark)
    checkpoint_location = checkpoint_location or f"{checkpoint_dir(spark)}/stream-forecasts"
    source = landed_rows(spark, "weather_obs", landing_dir, max_files_per_trigger)
    writer = forecasts_of(source).writeStream.format("parquet").option("path", f"{state_dir}/{ISSUED}").option(
        "checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def issued(spark: SparkSession, state_dir: str) -> DataFrame:
    """The valid forecast of every station and origin."""
    return newest_issue(spark.read.parquet(f"{state_dir}/{ISSUED}")).drop("issued_batch")
