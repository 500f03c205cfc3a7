"""Cleaning the raw hourly observation feed into a complete per-station grid.

The feed arrives in delivery order with exact re-deliveries, corrected
re-deliveries (same station and hour, later ``received_at``), late backfills,
sentinels and unit slips.  The grid is built in three declarative steps:

1. keep the latest delivery per ``(station_id, ts)`` with ``max``, which
   aggregates partially before the shuffle, so a hot station or site never
   concentrates raw rows in one task;
2. blank every measure that is NaN or outside its physical range;
3. expand each station's first-to-last hour with ``sequence`` and left-join the
   kept rows, so absent hours become explicit rows with ``observed = false``.
   The hours come from few stations, so Spark takes them for a small table: it
   would expand them in one task and, for callers that drop empty hours,
   broadcast them all.  They are therefore spread first and joined by merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeframe.operators import blocks as B

MEASURES = ["wind_speed", "wind_direction", "pressure", "temperature", "humidity"]

# Valid physical range of each measure, inclusive; anything else (and NaN) is blanked.
MEASURE_RANGES = {
    "wind_speed": (0.0, 75.0),
    "wind_direction": (0.0, 360.0),
    "pressure": (870.0, 1085.0),
    "temperature": (-60.0, 60.0),
    "humidity": (0.0, 100.0),
}

GRID_COLUMNS = ["station_id", "site", "ts", *MEASURES, "observed"]


def measure_is_invalid(name: str) -> Column:
    lo, hi = MEASURE_RANGES[name]
    c = F.col(name)
    return c.isNotNull() & (F.isnan(c) | (c < F.lit(lo)) | (c > F.lit(hi)))


def validated(name: str) -> Column:
    return F.when(measure_is_invalid(name), F.lit(None).cast("double")).otherwise(F.col(name)).alias(name)


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """One row per (station_id, ts): the delivery with the latest received_at, measures unvalidated."""
    # Deliveries sharing the latest received_at should be copies; if not, the order is still deterministic.
    order = F.struct("received_at", "source", *MEASURES, "site")
    return (
        raw.groupBy("station_id", "ts")
        .agg(F.max(order).alias("r"))
        .select("station_id", "ts", *[F.col(f"r.{c}") for c in ["site", *MEASURES, "received_at"]])
    )


def kept_observations(raw: DataFrame) -> DataFrame:
    """Latest delivery per key with out-of-range and NaN measures set to NULL."""
    latest = latest_deliveries(raw)
    return latest.select("station_id", "site", "ts", *[validated(m) for m in MEASURES], "received_at")


def recent_deliveries(raw: DataFrame, until: Column, hours: int, filled_over: int = 14 * 24) -> DataFrame:
    """Deliveries up to ``until`` that decide the last ``hours`` of every station, gaps filled from earlier hours included.

    Features of an hour compare all stations, so the span is the same for all: it begins ``hours`` and
    ``filled_over`` before the newest hour of the station that stopped first.  It is found from two columns;
    where ``raw`` is partitioned by ``date``, only the dates of the span are read after that.  Should an
    older station lack a known value in the first ``filled_over`` hours, a gap may reach back further, and all is kept.
    """
    seen = raw.filter(F.col("ts") <= until)
    spans = seen.groupBy("station_id").agg(F.min("ts").alias("oldest"), F.max("ts").alias("newest"))
    first = F.min("newest") - F.make_dt_interval(F.lit(0), F.lit(hours + filled_over))
    start = spans.agg(F.unix_micros(first)).first()[0]
    if start is None:
        return seen
    first = F.timestamp_micros(F.lit(start))
    near = seen.filter(F.col("ts") >= first)
    if "date" in raw.columns:
        near = near.filter(F.col("date") >= F.to_date(first))
    known = near.filter(F.col("ts") < first + F.make_dt_interval(F.lit(0), F.lit(filled_over))).groupBy("station_id").agg(
        *[F.count(validated(m)).alias(m) for m in MEASURES]).filter(" AND ".join(f"{m} > 0" for m in MEASURES))
    older = spans.filter(F.col("oldest") < first)
    return near if older.join(known, "station_id", "left_anti").isEmpty() else seen


def hourly_grid_from_kept(kept: DataFrame) -> DataFrame:
    """Complete hourly grid per station from its first to its last kept hour."""
    bounds = kept.groupBy("station_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.min("site").alias("site")
    )
    hours = bounds.repartition(kept.sparkSession.sparkContext.defaultParallelism, "station_id").select(
        "station_id",
        "site",
        F.explode(F.sequence("first_ts", "last_ts", F.expr("INTERVAL 1 HOUR"))).alias("ts"),
    )
    obs = kept.select("station_id", "ts", *MEASURES, F.lit(True).alias("observed"))
    return hours.join(obs.hint("merge"), ["station_id", "ts"], "left").select(
        "station_id", "site", "ts", *MEASURES, F.coalesce("observed", F.lit(False)).alias("observed")
    )


def hourly_grid(raw: DataFrame) -> DataFrame:
    """observations_ingest as a lazy plan: dedupe, validate, fill the hourly grid."""
    return hourly_grid_from_kept(kept_observations(raw))


def hourly_values(raw: DataFrame, behind: int = 0) -> DataFrame:
    """The measures of ``hourly_grid`` with the time block of each hour, ready for windows over (station, block).

    The hours of the grid are added to the deliveries as rows without values, and both are dealt out by
    station and block together.  Picking the latest delivery, finding absent hours and every window
    over a block then work on rows that are already in place: the feed is shuffled once.  For windows
    that look back, each block also gets the last ``behind`` hours before it, marked as not its own.
    """
    bounds = raw.groupBy("station_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    hours = bounds.repartition(raw.sparkSession.sparkContext.defaultParallelism, "station_id").select(
        "station_id", F.explode(F.sequence("first_ts", "last_ts", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    # As in a join, deliveries without a station belong to no hour.
    deliveries = raw.filter(F.col("station_id").isNotNull()).select(
        "station_id", "ts", F.lit(False).alias("_hour"), "received_at", "source", *MEASURES)
    rows = deliveries.unionByName(hours.withColumn("_hour", F.lit(True)), allowMissingColumns=True)
    rows = B.with_halo(rows, behind).drop(B.OWN) if behind else B.with_block(rows)
    latest = F.max(F.when(~F.col("_hour"), F.struct("received_at", "source", *MEASURES)))
    picked = rows.repartition("station_id", B.BLOCK).groupBy("station_id", B.BLOCK, "ts").agg(
        latest.alias("r"), F.bool_or("_hour").alias("_hour"))
    own = [(B.block_index() == F.col(B.BLOCK)).alias(B.OWN)] if behind else []
    return picked.filter("_hour").select("station_id", B.BLOCK, "ts", *[F.col(f"r.{m}") for m in MEASURES]).select(
        "station_id", B.BLOCK, "ts", *own, *[validated(m) for m in MEASURES])


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Input rows holding at least one NaN or out-of-range measure, with the reasons."""
    reasons = [F.when(measure_is_invalid(m), F.lit(f"{m}_invalid")) for m in MEASURES]
    flagged = raw.withColumn("reason", F.concat_ws(",", *reasons))
    return flagged.filter(F.col("reason") != "")


def delivery_counts(raw: DataFrame) -> DataFrame:
    """Per station: raw rows, exact duplicate rows and superseded distinct deliveries.

    ``exact_duplicates`` counts rows beyond the first of identical rows;
    ``superseded`` counts distinct rows of a key that also has a later delivery.
    Every step is a partial aggregation on a coarser key, so no station's raw
    rows are gathered in one place.
    """
    cols = ["station_id", "site", "ts", *MEASURES, "source", "received_at"]
    # NaN and NULL compare unreliably inside keys, so identical rows are matched by their JSON text.
    keyed = raw.select(
        "station_id", "ts", "received_at",
        F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in cols]))).alias("row_hash"),
    )
    rows = keyed.groupBy("station_id", "ts", "received_at", "row_hash").agg(F.count("*").alias("copies"))
    deliveries = rows.groupBy("station_id", "ts", "received_at").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("distinct_rows")
    )
    per_key = deliveries.groupBy("station_id", "ts").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.max_by("distinct_rows", "received_at").alias("latest_rows"),
    )
    return per_key.groupBy("station_id").agg(
        F.sum("raw_rows").cast("bigint").alias("raw_rows"),
        F.sum(F.col("raw_rows") - F.col("distinct_rows")).cast("bigint").alias("exact_duplicates"),
        F.sum(F.col("distinct_rows") - F.col("latest_rows")).cast("bigint").alias("superseded"),
    )
