"""The forecast store: forecasts with child predictions and alerts, kept as Parquet tables.

Writes are upserts by key.  The merged table is first checkpointed to the
shared checkpoint folder, which cuts its lineage from the files about to be
replaced, and then written over the old table.  Running a write twice on the
same input leaves the tables unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.functions.scalar import KMH_PER_MS, wind_category
from galeframe.session import checkpoint_dir, output_dir

DEC = "decimal(5,2)"

FORECAST_COLUMNS = [
    "id", "station_id", "timestamp", "location", "forecast_start", "forecast_end", "avg_wind_speed", "max_wind_speed",
    "min_wind_speed", "high_wind_hours", "gale_hours", "max_hourly_change", "alert_level", "created_at",
]

# Alert types stored for each raised digest flag.
STORE_ALERT_TYPES = [("high_wind", "high_wind"), ("gale", "gale_conditions"), ("rapid_change", "rapid_change")]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(not st.getPath().getName().startswith(".") for st in fs.listStatus(hpath))


def upsert_table(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Insert or replace ``rows`` by ``key`` in the Parquet table at ``path``; return the rows as stored."""
    checkpoint_dir(spark)
    if _exists(spark, path):
        old = spark.read.parquet(path)
        merged = old.join(rows.select(*key), key, "left_anti").unionByName(rows.select(*old.columns))
    else:
        merged = rows
    merged = merged.checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).join(rows.select(*key).distinct(), key, "left_semi")


def forecast_rows(graded: DataFrame) -> DataFrame:
    """Store rows of graded runs; ``_fits`` is false when a value does not fit DECIMAL(5,2)."""
    dec = {c: F.col(c).try_cast(DEC) for c in ["avg_wind_speed", "max_wind_speed", "min_wind_speed", "max_hourly_change"]}
    fits = F.lit(True)
    for c, v in dec.items():
        fits = fits & (F.col(c).isNull() | v.isNotNull())
    return graded.select(
        F.col("run_id").alias("id"), "station_id", F.col("generated_at").alias("timestamp"), "location",
        "forecast_start", "forecast_end", *[v.alias(c) for c, v in dec.items() if c != "max_hourly_change"],
        "high_wind_hours", "gale_hours", dec["max_hourly_change"].alias("max_hourly_change"), "alert_level",
        F.col("generated_at").alias("created_at"), fits.alias("_fits"),
    )


def prediction_rows(runs: DataFrame, accepted: DataFrame) -> DataFrame:
    """One child row per non-NULL lead of accepted runs; the id is derived from run and lead."""
    v = F.col("wind_speed_ms")
    kids = runs.filter(v.isNotNull()).join(accepted.select(F.col("id").alias("run_id")), "run_id", "left_semi")
    return kids.select(
        (F.col("run_id") * 100 + F.col("hour_ahead")).alias("id"), F.col("run_id").alias("forecast_id"),
        F.col("valid_at").alias("timestamp"), "hour_ahead", v.try_cast(DEC).alias("wind_speed_ms"),
        (v * KMH_PER_MS).try_cast(DEC).alias("wind_speed_kmh"), wind_category(v).alias("category"),
        F.col("generated_at").alias("created_at"),
    )


def alert_rows(graded: DataFrame, accepted: DataFrame) -> DataFrame:
    """One alert row per raised flag of accepted runs; the id is derived from run and flag."""
    entries = [
        F.when(F.col(flag), F.struct(F.lit(i + 1).alias("n"), F.lit(kind).alias("alert_type")))
        for i, (flag, kind) in enumerate(STORE_ALERT_TYPES)
    ]
    g = graded.join(accepted.select(F.col("id").alias("run_id")), "run_id", "left_semi")
    ex = g.select("run_id", "alert_level", "location", "generated_at",
                  F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    return ex.select(
        (F.col("run_id") * 10 + F.col("e.n")).alias("id"), F.col("run_id").alias("forecast_id"), "e.alert_type",
        "alert_level",
        F.format_string("%s alert for %s: %s", F.col("alert_level"), F.coalesce("location", F.lit("unknown site")),
                        F.col("e.alert_type")).alias("message"),
        F.lit("outbox").alias("sent_to"), F.col("generated_at").alias("sent_at"),
    )


def write_forecast_store(spark: SparkSession, data_dir: str, graded: DataFrame, runs: DataFrame) -> DataFrame:
    """Upsert graded runs into forecasts, predictions and alerts; quarantine rows that break the rules.

    A run is rejected when a speed does not fit DECIMAL(5,2) or its site is
    unknown (location is NOT NULL in the store).  Returns the stored forecast
    rows of the input runs.
    """
    rows = forecast_rows(graded)
    ok = F.col("_fits") & F.col("location").isNotNull()
    accepted = rows.filter(ok).drop("_fits")
    rejected = graded.join(rows.filter(~ok).select(F.col("id").alias("run_id")), "run_id", "left_semi")
    rejected.write.mode("overwrite").parquet(output_dir(spark, data_dir, "store_quarantine"))
    stored = upsert_table(spark, accepted, output_dir(spark, data_dir, "store_forecasts"), ["id"])
    upsert_table(spark, prediction_rows(runs, accepted), output_dir(spark, data_dir, "store_predictions"), ["id"])
    upsert_table(spark, alert_rows(graded, accepted), output_dir(spark, data_dir, "store_alerts"), ["id"])
    return stored


def upsert_partitions(spark: SparkSession, rows: DataFrame, path: str, part_col: str, reduce) -> None:
    """Merge ``rows`` into the table at ``path``, rewriting only the partitions they touch.

    ``reduce`` turns the union of old and new rows of those partitions into
    the rows to keep (for example the latest delivery per key); it must be
    idempotent, so replaying a batch leaves the table unchanged.  Partitions
    are replaced with dynamic overwrite after a checkpoint cuts the lineage
    from the files being replaced.
    """
    checkpoint_dir(spark)
    touched = [r[0] for r in rows.select(part_col).distinct().collect()]
    if not touched:
        return
    if _exists(spark, path):
        old = spark.read.parquet(path).filter(F.col(part_col).isin(touched))
        merged = reduce(old.unionByName(rows.select(*old.columns)))
    else:
        merged = reduce(rows)
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(path))
