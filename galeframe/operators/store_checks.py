"""Queries and integrity checks over the forecast store tables.

The store's rules (primary keys, NOT NULL columns, the alert-level check and
foreign keys from predictions and alerts to forecasts) are evaluated as
aggregations and anti-joins, so they run at any table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALERT_LEVELS = ["LOW", "MEDIUM", "HIGH"]
NOT_NULL = {
    "forecasts": ["timestamp", "location"],
    "predictions": ["timestamp", "hour_ahead"],
    "alerts": ["alert_type"],
}


def latest_forecasts(forecasts: DataFrame, predictions: DataFrame, alerts: DataFrame, n: int = 10,
                     fanout: bool = False) -> DataFrame:
    """The ``n`` newest forecasts with child counts; children are counted before the join.

    With ``fanout`` the counts reproduce joining both child tables at once,
    where each side is multiplied by the other's count (at least one).
    """
    p = predictions.groupBy("forecast_id").agg(F.count("*").alias("p"))
    a = alerts.groupBy("forecast_id").agg(F.count("*").alias("a"))
    top = forecasts.orderBy(F.col("timestamp").desc_nulls_last(), F.col("id").desc()).limit(n)
    j = (top.join(p, top["id"] == p["forecast_id"], "left").drop("forecast_id")
         .join(a, top["id"] == a["forecast_id"], "left").drop("forecast_id"))
    pc, ac = F.coalesce("p", F.lit(0)), F.coalesce("a", F.lit(0))
    if fanout:
        pc, ac = pc * F.greatest(ac, F.lit(1)), ac * F.greatest(F.coalesce("p", F.lit(0)), F.lit(1))
    return j.select("id", "timestamp", "location", "alert_level", pc.cast("bigint").alias("prediction_count"),
                    ac.cast("bigint").alias("alert_count")).orderBy(F.col("timestamp").desc_nulls_last(), F.col("id").desc())


def high_risk(forecasts: DataFrame) -> DataFrame:
    """Forecasts whose level is exactly HIGH or MEDIUM, newest first (NULL times last), then by id."""
    return forecasts.filter(F.col("alert_level").isin("HIGH", "MEDIUM")).select(
        "id", "timestamp", "location", "alert_level", "max_wind_speed", "gale_hours"
    ).orderBy(F.col("timestamp").desc_nulls_last(), F.col("id"))


def violations(forecasts: DataFrame, predictions: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per (table, id, rule, column) breaking a store rule, with the number of offending rows."""
    tables = {"forecasts": forecasts, "predictions": predictions, "alerts": alerts}
    parts = []
    for name, df in tables.items():
        parts.append(df.groupBy("id").agg(F.count("*").alias("n")).filter(F.col("n") > 1).select(
            F.lit(name).alias("table_name"), "id", F.lit("duplicate_key").alias("rule"), F.lit("id").alias("column_name"), "n"))
        for col in NOT_NULL[name]:
            parts.append(df.filter(F.col(col).isNull()).groupBy("id").agg(F.count("*").alias("n")).select(
                F.lit(name).alias("table_name"), "id", F.lit("not_null").alias("rule"), F.lit(col).alias("column_name"), "n"))
    lvl = F.col("alert_level")
    parts.append(forecasts.filter(lvl.isNotNull() & ~lvl.isin(*ALERT_LEVELS)).groupBy("id").agg(F.count("*").alias("n"))
                 .select(F.lit("forecasts").alias("table_name"), "id", F.lit("level_check").alias("rule"),
                         F.lit("alert_level").alias("column_name"), "n"))
    ids = forecasts.select(F.col("id").alias("forecast_id")).distinct()
    for name in ("predictions", "alerts"):
        orphans = tables[name].filter(F.col("forecast_id").isNotNull()).join(ids, "forecast_id", "left_anti")
        parts.append(orphans.groupBy("id").agg(F.count("*").alias("n")).select(
            F.lit(name).alias("table_name"), "id", F.lit("foreign_key").alias("rule"),
            F.lit("forecast_id").alias("column_name"), "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("n", F.col("n").cast("bigint"))


def purge(forecasts: DataFrame, predictions: DataFrame, alerts: DataFrame, removed_ids: DataFrame):
    """Remaining rows after removing forecasts and, by cascade, their predictions and alerts."""
    gone = removed_ids.select(F.col("id").alias("_rid")).distinct()
    keep_f = forecasts.join(gone, forecasts["id"] == gone["_rid"], "left_anti")
    keep_p = predictions.join(gone, predictions["forecast_id"] == gone["_rid"], "left_anti")
    keep_a = alerts.join(gone, alerts["forecast_id"] == gone["_rid"], "left_anti")
    return keep_f, keep_p, keep_a
