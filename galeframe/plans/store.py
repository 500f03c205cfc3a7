"""Forecast store jobs: newest forecasts, high-risk runs, rule violations and cascading purges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.operators import store_checks as SC
from galeframe.session import checkpoint_dir, ensure_utc, output_dir
from galeframe.sources.tables import read_table

LATEST_FORECASTS_SQL = """
WITH top AS (SELECT * FROM stored_forecasts ORDER BY timestamp DESC NULLS LAST, id DESC LIMIT 10),
p AS (SELECT forecast_id, count(*) AS c FROM stored_predictions GROUP BY 1),
a AS (SELECT forecast_id, count(*) AS c FROM stored_alerts GROUP BY 1)
SELECT top.id, timezone('UTC', top.timestamp) AS timestamp, top.location, top.alert_level,
  coalesce(p.c, 0) AS prediction_count, coalesce(a.c, 0) AS alert_count
FROM top LEFT JOIN p ON p.forecast_id = top.id LEFT JOIN a ON a.forecast_id = top.id"""

HIGH_RISK_FORECASTS_SQL = """
SELECT id, timezone('UTC', timestamp) AS timestamp, location, alert_level, max_wind_speed, gale_hours
FROM stored_forecasts WHERE alert_level IN ('HIGH', 'MEDIUM')"""

STORE_VIOLATIONS_SQL = """
SELECT 'forecasts' AS table_name, id, 'duplicate_key' AS rule, 'id' AS column_name, count(*) AS n FROM stored_forecasts GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'predictions', id, 'duplicate_key', 'id', count(*) FROM stored_predictions GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'alerts', id, 'duplicate_key', 'id', count(*) FROM stored_alerts GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'forecasts', id, 'not_null', 'timestamp', count(*) FROM stored_forecasts WHERE timestamp IS NULL GROUP BY id
UNION ALL SELECT 'forecasts', id, 'not_null', 'location', count(*) FROM stored_forecasts WHERE location IS NULL GROUP BY id
UNION ALL SELECT 'predictions', id, 'not_null', 'timestamp', count(*) FROM stored_predictions WHERE timestamp IS NULL GROUP BY id
UNION ALL SELECT 'predictions', id, 'not_null', 'hour_ahead', count(*) FROM stored_predictions WHERE hour_ahead IS NULL GROUP BY id
UNION ALL SELECT 'alerts', id, 'not_null', 'alert_type', count(*) FROM stored_alerts WHERE alert_type IS NULL GROUP BY id
UNION ALL SELECT 'forecasts', id, 'level_check', 'alert_level', count(*) FROM stored_forecasts
  WHERE alert_level IS NOT NULL AND alert_level NOT IN ('LOW', 'MEDIUM', 'HIGH') GROUP BY id
UNION ALL SELECT 'predictions', id, 'foreign_key', 'forecast_id', count(*) FROM stored_predictions
  WHERE forecast_id IS NOT NULL AND forecast_id NOT IN (SELECT id FROM stored_forecasts) GROUP BY id
UNION ALL SELECT 'alerts', id, 'foreign_key', 'forecast_id', count(*) FROM stored_alerts
  WHERE forecast_id IS NOT NULL AND forecast_id NOT IN (SELECT id FROM stored_forecasts) GROUP BY id"""

DEFAULT_PURGE_CUTOFF = "2024-03-17 00:00:00"

CASCADE_PURGE_SQL = """
WITH gone AS (SELECT DISTINCT id FROM stored_forecasts WHERE forecast_start < TIMESTAMPTZ '2024-03-17 00:00:00+00')
SELECT 'forecasts' AS table_name, id, NULL::BIGINT AS forecast_id FROM stored_forecasts WHERE id NOT IN (SELECT id FROM gone)
UNION ALL SELECT 'predictions', id, forecast_id FROM stored_predictions
  WHERE forecast_id IS NULL OR forecast_id NOT IN (SELECT id FROM gone)
UNION ALL SELECT 'alerts', id, forecast_id FROM stored_alerts WHERE forecast_id IS NULL OR forecast_id NOT IN (SELECT id FROM gone)"""


def _store(spark: SparkSession, data_dir: str):
    ensure_utc(spark)
    return (read_table(spark, data_dir, "stored_forecasts"), read_table(spark, data_dir, "stored_predictions"),
            read_table(spark, data_dir, "stored_alerts"))


def latest_forecasts(spark: SparkSession, data_dir: str, n: int = 10, fanout: bool = False) -> DataFrame:
    """The newest stored forecasts with their prediction and alert counts."""
    return SC.latest_forecasts(*_store(spark, data_dir), n=n, fanout=fanout)


def high_risk_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored runs at level HIGH or MEDIUM, newest first."""
    f, _, _ = _store(spark, data_dir)
    return SC.high_risk(f)


def store_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the store's key, not-null, allowed-level and foreign-key rules."""
    return SC.violations(*_store(spark, data_dir))


def cascade_purge(spark: SparkSession, data_dir: str, removed_ids: DataFrame | None = None,
                  cutoff: str = DEFAULT_PURGE_CUTOFF) -> DataFrame:
    """Remove forecasts (default: starting before the cutoff) with their children; rewrite the tables.

    The three remaining tables are written under the output root and the
    removed counts per table alongside them.  Returns (table, id, forecast_id)
    of every remaining row.
    """
    f, p, a = _store(spark, data_dir)
    if removed_ids is None:
        removed_ids = f.filter(F.col("forecast_start") < F.to_timestamp(F.lit(cutoff))).select("id")
    kf, kp, ka = SC.purge(f, p, a, removed_ids)
    checkpoint_dir(spark)
    base = output_dir(spark, data_dir, "purged_store")
    counts = []
    for name, before, after in (("forecasts", f, kf), ("predictions", p, kp), ("alerts", a, ka)):
        after.write.mode("overwrite").parquet(f"{base}/{name}")
        counts.append(before.agg(F.count("*").alias("b")).select(
            F.lit(name).alias("table_name"),
            (F.col("b") - spark.read.parquet(f"{base}/{name}").agg(F.count("*")).scalar()).alias("removed")))
    removed = counts[0].unionByName(counts[1]).unionByName(counts[2])
    removed.write.mode("overwrite").parquet(f"{base}/removed_counts")
    rf, rp, ra = (spark.read.parquet(f"{base}/{n}") for n in ("forecasts", "predictions", "alerts"))
    return (rf.select(F.lit("forecasts").alias("table_name"), "id", F.lit(None).cast("bigint").alias("forecast_id"))
            .unionByName(rp.select(F.lit("predictions").alias("table_name"), "id", "forecast_id"))
            .unionByName(ra.select(F.lit("alerts").alias("table_name"), "id", "forecast_id")))
