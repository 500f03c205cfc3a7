"""Jobs that hold issued forecasts against the observed wind: alerts that came true, power that was missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.operators import power as PW
from galeframe.operators import runs as R
from galeframe.plans.common import grid, issued_rows, stations
from galeframe.plans.observations import GRID_CTE
from galeframe.plans.runs import RUNS_CTE

# Miss percentiles that bound 95 % of all hours.
RESERVE_PERCENTILES = [0.025, 0.975]


def _observed_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station_id, valid_at, observed) for every hour with a valid observed wind speed; joins merge it with the forecasts."""
    return grid(spark, data_dir).filter(F.col("wind_speed").isNotNull()).select(
        "station_id", F.col("ts").alias("valid_at"), F.col("wind_speed").alias("observed")).hint("merge")


def alert_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many alerts came true, were missed or were false, per site and (site NULL) overall.

    The wind observed at the valid hours of a run is graded by the rules that
    grade the run itself.  Runs without any observed wind do not count.
    """
    runs = issued_rows(spark, data_dir)
    seen = runs.join(_observed_wind(spark, data_dir), ["station_id", "valid_at"], "left").withColumn(
        "wind_speed_ms", F.col("observed"))
    happened = R.digest(seen).filter(F.col("max_wind_speed").isNotNull()).select(
        "run_id", F.col("alert_level").alias("observed_level"))
    levels = R.digest(runs).select("run_id", "station_id", "alert_level").join(happened, "run_id")
    sited = levels.join(stations(spark, data_dir).select("station_id", "site"), "station_id", "left")
    # Every run counts for its site and for the row of all runs.
    counted = sited.withColumn("site", F.explode(F.array_distinct(F.array("site", F.lit(None).cast("string")))))
    warned, needed = F.col("alert_level") != "LOW", F.col("observed_level") != "LOW"
    totals = counted.groupBy("site").agg(
        F.count("*").alias("runs"), F.count_if(warned & needed).alias("hits"),
        F.count_if(~warned & needed).alias("misses"), F.count_if(warned & ~needed).alias("false_alarms"),
        F.count_if(F.col("alert_level") == F.col("observed_level")).alias("same_level"))
    return totals.select(
        "*", F.try_divide("hits", F.col("hits") + F.col("misses")).alias("hit_rate"),
        F.try_divide("false_alarms", F.col("hits") + F.col("false_alarms")).alias("false_alarm_ratio"))


def balancing_reserve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast minus observed power of each site by lead: the reserve that balancing it takes.

    The newest forecast of a station for an hour and lead counts.  Misses are
    summed over a site first, as its stations balance each other.
    """
    newest = issued_rows(spark, data_dir).groupBy("station_id", "valid_at", "hour_ahead").agg(
        F.max_by(F.struct("wind_speed_ms"), F.struct("generated_at", "run_id")).alias("run"))
    cells = newest.select("station_id", "valid_at", "hour_ahead", "run.wind_speed_ms").filter(
        F.col("wind_speed_ms").isNotNull()).join(_observed_wind(spark, data_dir), ["station_id", "valid_at"])
    curves = stations(spark, data_dir).select("station_id", "site", *PW.CURVE_COLUMNS)
    miss = PW.curve_of(F.col("wind_speed_ms")) - PW.curve_of(F.col("observed"))
    per_hour = cells.join(curves, "station_id").groupBy("site", "hour_ahead", "valid_at").agg(F.sum(miss).alias("mw"))
    low, high = (F.percentile("mw", F.lit(p)) for p in RESERVE_PERCENTILES)
    return per_hour.groupBy("site", "hour_ahead").agg(
        F.count("*").alias("hours"), F.avg("mw").alias("mean_mw"), F.avg(F.abs("mw")).alias("mean_abs_mw"),
        low.alias("low_mw"), high.alias("high_mw"), F.max(F.abs("mw")).alias("worst_mw"))


ALERT_VERIFICATION_SQL = "WITH" + GRID_CTE + "," + RUNS_CTE + """, speeds AS (
  SELECT run_id, station_id, hour_ahead, 'forecast' AS kind, wind_speed_ms AS v FROM runs
  UNION ALL
  SELECT r.run_id, r.station_id, r.hour_ahead, 'observed', g.wind_speed
  FROM runs r JOIN grid g ON g.station_id = r.station_id AND g.ts = timezone('UTC', r.valid_at)
  WHERE g.wind_speed IS NOT NULL
), steps AS (
  SELECT *, abs(v - lag(v) OVER (PARTITION BY run_id, kind ORDER BY hour_ahead)) AS step
  FROM speeds WHERE v IS NOT NULL
), graded AS (
  SELECT run_id, kind, CASE WHEN max(v) >= 20 THEN 'HIGH'
    WHEN count(*) FILTER (WHERE v > 12) > 6 OR max(step) > 3 THEN 'MEDIUM' ELSE 'LOW' END AS level
  FROM steps GROUP BY run_id, kind
), both_levels AS (
  SELECT s.site, coalesce(f.level, 'LOW') AS f, o.level AS o
  FROM graded o JOIN (SELECT DISTINCT run_id, station_id FROM runs) r USING (run_id)
  LEFT JOIN graded f ON f.run_id = o.run_id AND f.kind = 'forecast'
  LEFT JOIN stations s ON s.station_id = r.station_id
  WHERE o.kind = 'observed'
), counted AS (
  SELECT site, f, o FROM both_levels WHERE site IS NOT NULL UNION ALL SELECT NULL, f, o FROM both_levels
), totals AS (
  SELECT site, count(*) AS runs, count(*) FILTER (WHERE f <> 'LOW' AND o <> 'LOW') AS hits,
    count(*) FILTER (WHERE f = 'LOW' AND o <> 'LOW') AS misses,
    count(*) FILTER (WHERE f <> 'LOW' AND o = 'LOW') AS false_alarms, count(*) FILTER (WHERE f = o) AS same_level
  FROM counted GROUP BY site
)
SELECT *, hits / nullif(hits + misses, 0) AS hit_rate, false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM totals"""


def _power_sql(v: str) -> str:
    return f"""CASE WHEN {v} >= cut_in_ms AND {v} < rated_ms
    THEN rated_power_mw * pow(({v} - cut_in_ms) / (rated_ms - cut_in_ms), 3)
    WHEN {v} >= rated_ms AND {v} < cut_out_ms THEN rated_power_mw ELSE 0.0 END"""


BALANCING_RESERVE_REPORT_SQL = "WITH" + GRID_CTE + "," + RUNS_CTE + """, newest AS (
  SELECT * FROM runs
  QUALIFY row_number() OVER (PARTITION BY station_id, valid_at, hour_ahead ORDER BY generated_at DESC, run_id DESC) = 1
), misses AS (
  SELECT s.site, n.hour_ahead, n.valid_at,
    sum(""" + _power_sql("n.wind_speed_ms") + " - " + _power_sql("g.wind_speed") + """) AS mw
  FROM newest n JOIN stations s USING (station_id)
  JOIN grid g ON g.station_id = n.station_id AND g.ts = timezone('UTC', n.valid_at)
  WHERE n.wind_speed_ms IS NOT NULL AND g.wind_speed IS NOT NULL
  GROUP BY s.site, n.hour_ahead, n.valid_at
)
SELECT site, hour_ahead, count(*) AS hours, avg(mw) AS mean_mw, avg(abs(mw)) AS mean_abs_mw,
  quantile_cont(mw, 0.025) AS low_mw, quantile_cont(mw, 0.975) AS high_mw, max(abs(mw)) AS worst_mw
FROM misses GROUP BY site, hour_ahead"""
