"""Jobs over issued forecast runs: statistics, alerting, documents, power, archives, store writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeframe.operators import power as PW
from galeframe.operators import runs as R
from galeframe.plans.common import grid, hours, issued_rows, stations
from galeframe.plans.observations import GRID_CTE, recent_history_stats_of
from galeframe.session import output_dir

# DuckDB: issued rows with identical repeated rows once.
RUNS_CTE = """
runs AS (SELECT DISTINCT * FROM issued_forecasts)"""


def _r2(x: str) -> str:
    return f"floor({x} * 100 + 0.5) / 100"


FORECAST_STATS_SQL = "WITH" + RUNS_CTE + """
SELECT run_id, avg(wind_speed_ms) AS mean_ms, min(wind_speed_ms) AS min_ms, max(wind_speed_ms) AS max_ms,
  avg(wind_speed_ms) * 3.6 AS mean_kmh, min(wind_speed_ms) * 3.6 AS min_kmh, max(wind_speed_ms) * 3.6 AS max_kmh,
  stddev_pop(wind_speed_ms) AS std_pop, stddev_samp(wind_speed_ms) AS std_samp,
  stddev_samp(wind_speed_ms) / nullif(avg(wind_speed_ms), 0) * 100 AS variability_pct,
  CAST(count(wind_speed_ms) AS INTEGER) AS n
FROM runs GROUP BY run_id"""

DIGEST_CTE = RUNS_CTE + """, stepped AS (
  SELECT *, abs(wind_speed_ms - last_value(wind_speed_ms IGNORE NULLS) OVER (
    PARTITION BY run_id ORDER BY hour_ahead ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS step
  FROM runs
), agg AS (
  SELECT run_id, min(station_id) AS station_id, min(generated_at) AS generated_at,
    min(valid_at) AS forecast_start, max(valid_at) AS forecast_end,
    avg(wind_speed_ms) AS a, max(wind_speed_ms) AS mx, min(wind_speed_ms) AS mn,
    CAST(count(*) FILTER (WHERE wind_speed_ms > 12) AS INTEGER) AS high_wind_hours,
    CAST(count(*) FILTER (WHERE wind_speed_ms >= 20) AS INTEGER) AS gale_hours,
    CASE WHEN count(wind_speed_ms) = 0 THEN NULL ELSE coalesce(max(step), 0.0) END AS chg
  FROM stepped GROUP BY run_id
), digest AS (
  SELECT run_id, station_id, generated_at, forecast_start, forecast_end,
    """ + _r2("a") + """ AS avg_wind_speed, """ + _r2("mx") + """ AS max_wind_speed, """ + _r2("mn") + """ AS min_wind_speed,
    high_wind_hours, gale_hours, """ + _r2("chg") + """ AS max_hourly_change,
    high_wind_hours > 6 AS high_wind, gale_hours > 0 AS gale, coalesce(chg > 3, false) AS rapid_change,
    CASE WHEN gale_hours > 0 THEN 'HIGH' WHEN high_wind_hours > 6 OR coalesce(chg > 3, false) THEN 'MEDIUM' ELSE 'LOW' END AS alert_level,
    chg AS raw_change
  FROM agg
)"""

FORECAST_ALERTING_SQL = "WITH" + DIGEST_CTE + """
SELECT run_id, station_id, timezone('UTC', generated_at) AS generated_at, timezone('UTC', forecast_start) AS forecast_start,
  timezone('UTC', forecast_end) AS forecast_end, avg_wind_speed, max_wind_speed, min_wind_speed, high_wind_hours,
  gale_hours, max_hourly_change, high_wind, gale, rapid_change, alert_level
FROM digest"""

NEXT_DAY_SUMMARY_SQL = "WITH" + RUNS_CTE + """, d AS (
  SELECT *, CAST(timezone('UTC', generated_at) AS DATE) + 1 AS day FROM runs
)
SELECT run_id, day, avg(wind_speed_ms) AS mean_ms,
  max(wind_speed_ms) AS peak_ms, timezone('UTC', arg_min(valid_at, (-wind_speed_ms, valid_at))) AS peak_at,
  min(wind_speed_ms) AS low_ms, timezone('UTC', arg_min(valid_at, (wind_speed_ms, valid_at))) AS low_at,
  CAST(count(*) AS INTEGER) AS hours
FROM d WHERE CAST(timezone('UTC', valid_at) AS DATE) = day AND wind_speed_ms IS NOT NULL
GROUP BY run_id, day"""

_CATEGORY_SQL = """CASE WHEN wind_speed_ms IS NULL THEN NULL WHEN wind_speed_ms < 1 THEN 'Calm'
  WHEN wind_speed_ms < 5 THEN 'Light breeze' WHEN wind_speed_ms < 10 THEN 'Moderate'
  WHEN wind_speed_ms < 15 THEN 'Fresh' WHEN wind_speed_ms < 20 THEN 'Strong' ELSE 'Gale' END"""

CATEGORY_BREAKDOWN_SQL = "WITH" + RUNS_CTE + """, c AS (
  SELECT run_id, """ + _CATEGORY_SQL + """ AS category, CAST(count(*) AS INTEGER) AS hours
  FROM runs WHERE wind_speed_ms IS NOT NULL GROUP BY ALL
)
SELECT run_id, category, hours, hours / 24.0 * 100 AS pct,
  CAST(row_number() OVER (PARTITION BY run_id ORDER BY hours DESC, category) AS INTEGER) AS rank
FROM c"""

FORECAST_EXTREMES_SQL = "WITH" + RUNS_CTE + """
SELECT run_id, max(wind_speed_ms) AS peak_ms, arg_min(hour_ahead, (-wind_speed_ms, hour_ahead)) AS peak_lead,
  timezone('UTC', arg_min(valid_at, (-wind_speed_ms, hour_ahead))) AS peak_at,
  min(wind_speed_ms) AS low_ms, arg_min(hour_ahead, (wind_speed_ms, hour_ahead)) AS low_lead,
  timezone('UTC', arg_min(valid_at, (wind_speed_ms, hour_ahead))) AS low_at
FROM runs WHERE wind_speed_ms IS NOT NULL GROUP BY run_id"""

FORECAST_KEY_HOURS_SQL = "WITH" + RUNS_CTE + """
SELECT run_id, hour_ahead, timezone('UTC', valid_at) AS valid_at, wind_speed_ms,
  dayname(timezone('UTC', valid_at)) AS weekday, strftime(timezone('UTC', valid_at), '%H:%M') AS clock
FROM runs WHERE (hour_ahead - 1) % 3 = 0"""

UNCERTAINTY_BANDS_SQL = "WITH" + RUNS_CTE + """
SELECT run_id, hour_ahead, wind_speed_ms - 0.62 AS inner_lo, wind_speed_ms + 0.62 AS inner_hi,
  wind_speed_ms - 1.60 AS outer_lo, wind_speed_ms + 1.60 AS outer_hi
FROM runs"""

WIND_CATEGORY_SQL = "WITH" + RUNS_CTE + """
SELECT run_id, hour_ahead, wind_speed_ms, wind_speed_ms * 3.6 AS wind_speed_kmh, """ + _CATEGORY_SQL + """ AS category
FROM runs"""

OPERATING_BAND_SQL = "WITH" + RUNS_CTE + """
SELECT run_id, hour_ahead, CASE WHEN wind_speed_ms IS NULL THEN NULL WHEN wind_speed_ms < 4 THEN 'Low'
  WHEN wind_speed_ms < 8 THEN 'Moderate' WHEN wind_speed_ms < 12 THEN 'Good' WHEN wind_speed_ms < 17 THEN 'High'
  ELSE 'Gale' END AS band
FROM runs"""

FORECAST_ARRAYS_SQL = "WITH" + RUNS_CTE + """
SELECT run_id, min(station_id) AS station_id, timezone('UTC', min(generated_at)) AS generated_at,
  CAST(count(*) AS INTEGER) AS horizon, list(wind_speed_ms ORDER BY hour_ahead) AS speeds, min(model_version) AS source
FROM runs GROUP BY run_id"""

LATEST_RUN_SQL = "WITH" + RUNS_CTE + """
SELECT station_id, arg_max(run_id, (generated_at, run_id)) AS run_id, timezone('UTC', max(generated_at)) AS generated_at
FROM runs GROUP BY station_id"""

_POWER_SQL = """CASE WHEN v IS NULL THEN NULL WHEN v >= cut_in_ms AND v < rated_ms
  THEN rated_power_mw * pow((v - cut_in_ms) / (rated_ms - cut_in_ms), 3)
  WHEN v >= rated_ms AND v < cut_out_ms THEN rated_power_mw ELSE 0.0 END"""

WIND_TO_POWER_SQL = "WITH" + RUNS_CTE + """
SELECT run_id, hour_ahead, wind_speed_ms, """ + _POWER_SQL.replace("v ", "wind_speed_ms ").replace("(v ", "(wind_speed_ms ") + """ AS power_mw
FROM runs JOIN stations USING (station_id)"""

SITE_POWER_FORECAST_SQL = "WITH" + RUNS_CTE + """, latest AS (
  SELECT station_id, arg_max(run_id, (generated_at, run_id)) AS run_id FROM runs GROUP BY station_id
), p AS (
  SELECT s.site, r.valid_at, s.rated_power_mw,
    """ + _POWER_SQL.replace("v ", "r.wind_speed_ms ").replace("(v ", "(r.wind_speed_ms ") + """ AS power_mw
  FROM runs r JOIN latest l ON r.run_id = l.run_id JOIN stations s ON r.station_id = s.station_id
)
SELECT site, timezone('UTC', valid_at) AS valid_at, sum(power_mw) AS power_mw, CAST(count(power_mw) AS INTEGER) AS stations,
  sum(rated_power_mw) FILTER (WHERE power_mw IS NOT NULL) AS capacity_mw
FROM p GROUP BY site, valid_at HAVING count(power_mw) > 0"""

ISSUED_FORECAST_VERIFICATION_SQL = "WITH" + GRID_CTE + "," + RUNS_CTE + """
SELECT g.site, r.hour_ahead, count(*) AS n, avg(abs(r.wind_speed_ms - g.wind_speed)) AS mae,
  avg(r.wind_speed_ms - g.wind_speed) AS bias, sqrt(avg((r.wind_speed_ms - g.wind_speed) ^ 2)) AS rmse
FROM runs r JOIN grid g ON r.station_id = g.station_id AND timezone('UTC', r.valid_at) = g.ts
WHERE r.wind_speed_ms IS NOT NULL AND g.wind_speed IS NOT NULL
GROUP BY g.site, r.hour_ahead"""

# DuckDB: forecast and 24-hour persistence errors on the cells where both and the truth exist.
FORECAST_SKILL_BY_SITE_SQL = "WITH" + GRID_CTE + "," + RUNS_CTE + """
SELECT g.site, r.hour_ahead, count(*) AS n,
  avg(abs(r.wind_speed_ms - g.wind_speed)) AS mae_forecast,
  avg(abs(p.wind_speed - g.wind_speed)) AS mae_persistence,
  1 - avg(abs(r.wind_speed_ms - g.wind_speed)) / nullif(avg(abs(p.wind_speed - g.wind_speed)), 0) AS skill
FROM runs r JOIN grid g ON r.station_id = g.station_id AND timezone('UTC', r.valid_at) = g.ts
JOIN grid p ON p.station_id = g.station_id AND p.ts = g.ts - INTERVAL 24 HOUR
WHERE r.wind_speed_ms IS NOT NULL AND g.wind_speed IS NOT NULL AND p.wind_speed IS NOT NULL
GROUP BY g.site, r.hour_ahead"""

POWER_SENSITIVITY_SQL = """
WITH g AS (
  SELECT station_id, i, i * 25.0 / 99 AS speed, cut_in_ms, rated_ms, cut_out_ms, rated_power_mw
  FROM stations, range(100) t(i)
), p AS (
  SELECT *, """ + _POWER_SQL.replace("v ", "speed ").replace("(v ", "(speed ") + """ AS pw FROM g
), d AS (
  SELECT station_id, i, speed, rated_ms, CASE
    WHEN lag(pw) OVER w IS NULL THEN lead(pw) OVER w - pw
    WHEN lead(pw) OVER w IS NULL THEN pw - lag(pw) OVER w
    ELSE (lead(pw) OVER w - lag(pw) OVER w) / 2 END AS gradient
  FROM p WINDOW w AS (PARTITION BY station_id ORDER BY i)
)
SELECT station_id, arg_min(speed, (-abs(gradient), i)) AS most_sensitive_speed,
  arg_min(gradient, (-abs(gradient), i)) AS gradient, min(rated_ms) - 3 AS critical_low, min(rated_ms) + 3 AS critical_high
FROM d GROUP BY station_id"""


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations(spark, data_dir).select("station_id", "site")


def forecast_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed statistics of each issued run in m/s and km/h."""
    return R.speed_stats(issued_rows(spark, data_dir))


def graded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest and alert level of every issued run, with the station's site as ``location``."""
    d = R.digest(issued_rows(spark, data_dir))
    return d.join(_sites(spark, data_dir).withColumnRenamed("site", "location"), "station_id", "left")


def forecast_alerting(spark: SparkSession, data_dir: str, channels=R.DEFAULT_CHANNELS) -> DataFrame:
    """Digest and grade every run; store every run and write the outbox for non-LOW runs.

    The graded runs are written once and read back, so the store write, the
    outbox and the returned rows all share one computation.
    """
    from galeframe.sources.store import write_forecast_store

    graded_path = output_dir(spark, data_dir, "graded_runs")
    graded_runs(spark, data_dir).write.mode("overwrite").parquet(graded_path)
    graded = spark.read.parquet(graded_path)
    write_forecast_store(spark, data_dir, graded, issued_rows(spark, data_dir))
    R.alert_messages(graded, channels).write.mode("overwrite").parquet(output_dir(spark, data_dir, "alert_outbox"))
    return graded.select(*R.ALERTING_COLUMNS)


def next_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, peak and low of each run for the calendar day after issue."""
    return R.next_day_summary(issued_rows(spark, data_dir))


def operational_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid operating guidance per run."""
    return R.operational_guidance(issued_rows(spark, data_dir))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per wind category per run."""
    return R.category_breakdown(issued_rows(spark, data_dir))


def forecast_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and low of each run with lead and time."""
    return R.forecast_extremes(issued_rows(spark, data_dir))


def forecast_key_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every third lead of each run with weekday and clock labels."""
    return R.key_hours(issued_rows(spark, data_dir))


def uncertainty_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant-width bands around each forecast value."""
    return R.uncertainty_bands(issued_rows(spark, data_dir))


def wind_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast speed in km/h and its wind category."""
    return R.categorized(issued_rows(spark, data_dir))


def operating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast speed's turbine operating band."""
    return R.banded(issued_rows(spark, data_dir))


def forecast_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run with its ordered speed array."""
    return R.speed_arrays(issued_rows(spark, data_dir))


def forecast_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested JSON-ready forecast document per run."""
    return R.documents(issued_rows(spark, data_dir), _sites(spark, data_dir))


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest issued run per station."""
    return R.latest_run(issued_rows(spark, data_dir))


def alert_messages(spark: SparkSession, data_dir: str, channels=R.DEFAULT_CHANNELS) -> DataFrame:
    """Outbox rows for MEDIUM and HIGH runs, one per channel; written as the outbox table."""
    out = R.alert_messages(graded_runs(spark, data_dir), channels)
    path = output_dir(spark, data_dir, "alert_outbox")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert log rows, one per threshold breach; appended to the alert log table by run key."""
    from galeframe.sources.store import upsert_table

    events = R.alert_events(graded_runs(spark, data_dir))
    path = output_dir(spark, data_dir, "alert_logs")
    return upsert_table(spark, events, path, ["run_id", "alert_type"])


def wind_to_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbine power of each forecast speed with its station's curve."""
    return PW.wind_to_power(issued_rows(spark, data_dir), stations(spark, data_dir))


def power_uncertainty(spark: SparkSession, data_dir: str, draws: int = PW.DEFAULT_DRAWS,
                      sigma: float = PW.DEFAULT_SIGMA, seed: int = PW.DEFAULT_SEED) -> DataFrame:
    """Spread of power under Gaussian speed errors per forecast cell."""
    u = PW.power_uncertainty(issued_rows(spark, data_dir), stations(spark, data_dir), draws, sigma, seed)
    return u.select("run_id", "hour_ahead", "nominal_mw", "power_std", "power_range")


def power_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hours near rated speed and mean power uncertainty per station."""
    u = PW.power_uncertainty(issued_rows(spark, data_dir), stations(spark, data_dir))
    return PW.power_risk_summary(u)


def power_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most sensitive speed of each station's power curve."""
    return PW.power_sensitivity(stations(spark, data_dir))


def site_power_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected power per site and valid hour from each station's newest run."""
    runs = issued_rows(spark, data_dir)
    newest = R.latest_run(runs).select("run_id")
    cells = runs.join(newest, "run_id", "left_semi")
    st = stations(spark, data_dir)
    powered = cells.join(st.select("station_id", "site", *PW.CURVE_COLUMNS), "station_id").withColumn(
        "power_mw", PW.curve_of(F.col("wind_speed_ms"))
    ).filter(F.col("power_mw").isNotNull())
    return powered.groupBy("site", "valid_at").agg(
        F.sum("power_mw").alias("power_mw"), F.count("*").cast("int").alias("stations"),
        F.sum("rated_power_mw").alias("capacity_mw"),
    )


def issued_forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of issued forecasts against the observed grid, by site and lead."""
    runs = issued_rows(spark, data_dir).filter(F.col("wind_speed_ms").isNotNull())
    g = grid(spark, data_dir).filter(F.col("wind_speed").isNotNull()).select(
        "station_id", F.col("ts").alias("valid_at"), "site", "wind_speed")
    e = F.col("wind_speed_ms") - F.col("wind_speed")
    return runs.join(g.hint("merge"), ["station_id", "valid_at"]).groupBy("site", "hour_ahead").agg(
        F.count("*").alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"), F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def forecast_skill_by_site(spark: SparkSession, data_dir: str, reference_hours: int = 24) -> DataFrame:
    """Skill of issued forecasts against persistence, by site and lead.

    Persistence predicts the wind observed ``reference_hours`` before the
    valid hour.  Only cells with a forecast, an observed truth and an
    observed persistence value count, so both errors are over the same cells.
    skill = 1 - MAE(forecast) / MAE(persistence); NULL when persistence is
    exact everywhere.  The grid is paired with itself shifted by the
    reference hours on the (station, hour) key, then with the runs on the
    same key; the group by site and lead aggregates partially.  All three
    grow with the stations, so they are merged and none is held on the driver.
    """
    observed = grid(spark, data_dir).filter(F.col("wind_speed").isNotNull())
    truth = observed.select("station_id", F.col("ts").alias("valid_at"), "site", "wind_speed")
    before = observed.select("station_id", (F.col("ts") + hours(reference_hours)).alias("valid_at"),
                             F.col("wind_speed").alias("persisted"))
    runs = issued_rows(spark, data_dir).filter(F.col("wind_speed_ms").isNotNull())
    cells = truth.join(before.hint("merge"), ["station_id", "valid_at"]).join(
        runs.hint("merge"), ["station_id", "valid_at"])
    ef = F.abs(F.col("wind_speed_ms") - F.col("wind_speed"))
    ep = F.abs(F.col("persisted") - F.col("wind_speed"))
    agg = cells.groupBy("site", "hour_ahead").agg(
        F.count("*").alias("n"), F.avg(ef).alias("mae_forecast"), F.avg(ep).alias("mae_persistence"))
    return agg.withColumn("skill", F.lit(1.0) - F.try_divide(F.col("mae_forecast"), F.col("mae_persistence")))


def forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest forecast mean against the mean of the 48 observed hours before its issue."""
    runs = issued_rows(spark, data_dir)
    newest = R.latest_run(runs)
    fmean = R.speed_stats(runs.join(newest.select("run_id"), "run_id", "left_semi")).select("run_id", "mean_ms")
    anchored = grid(spark, data_dir).select("station_id", "ts", "wind_speed").join(
        newest.select("station_id", "run_id", "generated_at"), "station_id")
    recent = recent_history_stats_of(anchored, as_of=F.col("generated_at"))
    diff = F.col("forecast_mean") - F.col("recent_mean")
    return (
        newest.join(fmean, "run_id").join(recent.select("run_id", F.col("mean_ms").alias("recent_mean")), "run_id")
        .select("station_id", "run_id", F.col("mean_ms").alias("forecast_mean"), "recent_mean")
        .filter(F.col("forecast_mean").isNotNull())
        .withColumn("diff", diff)
        .withColumn("pct", F.try_divide(F.col("diff"), F.col("recent_mean")) * F.lit(100.0))
        .withColumn("direction", F.when(F.col("diff") > 0, "higher").otherwise("lower"))
    )
