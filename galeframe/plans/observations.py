"""Observation jobs: ingest, gap filling, coverage, quality, freshness, station selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galeframe.plans.common import grid, series
from galeframe.session import ensure_utc, output_dir
from galeframe.sources.observations import (
    GRID_COLUMNS,
    MEASURES,
    delivery_counts,
    hourly_grid_from_kept,
    kept_observations,
    measure_is_invalid,
    quarantined_rows,
)
from galeframe.sources.tables import read_table

# DuckDB statement of the cleaned grid, shared by the statements below.
GRID_CTE = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY received_at DESC, source DESC, wind_speed DESC NULLS LAST,
    wind_direction DESC NULLS LAST, pressure DESC NULLS LAST, temperature DESC NULLS LAST, humidity DESC NULLS LAST) AS rn
  FROM weather_obs
), kept AS (
  SELECT station_id, site, ts,
    CASE WHEN NOT isfinite(wind_speed) OR wind_speed < 0 OR wind_speed > 75 THEN NULL ELSE wind_speed END AS wind_speed,
    CASE WHEN NOT isfinite(wind_direction) OR wind_direction < 0 OR wind_direction > 360 THEN NULL ELSE wind_direction END AS wind_direction,
    CASE WHEN NOT isfinite(pressure) OR pressure < 870 OR pressure > 1085 THEN NULL ELSE pressure END AS pressure,
    CASE WHEN NOT isfinite(temperature) OR temperature < -60 OR temperature > 60 THEN NULL ELSE temperature END AS temperature,
    CASE WHEN NOT isfinite(humidity) OR humidity < 0 OR humidity > 100 THEN NULL ELSE humidity END AS humidity
  FROM ranked WHERE rn = 1
), bounds AS (
  SELECT station_id, min(site) AS site, min(ts) AS f, max(ts) AS l FROM kept GROUP BY station_id
), hours AS (
  SELECT station_id, site, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS ts FROM bounds
), grid AS (
  SELECT h.station_id, h.site, timezone('UTC', h.ts) AS ts, k.wind_speed, k.wind_direction, k.pressure,
         k.temperature, k.humidity, k.station_id IS NOT NULL AS observed
  FROM hours h LEFT JOIN kept k ON h.station_id = k.station_id AND h.ts = k.ts
)"""

OBSERVATIONS_INGEST_SQL = "WITH" + GRID_CTE + "\nSELECT * FROM grid"


def _interp_sql(m: str) -> str:
    return f"""CASE WHEN {m} IS NOT NULL THEN {m}
      WHEN prev_{m} IS NOT NULL AND next_{m} IS NOT NULL THEN prev_{m}.v + (next_{m}.v - prev_{m}.v) * (pos - prev_{m}.p) / (next_{m}.p - prev_{m}.p)
      WHEN prev_{m} IS NOT NULL THEN prev_{m}.v ELSE next_{m}.v END AS {m}"""


def _neighbours_sql(m: str) -> str:
    point = f"CASE WHEN {m} IS NOT NULL THEN {{'p': pos, 'v': {m}}} END"
    return (f"last_value({point} IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev_{m}, "
            f"first_value({point} IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_{m}")


# DuckDB statement of the interpolated series (grid CTE plus a ``series`` CTE).
SERIES_CTE = GRID_CTE + """, posed AS (
  SELECT *, epoch(ts) / 3600.0 AS pos FROM grid
), neighbours AS (
  SELECT *, """ + ", ".join(_neighbours_sql(m) for m in MEASURES) + """ FROM posed
), series AS (
  SELECT station_id, ts, """ + ", ".join(_interp_sql(m) for m in MEASURES) + """ FROM neighbours
)"""

INTERPOLATE_GAPS_SQL = "WITH" + SERIES_CTE + "\nSELECT * FROM series"

PRESSURE_SPREAD_SQL = "WITH" + SERIES_CTE + """
SELECT ts, max(pressure) - min(pressure) AS spread, count(pressure) AS stations FROM series GROUP BY ts"""

OBSERVATION_COVERAGE_SQL = "WITH" + GRID_CTE + """
SELECT site, count(DISTINCT station_id) AS stations, count(*) AS rows, count(*) FILTER (WHERE observed) AS observed_rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM grid GROUP BY ROLLUP (site)"""

DATA_FRESHNESS_SQL = """
SELECT station_id, timezone('UTC', max(ts)) AS last_ts,
       epoch(TIMESTAMPTZ '2024-04-08 00:00:00+00' - max(ts)) / 3600.0 AS age_hours,
       epoch(TIMESTAMPTZ '2024-04-08 00:00:00+00' - max(ts)) / 3600.0 > 3 AS stale
FROM weather_obs
WHERE wind_speed IS NOT NULL AND wind_speed::VARCHAR NOT LIKE '%nan%' AND ts <= TIMESTAMPTZ '2024-04-08 00:00:00+00'
GROUP BY station_id"""

RECENT_HISTORY_STATS_SQL = "WITH" + GRID_CTE + """, latest_hour AS (SELECT max(ts) AS a FROM grid),
recent AS (
  SELECT station_id, ts, wind_speed,
         row_number() OVER (PARTITION BY station_id ORDER BY ts DESC) AS rk
  FROM grid, latest_hour WHERE ts <= a AND wind_speed IS NOT NULL
)
SELECT station_id, avg(wind_speed) AS mean_ms, max(wind_speed) AS max_ms, min(wind_speed) AS min_ms,
       CAST(count(*) AS INTEGER) AS n, max(ts) AS last_ts
FROM recent WHERE rk <= 48 GROUP BY station_id"""

STATION_SELECT_SQL = "WITH" + GRID_CTE + "\nSELECT station_id, ts, wind_speed FROM grid"


def observations_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed into the hourly grid and persist it with its side outputs.

    Writes the grid partitioned by date, the quarantined input rows with their
    reasons, and per-station delivery counts (duplicates, superseded rows).
    Returns the grid read back from storage.
    """
    ensure_utc(spark)
    raw = read_table(spark, data_dir, "weather_obs")
    grid_df = hourly_grid_from_kept(kept_observations(raw))
    grid_path = output_dir(spark, data_dir, "observations_grid")
    (grid_df.withColumn("date", F.to_date("ts"))
     .write.mode("overwrite").partitionBy("date").parquet(grid_path))
    quarantined_rows(raw).write.mode("overwrite").parquet(output_dir(spark, data_dir, "observations_quarantine"))
    delivery_counts(raw).write.mode("overwrite").parquet(output_dir(spark, data_dir, "observations_delivery_counts"))
    return spark.read.parquet(grid_path).select(*GRID_COLUMNS)


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear gap filling of the five measures per station."""
    return series(spark, data_dir)


def pressure_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of pressure across all stations at each hour."""
    from galeframe.operators.features import pressure_by_hour

    return pressure_by_hour(series(spark, data_dir))


def observation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations, rows, observed rows and time range per site, plus an all-sites row (site NULL)."""
    g = grid(spark, data_dir)
    return g.rollup("site").agg(
        F.count_distinct("station_id").alias("stations"),
        F.count("*").alias("rows"),
        F.count_if("observed").alias("observed_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: raw rows, duplicates, superseded deliveries, invalid values, late rows, missing hours."""
    ensure_utc(spark)
    raw = read_table(spark, data_dir, "weather_obs")
    counts = delivery_counts(raw)
    late = raw.groupBy("station_id").agg(
        F.count_if(F.col("received_at") > F.col("ts") + F.expr("INTERVAL 24 HOURS")).alias("late_rows")
    )
    from galeframe.sources.observations import latest_deliveries

    latest = latest_deliveries(raw)
    invalid = latest.groupBy("station_id").agg(
        sum(F.count_if(measure_is_invalid(m)) for m in MEASURES).alias("invalid_values")
    )
    missing = hourly_grid_from_kept(kept_observations(raw)).groupBy("station_id").agg(
        F.count_if(~F.col("observed")).alias("missing_hours")
    )
    return (
        counts.join(invalid, "station_id", "left").join(late, "station_id", "left").join(missing, "station_id", "left")
        .select(
            "station_id", "raw_rows", "exact_duplicates", "superseded",
            F.coalesce("invalid_values", F.lit(0)).cast("bigint").alias("invalid_values"),
            F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
            F.coalesce("missing_hours", F.lit(0)).cast("bigint").alias("missing_hours"),
        )
    )


def approx_site_wind_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of observed wind per site with a bounded rank error (1/accuracy).

    ``percentile_approx`` keeps a mergeable sketch per partition, so a site
    holding a large share of rows is summarised without gathering its values.
    """
    g = grid(spark, data_dir).filter(F.col("wind_speed").isNotNull())
    q = F.percentile_approx("wind_speed", [0.5, 0.9, 0.99], accuracy)
    return g.groupBy("site").agg(F.count("*").alias("n"), q.alias("q")).select(
        "site", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


DEFAULT_FRESHNESS_AS_OF = "2024-04-08 00:00:00"


def data_freshness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_FRESHNESS_AS_OF,
                   limit_hours: float = 3.0) -> DataFrame:
    """Age in hours of each station's newest valid wind observation at ``as_of``; stale above the limit."""
    ensure_utc(spark)
    raw = read_table(spark, data_dir, "weather_obs")
    cutoff = F.to_timestamp(F.lit(as_of))
    last = (
        raw.filter(F.col("wind_speed").isNotNull() & ~F.isnan("wind_speed") & (F.col("ts") <= cutoff))
        .groupBy("station_id").agg(F.max("ts").alias("last_ts"))
    )
    age = (F.unix_micros(cutoff) - F.unix_micros(F.col("last_ts"))).cast("double") / F.lit(3.6e9)
    return last.select("station_id", "last_ts", age.alias("age_hours"), (age > limit_hours).alias("stale"))


def recent_history_stats_of(grid_df: DataFrame, as_of=None, hours: int = 48) -> DataFrame:
    """Mean, max and min of each station's latest ``hours`` non-NULL winds at or before ``as_of``.

    ``as_of`` is a column (a per-row anchor such as a run's generation time)
    or None for the latest hour of the grid, taken by a scalar subquery.  The top-n per station is a
    ``row_number`` filter that Spark plans as a group limit before the sort.
    """
    g = grid_df.filter(F.col("wind_speed").isNotNull())
    if as_of is None:
        as_of = grid_df.agg(F.max("ts")).scalar()
    g = g.filter(F.col("ts") <= as_of)
    key = [c for c in ["station_id", "run_id"] if c in g.columns]
    rk = F.row_number().over(Window.partitionBy(*key).orderBy(F.col("ts").desc()))
    top = g.withColumn("_rk", rk).filter(F.col("_rk") <= hours)
    return top.groupBy(*key).agg(
        F.avg("wind_speed").alias("mean_ms"), F.max("wind_speed").alias("max_ms"),
        F.min("wind_speed").alias("min_ms"), F.count("*").cast("int").alias("n"), F.max("ts").alias("last_ts"),
    )


def recent_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, max and min wind over each station's last 48 observed hours."""
    return recent_history_stats_of(grid(spark, data_dir))


def station_select_of(grid_df: DataFrame, stations_df: DataFrame, names=None, fallback: bool = False) -> DataFrame:
    """Grid rows of stations whose trimmed name equals a requested name, ignoring case.

    No names means every station.  Unknown names give no rows unless
    ``fallback``, which then picks the station with the smallest id.
    """
    if not names:
        return grid_df
    wanted = [n.strip().lower() for n in names]
    matched = stations_df.filter(F.lower(F.trim("station_name")).isin(wanted)).select("station_id")
    if fallback:
        first_id = stations_df.agg(F.min("station_id")).scalar()
        no_match = matched.agg(F.count("*")).scalar() == 0
        chosen = matched.unionByName(stations_df.filter(no_match & (F.col("station_id") == first_id)).select("station_id"))
    else:
        chosen = matched
    return grid_df.join(chosen, "station_id", "left_semi")


def station_select(spark: SparkSession, data_dir: str, names=None, fallback: bool = False) -> DataFrame:
    """Observations of named stations (all stations when no names are given)."""
    g = grid(spark, data_dir)
    st = read_table(spark, data_dir, "stations")
    return station_select_of(g, st, names, fallback).select("station_id", "ts", "wind_speed")
