"""Reports over issued forecast runs: one run is one ``run_id`` with up to 24 leads.

Every report groups by ``run_id`` (or windows over it).  A run holds at most
one row per lead, so groups are small and bounded whatever the data size;
partial aggregation collapses them before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeframe.functions.scalar import KMH_PER_MS, operating_band, round_half_up, wind_category

V = "wind_speed_ms"

# Digest and alert thresholds (m/s, hours).
HIGH_WIND_SPEED = 12.0
GALE_SPEED = 20.0
HIGH_WIND_HOURS_LIMIT = 6
GALE_HOURS_LIMIT = 0
RAPID_CHANGE_LIMIT = 3.0

# Operating guidance rules, first match wins: (level, test on max and mean, action).
GUIDANCE_HIGH = 12.0
GUIDANCE_MODERATE_HIGH = 10.0
GUIDANCE_LOW_MEAN = 4.0
GUIDANCE_ACTIONS = {
    "high_wind": "Prepare curtailment and check turbine high-wind shutdown readiness",
    "moderate_high": "Expect near-rated output; keep reserve and ramp plans ready",
    "low_wind": "Expect low output; schedule backup generation and maintenance windows",
}

# Every third lead is a key hour.
KEY_HOUR_STEP = 3

# Constant uncertainty band half-widths (m/s).
INNER_BAND = 0.62
OUTER_BAND = 1.60


def _run_window():
    return Window.partitionBy("run_id").orderBy("hour_ahead")


def speed_stats(runs: DataFrame) -> DataFrame:
    """Mean, min, max (m/s and km/h), population and sample std and variability per run."""
    v = F.col(V)
    agg = runs.groupBy("run_id").agg(
        F.avg(v).alias("mean_ms"), F.min(v).alias("min_ms"), F.max(v).alias("max_ms"),
        F.stddev_pop(v).alias("std_pop"), F.stddev_samp(v).alias("std_samp"), F.count(v).cast("int").alias("n"),
    )
    k = F.lit(KMH_PER_MS)
    return agg.select(
        "run_id", "mean_ms", "min_ms", "max_ms",
        (F.col("mean_ms") * k).alias("mean_kmh"), (F.col("min_ms") * k).alias("min_kmh"),
        (F.col("max_ms") * k).alias("max_kmh"), "std_pop", "std_samp",
        (F.try_divide(F.col("std_samp"), F.col("mean_ms")) * F.lit(100.0)).alias("variability_pct"), "n",
    )


def digest(runs: DataFrame) -> DataFrame:
    """Per run: time span, rounded speed statistics, high-wind and gale hours, largest hourly step.

    The step is the largest absolute difference between consecutive non-NULL
    leads; the previous non-NULL speed comes from a running window, so the run
    is sorted once and then aggregated on the same partitioning.
    """
    v = F.col(V)
    prev = F.last(v, ignorenulls=True).over(_run_window().rowsBetween(Window.unboundedPreceding, -1))
    stepped = runs.withColumn("_step", F.abs(v - prev))
    agg = stepped.groupBy("run_id").agg(
        F.first("station_id").alias("station_id"), F.first("generated_at").alias("generated_at"),
        F.min("valid_at").alias("forecast_start"), F.max("valid_at").alias("forecast_end"),
        F.avg(v).alias("_avg"), F.max(v).alias("_max"), F.min(v).alias("_min"),
        F.count_if(v > HIGH_WIND_SPEED).cast("int").alias("high_wind_hours"),
        F.count_if(v >= GALE_SPEED).cast("int").alias("gale_hours"),
        F.count(v).alias("_n"), F.max("_step").alias("_step"),
    )
    change = F.when(F.col("_n") == 0, F.lit(None).cast("double")).otherwise(F.coalesce(F.col("_step"), F.lit(0.0)))
    staged = agg.withColumn("_change", change)
    high = F.col("high_wind_hours") > HIGH_WIND_HOURS_LIMIT
    gale = F.col("gale_hours") > GALE_HOURS_LIMIT
    rapid = F.coalesce(F.col("_change") > RAPID_CHANGE_LIMIT, F.lit(False))
    return staged.select(
        "run_id", "station_id", "generated_at", "forecast_start", "forecast_end",
        round_half_up("_avg").alias("avg_wind_speed"), round_half_up("_max").alias("max_wind_speed"),
        round_half_up("_min").alias("min_wind_speed"), "high_wind_hours", "gale_hours",
        round_half_up("_change").alias("max_hourly_change"),
        high.alias("high_wind"), gale.alias("gale"), rapid.alias("rapid_change"),
        F.when(gale, "HIGH").when(high | rapid, "MEDIUM").otherwise("LOW").alias("alert_level"),
        F.col("_change").alias("max_hourly_change_raw"),
    )


ALERTING_COLUMNS = [
    "run_id", "station_id", "generated_at", "forecast_start", "forecast_end", "avg_wind_speed", "max_wind_speed",
    "min_wind_speed", "high_wind_hours", "gale_hours", "max_hourly_change", "high_wind", "gale", "rapid_change",
    "alert_level",
]


def next_day_summary(runs: DataFrame) -> DataFrame:
    """Mean, peak and low (with the earliest time reaching each) for the day after issue, UTC."""
    day = F.date_add(F.to_date("generated_at"), 1)
    rows = runs.withColumn("day", day).filter((F.to_date("valid_at") == F.col("day")) & F.col(V).isNotNull())
    v = F.col(V)
    return rows.groupBy("run_id", "day").agg(
        F.avg(v).alias("mean_ms"),
        F.max(v).alias("peak_ms"), F.min_by("valid_at", F.struct((-v).alias("k"), F.col("valid_at"))).alias("peak_at"),
        F.min(v).alias("low_ms"), F.min_by("valid_at", F.struct(v.alias("k"), F.col("valid_at"))).alias("low_at"),
        F.count("*").cast("int").alias("hours"),
    )


def operational_guidance(runs: DataFrame) -> DataFrame:
    """Grid operating guidance per run from its peak and mean speed; first matching rule wins."""
    agg = runs.filter(F.col(V).isNotNull()).groupBy("run_id").agg(F.max(V).alias("mx"), F.avg(V).alias("mean"))
    level = (
        F.when(F.col("mx") > GUIDANCE_HIGH, "high_wind")
        .when(F.col("mx") > GUIDANCE_MODERATE_HIGH, "moderate_high")
        .when(F.col("mean") < GUIDANCE_LOW_MEAN, "low_wind")
        .otherwise("normal")
    )
    action = F.lit(None).cast("string")
    for name, text in GUIDANCE_ACTIONS.items():
        action = F.when(F.col("guidance") == name, F.lit(text)).otherwise(action)
    return agg.select("run_id", level.alias("guidance")).withColumn("action", action)


def category_breakdown(runs: DataFrame, day_hours: int = 24) -> DataFrame:
    """Hours per wind category per run, as a share of a fixed day, ranked by hours then name."""
    counts = (
        runs.filter(F.col(V).isNotNull()).withColumn("category", wind_category(V))
        .groupBy("run_id", "category").agg(F.count("*").cast("int").alias("hours"))
    )
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.col("hours").desc(), F.col("category")))
    return counts.select(
        "run_id", "category", "hours", (F.col("hours") / F.lit(float(day_hours)) * F.lit(100.0)).alias("pct"),
        rank.cast("int").alias("rank"),
    )


def forecast_extremes(runs: DataFrame) -> DataFrame:
    """Peak and low speed per run with lead and time; the smallest lead wins ties."""
    v = F.col(V)
    at = F.struct(F.col("hour_ahead").alias("lead"), F.col("valid_at").alias("at"), v.alias("v"))
    agg = runs.filter(v.isNotNull()).groupBy("run_id").agg(
        F.min_by(at, F.struct((-v).alias("k"), F.col("hour_ahead"))).alias("peak"),
        F.min_by(at, F.struct(v.alias("k"), F.col("hour_ahead"))).alias("low"),
    )
    return agg.select(
        "run_id", F.col("peak.v").alias("peak_ms"), F.col("peak.lead").alias("peak_lead"),
        F.col("peak.at").alias("peak_at"), F.col("low.v").alias("low_ms"), F.col("low.lead").alias("low_lead"),
        F.col("low.at").alias("low_at"),
    )


def key_hours(runs: DataFrame, step: int = KEY_HOUR_STEP) -> DataFrame:
    """Every ``step``-th lead from lead 1, labelled with English weekday and HH:MM (UTC)."""
    return runs.filter((F.col("hour_ahead") - 1) % step == 0).select(
        "run_id", "hour_ahead", "valid_at", V,
        F.date_format("valid_at", "EEEE").alias("weekday"), F.date_format("valid_at", "HH:mm").alias("clock"),
    )


def uncertainty_bands(runs: DataFrame, inner: float = INNER_BAND, outer: float = OUTER_BAND) -> DataFrame:
    """Constant-width bands around each speed; not clamped at zero."""
    v = F.col(V)
    return runs.select(
        "run_id", "hour_ahead", (v - inner).alias("inner_lo"), (v + inner).alias("inner_hi"),
        (v - outer).alias("outer_lo"), (v + outer).alias("outer_hi"),
    )


def categorized(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", "hour_ahead", V, (F.col(V) * KMH_PER_MS).alias("wind_speed_kmh"),
                       wind_category(V).alias("category"))


def banded(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", "hour_ahead", operating_band(V).alias("band"))


def speed_arrays(runs: DataFrame) -> DataFrame:
    """One row per run with its speeds ordered by lead, NULLs in place."""
    agg = runs.groupBy("run_id").agg(
        F.first("station_id").alias("station_id"), F.first("generated_at").alias("generated_at"),
        F.count("*").cast("int").alias("horizon"),
        F.sort_array(F.collect_list(F.struct("hour_ahead", V))).alias("_cells"),
        F.first("model_version").alias("source"),
    )
    return agg.select("run_id", "station_id", "generated_at", "horizon",
                      F.transform("_cells", lambda c: c[V]).alias("speeds"), "source")


def documents(runs: DataFrame, sites: DataFrame) -> DataFrame:
    """Nested forecast document per run: predictions sorted by lead and rounded statistics.

    ``sites`` maps station_id to site; it is joined after aggregation, so it
    meets one row per run.
    """
    v = F.col(V)
    pred = F.struct(
        F.col("hour_ahead").alias("_order"),
        F.col("valid_at").alias("timestamp"), F.col("hour_ahead"),
        round_half_up(v).alias("wind_speed_ms"), round_half_up(v * KMH_PER_MS).alias("wind_speed_kmh"),
        wind_category(v).alias("category"),
    )
    agg = runs.groupBy("run_id").agg(
        F.first("station_id").alias("station_id"), F.first("generated_at").alias("forecast_time"),
        F.sort_array(F.collect_list(F.when(v.isNotNull(), pred))).alias("_preds"),
        F.avg(v).alias("_avg"), F.max(v).alias("_max"), F.min(v).alias("_min"), F.stddev_pop(v).alias("_std"),
    )
    preds = F.transform("_preds", lambda p: F.struct(
        p["timestamp"].alias("timestamp"), p["hour_ahead"].alias("hour_ahead"),
        p["wind_speed_ms"].alias("wind_speed_ms"), p["wind_speed_kmh"].alias("wind_speed_kmh"),
        p["category"].alias("category")))
    stats = F.struct(
        round_half_up("_avg").alias("average_wind_ms"), round_half_up("_max").alias("max_wind_ms"),
        round_half_up("_min").alias("min_wind_ms"), round_half_up("_std").alias("std_dev_ms"),
    )
    shaped = agg.join(sites, "station_id", "left").select(
        "run_id", "forecast_time", F.col("site").alias("location"), preds.alias("predictions"), stats.alias("statistics"),
    )
    doc = F.to_json(F.struct("run_id", "forecast_time", "location", "predictions", "statistics"), {"ignoreNullFields": "false"})
    return shaped.withColumn("document", doc)


def latest_run(runs: DataFrame) -> DataFrame:
    """The newest run per station by generation time, ties to the highest run_id."""
    heads = runs.select("station_id", "run_id", "generated_at").distinct()
    pick = F.max_by(F.struct("run_id", "generated_at"), F.struct("generated_at", "run_id"))
    return heads.groupBy("station_id").agg(pick.alias("r")).select("station_id", "r.run_id", "r.generated_at")


def alert_events(graded: DataFrame) -> DataFrame:
    """One row per raised flag of each graded run (needs ``location`` and the raw step)."""
    sev = F.when(F.col("alert_level") == "HIGH", "critical").otherwise("warning")
    events = F.array(
        F.when(F.col("high_wind"), F.struct(F.lit("HIGH_WIND").alias("alert_type"),
               F.lit(float(HIGH_WIND_HOURS_LIMIT)).alias("threshold"),
               F.col("high_wind_hours").cast("double").alias("actual_value"))),
        F.when(F.col("gale"), F.struct(F.lit("GALE").alias("alert_type"), F.lit(float(GALE_HOURS_LIMIT)).alias("threshold"),
               F.col("gale_hours").cast("double").alias("actual_value"))),
        F.when(F.col("rapid_change"), F.struct(F.lit("RAPID_CHANGE").alias("alert_type"),
               F.lit(RAPID_CHANGE_LIMIT).alias("threshold"), F.col("max_hourly_change_raw").alias("actual_value"))),
    )
    raised = graded.select("run_id", sev.alias("severity"), "location", F.col("generated_at").alias("detected_at"),
                           F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
    return raised.select("run_id", "e.alert_type", "severity", "location", "detected_at", "e.threshold", "e.actual_value")


DEFAULT_CHANNELS = ("chat", "email")


def _fmt(c: Column) -> Column:
    return F.coalesce(F.format_string("%.2f", c), F.lit("n/a"))


def alert_messages(graded: DataFrame, channels=DEFAULT_CHANNELS) -> DataFrame:
    """Outbox rows: one per non-LOW run and channel, with colour, subject and body text."""
    hot = graded.filter(F.col("alert_level").isin("MEDIUM", "HIGH"))
    colour = F.when(F.col("alert_level") == "HIGH", "red").otherwise("orange")
    subject = F.format_string("[%s] Wind alert for %s", F.col("alert_level"), F.coalesce("location", F.lit("unknown site")))
    lines = F.concat_ws(
        "\n",
        F.format_string("Alert level: %s", F.col("alert_level")),
        F.concat(F.lit("Site: "), F.coalesce("location", F.lit("unknown site"))),
        F.concat(F.lit("Issued: "), F.date_format("generated_at", "yyyy-MM-dd HH:mm 'UTC'")),
        F.concat(F.lit("Average wind: "), _fmt(F.col("avg_wind_speed")), F.lit(" m/s")),
        F.concat(F.lit("Peak wind: "), _fmt(F.col("max_wind_speed")), F.lit(" m/s")),
        F.concat(F.lit("Lowest wind: "), _fmt(F.col("min_wind_speed")), F.lit(" m/s")),
        F.format_string("Hours above 12 m/s: %d", F.col("high_wind_hours")),
        F.format_string("Gale hours: %d", F.col("gale_hours")),
        F.concat(F.lit("Largest hourly change: "), _fmt(F.col("max_hourly_change")), F.lit(" m/s")),
        F.when(F.col("high_wind"), F.lit("- Sustained high wind expected")),
        F.when(F.col("gale"), F.lit("- Gale conditions expected")),
        F.when(F.col("rapid_change"), F.lit("- Rapid wind change expected")),
    )
    chans = F.array(*[F.lit(c) for c in channels])
    return hot.select(
        "run_id", F.explode(chans).alias("channel"), "alert_level", F.col("location").alias("site"),
        colour.alias("colour"), subject.alias("subject"), lines.alias("body"),
    )
