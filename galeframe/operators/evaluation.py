"""Scoring forecast cells against observations.

A cell is (station_id, origin, hour_ahead, model, quantile); its truth is the
observed wind at ``origin + hour_ahead`` hours.  Metrics are single
aggregations over the cells (partial aggregation, no sort), so they scale with
the number of cells and never gather a group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_KEY = ["station_id", "origin", "hour_ahead", "model", "quantile"]
RUN_KEY = ["station_id", "origin"]

HIGH_WIND_THRESHOLD = 12.0
RAMP_THRESHOLD = 3.0
MAPE_FLOOR = 1e-6
HISTOGRAM_BINS = 50


def dedupe_predictions(preds: DataFrame) -> DataFrame:
    """One row per cell: NaN predictions dropped, repeated rows once, the smallest of differing rows."""
    clean = preds.filter(F.col("y_pred").isNotNull() & ~F.isnan("y_pred"))
    return clean.groupBy(*CELL_KEY).agg(F.min("y_pred").alias("y_pred"), F.min("split").alias("split"))


def align_actuals(preds: DataFrame, grid: DataFrame) -> DataFrame:
    """Pair each deduplicated cell with the observed wind at its valid time; cells without truth drop.

    Both sides grow with the stations, so they are merged and neither is ever held on the driver.
    """
    cells = dedupe_predictions(preds).withColumn(
        "valid_at", F.col("origin") + F.make_dt_interval(F.lit(0), F.col("hour_ahead")))
    truth = grid.filter(F.col("wind_speed").isNotNull()).select(
        "station_id", F.col("ts").alias("valid_at"), F.col("wind_speed").alias("y_true"))
    return cells.join(truth.hint("merge"), ["station_id", "valid_at"]).select(
        *CELL_KEY[:4], "quantile", "split", "valid_at", "y_pred", "y_true")


def model_cells(aligned: DataFrame, model: str = "tft", quantile: float | None = 0.5,
                split: str | None = "test") -> DataFrame:
    """Cells of one model (and quantile; None for point models) in one split (None for all)."""
    cond = F.col("model") == model
    cond = cond & (F.col("quantile").isNull() if quantile is None else (F.col("quantile") == F.lit(float(quantile))))
    if split is not None:
        cond = cond & (F.col("split") == split)
    return aligned.filter(cond).withColumn("e", F.col("y_pred") - F.col("y_true"))


def _mape() -> Column:
    y = F.col("y_true")
    return F.avg(F.when(y > MAPE_FLOOR, F.abs(F.col("e")) / y)) * F.lit(100.0)


def error_metrics(cells: DataFrame) -> DataFrame:
    e = F.col("e")
    return cells.agg(
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"), _mape().alias("mape"),
        F.avg(e).alias("bias"), F.count("*").alias("n"),
    )


def horizon_errors(cells: DataFrame) -> DataFrame:
    e = F.col("e")
    return cells.groupBy("hour_ahead").agg(
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"), F.count("*").alias("n"))


def high_wind_errors(cells: DataFrame, threshold: float = HIGH_WIND_THRESHOLD) -> DataFrame:
    e, hot = F.col("e"), F.col("y_true") >= threshold
    return cells.agg(
        F.count_if(hot).alias("count"),
        F.try_divide(F.count_if(hot), F.count("*")).cast("double").alias("share"),
        F.avg(F.when(hot, F.abs(e))).alias("mae"), F.sqrt(F.avg(F.when(hot, e * e))).alias("rmse"),
    ).select("count", F.coalesce("share", F.lit(0.0)).alias("share"), "mae", "rmse")


def ramp_flags(cells: DataFrame, threshold: float = RAMP_THRESHOLD) -> DataFrame:
    """Mark cells whose truth moved by at least ``threshold`` from the previous lead of the same run."""
    w = Window.partitionBy(*RUN_KEY).orderBy("hour_ahead")
    prev_lead, prev_true = F.lag("hour_ahead").over(w), F.lag("y_true").over(w)
    ramp = (prev_lead == F.col("hour_ahead") - 1) & (F.abs(F.col("y_true") - prev_true) >= threshold)
    return cells.withColumn("ramp", F.coalesce(ramp, F.lit(False)))


def ramp_errors(cells: DataFrame, threshold: float = RAMP_THRESHOLD, horizon: int = 24) -> DataFrame:
    flagged = ramp_flags(cells, threshold)
    runs = cells.select(*RUN_KEY).distinct().agg(F.count("*").alias("runs"))
    agg = flagged.agg(F.count_if("ramp").alias("ramps"), F.avg(F.when(F.col("ramp"), F.abs("e"))).alias("mae"))
    return agg.select("ramps", "mae", F.try_divide(F.col("ramps").cast("double"),
                                                   runs.scalar() * F.lit(horizon - 1)).alias("frequency"))


def evaluation_report(cells: DataFrame, threshold: float = HIGH_WIND_THRESHOLD,
                      change_threshold: float = RAMP_THRESHOLD) -> DataFrame:
    """Overall, high-wind, ramp and per-lead errors in one row, with error growth from lead 1 to 24."""
    flagged = ramp_flags(cells, change_threshold)
    e, hot, ramp = F.col("e"), F.col("y_true") >= threshold, F.col("ramp")

    def lead_mae(h):
        return F.avg(F.when(F.col("hour_ahead") == h, F.abs(e)))

    agg = flagged.agg(
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"), _mape().alias("mape"), F.avg(e).alias("bias"),
        F.count_if(hot).alias("high_count"), F.avg(F.when(hot, F.abs(e))).alias("high_mae"),
        F.count_if(ramp).alias("ramps"), F.avg(F.when(ramp, F.abs(e))).alias("ramp_mae"),
        lead_mae(1).alias("mae_1"), lead_mae(12).alias("mae_12"), lead_mae(24).alias("mae_24"),
    )
    growth = F.try_divide(F.col("mae_24") - F.col("mae_1"), F.col("mae_1")) * F.lit(100.0)
    return agg.withColumn("growth_pct", growth)


def pinball_loss(cells: DataFrame) -> DataFrame:
    """Mean pinball loss per quantile, plus a row (quantile NULL) with the mean of those means."""
    r, q = F.col("y_true") - F.col("y_pred"), F.col("quantile")
    loss = F.greatest(q * r, (q - F.lit(1.0)) * r)
    per_q = cells.groupBy("quantile").agg(F.avg(loss).alias("loss"), F.count("*").alias("n"))
    overall = per_q.agg(F.avg("loss").alias("loss"), F.sum("n").alias("n")).select(
        F.lit(None).cast("double").alias("quantile"), "loss", F.col("n").cast("bigint").alias("n"))
    return per_q.unionByName(overall)


def error_histogram(cells: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of errors in ``bins`` equal bins from min to max error; the last bin is closed.

    The range comes from scalar subqueries, so every bin count is one partial
    aggregation; empty bins are filled from a generated bin list.
    """
    spark = cells.sparkSession
    lo = cells.agg(F.min("e")).scalar()
    hi = cells.agg(F.max("e")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor(F.try_divide(F.col("e") - lo, width)).cast("int") + 1
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    counts = cells.select(b.alias("bin")).groupBy("bin").agg(F.count("*").alias("count"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin", (lo + (F.col("bin") - 1) * width).alias("lower"), (lo + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def metrics_record(cells: DataFrame) -> DataFrame:
    """One model-metrics log record: MAE, RMSE, MAPE, R² and the cell count, stamped with the run time."""
    e, y = F.col("e"), F.col("y_true")
    mean_y = cells.agg(F.avg("y_true")).scalar()
    agg = cells.agg(
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"), _mape().alias("mape"),
        F.sum(e * e).alias("_sse"), F.sum((y - mean_y) * (y - mean_y)).alias("_sst"), F.count("*").alias("sample_count"),
    )
    return agg.select(
        F.current_timestamp().alias("evaluated_at"), "mae", "rmse", "mape",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2_score"), "sample_count",
    )


def run_means(cells: DataFrame, limit: int | None = 100) -> DataFrame:
    """Predicted and observed mean over each run's cells, first ``limit`` runs by (station, origin)."""
    agg = cells.groupBy(*RUN_KEY).agg(F.avg("y_pred").alias("pred_mean"), F.avg("y_true").alias("true_mean"))
    return agg.orderBy(*RUN_KEY).limit(limit) if limit else agg
