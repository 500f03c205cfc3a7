"""Feature families computed per station along the hourly grid.

All families share one window specification, rows of one station's time
block in time order, so Spark plans a single shuffle and a single sort for
any mix of them; each family only adds window operators with different
frames.  Frames count rows, and the hourly grid makes rows equal hours, so
every frame reaches at most ``LOOKBACK_ROWS`` hours back and a halo of that
many hours from the previous block completes it (see ``blocks``).  A long
station series therefore spreads over many tasks.

Station-wide inputs (the lower pressure quartile, the first known value for
gap filling) are aggregated or carried per block and joined back.  The one
cross-station feature, ``pressure_gradient``, is an aggregate by hour joined
back.  It has one row per hour of the span, however many stations there are,
and is broadcast, so that the rows of the stations stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeframe.functions.scalar import cyclical_time, fourier_columns, wind_components
from galeframe.operators import blocks as B

KEY = "station_id"


def _w():
    """Rows of one station's time block (with its halo) in time order."""
    return B.block_window(KEY)


CORE_FEATURES = [
    "wind_speed", "wind_u", "wind_v", "pressure", "temperature", "humidity",
    "hour_sin", "hour_cos", "month_sin", "month_cos",
    "wind_max_6h", "wind_max_12h", "pressure_gradient", "wind_std_24h",
    "wind_accel_3h", "pressure_tendency_3h",
]

FAMILY_COLUMNS = ["wind_speed", "pressure", "temperature"]
DERIVATIVE_WINDOWS = [1, 3, 6]
ROLLING_WINDOWS = [6, 12, 24]
LAGS = [1, 2, 3, 6, 12, 24]
ROLLING_STATS = ["mean", "std", "min", "max", "range"]

# Thresholds (m/s) of the 0/1 wind flags and regimes.
HIGH_WIND = 12.0
VERY_HIGH_WIND = 15.0
LOW_WIND = 3.0
RAPID_CHANGE = 3.0
REGIME_BOUNDS = [("regime_calm", None, 3.0), ("regime_light", 3.0, 6.0), ("regime_moderate", 6.0, 12.0),
                 ("regime_strong", 12.0, 18.0), ("regime_gale", 18.0, None)]
RICHARDSON_CLIP = 10.0
RICHARDSON_ZERO_DV = 0.01

# The farthest any frame or lag reaches back, in rows (= hours on the grid).
LOOKBACK_ROWS = max(max(LAGS), 2 * max(DERIVATIVE_WINDOWS), max(ROLLING_WINDOWS) - 1, 3)
LOW_PRESSURE_QUANTILE = 0.25


def frame(rows: int):
    return _w().rowsBetween(-(rows - 1), Window.currentRow)


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def pressure_by_hour(series: DataFrame) -> DataFrame:
    """Spread (max - min) of non-NULL pressure over all stations at each hour, and how many reported."""
    return series.groupBy("ts").agg(
        (F.max("pressure") - F.min("pressure")).alias("spread"),
        F.count("pressure").alias("stations"),
    )


def core_features(series: DataFrame) -> DataFrame:
    """The sixteen model inputs per station and hour from an interpolated series."""
    v, p = F.col("wind_speed"), F.col("pressure")
    n24 = F.count(v).over(frame(24))
    lag3 = F.lag(v, 3).over(_w())
    plag3 = F.lag(p, 3).over(_w())
    comps = wind_components("wind_speed", "wind_direction")
    cyc = cyclical_time("ts")
    local = B.haloed(series, LOOKBACK_ROWS).select(
        KEY, "ts", B.OWN, B.BLOCK, "wind_speed",
        comps["wind_u"].alias("wind_u"), comps["wind_v"].alias("wind_v"),
        "pressure", "temperature", "humidity",
        *[cyc[k].alias(k) for k in ("hour_sin", "hour_cos", "month_sin", "month_cos")],
        F.max(v).over(frame(6)).alias("wind_max_6h"),
        F.max(v).over(frame(12)).alias("wind_max_12h"),
        F.when(n24 == 1, F.lit(0.0)).otherwise(F.stddev_samp(v).over(frame(24))).alias("wind_std_24h"),
        F.when(lag3.isNull() & v.isNotNull(), F.lit(0.0)).otherwise(v - lag3).alias("wind_accel_3h"),
        F.when(plag3.isNull() & p.isNotNull(), F.lit(0.0)).otherwise(p - plag3).alias("pressure_tendency_3h"),
    )
    local = B.own_rows(local)
    spread = pressure_by_hour(B.own_rows(series)).select("ts", F.col("spread").alias("pressure_gradient"))
    return local.join(F.broadcast(spread), "ts", "left").select(KEY, "ts", *CORE_FEATURES)


def derivative_columns(cols=FAMILY_COLUMNS, windows=DERIVATIVE_WINDOWS) -> list[Column]:
    out = []
    for c in cols:
        x = F.col(c)
        for w in windows:
            prev = F.lag(x, w).over(_w())
            prev2 = F.lag(x, 2 * w).over(_w())
            change = x - prev
            out.append(change.alias(f"{c}_change_{w}h"))
            out.append((change - (prev - prev2)).alias(f"{c}_accel_{w}h"))
            out.append((F.try_divide(x, prev) - F.lit(1.0)).alias(f"{c}_pct_change_{w}h"))
    return out


def lag_columns(cols=FAMILY_COLUMNS, lags=LAGS) -> list[Column]:
    return [F.lag(F.col(c), k).over(_w()).alias(f"{c}_lag_{k}h") for c in cols for k in lags]


def stability_columns() -> list[Column]:
    t, v = F.col("temperature"), F.col("wind_speed")
    dt = t - F.lag(t, 1).over(_w())
    dv = v - F.lag(v, 1).over(_w())
    dv_safe = F.when(dv == 0, F.lit(RICHARDSON_ZERO_DV)).otherwise(dv)
    ri = dt / (dv_safe * dv_safe)
    clipped = (
        F.when(ri > RICHARDSON_CLIP, F.lit(RICHARDSON_CLIP))
        .when(ri < -RICHARDSON_CLIP, F.lit(-RICHARDSON_CLIP))
        .otherwise(ri)
    )
    t24 = frame(24)
    return [
        dt.alias("temp_gradient_1h"),
        (F.max(t).over(t24) - F.min(t).over(t24)).alias("temp_range_24h"),
        clipped.alias("richardson_approx"),
    ]


def station_low_pressure(series: DataFrame) -> DataFrame:
    """Per station, the lower quartile of pressure over all its hours (``_p25``), interpolated between ranks.

    Equal pressures are counted first, so a station's rows never meet in one task.  Its different
    values are then counted up in sorted order, which spills to disk and needs no memory of its own.
    """
    p = F.col("pressure")
    counts = series.filter(p.isNotNull()).groupBy(KEY, "pressure").agg(F.count("*").alias("_n"))
    station = Window.partitionBy(KEY).orderBy("pressure")
    ranked = counts.select(
        KEY, "pressure", F.sum("_n").over(station).alias("_upto"),
        ((F.sum("_n").over(station.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - 1)
         * LOW_PRESSURE_QUANTILE).alias("_rank"))
    below, above = F.floor("_rank"), F.ceil("_rank")
    at = lambda rank: F.min(F.when(F.col("_upto") > rank, p))
    found = ranked.groupBy(KEY).agg(at(below).alias("_low"), at(above).alias("_high"), F.max("_rank").alias("_rank"))
    between = (above - F.col("_rank")) * F.col("_low") + (F.col("_rank") - below) * F.col("_high")
    return found.select(KEY, F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(between).alias("_p25"))


def extreme_flag_columns() -> list[Column]:
    """Needs ``_p25`` from ``station_low_pressure`` joined onto the rows."""
    v, p = F.col("wind_speed"), F.col("pressure")
    p25 = F.col("_p25")
    step = F.abs(v - F.lag(v, 1).over(_w()))
    return [
        _flag(v > HIGH_WIND).alias("is_high_wind"),
        _flag(v > VERY_HIGH_WIND).alias("is_very_high_wind"),
        _flag(v < LOW_WIND).alias("is_low_wind"),
        _flag(p < p25).alias("is_low_pressure"),
        _flag(step > RAPID_CHANGE).alias("is_rapid_change"),
    ]


def regime_columns() -> list[Column]:
    v = F.col("wind_speed")
    out = []
    for name, lo, hi in REGIME_BOUNDS:
        cond = v.isNotNull()
        if lo is not None:
            cond = cond & (v >= lo)
        if hi is not None:
            cond = cond & (v < hi)
        out.append(_flag(cond).alias(name))
    return out


def interaction_columns() -> list[Column]:
    cyc = cyclical_time("ts")
    return [
        (F.col("wind_speed") * cyc["hour_sin"]).alias("wind_hour_interaction"),
        (F.col("temperature") * cyc["hour_sin"]).alias("temp_hour_interaction"),
        (F.col("pressure") * cyc["month_sin"]).alias("pressure_season_interaction"),
    ]


def fourier_term_columns() -> list[Column]:
    return [c.alias(name) for name, c in fourier_columns("ts").items()]


def _rolling_of_block(passthrough: list[str], order: list[str], cols=FAMILY_COLUMNS, windows=ROLLING_WINDOWS,
                      rolling=True, quantiles=True):
    """Arrow function: rolling statistics and quartiles of one (station, block) group with its halo.

    Rows are sorted by time; each trailing frame is a NumPy sliding view over
    the group (frames at the start of a station's first block are shorter,
    as in a row frame).  NULLs are skipped; a frame without values gives NULL,
    and the sample std needs two values.  Only the block's own rows are
    returned, with the ``passthrough`` columns unchanged, columns as in ``order``.
    """
    import numpy as np
    import pyarrow as pa
    from numpy.lib.stride_tricks import sliding_window_view

    def _ranked_quantile(ordered, n, q):
        """Linear between the two nearest ranks of each row's values (sorted, NaN last)."""
        pos = (np.maximum(n, 1) - 1) * q
        lo, hi = np.floor(pos).astype(int), np.ceil(pos).astype(int)
        a = np.take_along_axis(ordered, lo[:, None], axis=1)[:, 0]
        b = np.take_along_axis(ordered, hi[:, None], axis=1)[:, 0]
        v = np.where(lo == hi, a, (hi - pos) * a + (pos - lo) * b)
        return np.where(n > 0, v, np.nan)

    def nullable(values):
        return pa.array(values, mask=np.isnan(values))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("ts")
        own = np.flatnonzero(table.column(B.OWN).to_numpy(zero_copy_only=False).astype(bool))
        take = pa.array(own, pa.int64())
        out = {c: table.column(c).take(take) for c in [KEY, "ts", *passthrough]}
        for c in cols:
            x = table.column(_rolling_input(c)).to_numpy(zero_copy_only=False).astype(float)
            for w in windows:
                win = sliding_window_view(np.concatenate([np.full(w - 1, np.nan), x]), w)[own]
                valid = ~np.isnan(win)
                n = valid.sum(axis=1)
                with np.errstate(invalid="ignore", divide="ignore"):
                    mean = np.where(valid, win, 0.0).sum(axis=1) / n
                    if rolling:
                        dev = np.where(valid, win - mean[:, None], 0.0)
                        std = np.where(n > 1, np.sqrt((dev * dev).sum(axis=1) / (n - 1)), np.nan)
                        hi = np.where(n > 0, np.where(valid, win, -np.inf).max(axis=1), np.nan)
                        lo = np.where(n > 0, np.where(valid, win, np.inf).min(axis=1), np.nan)
                        for stat, v in (("mean", mean), ("std", std), ("min", lo), ("max", hi), ("range", hi - lo)):
                            out[f"{c}_{stat}_{w}h"] = nullable(v)
                    if quantiles:
                        ordered = np.sort(win, axis=1)
                        q25, q75 = _ranked_quantile(ordered, n, 0.25), _ranked_quantile(ordered, n, 0.75)
                        out[f"{c}_q25_{w}h"] = nullable(q25)
                        out[f"{c}_q75_{w}h"] = nullable(q75)
                        out[f"{c}_iqr_{w}h"] = nullable(q75 - q25)
        return pa.table({name: out[name] for name in order})

    return run


def _rolling_input(c: str) -> str:
    return f"_in_{c}"


def _rolling_names(cols=FAMILY_COLUMNS, windows=ROLLING_WINDOWS, rolling=True, quantiles=True):
    stats, quarts = [], []
    for c in cols:
        for w in windows:
            stats += [f"{c}_{s}_{w}h" for s in ROLLING_STATS]
            quarts += [f"{c}_q25_{w}h", f"{c}_q75_{w}h", f"{c}_iqr_{w}h"]
    return (stats if rolling else []), (quarts if quantiles else [])


def with_families(series: DataFrame, *, derivatives=False, rolling=False, quantiles=False, lags=False,
                  stability=False, flags=False, regimes=False, interactions=False, fourier=False) -> DataFrame:
    """Select the key plus the chosen feature families in one pass over the station blocks.

    Window families are one select over the haloed blocks.  Rolling
    statistics and quartiles, dozens of sliding frames that Spark would
    recompute row by row, are then computed per (station, block) group by a
    grouped Arrow function on the same partitioning, so no extra shuffle.
    """
    cols: list[Column] = []
    if derivatives:
        cols += derivative_columns()
    if lags:
        cols += lag_columns()
    if stability:
        cols += stability_columns()
    if flags:
        cols += extreme_flag_columns()
    if regimes:
        cols += regime_columns()
    if interactions:
        cols += interaction_columns()
    if fourier:
        cols += fourier_term_columns()
    if not (derivatives or rolling or quantiles or lags or stability or flags):
        return B.own_rows(series).select(KEY, "ts", *cols)
    source = B.haloed(series, LOOKBACK_ROWS)
    if flags:
        source = source.join(station_low_pressure(B.own_rows(series)), KEY, "left")
    if not (rolling or quantiles):
        return B.own_rows(source.select(KEY, "ts", B.OWN, B.BLOCK, *cols))
    inputs = [F.col(c).cast("double").alias(_rolling_input(c)) for c in FAMILY_COLUMNS]
    staged = source.select(KEY, "ts", B.OWN, B.BLOCK, *cols, *inputs)
    passthrough = [c for c in staged.columns if c not in (KEY, "ts", B.OWN, B.BLOCK)
                   and not c.startswith("_in_")]
    stat_names, quart_names = _rolling_names(rolling=rolling, quantiles=quantiles)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in staged.schema.fields
              if f.name in [KEY, "ts", *passthrough]]
    schema = ", ".join(fields + [f"`{n}` double" for n in stat_names + quart_names])
    order = [KEY, "ts", *passthrough, *stat_names, *quart_names]
    fn = _rolling_of_block(passthrough, order, rolling=rolling, quantiles=quantiles)
    out = staged.groupBy(KEY, B.BLOCK).applyInArrow(fn, schema)
    before = [c for c in passthrough if c in _derivative_names()]
    after = [c for c in passthrough if c not in before]
    return out.select(KEY, "ts", *before, *stat_names, *after, *quart_names)


def _derivative_names(cols=FAMILY_COLUMNS, windows=DERIVATIVE_WINDOWS):
    return {f"{c}_{kind}_{w}h" for c in cols for w in windows for kind in ("change", "accel", "pct_change")}


def fill_forward_backward_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each NULL takes the station's latest earlier value, else its earliest later value, else 0.

    A NULL left after the forward fill has no earlier value at all, so its
    earliest later value is the station's first known value.  Both are found
    per time block: inside the block by running and whole-block windows, and
    across blocks from the last row of each block (its newest and oldest known
    values), carried on a table with one row per station and block and joined
    back as two array columns.  No task holds a whole station.
    """
    staged = B.with_block(df)
    running = _w().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    block = Window.partitionBy(KEY, B.BLOCK)
    inside = staged.select(
        "*", F.max("ts").over(block).alias("_end"),
        *[F.last(F.col(c), ignorenulls=True).over(running).alias(f"_ff_{i}") for i, c in enumerate(columns)],
        *[F.first(F.col(c), ignorenulls=True).over(block).alias(f"_bf_{i}") for i, c in enumerate(columns)],
    )
    across = Window.partitionBy(KEY).orderBy(B.BLOCK)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    everything = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = len(columns)
    carried = inside.filter(F.col("ts") == F.col("_end")).select(
        KEY, B.BLOCK,
        F.array(*[F.last(f"_ff_{i}", ignorenulls=True).over(earlier) for i in range(n)]).alias("_prev"),
        F.array(*[F.first(f"_bf_{i}", ignorenulls=True).over(everything) for i in range(n)]).alias("_first"),
    )
    others = [c for c in df.columns if c not in columns]
    filled = [
        F.coalesce(F.col(c), F.col(f"_ff_{i}"), F.col("_prev")[i], F.col("_first")[i], F.lit(0.0)).alias(c)
        for i, c in enumerate(columns)
    ]
    return inside.join(carried, [KEY, B.BLOCK], "left").select(*others, *filled)


def extended_features(series: DataFrame) -> DataFrame:
    """All 151 extended feature columns per station and hour, gap-filled."""
    wide = unfilled_features(series)
    feature_cols = [c for c in wide.columns if c not in (KEY, "ts")]
    return fill_forward_backward_zero(wide, feature_cols)


def filled_families(series: DataFrame) -> DataFrame:
    """Derivative, rolling, quantile, lag and stability families, gap-filled."""
    wide = with_families(series, derivatives=True, rolling=True, quantiles=True, lags=True, stability=True)
    feature_cols = [c for c in wide.columns if c not in (KEY, "ts")]
    return fill_forward_backward_zero(wide, feature_cols)


FAMILY_SUBSTRINGS = {
    "derivatives": ["_change_", "_accel_"],
    "rolling_stats": ["_mean_", "_std_", "_range_"],
    "lags": ["_lag_"],
    "extremes": ["is_", "regime_"],
    "temporal": ["hour", "month", "fourier"],
    "stability": ["richardson", "temp_gradient"],
}


def family_of(feature: str) -> str | None:
    """The feature family that a column name belongs to, if any."""
    return next((f for f, parts in FAMILY_SUBSTRINGS.items() if any(p in feature for p in parts)), None)


def unfilled_features(series: DataFrame, families: list[str] | None = None) -> DataFrame:
    """The extended feature columns with their gaps, of the named families or all of them."""
    wide = with_families(series, derivatives=True, rolling=True, quantiles=True, lags=True, stability=True,
                         flags=True, regimes=True, interactions=True, fourier=True)
    if families is None:
        return wide
    unknown = set(families) - set(FAMILY_SUBSTRINGS)
    if unknown:
        raise ValueError(f"unknown feature families {sorted(unknown)}")
    return wide.select(KEY, "ts", *[c for c in wide.columns if c not in (KEY, "ts") and family_of(c) in families])
