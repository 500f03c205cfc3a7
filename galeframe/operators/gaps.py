"""Linear gap filling along each station's hourly grid.

Each measure is filled from the nearest known value on either side.  Rows
are split into time blocks (see ``blocks``); inside a block the previous
known point comes from a running ``last(ignorenulls)`` and the next one from
``lead ... IGNORE NULLS`` over one ascending window.  A gap that crosses a
block edge takes its outer point from a table with one row per station and
block (newest and oldest known point of each block), carried across blocks.
So one shuffle and one sort fill all measures, and a long station series
never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeframe.operators import blocks as B
from galeframe.sources.observations import MEASURES


def _hour_index(ts: str = "ts"):
    return (F.unix_seconds(F.col(ts)) / F.lit(3600)).cast("double")


def interpolate_measures(grid: DataFrame, measures=MEASURES, key: str = "station_id", behind: int = 0) -> DataFrame:
    """Fill NULL measures by linear interpolation on row position; edges take the nearest value.

    The grid holds one row per hour, so the row position is the hour index.
    A station without any value of a measure keeps NULL for it.  Wind
    direction is interpolated as a plain number.  A grid that comes with its
    time blocks is taken as dealt out by them; the blocks are not returned.
    If each block also holds the ``behind`` hours before it, these are filled
    too and returned with the blocks, ready for windows that look back.
    """
    w = B.block_window(key)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = [c for c in grid.columns if behind or c != B.BLOCK]
    out = [F.col(c) for c in columns if c not in measures]
    staged = (grid if B.BLOCK in grid.columns else B.with_block(grid)).withColumn("_pos", _hour_index())
    own = F.col(B.OWN) if behind else None
    for m in measures:
        staged = staged.withColumn(
            f"_pt_{m}", F.when(F.col(m).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(m).alias("v"))))
    per_block = staged.groupBy(key, B.BLOCK).agg(
        *[B.newest_known(f"_pt_{m}", where=own).alias(f"_new_{m}") for m in measures],
        *[B.oldest_known(f"_pt_{m}", where=own).alias(f"_old_{m}") for m in measures],
        *[B.newest_known(f"_pt_{m}", where=own & ~B.in_last_hours(behind)).alias(f"_new_before_{m}")
          for m in measures if behind],
    )
    # The join drops blocks without a key.  With the key in a struct, that filter stays above this window, both
    # sides read the same rows and the feed is shuffled once for them.
    across = Window.partitionBy(F.struct(key)).orderBy(B.BLOCK)
    last_block = across.rangeBetween(-1, -1)
    earlier = across.rangeBetween(Window.unboundedPreceding, -2 if behind else -1)
    later = across.rangeBetween(1, Window.unboundedFollowing)

    def before(m: str):
        """The newest known point before the first row of the block, its halo included."""
        known = F.last(f"_new_{m}", ignorenulls=True).over(earlier)
        return F.coalesce(F.last(f"_new_before_{m}").over(last_block), known) if behind else known

    carried = per_block.select(
        key, B.BLOCK,
        *[before(m).alias(f"_in_prev_{m}") for m in measures],
        *[F.first(f"_old_{m}", ignorenulls=True).over(later).alias(f"_in_next_{m}") for m in measures],
    )
    inside = staged.select(
        "*",
        *[F.last(f"_pt_{m}", ignorenulls=True).over(running).alias(f"_prev_{m}") for m in measures],
        *[F.expr(f"lead(_pt_{m}, 1) IGNORE NULLS").over(w).alias(f"_next_{m}") for m in measures],
    )
    joined = inside.join(carried.hint("merge"), [key, B.BLOCK], "left")
    filled = []
    for m in measures:
        prev = F.coalesce(F.col(f"_prev_{m}"), F.col(f"_in_prev_{m}"))
        nxt = F.coalesce(F.col(f"_next_{m}"), F.col(f"_in_next_{m}"))
        between = prev["v"] + (nxt["v"] - prev["v"]) * (F.col("_pos") - prev["p"]) / (nxt["p"] - prev["p"])
        filled.append(
            F.when(F.col(m).isNotNull(), F.col(m))
            .when(prev.isNotNull() & nxt.isNotNull(), between)
            .when(prev.isNotNull(), prev["v"])
            .otherwise(nxt["v"])
            .alias(m)
        )
    return joined.select(*out, *filled).select(*columns)


def completed_hours(feed: DataFrame, provider: DataFrame) -> DataFrame:
    """One row per station and hour, each measure from ``feed`` or, where that has none, from ``provider``.

    Both hold at most one row per (station_id, ts).  The hours run from the
    station's first to its last in either; nothing is interpolated.
    ``from_provider`` counts the measures that the provider supplied.
    """
    missing = F.lit(None).cast("double")
    sides = feed.select("station_id", "ts", *MEASURES, *[missing.alias(f"_{m}") for m in MEASURES]).unionByName(
        provider.select("station_id", "ts", *[missing.alias(m) for m in MEASURES],
                        *[F.col(m).alias(f"_{m}") for m in MEASURES]))
    known = sides.groupBy("station_id", "ts").agg(*[F.max(c).alias(c) for m in MEASURES for c in (m, f"_{m}")])
    span = F.sequence(F.min("ts"), F.max("ts"), F.expr("INTERVAL 1 HOUR"))
    hours = sides.groupBy("station_id").agg(span.alias("_span")).select("station_id", F.explode("_span").alias("ts"))
    supplied = sum((F.col(m).isNull() & F.col(f"_{m}").isNotNull()).cast("int") for m in MEASURES)
    return hours.join(known, ["station_id", "ts"], "left").select(
        "station_id", "ts", *[F.coalesce(m, f"_{m}").alias(m) for m in MEASURES], supplied.alias("from_provider"))
