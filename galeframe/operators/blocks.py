"""Time blocks for per-station window work on the hourly grid.

A station's series can be long, and one station may hold a large share of
all rows.  A window partitioned by station alone would put that whole series
in one task.  Here every window partitions by (station, block), where a block
is a fixed run of hours, so a long series spreads over many tasks:

* frames that look back (or ahead) a bounded number of rows read a halo: the
  edge rows of the neighbouring block are copied into the block, take part in
  the window step as context, and are dropped after it;
* state that can reach any distance (the last known value before a gap, the
  first known value of the station) is reduced per block first and carried
  across blocks on a table with one row per station and block.

On the hourly grid rows are hours, so a halo of ``k`` hours holds exactly the
``k`` rows a ``k``-row frame can reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "station_id"
BLOCK = "_blk"
OWN = "_own"

# Four weeks of hours per block.
BLOCK_HOURS = 24 * 28


def hour_index(ts: str = "ts") -> Column:
    """Whole hours since the epoch."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(3600))


def _size(block_hours: int | None) -> int:
    return block_hours or BLOCK_HOURS


def block_index(ts: str = "ts", block_hours: int | None = None) -> Column:
    return F.floor(hour_index(ts) / F.lit(_size(block_hours)))


def with_block(df: DataFrame, ts: str = "ts", block_hours: int | None = None) -> DataFrame:
    """Tags every row with its block; no rows are copied."""
    return df.withColumn(BLOCK, block_index(ts, block_hours))


def with_halo(df: DataFrame, behind: int = 0, ahead: int = 0, ts: str = "ts",
              block_hours: int | None = None) -> DataFrame:
    """Tags rows with their block and copies edge rows into the neighbouring blocks.

    A row within the last ``behind`` hours of its block also appears in the
    next block, and a row within the first ``ahead`` hours also appears in the
    previous one; copies carry ``_own = false``.  One pass: the copies come
    from an ``explode`` of block shifts, so the input plan runs once.
    """
    block_hours = _size(block_hours)
    if behind > block_hours or ahead > block_hours:
        raise ValueError("a halo may not be wider than a block")
    h = hour_index(ts)
    b = F.floor(h / F.lit(block_hours))
    offset = h - b * F.lit(block_hours)
    shifts = F.array_compact(F.array(
        F.lit(0),
        F.when(offset >= F.lit(block_hours - behind), F.lit(1)) if behind else F.lit(None).cast("int"),
        F.when(offset < F.lit(ahead), F.lit(-1)) if ahead else F.lit(None).cast("int"),
    ))
    staged = df.select("*", F.explode(shifts).alias("_shift"))
    return staged.select(
        *[c for c in df.columns], (b + F.col("_shift")).alias(BLOCK), (F.col("_shift") == 0).alias(OWN))


def haloed(df: DataFrame, behind: int) -> DataFrame:
    """``df`` with its blocks and a halo of ``behind`` hours; rows that come with blocks and halo are taken as they are."""
    return df if OWN in df.columns else with_halo(df, behind)


def own_rows(df: DataFrame) -> DataFrame:
    """Drops halo copies and the block columns, if there are any."""
    return df.filter(F.col(OWN)).drop(OWN, BLOCK) if OWN in df.columns else df


def block_window(key: str = KEY, order: str = "ts"):
    """Rows of one station's block in time order."""
    return Window.partitionBy(key, BLOCK).orderBy(order)


def _across_blocks(key: str):
    return Window.partitionBy(key).orderBy(BLOCK)


def in_last_hours(hours: int, ts: str = "ts", block_hours: int | None = None) -> Column:
    """Whether a row is in the last ``hours`` of its block, those that the halo of the next block copies."""
    size = _size(block_hours)
    return F.pmod(hour_index(ts), F.lit(size)) >= F.lit(size - hours)


def newest_known(c: str, ts: str = "ts", where: Column | None = None) -> Column:
    """Aggregate: the value of ``c`` at the newest row (of those in ``where``) where it is not NULL."""
    known = F.col(c).isNotNull()
    return F.max_by(F.col(c), F.when(known if where is None else known & where, F.col(ts)))


def oldest_known(c: str, ts: str = "ts", where: Column | None = None) -> Column:
    """Aggregate: the value of ``c`` at the oldest row (of those in ``where``) where it is not NULL."""
    known = F.col(c).isNotNull()
    return F.min_by(F.col(c), F.when(known if where is None else known & where, F.col(ts)))


def with_row_numbers(df: DataFrame, order: str = "ts", key: str = KEY, pos: str = "_pos",
                     count: str = "_n") -> DataFrame:
    """1-based position of each row in its station's time order, and the station's row count.

    Rows are numbered inside their block; each block's offset is the number
    of rows in the station's earlier blocks, summed on the table of block
    counts.  No window ever spans a whole station.  The join is a merge, since
    numbering needs the same order anyway and size estimates behind windows are
    too low: Spark would broadcast the rows instead of the offsets.
    """
    staged = with_block(df, order)
    per_block = staged.groupBy(key, BLOCK).agg(F.count(F.lit(1)).alias("_c"))
    offsets = per_block.select(
        key, BLOCK,
        F.coalesce(F.sum("_c").over(_across_blocks(key).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.sum("_c").over(Window.partitionBy(key)).alias(count),
    )
    numbered = staged.join(offsets.hint("merge"), [key, BLOCK]).withColumn(
        pos, F.col("_before") + F.row_number().over(block_window(key, order)))
    return numbered.drop("_before", BLOCK)
