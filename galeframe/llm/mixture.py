"""Mixing of sources to target weights by Pfair scheduling.

The texts of each source, in a fixed random order, are cut into blocks of equal
length.  A source with weight w has to place its block i (from 0) between slot
floor(i / w) and slot ceil((i + 1) / w).  Giving each slot to the released block
with the earliest deadline meets all deadlines, so at any point of the mixture
every source is less than one block away from its target.

Weights are whole numbers of slots in a period, so long that rounding moves no block
by a noticeable part of a slot.  The schedule is worked out for the blocks there are,
in one task that holds one block per source at a time and writes the slots as it goes;
a block finds its slot by its source and number.  When a source is used up the
others go on in their proportions; every document is placed exactly once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeframe.llm.storage import packed, stored, unpacked

BLOCK_CHARS = 1 << 18
PERIOD = 1000
FINE_PERIOD = 1 << 40
TEMPER = 0.5
BUCKET_ROWS = 2_000
SCHEDULE_ROWS = 50_000


def whole_slots(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """Slots of each source in a period: at least one, else by largest remainder."""
    period = max(period, 10 * len(weights))
    total = sum(weights.values())
    exact = {k: (period - len(weights)) * w / total for k, w in weights.items()}
    slots = {k: 1 + int(x) for k, x in exact.items()}
    for k in sorted(exact, key=lambda k: (int(exact[k]) - exact[k], k))[:period - sum(slots.values())]:
        slots[k] += 1
    return slots


def block_slots(slots: dict[str, int], blocks: dict[str, int]) -> Iterator[tuple[str, int, int]]:
    """Source, number and slot of every block, by earliest deadline first; ``blocks`` has their count per source."""
    period = sum(slots.values())
    coming = [(0, name, 0) for name in slots if blocks.get(name)]
    heapq.heapify(coming)
    ready: list[tuple[int, str, int]] = []
    at = 0
    while coming or ready:
        if not ready:
            at = max(at, coming[0][0])
        while coming and coming[0][0] <= at:
            _, name, i = heapq.heappop(coming)
            heapq.heappush(ready, (-(-(i + 1) * period // slots[name]), name, i))
            if i + 1 < blocks[name]:
                heapq.heappush(coming, ((i + 1) * period // slots[name], name, i + 1))
        _, name, i = heapq.heappop(ready)
        yield name, i, at
        at += 1


def pfair_schedule(slots: dict[str, int]) -> list[str]:
    """The source of each slot of one period."""
    return [name for name, _, _ in block_slots(slots, slots)]


def _schedule(slots: dict[str, int], blocks: dict[str, int]):
    def run(batches):
        for batch in batches:
            for _ in range(batch.num_rows):
                placed = block_slots(slots, blocks)
                while rows := list(islice(placed, SCHEDULE_ROWS)):
                    names, numbers, at = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, pa.string()), pa.array(numbers, pa.int64()), pa.array(at, pa.int64())],
                        ["_source", "_block", "slot"])
    return run


def tempered_weights(docs: DataFrame, temper: float = TEMPER) -> dict[str, float]:
    """Weights that follow each source's length to the power ``temper``, so small sources gain.

    One number per source reaches the driver, as many as a mixture has sources.
    """
    totals = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(
        F.sum(F.length("text")).alias("chars"))
    return {r.source: max(r.chars or 0, 1) ** temper for r in totals.collect()}


def mix(docs: DataFrame, weights: dict[str, float], block_chars: int = BLOCK_CHARS,
        bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``docs`` with ``slot`` and ``place``; sorted by both they follow the mixture.

    ``docs`` holds doc_id, text and source; ``place`` counts the characters of the
    source before the text.  Null texts have no length.  A null source counts as
    the source with the empty name; sources without a weight are not in the
    mixture and raise an error.  Existing columns ``slot`` and ``place`` are replaced.

    The running length of a source is summed in buckets of its random order, so a
    source of any size spreads over many tasks.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("slot", "place")]
    used = ["doc_id", "text", "source"]
    rows = packed(docs.select(*columns), used).select(
        "*", F.coalesce("source", F.lit("")).alias("_source"), F.coalesce(F.length("text"), F.lit(0)).alias("_chars"),
        F.xxhash64("doc_id", "text").alias("_order"))
    buckets = max(1, docs.count() // bucket_rows)
    rows = rows.withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    totals = stored(rows.groupBy("_source", "_bucket").agg(F.sum("_chars").alias("_before")), "source-lengths")
    lengths = totals.groupBy("_source").agg(F.sum("_before").alias("chars"))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_before").over(before), F.lit(0)))
    inside = Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = rows.withColumn("_inside", F.coalesce(F.sum("_chars").over(inside), F.lit(0))).join(
        totals, ["_source", "_bucket"])
    place = F.col("_before") + F.col("_inside")

    blocks = {r._source: r.chars // block_chars + 1 for r in lengths.collect()}
    schedule = stored(spark.range(1, numPartitions=1).mapInArrow(
        _schedule(whole_slots(weights, FINE_PERIOD), blocks), "_source string, _block long, slot long"), "schedule")
    mixed = (
        placed.withColumn("place", place).withColumn("_block", F.expr(f"place div {block_chars}"))
        .join(schedule, ["_source", "_block"], "left")
        .withColumn("slot", F.coalesce("slot", F.raise_error(F.concat(F.lit("no weight for source "), "_source")))))
    return unpacked(mixed, columns, used, ["slot", "place"])


def in_mixture_order(mixed: DataFrame) -> DataFrame:
    """Rows in the order of the mixture, ready to be written as a sequence of files."""
    order = ["slot", "place", "doc_id"]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)
