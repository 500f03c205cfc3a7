"""Passages that occur in several documents, found with a sparse suffix array.

A suffix array sorts all suffixes of a corpus, so that repeated passages become
neighbours.  Here only suffixes at content-selected places take part: in every 40
successive runs of ten words, the run with the smallest hash (the minimiser).
Equal passages of 49 words or more hold the same minimisers, so none is missed.

1. Places whose ten words occur in one document only are dropped.
2. The others carry the words around them, as 16 bits each: 50 to the right, from
   the place on, and 40 to the left.  They are sorted by the words to the right,
   then by those to the left.
3. Neighbours are compared and matches extended word by word to both sides.
4. Where more suffixes start with the same ten words than are compared, the runs of
   50 words around those places are hashed.  A run with two documents is shared,
   however many suffixes lie between them.  Each run is hashed at one place, its own
   minimiser, and only if the next suffix in order agrees up to the end of the run.

Overlapping matches in a document are joined, which gives passages of any length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.llm.storage import stored
from galeframe.llm.words import ngrams, small_batches, words_of

LEAST_WORDS = 50
RUN_WORDS, WINDOW = 10, 40
RIGHT, LEFT = LEAST_WORDS, WINDOW
NEIGHBOURS = 4
ENDS_PER_TASK = 50_000
RUNS = LEFT + 1


def smallest(hashes: np.ndarray, window: int) -> np.ndarray:
    """Place of the smallest hash in each ``window`` successive ones; of equal ones the last."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    best = np.arange(len(hashes))
    width = 1
    while width < min(window, len(hashes)):
        step = min(width, min(window, len(hashes)) - width)
        a, b = best[:-step], best[step:]
        best = np.where(hashes[b] <= hashes[a], b, a)
        width += step
    return best


def minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places that hold the smallest hash of any ``window`` successive ones; of equal ones the last."""
    return np.unique(smallest(hashes, window))


def _anchors(batches):
    for batch in small_batches(batches):
        words = words_of(batch["text"])
        hashes, bounds = ngrams(words.hashes, words.bounds, RUN_WORDS)
        places = [minimisers(hashes[a:b], WINDOW) for a, b in zip(bounds[:-1], bounds[1:])]
        counts = [len(x) for x in places]
        at = np.concatenate(places) if places else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch["key"].to_numpy(), counts)),
             pa.array(hashes[at + np.repeat(bounds[:-1], counts)].view(np.int64)), pa.array(at.astype(np.int32))],
            ["key", "anchor", "at"])


def _contexts(batches):
    """Words around each place; 0 stands for what lies outside the text.

    Bit k of ``runs`` is set if the place is the minimiser of the 50 words that
    start 40 - k words before it.
    """
    for batch in small_batches(batches):
        words = words_of(batch["text"])
        short = np.maximum(words.hashes >> np.uint64(48), 1).astype(">u2")
        hashes, bounds = ngrams(words.hashes, words.bounds, RUN_WORDS)
        for k in range(batch.num_rows):
            own = short[words.bounds[k]:words.bounds[k + 1]]
            at = np.unique(np.array(batch["places"][k].as_py(), np.int64))
            at = at[at < len(own)]
            padded = np.concatenate([np.zeros(LEFT, ">u2"), own, np.zeros(RIGHT, ">u2")])
            right = padded[at[:, None] + LEFT + np.arange(RIGHT)]
            left = padded[at[:, None] + LEFT - 1 - np.arange(LEFT)]
            owner = smallest(hashes[bounds[k]:bounds[k + 1]], RUNS) if len(own) >= LEAST_WORDS else at[:0]
            first, stop = (np.searchsorted(owner, at, side) for side in ("left", "right"))
            runs = np.where(first < stop, (1 << np.clip(stop - at + LEFT, 0, RUNS)) - (1 << np.clip(first - at + LEFT, 0, RUNS)), 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch["key"][k].as_py(), len(at)), pa.int64()), pa.array(at.astype(np.int32)), pa.array(runs),
                 pa.array([x.tobytes() for x in right], pa.binary()), pa.array([x.tobytes() for x in left], pa.binary())],
                ["key", "at", "runs", "right", "left"])


MATCHES = "key long, start int, stop int, open long, at int, runs long, right binary, left binary"
MATCHES_ARROW = pa.schema([("key", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()), ("open", pa.int64()),
                           ("at", pa.int32()), ("runs", pa.int64()), ("right", pa.binary()), ("left", pa.binary())])


def _equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of leading words that two contexts share."""
    same = (a == b) & (a != 0)
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))


def _compare(batches):
    """Matches of sorted suffixes with their next neighbours, and two kinds of suffixes to go on with.

    Those at both ends are compared with the ranges beside; their ``open`` is null.
    Those with equal anchors beyond the compared neighbours may have more partners:
    ``runs`` is cut to the runs that can have one, ``open`` to those still without.
    """
    def suffixes(rows: pa.Table, runs: pa.Array | pa.ChunkedArray, still: pa.Array) -> pa.RecordBatch:
        none = pa.nulls(len(rows), pa.int32())
        columns = [rows["key"], none, none, still, rows["at"], runs, rows["right"], rows["left"]]
        return pa.table(columns, schema=MATCHES_ARROW).combine_chunks().to_batches()[0]

    def edge(rows: pa.Table) -> pa.RecordBatch:
        return suffixes(rows, rows["runs"], pa.nulls(len(rows), pa.int64()))

    last, reach = None, NEIGHBOURS + 1
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if last is None:
            yield edge(rows.slice(0, reach))
        else:
            rows = pa.concat_tables([last, rows])
        key, at = rows["key"].to_numpy(), rows["at"].to_numpy()
        right, left = (np.frombuffer(b"".join(rows[c].to_pylist()), np.uint16).reshape(len(rows), -1)
                       for c in ("right", "left"))
        settled, reached = np.zeros(len(rows), np.int64), np.full(len(rows) + 1, RIGHT)
        for step in range(1, min(reach, len(rows))):
            after, before = _equal(right[:-step], right[step:]), _equal(left[:-step], left[step:])
            good = np.flatnonzero((after + before >= LEAST_WORDS) & (key[:-step] != key[step:]))
            both = (1 << (after[good] - RUN_WORDS + 1)) - (1 << (LEFT - before[good]))
            settled[good] |= both
            settled[good + step] |= both
            if step == 1:
                reached[1:-1] = after
            for own in (good, good + step):
                found = [key[own], at[own] - before[good], at[own] + after[good]]
                none = [pa.nulls(len(own), t) for t in MATCHES_ARROW.types[3:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x).cast(t) for x, t in zip(found, MATCHES_ARROW.types)] + none, schema=MATCHES_ARROW)
        far = np.flatnonzero((right[:-reach, :RUN_WORDS] == right[reach:, :RUN_WORDS]).all(axis=1))
        far = np.union1d(far, far + reach)
        ends = np.maximum(reached[far], reached[far + 1]) - RUN_WORDS + 1
        runs = rows["runs"].to_numpy()[far] & ((1 << ends) - 1)
        far, runs = far[runs != 0], runs[runs != 0]
        if len(far):
            yield suffixes(rows.take(pa.array(far)), pa.array(runs), pa.array(runs & ~settled[far]))
        last = rows.slice(max(0, len(rows) - reach))
    if last is not None:
        yield edge(last)


def _runs(batches, wanted: str):
    """Key, start and hash of the runs of 50 words that are set in column ``wanted``."""
    for batch in (x.slice(k, 2000) for x in batches for k in range(0, x.num_rows, 2000)):
        right, left = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                       for c in ("right", "left"))
        around = np.concatenate([left[:, ::-1], right], axis=1).astype(np.uint64)
        hashes, _ = ngrams(around.ravel(), np.arange(batch.num_rows + 1) * (LEFT + RIGHT), LEAST_WORDS)
        row, k = np.nonzero(batch[wanted].to_numpy()[:, None] >> np.arange(RUNS) & 1)
        yield batch["key"].to_numpy()[row], batch["at"].to_numpy()[row] - LEFT + k, hashes.view(np.int64)[row * RUNS + k]


def _run_keys(batches):
    """Smallest and largest key of each run in a batch."""
    for key, _, run in _runs(batches, "runs"):
        order = np.lexsort((key, run))
        key, run = key[order], run[order]
        edges = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1], [True])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(run[edges[:-1]]), pa.array(key[edges[:-1]]), pa.array(key[edges[1:] - 1])], ["run", "low", "high"])


def _run_places(batches):
    for key, start, run in _runs(batches, "open"):
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(start.astype(np.int32)), pa.array(run)], ["key", "start", "run"])


def _join(batches):
    """Join overlapping and touching matches of each document."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    for batch in batches:
        out = []
        for spans in batch["spans"].to_pylist():
            joined = []
            for span in sorted(spans, key=lambda x: x["start"]):
                if joined and span["start"] <= joined[-1]["stop"]:
                    joined[-1]["stop"] = max(joined[-1]["stop"], span["stop"])
                else:
                    joined.append(dict(span))
            out.append(joined)
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array(out, kind)], ["key", "passages"])


def repeated_passages(docs: DataFrame, ends_per_task: int = ENDS_PER_TASK) -> DataFrame:
    """Passages of 50 words or more that each row of ``docs`` (doc_id, text) shares with another document.

    Returns doc_id, repeated_words and passages, an array of (start, stop) in
    words.  Case, punctuation and white space do not count.  Rows with one doc_id
    are one document; those without an id are told apart by their text.  Null and
    empty texts have no passages.  Other columns are not read.

    Suffixes at the ends of sorted ranges are sorted and compared again among
    themselves, in fewer ranges each time, until one task holds the last of them.
    """
    source = docs.select("doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("key"), "text")
    anchors = stored(source.select("key", "text").mapInArrow(_anchors, "key long, anchor long, at int"), "anchors")
    shared = stored(anchors.groupBy("anchor").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                    .where("low < high").select("anchor"), "shared-anchors")
    places = anchors.join(shared, "anchor").groupBy("key").agg(F.collect_list("at").alias("places"))
    contexts = stored(
        source.select("key", "text").join(places, "key").select("key", "text", "places")
        .mapInArrow(_contexts, "key long, at int, runs long, right binary, left binary"), "suffixes")
    order = ["right", "left", "key", "at"]
    found = stored(contexts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare, MATCHES), "neighbours")
    level, tasks = found, 0
    while tasks != 1:
        ends = level.where("start IS NULL AND open IS NULL").select(*contexts.columns).distinct()
        tasks = ends.count() // ends_per_task + 1
        dealt = ends.repartition(1) if tasks == 1 else ends.repartitionByRange(tasks, *order)
        level = stored(dealt.sortWithinPartitions(*order).mapInArrow(_compare, MATCHES), "range-ends")
        found = found.unionByName(level)
    crowded = found.where("open IS NOT NULL").select("open", *contexts.columns)
    runs = stored(crowded.mapInArrow(_run_keys, "run long, low long, high long").groupBy("run").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select("run"), "shared-runs")
    more = crowded.where("open <> 0").mapInArrow(_run_places, "key long, start int, run long").join(runs, "run").select(
        "key", "start", (F.col("start") + LEAST_WORDS).alias("stop"))
    spans = found.where("start IS NOT NULL").select("key", "start", "stop").unionByName(more).select(
        "key", F.struct("start", "stop").alias("span"))
    passages = stored(spans.groupBy("key").agg(F.collect_set("span").alias("spans")).mapInArrow(
        _join, "key long, passages array<struct<start: int, stop: int>>"), "passages")
    return source.select("doc_id", "key").join(passages, "key", "left").select(
        "doc_id",
        F.expr("coalesce(aggregate(passages, 0L, (n, x) -> n + x.stop - x.start), 0L)").alias("repeated_words"),
        F.coalesce("passages", F.array().cast("array<struct<start: int, stop: int>>")).alias("passages"))
