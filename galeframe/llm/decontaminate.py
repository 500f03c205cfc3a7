"""Benchmark passages in documents, found by greedy string tiling.

Documents and benchmark items are compared word by word.  Runs of five words
that both share (found by a rolling hash over the words, as in Karp and Rabin's
search) seed the comparison.  For each document and item with common seeds the
longest match is marked again and again, each time among words not marked yet,
until no match of five words is left.  The marked share of the item is its
coverage; as tiles may lie in any order, a reordered passage is found too.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.llm.storage import packed, unpacked
from galeframe.llm.words import ngrams, small_batches, words_of

LEAST_MATCH = 5
LEAST_COVERAGE = 0.5
BLOCK_CHARS = 50_000_000

LEAKS = "array<struct<item_id: bigint, coverage: double, tiles: array<struct<doc_word: int, item_word: int, words: int>>>>"
LEAKS_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(
    pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())])))]))


class Seeds(NamedTuple):
    """All runs of words of a block of items, in the order of their hashes."""

    hashes: np.ndarray
    item: np.ndarray
    at: np.ndarray
    words: np.ndarray
    ids: list


def seeds_of(ids: list, texts: list, size: int) -> Seeds:
    words = words_of(pa.array(texts, pa.string()))
    hashes, bounds = ngrams(words.hashes, words.bounds, size)
    lengths = np.diff(bounds)
    order = np.argsort(hashes, kind="stable")
    item = np.repeat(np.arange(len(ids)), lengths)
    at = np.arange(len(hashes)) - np.repeat(bounds[:-1], lengths)
    return Seeds(hashes[order], item[order], at[order], np.diff(words.bounds), ids)


def tile(doc_at: np.ndarray, item_at: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of one document and one item.

    ``doc_at`` and ``item_at`` are the places of all their common runs of
    ``size`` words.  Returns tiles (place in document, place in item, words).
    Runs that follow each other on both sides make up one match.  Equal lengths
    are marked in the order of the item, then of the document.
    """
    order = np.lexsort((doc_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    new = np.ones(len(doc_at) + 1, bool)
    new[1:-1] = (np.diff(doc_at) != 1) | (np.diff(item_at) != 1)
    edges = np.flatnonzero(new)
    matches = [(-int(b - a + size - 1), int(item_at[a]), int(doc_at[a])) for a, b in zip(edges[:-1], edges[1:])]
    heapq.heapify(matches)
    in_doc, in_item, tiles = set(), set(), []
    while matches:
        length, item, doc = heapq.heappop(matches)
        free = [item + k not in in_item and doc + k not in in_doc for k in range(-length)]
        if all(free):
            tiles.append((doc, item, -length))
            in_item.update(range(item, item - length))
            in_doc.update(range(doc, doc - length))
            continue
        start = 0
        for k, ok in enumerate([*free, False]):
            if not ok:
                if k - start >= size:
                    heapq.heappush(matches, (start - k, item + start, doc + start))
                start = k + 1
    return tiles


def _leaks_of(hashes: np.ndarray, seeds: Seeds, size: int, least: float) -> list[dict]:
    """Items covered by one document, given the hashes of its word runs that are seeds."""
    at, values = hashes
    low, high = np.searchsorted(seeds.hashes, values), np.searchsorted(seeds.hashes, values, "right")
    repeats = high - low
    pick = np.repeat(low - np.concatenate(([0], np.cumsum(repeats)[:-1])), repeats) + np.arange(repeats.sum())
    doc_at, item, item_at = np.repeat(at, repeats), seeds.item[pick], seeds.at[pick]
    found = []
    order = np.argsort(item, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(item[order])) + 1):
        one = item[part[0]]
        if len(np.unique(item_at[part])) * size < least * seeds.words[one]:
            continue
        tiles = tile(doc_at[part], item_at[part], size)
        coverage = sum(x[2] for x in tiles) / int(seeds.words[one])
        if coverage >= least:
            found.append({"item_id": seeds.ids[one], "coverage": coverage, "tiles": [
                {"doc_word": a, "item_word": b, "words": n} for a, b, n in sorted(tiles)]})
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE, size: int = LEAST_MATCH,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a column ``leaks``: the items of which a document covers ``least`` or more.

    ``benchmark`` holds item_id and text.  It is sent to the executors in blocks of
    about ``block_chars`` characters, whatever its size; each block is compared with
    every document in the same pass.  Items with fewer than ``size`` words, null
    ones too, match nothing.  Repeated items are each reported.  A null or empty
    document covers nothing.  An existing column ``leaks`` is replaced.
    """
    spark = docs.sparkSession
    out = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAKS))
    schema = out.schema
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    for number in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        rows = part.select(F.col("item_id").cast("long"), "text").orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(seeds_of([r[0] for r in rows], [r[1] for r in rows], size))

        def run(batches, shared=shared):
            seeds = shared.value
            for batch in small_batches(batches):
                words = words_of(batch["text"])
                hashes, bounds = ngrams(words.hashes, words.bounds, size)
                place = np.searchsorted(seeds.hashes, hashes)
                hits = np.flatnonzero(seeds.hashes[np.minimum(place, len(seeds.hashes) - 1)] == hashes) \
                    if len(seeds.hashes) else np.zeros(0, np.int64)
                owner = np.searchsorted(bounds, hits, "right") - 1
                leaks = batch["leaks"].to_pylist()
                for own in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(owner)) + 1):
                    if len(own):
                        doc = owner[own[0]]
                        leaks[doc] += _leaks_of((hits[own] - bounds[doc], hashes[hits[own]]), seeds, size, least)
                at = batch.schema.get_field_index("leaks")
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:at], pa.array(leaks, LEAKS_ARROW)], batch.schema.names)

        out = out.mapInArrow(run, schema)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` that cover no benchmark item, columns unchanged."""
    clean = find_leaks(packed(docs, ["text"]), benchmark).where(F.size("leaks") == 0)
    return unpacked(clean, docs.columns, ["text"])
