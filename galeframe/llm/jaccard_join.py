"""Similarity join of texts on word shingles, with Bayesian pruning of candidates.

1. Every text becomes a set of shingles (five successive words) and a MinHash
   signature.  Texts with the same shingles form one class, so copies are
   compared once.
2. Classes that agree in a band of MinHash values are linked to the first class
   of that band.  The connected parts of this graph hold all candidate pairs.
3. Inside a part, pairs are compared a few MinHash values at a time.  A pair is
   dropped once the probability that its similarity reaches the threshold, given
   the matches so far, is below a tolerance.  The rest is verified on the sets.

Large parts are cut into blocks; a task compares two blocks and returns one row
per class, never the pairs themselves.  A pair exactly at the threshold misses
all bands with a probability below 1e-5.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.llm.components import components
from galeframe.llm.storage import packed, stored, unpacked, without
from galeframe.llm.words import mix, ngrams, small_batches, words_of

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
BANDS, BAND_VALUES = 30, 5
STEP = 25
BLOCK_CLASSES, BLOCK_SHINGLES = 256, 4_000_000


def shingles_of(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each text; one with fewer words is padded to a single shingle."""
    words = words_of(texts)
    lengths = np.diff(words.bounds)
    pad = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
    hashes = np.insert(words.hashes, np.repeat(words.bounds[1:], pad), 1)
    return ngrams(hashes, np.concatenate(([0], np.cumsum(lengths + pad))), size)


@lru_cache(maxsize=1)
def _multipliers(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1)) | np.uint64(1)


def signatures(shingles: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """MinHash values of each text; texts without shingles get the largest value."""
    out = np.full((len(bounds) - 1, count), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(np.diff(bounds))
    at = 0
    while at < len(filled):
        end = max(at + 1, int(np.searchsorted(bounds[filled], bounds[filled[at]] + 32768)))
        rows = filled[at:end]
        piece = shingles[bounds[rows[0]]:bounds[rows[-1] + 1]]
        starts = bounds[rows] - bounds[rows[0]]
        for k, factor in enumerate(_multipliers(count)):
            out[rows, k] = np.minimum.reduceat(piece * factor, starts) >> np.uint64(32)
        at = end
    return out


def _digests(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """128 bits for the shingles of each text, whatever their order."""
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, 2), np.uint64)
    for k in range(2 if len(filled) else 0):
        out[filled, k] = np.add.reduceat(mix(shingles + np.uint64(k)), bounds[filled])
    return [x.tobytes() for x in out]


def _sketch(size: int):
    def run(batches):
        for batch in small_batches(batches):
            shingles, bounds = shingles_of(batch["text"], size)
            signature = signatures(shingles, bounds, BANDS * BAND_VALUES)
            bands = np.zeros((len(signature), BANDS), np.uint64)
            for k in range(BAND_VALUES):
                bands = mix(bands + signature[:, k::BAND_VALUES] + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch["row_id"], batch["doc_id"], batch["key"], pa.array(_digests(shingles, bounds), pa.binary()),
                 pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(bounds), dtype=np.int32) * BANDS),
                                          pa.array(bands.view(np.int64).ravel()))],
                ["row_id", "doc_id", "key", "set_id", "shingles", "bands"])
    return run


def _members(size: int):
    """Shingle sets and signatures of the texts that stand for their class."""
    def run(batches):
        for batch in small_batches(batches):
            shingles, bounds = shingles_of(batch["text"], size)
            own = pa.array(_digests(shingles, bounds), pa.binary())
            signature = signatures(shingles, bounds, BANDS * BAND_VALUES)
            sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("part", "node", "copies", "blocks")), pa.array(sets, pa.binary()),
                 pa.array([x.tobytes() for x in signature], pa.binary())],
                ["part", "node", "copies", "blocks", "shingles", "signature"]).filter(pc.equal(own, batch["set_id"]))
    return run


@lru_cache(maxsize=8)
def required_matches(threshold: float, tolerance: float, count: int, step: int) -> tuple[int, ...]:
    """Fewest matches after each step of MinHash values that keep a pair.

    With a uniform prior, the similarity after m matches in n values follows a
    Beta(m + 1, n - m + 1) distribution, integrated here on a grid.
    """
    grid = (np.arange(20000) + 0.5) / 20000
    out = []
    for n in range(step, count + 1, step):
        m = 0
        while True:
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= threshold].sum() / density.sum() >= tolerance:
                break
            m += 1
        out.append(m)
    return tuple(out)


def _compare(threshold: float, tolerance: float):
    def run(table: pa.Table) -> pa.Table:
        first, second = table["first"][0].as_py(), table["second"][0].as_py()
        node, keep = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(pa.array(keep))
        copies, block = table["copies"].to_numpy(), table["block"].to_numpy()
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(len(node), -1)
        raw = table["shingles"].to_pylist()
        sizes = np.array([len(x) // 8 for x in raw])
        values, ids = np.unique(np.frombuffer(b"".join(raw), np.uint64), return_inverse=True)
        sets = np.split(ids, np.cumsum(sizes)[:-1])
        seen = np.zeros(len(values), bool)
        needed = required_matches(threshold, tolerance, signature.shape[1], STEP)
        links, root = np.zeros(len(node), np.int64), list(range(len(node)))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        right = np.flatnonzero(block == second)
        for i in np.flatnonzero(block == first):
            others = right[right > i] if first == second else right
            matches = np.zeros(len(others), np.int64)
            for k, least in enumerate(needed):
                if not len(others):
                    break
                part = slice(k * STEP, (k + 1) * STEP)
                matches += (signature[others, part] == signature[i, part]).sum(axis=1)
                others, matches = others[matches >= least], matches[matches >= least]
            if not len(others):
                continue
            seen[sets[i]] = True
            starts = np.concatenate(([0], np.cumsum(sizes[others])[:-1]))
            common = np.add.reduceat(seen[np.concatenate([sets[j] for j in others])].astype(np.int64), starts)
            seen[sets[i]] = False
            others = others[common / (sizes[i] + sizes[others] - common) >= threshold - 1e-12]
            links[i] += copies[others].sum()
            links[others] += copies[i]
            for j in others.tolist():
                low, high = sorted((find(i), find(j)))
                root[high] = low
        linked = np.flatnonzero(links)
        labels = node[[find(int(i)) for i in linked]] if len(linked) else node[:0]
        return pa.table({"node": node[linked], "label": labels, "links": links[linked]})
    return run


def similar_texts(docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS,
                  tolerance: float = TOLERANCE, block_classes: int = BLOCK_CLASSES) -> DataFrame:
    """Join ``docs`` (doc_id, text) with themselves on the Jaccard similarity of their shingles.

    Returns one row per row of ``docs``: doc_id; class_id, the smallest doc_id of
    all texts connected by links; links, the number of other rows at or above
    the threshold; copies, the number of rows with the same shingles, itself
    included.  Case, punctuation and white space do not count.  Texts without
    words, null ones too, are similar to nothing.  Other columns are not read.
    """
    source = docs.select("doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("key"), "text")
    rows = stored(
        source.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "key", "text").mapInArrow(
            _sketch(shingle_words),
            "row_id long, doc_id long, key long, set_id binary, shingles long, bands array<long>"),
        "sketches")
    classes = stored(
        rows.where("shingles > 0").groupBy("set_id").agg(
            F.min("row_id").alias("node"), F.min("doc_id").alias("doc_id"), F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"), F.first("bands").alias("bands")),
        "text-classes")
    bands = classes.select("node", F.explode("bands").alias("band"))
    shared = stored(bands.groupBy("band").agg(F.min("node").alias("label"), F.count("*").alias("size"))
                    .where("size > 1").drop("size"), "shared-bands")
    parts = stored(components(bands.join(shared, "band").select("node", "label"))
                   .withColumnRenamed("component", "part"), "candidate-parts")
    members = classes.drop("bands").join(parts, "node")
    sizes = stored(members.groupBy("part").agg(F.ceil(F.greatest(
        F.count("*") / block_classes, F.sum("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")), "part-sizes")
    members = stored(members.join(sizes, "part"), "part-members")
    # The same plan at every size: texts go to the tasks that build the sets, however few are candidates.
    sets = source.select("key", "text").join(members.hint("merge"), "key").select(
        "part", "node", "copies", "blocks", "text", "set_id").mapInArrow(
        _members(shingle_words), "part long, node long, copies long, blocks int, shingles binary, signature binary")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = sets.withColumn("block", block).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "part", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        "block", "node", "copies", "shingles", "signature")
    found = stored(pairs.groupBy("part", "first", "second").applyInArrow(
        _compare(threshold, tolerance), "node long, label long, links long"), "similar-classes")
    groups = components(found.select("node", "label"))
    linked = classes.select("set_id", "node", "doc_id", "copies").join(groups, "node", "left").join(
        found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    linked = stored(linked.withColumn("component", F.coalesce("component", "node")), "linked-classes")
    lowest = stored(linked.groupBy("component").agg(F.min("doc_id").alias("class_id")), "class-ids")
    linked = stored(linked.join(lowest, "component").select("set_id", "class_id", "copies", "links"), "class-links")
    return rows.select("doc_id", "set_id", "shingles").join(linked, "set_id", "left").select(
        "doc_id",
        F.when(F.col("shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.when(F.col("shingles") > 0, F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0)
        .cast("long").alias("links"),
        F.when(F.col("shingles") > 0, F.col("copies")).otherwise(1).cast("long").alias("copies"))


def drop_similar_texts(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the row of the smallest doc_id of each class of similar texts; null ids come last.

    Where ids are missing or occur in several rows, the rows are numbered in the order of their ids first.
    """
    if not docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        ordered = packed(docs, ["doc_id", "text"]).orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
        numbered = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")
        found = stored(similar_texts(numbered.select(F.col("_row").alias("doc_id"), "text"), threshold), "similar-texts")
        dropped = stored(found.where("doc_id <> class_id").select(F.col("doc_id").alias("_row")), "dropped-rows")
        return unpacked(numbered.join(dropped, "_row", "left_anti"), docs.columns, ["doc_id", "text"])
    found = stored(similar_texts(docs, threshold), "similar-texts")
    return without(docs, found.where("doc_id <> class_id"))
