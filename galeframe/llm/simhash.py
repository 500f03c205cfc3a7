"""Near copies by SimHash fingerprints, joined on blocks of bits.

Each text gets 64 bits, one for every bit that is set in more than half of its
shingle hashes, so similar texts differ in few bits.  The bits are split into
four blocks.  Two fingerprints that differ in at most two bits agree on at least
two whole blocks, so they meet in one of six buckets, one for every pair of
blocks.  There their distance is verified.

Fingerprints are compared, not texts, so any number of copies counts once.  A
bucket with very many fingerprints is not compared pair by pair: each member lists
itself and every fingerprint one bit away, and two members are close exactly when
their lists meet.  That finds the same links with work in proportion to the members.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeframe.llm.components import components
from galeframe.llm.storage import stored
from galeframe.llm.words import small_batches

SHINGLE_WORDS = 3
SEED = 42
MAX_DISTANCE = 2
BLOCKS, BLOCK_BITS = 4, 16
LARGE_BUCKET = 64
PIECE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; 0 for a text without words.

    Only ASCII letters lose their case, and only ASCII white space parts words.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle_words + 1, 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, PIECE):
        bits = np.unpackbits(hashes[at:at + PIECE].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _fingerprints(shingle_words: int):
    def run(batches):
        for batch in small_batches(batches):
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits, pa.int64())], ["doc_id", "bits"])
    return run


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_fingerprints(bits: DataFrame, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Links (node, label) that connect all fingerprints differing in at most two bits.

    ``bits`` holds each fingerprint once.  Where more than ``large_bucket`` of them agree
    on two blocks, close ones may be linked through a third that is close to both.
    """
    block = (1 << BLOCK_BITS) - 1
    masks = [_signed(sum(block << (BLOCK_BITS * b) for b in kept))
             for kept in combinations(range(BLOCKS), BLOCKS - MAX_DISTANCE)]
    keys = bits.select("bits", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in masks)))
                       .alias("blocks", "key"))
    sizes = stored(keys.groupBy("blocks", "key").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    members = stored(keys.join(sizes, ["blocks", "key"]), "bucket-members")
    small = members.where(F.col("size") <= large_bucket).drop("size")
    pairs = small.join(small.withColumnRenamed("bits", "other"), ["blocks", "key"]).where(
        (F.col("bits") > F.col("other"))
        & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= MAX_DISTANCE))
    flips = F.array(F.lit(0), *(F.lit(_signed(1 << k)) for k in range(64)))
    near = (
        members.where(F.col("size") > large_bucket).select("bits").distinct()
        .select("bits", F.explode(flips).alias("flip"))
        .groupBy(F.col("bits").bitwiseXOR(F.col("flip")).alias("between"))
        .agg(F.collect_list("bits").alias("all"))  # at most 65: the fingerprint between them and those one bit away
        .where(F.size("all") > 1)
    )
    return pairs.select(F.col("bits").alias("node"), F.col("other").alias("label")).unionByName(
        near.select(F.explode("all").alias("node"), F.array_min("all").alias("label")).where("node <> label"))


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Group ``docs`` (doc_id, text) by fingerprints that differ in at most two bits.

    Returns one row per row of ``docs``: doc_id; fingerprint, 16 hexadecimal digits;
    component_id, the smallest doc_id that is reached over such links.  Texts without
    words, null ones too, have the fingerprint zero and are linked like others.  A text
    with fewer words than a shingle is one shingle.  Rows with a null or repeated doc_id
    stay apart; component_id is null only if no row of the component has an id.  Other
    columns are not read, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    rows = stored(docs.select("doc_id", text).mapInArrow(_fingerprints(shingle_words), "doc_id long, bits long"),
                  "fingerprints")
    distinct = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    groups = components(close_fingerprints(distinct.select("bits"), large_bucket))
    distinct = stored(distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
                      .withColumn("component", F.coalesce("component", "bits")), "linked-fingerprints")
    lowest = distinct.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = stored(distinct.join(lowest, "component").select("bits", "component_id"), "fingerprint-components")
    return rows.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
