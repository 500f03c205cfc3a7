"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of characters.  Equal blocks
get the same integer name and different blocks different ones.  Names of
adjacent blocks are then paired and named in the same way, level by level,
until each text has one name, its identity.

A name is built from a bucket, the leading bits of a hash of the content, and
the rank of the content among the sorted contents of its bucket.  Contents are
compared in full inside their bucket, so no two contents share a name, however
the hash behaves.  Nearly all buckets hold one content; only the others have
to be looked up when names are given out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galeframe.llm.storage import packed, stored, unpacked, without

BLOCK_CHARS = 8192
BUCKET_BITS = 48


def normalized(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null counts as empty.

    The pattern matches only runs that are not a single space already.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " ")


def _named(rows: DataFrame, bucket_bits: int) -> DataFrame:
    """Replace column ``content`` by its integer ``name``."""
    rank_bits = 64 - bucket_bits
    rows = rows.withColumn("bucket", F.shiftrightunsigned(F.xxhash64("content"), rank_bits))
    buckets = rows.groupBy("bucket").agg(F.collect_set("content").alias("contents"))
    shared = stored(
        buckets.where(F.size("contents") > 1)
        .select("bucket", F.posexplode(F.array_sort("contents")).alias("rank", "content")),
        "shared-buckets",
    )
    name = F.shiftleft("bucket", rank_bits) + F.coalesce("rank", F.lit(0))
    return rows.join(shared, ["bucket", "content"], "left").withColumn("name", name).drop("bucket", "content", "rank")


def text_identities(docs: DataFrame, block_chars: int = BLOCK_CHARS, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """One row per row of ``docs``: row_id, doc_id, text_sha256, length, name.

    Two rows have equal (length, name) exactly when their normalized texts are
    equal; ``length`` is the number of blocks.
    """
    text = docs.select("doc_id", normalized(F.col("text")).alias("text")).select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.expr(f"if(text = '', array(''), regexp_extract_all(text, '(?s).{{1,{block_chars}}}', 0))").alias("blocks"),
    )
    blocks = text.select(
        "row_id", "doc_id", "text_sha256", F.size("blocks").alias("length"), F.posexplode("blocks").alias("pos", "content")
    )
    level = stored(_named(blocks, bucket_bits).withColumn("left", F.col("length")), "block-names")
    done = []
    while True:
        done.append(level.where("left = 1").select("row_id", "doc_id", "text_sha256", "length", "name"))
        rest = level.where("left > 1")
        if rest.isEmpty():
            break
        side = F.col("pos") % 2
        pairs = rest.groupBy("row_id", F.expr("pos div 2").alias("pos")).agg(
            F.min("doc_id").alias("doc_id"),
            F.min("text_sha256").alias("text_sha256"),
            F.min("length").alias("length"),
            F.expr("min(left + 1) div 2").alias("left"),
            F.struct(F.max(F.when(side == 0, F.col("name"))).alias("first"),
                     F.max(F.when(side == 1, F.col("name"))).alias("second")).alias("content"),
        )
        level = stored(_named(pairs, bucket_bits), "pair-names")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def exact_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Group equal texts; one row per row of ``docs``.

    Returns doc_id, keep_id (smallest doc_id of the group, whose row stays),
    group_size, kept and text_sha256 (of the normalized text in UTF-8).  Null
    and empty texts equal each other.  Of repeated rows with one doc_id a single
    one is kept; null ids come last.  Other columns of ``docs`` are not read.
    An empty table gives an empty result.
    """
    rows = stored(text_identities(docs, block_chars, bucket_bits), "text-identities")
    groups = stored(
        rows.groupBy("length", "name")
        .agg(F.count("*").alias("group_size"),
             F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_id")).alias("keep"))
        .where("group_size > 1"),
        "copy-groups",
    )
    return rows.join(groups, ["length", "name"], "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("keep").isNull() | (F.col("keep.row_id") == F.col("row_id"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, all columns unchanged.

    Rows without an id, or with one that occurs in several rows, are rare; only they are compared again.
    """
    columns, docs = docs.columns, packed(docs, ["doc_id", "text"])
    found = stored(exact_copies(docs), "exact-copies")
    repeated = stored(found.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL"), "repeated-ids")
    once = without(without(docs.where("doc_id IS NOT NULL"), found.where("NOT kept")), repeated)

    def compared(rows: DataFrame) -> DataFrame:
        return rows.join(repeated, "doc_id", "left_semi").select(*rows.columns).unionByName(rows.where("doc_id IS NULL"))

    kept = compared(found.where("kept")).select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept")).distinct()
    sha = F.sha2(normalized(F.col("text")), 256)
    again = (
        compared(docs).withColumn("_sha", sha)
        .join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha") == F.col("_kept")), "left_semi")
        .dropDuplicates(["doc_id", "_sha"]).select(*docs.columns)
    )
    return unpacked(once.unionByName(again), columns, ["doc_id", "text"])
