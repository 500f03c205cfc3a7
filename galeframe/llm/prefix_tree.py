"""Prefix tree of conversations by fixed-length block hashing.

Conversations with the same first turns share the work of a model that reads them.
The tree has one node for every distinct sequence of first turns.  It is found in two steps:

1. Turns are cut into blocks of a fixed number.  Each turn gets a digest of all turns up to it,
   and conversations are grouped by the digests of whole blocks.
2. Where one group alone follows a parent, the block has no fork: each of its turns is a node
   with all members of the group.  Only where several groups follow the same parent are their
   turns compared one by one, once for each group and not for each conversation.

Sums over a subtree need no walk over the tree.  The smallest member of a node owns it, so a
conversation owns the last nodes of its path and shares the words before them.  What it shares
is added to each node that it passes, in the same two steps.

No conversation and no node is gathered in one task: turns are sorted by range, and running
sums are carried from one range to the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galeframe.llm.storage import stored

BLOCK_TURNS = 4
IDS_PER_ROW = 512
SORTED_CHARS = 64
NODE = "struct<a: bigint, b: bigint>"


def _running(rows: DataFrame, names: dict[str, str], total: Callable, join: Callable) -> DataFrame:
    """Add running aggregates over each conversation, in the order of ``at``; ``names`` maps them to their columns.

    Windows end with the range of sorted turns.  Conversations that span several ranges, at most
    one at each border, get the result of their earlier ranges on top.
    """
    inside = Window.partitionBy("conv_id", "range").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "range").agg(*(total(c).alias(n) for n, c in names.items()))
    carried = totals.select("conv_id", "range", *(total(n).over(earlier).alias(f"carried_{n}") for n in names))
    carried = stored(carried.where(F.col(f"carried_{next(iter(names))}").isNotNull()), "carried")
    own = rows.select("*", *(total(c).over(inside).alias(n) for n, c in names.items()))
    return own.join(carried, ["conv_id", "range"], "left").select(
        *rows.columns, *(join(F.col(n), F.coalesce(f"carried_{n}", F.lit(0))).alias(n) for n in names))


def _steps(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth (from 1), node, parent, and words up to and before the turn."""
    keys = ["conv_id", "turn", "role", "start", "content"]
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, SORTED_CHARS).alias("start"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("content"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("own_words"))
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "conv_id", "content", "own_words", F.lit(1).cast("long").alias("one"), F.monotonically_increasing_id().alias("at"))
    rows = stored(rows.withColumn("range", F.shiftright("at", 33)), "ordered-turns")
    rows = _running(rows, {"depth": "one", "words": "own_words"}, F.sum, Column.__add__)
    rows = rows.withColumns({"own_a": F.xxhash64("depth", "content"), "own_b": F.xxhash64("content", "depth")})
    rows = _running(rows, {"a": "own_a", "b": "own_b"}, F.bit_xor, Column.bitwiseXOR)
    parent = [F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(c) for c in "ab"]
    return rows.select("conv_id", "depth", F.struct("a", "b").alias("node"), F.struct(*parent).alias("parent"),
                       "words", (F.col("words") - F.col("own_words")).alias("words_before"))


def _blocks(turns: DataFrame, conversations: DataFrame | None, block_turns: int) -> DataFrame:
    """One row per conversation and block of turns, with its steps in order; the root is a block of its own."""
    steps = stored(_steps(turns), "turn-digests")
    step = F.struct("depth", "node", "parent", "words", "words_before")
    blocks = steps.groupBy("conv_id", F.expr(f"(depth - 1) div {block_turns}")).agg(
        F.array_sort(F.collect_list(step)).alias("steps")).select("conv_id", "steps")
    every = steps.select("conv_id")
    if conversations is not None:
        every = every.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    root = F.expr(f"array(named_struct('depth', 0L, 'node', named_struct('a', 0L, 'b', 0L), 'parent', CAST(NULL AS {NODE}),"
                  " 'words', 0L, 'words_before', 0L))")
    return stored(blocks.unionByName(every.distinct().select("conv_id", root.alias("steps"))), "turn-blocks")


def _by_node(blocks: DataFrame, measures: dict[str, Callable]) -> DataFrame:
    """Aggregate columns of ``blocks`` over the conversations that pass each node."""
    joined = [total(name).alias(name) for name, total in measures.items()]
    groups = stored(blocks.groupBy("steps").agg(*joined), "block-groups")
    parent = F.col("steps")[0]["parent"].alias("parent")
    forks = stored(groups.groupBy(parent).count().where("count > 1").select("parent", F.lit(True).alias("fork")), "forks")
    steps = groups.withColumn("parent", parent).join(forks, "parent", "left").select(
        F.explode("steps").alias("step"), "fork", *measures)
    compared = steps.where("fork").groupBy("step").agg(*joined)
    return steps.where("fork IS NULL").drop("fork").unionByName(compared).select("step.*", *measures)


def _packed(batches):
    """Join the sorted ids of each node into comma-separated pieces."""
    for batch in batches:
        a, b = (batch["node"].field(k).to_numpy() for k in range(2))
        ids = batch["conv_id"].to_pylist()
        new = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
        starts = np.unique(np.concatenate(([0], new, *(np.arange(s, e, IDS_PER_ROW) for s, e in zip(
            np.concatenate(([0], new)), np.concatenate((new, [len(ids)]))) if e - s > IDS_PER_ROW))).astype(np.int64))
        ends = [*starts[1:].tolist(), len(ids)]
        yield pa.RecordBatch.from_arrays(
            [batch["node"].take(pa.array(starts)), batch["conv_id"].take(pa.array(starts)),
             pa.array([",".join(map(str, ids[s:e])) for s, e in zip(starts.tolist(), ends)])], ["node", "first", "ids"])


def _hashed(batches):
    """SHA-256 over the pieces of each node, read in order and never held together."""
    node, digest = None, None
    row = lambda: pa.RecordBatch.from_pylist(
        [{"node": node, "ends_sha256": digest.hexdigest()}],
        pa.schema([("node", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())]))
    for batch in batches:
        done = []
        for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append(row())
            node, digest = key, hashlib.sha256(ids.encode())
        yield from done
    if node is not None:
        yield row()


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node."""
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _packed, f"node {NODE}, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(
        _hashed, f"node {NODE}, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """All distinct sequences of first turns of ``turns`` (conv_id, turn, role, text) as the nodes of a tree.

    Returns for each node: conv_id, its smallest member; depth, its number of turns; parent_conv_id;
    n_convs, the conversations that start with it; n_children; n_leaves, the childless nodes in its
    subtree; saved_tokens, the words that need not be read again for its members, from its last turn
    on; ends_sha256, a digest of the ids of the conversations that end there.  A leaf's subtree is itself.

    Turns are taken in the order of ``turn``, which may have any type that sorts, null first; then of
    role, of the first ``SORTED_CHARS`` characters of the text and of a digest of all of it.  A null
    role or text counts as empty.  Rows with a null conv_id belong to no conversation and are left out.
    ``conversations`` (conv_id) may name conversations without turns; they end at the root.  Without
    any conversation there is no node.  Other columns are not read.
    """
    blocks = _blocks(turns, conversations, block_turns)
    nodes = _by_node(blocks.withColumn("n_convs", F.lit(1).cast("long")), {"n_convs": F.sum, "conv_id": F.min})
    nodes = stored(nodes, "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "nodes-with-children")
    owned = nodes.groupBy("conv_id").agg(F.min("words_before").alias("first_words"),
                                         F.count_if(F.col("n_children") == 0).alias("leaves"))
    last = F.max(F.element_at("steps", -1)).alias("last")
    paths = stored(blocks.groupBy("conv_id").agg(last).join(owned, "conv_id", "left").select(
        "conv_id", F.col("last.node").alias("node"), F.coalesce("first_words", "last.words").alias("shared"),
        F.coalesce("leaves", F.lit(0)).alias("leaves")), "paths")
    sums = _by_node(blocks.join(paths.drop("node"), "conv_id"), {"shared": F.sum, "leaves": F.sum})
    owners = paths.select("conv_id", F.col("shared").alias("owner_shared"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("owner_shared") - (F.col("n_convs") - 1) * F.col("words_before")
    return (
        nodes.join(sums.select("node", "shared", F.col("leaves").alias("n_leaves")), "node")
        .join(ends_digests(paths.select("node", "conv_id")), "node", "left")
        .join(owners, "conv_id").join(parents, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
