import hashlib
import random
import re

import pytest

from galeframe.llm.prefix_tree import prefix_tree


def brute_force(conversations):
    """Nodes of {conv_id: [(role, text), ...]} by walking every prefix."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}

    def subtree(p):
        yield p
        for q in children[p]:
            yield from subtree(q)

    out = []
    for p, convs in members.items():
        below = list(subtree(p))
        saved = sum((len(members[q]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", q[-1][1])) for q in below if q)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(p))
        out.append((min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), len(children[p]),
                    sum(not children[q] for q in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def sample_conversations():
    """Made-up chat turns: shared openings, forks in every place, copies, prefixes of others and a long one."""
    rng = random.Random(7)
    turn = lambda: (rng.choice(["user", "assistant", ""]), " ".join(rng.choice(["a", "b", "ç\n", " "]) for _ in range(rng.randrange(3))))
    first = [turn() for _ in range(15)]
    out = {}
    for c in rng.sample(range(-5, 2000), 70):
        keep = rng.randrange(16)
        out[c] = first[:keep] + [turn() for _ in range(rng.choice([0, 0, 1, 2, 6]))]
    return out | {3000 + k: first[:9] for k in range(1100)} | {5000: [turn() for _ in range(300)], 5001: [("", "")]}


def rows_of(conversations):
    return [(c, d * 3, r or None, t or None, "x") for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]


@pytest.mark.parametrize("block_turns", [4, 1])
def test_equals_a_walk_over_all_prefixes(spark, block_turns):
    conversations = sample_conversations()
    rows = rows_of(conversations)
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_tree(df, ids, block_turns)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(conversations)


def test_a_conversation_may_span_many_ranges(spark):
    conversations = {1: [("u", f"w{k % 7}") for k in range(900)], 2: [("u", f"w{k % 7}") for k in range(700)] + [("u", "end")]}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows_of(conversations), "conv_id long, turn long, role string, text string, x string")
        assert sorted(map(tuple, prefix_tree(df).collect()), key=str) == brute_force(conversations)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_tree(spark.createDataFrame([], schema)).collect() == []
    alone = prefix_tree(spark.createDataFrame([], schema), spark.createDataFrame([(4,), (7,), (None,)], "conv_id long"))
    assert sorted(map(tuple, alone.collect())) == brute_force({4: [], 7: []})
    rows = [(1, None, "u", "first"), (1, 0, "u", "b"), (1, 0, "u", "b"), (1, 0, "a", "x"), (None, 0, "u", "lost")]
    found = prefix_tree(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == brute_force({1: [("u", "first"), ("a", "x"), ("u", "b"), ("u", "b")]})
