import random

import numpy as np

from galeframe.llm.repeats import minimisers, repeated_passages


def brute_force(docs, least=50):
    """Words covered by runs of ``least`` words that some other document has too."""
    where = {}
    for i, w in docs:
        for k in range(len(w) - least + 1):
            where.setdefault(tuple(w[k:k + least]), set()).add(i)
    out = {}
    for i, w in docs:
        out[i] = {k + n for k in range(len(w) - least + 1) if len(where[tuple(w[k:k + least])]) > 1 for n in range(least)}
    return out


def test_passages_equal_a_full_search(spark):
    """Made-up texts around shared passages of 45 to 160 words, one of them in every third document."""
    rng = random.Random(11)
    word = lambda n: ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]
    shared = [word(n) for n in (45, 49, 50, 51, 80, 160)]
    docs = []
    for i in range(150):
        parts = [word(rng.randint(0, 70)), shared[4] if i % 3 == 0 else [], word(rng.randint(0, 9)), rng.choice(shared), word(20)]
        docs.append((i, sum(parts, [])))
    docs += [(200, docs[1][1]), (201, docs[1][1]), (202, word(60) * 2), (203, ["x"] * 300), (204, word(49))]
    rows = [(i, ", ".join(w).upper(), 1) for i, w in docs] + [(300, None, 1), (301, "", 1), (202, " ".join(docs[-3][1]), 1)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, key int"), ends_per_task=40).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: {n for p in r.passages for n in range(p.start, p.stop)} for r in found}
    assert got == brute_force(docs) | {300: set(), 301: set()}
    assert all(r.repeated_words == len(got[r.doc_id]) for r in found)


def test_crowded_passages_are_found(spark):
    """Made-up texts: a passage repeated in one document, and pairs whose passages end in a common sentence."""
    rng = random.Random(5)
    word = lambda n: ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]
    much, common = word(120), word(30)
    docs = [(0, sum((much + word(7) for _ in range(20)), [])), (1, word(9) + much + word(9))]
    for i in range(40):
        own = word(30) + common
        docs += [(10 + 2 * i, word(45) + own + word(45)), (11 + 2 * i, word(45) + own + word(45))]
    docs += [(1000 + i, word(45) + common + word(45)) for i in range(250)]
    found = repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")).collect()
    assert {r.doc_id: {n for p in r.passages for n in range(p.start, p.stop)} for r in found} == brute_force(docs)


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_minimisers_hold_the_smallest_of_every_window():
    values = np.random.default_rng(2).integers(0, 50, 300)
    expected = {k + max(np.flatnonzero(values[k:k + 40] == values[k:k + 40].min())) for k in range(261)}
    assert set(minimisers(values, 40).tolist()) == expected
    assert minimisers(values[:3], 40).tolist() == [max(np.flatnonzero(values[:3] == values[:3].min()))]
