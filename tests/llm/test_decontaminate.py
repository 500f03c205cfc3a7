import random

from galeframe.llm.decontaminate import drop_leaks, find_leaks


def brute_force(doc, item, size):
    """Tile by scanning every pair of places for the longest match, again and again."""
    doc_free, item_free, covered = [True] * len(doc), [True] * len(item), 0
    while True:
        best = (0, 0, 0)
        for j in range(len(item)):
            for i in range(len(doc)):
                k = 0
                while i + k < len(doc) and j + k < len(item) and doc_free[i + k] and item_free[j + k] and doc[i + k] == item[j + k]:
                    k += 1
                best = max(best, (k, -j, -i))
        length, j, i = best[0], -best[1], -best[2]
        if length < size:
            return covered / len(item)
        covered += length
        for k in range(length):
            doc_free[i + k] = item_free[j + k] = False


def test_tiling_equals_a_full_search(spark):
    rng = random.Random(5)
    word = lambda n: [rng.choice("abcdefghijkl") * 2 for _ in range(n)]
    items = [(i, word(rng.randint(8, 30))) for i in range(8)]
    docs = []
    for i in range(40):
        _, w = rng.choice(items)
        cut = rng.randint(3, len(w) - 3)
        docs.append((i, word(15) + rng.choice([w, w[cut:] + word(3) + w[:cut], w[:cut], word(9)]) + word(12)))
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in items] + [(90, None), (91, ""), (92, "aa bb")], "item_id long, text string")
    table = spark.createDataFrame([(i, " ".join(w).title() + ".", i) for i, w in docs] + [(98, None, 1), (99, "", 1)],
                                  "doc_id long, text string, leaks int")
    expected = {}
    for i, w in docs:
        found = {j: round(brute_force(w, x, 5), 6) for j, x in items}
        expected[i] = {j: c for j, c in found.items() if c >= 0.5}
    assert sum(map(bool, expected.values())) > 10
    for block_chars in (50_000_000, 200):
        found = find_leaks(table, benchmark, block_chars=block_chars).collect()
        assert {r.doc_id: {x.item_id: round(x.coverage, 6) for x in r.leaks} for r in found} == expected | {98: {}, 99: {}}


def test_documents_without_leaks_stay(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, "x " + item), (2, "six seven eight nine ten and then one two three four five"), (3, "one two three four"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (1, item)], "item_id long, text string")
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == [3, 4]
    assert drop_leaks(docs, benchmark.limit(0)).count() == 4
    assert drop_leaks(docs.limit(0), benchmark).count() == 0
