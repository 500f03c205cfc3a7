import random
import re

import pytest

from galeframe.llm.components import components
from galeframe.llm.jaccard_join import drop_similar_texts, required_matches, similar_texts


def sample_rows():
    """Made-up texts: one much copied text, many near copies of another, passages in other texts, odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base, other = [word() for _ in range(120)], [word() for _ in range(90)]
    texts = [" ".join(base)] * 12 + ["", None, "one", "One!", "two words", "a b c d e", "a b c d f"]
    for _ in range(60):
        near = list(other)
        for at in rng.sample(range(len(near)), rng.choice([0, 1, 1, 2, 3])):
            near[at] = word()
        texts.append(" ".join(near))
    texts += [" ".join([word() for _ in range(80)] + base[:40]) for _ in range(20)]
    texts += [" ".join(base[:n]) for n in (95, 99, 100, 101, 110)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def brute_force(rows):
    sets = {}
    for i, t in rows:
        words = re.findall(r"\w+", (t or "").lower())
        words += ["-"] * (5 - len(words) if words else 0)
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)}
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) - 1e-9}
             for i in sets}
    label = {i: i for i in sets}
    for _ in sets:
        label = {i: min([label[i], *(label[j] for j in links[i])]) for i in sets}
    copies = {i: sum(sets[j] == sets[i] for j in sets) if sets[i] else 1 for i in sets}
    return sorted((i, label[i], len(links[i]), copies[i]) for i in sets)


@pytest.mark.parametrize("block_classes", [512, 7])
def test_all_links_are_found(spark, block_classes):
    rows = sample_rows()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, label string")
    assert sorted(map(tuple, similar_texts(df, block_classes=block_classes).collect())) == brute_force(rows)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_texts(empty).collect() == []
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (1, "q r s t u v w"), (None, "a b c d e f g"), (None, "z")]
    found = sorted(map(tuple, similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert found == sorted([(1, 1, 2, 3), (1, 1, 2, 3), (1, 1, 0, 1), (None, 1, 2, 3), (None, None, 0, 1)], key=str)


def test_one_text_of_each_class_stays(spark):
    rows = sample_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_similar_texts(df).collect()) == sorted({label for _, label, *_ in brute_force(rows)})


def test_rows_with_missing_or_repeated_ids_are_told_apart(spark):
    text, other, third = "a b c d e f g", "q r s t u v w", "h i j k l m n"
    rows = [(1, text), (2, text + "!"), (2, other), (None, text), (None, third), (None, third + "."), (None, None)]
    found = drop_similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "").strip(".")) for r in found) == [(0, ""), (0, third), (1, text), (2, other)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(300, 200), (200, 300), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "node long, label long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 300: 200}


def test_pruning_needs_more_matches_as_evidence_grows():
    needed = required_matches(0.8, 1e-6, 150, 25)
    assert all(0 <= a < b for a, b in zip(needed, needed[1:])) and needed[-1] < 0.8 * 150
