import random

import numpy as np
import pyarrow as pa

from galeframe.llm import quality

COMMON = [a + b for a in ("an", "the", "re", "on", "st", "er") for b in ("or", "ing", "ed", "ly", "es", "al", "um")]
BAD = ["zonk", "zonkish", "grumf", "blarg"]


def sample(count, seed):
    """Made-up texts with ratings: invented rude words lower them, and so does shouting with marks."""
    rng = random.Random(seed)
    out = []
    for i in range(count):
        words = [rng.choice(COMMON) for _ in range(rng.randint(20, 120))]
        toxic, good = rng.random() < 0.15, rng.random() > 0.2
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(BAD)
        out.append((i + seed * 10_000, (" " if good else "!! ").join(words), int(good), int(toxic)))
    return out


def test_held_out_texts_are_graded(spark):
    rows, fresh = sample(900, 1), sample(300, 2)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = [(r[0], r[2], r[3]) for r in rows] + [(5, None, 1), (None, 1, 1), (rows[0][0], rows[0][2], rows[0][3])]
    grader = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert grader.thresholds[0] < grader.thresholds[1]
    test = spark.createDataFrame([(*r, "x") for r in fresh], "doc_id long, text string, good int, toxic int, top_probability string")
    found = quality.grade(test, grader).collect()
    right = [(r.top_probability >= quality.LEAST_PROBABILITY) == (r.good == 1 and r.toxic == 0) for r in found]
    assert np.mean(right) > 0.97
    mean = {g: np.mean([r.expected_grade for r in found if r.good + 1 - r.toxic == g]) for g in (0, 1, 2)}
    assert mean[0] < mean[1] < mean[2]
    kept = quality.keep_top_grade(test, grader)
    assert kept.columns == test.columns and 0 < kept.count() < 300


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    grader = quality.train(docs, labels)
    assert quality.keep_top_grade(docs, grader).count() == 3
    assert quality.keep_top_grade(docs.limit(0), grader).count() == 0


def test_features_are_distinct_and_per_text():
    numbers, bounds, words = quality.text_features(pa.array(["a b a", None, "A, b"]))
    first, none, last = (set(numbers[a:b]) for a, b in zip(bounds[:-1], bounds[1:]))
    assert len(none) == 1 and len(first & last) >= 4 and len(last - first) == 1
    assert words.tolist() == [3, 0, 2]


def test_length_does_not_condemn_and_empty_texts_are_dropped(spark):
    rows = sample(900, 3)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    grader = quality.train(docs, spark.createDataFrame([(r[0], r[2], r[3]) for r in rows], "doc_id long, quality int, toxic int"))
    clean = [r[1] for r in sample(2000, 4) if r[2] and not r[3]]
    long = [(i, " ".join(clean[i * 30:i * 30 + 30])) for i in range(len(clean) // 30)]
    texts = long + [(1000 + i, t) for i, t in enumerate(clean[:300])] + [(-1, ""), (-2, None), (-3, "a"), (-4, long[0][1] + " zonk grumf blarg")]
    kept = {r.doc_id for r in quality.keep_top_grade(spark.createDataFrame(texts, "doc_id long, text string"), grader).collect()}
    assert sum(0 <= x < 1000 for x in kept) >= 0.95 * len(long) and sum(x >= 1000 for x in kept) >= 0.95 * 300
    assert not any(x < 0 for x in kept)


def test_fit_reaches_the_greatest_likelihood():
    """Two features, two grades: compared with a search over all weights and thresholds."""
    rng = np.random.default_rng(1)
    grades = np.repeat([0, 1], 200)
    has = rng.random((400, 2)) < np.where(grades[:, None] == 1, [0.7, 0.2], [0.3, 0.6])
    numbers = np.concatenate([np.flatnonzero(x) for x in has]).astype(np.int32)
    bounds = np.concatenate(([0], np.cumsum(has.sum(axis=1))))
    words = np.full(400, 32)
    grader = quality.fit_grader(numbers, bounds, words, grades, 2)

    def likelihood(score):
        return np.log(np.where(grades == 1, 1 / (1 + np.exp(-score)), 1 / (1 + np.exp(score)))).mean()

    found = likelihood(grader.scores(numbers, bounds, words) - grader.thresholds[0])
    grid = np.linspace(-3, 3, 61)
    best = max(likelihood(has @ [a, b] + c) for a in grid[30:] for b in grid[:31] for c in grid)
    assert grader.weights[0] > 0 > grader.weights[1] and found > best - 1e-3
