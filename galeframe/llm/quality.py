"""Grades of documents by ordinal regression on hashed text.

The rating of a labelled document counts the points in its favour: one for good
quality and one for not being toxic.  A cumulative-link model has one weight per
hashed feature, shared by all grades, and one threshold per grade boundary:
P(grade >= k) = sigmoid(score - threshold_k).  It yields the expected grade and
the probability of the top grade, by which documents are selected.

Features are the different words of a text, their stems, its runs of punctuation
and how often a word follows itself.  Each weight is scaled by the feature's
log-odds between top-grade and other texts, so that rare signs count too.  A feature
takes part, for or against a text, only if a likelihood-ratio test shows that its
frequency differs between the two; words seen by chance in a few texts stay out.

A long text holds more different words of every kind.  So what counts is whether a
feature is present beyond what a top-grade text of the same length leads to expect:
a feature with rate r is expected in a text of n words with probability 1 - exp(-r n).
A text shorter than every top-grade one of the sample gives no evidence of quality
and gets the lowest grade; so does one without words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from galeframe.llm.storage import packed, unpacked
from galeframe.llm.words import small_batches, words_of

FEATURES = 1 << 18
MAX_LABELLED = 20_000
STEPS = 300
LEAST_EVIDENCE = 16.0
STEM_BYTES = 4
LENGTHS = 2.0 ** np.arange(0, 32.5, 0.5)
LEAST_PROBABILITY = 0.7


class Grader(NamedTuple):
    """Weights of features, thresholds of grades, the score that ``LENGTHS`` lead to expect, and the fewest words."""

    weights: np.ndarray
    thresholds: np.ndarray
    expected: np.ndarray
    least_words: int

    def scores(self, numbers: np.ndarray, bounds: np.ndarray, words: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(self.weights[numbers], dtype=np.float64)))
        return sums[bounds[1:]] - sums[bounds[:-1]] - np.interp(np.log(np.maximum(words, 1)), np.log(LENGTHS), self.expected)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted, distinct feature numbers of each text, their bounds per text, and its number of words."""
    count = len(texts)
    words, marks = words_of(texts), words_of(texts, marks=True)
    stems = words_of(texts, prefix=STEM_BYTES)
    length = np.diff(words.bounds)
    owner = np.repeat(np.arange(count), length)
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    share = np.bincount(owner[again], minlength=count) / np.maximum(length, 1)
    repeats = np.minimum((share * 20).astype(np.int64), 5)
    numbers = np.concatenate([
        words.hashes % np.uint64(FEATURES - 6) + np.uint64(6),
        (stems.hashes ^ np.uint64(0x2545F4914F6CDD1D)) % np.uint64(FEATURES - 6) + np.uint64(6),
        (marks.hashes ^ np.uint64(0x5DEECE66D)) % np.uint64(FEATURES - 6) + np.uint64(6),
        repeats.astype(np.uint64)]).astype(np.int64)
    owners = np.concatenate([owner, owner, np.repeat(np.arange(count), np.diff(marks.bounds)), np.arange(count)])
    keys = np.unique(owners * FEATURES + numbers)
    return (keys % FEATURES).astype(np.int32), np.searchsorted(keys, np.arange(count + 1) * FEATURES), length


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _rates(present: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Rate per word of features that are ``present`` in so many texts of the given lengths."""
    lengths, texts = np.unique(np.round(np.log2(np.maximum(words, 1)) * 4), return_counts=True)
    lengths = 2 ** (lengths / 4)
    low, high = np.full(len(present), -30.0), np.full(len(present), 3.0)
    for _ in range(40):
        middle = (low + high) / 2
        over = -np.expm1(-np.exp(middle)[:, None] * lengths) @ texts > present
        low, high = np.where(over, low, middle), np.where(over, middle, high)
    return np.exp(low)


def fit_grader(numbers: np.ndarray, bounds: np.ndarray, words: np.ndarray, grades: np.ndarray, levels: int,
               steps: int = STEPS) -> Grader:
    """Maximise the penalised likelihood of ``grades`` (0 to levels - 1) with Adam."""
    lengths = np.diff(bounds)
    top = grades == levels - 1
    is_top = np.repeat(top, lengths)
    good = np.bincount(numbers[is_top], minlength=FEATURES)
    bad = np.bincount(numbers[~is_top], minlength=FEATURES)
    scale = np.log((good + 1) / (top.sum() + 2)) - np.log((bad + 1) / ((~top).sum() + 2))
    seen = np.maximum(good + bad, 1)
    expected = np.clip((~top).mean(), 1e-6, 1 - 1e-6)
    evidence = 2 * (bad * np.log(np.maximum(bad, 1e-9) / (seen * expected))
                    + good * np.log(np.maximum(good, 1e-9) / (seen * (1 - expected))))
    scale[evidence < LEAST_EVIDENCE] = 0
    chosen = np.flatnonzero(scale)
    rates = _rates(good[chosen], words[top])
    usual = -np.expm1(-LENGTHS[:, None] * rates) * scale[chosen]
    spot = np.clip(np.round(2 * np.log2(np.maximum(words, 1))), 0, len(LENGTHS) - 1).astype(np.int64)
    params = np.concatenate([np.full(FEATURES, 0.1), np.linspace(-1, 1, levels - 1)])
    first, second = np.zeros_like(params), np.zeros_like(params)
    used = scale[numbers] != 0
    owner = np.repeat(np.arange(len(grades)), lengths)[used]
    numbers = numbers[used]
    values = scale[numbers]
    for step in range(1, steps + 1):
        score = np.bincount(owner, values * params[numbers], len(grades)) - (usual @ params[chosen])[spot]
        edges = np.concatenate([[-np.inf], np.sort(params[FEATURES:]), [np.inf]])
        over, under = _sigmoid(score - edges[grades]), _sigmoid(score - edges[grades + 1])
        slope_over, slope_under = over * (1 - over), under * (1 - under)
        chance = np.maximum(over - under, 1e-9)
        pull = (slope_over - slope_under) / chance
        gradient = np.zeros_like(params)
        gradient[:FEATURES] = -np.bincount(numbers, values * pull[owner], FEATURES) / len(grades)
        gradient[chosen] += np.bincount(spot, pull, len(LENGTHS)) @ usual / len(grades)
        gradient[:FEATURES] += 1e-5 * (params[:FEATURES] - 0.1)
        for k in range(levels - 1):
            gradient[FEATURES + k] = (np.where(grades == k + 1, slope_over, 0) / chance
                                      - np.where(grades == k, slope_under, 0) / chance).mean()
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        params -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        params[:FEATURES] = np.maximum(params[:FEATURES], 0)
    return Grader((params[:FEATURES] * scale).astype(np.float32), np.sort(params[FEATURES:]), usual @ params[chosen],
                  int(words[top].min(initial=1 << 62)))


def _featurize(batches):
    for batch in small_batches(batches):
        numbers, bounds, words = text_features(batch["text"])
        rows = [numbers[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(words), pa.array(rows, pa.binary())], ["grade", "words", "features"])


def _fit(levels: int):
    def run(table: pa.Table) -> pa.Table:
        rows = table["features"].to_pylist()
        bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in rows])))
        grades = table["grade"].to_numpy()
        grader = fit_grader(np.frombuffer(b"".join(rows), np.int32), bounds, table["words"].to_numpy(), grades, levels)
        return pa.table({**{k: pa.array([getattr(grader, k).tobytes()], pa.binary()) for k in ("weights", "thresholds", "expected")},
                         "least_words": pa.array([grader.least_words])})
    return run


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Grader:
    """Fit on at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``labels`` holds doc_id, quality and toxic (0 or 1); rows with a null are not
    used.  The fit runs in one task, which this bound keeps small; so is the list
    of ids sent to all executors.  Without labels every document gets grade 2.
    """
    rated = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id").agg(F.min(F.col("quality") + 1 - F.col("toxic")).cast("long").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").select("grade", "text")
    model = (
        sample.mapInArrow(_featurize, "grade long, words long, features binary")
        .groupBy().applyInArrow(_fit(3), "weights binary, thresholds binary, expected binary, least_words long").first())
    if model is None:
        return Grader(np.zeros(FEATURES, np.float32), np.array([-50.0, -50.0]), np.zeros(len(LENGTHS)), 0)
    return Grader(np.frombuffer(model.weights, np.float32), np.frombuffer(model.thresholds), np.frombuffer(model.expected),
                  model.least_words)


def grade(docs: DataFrame, grader: Grader) -> DataFrame:
    """``docs`` with two more columns, both a function of ``text`` alone.

    expected_grade is between 0 and 2, top_probability is the probability of
    grade 2.  Both are 0 for texts shorter than all top-grade ones the grader was
    fitted on, such as null and empty texts.  Existing columns of these names are replaced.
    """
    docs = docs.drop("expected_grade", "top_probability")
    shared = docs.sparkSession.sparkContext.broadcast(grader)

    def run(batches):
        grader = shared.value
        for batch in small_batches(batches):
            numbers, bounds, words = text_features(batch["text"])
            chances = _sigmoid(grader.scores(numbers, bounds, words)[:, None] - grader.thresholds)
            chances[words < grader.least_words] = 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(chances.sum(axis=1)), pa.array(chances[:, -1])],
                [*batch.schema.names, "expected_grade", "top_probability"])

    schema = StructType([*docs.schema.fields, StructField("expected_grade", DoubleType()),
                         StructField("top_probability", DoubleType())])
    return docs.mapInArrow(run, schema)


def keep_top_grade(docs: DataFrame, grader: Grader, least: float = LEAST_PROBABILITY) -> DataFrame:
    """``docs`` that have the top grade with a probability of ``least`` or more, columns unchanged."""
    graded = grade(packed(docs, ["text"]), grader).where(F.col("top_probability") >= least)
    return unpacked(graded, docs.columns, ["text"])
