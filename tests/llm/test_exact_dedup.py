import hashlib
import re

import pytest

from galeframe.llm.exact_dedup import drop_exact_copies, exact_copies

TEXTS = [
    "a b", "a  b", "a\n\tb", " a b", None, "", "x" * 70, "x" * 70, "x" * 71, "ab" * 40, "ab" * 39 + "ba", "é😀" * 30,
    "é😀" * 30, "a b", "ba" * 40, "x" * 70,
]


def expected(rows):
    groups = {}
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    for (i, _), t in zip(rows, normal):
        groups.setdefault(t, []).append(i)
    return sorted((i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                  for (i, _), t in zip(rows, normal))


@pytest.mark.parametrize("block, bits", [(8192, 48), (7, 48), (3, 2)])
def test_equal_texts_are_grouped(spark, block, bits):
    """With two bucket bits nearly every bucket holds several contents, so ranks decide the names."""
    rows = list(enumerate(TEXTS))
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, name int")
    assert sorted(map(tuple, exact_copies(df, block, bits).collect())) == expected(rows)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a b", "k"), (1, "a b", "k"), (2, "a  b", "m"), (3, "c", None), (3, "d", None), (None, "e", "z"),
            (None, "e", "z"), (None, "c", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, name string")
    assert sorted(drop_exact_copies(df).collect(), key=str) == sorted(
        [(1, "a b", "k"), (3, "c", None), (3, "d", None), (None, "e", "z")], key=str)
