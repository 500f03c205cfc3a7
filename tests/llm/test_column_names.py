"""Pipeline stages return extra columns unchanged, whatever they are called."""

import pytest

from galeframe.llm import decontaminate, exact_dedup, jaccard_join, mixture, quality

# Names that the stages use for columns of their own.
NAMES = ["top_probability", "expected_grade", "leaks", "rest", "_row", "_sha", "_id", "_kept", "_source", "_chars", "_order",
         "_bucket", "_block", "_before", "component", "bands", "count"]
ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


def stages(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    return {
        "quality": lambda docs: quality.keep_top_grade(docs, quality.train(docs, labels)),
        "exact": exact_dedup.drop_exact_copies,
        "similar": jaccard_join.drop_similar_texts,
        "leaks": lambda docs: decontaminate.drop_leaks(docs, items),
        "mixture": lambda docs: mixture.mix(docs, {"s": 1.0, "t": 2.0}).drop("slot", "place"),
    }


@pytest.mark.parametrize("stage", ["quality", "exact", "similar", "leaks", "mixture"])
@pytest.mark.parametrize("ids", [[1, 2, 3], [1, 1, None]])
def test_extra_columns_keep_their_values(spark, stage, ids):
    texts = ["a text about rain", "another one about wind", None]
    rows = [(f"{n}{k}" for n in NAMES) for k in range(3)]
    rows = [(i, t, "st"[k % 2], *own) for k, (i, t, own) in enumerate(zip(ids, texts, rows))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in NAMES))
    found = stages(spark)[stage](docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
