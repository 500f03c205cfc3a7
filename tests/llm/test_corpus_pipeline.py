import os

import corpus_pipeline
from galeframe.llm.jobs import read


def test_stages_take_effect_and_keep_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read(spark, folder, "documents")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "slot", "place"]
    rows, before = out.collect(), {r.doc_id: r.text for r in docs.collect()}
    assert len({r.doc_id for r in rows}) == len({r.text for r in rows}) == len(rows) > 0.5 * len(before)
    assert all(before[r.doc_id] == r.text for r in rows)
    items = [r.text for r in read(spark, folder, "benchmark").collect()]
    assert any(i in t for i in items for t in before.values()) and not any(i in r.text for i in items for r in rows)
