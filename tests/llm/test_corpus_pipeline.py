"""The stages run one after the other and keep the documents' columns."""

import corpus_pipeline

from fxmart.llm import tables


def test_stages(spark, sf001):
    docs = tables.read(spark, sf001, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables.written(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    encoded = corpus_pipeline.encode(spark, docs, sf001)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.text for r in encoded.select("doc_id", "text").collect()} == texts
