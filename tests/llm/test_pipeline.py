import os

import corpus_pipeline
from tsforge.llm.queries import read


def test_stages_keep_clean_documents_and_drop_the_rest(spark, sf001, tmp_path):
    docs = read(spark, sf001, "documents")
    before, kept = docs.count(), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sf001).write.parquet(path := os.path.join(tmp_path, name))
        docs = spark.read.parquet(path)
        assert docs.columns == read(spark, sf001, "documents").columns
        kept[name] = docs.count()
    assert 0.85 * before < kept["toxicity"] < before
    assert kept["benchmark passages"] == kept["near copies"] < kept["exact copies"] < kept["toxicity"]
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == kept["near copies"]


def test_odd_rows(spark, odd):
    docs = read(spark, odd, "documents")
    packed = corpus_pipeline.run(spark, odd)
    found = packed.select("doc_id").distinct()
    assert found.join(docs, "doc_id", "left_anti").count() == 0 and 0.5 * docs.count() < found.count() < docs.count()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").count() == 0
