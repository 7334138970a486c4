"""The stages in a row, over a table with missing values and repeated rows."""

import os

import corpus_pipeline
from salesmart.llm.near_duplicates import MISSED, SHARED_PREFIX, forest_orders


def test_texts_that_share_four_fifths_are_near_duplicates(spark):
    words = [f"w{i}" for i in range(100)]
    changed = [f"x{i}" if i in (30, 60) else w for i, w in enumerate(words)]  # 86 of 106 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()] == [1]
    assert all((1 - (t / 100) ** SHARED_PREFIX) ** forest_orders(t) <= MISSED for t in (80, 85, 100))


def test_stages_return_documents_and_then_sequences(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns, name
        docs = result.checkpoint()
    assert 0 < docs.select("doc_id").distinct().count() < rows
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
