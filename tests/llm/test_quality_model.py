"""The additive model on held-out labels and on odd tables."""

import zlib

import numpy as np

from salesmart.llm.quality_model import FEATURES, document_scores, fit, score_documents, text_features, train


def test_held_out_labels_are_predicted(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = document_scores(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    judged = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert len(judged) > 50 and np.mean(judged) > 0.95


def test_an_interaction_is_learned():
    rng = np.random.default_rng(4)
    values = rng.random((4000, len(FEATURES)))
    labels = ((values[:, 1] > 0.5) ^ (values[:, 3] > 0.5)).astype(float)
    model = fit(values[:3000], labels[:3000])
    assert np.mean((model.score(values[3000:]) > 0.5) == labels[3000:]) > 0.9 and (1, 3) in model.pairs


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 1), (3, "x " * 30_000, 1), (3, "x " * 30_000, 1)],
                                 "doc_id long, text string, quality int")
    model = train(docs.drop("quality"), spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    scores = score_documents(docs, model).collect()
    assert [(r.score, r.predicted) for r in scores] == [(0.5, 0)] * 4
    assert text_features(b"") == text_features(None) == (0.0,) * len(FEATURES)
    assert score_documents(docs.limit(0), model).collect() == []


def test_documents_with_a_quality_of_their_own(spark):
    docs = spark.createDataFrame([(i, "a b", 5, 5) for i in range(8)], "doc_id long, text string, quality int, words int")
    labels = spark.createDataFrame([(i, 1) for i in range(8)], "doc_id long, quality int")
    assert all(r.predicted == 1 for r in score_documents(docs, train(docs, labels)).collect())
