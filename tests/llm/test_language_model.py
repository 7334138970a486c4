"""The language model against counting everything in one process."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import language_model

DOCS = "doc_id long, text string, n long, token string"


def tokens(text):
    return [*(text or "").encode().lower().split(), b"<end>"]


def corpus(draw, size):
    """Made-up texts in which each word is mostly followed by the next in a circle."""
    texts = []
    for _ in range(size):
        word, words = draw.randrange(40), []
        for _ in range(draw.randrange(60)):
            words.append(draw.choice(["W{}", "w{}"]).format(word))
            word = (word + 1) % 40 if draw.random() < 0.8 else draw.randrange(40)
        texts.append(draw.choice([" ", "\n", "\t "]).join(words))
    return texts


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.mark.parametrize("segment_bytes", [1 << 28, 300])
def test_scores_follow_the_exact_counts(spark, monkeypatch, segment_bytes):
    monkeypatch.setattr(language_model, "PIECE_TOKENS", 500)
    monkeypatch.setattr(language_model, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(language_model, "FREQUENT", 0.02)
    monkeypatch.setattr(language_model, "PRIOR", 20.0)
    draw = random.Random(3)
    learned = corpus(draw, 150) + [None, "", "É é  x", "w1 " * 3000]
    asked = corpus(draw, 30) + [None, "", "new words", "É", "w1 " * 3000] * 2
    model = language_model.train(frame(spark, learned))
    assert (model.segments > 1) == (segment_bytes == 300)
    found = language_model.score(frame(spark, asked).select("doc_id", "text"), model).collect()

    single = Counter(t for text in learned for t in tokens(text))
    pairs = Counter(p for text in learned for p in zip([b"<end>", *tokens(text)], tokens(text)))
    total, distinct = sum(single.values()), len(single)
    assert (model.total, model.distinct) == (total, distinct)
    assert sorted(r["doc_id"] for r in found) == list(range(len(asked)))
    off = []
    for row in found:
        words = tokens(asked[row["doc_id"]])
        chance = {w: (single[w] + 1) / (total + distinct + 1) for w in words}
        base = sum(math.log10(chance[w]) for w in words)
        exact = sum(math.log10((pairs[v, w] + 20 * chance[w]) / (single[v] + 20)) for v, w in zip([b"<end>", *words], words))
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(single[w] > 0 for w in words))
        assert row["base_score"] == pytest.approx(base)
        off.append(abs(row["score"] - exact) / len(words))
    assert max(off) < math.log10(2) and np.mean(off) < 0.12


def test_filter_counts_within_a_factor_of_two():
    pairs = np.random.default_rng(1).integers(0, 1 << 63, 50_000).astype(np.uint64)
    counts = np.random.default_rng(2).zipf(1.5, 50_000).clip(max=10**9)
    words = language_model.build_filter(pairs, counts)
    segment = language_model.Segment(0, 1, words, np.array([0, len(words)]), *[np.empty(0, np.uint64)] * 3)
    found = segment.pair_counts(pairs, pairs)
    assert (found > counts / 2).all()
    assert (found < counts * 2).mean() > 0.97
    assert (segment.pair_counts(pairs + np.uint64(1), pairs) > 0).mean() < 0.03


def test_pairs_predict_held_out_texts(spark):
    texts = corpus(random.Random(7), 400)
    model = language_model.train(frame(spark, texts[:300]))
    rows = language_model.score(frame(spark, texts[300:]).select("doc_id", "text"), model).collect()
    assert sum(r["score"] for r in rows) > 0.8 * sum(r["base_score"] for r in rows)


def test_empty_tables(spark):
    none = frame(spark, ["a"]).limit(0)
    model = language_model.train(none)
    (row,) = language_model.score(frame(spark, ["a b"]).select("doc_id", "text"), model).collect()
    assert tuple(row) == (0, 3, 0, 0.0, 0.0)
    assert language_model.score(none.select("doc_id", "text"), model).collect() == []
