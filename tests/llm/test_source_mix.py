"""Targets against water-filling in a loop, and the words taken against them."""

import random
from collections import defaultdict

from salesmart.llm import source_mix


def expected_targets(sizes):
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, open_sources, targets = sum(sizes.values()), set(sizes), {}
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if 3 * sizes[s] < unit * weights[s]}
        for s in full or open_sources:
            targets[s] = 3 * sizes[s] if full else unit * weights[s]
        left -= sum(3 * sizes[s] for s in full)
        open_sources -= full or open_sources
    return targets


def test_sources_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "RANGE_DOCUMENTS", 50)
    rng = random.Random(3)
    texts = [(rng.choice(["a", "a", "a", "b", "é", "Z", None]), "w " * rng.randint(0, 30)) for _ in range(900)]
    texts += [("tiny", "one two"), ("empty", None), ("empty", " \n")]
    rows = [(i, s, t, 5) for i, (s, t) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    found = source_mix.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(rows)))
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        source, text = texts[r.doc_id]
        assert r["size"] == len((text or "").split()) and r.taken in {k * r["size"] for k in range(4)}
        sizes[source] += r["size"]
        taken[source] += r.taken
        targets[source] = r.target
    assert {s: round(t, 6) for s, t in targets.items()} == {s: round(t, 6) for s, t in expected_targets(sizes).items()}
    assert all(abs(taken[s] - targets[s]) <= 15 for s in targets)
    again = source_mix.mix_sources(docs.repartition(7)).collect()
    assert sorted(found) == sorted(again)
    assert source_mix.mixed_documents(docs).count() == sum(r.taken // r["size"] for r in found if r["size"])


def test_given_weights(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w w") for i in range(40)], "doc_id long, source string, text string")
    found = source_mix.mix_sources(docs, spark.createDataFrame([("a", 1.0)], "source string, weight double")).collect()
    assert {(r.doc_id % 2, r.taken) for r in found} == {(0, 4), (1, 0)}
    assert source_mix.mix_sources(docs.limit(0)).collect() == []


def test_texts_that_share_an_id(spark):
    rows = [(1, "a", "w w", 7), (1, "b", "v v", 7), (None, "a", "u u", 7), (2, "b", "t t", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, times int")
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    mixed = source_mix.mixed_documents(docs.withColumn("copy", docs["times"]).withColumn("row_key", docs["times"]), weights)
    assert mixed.columns == ["doc_id", "source", "text", "times", "copy", "row_key"]
    assert sorted(r["text"] for r in mixed.collect()) == ["u u", "u u", "w w", "w w"]
