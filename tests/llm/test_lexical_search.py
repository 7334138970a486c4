"""Ranked search against scoring every document with plain integers."""

import math
import random
import re

import pytest

from salesmart.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, rank int, item_id string"
ITEMS = "item_id long, text string, score int"


def expected(docs, items, k):
    sized = [(i, TERM.findall((text or "").translate(UPPER))) for i, text in docs]
    sized = [(i, terms) for i, terms in sized if terms]
    total, length = len(sized), sum(len(terms) for _, terms in sized)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(TERM.findall((text or "").translate(UPPER)))
    for item, wanted in asked.items():
        found = []
        for i, terms in sized:
            m = 100 - 50 + 50 * len(terms) * total // length
            score = 0
            for term in wanted:
                df = sum(term in other for _, other in sized)
                weight, tf = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))), terms.count(term)
                score += weight * (1000000000 * tf // (1000 * tf + 20 * m))
            if score > 0 and i is not None:
                found.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("passes", [1, 3])
def test_equals_scoring_every_document(spark, monkeypatch, passes):
    monkeypatch.setattr(lexical_search, "BUCKET_VECTORS", 16)
    monkeypatch.setattr(lexical_search, "HELD_IMPACTS", 400)
    words = ["Aa", "b-b", "c_3", "Élan", "É", "x", "yy", "zz", "don't", " q", "7"]
    draw = random.Random(5)
    text = lambda most: " ".join(draw.choices(words, range(1, 12), k=draw.randrange(most)))
    docs = [(i, text(40)) for i in range(240)] + [(500 + i, "aa x x") for i in range(20)]
    docs += [(900, None), (901, ""), (902, "?!"), (903, "aa " * 5000), (None, "zz yy"), (904, "x"), (904, "x")]
    items = [(i, text(9)) for i in range(12)] + [(20, None), (21, "unseen"), (22, "aa"), (22, "x"), (22, "x")]
    if passes > 1:
        monkeypatch.setattr(lexical_search, "PASS_BYTES", -(-sum(len((t or "").encode()) for _, t in items) // passes))
    found = lexical_search.rank_documents(
        spark.createDataFrame([(*d, 1, "b") for d in docs], DOCS).repartition(3),
        spark.createDataFrame([(*i, 2) for i in items], ITEMS), k=7)
    assert rows(found) == sorted(expected(docs, items, 7), key=repr)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 1, "b")], DOCS), spark.createDataFrame([(1, "a", 2)], ITEMS)
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []


def test_long_vectors_close_the_shorter_buckets(monkeypatch):
    monkeypatch.setattr(lexical_search, "BUCKET_VECTORS", 4)
    import numpy as np
    import pyarrow as pa

    # Four documents with the term often, then many in which it is rare beside a long text.
    sizes = [1] * 4 + [1000] * 60
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(64)), pa.array(sizes), pa.array([[0]] * 64, pa.list_(pa.int32())), pa.array([[1]] * 64, pa.list_(pa.int32()))],
        ["doc_id", "size", "terms", "counts"])
    read = []
    survivors = lexical_search.Bucket.survivors
    monkeypatch.setattr(lexical_search.Bucket, "survivors", lambda self, *a: read.append(self) or survivors(self, *a))
    search = lexical_search._searcher([np.array([0])], np.array([1000]), 64, sum(sizes), 4)
    assert next(search([batch])).column("doc_id").to_pylist() == [0, 1, 2, 3]
    assert len(read) == 1
