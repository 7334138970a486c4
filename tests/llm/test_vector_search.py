"""The threshold algorithm against scoring every pair."""

import numpy as np

from salesmart.llm import vector_search


def expected(rows, k):
    rows = [(i, np.floor(np.array(v) * 256).astype(int)) for i, v in rows
            if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    for i, query in rows:
        if i % 3 == 0:
            best = sorted((-int(v @ query), j) for j, v in rows if j != i)[:k]
            yield from ((i, rank, j, -score) for rank, (score, j) in enumerate(best, 1))


def test_equals_the_search_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 70)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 30)
    rng = np.random.default_rng(1)
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(rng.normal(size=(300, 6)) / 3)]
    rows += [(300 + i, rows[0][1]) for i in range(20)] + [(330 + i, [0.0] * 6) for i in range(9)]
    rows += [(400, None), (402, [1.0, None] + [0.0] * 4), (405, [float("nan")] * 6), (408, [float("inf")] * 6)]
    df = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<float>, score int")
    found = vector_search.nearest_vectors(df, df.filter("vec_id % 3 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, 5))


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    two = spark.createDataFrame([(0, [1.0]), (1, [0.5])], schema)
    assert [tuple(r) for r in vector_search.nearest_vectors(two, two.limit(1)).collect()] == [(0, 1, 1, 32768)]
    unnamed = two.unionAll(spark.createDataFrame([(None, [9.0]), (None, None)], schema))
    assert [tuple(r) for r in vector_search.nearest_vectors(unnamed, unnamed).collect()] == [(0, 1, 1, 32768), (1, 1, 0, 32768)]
    none = spark.createDataFrame([], schema)
    assert vector_search.nearest_vectors(none, none).collect() == []


def test_search_stops_before_the_end_of_the_lists():
    vectors = np.zeros((5000, 2))
    vectors[:10] = 100
    lists = vector_search.SortedLists(np.arange(5000), vectors)
    lists.vectors[2000:] = np.nan  # rows that must not be read
    assert lists.best(-1, np.array([1.0, 1.0]), 5) == [(i, 200) for i in range(5)]
