"""Dense surrogate keys: equal to a global row_number, independent of
partitioning, with repeats and NULLs."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.keys import assign_surrogate_keys, extend_surrogate_keys, number_rows


def _expected(df, key):
    distinct = df.select(key).filter(F.col(key).isNotNull()).distinct()
    return {r[0]: r[1] for r in distinct.select(key, F.row_number().over(Window.orderBy(key))).collect()}


def _keys(df, key, out):
    return {r[0]: r[1] for r in df.select(key, out).collect()}


def test_range_path_matches_row_number_whatever_the_partitioning(spark):
    # Clustered, sparse keys with repeats and a NULL: most ids in one narrow band.
    ids = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.col("id") * 1_000_003).otherwise(F.col("id") % 5000 + 7).alias("k"))
    ids = ids.unionByName(spark.createDataFrame([(None,)], "k bigint"))
    want = _expected(ids, "k")
    for parts in (1, 3, 17):
        got = _keys(assign_surrogate_keys(ids.repartition(parts), "k", "sk", ranges=parts + 2), "k", "sk")
        assert got == want


def test_equal_rows_are_numbered_each(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "k string")
    numbered = number_rows(rows, "k", "n", offset=10).orderBy("n").collect()
    assert [tuple(r) for r in numbered] == [(None, 11), ("a", 12), ("b", 13), ("b", 14)]


def test_extension_keeps_old_keys_and_continues(spark):
    old = assign_surrogate_keys(spark.range(10, 20).select(F.col("id").alias("k")), "k", "sk")
    incoming = spark.range(5, 25).select(F.col("id").alias("k"))
    new = _keys(extend_surrogate_keys(old, incoming, "k", "sk"), "k", "sk")
    assert new == {k: 10 + i + 1 for i, k in enumerate([5, 6, 7, 8, 9, 20, 21, 22, 23, 24])}


def test_composite_keys_with_nulls_are_dense(spark):
    rows = spark.range(0, 3000).select(
        (F.col("id") % 7).alias("c"), F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id")).alias("s"))
    rows = rows.withColumn("o", F.struct("c", "s"))
    keys = {tuple(r[0]): r[1] for r in assign_surrogate_keys(rows, "o", "k").select("o", "k").collect()}
    assert sorted(keys.values()) == list(range(1, len(keys) + 1))


def test_rows_are_shuffled_once(spark, monkeypatch):
    plans, checkpoint = [], type(spark.range(1)).checkpoint

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", noted)
    rows = spark.range(0, 90).select((F.col("id") % 30).alias("k"), F.lit("wide").alias("text"))
    keyed = assign_surrogate_keys(rows, "k", "sk").collect()
    assert sorted((r.k, r.sk) for r in keyed) == [(k, k + 1) for k in range(30)]
    assert [p.count("Exchange ") for p in plans] == [1]
