"""Exact means round once, half up, at the requested scale."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from salesmart.functions.numeric import exact_mean


def test_mean_rounds_once(spark):
    # 49,999.96 over ten million sales is 0.004999996: 0.00 at two places.
    # Rounding first to six places (0.005000) and then to two would give 0.01.
    rows = spark.createDataFrame([(D("49999.96"), 10_000_000), (D("10.05"), 1_000), (D("-10.05"), 1_000),
                                  (D("1.00"), 0)], "t decimal(22,2), n bigint")
    got = [tuple(r) for r in rows.select(
        exact_mean(F.col("t"), F.col("n"), 2, 13), exact_mean(F.col("t"), F.col("n"), 6, 16)).collect()]
    assert got == [(D("0.00"), D("0.005000")), (D("0.01"), D("0.010050")), (D("-0.01"), D("-0.010050")),
                   (None, None)]


def test_integer_means(spark):
    rows = spark.createDataFrame([(7, 4), (2, 3)], "s bigint, n bigint")
    got = [r[0] for r in rows.select(exact_mean(F.col("s"), F.col("n"), 1, 21)).collect()]
    assert got == [D("1.8"), D("0.7")]
