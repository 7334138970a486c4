"""Stock levels, loyalty scores and likely buyers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import planning
from salesmart.plans import jobs
from tests import fixtures
from tests.conftest import assert_same_rows, data_dir, rows_of_spark


def sales(spark, rows):
    """Sales of product 30 in store 40; each row is ``id, time, units, amount, buyer``."""
    return spark.createDataFrame(
        fixtures.purchases_rows([(i, at, q, "1.00", amount, buyer, 30, 40) for i, at, q, amount, buyer in rows]), schemas.PURCHASES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equal_to_the_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(jobs.stock_levels(spark, folder), planning.STOCK_LEVELS_SQL, folder)
    assert_same_rows(jobs.loyalty_scores(spark, folder), planning.LOYALTY_SCORES_SQL, folder)


def test_stock_of_a_short_history(spark):
    t = fixtures.tables(spark)
    rows = sales(spark, [(1, "2024-03-01 10:00:00", 5, "1.00", None), (2, "2024-03-03 10:00:00", 2, "1.00", None),
                         (3, "2024-03-03 23:59:59", 1, "1.00", None), (4, "2024-02-29 10:00:00", 90, "1.00", None)])
    level = lambda service: planning.stock_levels(
        rows, t["products"], t["stores"], dt.date(2024, 3, 5), history=5, cover=2, service=service).first()
    # Two days from March 1, 2, 3 and 4 sell 5, 3, 3 and 0 units.
    assert [level(s)["stock_level"] for s in (0.25, 0.5, 0.75, 0.76, 1)] == [0, 3, 3, 5, 5]
    assert level(1)["units_sold"] == 8


def test_returns_need_no_stock(spark):
    t = fixtures.tables(spark)
    rows = sales(spark, [(1, "2024-03-01 10:00:00", -5, "1.00", None)])
    found = planning.stock_levels(rows, t["products"], t["stores"], dt.date(2024, 3, 1), history=1, cover=1)
    assert [tuple(r) for r in found.collect()] == [(30, 40, -5, 0)]
    with pytest.raises(ValueError):
        planning.stock_levels(rows, t["products"], t["stores"], history=5, cover=6)


def test_scores_of_six_buyers(spark):
    t = fixtures.tables(spark)
    shoppers = spark.createDataFrame([(i, "A", "B", f"{i}@example.com", None, fixtures.T0, fixtures.T0) for i in range(1, 7)],
                                     schemas.SHOPPERS)
    amounts = {1: "1.00", 2: "1.00", 3: "2.00", 4: "3.00", 5: "4.00", 6: "5.00", 99: "9.00"}
    rows = sales(spark, [(i, f"2024-03-0{min(i, 3)} 10:00:00", 1, a, i) for i, a in amounts.items()])
    found = planning.loyalty_scores(rows, t["products"], t["stores"], shoppers).orderBy("customer_id").collect()
    assert [r["value_score"] for r in found] == [1, 1, 2, 3, 4, 5]
    assert [r["recency_score"] for r in found] == [1, 1, 2, 2, 2, 2]
    assert [r["frequency_score"] for r in found] == [1] * 6


def test_no_sales(spark):
    t = fixtures.tables(spark, sales=[(1, None, 1, "1.00", "1.00", 10, 30, 40)])
    sources = t["purchases"], t["products"], t["stores"]
    assert planning.stock_levels(*sources).count() == planning.loyalty_scores(*sources, t["shoppers"]).count() == 0
    assert rows_of_spark(planning.likely_buyers(*sources, t["shoppers"])) == [(10, 0.0, False), (20, 0.0, False)]


def test_chances_come_close_and_ignore_the_future(spark):
    folder = data_dir("sf0.1")
    t = jobs.tables(spark, folder)
    found = jobs.likely_buyers(spark, folder)
    outcome = F.col("bought").cast("int")
    error, share, rows = found.agg(F.avg((F.col("probability") - outcome) ** 2), F.avg(outcome), F.count("probability")).first()
    assert rows == t.shoppers.select("customer_id").distinct().count()
    assert error <= 0.8 * share * (1 - share)
    past = t.purchases.filter("sale_timestamp < '2024-12-02'")
    unseen = planning.likely_buyers(past, t.products, t.stores, t.shoppers)
    assert unseen.filter("bought").count() == 0
    assert rows_of_spark(unseen.select("customer_id", "probability")) == rows_of_spark(found.select("customer_id", "probability"))
