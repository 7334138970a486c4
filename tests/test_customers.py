"""Buyers' versions, double registrations, reach and spells."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import customers
from salesmart.plans import jobs
from tests import fixtures
from tests.conftest import assert_same_rows, data_dir, duckdb_rows, rows_of_spark

ts = fixtures.ts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equal_to_the_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(jobs.sales_with_buyer_version(spark, folder), customers.SALES_WITH_BUYER_VERSION_SQL, folder)
    assert_same_rows(jobs.buying_spells(spark, folder), customers.BUYING_SPELLS_SQL, folder)


def test_each_sale_shows_the_version_of_its_time(spark):
    t = fixtures.tables(spark)
    change = lambda at, name: (10, name, "Quill", f"{name}@example.com", None, fixtures.T0, ts(at))
    shoppers = spark.createDataFrame(
        [change("2024-03-02 09:00:00", "Ada"), change("2024-03-02 09:00:01", "Ida"), change("2024-03-02 09:00:01", "Ida"),
         change("2024-05-01 00:00:00", "Eda"), fixtures.SHOPPERS[1]], schemas.SHOPPERS)
    sale = lambda i, at, buyer: (i, at, 1, "10.00", "10.00", buyer, 30, 40)
    sales = [sale(1, "2024-01-01 00:00:00", 10), sale(2, "2024-03-02 09:00:00", 10), sale(3, "2024-03-02 09:00:01", 10),
             sale(4, "2024-05-01 00:00:00", 10), sale(5, "2023-01-01 00:00:00", 20), sale(6, "2024-01-01 00:00:00", None),
             sale(7, "2024-01-01 00:00:00", 99)]
    purchases = spark.createDataFrame(fixtures.purchases_rows(sales), schemas.PURCHASES)
    found = customers.sales_with_buyer_version(purchases, t["products"], t["stores"], shoppers).collect()
    assert {r["sale_id"]: (r["customer_id"], r["buyer_name"], r["is_current"]) for r in found} == {
        1: (10, "Ada Quill", False), 2: (10, "Ada Quill", False), 3: (10, "Ida Quill", False), 4: (10, "Eda Quill", True),
        5: (20, "Bo Rill", True), 6: (None, None, None), 7: (None, None, None)}
    assert len(found) == 7


def test_registrations_of_one_person(spark):
    # All names and addresses are made up.
    rows = [
        (2, "Ada", "Quill", "ada@example.com", "+1 55"), (3, " ADA", "Quil", "new@example.com", "+1 55"),
        (4, "ada", "Qill", "NEW@example.com ", None),             # matches 3 by e-mail once a letter is left out of each
        (5, "Ida", "Quill", "ida@example.com", "+1 55"),          # a relative: another first name
        (6, "Ada", "Quill", None, None), (7, "Ada", "Quill", "", " "),  # nothing in common but the name
        (8, "Bo", "Rill", "bo@example.com", "+2"), (9, "Bo", "Rxlx", "bo@example.com", "+2"),  # two letters differ
        (10, None, "Rill", "bo@example.com", "+2"), (11, "Bo", None, "bo@example.com", "+2"),
    ]
    frame = spark.createDataFrame(rows, "registration_id long, first_name string, last_name string, email string, phone string")
    assert sorted(map(tuple, customers.matching_registrations(frame).collect())) == [(2, 2), (3, 2), (4, 2)]
    assert customers.matching_registrations(frame.limit(0)).collect() == []


def test_many_registrations_under_one_number(spark):
    frame = spark.range(20_000).select(
        F.col("id").alias("registration_id"), F.lit("Ada").alias("first_name"), F.lit("Quill").alias("last_name"),
        F.lit(None).cast("string").alias("email"), F.lit("+1 55").alias("phone"))
    found = customers.matching_registrations(frame)
    assert found.agg(F.count("registration_id"), F.max("group_id")).first() == (20_000, 0)


def test_reach_within_the_stated_error(spark):
    folder = data_dir("sf0.1")
    found = {(r[0], r[1].isoformat()): r[2:] for r in map(tuple, jobs.buyers_in_period(spark, folder).collect())}
    exact = {r[:2]: r[2:] for r in duckdb_rows(customers.BUYERS_IN_PERIOD_SQL, folder)}
    assert found.keys() == exact.keys()
    for column in range(3):
        off = [abs(found[k][column] - exact[k][column]) / exact[k][column] for k in exact if abs(found[k][column] - exact[k][column]) > 1]
        assert sum(x > 0.05 for x in off) < 0.05 * len(exact) and max(off, default=0) < 0.2


def test_any_period_from_the_summaries(spark):
    t = fixtures.tables(spark)
    summaries = customers.daily_buyers(t["purchases"], t["stores"])
    between = lambda a, b: customers.buyers_between(summaries, dt.date(2024, 3, a), dt.date(2024, 3, b)).collect()
    assert [tuple(r) for r in between(1, 2)] == [(40, 1)]
    assert [tuple(r) for r in between(1, 31)] == [(40, 3)]
    assert between(10, 20) == []


def test_a_break_of_exactly_two_weeks_starts_a_spell(spark):
    t = fixtures.tables(spark)
    sale = lambda i, at, buyer=10: (i, at, 1, "10.00", "10.00", buyer, 30, 40)
    sales = [sale(1, "2024-02-20 10:00:00"), sale(2, "2024-03-05 09:59:59"), sale(3, "2024-03-19 09:59:59"), sale(4, "2024-03-19 12:00:00"),
             sale(5, "2024-04-02 11:00:00"), sale(6, "2024-03-01 00:00:00", 20), sale(7, "2024-03-01 00:00:00", None)]
    purchases = spark.createDataFrame(fixtures.purchases_rows(sales), schemas.PURCHASES)
    found = customers.buying_spells(purchases, t["products"], t["stores"], t["shoppers"])
    assert rows_of_spark(found.select("customer_id", "spell_number", "number_of_sales", F.col("revenue").cast("int"))) == [
        (10, 1, 2, 20), (10, 2, 3, 30), (20, 1, 1, 10)]
