"""Level shifts and the effect of discounts."""

import datetime as dt
import itertools

import numpy as np
import pytest

from salesmart import schemas
from salesmart.operators import trends
from salesmart.plans import jobs
from tests import fixtures
from tests.conftest import assert_same_rows, data_dir


def test_equals_trying_every_cut():
    rng = np.random.default_rng(4)
    for trial in range(60):
        n, shortest = int(rng.integers(2, 15)), int(rng.integers(1, 5))
        counts = rng.integers(0, 3, n) + 4 * (np.arange(n) >= rng.integers(0, n)) * (trial % 3 > 0)
        price = np.log(n) * np.mean(np.diff(counts.astype(float)) ** 2)
        best = None
        for k in range(n):
            for cuts in itertools.combinations(range(1, n), k):
                bounds = [0, *cuts, n]
                parts = [counts[a:b] for a, b in itertools.pairwise(bounds)]
                if min(map(len, parts)) >= shortest:
                    cost = sum(((p - p.mean()) ** 2).sum() + price for p in parts)
                    entry = (round(cost, 6), k, cuts)
                    best = entry if best is None else min(best, entry)
        assert [at for at, _, _ in trends.level_shifts(counts, shortest)] == list(best[2] if best else ())


def test_planted_shift_and_a_steady_store(spark):
    t = fixtures.tables(spark)
    start = dt.datetime(2024, 1, 1, 12)
    sales, number = [], itertools.count()
    for day in range(120):
        at = str(start + dt.timedelta(days=day))
        sales += [(next(number), at, 1, "10.00", "10.00", None, 30, 40)] * (2 + day % 2 + 5 * (day >= 70))
        sales += [(next(number), at, 1, "10.00", "10.00", None, 30, 41) for _ in range(3 + day % 2)]
        sales += [(next(number), at, 1, "10.00", "10.00", None, 30, 42) for _ in range(3 + day % 2 + 5 * (day >= 70))]
    stores = [(*s, "x", "y", None, "z", True, fixtures.T0, fixtures.T0) for s in [(40,), (41,), (42,)]]
    found = trends.sales_level_shifts(
        spark.createDataFrame(fixtures.purchases_rows(sales), schemas.PURCHASES), t["products"],
        spark.createDataFrame(stores, schemas.STORES), "2024-01-01", "2024-04-29")
    # Store 40 has copies of one sale a day, which count once.
    assert [tuple(r) for r in found.collect()] == [(42, dt.date(2024, 3, 11), 3.5, 8.5)]


def test_runs_over_all_stores(spark):
    assert jobs.sales_level_shifts(spark, data_dir("sf0.01")).count() >= 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_response_equals_the_reference_sql(spark, scale):
    assert_same_rows(jobs.price_response(spark, data_dir(scale)), trends.PRICE_RESPONSE_SQL, data_dir(scale))


def test_lines_of_small_categories(spark):
    t = fixtures.tables(spark)
    product = lambda i, category, price: (i, f"p{i}", category, "b", price, True, fixtures.T0, fixtures.T0)
    money = fixtures.D
    products = spark.createDataFrame(
        [product(1, "line", money("10.00")), product(2, "same discount", money("10.00")), product(3, "same discount", money("20.00")),
         product(4, "same units", money("10.00")), product(5, "line", money("0.00"))], schemas.PRODUCTS)
    sale = lambda i, item, price, units: (i, "2024-03-01 10:00:00", units, price, "1.00", None, item, 40)
    sales = [sale(1, 1, "10.00", 1), sale(2, 1, "9.00", 2), sale(3, 1, "8.00", 3), sale(4, 5, "8.00", 99), sale(5, 2, "9.00", 1),
             sale(6, 3, "18.00", 5), sale(7, 4, "9.00", 2), sale(8, 4, "8.00", 2)]
    found = trends.price_response(
        spark.createDataFrame(fixtures.purchases_rows(sales), schemas.PURCHASES), products, t["stores"]).collect()
    by_name = {r["category"]: tuple(r)[1:] for r in found}
    assert by_name["line"] == pytest.approx((3, 0.1, 10.0, 1.0, 1.0))
    assert by_name["same discount"] == (2, pytest.approx(0.1), None, None, None)
    assert by_name["same units"] == (2, pytest.approx(0.15), 0.0, 2.0, None)
