"""Approximate queries against exact brute-force answers."""

import bisect

import duckdb

from salesmart.plans import jobs
from tests.conftest import data_dir


def _duck(folder):
    con = duckdb.connect()
    for name in ("purchases", "products", "stores"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def test_distinct_buyers_within_five_percent(spark):
    folder = data_dir("sf0.1")
    exact = {
        (r[0], r[1], r[2]): (r[3], r[4]) for r in _duck(folder).sql("""
            SELECT location_id, year(sale_timestamp), month(sale_timestamp), count(DISTINCT customer_id), count(*)
            FROM (SELECT DISTINCT * FROM purchases WHERE sale_timestamp IS NOT NULL AND customer_id IS NOT NULL
                  AND location_id IN (SELECT location_id FROM stores)) s GROUP BY ALL""").fetchall()}
    got = {(r.location_id, r.year_number, r.month_number): (r.buyers, r.sales)
           for r in jobs.approx_distinct_buyers(spark, folder).collect()}
    assert got.keys() == exact.keys()
    close = sum(abs(got[k][0] - exact[k][0]) <= 0.05 * exact[k][0] for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(got[k][1] == exact[k][1] and got[k][0] <= got[k][1] for k in exact)


def test_quantiles_are_group_values_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    groups = {}
    for category, year, amount in _duck(folder).sql("""
            SELECT p.category, year(s.sale_timestamp), s.total_amount
            FROM (SELECT DISTINCT * FROM purchases WHERE sale_timestamp IS NOT NULL) s
            JOIN products p ON p.product_id = s.product_id""").fetchall():
        groups.setdefault((category, year), []).append(amount)
    rows = jobs.sale_amount_quantiles(spark, folder).collect()
    assert {(r.category, r.year_number) for r in rows} == groups.keys()
    for r in rows:
        amounts = sorted(groups[(r.category, r.year_number)])
        n = len(amounts)
        assert r.n_sales == n
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(amounts, value) + 1, bisect.bisect_right(amounts, value)
            assert lo <= hi, f"{value} is not an amount of the group"
            # Some rank the value occupies lies within 1% of n of the exact rank.
            target = q * n
            nearest = min(max(target, lo), hi)
            assert abs(nearest - target) <= 0.01 * n
