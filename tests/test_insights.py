"""Planning reports and monitors: against their reference SQL, and on small
tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart.operators import insights, monitoring
from salesmart.plans import jobs
from tests.conftest import assert_same_rows, data_dir
from tests.fixtures import T0, tables

CASES = [
    ("customer_cohorts", insights.CUSTOMER_COHORTS_SQL),
    ("product_affinity", insights.PRODUCT_AFFINITY_SQL),
    ("sales_cube", insights.SALES_CUBE_SQL),
    ("trailing_dashboard", insights.PERIOD_CHANGE_SQL),
    ("quality_monitor", monitoring.QUALITY_MONITOR_SQL),
    ("stale_mart_report", monitoring.STALE_SALES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), sql, folder)


def test_cube_does_not_repeat_customers_for_every_level(spark):
    folder = data_dir("sf0.01")
    plan = jobs.sales_cube(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    repeated = [line for line in plan.splitlines() if "Expand " in line]
    assert repeated and not any("customer_key" in line for line in repeated)


def test_stale_sales_by_hand(spark):
    t = tables(spark)
    columns = ["sale_id", *monitoring.COMPARED]
    # Sale 5 names an unknown buyer, so the current fact has a guest there.
    stored = t["purchases"].filter("sale_id IN (1, 2, 4, 5, 8)").select(*columns).withColumn(
        "total_amount", F.when(F.col("sale_id") == 2, F.lit(D("21.00"))).otherwise(F.col("total_amount")))
    found = monitoring.stale_sales(stored, t["purchases"], t["shoppers"], t["products"], t["stores"]).collect()
    assert {r.sale_id: (r.difference, r.changed_columns, r.source_amount, r.mart_amount) for r in found} == {
        2: ("changed", ["total_amount"], D("20.00"), D("21.00")),
        3: ("missing", [], D("10.00"), None),
        5: ("changed", ["customer_id"], D("9.99"), D("9.99")),
        6: ("missing", [], D("10.00"), None),
        7: ("missing", [], D("10.00"), None),
        8: ("surplus", [], None, D("10.00")),
    }


def test_monitor_alerts_on_a_jump(spark):
    t = tables(spark)
    sale = t["purchases"].filter("sale_id = 1")
    rows = [sale.withColumns({"recorded_at": F.lit(str(T0 + dt.timedelta(days=day))).cast("timestamp_ntz"),
                              "product_id": F.lit(product).cast("long")})
            for day, product in [(0, 30), (0, 30), (0, 99), (1, 30), (1, 99), (2, 99), (40, 99)]]
    purchases = rows[0]
    for row in rows[1:]:
        purchases = purchases.union(row)
    found = monitoring.quality_monitor(purchases, t["shoppers"], t["products"], t["stores"]).filter(
        "check_name = 'orphan_products'").orderBy("arrival_date").collect()
    # Shares: 1/3, then 1/2 against 1/3, 1/1 against 2/5, and a day without any before it.
    assert [(r.violations, r.baseline_violations, r.baseline_rows, r.alert) for r in found] == [
        (1, 0, 0, False), (1, 1, 3, False), (1, 2, 5, True), (1, 0, 0, False)]


def test_forecast_beats_the_mean_of_the_last_weeks(spark):
    rows = jobs.demand_forecast(spark, data_dir("sf0.1")).collect()
    assert len(rows) == 12 * 28
    error = lambda column: sum((r[column] - r.actual_units) ** 2 for r in rows)
    assert error("forecast_units") <= 0.75 * error("baseline_units")
