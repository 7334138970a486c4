"""Physical plans: filters reach the Parquet scan, only needed columns are
read, month partitions are pruned, catalogues are broadcast and no Python
code runs inside any query."""

import contextlib
import io
import re

import pytest

from salesmart.plans import jobs
from tests.conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(plan: str, table: str) -> list[str]:
    """The formatted scan sections of one table."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}" in b]


def test_period_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(jobs.sales_summary(spark, data_dir("sf0.001"), "2024-01-01", "2024-06-30"))
    purchases = scans(plan, "purchases.parquet")
    assert purchases, plan
    for block in purchases:
        assert "sale_timestamp" in re.search(r"PushedFilters: \[(.*)\]", block).group(1)
        read = re.search(r"ReadSchema: struct<(.*)>", block).group(1)
        assert "recorded_at" not in read and "customer_id" not in read and "unit_price" not in read
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_star_period_reads_only_its_months_of_the_daily_aggregate(spark):
    plan = plan_of(jobs.sales_summary_star(spark, data_dir("sf0.001"), "2024-01-01", "2024-03-31"))
    daily = scans(plan, "agg_daily_sales")
    assert daily and not scans(plan, "fact_sales_dw")
    assert all("sale_month" in b.split("PartitionFilters:")[1].split("\n")[0] for b in daily)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", sorted(n for n in dir(jobs) if n in {
    "sales_summary", "sales_summary_star", "daily_sales", "peak_day", "peak_day_star", "daily_stats",
    "daily_stats_star", "pair_report", "top_pairs_by_count", "top_pairs_by_revenue", "sample_active_pairs",
    "sales_details", "approx_distinct_buyers", "sale_amount_quantiles", "monthly_product_sales",
    "monthly_product_insights", "top_sales", "sales_by_customer", "sales_by_month_product", "sales_by_location",
    "validation_report", "check_constraints", "check_unique_keys", "check_foreign_keys", "check_hierarchy",
    "reconcile_models", "geo_rollup_all_levels", "geo_region_summary", "generate_sales", "fact_sales"}))
def test_no_python_in_query_plans(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_repeated_rows_meet_in_one_even_shuffle(spark):
    plan = plan_of(jobs.sales_summary(spark, data_dir("sf0.001")))
    shuffles = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    # One shuffle brings copies together on keys that include sale_id; the
    # other groups the pre-aggregated pairs.
    assert any("sale_id" in s for s in shuffles), shuffles
    assert len(shuffles) == 2, shuffles


def test_single_pair_star_query_pushes_surrogate_keys(spark):
    folder = data_dir("sf0.001")
    pair = jobs.top_pairs_by_count(spark, folder).first()
    plan = plan_of(jobs.sales_summary_star(spark, folder, product_id=pair.product_id,
                                           location_id=pair.location_id))
    daily = scans(plan, "agg_daily_sales")
    pushed = re.search(r"PushedFilters: \[(.*)\]", daily[0]).group(1)
    assert "product_key" in pushed and "location_key" in pushed


def test_name_filtered_star_query_pushes_keys(spark):
    plan = plan_of(jobs.top_sales(spark, data_dir("sf0.001")))
    pushed = re.search(r"PushedFilters: \[(.*)\]", scans(plan, "agg_daily_sales")[0]).group(1)
    assert "product_key" in pushed and "location_key" in pushed
