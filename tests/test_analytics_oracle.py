"""Sales queries on both models against their reference SQL."""

import pytest

from salesmart.operators import analytics
from salesmart.plans import jobs
from tests.conftest import assert_same_rows, data_dir

CASES = [
    ("sales_summary", analytics.SALES_SUMMARY_SQL),
    ("sales_summary_star", analytics.SALES_SUMMARY_STAR_SQL),
    ("daily_sales", analytics.DAILY_SALES_SQL),
    ("daily_sales_star", analytics.DAILY_SALES_STAR_SQL),
    ("peak_day", analytics.PEAK_DAY_SQL),
    ("peak_day_star", analytics.PEAK_DAY_STAR_SQL),
    ("daily_stats", analytics.DAILY_STATS_SQL),
    ("daily_stats_star", analytics.DAILY_STATS_STAR_SQL),
    ("pair_report", analytics.PAIR_REPORT_SQL),
    ("monthly_product_sales", analytics.MONTHLY_PRODUCT_SALES_SQL),
    ("monthly_product_insights", analytics.MONTHLY_PRODUCT_INSIGHTS_SQL),
    ("top_sales", analytics.TOP_SALES_SQL),
    ("top_pairs_by_count", analytics.TOP_PAIRS_BY_COUNT_SQL),
    ("top_pairs_by_revenue", analytics.TOP_PAIRS_BY_REVENUE_SQL),
    ("sales_by_customer", analytics.SALES_BY_CUSTOMER_SQL),
    ("sales_by_month_product", analytics.SALES_BY_MONTH_PRODUCT_SQL),
    ("sales_by_location", analytics.SALES_BY_LOCATION_SQL),
    ("sales_details", analytics.SALES_DETAILS_SQL),
    ("fact_month_profile", analytics.FACT_MONTH_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), sql, folder)
