"""Sales queries, the mart and the quality checks on hand-built rows with
guests, unknown references, a missing time and period boundaries."""

import datetime as dt
from decimal import Decimal as D

import pytest

from salesmart.operators import analytics, mart, quality
from salesmart.operators.star import Star
from tests import fixtures

START, END = "2024-03-01", "2024-03-31"


@pytest.fixture(scope="module")
def t(spark):
    return fixtures.tables(spark)


@pytest.fixture(scope="module")
def star(t):
    dc, dp, dl = mart.dim_customer(t["shoppers"]), mart.dim_product(t["products"]), mart.dim_location(t["stores"])
    return Star(mart.fact_sales(t["purchases"], dc, dp, dl), mart.dim_date(t["purchases"]), dc, dp, dl)


def test_validation_report_counts_each_problem(t):
    r = quality.validation_report(t["purchases"], t["shoppers"], t["products"], t["stores"]).first()
    assert (r.total_records, r.invalid_dates, r.orphan_customers, r.orphan_products, r.orphan_locations) == \
        (10, 1, 1, 1, 1)
    assert r.validation_passed is False


def test_dim_date_is_sparse_and_flags_weekends(t):
    rows = {r.date_key: r for r in mart.dim_date(t["purchases"]).collect()}
    assert sorted(rows) == [20240301, 20240302, 20240305, 20240331, 20240401, 20240402]
    assert sorted(k for k, r in rows.items() if r.is_weekend) == [20240302, 20240331]
    assert rows[20240302].day_name == "Saturday" and rows[20240302].month_name == "March"


def test_fact_keeps_guests_and_unknown_customers_without_key(star):
    fact = star.fact_table().collect()
    assert sorted(r.sale_id_nk for r in fact) == [1, 2, 3, 4, 5, 6, 7]
    assert sorted(r.sale_id_nk for r in fact if r.customer_key is None) == [3, 5]
    assert sorted(r.sales_key for r in fact) == list(range(1, 8))
    assert {r.product_key for r in fact} == {1} and {r.location_key for r in fact} == {1}


def test_summary_normalized_stops_at_end_midnight(t):
    r = analytics.sales_summary(t["purchases"], t["products"], t["stores"], START, END).first()
    assert (r.product_id, r.location_id, r.number_of_sales, r.total_quantity_sold) == (30, 40, 6, 9)
    assert r.total_revenue == D("89.99") and r.avg_sale_amount == D("14.998333")
    assert r.last_sale_date == dt.datetime(2024, 3, 31)


def test_summary_star_counts_whole_end_day(star):
    r = analytics.sales_summary_star(star, START, END).first()
    assert (r.product_id, r.location_id, r.number_of_sales, r.total_quantity_sold) == (30, 40, 7, 10)
    assert r.total_revenue == D("99.99") and r.avg_sale_amount == D("14.284286")


def test_peak_day_breaks_count_tie_on_revenue(t, star):
    for r in (analytics.peak_day(t["purchases"], t["products"], t["stores"], START, END).first(),
              analytics.peak_day_star(star, START, END).first()):
        assert (r.sale_date, r.number_of_sales, r.total_quantity, r.daily_revenue) == \
            (dt.date(2024, 3, 5), 2, 4, D("39.99"))


def test_daily_stats_average_only_days_with_sales(t, star):
    n = analytics.daily_stats(t["purchases"], t["products"], t["stores"], START, END).first()
    s = analytics.daily_stats_star(star, START, END).first()
    assert (n.total_sales, n.days_with_sales, n.avg_daily_sales, n.max_daily_sales, n.total_transactions) == \
        (4, 4, D("1.5000"), 2, 6)
    assert (s.total_sales, s.days_with_sales, s.avg_daily_sales, s.max_daily_sales, s.total_transactions) == \
        (4, 4, D("1.7500"), 2, 7)


def test_reversed_period_is_an_error(t):
    with pytest.raises(ValueError):
        analytics.sales_summary(t["purchases"], t["products"], t["stores"], END, START)


def test_single_pair_filters_use_natural_ids(star):
    assert analytics.sales_summary_star(star, START, END, product_id=30, location_id=40).count() == 1
    assert analytics.sales_summary_star(star, START, END, product_id=1, location_id=1).count() == 0


def test_repeated_rows_count_once(spark):
    doubled = fixtures.SALES + [fixtures.SALES[1], fixtures.SALES[1]]
    t2 = fixtures.tables(spark, doubled)
    r = analytics.sales_summary(t2["purchases"], t2["products"], t2["stores"], START, END).first()
    assert r.number_of_sales == 6
    v = quality.validation_report(t2["purchases"], t2["shoppers"], t2["products"], t2["stores"]).first()
    assert v.total_records == 12


def test_quarantine_partitions_rows(spark):
    doubled = fixtures.SALES + [fixtures.SALES[1]]
    t2 = fixtures.tables(spark, doubled)
    bad, clean = quality.quarantine_bad_sales(t2["purchases"], t2["shoppers"], t2["products"], t2["stores"])
    reasons = {r.sale_id: r.reasons for r in bad.collect()}
    assert reasons[5] == ["unknown_customer"]
    assert reasons[8] == ["unknown_product"] and reasons[9] == ["unknown_location"]
    assert reasons[10] == ["bad_quantity", "null_timestamp"]
    assert reasons[2] == ["repeated_row"]
    assert bad.count() + clean.count() == len(doubled)
    assert sorted(r.sale_id for r in clean.collect()) == [1, 2, 3, 4, 6, 7]


def test_single_checks_agree_with_the_report(t):
    assert quality.invalid_dates(t["purchases"]).first()[0] == 1
    assert quality.orphan_customers(t["purchases"], t["shoppers"]).first()[0] == 1
    assert quality.orphan_products(t["purchases"], t["products"]).first()[0] == 1
    assert quality.orphan_locations(t["purchases"], t["stores"]).first()[0] == 1


def test_trailing_period_covers_the_days_up_to_as_of():
    from salesmart.functions.dates import trailing_period
    assert trailing_period(dt.datetime(2024, 12, 31, 15, 0), 730) == (dt.date(2023, 1, 1), dt.date(2024, 12, 31))


def test_ensure_mart_without_sales_creates_empty_tables(spark, t):
    import tempfile
    from salesmart.plans.pipeline import ensure_mart
    from salesmart.plans.warehouse import Warehouse
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ensure-") + "/wh")
    empty = t["purchases"].limit(0)
    row = ensure_mart(wh, t["shoppers"], t["products"], t["stores"], empty).first()
    assert (row.ready, row.rebuilt, row.sales_rows, row.fact_rows) == (False, False, 0, 0)
    row = ensure_mart(wh, t["shoppers"], t["products"], t["stores"], t["purchases"]).first()
    assert (row.ready, row.rebuilt, row.sales_rows, row.fact_rows) == (True, True, 10, 7)
    at = dt.datetime(2025, 2, 1)
    row = ensure_mart(wh, t["shoppers"], t["products"], t["stores"], t["purchases"], load_time=at).first()
    assert wh.current("mart")["load_time"] == at
    assert row.rebuilt  # 7 fact rows never equal 10 purchases rows


def test_no_match_gives_no_rows(t, star):
    assert analytics.top_sales(star, "No Such Lamp", "Avonlea").count() == 0
    assert analytics.top_sales(star, "desk lamp", "AVONLEA", country="Elsewhere").count() == 0
    assert analytics.sales_summary_star(star, START, END, product_id=0).count() == 0
    assert analytics.sales_summary(t["purchases"], t["products"], t["stores"], START, END, product_id=0).count() == 0
    assert analytics.monthly_product_sales(star, product_id=12345).count() == 0
    assert analytics.monthly_product_insights(star, product_id=12345).count() == 0


def test_top_sales_matches_names_ignoring_case_and_accents(star):
    r = analytics.top_sales(star, "DÉSK LAMP", "avonléa").first()
    assert (r.product_name, r.city, r.country, r.num_transactions) == ("Desk Lamp", "Avonlea", "Norland", 7)
    assert r.avg_quantity_per_transaction == D("1.43")


def test_resolve_product_cases(spark, t):
    from salesmart.operators.lookups import resolve_product
    assert tuple(resolve_product(t["products"], 30).first()) == (30, "Desk Lamp")
    assert tuple(resolve_product(t["products"], 0).first()) == (0, "Product ID 0")
    assert tuple(resolve_product(t["products"]).first()) == (30, "Desk Lamp")


def test_monthly_history_and_insights(star):
    months = [tuple(r) for r in analytics.monthly_product_sales(star).collect()]
    assert months == [(2024, 3, "March", 7, 10, D("99.99"), D("14.28"), D("1.4"))]
    i = analytics.monthly_product_insights(star).first()
    assert (i.product_id, i.months_with_sales, i.best_year, i.best_month_name) == (30, 1, 2024, "March")
    assert (i.avg_monthly_revenue, i.avg_monthly_transactions) == (D("99.99"), D("7.0"))


def test_zero_dates_in_a_text_source(spark):
    # Timestamps as a text export would carry them, a zero date among them.
    raw = spark.createDataFrame([("2024-03-01 10:00:00",), ("0000-00-00 00:00:00",), (None,), ("2024-02-30 x",)],
                                "sale_timestamp string")
    r = quality.zero_dates_in_text(raw, "sale_timestamp").first()
    assert (r.null_timestamp, r.zero_date, r.null_date_key) == (1, 1, 3)


def test_quarantine_job_writes_both_outputs_in_one_pass(spark):
    import tempfile
    from salesmart.plans import jobs
    from tests.conftest import data_dir
    out = tempfile.mkdtemp(prefix="quarantine-") + "/out"
    folder = data_dir("sf0.001")
    bad = jobs.quarantine_bad_sales(spark, folder, output=out)
    clean = jobs.clean_sales(spark, out)
    total = spark.read.parquet(f"{folder}/purchases.parquet").count()
    assert bad.count() + clean.count() == total and bad.count() > 0
    assert bad.columns[-1] == "reasons" and "status" not in bad.columns
