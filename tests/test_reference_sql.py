"""Warehouse, quality, geography, lookup and merge queries against their
reference SQL."""

import pytest

from salesmart.operators import geography, history, keys, lookups, mart, merge, quality
from salesmart.plans import jobs, pipeline
from tests.conftest import assert_same_rows, data_dir

CASES = [
    ("dim_date", mart.DIM_DATE_SQL),
    ("dim_customer", mart.DIM_CUSTOMER_SQL),
    ("dim_product", mart.DIM_PRODUCT_SQL),
    ("dim_location", mart.DIM_LOCATION_SQL),
    ("fact_sales", mart.FACT_SALES_SQL),
    ("assign_surrogate_keys", keys.SALE_KEYS_SQL),
    ("build_mart", pipeline.BUILD_MART_SQL),
    ("run_etl", pipeline.RUN_ETL_SQL),
    ("ensure_mart", pipeline.ENSURE_MART_SQL),
    ("validation_report", quality.VALIDATION_REPORT_SQL),
    ("quarantine_bad_sales", quality.QUARANTINE_BAD_SALES_SQL),
    ("date_diagnostics", quality.DATE_DIAGNOSTICS_SQL),
    ("date_key_audit", quality.DATE_KEY_AUDIT_SQL),
    ("early_sale_dates", quality.EARLY_SALE_DATES_SQL),
    ("table_counts", quality.TABLE_COUNTS_SQL),
    ("sales_profile", quality.SALES_PROFILE_SQL),
    ("check_constraints", quality.CHECK_CONSTRAINTS_SQL),
    ("check_unique_keys", quality.CHECK_UNIQUE_KEYS_SQL),
    ("check_foreign_keys", quality.CHECK_FOREIGN_KEYS_SQL),
    ("check_hierarchy", quality.CHECK_HIERARCHY_SQL),
    ("reconcile_models", quality.RECONCILE_MODELS_SQL),
    ("geo_flatten", geography.GEO_FLATTEN_SQL),
    ("geo_all_levels", geography.GEO_ALL_LEVELS_SQL),
    ("geo_region_summary", geography.GEO_REGION_SUMMARY_SQL),
    ("geo_rollup_region", geography.GEO_ROLLUP_REGION_SQL),
    ("geo_rollup_subregion", geography.GEO_ROLLUP_SUBREGION_SQL),
    ("geo_rollup_country", geography.GEO_ROLLUP_COUNTRY_SQL),
    ("geo_drill_region", geography.GEO_DRILL_REGION_SQL),
    ("geo_drill_country", geography.GEO_DRILL_COUNTRY_SQL),
    ("geo_totals", geography.GEO_TOTALS_SQL),
    ("geo_rollup_all_levels", geography.GEO_ROLLUP_ALL_LEVELS_SQL),
    ("list_products", lookups.LIST_PRODUCTS_SQL),
    ("list_locations", lookups.LIST_LOCATIONS_SQL),
    ("list_regions", lookups.LIST_REGIONS_SQL),
    ("list_countries", lookups.LIST_COUNTRIES_SQL),
    ("resolve_product", lookups.RESOLVE_PRODUCT_SQL),
    ("upsert_countries", merge.UPSERT_COUNTRIES_SQL),
    ("upsert_customers_scd1", merge.UPSERT_CUSTOMERS_SCD1_SQL),
    ("scd2_customer_history", history.SCD2_CUSTOMER_HISTORY_SQL),
    ("run_sql", jobs.CATEGORY_REVENUE_SINCE_2024_SQL),
    ("customers_as_of", history.CUSTOMERS_AS_OF_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), sql, folder)
