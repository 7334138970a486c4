"""The customer geography: customer -> city -> state -> country ->
subregion -> region, its roll-ups and drill-downs.

The view joins customers to the country list, which is small and broadcast
by the planner; each roll-up is one partially aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numeric import mean_of
from salesmart.functions.reference_sql import GEO_VIEW, mean_money
from salesmart.functions.text import full_name, matches_ignoring_case_accents

FLAT_COLUMNS = [
    "cust_id", "cust_first_name", "cust_last_name", "cust_gender", "cust_marital_status",
    "cust_year_of_birth", "cust_income_level", "cust_credit_limit",
    "city", "state", "country_id", "country_name", "subregion", "region",
]


def geo_view(geo_customers: DataFrame, countries: DataFrame) -> DataFrame:
    """All six levels on one row per customer; customers whose country is
    unknown are left out."""
    return geo_customers.join(countries, "country_id").select(
        "cust_id", "cust_first_name", "cust_last_name", "cust_gender", "cust_marital_status",
        "cust_year_of_birth", "cust_income_level", "cust_credit_limit",
        F.col("cust_city").alias("city"), F.col("cust_state_province").alias("state"),
        "country_id", "country_name",
        F.col("country_subregion").alias("subregion"), F.col("country_region").alias("region"),
    )


def geo_flatten(geo_customers: DataFrame, countries: DataFrame) -> DataFrame:
    return geo_view(geo_customers, countries).select(*FLAT_COLUMNS)


def geo_all_levels(view: DataFrame) -> DataFrame:
    """Every customer with all levels, ordered from region down to id."""
    return view.select(
        "cust_id", full_name("cust_first_name", "cust_last_name").alias("customer"),
        "city", "state", "country_name", "subregion", "region",
    ).orderBy("region", "subregion", "country_name", "state", "city", "cust_id")


def geo_region_summary(view: DataFrame) -> DataFrame:
    """Per region: distinct country names, distinct state names, customers,
    exact mean credit limit."""
    return view.groupBy("region").agg(
        F.count_distinct("country_name").alias("countries"),
        F.count_distinct("state").alias("states"),
        F.count(F.lit(1)).alias("customers"),
        mean_of("cust_credit_limit", 6, 16).alias("avg_credit_limit"),
    ).orderBy("region")


def geo_rollup_region(view: DataFrame) -> DataFrame:
    return view.groupBy("region").agg(F.count(F.lit(1)).alias("customer_count")).orderBy("region")


def geo_rollup_subregion(view: DataFrame) -> DataFrame:
    return (view.groupBy("subregion", "region").agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy("region", "subregion"))


def geo_rollup_country(view: DataFrame) -> DataFrame:
    """Per country name with its subregion and region: customers and exact
    mean credit limit; two ids sharing a name and subregion merge."""
    return (
        view.groupBy("country_name", "subregion", "region")
        .agg(F.count(F.lit(1)).alias("customer_count"), mean_of("cust_credit_limit", 6, 16).alias("avg_credit_limit"))
        .orderBy("region", "subregion", "country_name")
    )


def geo_drill_region(view: DataFrame, region: str) -> DataFrame:
    """Customers of one region (name matched ignoring case and accents)."""
    return (
        view.filter(matches_ignoring_case_accents("region", region))
        .select("region", "subregion", "country_name", "state", "city", "cust_id",
                full_name("cust_first_name", "cust_last_name").alias("customer_name"),
                "cust_gender", "cust_income_level", "cust_credit_limit")
        .orderBy("subregion", "country_name", "state", "city", "cust_id")
    )


def geo_drill_country(view: DataFrame, country_name: str) -> DataFrame:
    """Customers of one country name, all ids holding that name."""
    return (
        view.filter(matches_ignoring_case_accents("country_name", country_name))
        .select("cust_id", full_name("cust_first_name", "cust_last_name").alias("customer_name"),
                "cust_gender", "cust_marital_status", "cust_year_of_birth", "cust_income_level",
                "cust_credit_limit", "city", "state", "country_name", "subregion", "region")
        .orderBy("state", "city", "cust_id")
    )


def geo_totals(view: DataFrame) -> DataFrame:
    """Number of regions with customers and total customers."""
    return view.agg(F.count_distinct("region").alias("regions"), F.count(F.lit(1)).alias("total_customers"))


LEVEL_NAMES = ["total", "region", "subregion", "country", "state", "city"]


def geo_rollup_all_levels(view: DataFrame) -> DataFrame:
    """Customer counts at every level in one result: a ``rollup`` over
    region > subregion > country > state > city. ``grouping_id`` names the
    level, so a NULL stored name can never be mistaken for a subtotal."""
    levels = ["region", "subregion", "country_name", "state", "city"]
    gid = F.grouping_id(*levels)
    # grouping_id has one bit per level, set when the level is rolled up:
    # 0 -> city rows, 1 -> state, 3 -> country, 7 -> subregion, 15 -> region, 31 -> total.
    level = (F.when(gid == 0, "city").when(gid == 1, "state").when(gid == 3, "country")
             .when(gid == 7, "subregion").when(gid == 15, "region").otherwise("total"))
    return view.rollup(*levels).agg(F.count(F.lit(1)).alias("customer_count"), level.alias("level")).select(
        "level", *levels, "customer_count")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB); parameters are those the jobs use by default.
GEO_FLATTEN_SQL = GEO_VIEW

GEO_ALL_LEVELS_SQL = f"""SELECT cust_id, cust_first_name || ' ' || cust_last_name AS customer, city, state,
       country_name, subregion, region FROM ({GEO_VIEW}) v"""

GEO_REGION_SUMMARY_SQL = f"""SELECT region, count(DISTINCT country_name) AS countries, count(DISTINCT state) AS states,
       count(*) AS customers,
       CASE WHEN count(cust_credit_limit) > 0 THEN
       {mean_money('CAST(sum(cust_credit_limit) * 100 AS HUGEINT)', 'count(cust_credit_limit)', 6, 16)} END
           AS avg_credit_limit
FROM ({GEO_VIEW}) v GROUP BY region"""

GEO_ROLLUP_REGION_SQL = f"SELECT region, count(*) AS customer_count FROM ({GEO_VIEW}) v GROUP BY region"

GEO_ROLLUP_SUBREGION_SQL = (f"SELECT subregion, region, count(*) AS customer_count FROM ({GEO_VIEW}) v "
                            "GROUP BY subregion, region")

GEO_ROLLUP_COUNTRY_SQL = f"""SELECT country_name, subregion, region, count(*) AS customer_count,
       CASE WHEN count(cust_credit_limit) > 0 THEN
       {mean_money('CAST(sum(cust_credit_limit) * 100 AS HUGEINT)', 'count(cust_credit_limit)', 6, 16)} END
           AS avg_credit_limit
FROM ({GEO_VIEW}) v GROUP BY country_name, subregion, region"""

GEO_DRILL_REGION_SQL = f"""SELECT region, subregion, country_name, state, city, cust_id,
       cust_first_name || ' ' || cust_last_name AS customer_name, cust_gender, cust_income_level, cust_credit_limit
FROM ({GEO_VIEW}) v WHERE strip_accents(lower(region)) = 'oriens'"""

GEO_DRILL_COUNTRY_SQL = f"""SELECT cust_id, cust_first_name || ' ' || cust_last_name AS customer_name, cust_gender,
       cust_marital_status, cust_year_of_birth, cust_income_level, cust_credit_limit, city, state, country_name,
       subregion, region
FROM ({GEO_VIEW}) v WHERE strip_accents(lower(country_name)) = 'estavia'"""

GEO_TOTALS_SQL = f"SELECT count(DISTINCT region) AS regions, count(*) AS total_customers FROM ({GEO_VIEW}) v"

GEO_ROLLUP_ALL_LEVELS_SQL = f"""SELECT CASE grouping_id(region, subregion, country_name, state, city)
         WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' WHEN 7 THEN 'subregion'
         WHEN 15 THEN 'region' ELSE 'total' END AS level,
       region, subregion, country_name, state, city, count(*) AS customer_count
FROM ({GEO_VIEW}) v GROUP BY ROLLUP (region, subregion, country_name, state, city)"""
