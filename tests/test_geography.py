"""Geography roll-ups and drill-downs on eight customers in five
countries, all invented for the tests."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import geography, quality

COUNTRIES = [
    (11, "Velland", "Upper Norvale", "Norvale"), (12, "Torvia", "Upper Norvale", "Norvale"),
    (13, "Kestria", "Lower Norvale", "Norvale"), (14, "Ombar", "Coast", "Sudmark"), (15, "Pellago", "Isles", "Sudmark"),
]
# cust_id, state, country id, credit limit
CUSTOMERS = [
    (501, "Harrow", 11, 3000), (502, "Aldane", 11, 5000), (503, "Aldane", 11, 7000), (504, "Mirel", 12, 1000),
    (505, "Sant", 13, 2500), (506, "Dune", 14, 4000), (507, "Reef", 15, 9000), (508, "Atoll", 15, 500),
]


@pytest.fixture(scope="module")
def view(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, cid, "First", f"Last{cid}", "O", "Single", 1970, "Band-1", D(credit), f"City-{cid}", state, country,
             t0, t0) for i, (cid, state, country, credit) in enumerate(CUSTOMERS, start=1)]
    rows.append((99, 1099, "Lost", "Country", None, None, None, None, None, "Nowhere", "Nowhere", 77, t0, t0))
    geo = spark.createDataFrame(rows, schemas.GEO_CUSTOMERS)
    return geography.geo_view(geo, spark.createDataFrame(COUNTRIES, schemas.COUNTRIES)), geo


def test_region_summary(view):
    rows = {r.region: tuple(r)[1:] for r in geography.geo_region_summary(view[0]).collect()}
    assert rows == {
        "Norvale": (3, 4, 5, D("3700.000000")), "Sudmark": (2, 3, 3, D("4500.000000")),
    }


def test_rollups_agree_at_every_level(view):
    v = view[0]
    assert geography.geo_rollup_subregion(v).count() == 4
    sub = {r.subregion: r.customer_count for r in geography.geo_rollup_subregion(v).collect()}
    assert sub["Upper Norvale"] == 4
    velland = geography.geo_rollup_country(v).filter(F.col("country_name") == "Velland").first()
    assert (velland.customer_count, velland.avg_credit_limit) == (3, D("5000.000000"))
    levels = geography.geo_rollup_all_levels(v).groupBy("level").agg(F.sum("customer_count").alias("n")).collect()
    assert {r.level: r.n for r in levels} == {l: 8 for l in geography.LEVEL_NAMES}
    assert geography.geo_totals(v).first().asDict() == {"regions": 2, "total_customers": 8}


def test_drill_down_ignores_case_and_accents(view):
    v = view[0]
    assert [r.cust_id for r in geography.geo_drill_country(v, "VELLAND").collect()] == \
        [502, 503, 501]
    assert geography.geo_drill_region(v, "nÔrvale").count() == 5
    assert geography.geo_drill_region(v, "Norvale ").count() == 0


def test_hierarchy_check_finds_two_parents(spark, view):
    geo = view[1].withColumn("cust_state_province", F.when(F.col("cust_id") == 504, "Aldane")
                             .otherwise(F.col("cust_state_province")))
    found = quality.check_hierarchy(geo, spark.createDataFrame(COUNTRIES, schemas.COUNTRIES)).collect()
    assert [(r.check_name, r.child_value, r.parents) for r in found] == [("state_country", "Aldane", 2)]
