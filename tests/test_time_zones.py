"""Results are wall-clock: the session time zone changes nothing."""

import datetime as dt

import pytest

from salesmart.operators import analytics, generate, merge, staging
from tests import fixtures
from tests.conftest import rows_of_spark


@pytest.fixture
def zones(spark):
    original = spark.conf.get("spark.sql.session.timeZone")

    def run(work):
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(rows_of_spark(work()))
        spark.conf.set("spark.sql.session.timeZone", original)
        return results

    yield run
    spark.conf.set("spark.sql.session.timeZone", original)


def test_period_filters_ignore_the_session_zone(spark, zones):
    t = fixtures.tables(spark)
    a, b, c = zones(lambda: analytics.sales_summary(t["purchases"], t["products"], t["stores"],
                                                    "2024-03-01", "2024-03-31"))
    assert a == b == c and a[0][8] == 6


def test_load_times_and_generated_times_ignore_the_session_zone(spark, zones):
    t = fixtures.tables(spark)
    load = dt.datetime(2025, 1, 1)
    runs = zones(lambda: staging.stage_customer(t["shoppers"], load))
    assert runs[0] == runs[1] == runs[2]
    assert all(row[-2] == load.isoformat() for row in runs[0])
    sales = zones(lambda: generate.generate_sales(t["shoppers"], t["products"], t["stores"], 200, 3, load))
    assert sales[0] == sales[1] == sales[2]
    changes = spark.createDataFrame([], merge.schemas.PROFILE_CHANGES)
    geo = zones(lambda: merge.upsert_customers_scd1(spark.createDataFrame([], merge.schemas.GEO_CUSTOMERS),
                                                    changes, load))
    assert geo[0] == geo[1] == geo[2]
