"""The incremental load: a stored star follows its sources, and keys stay."""

import tempfile

from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import analytics, mart
from salesmart.operators.refresh import REFRESHED_FACT_SQL, current_sales
from salesmart.operators.star import Star
from salesmart.plans import jobs, pipeline
from salesmart.plans.warehouse import Warehouse
from tests import fixtures
from tests.conftest import assert_same_rows, data_dir, rows_of_spark


def fresh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-") + "/root")


def refresh(wh, t):
    return pipeline.refresh_mart(wh, t["shoppers"], t["products"], t["stores"], t["purchases"])


def facts(wh):
    rows = Star.from_warehouse(wh).fact_table().collect()
    return {r["sale_id_nk"]: (r["sales_key"], r["customer_key"], r["quantity"]) for r in rows}


def test_adopted_star_follows_the_sources(spark):
    for folder in (data_dir("sf0.01"), data_dir("odd")):
        wh = fresh(spark)
        assert_same_rows(jobs.refresh_mart(spark, folder, warehouse=wh), REFRESHED_FACT_SQL, folder)
        version = wh.current("mart")["version"]
        jobs.refresh_mart(spark, folder, warehouse=wh)
        assert wh.current("mart")["version"] == version


def test_only_changed_months_are_written_and_keys_stay(spark):
    wh, t = fresh(spark), fixtures.tables(spark)
    april = (11, "2024-04-03 10:00:00", 1, "10.00", "10.00", 20, 30, 40)
    t["purchases"] = fixtures.tables(spark, [*fixtures.SALES, april])["purchases"]
    pipeline.build_mart(wh, t["shoppers"], t["products"], t["stores"], t["purchases"])
    before, first = facts(wh), wh.current("mart")["version"]
    assert before[5] == (5, None, 1) and before[11] == (8, 2, 1)

    # Sale 2 is corrected, sale 4 deleted, sale 12 new, and buyer 99 registers.
    sales = [s for s in fixtures.SALES if s[0] not in (2, 4)]
    sales += [(2, "2024-03-02 09:00:00", 7, "10.00", "70.00", 10, 30, 40), april,
              (12, "2024-03-09 09:00:00", 1, "10.00", "10.00", 10, 30, 40)]
    changed = fixtures.tables(spark, sales)
    changed["shoppers"] = spark.createDataFrame(
        [*fixtures.SHOPPERS, (5, "Cy", "Nook", "cy5@example.com", None, fixtures.T0, fixtures.T0),
         (99, "Di", "Orr", "di99@example.com", None, fixtures.T0, fixtures.T0)], schemas.SHOPPERS)
    assert refresh(wh, changed) == [202403]
    assert facts(wh) == {1: before[1], 2: (2, 1, 7), 3: before[3], 5: (5, 4, 1), 6: before[6], 7: before[7],
                         11: before[11], 12: (9, 1, 1)}
    months = wh.current("mart")["month_versions"]
    assert months[202404] == first and months[202403] == wh.current("mart")["version"]
    assert refresh(wh, changed) is None

    # The deleted sale comes back under its old key; a new one gets a key never used.
    sales += [fixtures.SALES[3], (13, "2024-05-09 09:00:00", 1, "10.00", "10.00", None, 30, 40)]
    t["purchases"] = fixtures.tables(spark, sales)["purchases"]
    t["shoppers"] = changed["shoppers"].filter("customer_id <> 10")
    assert refresh(wh, t) == [202403, 202405]
    now = facts(wh)
    assert now[4] == (4, 2, 3) and now[13] == (10, None, 1)
    assert now[1] == (1, None, 1)  # its buyer is no longer registered


def test_current_sales_hold_the_keys_given_out(spark):
    t = fixtures.tables(spark, [*fixtures.SALES, fixtures.SALES[0]])
    given = spark.createDataFrame([(1, 41), (3, 43), (99, 44)], "sale_id_nk long, sales_key long")
    dims = (mart.dim_customer(t["shoppers"]), mart.dim_product(t["products"]), mart.dim_location(t["stores"]))
    rows = current_sales(t["purchases"], given, *dims).select("sale_id_nk", "sales_key").collect()
    assert sorted(tuple(r) for r in rows if r.sales_key) == [(1, 41), (3, 43)]
    assert len(rows) == len({r.sale_id_nk for r in rows}) == mart.fact_sales(t["purchases"], *dims).count()


def test_reports_on_a_refreshed_star_equal_those_on_a_new_one(spark):
    folder, wh = data_dir("sf0.001"), fresh(spark)
    jobs.refresh_mart(spark, folder, warehouse=wh)
    star = Star.from_warehouse(wh)
    assert rows_of_spark(analytics.pair_report(star)) == rows_of_spark(jobs.pair_report(spark, folder))
    assert star.daily.agg(F.sum("number_of_sales")).first()[0] == star.fact.count()


def test_changed_names_alone_write_no_sales(spark):
    wh, t = fresh(spark), fixtures.tables(spark)
    pipeline.build_mart(wh, *(t[n] for n in ("shoppers", "products", "stores", "purchases")))
    before = facts(wh)
    t["products"] = t["products"].withColumn("product_name", F.lit("Reading Lamp"))
    assert refresh(wh, t) == []
    assert facts(wh) == before
    assert Star.from_warehouse(wh).dim_product.first()["product_name"] == "Reading Lamp"
