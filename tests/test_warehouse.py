"""Storage guarantees: all-or-nothing publishing, repeatable loads,
idempotent table creation, parameter binding and catalogue appends."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart.operators.star import Star
from salesmart.plans import jobs, pipeline
from salesmart.plans.warehouse import Warehouse
from salesmart.sources import storage
from tests import fixtures
from tests.conftest import data_dir, rows_of_spark


def fresh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-") + "/root")


def test_failed_publish_keeps_previous_version(spark):
    t = fixtures.tables(spark)
    wh = fresh(spark)
    pipeline.build_mart(wh, t["shoppers"], t["products"], t["stores"], t["purchases"])
    before = wh.current("mart")["version"]
    # A fact that fails while being written: the division by zero raises in ANSI mode.
    broken = {**pipeline.mart_tables(t["shoppers"], t["products"], t["stores"], t["purchases"]),
              "fact_sales_dw": lambda w: w["dim_date"].withColumn("sale_month", F.lit(1) / F.lit(0))}
    with pytest.raises(Exception):
        wh.publish("mart", broken)
    assert wh.current("mart")["version"] == before
    assert Star.from_warehouse(wh).fact_table().count() == 7


def test_rerun_gives_identical_tables(spark):
    folder = data_dir("sf0.001")
    first, second = fresh(spark), fresh(spark)
    jobs.run_etl(spark, folder, warehouse=first).collect()
    jobs.run_etl(spark, folder, warehouse=second).collect()
    for name in pipeline.MART_ORDER:
        assert rows_of_spark(first.table("mart", name)) == rows_of_spark(second.table("mart", name))
    assert rows_of_spark(first.table("staging", "staging_sales")) == \
        rows_of_spark(second.table("staging", "staging_sales"))


def test_create_tables_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="tables-") + "/root"
    storage.overwrite_table(fixtures.tables(spark)["products"], f"{root}/products")
    first = {r.table_name: r for r in storage.create_tables(spark, root).collect()}
    second = {r.table_name: r for r in storage.create_tables(spark, root).collect()}
    assert not first["products"].created and first["products"].row_count == 1
    assert first["dim_date"].created and not any(r.created for r in second.values())
    only_mart = storage.create_tables(spark, tempfile.mkdtemp(prefix="mart-") + "/root", layer="mart")
    assert sorted(r.table_name for r in only_mart.collect()) == sorted(pipeline.MART_ORDER)


def test_run_sql_binds_parameters(spark):
    t = fixtures.tables(spark)
    out = storage.run_sql(spark, {"purchases": t["purchases"]},
                          "SELECT count(*) AS n FROM t_purchases "
                          "WHERE sale_timestamp >= CAST(:since AS TIMESTAMP_NTZ) AND quantity > :q",
                          {"since": "2024-03-05 00:00:00", "q": 0}, prefix="t_")
    assert out.first().n == 6  # sales 4 to 9


def test_append_rows_fills_defaults(spark):
    root = tempfile.mkdtemp(prefix="append-") + "/stores"
    storage.overwrite_table(fixtures.tables(spark)["stores"], root)
    batch = spark.createDataFrame([("Harbour", "Avonlea", None, "Norland"), ("Annex", "Avonlea", "1 Pier", "Norland")],
                                  "location_name string, city string, address string, country string")
    added = {r.location_name: r for r in storage.append_rows(spark, root, "stores", batch,
                                                                dt.datetime(2025, 2, 1)).collect()}
    assert (added["Annex"].location_id, added["Harbour"].location_id) == (41, 42)
    assert added["Annex"].is_active and added["Harbour"].created_at == dt.datetime(2025, 2, 1)


def test_failing_independent_table_blocks_the_commit(spark):
    t = fixtures.tables(spark)
    wh = fresh(spark)
    # Two independent tables written together; one fails in ANSI mode.
    tables = {"dim_product": t["products"].select("product_id"),
              "dim_location": t["stores"].select((F.col("location_id") / F.lit(0)).alias("x"))}
    with pytest.raises(Exception):
        wh.publish("mart", tables)
    assert wh.current("mart") is None
