"""Loads that run again, tables stored in several files, and equal rows: small
invented tables with results worked out by hand."""

import datetime as dt
import os

from salesmart import schemas
from salesmart.functions.joins import left_join_nullable_key
from salesmart.operators import quality
from salesmart.plans import jobs
from salesmart.sources import storage
from tests.fixtures import PRODUCTS, SALES, SHOPPERS, STORES, purchases_rows, tables
from tests.test_plans import plan_of


def data_set(spark, folder, sales=SALES, parts=1):
    for name, df in tables(spark, sales).items():
        df.repartition(parts if name == "purchases" else 1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_equal_rows_are_appended_each(spark, tmp_path):
    path = f"{data_set(spark, tmp_path)}/stores.parquet"
    batch = spark.createDataFrame([("Twin", "Town", "Land")] * 2, "location_name string, city string, country string")
    added = storage.append_rows(spark, path, "stores", batch, dt.datetime(2025, 1, 1))
    assert sorted(r.location_id for r in added.collect()) == [STORES[0][0] + 1, STORES[0][0] + 2]


def test_streams_read_a_table_of_several_files_and_keep_keys_after_a_restart(spark, tmp_path):
    folder, target, checkpoint = (str(tmp_path / x) for x in ("data", "target", "checkpoint"))
    data_set(spark, folder, parts=3)
    assert len([f for f in os.listdir(f"{folder}/purchases.parquet") if f.endswith(".parquet")]) == 3
    assert jobs.streaming_daily_sales(spark, folder).count() == 5
    first = jobs.incremental_fact_load(spark, folder, target=target, checkpoint=checkpoint)
    before = {r.sale_id_nk: r.customer_key for r in first.collect()}
    assert before == {1: 1, 2: 1, 3: None, 4: 2, 5: None, 6: 2, 7: 2}

    # A customer with a smaller id registers and buys.
    spark.createDataFrame([(5, *SHOPPERS[0][1:]), *SHOPPERS], schemas.SHOPPERS).write.mode("overwrite").parquet(
        f"{folder}/shoppers.parquet")
    more = [(11, "2024-05-01 10:00:00", 1, "10.00", "10.00", 5, PRODUCTS[0][0], STORES[0][0])]
    spark.createDataFrame(purchases_rows(more), schemas.PURCHASES).write.mode("append").parquet(f"{folder}/purchases.parquet")
    again = jobs.incremental_fact_load(spark, folder, target=target, checkpoint=checkpoint)
    assert {r.sale_id_nk: r.customer_key for r in again.collect()} == before | {11: 3}


def test_the_star_follows_changed_amounts(spark, tmp_path):
    folder = data_set(spark, tmp_path)
    total = jobs.sales_by_location(spark, folder).first().total_sales
    doubled = [(*s[:4], str(2 * float(s[4])), *s[5:]) for s in SALES]
    data_set(spark, folder, doubled)
    assert jobs.sales_by_location(spark, folder).first().total_sales == 2 * total


def test_models_disagree_where_the_star_is_older(spark, tmp_path):
    folder = data_set(spark, tmp_path)
    star = jobs.star_for(spark, folder)
    late = [*SALES, (12, "2024-03-05 11:00:00", 1, "10.00", "10.00", 10, 30, 40)]
    now = tables(spark, late)
    rows = quality.reconcile_models(now["purchases"], now["products"], now["stores"], star).collect()
    assert [tuple(r) for r in rows] == [(30, 40, False, False, True, False)]


def test_copies_after_the_first_are_quarantined(spark):
    t = tables(spark, [SALES[0]] * 3 + [SALES[1]])
    judged = quality.judge_sales(t["purchases"], t["shoppers"], t["products"], t["stores"]).collect()
    assert sorted((r.sale_id, r.reasons) for r in judged) == [
        (1, []), (1, ["repeated_row"]), (1, ["repeated_row"]), (2, [])]


def test_rows_without_a_key_are_spread_over_the_join(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.createDataFrame([(None, 1), (None, 2), (7, 3), (8, 4)], "k long, v long")
        joined = left_join_nullable_key(left, spark.createDataFrame([(7, "x"), (None, "y")], "k long, name string"), "k")
        assert "hashpartitioning(_join_key" in plan_of(joined)
        assert sorted(tuple(r) for r in joined.select("v", "k", "name").collect()) == [
            (1, None, None), (2, None, None), (3, 7, "x"), (4, 8, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_month_of_the_fact_is_one_file(spark, tmp_path):
    star = jobs.star_for(spark, data_set(spark, tmp_path))
    files = [r[0] for r in star.fact.selectExpr("_metadata.file_path").distinct().collect()]
    assert len(files) == star.fact.select("sale_month").distinct().count() == 1
