"""Seeded generators: repeatable whatever the partitioning, within their
stated ranges and weights."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.functions.dates import wall_clock
from salesmart.operators import generate
from tests.conftest import data_dir, rows_of_spark

AS_OF = dt.datetime(2025, 1, 1, 13, 45)


def test_customers_repeatable_and_valid(spark):
    a = generate.generate_customers(spark, 2000, 11, AS_OF, partitions=1)
    b = generate.generate_customers(spark, 2000, 11, AS_OF, partitions=7)
    assert rows_of_spark(a) == rows_of_spark(b)
    stats = a.agg(
        F.count_distinct("email").alias("emails"), F.max(F.char_length("email")).alias("email_len"),
        F.max(F.char_length("phone")).alias("phone_len"), F.max(F.char_length("first_name")).alias("first_len"),
        F.count_if(F.col("email") != F.lower("email")).alias("upper"), F.min("customer_id").alias("lo"),
        F.max("customer_id").alias("hi")).first()
    assert stats.emails == 2000 and stats.upper == 0 and (stats.lo, stats.hi) == (1, 2000)
    assert stats.email_len <= 100 and stats.phone_len <= 20 and stats.first_len <= 50


def test_sales_weights_prices_and_coverage(spark):
    folder = data_dir("sf0.001")
    shoppers = spark.read.parquet(f"{folder}/shoppers.parquet")
    products = spark.read.parquet(f"{folder}/products.parquet")
    stores = spark.read.parquet(f"{folder}/stores.parquet")
    n = 100_000
    sales = generate.generate_sales(shoppers, products, stores, n, 5, AS_OF, partitions=4).cache()
    shares = {r.quantity: r["count"] / n for r in sales.groupBy("quantity").count().collect()}
    for q, weight in generate.QUANTITY_WEIGHTS:
        assert abs(shares[q] - weight / 100) <= 0.01
    assert sales.select("product_id").distinct().count() == products.select("product_id").distinct().count()
    assert sales.select("location_id").distinct().count() == stores.select("location_id").distinct().count()
    priced = sales.join(products.select("product_id", F.col("unit_price").alias("list")), "product_id")
    bad = priced.filter(
        (F.col("unit_price") < F.round(F.col("list") * F.lit(0.8), 2) - F.lit(0.01))
        | (F.col("unit_price") > F.col("list"))
        | (F.col("total_amount") != F.col("quantity") * F.col("unit_price"))
        | (F.second("sale_timestamp") != 0)
        | (F.col("sale_timestamp") >= wall_clock(dt.datetime(2025, 1, 2)))
        | (F.col("sale_timestamp") < wall_clock(dt.datetime(2023, 1, 2)))).count()
    assert bad == 0
    small = generate.generate_sales(shoppers, products, stores, 3000, 5, AS_OF, partitions=1)
    again = generate.generate_sales(shoppers, products, stores, 3000, 5, AS_OF, partitions=6)
    assert rows_of_spark(small) == rows_of_spark(again)
