"""Watching the sources and the mart: failing rows per day of arrival, and
sales whose stored values are out of date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.joins import left_join_nullable_key
from salesmart.functions.reference_sql import FACT_ROWS
from salesmart.operators.quality import rows_per_id

CHECK_LEVELS = {"orphan_customers": 3, "orphan_products": 5, "orphan_locations": 6}
COMPARED = ["customer_id", "location_id", "product_id", "quantity", "sale_timestamp", "total_amount", "unit_price"]


def quality_monitor(purchases: DataFrame, shoppers: DataFrame, products: DataFrame, stores: DataFrame,
                    window: int = 28, factor: int = 2) -> DataFrame:
    """The load's four checks per day of arrival. A check alerts when its share
    of failing rows is more than ``factor`` times that of the ``window``
    calendar days before. Repeated rows count each time; rows without an arrival
    time form a group of their own, which has no days before it."""
    arrived = purchases.withColumn("arrival_date", F.to_date("recorded_at"))
    checked = rows_per_id(arrived, shoppers, products, stores, ["arrival_date"])
    failing = F.col("known").isNull() & F.col("id").isNotNull()
    total = lambda level, column="n", condition=F.lit(True): F.coalesce(
        F.sum(F.when((F.col("level") == level) & condition, F.col(column))), F.lit(0)).cast("bigint")
    violations = {"invalid_dates": total(7, "undated")} | {
        name: total(level, condition=failing) for name, level in CHECK_LEVELS.items()}
    daily = checked.groupBy("arrival_date").agg(
        total(7).alias("total_rows"), *[count.alias(name) for name, count in violations.items()]
    ).unpivot(["arrival_date", "total_rows"], list(violations), "check_name", "violations")

    before = Window.partitionBy("check_name").orderBy(F.unix_date("arrival_date")).rangeBetween(-window, -1)
    earlier = lambda column: F.when(
        F.col("arrival_date").isNotNull(), F.sum(column).over(before)).otherwise(0)
    exact = lambda column: F.col(column).cast("decimal(18,0)")
    return daily.select(
        "arrival_date", "check_name", "total_rows", "violations",
        F.coalesce(earlier("total_rows"), F.lit(0)).alias("baseline_rows"),
        F.coalesce(earlier("violations"), F.lit(0)).alias("baseline_violations"),
    ).withColumn("alert", (F.col("baseline_rows") > 0) & (
        exact("violations") * exact("baseline_rows") > exact("baseline_violations") * exact("total_rows") * factor))


def stale_sales(mart_sales: DataFrame, purchases: DataFrame, shoppers: DataFrame, products: DataFrame,
                stores: DataFrame) -> DataFrame:
    """Sales whose values in a stored fact (with natural ids) differ from the
    sources: ``missing`` from the mart, ``surplus`` in it, or ``changed`` in the
    listed columns. A buyer who is not registered counts as a guest."""
    known = purchases.filter("sale_timestamp IS NOT NULL").join(
        products.select("product_id"), "product_id", "left_semi").join(
        stores.select("location_id"), "location_id", "left_semi").select("sale_id", *COMPARED).dropDuplicates(["sale_id"])
    buyers = shoppers.select("customer_id").distinct().withColumn("registered", F.lit(True))
    current = left_join_nullable_key(known, buyers, "customer_id").withColumn(
        "customer_id", F.when(F.col("registered"), F.col("customer_id")))
    pack = lambda sales, name: sales.select("sale_id", F.struct(*COMPARED).alias(name))
    both = pack(current, "source").join(pack(mart_sales, "mart"), "sale_id", "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"mart.{c}")), F.lit(c)) for c in COMPARED]))
    absent = F.col("source").isNull() | F.col("mart").isNull()
    return both.filter(absent | ~F.col("source").eqNullSafe(F.col("mart"))).select(
        "sale_id",
        F.when(F.col("mart").isNull(), "missing").when(F.col("source").isNull(), "surplus").otherwise("changed").alias("difference"),
        F.when(absent, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
        F.col("source.total_amount").alias("source_amount"), F.col("mart.total_amount").alias("mart_amount"))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB).
QUALITY_MONITOR_SQL = """WITH r AS (SELECT CAST(recorded_at AS DATE) AS d, sale_timestamp IS NULL AS a,
    customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) AS b,
    product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products) AS c,
    location_id IS NULL OR location_id NOT IN (SELECT location_id FROM stores) AS e FROM purchases),
t AS (SELECT d, count(*) AS n, count_if(a) AS invalid_dates, count_if(b) AS orphan_customers,
      count_if(c) AS orphan_products, count_if(e) AS orphan_locations FROM r GROUP BY d),
u AS (UNPIVOT t ON invalid_dates, orphan_customers, orphan_products, orphan_locations INTO NAME k VALUE v),
w AS (SELECT x.d, x.k, x.n, x.v, coalesce(sum(y.n), 0) AS bn, coalesce(sum(y.v), 0) AS bv
      FROM u x LEFT JOIN u y ON y.k = x.k AND y.d BETWEEN x.d - 28 AND x.d - 1 GROUP BY 1, 2, 3, 4)
SELECT d, k, n, v, bn, bv, bn > 0 AND v * bn > 2 * bv * n FROM w"""

STALE_SALES_SQL = f"""WITH s AS (SELECT * REPLACE (
    CASE WHEN customer_id IN (SELECT customer_id FROM shoppers) THEN customer_id END AS customer_id) FROM ({FACT_ROWS}) f),
j AS (SELECT coalesce(s.sale_id, m.sale_id) AS sale_id, s.sale_id IS NULL AS surplus, m.sale_id IS NULL AS missing,
  list_filter([{', '.join(f"CASE WHEN s.{c} IS DISTINCT FROM m.{c} THEN '{c}' END" for c in COMPARED)}], lambda x: x IS NOT NULL) AS c,
  s.total_amount AS a, m.total_amount AS b FROM s FULL JOIN mart_sales m ON s.sale_id = m.sale_id)
SELECT sale_id, CASE WHEN missing THEN 'missing' WHEN surplus THEN 'surplus' ELSE 'changed' END,
       CASE WHEN missing OR surplus THEN [] ELSE c END, a, b FROM j WHERE missing OR surplus OR len(c) > 0"""
