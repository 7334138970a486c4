"""Planning from past sales: stock per store, loyalty scores and likely buyers."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.config import ensure_checkpoint_dir
from salesmart.functions.reference_sql import FACT_ROWS
from salesmart.operators.customers import fact_rows
from salesmart.operators.keys import number_rows

#: The same weekday a year before.
YEAR = 364
#: Sales added to both sides of a ratio, so that few sales move it little.
PRIOR_SALES = 100


def stock_levels(purchases: DataFrame, products: DataFrame, stores: DataFrame, as_of: dt.date = dt.date(2024, 12, 31),
                 history: int = 365, cover: int = 14, service: float = 0.95) -> DataFrame:
    """The stock of each product and store that covers ``cover`` days of sales in at
    least the share ``service`` of all such runs of days within the ``history`` days up
    to ``as_of``. Runs without sales count; pairs without a sale in that time are left out.

    Sales are summed per day before each day is added to the runs that hold it, so a pair
    never has more rows than the history has days.
    """
    runs = history - cover + 1
    if cover < 1 or runs < 1 or not 0 < service <= 1:
        raise ValueError("a run lasts from one day to the whole history, and the service is a share above 0")
    covered = math.ceil(Decimal(str(service)) * runs)
    start = as_of - dt.timedelta(days=history - 1)
    date = F.to_date("sale_timestamp")
    pair = ["product_id", "location_id"]
    recent = purchases.filter(date.between(F.lit(start), F.lit(as_of)))
    daily = fact_rows(recent, products, stores, *pair, "quantity").groupBy(
        *pair, F.date_diff(date, F.lit(start)).alias("day")).agg(F.sum("quantity").alias("units"))
    holding = F.sequence(F.greatest(F.col("day") - cover + 1, F.lit(0)), F.least("day", F.lit(runs - 1)))
    sums = daily.select(*pair, "units", F.posexplode(holding).alias("place", "run")).groupBy(*pair, "run").agg(
        F.sum("units").alias("needed"), F.sum(F.when(F.col("place") == 0, F.col("units"))).alias("sold"))
    levels = sums.groupBy(*pair).agg(F.sum("sold").alias("units_sold"), F.collect_list("needed").alias("needed"))
    every_run = F.array_sort(F.concat("needed", F.array_repeat(F.lit(0).cast("long"), F.lit(runs) - F.size("needed"))))
    return levels.select(*pair, "units_sold", F.greatest(F.element_at(every_run, covered), F.lit(0)).alias("stock_level"))


def loyalty_scores(purchases: DataFrame, products: DataFrame, stores: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every registered buyer's last purchase, number of purchases and revenue, each
    scored from 1 to 5 by the share of buyers who are worse. Equal values score equally.

    A score rises where a value exceeds that of the buyer at one, two, three or four
    fifths of the order. These twelve values are all that the scoring needs; they come
    from a distributed sort, so no task ranks all buyers.
    """
    ensure_checkpoint_dir(purchases.sparkSession)
    buyers = fact_rows(purchases, products, stores, "total_amount", "customer_id").join(
        shoppers.select("customer_id"), "customer_id", "left_semi"
    ).groupBy("customer_id").agg(
        F.to_date(F.max("sale_timestamp")).alias("last_purchase"), F.count(F.lit(1)).alias("purchases"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue")).checkpoint()
    total = buyers.count()
    fifths = {-(-total * k // 5) for k in range(1, 5)}

    def score(value: str) -> Column:
        # The id tells equal values apart, so that a frequent one is no hot key of the sort.
        ordered = number_rows(buyers.select(F.struct(value, "customer_id").alias("entry")), "entry", "place")
        bounds = {r["place"]: r[value] for r in ordered.filter(F.col("place").isin(fifths)).select("place", f"entry.{value}").collect()}
        reached = [(F.col(value) > F.lit(bounds.get(-(-total * k // 5)))).cast("int") for k in range(1, 5)]
        return sum(reached, F.lit(1))

    return buyers.select("*", score("last_purchase").alias("recency_score"), score("purchases").alias("frequency_score"),
                         score("revenue").alias("value_score"))


def likely_buyers(purchases: DataFrame, products: DataFrame, stores: DataFrame, shoppers: DataFrame,
                  as_of: dt.date = dt.date(2024, 12, 1), days: int = 30) -> DataFrame:
    """Each registered customer's chance of buying within the ``days`` days after
    ``as_of``, and whether they did. Later sales serve ``bought`` alone.

    All sales expected in that time are those of the last ``days`` days, changed as they
    changed at this time a year before. A customer is expected to keep their share of
    them, with one more purchase for everybody, so that newcomers have a chance too. The
    chance of at least one purchase then follows from independent purchases.
    """
    if not 1 <= days <= YEAR:
        raise ValueError(f"days must lie between 1 and {YEAR}")
    ensure_checkpoint_dir(purchases.sparkSession)
    date = F.to_date("sale_timestamp")
    day = lambda n: F.lit(as_of + dt.timedelta(days=n))
    within = lambda first, last: F.count_if(date.between(day(first), day(last)))
    sales = fact_rows(purchases.filter(date <= day(days)), products, stores, "customer_id").groupBy("customer_id").agg(
        F.count_if(date <= day(0)).alias("known"), within(1 - days, 0).alias("recent"),
        within(1 - days - YEAR, -YEAR).alias("year_before"), within(1 - YEAR, days - YEAR).alias("then_followed"),
        F.max(date > day(0)).alias("bought"))
    customers = shoppers.filter("customer_id IS NOT NULL").select("customer_id").distinct().join(
        sales, "customer_id", "left").na.fill(0).na.fill(False).checkpoint()
    total = customers.agg(F.count(F.lit(1)).alias("customers"), *(
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("known", "recent", "year_before", "then_followed"))).first()
    expected = total["recent"] * (total["then_followed"] + PRIOR_SALES) / (total["year_before"] + PRIOR_SALES)
    share = (F.col("known") + 1) / F.lit(max(total["known"] + total["customers"], 1))
    return customers.select("customer_id", (1 - F.exp(-share * expected)).alias("probability"), "bought")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default parameters.
STOCK_LEVELS_SQL = f"""WITH f AS (
  SELECT product_id, location_id, date_diff('day', DATE '2024-01-02', sale_date) AS d, sum(quantity) AS q
  FROM ({FACT_ROWS}) r WHERE sale_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-31' GROUP BY ALL),
p AS (SELECT product_id, location_id, sum(q) AS units FROM f GROUP BY ALL),
r AS (SELECT product_id, location_id, s, sum(q) AS u FROM f JOIN range(352) t(s) ON d BETWEEN s AND s + 13 GROUP BY ALL)
SELECT product_id, location_id, CAST(any_value(units) AS BIGINT), CAST(greatest(list_sort(list(coalesce(u, 0)))[335], 0) AS BIGINT)
FROM p CROSS JOIN range(352) t(s) LEFT JOIN r USING (product_id, location_id, s) GROUP BY product_id, location_id"""

LOYALTY_SCORES_SQL = f"""WITH c AS (
  SELECT customer_id, max(sale_date) AS d, count(*) AS n, sum(total_amount) AS r
  FROM ({FACT_ROWS}) f WHERE customer_id IN (SELECT customer_id FROM shoppers) GROUP BY 1)
SELECT customer_id, d, n, r, {", ".join(
    f"1 + 5 * (rank() OVER (ORDER BY {v}) - 1) // count(*) OVER ()" for v in "dnr")} FROM c"""
