"""Customer, basket and period reports for planning, on the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.config import ensure_checkpoint_dir
from salesmart.functions.numeric import exact_mean
from salesmart.functions.reference_sql import FACT_ROWS
from salesmart.operators.star import Star

GEO_LEVELS = ["region", "subregion", "country", "city"]
TIME_LEVELS = ["year_number", "quarter_number", "month_number"]


def customer_cohorts(star: Star) -> DataFrame:
    """How many customers of each first-purchase month buy again in later
    months, and what they spend. Guests take no part.

    Sales are summed per customer and month first, so a customer's history is
    never longer than the calendar.
    """
    months = star.fact.filter("customer_key IS NOT NULL").groupBy(
        "customer_key", F.trunc(F.to_date("sale_timestamp"), "month").alias("month")
    ).agg(F.sum("total_amount").alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer_key"))
    groups = months.withColumn("cohort_month", first).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("buyers"), F.sum("spent").cast("decimal(22,2)").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return groups.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "buyers",
        exact_mean(F.col("buyers"), F.col("cohort_size"), 4, 5).alias("retention"), "revenue")


def product_affinity(star: Star) -> DataFrame:
    """Every pair of products that a customer bought on one day, with how much
    more often than by chance that happens (``lift``).

    A basket holds each product once, so it is no larger than the catalogue,
    and one pass counts pairs, single products (a pair with itself) and baskets
    (the first product of each). Counts are summed before they are shuffled, and
    stored, as their sum is the number of baskets.
    """
    ensure_checkpoint_dir(star.fact.sparkSession)
    baskets = star.fact.filter("customer_key IS NOT NULL").groupBy("customer_key", "date_key").agg(
        F.array_sort(F.collect_set("product_key")).alias("products"))
    counts = (
        baskets.select("products", F.posexplode("products").alias("place", "a"))
        .select("place", "a", F.explode(F.slice("products", F.col("place") + 1, F.size("products"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if((F.col("place") == 0) & (F.col("a") == F.col("b"))).alias("firsts"))
        .checkpoint()
    )
    total = counts.agg(F.sum("firsts")).first()[0] or 0
    ids = star.dim_product.select("product_key", F.col("product_id_nk").alias("id"))
    single = counts.filter("a = b").select(F.col("a").alias("product_key"), F.col("n").alias("alone")).join(ids, "product_key")
    side = lambda key: single.select(*[F.col(c).alias(f"{key}_{c}") for c in ("product_key", "alone", "id")])
    pairs = counts.filter("a <> b").join(side("a"), F.col("a") == F.col("a_product_key")).join(
        side("b"), F.col("b") == F.col("b_product_key"))
    ordered = F.col("a_id") < F.col("b_id")
    lift = F.col("n").cast("double") * total / (F.col("a_alone").cast("double") * F.col("b_alone"))
    return pairs.select(
        F.least("a_id", "b_id").alias("product_a"), F.greatest("a_id", "b_id").alias("product_b"),
        F.col("n").alias("baskets_together"),
        F.when(ordered, F.col("a_alone")).otherwise(F.col("b_alone")).alias("baskets_a"),
        F.when(ordered, F.col("b_alone")).otherwise(F.col("a_alone")).alias("baskets_b"), lift.alias("lift"))


def sales_cube(star: Star, countries: DataFrame) -> DataFrame:
    """Sales, units, revenue and distinct buyers at every level of the store
    geography (total to city) combined with every level of the calendar (total
    to month). A store's country that ``countries`` does not name is in the
    region 'Unknown'.

    Sales, units and revenue are summed per store and month, then per level. Buyers
    do not add up, so each customer's visits (the months in which they bought at a
    store) are gathered, which are never more than stores x months, and turned into
    the groups of every level that the customer belongs to, each once. Only counts
    per group leave the tasks that do so.
    """
    regions = countries.groupBy(F.col("country_name").alias("country")).agg(
        F.min_by(F.struct("country_region", "country_subregion"), "country_id").alias("place"))
    stores = star.dim_location.select("location_key", "country", "city").join(regions, "country", "left").select(
        "location_key", "country", "city",
        *[F.when(F.col("place").isNull(), "Unknown").otherwise(F.col(f"place.country_{c}")).alias(c)
          for c in ("region", "subregion")])
    # A place of any level is known by the smallest key among its stores.
    places = [f"{c}_key" for c in GEO_LEVELS]
    stores = stores.withColumns({
        name: F.min("location_key").over(Window.partitionBy(*GEO_LEVELS[:n])) for n, name in enumerate(places, 1)})
    day = F.col("sale_timestamp")
    sales = star.fact.select(
        "location_key", "customer_key", "quantity", "total_amount", F.year(day).alias("year_number"),
        F.quarter(day).alias("quarter_number"), F.month(day).alias("month_number"))

    def level(names: list[str], columns: list[str]):
        found = F.lit("total")
        for name, column in zip(names, columns, strict=True):
            found = F.when(F.grouping(column) == 0, name).otherwise(found)
        return found

    sets = [[*GEO_LEVELS[:g], *TIME_LEVELS[:t]] for g in range(len(GEO_LEVELS) + 1) for t in range(len(TIME_LEVELS) + 1)]
    sums = sales.groupBy("location_key", *TIME_LEVELS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"), F.sum("total_amount").alias("amount"),
    ).join(stores, "location_key").groupingSets([[F.col(c) for c in s] for s in sets], *GEO_LEVELS, *TIME_LEVELS).agg(
        level(GEO_LEVELS, GEO_LEVELS).alias("geo_level"), level(["year", "quarter", "month"], TIME_LEVELS).alias("time_level"),
        F.sum("n").alias("transactions"), F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"), *[F.min(p).alias(p) for p in places])

    # A group is known by one number, made of its place and its period. ``row`` looks up a column by name.
    def place(row, depth: int):
        return row(places[depth - 1]) * 5 + depth if depth else F.lit(0).cast("long")

    def period(row, depth: int):
        year = row("year_number") * 1000
        return [F.lit(0), year, year + row("quarter_number") * 100, year + row("month_number")][depth]

    def groups(geo: int, time: int):
        return F.array_distinct(F.transform(
            "visits", lambda visit: place(visit.getField, geo) * 100_000_000 + period(visit.getField, time)))

    visits = sales.filter("customer_key IS NOT NULL").join(stores, "location_key").groupBy("customer_key").agg(
        F.collect_set(F.struct(*places, *TIME_LEVELS)).alias("visits"))
    per_customer = F.flatten(F.array(*[
        groups(g, t) for g in range(len(GEO_LEVELS) + 1) for t in range(len(TIME_LEVELS) + 1)]))
    buyers = visits.select(F.explode(per_customer).alias("group")).groupBy("group").agg(F.count(F.lit(1)).alias("buyers"))

    own_place = F.coalesce(*[F.when(F.col("geo_level") == c, place(F.col, g)) for g, c in enumerate(GEO_LEVELS, 1)], place(F.col, 0))
    own_period = F.coalesce(*[period(F.col, t) for t in (3, 2, 1, 0)])
    return sums.withColumn("group", own_place * 100_000_000 + own_period).join(buyers, "group", "left").select(
        "geo_level", *GEO_LEVELS, "time_level", *TIME_LEVELS, "transactions", "units_sold", "revenue",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"))


def period_change(star: Star, as_of: dt.date = dt.date(2024, 12, 31), days: int = 30) -> DataFrame:
    """Sales and revenue per product and store from ``days`` before ``as_of`` to
    ``as_of``, both included, against equally many days directly before, and
    the day with most sales (then the higher revenue, then the earlier day)."""
    start = as_of - dt.timedelta(days=days)
    daily = star.daily_sales(start - dt.timedelta(days=days + 1), as_of)
    current = F.col("sale_date") >= F.lit(start)
    money = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("total_revenue"))), F.lit(0)).cast("decimal(22,2)")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("number_of_sales"))), F.lit(0)).cast("bigint")
    rank = F.struct("number_of_sales", "total_revenue", (-F.unix_date("sale_date")).alias("earlier"), "sale_date")
    pairs = daily.groupBy("product_key", "location_key").agg(
        count(current).alias("number_of_sales"), money(current).alias("revenue"),
        count(~current).alias("previous_sales"), money(~current).alias("previous_revenue"),
        F.max(F.when(current, rank)).alias("peak"))
    return star.with_natural_ids(pairs).select(
        "product_id", "product_name", "location_id", "location_name", "number_of_sales", "revenue",
        "previous_sales", "previous_revenue",
        (F.col("revenue") - F.col("previous_revenue")).cast("decimal(23,2)").alias("revenue_change"),
        F.col("peak.sale_date").alias("peak_date"))


def product_picker(star: Star) -> DataFrame:
    """Products to choose from, by name."""
    return star.product_ids().select("product_id", "product_name").orderBy("product_name", "product_id")


def store_picker(star: Star) -> DataFrame:
    """Stores to choose from, by country and city."""
    return star.location_ids().select("location_id", "location_name", "city", "country").orderBy(
        "country", "city", "location_name", "location_id")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB): what each report returns.
_CUSTOMER_SALES = f"SELECT * FROM ({FACT_ROWS}) f WHERE customer_id IN (SELECT customer_id FROM shoppers)"

CUSTOMER_COHORTS_SQL = f"""WITH s AS (SELECT *, date_trunc('month', sale_date)::DATE AS m FROM ({_CUSTOMER_SALES}) t),
c AS (SELECT customer_id, min(m) AS cohort_month FROM s GROUP BY 1),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS buyers,
       CAST((20000 * count(DISTINCT customer_id) + cohort_size) // (2 * cohort_size) / 10000.0 AS DECIMAL(5,4)) AS retention,
       sum(total_amount) AS revenue
FROM s JOIN c USING (customer_id) JOIN z USING (cohort_month) GROUP BY cohort_month, m, cohort_size"""

PRODUCT_AFFINITY_SQL = f"""WITH b AS (SELECT DISTINCT customer_id, sale_date, product_id FROM ({_CUSTOMER_SALES}) t),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets_together
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.sale_date = y.sale_date AND x.product_id < y.product_id
      GROUP BY 1, 2)
SELECT product_a, product_b, baskets_together, na.n AS baskets_a, nb.n AS baskets_b,
       baskets_together::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT customer_id, sale_date FROM b) q)
       / (na.n::DOUBLE * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b"""

SALES_CUBE_SQL = f"""WITH s AS (
  SELECT f.*, l.country, l.city, year(sale_date) AS y, quarter(sale_date) AS q, month(sale_date) AS m,
         CASE WHEN c.country_id IS NULL THEN 'Unknown' ELSE c.country_region END AS region,
         CASE WHEN c.country_id IS NULL THEN 'Unknown' ELSE c.country_subregion END AS subregion,
         CASE WHEN customer_id IN (SELECT customer_id FROM shoppers) THEN customer_id END AS buyer
  FROM ({FACT_ROWS}) f JOIN stores l USING (location_id)
  LEFT JOIN (SELECT * FROM countries WHERE country_id IN (SELECT min(country_id) FROM countries GROUP BY country_name)) c
    ON c.country_name = l.country)
SELECT CASE grouping(region, subregion, country, city) WHEN 15 THEN 'total' WHEN 7 THEN 'region' WHEN 3 THEN 'subregion'
       WHEN 1 THEN 'country' ELSE 'city' END AS geo_level, region, subregion, country, city,
       CASE grouping(y, q, m) WHEN 7 THEN 'total' WHEN 3 THEN 'year' WHEN 1 THEN 'quarter' ELSE 'month' END AS time_level,
       y, q, m, count(*), sum(quantity), sum(total_amount), count(DISTINCT buyer)
FROM s GROUP BY ROLLUP (region, subregion, country, city), ROLLUP (y, q, m) HAVING count(*) > 0"""

PERIOD_CHANGE_SQL = f"""WITH d AS (
  SELECT product_id, location_id, sale_date, sale_date >= DATE '2024-12-01' AS cur, count(*) AS n, sum(total_amount) AS r
  FROM ({FACT_ROWS}) f WHERE sale_date BETWEEN DATE '2024-10-31' AND DATE '2024-12-31' GROUP BY 1, 2, 3)
SELECT product_id, product_name, location_id, location_name, coalesce(sum(n) FILTER (cur), 0),
       coalesce(sum(r) FILTER (cur), 0), coalesce(sum(n) FILTER (NOT cur), 0), coalesce(sum(r) FILTER (NOT cur), 0),
       coalesce(sum(r) FILTER (cur), 0) - coalesce(sum(r) FILTER (NOT cur), 0),
       first(sale_date ORDER BY n DESC, r DESC, sale_date) FILTER (cur)
FROM d JOIN products USING (product_id) JOIN stores USING (location_id) GROUP BY 1, 2, 3, 4"""
