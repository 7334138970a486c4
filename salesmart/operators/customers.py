"""Customers over time: who they were at a sale, who registered twice, how many a
store reached, and in which spells they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.joins import left_join_nullable_key
from salesmart.functions.reference_sql import FACT_ROWS
from salesmart.functions.text import full_name
from salesmart.operators.components import connected_components

#: Registers of a sketch are 2 to this power; its error is about 1.3 %.
SKETCH_SIZE = 12


def fact_rows(purchases: DataFrame, products: DataFrame, stores: DataFrame, *columns: str) -> DataFrame:
    """The distinct sales with a time, a known product and a known store."""
    sales = purchases.filter("sale_timestamp IS NOT NULL").join(
        products.select("product_id"), "product_id", "left_semi").join(stores.select("location_id"), "location_id", "left_semi")
    return sales.select("sale_id", "sale_timestamp", *columns).dropDuplicates(["sale_id"])


def sales_with_buyer_version(purchases: DataFrame, products: DataFrame, stores: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every sale with its buyer as registered at that time. Guests and unknown
    buyers have no buyer columns.

    A version holds from its ``updated_at`` until the next one, the first one also for
    all time before. The versions are few beside the sales, and each sale meets only
    those of its own buyer; a buyer with very many sales is split by the planner.
    """
    versions = shoppers.filter("customer_id IS NOT NULL").dropDuplicates(["customer_id", "updated_at"])
    of_buyer = Window.partitionBy("customer_id").orderBy("updated_at")
    versions = versions.select(
        "customer_id", F.col("customer_id").alias("registered_id"),
        full_name("first_name", "last_name").alias("buyer_name"), F.col("email").alias("buyer_email"),
        F.col("phone").alias("buyer_phone"), F.col("updated_at").alias("version_from"),
        F.lead("updated_at").over(of_buyer).alias("version_to"), (F.row_number().over(of_buyer) == 1).alias("is_first"))
    at = F.col("sale_timestamp")
    valid = (F.col("is_first") | (at >= F.col("version_from"))) & (F.col("version_to").isNull() | (at < F.col("version_to")))
    sales = fact_rows(purchases, products, stores, "total_amount", "customer_id")
    return left_join_nullable_key(sales, versions, "customer_id", condition=valid).select(
        "sale_id", "sale_timestamp", "total_amount", F.col("registered_id").alias("customer_id"), "buyer_name", "buyer_email",
        "buyer_phone", "version_from", F.when(F.col("registered_id").isNotNull(), F.col("version_to").isNull()).alias("is_current"))


def matching_registrations(registrations: DataFrame) -> DataFrame:
    """``registration_id, group_id`` for people who registered more than once.

    ``registrations`` holds ``registration_id``, ``first_name``, ``last_name``, ``email``
    and ``phone``. Two of them are of one person if they share the e-mail address or the
    phone number and the first name, and their last names are equal once at most one
    letter is left out of each. Letter case and outer spaces don't matter; a missing or
    empty value matches nothing.

    Each registration is filed under all forms of its last name, so those that match
    meet under an equal key and no two are ever compared. However many share a key,
    each is linked to the first of them only.
    """
    plain = lambda name: F.nullif(F.lower(F.trim(name)), F.lit(""))
    last = plain("last_name")
    forms = F.array_distinct(F.concat(F.array(last), F.transform(
        F.sequence(F.lit(1), F.length(last)), lambda i: F.concat(F.substring(last, F.lit(1), i - 1), F.substring(last, i + 1, F.length(last))))))
    contacts = F.array_compact(F.array(*(
        F.when(plain(c).isNotNull(), F.struct(F.lit(c).alias("kind"), plain(c).alias("value"))) for c in ("email", "phone"))))
    filed = (
        registrations.filter(last.isNotNull())
        .select("registration_id", plain("first_name").alias("first"), contacts.alias("contacts"), forms.alias("forms"))
        .filter("first IS NOT NULL")
        .select("registration_id", "first", "forms", F.explode("contacts").alias("contact"))
        .select("registration_id", "first", "contact", F.explode("forms").alias("form"))
        .select("registration_id", F.struct("first", "contact", "form").alias("key"))
    )
    least = filed.groupBy("key").agg(F.min("registration_id").alias("b"), F.max("registration_id").alias("last")).filter("b < last")
    links = filed.join(least, "key").filter("registration_id <> b").select(F.col("registration_id").alias("a"), "b").distinct()
    return connected_components(links).select(F.col("node").alias("registration_id"), F.col("component").alias("group_id"))


def daily_buyers(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """``location_id, sale_date, buyers``: a sketch of the distinct customers of each
    store and day. Sketches of several days can be merged, and repeated sales or
    customers change nothing."""
    return purchases.filter("sale_timestamp IS NOT NULL AND customer_id IS NOT NULL").join(
        stores.select("location_id"), "location_id", "left_semi"
    ).groupBy("location_id", F.to_date("sale_timestamp").alias("sale_date")).agg(
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers"))


def buyers_between(summaries: DataFrame, start, end) -> DataFrame:
    """``location_id, buyers``: estimated distinct customers of each store from
    ``start`` to ``end``, both included, from the summaries alone."""
    return summaries.filter(F.col("sale_date").between(F.lit(start), F.lit(end))).groupBy("location_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))


def buyers_in_periods(summaries: DataFrame, lengths: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """For each store and day with a summary: ``buyers_<n>``, the estimated distinct
    customers of the ``n`` days that end then.

    Merging a day twice changes nothing, so two overlapping stretches of 2, 4, 8 ...
    days cover any period. Each stretch is made of two of half its length, and a
    store's calendar is all that one task holds.
    """
    ends = summaries.groupBy("location_id").agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    calendar = ends.select("location_id", F.explode(F.sequence("first", "last")).alias("sale_date"))
    store = Window.partitionBy("location_id").orderBy("sale_date")

    def merged(column: str, days: int) -> Column:
        earlier = F.lag(column, days).over(store)
        return F.coalesce(F.hll_union(column, earlier), F.col(column), earlier)

    rows, size = calendar.join(summaries, ["location_id", "sale_date"], "left").withColumn("days_1", F.col("buyers")), 1
    for length in sorted(lengths):
        while 2 * size <= length:
            rows, size = rows.withColumn(f"days_{2 * size}", merged(f"days_{size}", size)), 2 * size
        rows = rows.withColumn(f"buyers_{length}", F.hll_sketch_estimate(merged(f"days_{size}", length - size)))
    return rows.filter("buyers IS NOT NULL").select(
        "location_id", F.col("sale_date").alias("end_date"), *(f"buyers_{n}" for n in lengths))


def buying_spells(purchases: DataFrame, products: DataFrame, stores: DataFrame, shoppers: DataFrame, days: int = 14) -> DataFrame:
    """Each registered customer's sales in spells, separated by breaks of ``days``
    times 24 hours or more.

    Sales of one day always belong together, so they are summed first, and no
    customer has more rows than the calendar has days.
    """
    if days < 1:
        raise ValueError("a break lasts at least one day")
    sales = fact_rows(purchases, products, stores, "total_amount", "customer_id").join(
        shoppers.select("customer_id"), "customer_id", "left_semi")
    totals = [F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"),
              F.sum("number_of_sales").alias("number_of_sales"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")]
    daily = sales.select(
        "customer_id", F.to_date("sale_timestamp").alias("day"), F.col("sale_timestamp").alias("first_sale"),
        F.col("sale_timestamp").alias("last_sale"), F.lit(1).alias("number_of_sales"), F.col("total_amount").alias("revenue"),
    ).groupBy("customer_id", "day").agg(*totals)
    history = Window.partitionBy("customer_id").orderBy("day")
    pause = F.lag("last_sale").over(history) + F.make_dt_interval(F.lit(days))
    starts = F.when(pause.isNull() | (F.col("first_sale") >= pause), 1).otherwise(0)
    numbered = daily.withColumn("starts", starts).withColumn("spell_number", F.sum("starts").over(history).cast("int"))
    return numbered.groupBy("customer_id", "spell_number").agg(*totals)


# ------------------------------------------------------------------------
# Reference SQL (DuckDB).
SALES_WITH_BUYER_VERSION_SQL = f"""WITH v AS (
  SELECT *, lead(updated_at) OVER w AS until, row_number() OVER w = 1 AS is_first
  FROM (SELECT DISTINCT * FROM shoppers WHERE customer_id IS NOT NULL) s WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at))
SELECT f.sale_id, f.sale_timestamp, f.total_amount, v.customer_id, first_name || ' ' || last_name, email, phone, updated_at,
       CASE WHEN v.customer_id IS NOT NULL THEN until IS NULL END
FROM ({FACT_ROWS}) f LEFT JOIN v ON v.customer_id = f.customer_id
  AND (is_first OR f.sale_timestamp >= updated_at) AND (until IS NULL OR f.sale_timestamp < until)"""

BUYERS_IN_PERIOD_SQL = """WITH s AS (
  SELECT DISTINCT location_id, CAST(sale_timestamp AS DATE) AS d, customer_id FROM purchases
  WHERE sale_timestamp IS NOT NULL AND customer_id IS NOT NULL AND location_id IN (SELECT location_id FROM stores)),
e AS (SELECT DISTINCT location_id, d FROM s)
SELECT e.location_id, e.d, count(DISTINCT customer_id) FILTER (s.d > e.d - 7), count(DISTINCT customer_id) FILTER (s.d > e.d - 30),
       count(DISTINCT customer_id)
FROM e JOIN s ON s.location_id = e.location_id AND s.d BETWEEN e.d - 364 AND e.d GROUP BY 1, 2"""

BUYING_SPELLS_SQL = f"""WITH f AS (SELECT * FROM ({FACT_ROWS}) r WHERE customer_id IN (SELECT customer_id FROM shoppers)),
g AS (SELECT *, coalesce(sale_timestamp >= lag(sale_timestamp) OVER w + INTERVAL 336 HOUR, true) AS starts
      FROM f WINDOW w AS (PARTITION BY customer_id ORDER BY sale_timestamp, sale_id)),
n AS (SELECT *, CAST(sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY sale_timestamp, sale_id) AS INTEGER) AS spell FROM g)
SELECT customer_id, spell, min(sale_timestamp), max(sale_timestamp), count(*), sum(total_amount) FROM n GROUP BY 1, 2"""
