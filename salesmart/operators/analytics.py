"""Sales analytics on the normalized model and on the star schema.

The two models differ only in how they select sale rows; each aggregation is
written once and fed from either selector. All aggregations run on ids first
(partial aggregation on the map side, so a hot product or store costs one row
per task in the shuffle) and join the small label tables afterwards; only the
queries that by definition group by names join labels first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import dates
from salesmart.functions.numeric import exact_mean
from salesmart.functions.reference_sql import (
    CURRENT_SHOPPERS, FACT_ROWS, KNOWN_SALES, NORMALIZED_PERIOD, WHOLE_DAYS_PERIOD, mean_int, mean_money, rhu,
)
from salesmart.functions.text import full_name, matches_ignoring_case_accents
from salesmart.operators.mart import current_shoppers
from salesmart.operators.star import Star

PAIR = ["product_id", "location_id"]
PRODUCT_LABELS = ["product_id", "product_name", "category", "brand"]
STORE_LABELS = ["location_id", "location_name", "city", "country"]
SALE_COLUMNS = ["sale_id", "sale_timestamp", "quantity", "unit_price", "total_amount",
                "customer_id", "product_id", "location_id"]


# --------------------------------------------------------------- selectors
def known_sales(purchases: DataFrame, products: DataFrame, stores: DataFrame,
                columns: list[str] | None = None) -> DataFrame:
    """Distinct sales whose product and store exist: repeated rows are exact
    copies and count once.

    The catalogue semi-joins run first (broadcast when the planner's size
    statistics allow), then one hash shuffle removes copies. Copies are
    identical rows, so a ``distinct`` over just the needed columns removes
    them and the shuffle carries nothing else; the rows include ``sale_id``,
    which is close to unique, so the shuffle is even whatever the skew of
    products or stores.
    """
    cols = columns or SALE_COLUMNS
    rows = (
        purchases.select(*cols)
        .join(products.select("product_id"), "product_id", "left_semi")
        .join(stores.select("location_id"), "location_id", "left_semi")
    )
    return rows.distinct()


def normalized_sales(purchases: DataFrame, products: DataFrame, stores: DataFrame,
                     start=None, end=None, product_id=None, location_id=None,
                     whole_days: bool = False) -> DataFrame:
    """Distinct known sales in a period. Without ``whole_days`` the end day
    counts only at midnight, as comparing a timestamp with a bare date does;
    NULL timestamps never qualify. The filters reach the Parquet scan."""
    start_d, end_d = dates.check_period(start, end)
    rows = purchases.filter(dates.timestamp_in_period(F.col("sale_timestamp"), start_d, end_d, whole_days))
    if product_id is not None:
        rows = rows.filter(F.col("product_id") == F.lit(product_id))
    if location_id is not None:
        rows = rows.filter(F.col("location_id") == F.lit(location_id))
    return known_sales(rows, products, stores,
                       ["sale_id", "sale_timestamp", "quantity", "total_amount", "product_id", "location_id"])


def star_sales(star: Star, start=None, end=None, product_id=None, location_id=None) -> DataFrame:
    """Fact rows of a period over whole days, keyed by surrogate keys."""
    return star.sales(start, end, product_id, location_id)


# ------------------------------------------------------ shared aggregations
def _summary_aggs(ts: str = "sale_timestamp") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("number_of_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_sale_amount"),
        F.min("total_amount").alias("min_sale_amount"),
        F.max("total_amount").alias("max_sale_amount"),
        F.min(ts).alias("first_sale_date"),
        F.max(ts).alias("last_sale_date"),
    ]


SUMMARY_COLUMNS = [
    "product_id", "product_name", "category", "brand", "location_id", "location_name", "city",
    "country", "number_of_sales", "total_quantity_sold", "total_revenue", "avg_sale_amount",
    "min_sale_amount", "max_sale_amount", "first_sale_date", "last_sale_date",
]
DAILY_COLUMNS = ["product_id", "product_name", "location_id", "location_name", "sale_date",
                 "number_of_sales", "total_quantity", "daily_revenue"]
STATS_COLUMNS = ["product_id", "location_id", "total_sales", "days_with_sales",
                 "avg_daily_sales", "max_daily_sales", "total_transactions"]


def _daily(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, F.to_date("sale_timestamp").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("number_of_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_amount").alias("daily_revenue"),
    )


def _peak(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Per pair, the day with most sales; higher revenue, then the earlier
    date, break ties. One aggregate: ``max`` of a struct compares its fields
    in order, and the negated day number makes earlier dates larger."""
    ranked = F.struct(
        F.col("number_of_sales"), F.col("daily_revenue"), (-F.unix_date("sale_date")).alias("earlier"),
        F.col("sale_date"), F.col("total_quantity"),
    )
    return daily.groupBy(*keys).agg(F.max(ranked).alias("p")).select(
        *keys, "p.sale_date", "p.number_of_sales", "p.total_quantity", "p.daily_revenue"
    )


def _stats(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Days with sales, mean and maximum sales per such day, total sales.
    ``total_sales`` repeats the day count, the name the dashboard shows it
    under; ``total_transactions`` is the real number of sales."""
    return daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.count(F.lit(1)).alias("days_with_sales"),
        F.avg(F.col("number_of_sales").cast("decimal(10,0)")).alias("avg_daily_sales"),
        F.max("number_of_sales").alias("max_daily_sales"),
        F.sum("number_of_sales").cast("bigint").alias("total_transactions"),
    )


def _labels(products: DataFrame, stores: DataFrame):
    return products.select(*PRODUCT_LABELS), stores.select(*STORE_LABELS)


# ----------------------------------------------------- normalized queries
def sales_summary(purchases, products, stores, start=None, end=None, product_id=None,
                  location_id=None, whole_days=False) -> DataFrame:
    """Query 1: per product and store, count, units, revenue, exact average,
    smallest and largest sale, first and last sale time in a period."""
    rows = normalized_sales(purchases, products, stores, start, end, product_id, location_id, whole_days)
    agg = rows.groupBy(*PAIR).agg(*_summary_aggs())
    p, s = _labels(products, stores)
    return agg.join(p, "product_id").join(s, "location_id").select(*SUMMARY_COLUMNS)


def daily_sales(purchases, products, stores, start=None, end=None, product_id=None,
                location_id=None, whole_days=False) -> DataFrame:
    """Per product, store and wall-clock day: sales, units and revenue."""
    rows = normalized_sales(purchases, products, stores, start, end, product_id, location_id, whole_days)
    return _with_short_labels(_daily(rows, PAIR), products, stores)


def _with_short_labels(by_pair: DataFrame, products, stores) -> DataFrame:
    return (
        by_pair.join(products.select("product_id", "product_name"), "product_id")
        .join(stores.select("location_id", "location_name"), "location_id")
        .select(*DAILY_COLUMNS)
    )


def peak_day(purchases, products, stores, start=None, end=None, product_id=None,
             location_id=None, whole_days=False) -> DataFrame:
    """Query 2: per product and store, the day with the most sales."""
    rows = normalized_sales(purchases, products, stores, start, end, product_id, location_id, whole_days)
    return _with_short_labels(_peak(_daily(rows, PAIR), PAIR), products, stores)


def daily_stats(purchases, products, stores, start=None, end=None, product_id=None,
                location_id=None, whole_days=False) -> DataFrame:
    """Query 2's statistics per product and store over days with sales."""
    rows = normalized_sales(purchases, products, stores, start, end, product_id, location_id, whole_days)
    return _stats(_daily(rows, PAIR), PAIR).select(*STATS_COLUMNS)


# ----------------------------------------------------------- star queries
STAR_PAIR = ["product_key", "location_key"]


def _from_days(days: DataFrame, keys: list) -> DataFrame:
    """Query 1's measures from per-day rows: sums of the day sums, the
    smallest and largest day extremes, and the exact mean of the amounts
    (total revenue over total sales, rounded once)."""
    return days.groupBy(*keys).agg(
        F.sum("number_of_sales").cast("bigint").alias("number_of_sales"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
        exact_mean(F.sum("total_revenue"), F.sum("number_of_sales"), 6, 16).alias("avg_sale_amount"),
        F.min("min_sale_amount").alias("min_sale_amount"),
        F.max("max_sale_amount").alias("max_sale_amount"),
        F.min("first_sale").alias("first_sale_date"),
        F.max("last_sale").alias("last_sale_date"),
    )


def sales_summary_star(star: Star, start=None, end=None, product_id=None, location_id=None) -> DataFrame:
    """Query 1 on the star, over whole days; natural ids in and out. Reads the
    daily aggregate, whose size does not grow with the number of sales."""
    agg = _from_days(star.daily_sales(start, end, product_id, location_id), STAR_PAIR)
    return star.with_natural_ids(agg).select(*SUMMARY_COLUMNS)


def _star_daily(star: Star, start, end, product_id, location_id) -> DataFrame:
    return star.daily_sales(start, end, product_id, location_id).select(
        *STAR_PAIR, "sale_date", "number_of_sales", "total_quantity",
        F.col("total_revenue").alias("daily_revenue"))


def daily_sales_star(star: Star, start=None, end=None, product_id=None, location_id=None) -> DataFrame:
    """The daily series on the star."""
    return star.with_natural_ids(_star_daily(star, start, end, product_id, location_id)).select(*DAILY_COLUMNS)


def peak_day_star(star: Star, start=None, end=None, product_id=None, location_id=None) -> DataFrame:
    """Query 2 on the star, over whole days."""
    peak = _peak(_star_daily(star, start, end, product_id, location_id), STAR_PAIR)
    return star.with_natural_ids(peak).select(*DAILY_COLUMNS)


def daily_stats_star(star: Star, start=None, end=None, product_id=None, location_id=None) -> DataFrame:
    """Query 2's statistics on the star, over whole days."""
    stats = _stats(_star_daily(star, start, end, product_id, location_id), STAR_PAIR)
    return star.with_natural_ids(stats).select(*STATS_COLUMNS)


def pair_report(star: Star, start=None, end=None, product_id=None, location_id=None) -> DataFrame:
    """Summary, peak day and daily statistics of every pair in one row, from
    one pass over the fact: the daily series is aggregated once more per pair."""
    daily = _star_daily(star, start, end, product_id, location_id)
    ranked = F.struct(
        F.col("number_of_sales"), F.col("daily_revenue"), (-F.unix_date("sale_date")).alias("earlier"),
        F.col("sale_date"),
    )
    per_pair = daily.groupBy(*STAR_PAIR).agg(
        F.sum("number_of_sales").cast("bigint").alias("number_of_sales"),
        F.sum("daily_revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.max(ranked).alias("p"),
        F.count(F.lit(1)).alias("days_with_sales"),
        F.avg(F.col("number_of_sales").cast("decimal(10,0)")).alias("avg_daily_sales"),
    )
    return star.with_natural_ids(per_pair).select(
        "product_id", "location_id", "number_of_sales", "total_revenue",
        F.col("p.sale_date").alias("peak_date"),
        F.col("p.number_of_sales").alias("peak_day_sales"),
        F.col("p.daily_revenue").alias("peak_day_revenue"),
        "days_with_sales", "avg_daily_sales",
    )


# ------------------------------------------------------- monthly history
MONTHLY_COLUMNS = ["year_number", "month_number", "month_name", "num_transactions", "total_units_sold",
                   "total_revenue", "avg_transaction_value", "avg_quantity_per_transaction"]


def _product_or_first(star: Star, product_id) -> DataFrame:
    """The dimension row of ``product_id``, or of the smallest id when None."""
    dim = star.dim_product
    if product_id is not None:
        return dim.filter(F.col("product_id_nk") == F.lit(product_id))
    first = dim.agg(F.min("product_id_nk").alias("product_id_nk"))
    return dim.join(first, "product_id_nk")


def _monthly(star: Star, product_id) -> DataFrame:
    days = Star.restrict(star.daily_sales(all_time=True), _product_or_first(star, product_id), "product_key")
    calendar = star.dim_date.select("date_key", "year_number", "month_number", "month_name")
    return (
        days.join(calendar, "date_key")
        .groupBy("product_key", "year_number", "month_number", "month_name")
        .agg(
            F.sum("number_of_sales").cast("bigint").alias("num_transactions"),
            F.sum("total_quantity").cast("bigint").alias("total_units_sold"),
            F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
            exact_mean(F.sum("total_revenue"), F.sum("number_of_sales"), 2, 13).alias("avg_transaction_value"),
            exact_mean(F.sum("total_quantity"), F.sum("number_of_sales"), 1, 12)
            .alias("avg_quantity_per_transaction"),
        )
    )


def monthly_product_sales(star: Star, product_id=None) -> DataFrame:
    """One product's sales per calendar month, all time: transactions, units,
    revenue, mean sale value (2 places) and mean quantity (1 place)."""
    return _monthly(star, product_id).select(*MONTHLY_COLUMNS).orderBy("year_number", "month_number")


def monthly_product_insights(star: Star, product_id=None) -> DataFrame:
    """Headline figures over one product's monthly history: totals, months
    with sales, the best month by revenue (earliest wins a tie) and mean
    monthly revenue and transactions."""
    best = F.struct(F.col("total_revenue"), (-(F.col("year_number") * 100 + F.col("month_number"))).alias("o"))
    summary = _monthly(star, product_id).groupBy("product_key").agg(
        F.sum("num_transactions").cast("bigint").alias("total_transactions"),
        F.sum("total_units_sold").cast("bigint").alias("total_units"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("months_with_sales"),
        F.max_by(F.struct("year_number", "month_name", "total_revenue"), best).alias("b"),
    )
    product = star.dim_product.select("product_key", F.col("product_id_nk").alias("product_id"), "product_name")
    return summary.join(product, "product_key").select(
        "product_id", "product_name", "total_transactions", "total_units", "total_revenue",
        "months_with_sales",
        F.col("b.year_number").alias("best_year"),
        F.col("b.month_name").alias("best_month_name"),
        F.col("b.total_revenue").cast("decimal(22,2)").alias("best_month_revenue"),
        exact_mean(F.col("total_revenue"), F.col("months_with_sales"), 2, 24).alias("avg_monthly_revenue"),
        exact_mean(F.col("total_transactions"), F.col("months_with_sales"), 1, 21).alias("avg_monthly_transactions"),
    )


# ----------------------------------------------------------- reports
def top_sales(star: Star, product_name: str, city: str, country: str | None = None,
              limit: int = 10) -> DataFrame:
    """Sales of a product found by name in a city (optionally one country):
    one row per stored product name, city and country, by revenue. Names
    match ignoring case and accents; namesake products merge."""
    products = star.dim_product.filter(matches_ignoring_case_accents("product_name", product_name))
    stores = star.dim_location.filter(matches_ignoring_case_accents("city", city))
    if country is not None:
        stores = stores.filter(matches_ignoring_case_accents("country", country))
    days = star.daily_sales(all_time=True)
    rows = (
        Star.restrict(Star.restrict(days, products, "product_key"), stores, "location_key")
        .join(products.select("product_key", "product_name"), "product_key")
        .join(stores.select("location_key", "city", "country"), "location_key")
    )
    return (
        rows.groupBy("product_name", "city", "country")
        .agg(
            F.sum("number_of_sales").cast("bigint").alias("num_transactions"),
            F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
            F.sum("total_quantity").cast("bigint").alias("total_units"),
            exact_mean(F.sum("total_revenue"), F.sum("number_of_sales"), 2, 13).alias("avg_transaction_value"),
            exact_mean(F.sum("total_quantity"), F.sum("number_of_sales"), 2, 13)
            .alias("avg_quantity_per_transaction"),
        )
        .orderBy(F.col("total_revenue").desc(), "country", "product_name", "city")
        .limit(limit)
    )


def top_pairs_by_count(purchases, products, stores, limit: int = 10) -> DataFrame:
    """The pairs with the most sales of all time, by id, with their revenue."""
    rows = known_sales(purchases, products, stores,
                       ["sale_id", "product_id", "location_id", "total_amount"])
    top = (
        rows.groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("sales_count"), F.sum("total_amount").alias("revenue"))
        .orderBy(F.col("sales_count").desc(), "product_id", "location_id")
        .limit(limit)
    )
    return (
        top.join(products.select("product_id", "product_name"), "product_id")
        .join(stores.select("location_id", "location_name"), "location_id")
        .select("product_id", "product_name", "location_id", "location_name", "sales_count", "revenue")
        .orderBy(F.col("sales_count").desc(), "product_id", "location_id")
    )


def top_pairs_by_revenue(purchases, products, stores, limit: int = 10) -> DataFrame:
    """The product-name and store-name pairs with the most revenue of all
    time; namesakes merge. Aggregated by id first, then by name."""
    rows = known_sales(purchases, products, stores,
                       ["sale_id", "product_id", "location_id", "total_amount"])
    by_id = rows.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("r"))
    named = (
        by_id.join(products.select("product_id", "product_name"), "product_id")
        .join(stores.select("location_id", "location_name"), "location_id")
    )
    return (
        named.groupBy("product_name", "location_name")
        .agg(F.sum("n").cast("bigint").alias("num_sales"), F.sum("r").cast("decimal(22,2)").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc(), "product_name", "location_name")
        .limit(limit)
    )


def sample_active_pairs(purchases, products, stores, seed: int = 0, min_sales: int = 3) -> DataFrame:
    """One pair drawn among those with at least ``min_sales`` sales, each with
    equal chance; the draw is a hash of the seed and the pair, so it does not
    depend on partitioning."""
    rows = known_sales(purchases, products, stores, ["sale_id", "product_id", "location_id"])
    eligible = rows.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("sales_count")).filter(
        F.col("sales_count") >= min_sales)
    pick = eligible.orderBy(F.xxhash64(F.lit(int(seed)), "product_id", "location_id"),
                            "product_id", "location_id").limit(1)
    return (
        pick.join(products.select("product_id", "product_name"), "product_id")
        .join(stores.select("location_id", "location_name"), "location_id")
        .select("product_id", "product_name", "location_id", "location_name", "sales_count")
    )


def sales_by_customer(star: Star) -> DataFrame:
    """Transactions, revenue and exact mean sale per customer full name;
    guest sales are left out and namesakes merge. Aggregated per customer key
    first, so the join with the customer dimension sees one row per buyer."""
    per_key = (
        star.fact.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("r"))
    )
    return (
        per_key.join(star.dim_customer.select("customer_key", "full_name"), "customer_key")
        .groupBy("full_name")
        .agg(F.sum("n").cast("bigint").alias("num_transactions"),
             F.sum("r").cast("decimal(22,2)").alias("total_revenue"))
        .withColumn("avg_transaction_value",
                    exact_mean(F.col("total_revenue"), F.col("num_transactions"), 6, 16))
    )


def sales_by_month_product(star: Star) -> DataFrame:
    """Units and revenue per calendar month and product name; ordered by
    year and month number, which is not output."""
    per_key = star.daily_sales(all_time=True).groupBy(F.col("sale_month"), "product_key").agg(
        F.sum("total_quantity").alias("u"), F.sum("total_revenue").alias("r"))
    named = per_key.join(star.dim_product.select("product_key", "product_name"), "product_key")
    year = (F.col("sale_month") / 100).cast("int")
    month = (F.col("sale_month") % 100).cast("int")
    return (
        named.groupBy(year.alias("year_number"), month.alias("month_number"),
                      dates.month_name(F.make_date(year, month, F.lit(1))).alias("month_name"),
                      "product_name")
        .agg(F.sum("u").cast("bigint").alias("units_sold"), F.sum("r").cast("decimal(22,2)").alias("revenue"))
        .orderBy("year_number", "month_number", "product_name")
        .select("year_number", "month_name", "product_name", "units_sold", "revenue")
    )


def sales_by_location(star: Star) -> DataFrame:
    """Transactions and sales value per store country and city, by value."""
    per_key = star.daily_sales(all_time=True).groupBy("location_key").agg(
        F.sum("number_of_sales").alias("n"), F.sum("total_revenue").alias("r"))
    return (
        per_key.join(star.dim_location.select("location_key", "country", "city"), "location_key")
        .groupBy("country", "city")
        .agg(F.sum("n").cast("bigint").alias("transactions"), F.sum("r").cast("decimal(22,2)").alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), "country", "city")
    )


def fact_month_profile(star: Star) -> DataFrame:
    """Rows, units and revenue per stored month partition of the fact, with
    each month's share of all rows: a balance check before heavy reports."""
    per_month = star.daily_sales(all_time=True).groupBy(F.col("sale_month")).agg(
        F.sum("number_of_sales").cast("bigint").alias("fact_rows"),
        F.sum("total_quantity").cast("bigint").alias("units"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("revenue"),
    )
    # One row per calendar month: a window over all of them stays small.
    everything = F.sum("fact_rows").over(Window.partitionBy())
    return per_month.select(
        "sale_month", "fact_rows", "units", "revenue",
        F.round(F.col("fact_rows").cast("decimal(20,0)") / everything.cast("decimal(20,0)"), 6)
        .cast("decimal(7,6)").alias("row_share"),
    ).orderBy("sale_month")


def sales_details(purchases, products, stores, shoppers) -> DataFrame:
    """Every distinct known sale with customer, product and store labels.
    Guests and unknown customers keep NULL customer fields. The customer join
    is a shuffle join on ``customer_id`` with guests spread over reducers."""
    from salesmart.functions.joins import left_join_nullable_key

    sales = known_sales(purchases, products, stores)
    customers = current_shoppers(shoppers).select(
        F.col("customer_id").alias("customer_id"),
        F.col("customer_id").alias("matched_customer_id"),
        full_name("first_name", "last_name").alias("customer_name"),
        F.col("email").alias("customer_email"),
    )
    joined = left_join_nullable_key(sales, customers, "customer_id")
    p = products.select("product_id", "product_name", F.col("category").alias("product_category"),
                        F.col("brand").alias("product_brand"))
    s = stores.select("location_id", "location_name", "city", "country")
    return joined.join(p, "product_id").join(s, "location_id").select(
        "sale_id", "sale_timestamp", "quantity", "unit_price", "total_amount",
        F.col("matched_customer_id").alias("customer_id"), "customer_name", "customer_email",
        "product_id", "product_name", "product_category", "product_brand",
        "location_id", "location_name", "city", "country",
    )


# ------------------------------------------------------- approximations
def approx_distinct_buyers(purchases, stores, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct registered buyers per store and month (HyperLogLog++
    sketches, merged across tasks) next to the exact number of sales. An
    estimate above the sale count is impossible, so it is capped there."""
    rows = (
        purchases.filter(F.col("sale_timestamp").isNotNull() & F.col("customer_id").isNotNull())
        .select("sale_id", "sale_timestamp", "customer_id", "location_id")
        .join(stores.select("location_id"), "location_id", "left_semi")
        .distinct()
    )
    agg = rows.groupBy(
        "location_id",
        F.year("sale_timestamp").alias("year_number"),
        F.month("sale_timestamp").alias("month_number"),
    ).agg(
        F.approx_count_distinct("customer_id", rsd).alias("est"),
        F.count(F.lit(1)).alias("sales"),
    )
    return agg.select("location_id", "year_number", "month_number",
                      F.least("est", "sales").cast("bigint").alias("buyers"), "sales")


def sale_amount_quantiles(purchases, products, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and the 90th and 99th percentiles of sale amount per product
    category and year. Each is an actual amount of the group whose rank is
    within 1/``accuracy`` of the exact rank (Greenwald-Khanna summaries,
    merged across tasks)."""
    rows = (
        purchases.filter(F.col("sale_timestamp").isNotNull())
        .select("sale_id", "sale_timestamp", "total_amount", "product_id")
        .join(products.select("product_id"), "product_id", "left_semi")
        .distinct()
        .join(products.select("product_id", "category"), "product_id")
    )
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75, 0.9, 0.99], accuracy)
    agg = rows.groupBy("category", F.year("sale_timestamp").alias("year_number")).agg(
        F.count(F.lit(1)).alias("n_sales"), q.alias("q"))
    return agg.select(
        "category", "year_number", "n_sales",
        *[F.col("q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90", "p99"])],
    )


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return with their
# default parameters; the tests compare each query with its statement.

_SUMMARY_SELECT = f"""SELECT a.product_id, p.product_name, p.category, p.brand, a.location_id,
       st.location_name, st.city, st.country, a.n AS number_of_sales,
       CAST(a.q AS BIGINT) AS total_quantity_sold, CAST(a.r AS DECIMAL(22,2)) AS total_revenue,
       {mean_money('a.sc', 'a.n', 6, 16)} AS avg_sale_amount,
       a.mn AS min_sale_amount, a.mx AS max_sale_amount,
       a.f AS first_sale_date, a.l AS last_sale_date
FROM (SELECT product_id, location_id, count(*) AS n, sum(quantity) AS q, sum(total_amount) AS r,
             CAST(sum(total_amount) * 100 AS HUGEINT) AS sc, min(total_amount) AS mn,
             max(total_amount) AS mx, min(sale_timestamp) AS f, max(sale_timestamp) AS l
      FROM s GROUP BY product_id, location_id) a
JOIN products p ON p.product_id = a.product_id
JOIN stores st ON st.location_id = a.location_id"""

SALES_SUMMARY_SQL = f"""WITH s AS (SELECT * FROM ({KNOWN_SALES}) k WHERE {NORMALIZED_PERIOD})
{_SUMMARY_SELECT}"""

SALES_SUMMARY_STAR_SQL = f"""WITH s AS (SELECT * FROM ({FACT_ROWS}) f WHERE {WHOLE_DAYS_PERIOD})
{_SUMMARY_SELECT}"""

_DAILY = """SELECT product_id, location_id, CAST(sale_timestamp AS DATE) AS sale_date,
       count(*) AS number_of_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS daily_revenue
FROM s GROUP BY product_id, location_id, CAST(sale_timestamp AS DATE)"""

_DAILY_SELECT = """SELECT d.product_id, p.product_name, d.location_id, st.location_name, d.sale_date,
       d.number_of_sales, d.total_quantity, d.daily_revenue
FROM d JOIN products p ON p.product_id = d.product_id JOIN stores st ON st.location_id = d.location_id"""

DAILY_SALES_SQL = f"""WITH s AS (SELECT * FROM ({KNOWN_SALES}) k WHERE {NORMALIZED_PERIOD}),
d AS ({_DAILY})
{_DAILY_SELECT}"""

DAILY_SALES_STAR_SQL = f"""WITH s AS (SELECT * FROM ({FACT_ROWS}) f WHERE {WHOLE_DAYS_PERIOD}),
d AS ({_DAILY})
{_DAILY_SELECT}"""

_PEAK = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, location_id
           ORDER BY number_of_sales DESC, daily_revenue DESC, sale_date) AS rk FROM daily) x WHERE rk = 1"""

PEAK_DAY_SQL = f"""WITH s AS (SELECT * FROM ({KNOWN_SALES}) k WHERE {NORMALIZED_PERIOD}),
daily AS ({_DAILY}), d AS ({_PEAK})
{_DAILY_SELECT}"""

PEAK_DAY_STAR_SQL = f"""WITH s AS (SELECT * FROM ({FACT_ROWS}) f WHERE {WHOLE_DAYS_PERIOD}),
daily AS ({_DAILY}), d AS ({_PEAK})
{_DAILY_SELECT}"""

_STATS = f"""SELECT product_id, location_id, count(*) AS total_sales, count(*) AS days_with_sales,
       {mean_int('sum(number_of_sales)', 'count(*)', 4, 14)} AS avg_daily_sales,
       max(number_of_sales) AS max_daily_sales, CAST(sum(number_of_sales) AS BIGINT) AS total_transactions
FROM daily GROUP BY product_id, location_id"""

DAILY_STATS_SQL = f"""WITH s AS (SELECT * FROM ({KNOWN_SALES}) k WHERE {NORMALIZED_PERIOD}),
daily AS ({_DAILY})
{_STATS}"""

DAILY_STATS_STAR_SQL = f"""WITH s AS (SELECT * FROM ({FACT_ROWS}) f WHERE {WHOLE_DAYS_PERIOD}),
daily AS ({_DAILY})
{_STATS}"""

PAIR_REPORT_SQL = f"""WITH s AS (SELECT * FROM ({FACT_ROWS}) f WHERE {WHOLE_DAYS_PERIOD}),
daily AS ({_DAILY}), peak AS ({_PEAK}),
pairs AS (SELECT product_id, location_id, CAST(sum(number_of_sales) AS BIGINT) AS number_of_sales,
                 CAST(sum(daily_revenue) AS DECIMAL(22,2)) AS total_revenue, count(*) AS days_with_sales,
                 {mean_int('sum(number_of_sales)', 'count(*)', 4, 14)} AS avg_daily_sales
          FROM daily GROUP BY product_id, location_id)
SELECT pairs.product_id, pairs.location_id, pairs.number_of_sales, pairs.total_revenue,
       peak.sale_date AS peak_date, peak.number_of_sales AS peak_day_sales, peak.daily_revenue AS peak_day_revenue,
       pairs.days_with_sales, pairs.avg_daily_sales
FROM pairs JOIN peak ON pairs.product_id = peak.product_id AND pairs.location_id = peak.location_id"""

MONTHLY_PRODUCT_SALES_SQL = f"""WITH s AS (SELECT * FROM ({FACT_ROWS}) f
           WHERE product_id = (SELECT min(product_id) FROM products))
SELECT CAST(year(sale_date) AS INTEGER) AS year_number, CAST(month(sale_date) AS INTEGER) AS month_number,
       monthname(sale_date) AS month_name, count(*) AS num_transactions,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       {mean_money('CAST(sum(total_amount) * 100 AS HUGEINT)', 'count(*)', 2, 13)} AS avg_transaction_value,
       {mean_int('sum(quantity)', 'count(*)', 1, 12)} AS avg_quantity_per_transaction
FROM s GROUP BY year(sale_date), month(sale_date), monthname(sale_date)"""

MONTHLY_PRODUCT_INSIGHTS_SQL = f"""WITH s AS (SELECT * FROM ({FACT_ROWS}) f
           WHERE product_id = (SELECT min(product_id) FROM products)),
m AS (SELECT product_id, year(sale_date) AS y, month(sale_date) AS mo, monthname(sale_date) AS mname,
             count(*) AS n, sum(quantity) AS u, sum(total_amount) AS r
      FROM s GROUP BY product_id, year(sale_date), month(sale_date), monthname(sale_date)),
best AS (SELECT * FROM m ORDER BY r DESC, y, mo LIMIT 1)
SELECT m.product_id, p.product_name, CAST(sum(m.n) AS BIGINT) AS total_transactions,
       CAST(sum(m.u) AS BIGINT) AS total_units, CAST(sum(m.r) AS DECIMAL(22,2)) AS total_revenue,
       count(*) AS months_with_sales, CAST((SELECT y FROM best) AS INTEGER) AS best_year,
       (SELECT mname FROM best) AS best_month_name,
       CAST((SELECT r FROM best) AS DECIMAL(22,2)) AS best_month_revenue,
       {mean_money('CAST(sum(m.r) * 100 AS HUGEINT)', 'count(*)', 2, 24)} AS avg_monthly_revenue,
       {mean_int('sum(m.n)', 'count(*)', 1, 21)} AS avg_monthly_transactions
FROM m JOIN products p ON p.product_id = m.product_id
GROUP BY m.product_id, p.product_name"""

TOP_SALES_SQL = f"""WITH s AS (SELECT f.*, p.product_name, st.city, st.country FROM ({FACT_ROWS}) f
           JOIN products p ON p.product_id = f.product_id JOIN stores st ON st.location_id = f.location_id
           WHERE strip_accents(lower(p.product_name)) = 'sabra lens 56'
             AND strip_accents(lower(st.city)) = 'olmarsel')
SELECT product_name, city, country, count(*) AS num_transactions,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units,
       {mean_money('CAST(sum(total_amount) * 100 AS HUGEINT)', 'count(*)', 2, 13)} AS avg_transaction_value,
       {mean_int('sum(quantity)', 'count(*)', 2, 13)} AS avg_quantity_per_transaction
FROM s GROUP BY product_name, city, country
ORDER BY total_revenue DESC, country, product_name, city LIMIT 10"""

TOP_PAIRS_BY_COUNT_SQL = f"""WITH s AS ({KNOWN_SALES})
SELECT a.product_id, p.product_name, a.location_id, st.location_name, a.sales_count, a.revenue
FROM (SELECT product_id, location_id, count(*) AS sales_count,
             CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
      FROM s GROUP BY product_id, location_id
      ORDER BY sales_count DESC, product_id, location_id LIMIT 10) a
JOIN products p ON p.product_id = a.product_id JOIN stores st ON st.location_id = a.location_id"""

TOP_PAIRS_BY_REVENUE_SQL = f"""WITH s AS ({KNOWN_SALES})
SELECT p.product_name, st.location_name, count(*) AS num_sales,
       CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM s JOIN products p ON p.product_id = s.product_id JOIN stores st ON st.location_id = s.location_id
GROUP BY p.product_name, st.location_name
ORDER BY total_revenue DESC, p.product_name, st.location_name LIMIT 10"""

SALES_BY_CUSTOMER_SQL = f"""WITH s AS ({FACT_ROWS}),
c AS (SELECT customer_id, first_name || ' ' || last_name AS full_name FROM ({CURRENT_SHOPPERS}) cs)
SELECT c.full_name, count(*) AS num_transactions, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS total_revenue,
       {mean_money('CAST(sum(s.total_amount) * 100 AS HUGEINT)', 'count(*)', 6, 16)} AS avg_transaction_value
FROM s JOIN c ON c.customer_id = s.customer_id
GROUP BY c.full_name"""

SALES_BY_MONTH_PRODUCT_SQL = f"""WITH s AS ({FACT_ROWS})
SELECT CAST(year(s.sale_date) AS INTEGER) AS year_number, monthname(s.sale_date) AS month_name, p.product_name,
       CAST(sum(s.quantity) AS BIGINT) AS units_sold, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS revenue
FROM s JOIN products p ON p.product_id = s.product_id
GROUP BY year(s.sale_date), month(s.sale_date), monthname(s.sale_date), p.product_name"""

SALES_BY_LOCATION_SQL = f"""WITH s AS ({FACT_ROWS})
SELECT st.country, st.city, count(*) AS transactions, CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS total_sales
FROM s JOIN stores st ON st.location_id = s.location_id
GROUP BY st.country, st.city"""

SALES_DETAILS_SQL = f"""WITH s AS ({KNOWN_SALES}),
c AS ({CURRENT_SHOPPERS})
SELECT s.sale_id, s.sale_timestamp, s.quantity, s.unit_price, s.total_amount,
       c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email AS customer_email,
       s.product_id, p.product_name, p.category AS product_category, p.brand AS product_brand,
       s.location_id, st.location_name, st.city, st.country
FROM s LEFT JOIN c ON c.customer_id = s.customer_id
JOIN products p ON p.product_id = s.product_id JOIN stores st ON st.location_id = s.location_id"""

FACT_MONTH_PROFILE_SQL = f"""WITH f AS ({FACT_ROWS})
SELECT CAST(year(sale_date) * 100 + month(sale_date) AS INTEGER) AS sale_month, count(*) AS fact_rows,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST({rhu('CAST(count(*) AS HUGEINT) * 1000000', '(SELECT count(*) FROM f)')} / 1000000.0 AS DECIMAL(7,6))
           AS row_share
FROM f GROUP BY year(sale_date), month(sale_date)"""
