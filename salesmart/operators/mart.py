"""Star-schema builders: the calendar, customer, product and store dimensions
and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions import dates
from salesmart.functions.joins import left_join_nullable_key
from salesmart.functions.reference_sql import CURRENT_SHOPPERS, FACT_ROWS
from salesmart.functions.text import full_name
from salesmart.operators.keys import assign_surrogate_keys


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def calendar_rows(days: DataFrame, column: str = "full_date") -> DataFrame:
    """Calendar attributes for a DataFrame of distinct dates."""
    d = F.col(column)
    return _conform(
        days.select(
            dates.date_key(d).alias("date_key"),
            d.alias("full_date"),
            F.dayofmonth(d).alias("day_of_month"),
            F.month(d).alias("month_number"),
            dates.month_name(d).alias("month_name"),
            F.quarter(d).alias("quarter_number"),
            F.year(d).alias("year_number"),
            dates.day_name(d).alias("day_name"),
            dates.is_weekend(d).alias("is_weekend"),
        ),
        schemas.DIM_DATE,
    )


def dim_date(purchases: DataFrame) -> DataFrame:
    """One row per distinct wall-clock date of a non-NULL ``sale_timestamp``,
    over all rows, including sales the fact will drop. Sparse: days without a
    purchase get no row. The distinct runs as a partial aggregate, so only one
    row per day and task crosses the shuffle."""
    days = (
        purchases.filter(F.col("sale_timestamp").isNotNull())
        .select(F.to_date("sale_timestamp").alias("full_date"))
        .distinct()
    )
    return calendar_rows(days)


def current_shoppers(shoppers: DataFrame) -> DataFrame:
    """The current version of each customer: the row with the latest
    ``updated_at``. A map-side partial ``max_by`` keeps the shuffle at one row
    per customer and task, however many versions a customer has."""
    version = F.struct("first_name", "last_name", "email", "phone", "created_at", "updated_at")
    return (
        shoppers.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max_by(version, "updated_at").alias("v"))
        .select("customer_id", "v.*")
    )


def customer_rows(shoppers: DataFrame) -> DataFrame:
    """The customer dimension without its keys."""
    return current_shoppers(shoppers).select(
        F.col("customer_id").alias("customer_id_nk"),
        full_name("first_name", "last_name").alias("full_name"),
        "email",
        "phone",
        "created_at",
    )


def dim_customer(shoppers: DataFrame) -> DataFrame:
    """One row per customer with its current name, email, phone and creation
    time; ``customer_key`` is dense in ``customer_id`` order."""
    return _conform(assign_surrogate_keys(customer_rows(shoppers), "customer_id_nk", "customer_key"), schemas.DIM_CUSTOMER)


def product_rows(products: DataFrame) -> DataFrame:
    """The product dimension without its keys."""
    return products.select(
        F.col("product_id").alias("product_id_nk"),
        "product_name",
        "category",
        "brand",
        F.col("unit_price").alias("base_unit_price"),
        F.coalesce("is_active", F.lit(True)).alias("is_active"),
    )


def dim_product(products: DataFrame) -> DataFrame:
    """One row per product, inactive ones included; NULL ``is_active`` takes
    the source default, true."""
    return _conform(assign_surrogate_keys(product_rows(products), "product_id_nk", "product_key"), schemas.DIM_PRODUCT)


def location_rows(stores: DataFrame) -> DataFrame:
    """The store dimension without its keys."""
    return stores.select(
        F.col("location_id").alias("location_id_nk"),
        "location_name",
        "city",
        "address",
        "country",
        F.coalesce("is_active", F.lit(True)).alias("is_active"),
    )


def dim_location(stores: DataFrame) -> DataFrame:
    """One row per store, inactive ones included; NULL ``is_active`` is true."""
    return _conform(assign_surrogate_keys(location_rows(stores), "location_id_nk", "location_key"), schemas.DIM_LOCATION)


def loadable_sales(purchases: DataFrame, dim_product: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Purchases rows the fact can load, with product and store keys: a
    non-NULL timestamp, a known product and a known store. Repeats are still
    present. The dimensions are catalogue-sized; the planner broadcasts them
    when their statistics say they fit, and sort-merges otherwise."""
    sales = purchases.filter(F.col("sale_timestamp").isNotNull()).select(
        "sale_id", "sale_timestamp", "quantity", "unit_price", "total_amount",
        "customer_id", "product_id", "location_id",
    )
    products = dim_product.select(F.col("product_id_nk").alias("product_id"), "product_key")
    stores = dim_location.select(F.col("location_id_nk").alias("location_id"), "location_key")
    return sales.join(products, "product_id").join(stores, "location_id")


def fact_sales(
    purchases: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_location: DataFrame,
) -> DataFrame:
    """The sales fact: one row per distinct loadable ``sale_id`` with dense
    ``sales_key`` in ``sale_id`` order, the sale's date key, surrogate keys and
    unchanged measures, plus the ``sale_month`` storage partition.

    Guests (NULL customer) are spread over the customer join's reducers
    instead of landing on one; a hot customer is split by adaptive execution.
    Sale numbers do not follow the time of sale, so the numbered rows are
    gathered by month before the write: a month gets one file, or as many as
    its size asks for, instead of one from every task.
    """
    customers = dim_customer.select(F.col("customer_id_nk").alias("customer_id"), "customer_key")
    keyed = assign_surrogate_keys(loadable_sales(purchases, dim_product, dim_location), "sale_id", "sales_key")
    with_customer = left_join_nullable_key(keyed, customers, "customer_id")
    return clustered(_conform(with_customer.withColumns({
        "sale_id_nk": F.col("sale_id"), "date_key": dates.date_key(F.col("sale_timestamp"))}), schemas.FACT_SALES))


def clustered(fact: DataFrame) -> DataFrame:
    """The fact with its storage month, in the order in which it is stored.

    Within each task, rows go out month by month (the storage partitions) and,
    inside a month, by product and store, so the Parquet row groups of a month
    hold narrow product and store ranges that readers can skip.
    """
    return (
        fact.withColumn(schemas.FACT_PARTITION, dates.month_key(F.col("sale_timestamp")))
        .hint("rebalance", F.col(schemas.FACT_PARTITION))
        .sortWithinPartitions(schemas.FACT_PARTITION, "product_key", "location_key", "sale_id_nk")
    )


FACT_COLUMNS = [f.name for f in schemas.FACT_SALES.fields]


def daily_aggregate(fact: DataFrame) -> DataFrame:
    """Sales per day, product and store from the stored fact: counts, sums,
    smallest and largest sale, first and last sale time. Partial aggregation
    keeps the shuffle to one row per group and task, and the result is
    bounded by catalogue x calendar however many sales there are."""
    return fact.groupBy(schemas.FACT_PARTITION, "date_key", "product_key", "location_key").agg(
        F.count(F.lit(1)).alias("number_of_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"),
        F.min("total_amount").alias("min_sale_amount"),
        F.max("total_amount").alias("max_sale_amount"),
        F.min("sale_timestamp").alias("first_sale"),
        F.max("sale_timestamp").alias("last_sale"),
    ).select(*[f.name for f in schemas.AGG_DAILY_SALES.fields], schemas.FACT_PARTITION).hint(
        "rebalance", F.col(schemas.FACT_PARTITION)).sortWithinPartitions(
        schemas.FACT_PARTITION, "product_key", "location_key")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each builder returns; the tests compare
# each builder with its statement.
DIM_DATE_SQL = """SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(month(d) AS INTEGER) AS month_number,
       monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter_number,
       CAST(year(d) AS INTEGER) AS year_number, dayname(d) AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT CAST(sale_timestamp AS DATE) AS d FROM purchases WHERE sale_timestamp IS NOT NULL) t"""

DIM_CUSTOMER_SQL = f"""SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id AS customer_id_nk,
       first_name || ' ' || last_name AS full_name, email, phone, created_at
FROM ({CURRENT_SHOPPERS}) c"""

DIM_PRODUCT_SQL = """SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id AS product_id_nk,
       product_name, category, brand, unit_price AS base_unit_price, coalesce(is_active, true) AS is_active
FROM products"""

DIM_LOCATION_SQL = """SELECT row_number() OVER (ORDER BY location_id) AS location_key, location_id AS location_id_nk,
       location_name, city, address, country, coalesce(is_active, true) AS is_active
FROM stores"""

FACT_SALES_SQL = f"""WITH f AS ({FACT_ROWS}),
dc AS ({DIM_CUSTOMER_SQL}), dp AS ({DIM_PRODUCT_SQL}), dl AS ({DIM_LOCATION_SQL})
SELECT row_number() OVER (ORDER BY f.sale_id) AS sales_key, f.sale_id AS sale_id_nk,
       CAST(year(f.sale_date) * 10000 + month(f.sale_date) * 100 + day(f.sale_date) AS INTEGER) AS date_key,
       dc.customer_key, dp.product_key, dl.location_key, f.quantity, f.unit_price, f.total_amount, f.sale_timestamp
FROM f LEFT JOIN dc ON dc.customer_id_nk = f.customer_id
JOIN dp ON dp.product_id_nk = f.product_id JOIN dl ON dl.location_id_nk = f.location_id"""

# Row counts of the five mart tables as defined above.
MART_COUNTS_SQL = f"""SELECT 'dim_date' AS table_name, count(*) AS row_count FROM ({DIM_DATE_SQL}) a
UNION ALL SELECT 'dim_customer', count(*) FROM ({CURRENT_SHOPPERS}) b
UNION ALL SELECT 'dim_product', count(*) FROM products
UNION ALL SELECT 'dim_location', count(*) FROM stores
UNION ALL SELECT 'fact_sales_dw', count(*) FROM ({FACT_ROWS}) c"""
