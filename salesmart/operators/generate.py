"""Seeded synthetic customers and sales, at any size.

Rows come from ``spark.range`` and every value is drawn from a hash of the
seed and the row id (see ``salesmart.functions.draws``), so the output is the
same for the same parameters whatever the partitioning, and a lost task is
recomputed identically.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.dates import as_date, wall_clock
from salesmart.functions.draws import uniform_int, weighted_choice
from salesmart.operators.keys import assign_surrogate_keys

# Invented given names and family names for synthetic customers.
FIRST_NAMES = [
    "Arlen", "Bexley", "Corrin", "Dalis", "Elowen", "Farrow", "Galen", "Hollis",
    "Isolde", "Jorah", "Kestrel", "Linnea", "Marlow", "Nerys", "Orrin", "Perrin",
    "Quill", "Rowan", "Sorrel", "Tamsin", "Ulric", "Vesper", "Wren", "Yarrow",
]
LAST_NAMES = [
    "Ashdown", "Brackwell", "Coldmere", "Dunmore", "Eversley", "Fallowby", "Greythorn",
    "Harrowgate", "Ilsworth", "Juniper", "Kettleby", "Larkspur", "Marchbank", "Northcote",
    "Oakhurst", "Penhallow", "Quarrington", "Redgrave", "Stonebridge", "Thistlewood",
    "Underhill", "Vantreight", "Whitlock", "Yelverton",
]
# Domains reserved for documentation and examples.
EMAIL_DOMAINS = ["example.com", "example.net", "example.org"]
# Units per sale and their weights in percent.
QUANTITY_WEIGHTS = [(1, 50), (2, 25), (3, 15), (4, 7), (5, 3)]
DAYS_BACK = 730


def _pick(values: list[str], index) -> F.Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def generate_customers(spark: SparkSession, n: int, seed: int, load_time: dt.datetime,
                       partitions: int | None = None) -> DataFrame:
    """``n`` customers with ids 1..n, names from fixed lists, unique e-mail
    addresses (the id is part of the address) and phones of at most 20
    characters."""
    row_id = F.col("id")
    first = _pick(FIRST_NAMES, uniform_int(seed, "first_name", row_id, len(FIRST_NAMES)))
    last = _pick(LAST_NAMES, uniform_int(seed, "last_name", row_id, len(LAST_NAMES)))
    domain = _pick(EMAIL_DOMAINS, uniform_int(seed, "domain", row_id, len(EMAIL_DOMAINS)))
    phone = F.format_string(
        "+1-555-%03d-%04d",
        uniform_int(seed, "phone_a", row_id, 1000), uniform_int(seed, "phone_b", row_id, 10000))
    load = wall_clock(load_time)
    rows = spark.range(1, int(n) + 1, numPartitions=partitions).select(
        row_id.alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.lower(F.concat(first, F.lit("."), last, row_id.cast("string"), F.lit("@"), domain)).alias("email"),
        phone.alias("phone"),
        load.alias("created_at"),
        load.alias("updated_at"),
    )
    return rows.select([F.col(f.name).cast(f.dataType) for f in schemas.SHOPPERS.fields])


def _indexed(df: DataFrame, key: str, *extra: str) -> tuple[DataFrame, int]:
    """Distinct ids numbered 1..k in id order, and k."""
    indexed = assign_surrogate_keys(df.select(key, *extra), key, "_idx")
    count = indexed.agg(F.coalesce(F.max("_idx"), F.lit(0)).alias("k")).first()["k"]
    return indexed, int(count)


def generate_sales(shoppers: DataFrame, products: DataFrame, stores: DataFrame, n: int, seed: int,
                   as_of: dt.datetime, partitions: int | None = None) -> DataFrame:
    """``n`` sales with ids 1..n over the given customers, products and stores.

    Customer, product and store are each uniform over the distinct ids; the
    time is ``as_of``'s day minus 0-730 days at a drawn hour and minute; the
    quantity follows ``QUANTITY_WEIGHTS``; the price is the list price times a
    factor in [0.80, 1.00], rounded half up to cents; the total is exact.
    Each draw is joined to its row by a dense index. The planner broadcasts a
    catalogue that is small enough; otherwise the drawn keys shuffle evenly.
    """
    spark = shoppers.sparkSession
    customers, n_customers = _indexed(shoppers, "customer_id")
    catalogue, n_products = _indexed(products, "product_id", "unit_price")
    shops, n_stores = _indexed(stores, "location_id")
    if min(n_customers, n_products, n_stores) == 0:
        raise ValueError("customers, products and stores must not be empty")

    row_id = F.col("id")
    day = F.date_sub(F.lit(as_date(as_of)), uniform_int(seed, "day", row_id, DAYS_BACK + 1).cast("int"))
    ts = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        uniform_int(seed, "hour", row_id, 24).cast("int"),
        uniform_int(seed, "minute", row_id, 60).cast("int"), F.lit(0))
    factor = ((F.lit(8000) + uniform_int(seed, "discount", row_id, 2001)) / F.lit(10000)).cast("decimal(5,4)")
    draws = spark.range(1, int(n) + 1, numPartitions=partitions).select(
        row_id.alias("sale_id"),
        ts.alias("sale_timestamp"),
        weighted_choice(seed, "quantity", row_id, QUANTITY_WEIGHTS).cast("int").alias("quantity"),
        factor.alias("_factor"),
        (uniform_int(seed, "customer", row_id, n_customers) + 1).alias("_c"),
        (uniform_int(seed, "product", row_id, n_products) + 1).alias("_p"),
        (uniform_int(seed, "store", row_id, n_stores) + 1).alias("_l"),
    )
    rows = (
        draws.join(customers.select(F.col("_idx").alias("_c"), "customer_id"), "_c")
        .join(catalogue.select(F.col("_idx").alias("_p"), "product_id", "unit_price"), "_p")
        .join(shops.select(F.col("_idx").alias("_l"), "location_id"), "_l")
    )
    price = F.round(F.col("unit_price") * F.col("_factor"), 2).cast("decimal(10,2)")
    return rows.select(
        "sale_id", "sale_timestamp", "quantity", price.alias("unit_price"),
        (F.col("quantity") * price).cast("decimal(12,2)").alias("total_amount"),
        "customer_id", "product_id", "location_id",
    )
