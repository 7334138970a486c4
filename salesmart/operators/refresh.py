"""Bringing a stored star up to date with its sources.

Three things are compared: what the star holds, what the sources say now, and
which surrogate keys were ever given out. Sales are first compared month by month,
by a count and a sum of row hashes, so that only months with a difference are
joined row by row and written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions import dates
from salesmart.functions.joins import left_join_nullable_key
from salesmart.functions.reference_sql import FACT_ROWS
from salesmart.operators import mart
from salesmart.operators.keys import assign_surrogate_keys, extend_surrogate_keys

MONTH = schemas.FACT_PARTITION
#: What a fact row holds besides its own key.
MEASURES = [f.name for f in schemas.FACT_SALES.fields if f.name != "sales_key"]


def refreshed_dimension(stored: DataFrame, current: DataFrame, natural: str, surrogate: str) -> DataFrame:
    """A stored dimension with the ``current`` attributes of its members and the
    members that are new. Keys stay; a member that is no longer in the source keeps
    its last attributes, as its key remains given out."""
    found = current.withColumn("_found", F.lit(True))
    kept = stored.alias("stored").join(found.alias("found"), natural, "left").select(
        surrogate, natural, *[
            F.when(F.col("_found"), F.col(f"found.{c}")).otherwise(F.col(f"stored.{c}")).alias(c)
            for c in current.columns if c != natural])
    return kept.unionByName(extend_surrogate_keys(stored, current, natural, surrogate)).select(stored.columns)


def differs(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables hold different rows, by count and sum of row hashes."""
    state = lambda df: df.agg(*_state(df.columns)).first()
    return state(one) != state(other.select(one.columns))


def _state(columns: list[str]) -> list:
    return [F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("hashes")]


def current_sales(purchases: DataFrame, given: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                  dim_location: DataFrame) -> DataFrame:
    """The fact rows that the sources support now. ``given`` holds the keys that sales
    ever got (``sale_id_nk``, ``sales_key``); a new sale has none yet.

    Copies are removed and keys looked up in the same shuffle by sale.
    """
    customers = dim_customer.select(F.col("customer_id_nk").alias("customer_id"), "customer_key")
    copy = F.row_number().over(Window.partitionBy("sale_id").orderBy("sale_id"))
    sales = mart.loadable_sales(purchases, dim_product, dim_location).repartition("sale_id").withColumn(
        "_copy", copy).filter("_copy = 1").drop("_copy")
    keyed = sales.join(given.select(F.col("sale_id_nk").alias("sale_id"), "sales_key"), "sale_id", "left")
    return left_join_nullable_key(keyed, customers, "customer_id").select(
        "sales_key", F.col("sale_id").alias("sale_id_nk"), dates.date_key(F.col("sale_timestamp")).alias("date_key"),
        *MEASURES[2:], dates.month_key(F.col("sale_timestamp")).alias(MONTH))


def changed_months(stored: DataFrame, current: DataFrame) -> list[int]:
    """Months in which the stored fact differs from the current sales."""
    def states(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(MONTH).agg(F.struct(*_state(MEASURES)).alias(name))

    both = states(stored, "stored").join(states(current, "current"), MONTH, "full")
    return sorted(r[0] for r in both.filter("NOT stored <=> current").select(MONTH).collect())


def keyed_sales(stored: DataFrame, current: DataFrame, retired: DataFrame, highest: int) -> tuple[DataFrame, DataFrame]:
    """The current sales of some months, all with a key, and the keys now without a
    sale. ``stored`` holds the fact rows of the same months, ``retired`` the keys of
    sales removed before; a sale that comes back has its own again. New sales go on
    after ``highest`` in the order of their numbers."""
    given = stored.select("sale_id_nk", "sales_key").unionByName(retired)
    new = assign_surrogate_keys(current.filter("sales_key IS NULL").drop("sales_key"), "sale_id_nk", "sales_key", offset=highest)
    fact = current.filter("sales_key IS NOT NULL").unionByName(new).select(*schemas.FACT_SALES.fieldNames())
    return mart.clustered(fact), given.join(current.select("sale_id_nk"), "sale_id_nk", "left_anti")


def adopted_star(sales: DataFrame, products: DataFrame, stores: DataFrame) -> dict:
    """The mart tables of a fact that is stored with natural ids.

    Sales are numbered in the order of their ids, buyers in the order of theirs. All
    that is known of the buyers is their ids; the first refresh adds the rest. A sale
    whose product or store is not in the catalogue stays, without that key.
    """
    buyers = assign_surrogate_keys(
        sales.select(F.col("customer_id").alias("customer_id_nk")).distinct(), "customer_id_nk", "customer_key")
    unknown = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.DIM_CUSTOMER.fields[2:]]

    def fact(written: dict[str, DataFrame]) -> DataFrame:
        keyed = assign_surrogate_keys(sales, "sale_id", "sales_key").withColumnRenamed("sale_id", "sale_id_nk")
        for name, natural, surrogate in (("dim_customer", "customer_id", "customer_key"), ("dim_product", "product_id", "product_key"),
                                         ("dim_location", "location_id", "location_key")):
            ids = written[name].select(F.col(f"{natural}_nk").alias(natural), surrogate)
            keyed = left_join_nullable_key(keyed, ids, natural)
        return mart.clustered(keyed.withColumn("date_key", dates.date_key(F.col("sale_timestamp"))).select(
            *schemas.FACT_SALES.fieldNames()))

    return {
        "dim_date": mart.dim_date(sales),
        "dim_customer": buyers.select("customer_key", "customer_id_nk", *unknown),
        "dim_product": mart.dim_product(products),
        "dim_location": mart.dim_location(stores),
        "fact_sales_dw": fact,
        "agg_daily_sales": lambda written: mart.daily_aggregate(written["fact_sales_dw"]),
    }


# Reference SQL (DuckDB): the fact after a refresh of the star that holds ``mart_sales``.
REFRESHED_FACT_SQL = f"""WITH f AS ({FACT_ROWS}),
mk AS (SELECT sale_id, row_number() OVER (ORDER BY sale_id) AS k FROM mart_sales),
nk AS (SELECT sale_id, (SELECT count(*) FROM mart_sales) + row_number() OVER (ORDER BY sale_id) AS k
       FROM f WHERE sale_id NOT IN (SELECT sale_id FROM mart_sales)),
b AS (SELECT DISTINCT customer_id FROM mart_sales WHERE customer_id IS NOT NULL),
mc AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS k FROM b),
nc AS (SELECT customer_id, (SELECT count(*) FROM b) + row_number() OVER (ORDER BY customer_id) AS k
       FROM (SELECT DISTINCT customer_id FROM shoppers WHERE customer_id NOT IN (SELECT customer_id FROM b)) s),
c AS (SELECT * FROM (SELECT * FROM mc UNION ALL SELECT * FROM nc) u WHERE customer_id IN (SELECT customer_id FROM shoppers)),
dp AS ({mart.DIM_PRODUCT_SQL}), dl AS ({mart.DIM_LOCATION_SQL})
SELECT s.k AS sales_key, f.sale_id AS sale_id_nk,
       CAST(year(f.sale_date) * 10000 + month(f.sale_date) * 100 + day(f.sale_date) AS INTEGER) AS date_key,
       c.k AS customer_key, dp.product_key, dl.location_key, f.quantity, f.unit_price, f.total_amount, f.sale_timestamp
FROM f JOIN (SELECT * FROM mk UNION ALL SELECT * FROM nk) s ON s.sale_id = f.sale_id
LEFT JOIN c ON c.customer_id = f.customer_id
JOIN dp ON dp.product_id_nk = f.product_id JOIN dl ON dl.location_id_nk = f.location_id"""
