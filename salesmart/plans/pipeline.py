"""Warehouse loads: the star schema straight from the sources, the full
staged load, and the readiness check in front of the star queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from salesmart.config import ensure_checkpoint_dir, scratch_path
from salesmart.operators import mart, quality, refresh, staging
from salesmart.operators.star import Star
from salesmart.plans.warehouse import Warehouse, stored_schema

COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
LAYER_COUNT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("layer", StringType()),
    StructField("row_count", LongType()),
])
MART_ORDER = ["dim_date", "dim_customer", "dim_product", "dim_location", "fact_sales_dw"]


def mart_tables(shoppers: DataFrame, products: DataFrame, stores: DataFrame, purchases: DataFrame) -> dict:
    """The five mart tables in write order, then the daily aggregate. The
    fact is a function of the dimensions as written, so its keys are exactly
    the stored ones; the aggregate is a function of the fact as written."""
    return {
        "dim_date": mart.dim_date(purchases),
        "dim_customer": mart.dim_customer(shoppers),
        "dim_product": mart.dim_product(products),
        "dim_location": mart.dim_location(stores),
        "fact_sales_dw": lambda written: mart.fact_sales(
            purchases, written["dim_customer"], written["dim_product"], written["dim_location"]
        ),
        "agg_daily_sales": lambda written: mart.daily_aggregate(written["fact_sales_dw"]),
    }


def _counts_frame(spark: SparkSession, counts: dict[str, int], layer: str | None = None) -> DataFrame:
    if layer is None:
        return spark.createDataFrame(list(counts.items()), COUNT_SCHEMA)
    return spark.createDataFrame([(k, layer, v) for k, v in counts.items()], LAYER_COUNT_SCHEMA)


def _mart_only(counts: dict[str, int]) -> dict[str, int]:
    """The row counts of the five mart tables (derived tables left out)."""
    return {name: counts[name] for name in MART_ORDER if name in counts}


def build_mart(warehouse: Warehouse, shoppers, products, stores, purchases,
               fingerprint: str | None = None) -> DataFrame:
    """Build the star straight from the source tables and publish the five
    tables as one version. Returns ``table_name, row_count``."""
    counts = warehouse.publish("mart", mart_tables(shoppers, products, stores, purchases), fingerprint)
    return _counts_frame(warehouse.spark, _mart_only(counts))


def run_etl(warehouse: Warehouse, shoppers, products, stores, purchases,
            load_time: dt.datetime, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Stage the four sources with load metadata, validate staged sales
    (report only, unless ``strict``), rebuild the mart from the staged rows and
    publish it as one version.

    Returns ``(report, validation)``: rows written per table and layer, and
    the validation report of the staged sales.
    """
    spark = warehouse.spark
    staged_counts = warehouse.publish("staging", {
        "staging_customer": staging.stage_customer(shoppers, load_time),
        "staging_product": staging.stage_product(products, load_time),
        "staging_location": staging.stage_location(stores, load_time),
        "staging_sales": staging.stage_sales(purchases, load_time),
    })
    s_customer = warehouse.table("staging", "staging_customer")
    s_product = warehouse.table("staging", "staging_product")
    s_location = warehouse.table("staging", "staging_location")
    s_sales = warehouse.table("staging", "staging_sales")

    report = quality.validation_report(s_sales, s_customer, s_product, s_location)
    validation = spark.createDataFrame(report.collect(), report.schema)
    if strict and not validation.first()["validation_passed"]:
        raise ValueError("staged sales failed validation; the mart was not rebuilt")

    mart_counts = _mart_only(warehouse.publish("mart", mart_tables(s_customer, s_product, s_location, s_sales)))
    rows = [(k, "staging", v) for k, v in staged_counts.items()] + [(k, "mart", v) for k, v in mart_counts.items()]
    return spark.createDataFrame(rows, LAYER_COUNT_SCHEMA), validation


def refresh_mart(warehouse: Warehouse, shoppers, products, stores, purchases) -> list[int] | None:
    """Bring the star up to date: new, corrected and removed sales, new and changed
    customers, products, stores and dates. Published as one version that writes only
    the months in which a sale changed.

    Every surrogate key stays with its sale or member and is never given to another.
    Returns the months written, or None where nothing had changed and so nothing was
    published.
    """
    spark = warehouse.spark
    commit = warehouse.current("mart")
    star = Star.from_warehouse(warehouse, commit=commit)
    ensure_checkpoint_dir(spark)
    members = {
        "dim_customer": (star.dim_customer, mart.customer_rows(shoppers), "customer_id_nk", "customer_key"),
        "dim_product": (star.dim_product, mart.product_rows(products), "product_id_nk", "product_key"),
        "dim_location": (star.dim_location, mart.location_rows(stores), "location_id_nk", "location_key"),
    }
    dims = {name: refresh.refreshed_dimension(*args).checkpoint() for name, args in members.items()}
    # Members that left the sources keep their keys, but sales no longer refer to them.
    known = [dims[name].join(current.select(natural), natural, "left_semi") for name, (_, current, natural, _) in members.items()]
    retired = (warehouse.table("mart", "retired_sales", commit=commit) if "retired_sales" in commit["row_counts"]
               else spark.createDataFrame([], stored_schema("retired_sales")))
    given = star.fact.select("sale_id_nk", "sales_key").unionByName(retired.select("sale_id_nk", "sales_key"))
    path = scratch_path(spark, "current-sales")
    refresh.current_sales(purchases, given, *known).write.parquet(path)
    current = spark.read.parquet(path)

    months = refresh.changed_months(star.fact, current)
    dims["dim_date"] = mart.dim_date(purchases)
    stored = {"dim_date": star.dim_date} | {name: args[0] for name, args in members.items()}
    if not months and not any(refresh.differs(stored[name], dims[name]) for name in dims):
        return None

    highest = given.agg(F.max("sales_key")).first()[0] or 0
    changed = F.col(refresh.MONTH).isin(months)
    fact, without_sale = refresh.keyed_sales(star.fact.filter(changed), current.filter(changed), retired, highest)
    held = commit["month_versions"]
    if held is None:
        held = {r[0]: commit["version"] for r in star.fact.select(refresh.MONTH).distinct().collect()}
    warehouse.publish("mart", {
        **{name: dims[name] for name in MART_ORDER[:-1]},
        "fact_sales_dw": fact,
        "retired_sales": without_sale,
        "agg_daily_sales": lambda written: mart.daily_aggregate(written["fact_sales_dw"]),
    }, kept_months={month: version for month, version in held.items() if month not in months})
    return months


ENSURE_SCHEMA = StructType([
    StructField("ready", BooleanType()),
    StructField("rebuilt", BooleanType()),
    StructField("sales_rows", LongType()),
    StructField("fact_rows", LongType()),
])


def ensure_mart(warehouse: Warehouse, shoppers, products, stores, purchases,
                force: bool = False, load_time: dt.datetime | None = None) -> DataFrame:
    """Make the star ready for queries. With no sales nothing is built (only
    missing mart tables are created, empty) and the star is not ready. The
    mart is rebuilt when a mart table is missing, when ``force`` is
    set, or when the fact's row count differs from the sales row count;
    otherwise it is left untouched. ``load_time`` is kept with a rebuilt mart in the
    warehouse's commit log. Returns one status row."""
    spark = warehouse.spark
    sales_rows = purchases.count()
    complete = warehouse.has("mart", MART_ORDER)
    if sales_rows == 0:
        if not complete:
            reset_tables(warehouse)
        fact_rows = Star.from_warehouse(warehouse).fact.count()
        return spark.createDataFrame([(False, False, 0, fact_rows)], ENSURE_SCHEMA)
    rebuilt = False
    fact_rows = Star.from_warehouse(warehouse).fact.count() if complete else None
    if force or not complete or fact_rows != sales_rows:
        counts = warehouse.publish("mart", mart_tables(shoppers, products, stores, purchases), load_time=load_time)
        fact_rows, rebuilt = counts["fact_sales_dw"], True
    return spark.createDataFrame([(True, rebuilt, sales_rows, fact_rows)], ENSURE_SCHEMA)


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) for the load reports.
BUILD_MART_SQL = mart.MART_COUNTS_SQL

RUN_ETL_SQL = f"""SELECT 'staging_customer' AS table_name, 'staging' AS layer, count(*) AS row_count FROM shoppers
UNION ALL SELECT 'staging_product', 'staging', count(*) FROM products
UNION ALL SELECT 'staging_location', 'staging', count(*) FROM stores
UNION ALL SELECT 'staging_sales', 'staging', count(*) FROM purchases
UNION ALL SELECT table_name, 'mart', row_count FROM ({mart.MART_COUNTS_SQL}) m"""

ENSURE_MART_SQL = f"""SELECT true AS ready, true AS rebuilt, (SELECT count(*) FROM purchases) AS sales_rows,
       (SELECT row_count FROM ({mart.MART_COUNTS_SQL}) m WHERE table_name = 'fact_sales_dw') AS fact_rows"""


def reset_tables(warehouse: Warehouse, include_sources: bool = False) -> DataFrame:
    """Empty the mart (and, with ``include_sources``, the demo source tables)
    by publishing empty versions; earlier versions stay readable by version."""
    from salesmart import schemas

    spark = warehouse.spark
    empty = {name: spark.createDataFrame([], stored_schema(name)) for name in MART_ORDER + ["agg_daily_sales"]}
    counts = _mart_only(warehouse.publish("mart", empty))
    if include_sources:
        counts.update(warehouse.publish(
            "sample", {name: spark.createDataFrame([], schema) for name, schema in schemas.SAMPLE_TABLES.items()}))
    return _counts_frame(spark, counts)


def load_sample_data(warehouse: Warehouse, products: DataFrame, stores: DataFrame, n_customers: int = 100,
                     n_sales: int = 1000, seed: int = 0, as_of: dt.datetime | None = None) -> DataFrame:
    """A complete demo data set in one job: empty the source tables and the
    mart, load the catalogue, generate customers and sales over them, build
    the mart and report the rows of every table."""
    from salesmart import schemas
    from salesmart.operators import generate

    spark = warehouse.spark
    as_of = as_of or dt.datetime(2025, 1, 1)
    reset_tables(warehouse, include_sources=True)

    def conform(df: DataFrame, schema) -> DataFrame:
        return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])

    source_counts = warehouse.publish("sample", {
        "product": conform(products, schemas.PRODUCTS),
        "location": conform(stores, schemas.STORES),
        "customer": generate.generate_customers(spark, n_customers, seed, as_of),
        "sales": lambda w: generate.generate_sales(w["customer"], w["product"], w["location"], n_sales, seed, as_of),
    })
    sample = {name: warehouse.table("sample", name) for name in schemas.SAMPLE_TABLES}
    mart_counts = _mart_only(warehouse.publish(
        "mart", mart_tables(sample["customer"], sample["product"], sample["location"], sample["sales"])))
    return _counts_frame(spark, {**source_counts, **mart_counts})
