"""Small lookups behind report pickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.reference_sql import GEO_VIEW


def list_products(products: DataFrame) -> DataFrame:
    """Every product, inactive ones included, by name then id."""
    return products.select("product_id", "product_name", "category", "brand").orderBy("product_name", "product_id")


def list_locations(stores: DataFrame) -> DataFrame:
    """Every store, inactive ones included, by name then id."""
    return stores.select("location_id", "location_name", "city", "country").orderBy("location_name", "location_id")


def list_regions(view: DataFrame) -> DataFrame:
    """Regions that have at least one geography customer."""
    return view.select("region").distinct().orderBy("region")


def list_countries(view: DataFrame) -> DataFrame:
    """Country names that have at least one geography customer."""
    return view.select("country_name").distinct().orderBy("country_name")


def resolve_product(products: DataFrame, product_id: int | None = None) -> DataFrame:
    """The product a report is about: its stored name for a known id,
    ``'Product ID <n>'`` for an unknown id, the smallest id when None."""
    catalogue = products.select("product_id", "product_name")
    if product_id is None:
        first = catalogue.agg(F.min("product_id").alias("product_id"))
        return catalogue.join(first, "product_id").select("product_id", "product_name")
    wanted = products.sparkSession.range(1).select(F.lit(int(product_id)).cast("bigint").alias("product_id"))
    return wanted.join(catalogue, "product_id", "left").select(
        "product_id",
        F.coalesce("product_name", F.concat(F.lit("Product ID "), F.col("product_id").cast("string")))
        .alias("product_name"),
    )


# ------------------------------------------------------------------------
# Reference SQL (DuckDB); ``resolve_product`` with no id.
LIST_PRODUCTS_SQL = "SELECT product_id, product_name, category, brand FROM products"
LIST_LOCATIONS_SQL = "SELECT location_id, location_name, city, country FROM stores"
LIST_REGIONS_SQL = f"SELECT DISTINCT region FROM ({GEO_VIEW}) v"
LIST_COUNTRIES_SQL = f"SELECT DISTINCT country_name FROM ({GEO_VIEW}) v"
RESOLVE_PRODUCT_SQL = """SELECT product_id, product_name FROM products
WHERE product_id = (SELECT min(product_id) FROM products)"""
