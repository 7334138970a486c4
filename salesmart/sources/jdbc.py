"""Reading the source tables from a relational database over parallel
connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas

# Source table names in the transactional database and their split columns.
JDBC_TABLES = {
    "shoppers": ("customer", "customer_id"),
    "products": ("product", "product_id"),
    "stores": ("location", "location_id"),
    "purchases": ("sales", "sale_id"),
}


def read_jdbc(spark: SparkSession, url: str, name: str, properties: dict, partitions: int = 64,
              database_table: str | None = None) -> DataFrame:
    """Read one source table, split into ``partitions`` ranges of its integer
    id so that many executors read at once. The id bounds come from one
    ``min``/``max`` query run by the database itself; rows outside them
    still arrive (the first and last ranges are open). Columns are cast to
    the warehouse's declared types."""
    table, column = JDBC_TABLES[name]
    table = database_table or table
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                              properties=properties).first())
    schema = schemas.ALL_TABLES[name]
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
        df = spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=max(hi, lo + 1),
                             numPartitions=max(1, partitions), properties=properties)
    renamed = {f.name.lower(): f.name for f in schema.fields}
    return df.select([F.col(c).cast(schema[renamed[c.lower()]].dataType).alias(renamed[c.lower()])
                      for c in df.columns if c.lower() in renamed])


def read_sources_jdbc(spark: SparkSession, url: str, properties: dict, partitions: int = 64) -> dict:
    """All four source tables from the database."""
    return {name: read_jdbc(spark, url, name, properties, partitions) for name in JDBC_TABLES}
