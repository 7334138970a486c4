"""Staging copies of the source tables with load metadata.

Staging is a full copy of each source, every row including repeats, so
validation sees exactly what the load received.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.dates import wall_clock

SOURCE_SYSTEM = "OLTP"


def _stage(df: DataFrame, load_time: dt.datetime, schema) -> DataFrame:
    staged = df.withColumns({
        "load_datetime": wall_clock(load_time),
        "source_system": F.lit(SOURCE_SYSTEM),
    })
    if "is_processed" in schema.fieldNames():
        staged = staged.withColumns({
            "is_processed": F.lit(False),
            "error_message": F.lit(None).cast("string"),
        })
    return staged.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def stage_customer(shoppers: DataFrame, load_time: dt.datetime) -> DataFrame:
    return _stage(shoppers, load_time, schemas.STAGING_CUSTOMER)


def stage_product(products: DataFrame, load_time: dt.datetime) -> DataFrame:
    return _stage(products, load_time, schemas.STAGING_PRODUCT)


def stage_location(stores: DataFrame, load_time: dt.datetime) -> DataFrame:
    return _stage(stores, load_time, schemas.STAGING_LOCATION)


def stage_sales(purchases: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Staged sales also carry ``is_processed`` = false and no error message."""
    return _stage(purchases, load_time, schemas.STAGING_SALES)

