"""Table schemas, keys and column rules of the warehouse.

Every table is read with its explicit schema, never inferred. Integer ids are
64-bit because 32 bits overflow at scale; money is decimal, never double;
timestamps are wall-clock (``timestamp_ntz``) so day buckets do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Source layer: the transactional system's tables as the loads receive them.
PURCHASES = _schema(
    ("sale_id", LongType()),
    ("sale_timestamp", TimestampNTZType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("total_amount", AMOUNT),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("location_id", LongType()),
    ("recorded_at", TimestampNTZType()),
)
SHOPPERS = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)
PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("unit_price", MONEY),
    ("is_active", BooleanType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)
STORES = _schema(
    ("location_id", LongType()),
    ("location_name", StringType()),
    ("city", StringType()),
    ("address", StringType()),
    ("country", StringType()),
    ("is_active", BooleanType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

# Geography layer.
COUNTRIES = _schema(
    ("country_id", LongType()),
    ("country_name", StringType()),
    ("country_subregion", StringType()),
    ("country_region", StringType()),
)
COUNTRY_FEED = _schema(
    ("country_name", StringType()),
    ("country_subregion", StringType()),
    ("country_region", StringType()),
    ("listed_at", TimestampNTZType()),
)
GEO_ATTRIBUTES = [
    "cust_first_name",
    "cust_last_name",
    "cust_gender",
    "cust_marital_status",
    "cust_year_of_birth",
    "cust_income_level",
    "cust_credit_limit",
    "cust_city",
    "cust_state_province",
    "country_id",
]
_GEO_ATTRIBUTE_FIELDS = (
    ("cust_first_name", StringType()),
    ("cust_last_name", StringType()),
    ("cust_gender", StringType()),
    ("cust_marital_status", StringType()),
    ("cust_year_of_birth", IntegerType()),
    ("cust_income_level", StringType()),
    ("cust_credit_limit", AMOUNT),
    ("cust_city", StringType()),
    ("cust_state_province", StringType()),
    ("country_id", LongType()),
)
GEO_CUSTOMERS = _schema(
    ("customer_key", LongType()),
    ("cust_id", LongType()),
    *_GEO_ATTRIBUTE_FIELDS,
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)
PROFILE_CHANGES = _schema(
    ("change_id", LongType()),
    ("cust_id", LongType()),
    *_GEO_ATTRIBUTE_FIELDS,
    ("changed_at", TimestampNTZType()),
)
CUSTOMER_HISTORY = _schema(
    ("cust_id", LongType()),
    ("version", IntegerType()),
    *_GEO_ATTRIBUTE_FIELDS,
    ("valid_from", TimestampNTZType()),
    ("valid_to", TimestampNTZType()),
    ("is_current", BooleanType()),
)

# Staging layer: source columns plus load metadata.
_LOAD_META = (("load_datetime", TimestampNTZType()), ("source_system", StringType()))
STAGING_CUSTOMER = _schema(*[(f.name, f.dataType) for f in SHOPPERS.fields], *_LOAD_META)
STAGING_PRODUCT = _schema(*[(f.name, f.dataType) for f in PRODUCTS.fields], *_LOAD_META)
STAGING_LOCATION = _schema(*[(f.name, f.dataType) for f in STORES.fields], *_LOAD_META)
STAGING_SALES = _schema(
    *[(f.name, f.dataType) for f in PURCHASES.fields],
    *_LOAD_META,
    ("is_processed", BooleanType()),
    ("error_message", StringType()),
)

# Mart layer: the star schema.
DIM_DATE = _schema(
    ("date_key", IntegerType()),
    ("full_date", DateType()),
    ("day_of_month", IntegerType()),
    ("month_number", IntegerType()),
    ("month_name", StringType()),
    ("quarter_number", IntegerType()),
    ("year_number", IntegerType()),
    ("day_name", StringType()),
    ("is_weekend", BooleanType()),
)
DIM_CUSTOMER = _schema(
    ("customer_key", LongType()),
    ("customer_id_nk", LongType()),
    ("full_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("created_at", TimestampNTZType()),
)
DIM_PRODUCT = _schema(
    ("product_key", LongType()),
    ("product_id_nk", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("base_unit_price", MONEY),
    ("is_active", BooleanType()),
)
DIM_LOCATION = _schema(
    ("location_key", LongType()),
    ("location_id_nk", LongType()),
    ("location_name", StringType()),
    ("city", StringType()),
    ("address", StringType()),
    ("country", StringType()),
    ("is_active", BooleanType()),
)
FACT_SALES = _schema(
    ("sales_key", LongType()),
    ("sale_id_nk", LongType()),
    ("date_key", IntegerType()),
    ("customer_key", LongType()),
    ("product_key", LongType()),
    ("location_key", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("total_amount", AMOUNT),
    ("sale_timestamp", TimestampNTZType()),
)
# The fact is stored partitioned by calendar month (yyyymm) so date ranges prune.
FACT_PARTITION = "sale_month"
# Sales per day, product and store, derived from the fact when the mart is
# built. Its size is bounded by catalogue x calendar, not by the number of
# sales, and every star query that does not need the customer reads it.
AGG_DAILY_SALES = _schema(
    ("date_key", IntegerType()),
    ("product_key", LongType()),
    ("location_key", LongType()),
    ("number_of_sales", LongType()),
    ("total_quantity", LongType()),
    ("total_revenue", DecimalType(22, 2)),
    ("min_sale_amount", AMOUNT),
    ("max_sale_amount", AMOUNT),
    ("first_sale", TimestampNTZType()),
    ("last_sale", TimestampNTZType()),
)

# Keys of sales that were removed from the fact, so that none is given out again.
RETIRED_SALES = _schema(("sale_id_nk", LongType()), ("sales_key", LongType()))

# The demo data set's sales: purchases without the arrival time.
SALES = StructType([f for f in PURCHASES.fields if f.name != "recorded_at"])

QUARANTINE = StructType(
    PURCHASES.fields + [StructField("reasons", ArrayType(StringType(), False), True)]
)

SOURCE_TABLES = {
    "purchases": PURCHASES,
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "stores": STORES,
}
GEOGRAPHY_TABLES = {"countries": COUNTRIES, "geo_customers": GEO_CUSTOMERS}
BATCH_TABLES = {"profile_changes": PROFILE_CHANGES, "country_feed": COUNTRY_FEED}
STAGING_TABLES = {
    "staging_customer": STAGING_CUSTOMER,
    "staging_product": STAGING_PRODUCT,
    "staging_location": STAGING_LOCATION,
    "staging_sales": STAGING_SALES,
}
MART_TABLES = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_location": DIM_LOCATION,
    "fact_sales_dw": FACT_SALES,
}
DERIVED_TABLES = {"agg_daily_sales": AGG_DAILY_SALES, "retired_sales": RETIRED_SALES}
# Tables of the demo data set (``load_sample_data``), named as the
# transactional system names them.
SAMPLE_TABLES = {"customer": SHOPPERS, "product": PRODUCTS, "location": STORES, "sales": SALES}
ALL_TABLES = {
    **SOURCE_TABLES,
    **SAMPLE_TABLES,
    **GEOGRAPHY_TABLES,
    **BATCH_TABLES,
    **STAGING_TABLES,
    **MART_TABLES,
    **DERIVED_TABLES,
}
LAYERS = {
    "source": list(SOURCE_TABLES),
    "geography": list(GEOGRAPHY_TABLES),
    "batch": list(BATCH_TABLES),
    "staging": list(STAGING_TABLES),
    "mart": list(MART_TABLES),
}

# Column rules of the source schema, checked by the quality operators.
NOT_NULL_RULES = {
    "shoppers": ["first_name", "last_name", "email"],
    "products": ["product_name", "category", "brand", "unit_price"],
    "stores": ["location_name", "city", "country"],
    "purchases": [
        "sale_timestamp",
        "quantity",
        "unit_price",
        "total_amount",
        "product_id",
        "location_id",
    ],
}
MAX_LENGTH_RULES = {
    "shoppers": {"first_name": 50, "last_name": 50, "email": 100, "phone": 20},
    "products": {"product_name": 100, "category": 50, "brand": 50},
    "stores": {"location_name": 100, "city": 50, "address": 200, "country": 50},
}
POSITIVE_RULES = {"purchases": ["quantity"]}

# Primary and unique keys; the flag marks keys compared like the source's
# case- and accent-insensitive collation.
UNIQUE_KEYS = [
    ("shoppers", "customer_id", False),
    ("shoppers", "email", True),
    ("products", "product_id", False),
    ("stores", "location_id", False),
    ("purchases", "sale_id", False),
    ("countries", "country_id", False),
    ("geo_customers", "customer_key", False),
    ("geo_customers", "cust_id", False),
]

# Declared references, child -> parent.
SOURCE_FOREIGN_KEYS = [
    ("purchases", "customer_id", "shoppers", "customer_id"),
    ("purchases", "product_id", "products", "product_id"),
    ("purchases", "location_id", "stores", "location_id"),
    ("geo_customers", "country_id", "countries", "country_id"),
    ("profile_changes", "country_id", "countries", "country_id"),
]
MART_FOREIGN_KEYS = [
    ("fact_sales_dw", "date_key", "dim_date", "date_key"),
    ("fact_sales_dw", "customer_key", "dim_customer", "customer_key"),
    ("fact_sales_dw", "product_key", "dim_product", "product_key"),
    ("fact_sales_dw", "location_key", "dim_location", "location_key"),
]

# The customer geography, from the top level down.
GEO_LEVELS = ["region", "subregion", "country_name", "state", "city"]
