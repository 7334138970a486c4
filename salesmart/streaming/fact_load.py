"""Streaming load of the sales fact.

Purchases are read as a stream in arrival order and appended to
``fact_sales_dw`` against dimensions built beforehand. A sale already loaded
by an earlier batch adds nothing, however late its copy arrives; new sale
dates are added to ``dim_date``. ``sales_key`` is unique and never reused:
the batch id in the high bits, the sale's rank within the batch below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart import schemas
from salesmart.functions import dates
from salesmart.functions.joins import left_join_nullable_key
from salesmart.operators import mart
from salesmart.operators.keys import assign_surrogate_keys
from salesmart.streaming.common import BATCH, BatchExtent, earlier_rows, live_rows, read_if_exists, write_batch_partitions

KEY_BITS = 40


def fact_path(target: str) -> str:
    return f"{target}/fact_sales_dw"


def dim_date_path(target: str) -> str:
    return f"{target}/dim_date"


def daily_path(target: str) -> str:
    return f"{target}/agg_daily_sales"


def load_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str,
               dim_customer: DataFrame, dim_product: DataFrame, dim_location: DataFrame) -> None:
    """Load one micro-batch; safe to run again for the same batch id."""
    customers = dim_customer.select(F.col("customer_id_nk").alias("customer_id"), "customer_key")
    rows = left_join_nullable_key(mart.loadable_sales(batch, dim_product, dim_location), customers, "customer_id")
    rows = rows.withColumn(schemas.FACT_PARTITION, dates.month_key(F.col("sale_timestamp")))
    earlier = earlier_rows(spark, fact_path(target), BatchExtent(rows), batch_id, "sale_id_nk")
    if earlier is not None:
        rows = rows.join(earlier.select(F.col("sale_id_nk").alias("sale_id")), "sale_id", "left_anti")
    keyed = assign_surrogate_keys(rows, "sale_id", "sales_key", offset=int(batch_id) << KEY_BITS)
    fact = keyed.select(
        "sales_key", F.col("sale_id").alias("sale_id_nk"), dates.date_key(F.col("sale_timestamp")).alias("date_key"),
        "customer_key", "product_key", "location_key", "quantity", "unit_price", "total_amount", "sale_timestamp",
        schemas.FACT_PARTITION, F.lit(int(batch_id)).alias(BATCH),
    ).sortWithinPartitions(schemas.FACT_PARTITION, "sale_id_nk")
    write_batch_partitions(fact, fact_path(target), schemas.FACT_PARTITION, BATCH)
    # This batch's share of the daily aggregate, from the fact rows it wrote.
    written = read_if_exists(spark, fact_path(target)).filter(F.col(BATCH) == F.lit(int(batch_id)))
    partial = mart.daily_aggregate(written).withColumn(BATCH, F.lit(int(batch_id)))
    write_batch_partitions(partial, daily_path(target), schemas.FACT_PARTITION, BATCH)

    days = batch.filter(F.col("sale_timestamp").isNotNull()).select(
        F.to_date("sale_timestamp").alias("full_date")).distinct()
    known_days = read_if_exists(spark, dim_date_path(target))
    if known_days is not None:
        days = days.join(known_days.filter(F.col(BATCH) < F.lit(batch_id)).select("full_date"),
                         "full_date", "left_anti")
    write_batch_partitions(mart.calendar_rows(days).withColumn(BATCH, F.lit(int(batch_id))),
                           dim_date_path(target), BATCH)


def start_fact_load(stream: DataFrame, target: str, checkpoint: str, dim_customer: DataFrame,
                    dim_product: DataFrame, dim_location: DataFrame, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Start the load of ``stream`` into ``target``. With ``available_now`` the
    query processes what has arrived and stops; otherwise it runs on a
    processing-time trigger."""
    spark = stream.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        load_batch(spark, batch, batch_id, target, dim_customer, dim_product, dim_location)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def loaded_fact(spark: SparkSession, target: str) -> DataFrame:
    """The fact as loaded so far, with its declared columns."""
    df = live_rows(spark, fact_path(target))
    if df is None:
        return spark.createDataFrame([], schemas.FACT_SALES)
    return df.select(*[f.name for f in schemas.FACT_SALES.fields])


def loaded_dim_date(spark: SparkSession, target: str) -> DataFrame:
    df = read_if_exists(spark, dim_date_path(target))
    if df is None:
        return spark.createDataFrame([], schemas.DIM_DATE)
    return df.select(*[f.name for f in schemas.DIM_DATE.fields])


def loaded_daily(spark: SparkSession, target: str) -> DataFrame | None:
    """The daily aggregate of the loaded fact: the batches' partials merged
    per day, product and store (a small table; sums add, extremes combine)."""
    partials = read_if_exists(spark, daily_path(target))
    if partials is None:
        return None
    return partials.groupBy(schemas.FACT_PARTITION, "date_key", "product_key", "location_key").agg(
        F.sum("number_of_sales").cast("bigint").alias("number_of_sales"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.min("min_sale_amount").alias("min_sale_amount"),
        F.max("max_sale_amount").alias("max_sale_amount"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )


def loaded_star(spark: SparkSession, target: str, dim_customer: DataFrame, dim_product: DataFrame,
                dim_location: DataFrame):
    """The star as loaded by the stream, ready for the star queries."""
    from salesmart.operators.star import Star

    fact = live_rows(spark, fact_path(target))
    if fact is None:
        raise LookupError(f"nothing loaded under {target}")
    return Star(fact=fact.drop(BATCH), dim_date=loaded_dim_date(spark, target), dim_customer=dim_customer,
                dim_product=dim_product, dim_location=dim_location, daily=loaded_daily(spark, target))