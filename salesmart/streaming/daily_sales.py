"""Running daily sales per store from purchases read as a stream.

Each micro-batch finds its new sales (a non-NULL time, a known store, not
seen in an earlier batch), records their ids in a ledger and writes its own
partial daily totals. The daily table is the sum of the partials per store
and day, so a late sale updates its own day and a repeated copy changes
nothing. Partials are tiny (one row per store, day and batch) and can be
compacted by any batch job without touching the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart import schemas
from salesmart.functions import dates
from salesmart.streaming.common import BATCH, BatchExtent, earlier_rows, read_if_exists, write_batch_partitions

DAILY_COLUMNS = ["location_id", "sale_date", "number_of_sales", "total_quantity", "daily_revenue"]


def ledger_path(target: str) -> str:
    return f"{target}/seen_sales"


def partials_path(target: str) -> str:
    return f"{target}/daily_partials"


def load_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str, stores: DataFrame) -> None:
    """Apply one micro-batch; safe to run again for the same batch id."""
    rows = (
        batch.filter(F.col("sale_timestamp").isNotNull())
        .select("sale_id", "sale_timestamp", "quantity", "total_amount", "location_id")
        .join(stores.select("location_id"), "location_id", "left_semi")
        .distinct()
        .withColumn(schemas.FACT_PARTITION, dates.month_key(F.col("sale_timestamp")))
    )
    earlier = earlier_rows(spark, ledger_path(target), BatchExtent(rows), batch_id, "sale_id")
    if earlier is not None:
        rows = rows.join(earlier.select("sale_id"), "sale_id", "left_anti")
    write_batch_partitions(
        rows.select("sale_id", schemas.FACT_PARTITION, F.lit(int(batch_id)).alias(BATCH))
        .sortWithinPartitions(schemas.FACT_PARTITION, "sale_id"),
        ledger_path(target), schemas.FACT_PARTITION, BATCH)
    # Evaluated again for the partials: the ledger read above excludes this
    # batch's own partition, so both outputs describe the same set of sales.
    partial = (
        rows.groupBy("location_id", F.to_date("sale_timestamp").alias("sale_date"))
        .agg(F.count(F.lit(1)).alias("number_of_sales"),
             F.sum("quantity").cast("bigint").alias("total_quantity"),
             F.sum("total_amount").cast("decimal(22,2)").alias("daily_revenue"))
        .withColumn(BATCH, F.lit(int(batch_id)))
    )
    write_batch_partitions(partial, partials_path(target), BATCH)


def start_daily_sales(stream: DataFrame, stores: DataFrame, target: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    spark = stream.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        load_batch(spark, batch, batch_id, target, stores)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def daily_sales_table(spark: SparkSession, target: str) -> DataFrame:
    """The running daily sales: partials summed per store and day."""
    partials = read_if_exists(spark, partials_path(target))
    if partials is None:
        schema = "location_id bigint, sale_date date, number_of_sales bigint, total_quantity bigint, " \
                 "daily_revenue decimal(22,2)"
        return spark.createDataFrame([], schema)
    return partials.groupBy("location_id", "sale_date").agg(
        F.sum("number_of_sales").cast("bigint").alias("number_of_sales"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("daily_revenue").cast("decimal(22,2)").alias("daily_revenue"),
    ).select(*DAILY_COLUMNS)


# Reference SQL (DuckDB) for the final daily table once every row is read.
STREAMING_DAILY_SALES_SQL = """SELECT location_id, CAST(sale_timestamp AS DATE) AS sale_date, count(*) AS number_of_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(total_amount) AS DECIMAL(22,2)) AS daily_revenue
FROM (SELECT DISTINCT * FROM purchases
      WHERE sale_timestamp IS NOT NULL AND location_id IN (SELECT location_id FROM stores)) s
GROUP BY location_id, CAST(sale_timestamp AS DATE)"""
