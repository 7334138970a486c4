"""Late arrivals, from purchases read as a stream.

A day's figures close some whole days after the day ends. What was recorded by then
counts as on time, the rest as late. Copies of a sale carry its time of recording, so
the state store only has to remember the sales of the last ``DISORDER``: an older copy
falls behind the watermark and is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.streaming.common import BATCH, read_if_exists, write_batch_partitions

#: How far behind the newest row a sale may arrive for the first time.
DISORDER = "30 days"


def figures_path(target: str) -> str:
    return f"{target}/day_figures"


def late_sales_path(target: str) -> str:
    return f"{target}/late_sales"


def load_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str, close_after: int) -> None:
    """Add the new sales of one micro-batch; safe to run again for the same batch.

    Sales on time are summed per store and day, late ones stay one by one, so one
    write holds both and the batch is evaluated once.
    """
    day = F.to_date("sale_timestamp")
    closed = F.date_add(day, 1 + close_after).cast("timestamp_ntz")
    late = F.when(F.col("recorded_at") >= closed, F.struct("sale_id", "recorded_at"))
    figures = batch.groupBy("location_id", day.alias("sale_date"), late.alias("late_sale")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
    write_batch_partitions(figures.withColumn(BATCH, F.lit(int(batch_id))), figures_path(target), BATCH)
    written = spark.read.parquet(figures_path(target)).filter((F.col(BATCH) == int(batch_id)) & F.col("late_sale").isNotNull())
    write_batch_partitions(
        written.select("late_sale.*", "location_id", "sale_date", F.col("revenue").alias("total_amount"), BATCH),
        late_sales_path(target), BATCH)


def start_late_sales(stream: DataFrame, stores: DataFrame, target: str, checkpoint: str, close_after: int = 1,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start watching ``stream``. Figures close ``close_after`` whole days after a day."""
    spark = stream.sparkSession
    sales = (
        stream.filter("sale_timestamp IS NOT NULL").join(stores.select("location_id"), "location_id", "left_semi")
        .select("sale_id", "sale_timestamp", "recorded_at", "location_id", "total_amount")
        # A watermark needs a moment in time; the session's time zone shifts all alike.
        .withColumn("moment", F.col("recorded_at").cast("timestamp"))
        .withWatermark("moment", DISORDER).dropDuplicates(["sale_id", "moment"])
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        load_batch(spark, batch, batch_id, target, close_after)

    writer = sales.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def late_sales_report(spark: SparkSession, target: str) -> DataFrame:
    """Sales and revenue per store and day, on time and late."""
    figures = read_if_exists(spark, figures_path(target))
    if figures is None:
        figures = spark.createDataFrame([], "location_id long, sale_date date, late_sale struct<sale_id:long>, sales long, revenue decimal(22,2)")
    late = F.col("late_sale").isNotNull()

    def total(column: str, condition, kind: str):
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast(kind)

    return figures.groupBy("location_id", "sale_date").agg(
        total("sales", ~late, "bigint").alias("sales_at_close"), total("revenue", ~late, "decimal(22,2)").alias("revenue_at_close"),
        total("sales", late, "bigint").alias("late_sales"), total("revenue", late, "decimal(22,2)").alias("late_revenue"))


# Reference SQL (DuckDB) for the report once every row is read.
LATE_SALES_SQL = """WITH s AS (
  SELECT *, CAST(sale_timestamp AS DATE) AS d, recorded_at >= CAST(sale_timestamp AS DATE) + INTERVAL 2 DAY AS late
  FROM (SELECT DISTINCT * FROM purchases WHERE sale_timestamp IS NOT NULL AND location_id IN (SELECT location_id FROM stores)) p)
SELECT location_id, d, count(*) FILTER (NOT late), coalesce(sum(total_amount) FILTER (NOT late), 0),
       count(*) FILTER (late), coalesce(sum(total_amount) FILTER (late), 0)
FROM s GROUP BY location_id, d"""
