"""Streaming loads: arrival-ordered files, several micro-batches, a stop and
a restart, and a replayed batch, against the batch definitions."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators import mart
from salesmart.plans import jobs
from salesmart.streaming import common, daily_sales, fact_load
from tests.conftest import assert_same_rows, data_dir, rows_of_spark

CHUNKS = 6


@pytest.fixture(scope="module")
def landing(spark):
    """Purchases of sf0.01 cut into files in recorded_at order, with stores."""
    source = data_dir("sf0.01")
    purchases = spark.read.parquet(f"{source}/purchases.parquet")
    ordered = purchases.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy("recorded_at", "sale_id")))
    folder = tempfile.mkdtemp(prefix="landing-")
    staged = tempfile.mkdtemp(prefix="chunks-") + "/by_chunk"
    ordered.write.partitionBy("_chunk").parquet(staged)
    return {"source": source, "folder": folder, "staged": staged}


def _arrive(spark, landing, chunks):
    """Move chunks into the landing folder as one file each, oldest first."""
    for i in chunks:
        if os.path.exists(os.path.join(landing["folder"], f"chunk-{i:03d}.parquet")):
            continue
        df = spark.read.parquet(f"{landing['staged']}/_chunk={i}")
        path = f"{landing['folder']}/part-{i:03d}"
        df.coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), os.path.join(landing["folder"], f"chunk-{i:03d}.parquet"))
        stamp = 1_700_000_000 + i * 100
        os.utime(os.path.join(landing["folder"], f"chunk-{i:03d}.parquet"), (stamp, stamp))


def test_fact_load_survives_restart(spark, landing):
    target = tempfile.mkdtemp(prefix="fact-")
    checkpoint = tempfile.mkdtemp(prefix="fact-ckpt-")
    _arrive(spark, landing, range(1, 4))
    t = jobs.tables(spark, landing["source"])
    dims = {"c": mart.dim_customer(t.shoppers), "p": mart.dim_product(t.products), "l": mart.dim_location(t.stores)}
    stream = common.purchases_stream(spark, landing["folder"], "chunk-*.parquet", files_per_trigger=1)
    fact_load.start_fact_load(stream, target, checkpoint, dims["c"], dims["p"], dims["l"]).awaitTermination()
    first = fact_load.loaded_fact(spark, target).count()
    assert first > 0

    _arrive(spark, landing, range(4, CHUNKS + 1))
    stream = common.purchases_stream(spark, landing["folder"], "chunk-*.parquet", files_per_trigger=1)
    fact_load.start_fact_load(stream, target, checkpoint, dims["c"], dims["p"], dims["l"]).awaitTermination()

    loaded = fact_load.loaded_fact(spark, target)
    assert loaded.select("sales_key").distinct().count() == loaded.count()
    batch_fact = jobs.fact_sales(spark, landing["source"])
    columns = [c for c in batch_fact.columns if c != "sales_key"]
    assert rows_of_spark(loaded.select(*columns)) == rows_of_spark(batch_fact.select(*columns))
    calendar = fact_load.loaded_dim_date(spark, target)
    assert rows_of_spark(calendar) == rows_of_spark(mart.dim_date(t.purchases))


def test_replayed_batch_changes_nothing(spark, landing):
    target = tempfile.mkdtemp(prefix="fact-replay-")
    t = jobs.tables(spark, landing["source"])
    c, p, l = mart.dim_customer(t.shoppers), mart.dim_product(t.products), mart.dim_location(t.stores)
    chunks = [spark.read.schema(t.purchases.schema).parquet(f"{landing['staged']}/_chunk={i}") for i in (1, 2)]
    fact_load.load_batch(spark, chunks[0], 0, target, c, p, l)
    fact_load.load_batch(spark, chunks[1], 1, target, c, p, l)
    once = rows_of_spark(fact_load.loaded_fact(spark, target))
    fact_load.load_batch(spark, chunks[1], 1, target, c, p, l)
    assert rows_of_spark(fact_load.loaded_fact(spark, target)) == once


def test_daily_sales_stream_matches_reference(spark, landing):
    _arrive(spark, landing, range(1, CHUNKS + 1))
    target = tempfile.mkdtemp(prefix="daily-")
    checkpoint = tempfile.mkdtemp(prefix="daily-ckpt-")
    t = jobs.tables(spark, landing["source"])
    stream = common.purchases_stream(spark, landing["folder"], "chunk-*.parquet", files_per_trigger=2)
    daily_sales.start_daily_sales(stream, t.stores, target, checkpoint).awaitTermination()
    # A restart with nothing new and a replayed batch leave the table as it is.
    stream = common.purchases_stream(spark, landing["folder"], "chunk-*.parquet", files_per_trigger=2)
    daily_sales.start_daily_sales(stream, t.stores, target, checkpoint).awaitTermination()
    table = daily_sales.daily_sales_table(spark, target)
    assert_same_rows(table, daily_sales.STREAMING_DAILY_SALES_SQL, landing["source"])


def test_registered_streaming_jobs_read_whole_table(spark):
    folder = data_dir("sf0.001")
    fact = jobs.incremental_fact_load(spark, folder)
    assert fact.count() == jobs.fact_sales(spark, folder).count()
    assert_same_rows(jobs.streaming_daily_sales(spark, folder), daily_sales.STREAMING_DAILY_SALES_SQL, folder)


def test_star_queries_run_on_the_streamed_mart(spark, landing):
    from salesmart.operators import analytics
    _arrive(spark, landing, range(1, CHUNKS + 1))
    target = tempfile.mkdtemp(prefix="fact-star-")
    checkpoint = tempfile.mkdtemp(prefix="fact-star-ckpt-")
    t = jobs.tables(spark, landing["source"])
    c, p, l = mart.dim_customer(t.shoppers), mart.dim_product(t.products), mart.dim_location(t.stores)
    stream = common.purchases_stream(spark, landing["folder"], "chunk-*.parquet", files_per_trigger=2)
    fact_load.start_fact_load(stream, target, checkpoint, c, p, l).awaitTermination()
    streamed = fact_load.loaded_star(spark, target, c, p, l)
    assert streamed.daily is not None
    batch_star = jobs.star_for(spark, landing["source"])
    for query in (analytics.sales_summary_star, analytics.pair_report, analytics.peak_day_star):
        assert rows_of_spark(query(streamed)) == rows_of_spark(query(batch_star))
