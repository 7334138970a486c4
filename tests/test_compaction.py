"""Merging the files of a streamed fact while it is read and loaded."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import mart
from salesmart.streaming import compaction, fact_load
from tests import fixtures
from tests.conftest import rows_of_spark


@pytest.fixture
def load(spark):
    """Loads sales of March and April in batches: ``load(batch, first_id, last_id)``."""
    t = fixtures.tables(spark)
    dims = mart.dim_customer(t["shoppers"]), mart.dim_product(t["products"]), mart.dim_location(t["stores"])
    target = tempfile.mkdtemp(prefix="merge-")

    def run(batch, first, last):
        at = lambda i: str(dt.datetime(2024, 3 + i % 2, 1 + i % 28, 12))
        rows = [(i, at(i), 1, "10.00", f"{i}.00", 10, 30, 40) for i in range(first, last + 1)]
        fact_load.load_batch(spark, spark.createDataFrame(fixtures.purchases_rows(rows), schemas.PURCHASES), batch, target, *dims)

    run.target, run.path = target, fact_load.fact_path(target)
    return run


def files(report):
    return {r[schemas.FACT_PARTITION]: (r["files_before"], r["files_after"]) for r in report.collect()}


def test_merge_load_and_merge_again(spark, load):
    for batch in range(3):
        load(batch, 10 * batch + 1, 10 * batch + 10)
    reader = fact_load.loaded_fact(spark, load.target)
    rows = rows_of_spark(reader)
    first = files(compaction.merge_months(spark, load.path))
    assert all(before >= 3 and after == 1 for before, after in first.values()) and set(first) == {202403, 202404}
    assert rows_of_spark(reader) == rows_of_spark(fact_load.loaded_fact(spark, load.target)) == rows
    assert files(compaction.merge_months(spark, load.path)) == {202403: (1, 1), 202404: (1, 1)}
    assert spark.read.parquet(f"{load.path}_merges").count() == 2

    # A merged batch that runs again, and a later one that repeats merged sales.
    load(2, 21, 30)
    assert rows_of_spark(fact_load.loaded_fact(spark, load.target)) == rows
    load(3, 25, 33)
    assert [r[0] for r in fact_load.loaded_fact(spark, load.target).select("sale_id_nk").orderBy("sale_id_nk").collect()] == list(range(1, 34))
    again = files(compaction.merge_months(spark, load.path))
    assert all(before >= 2 and after == 1 for before, after in again.values())
    report = compaction.merge_report(spark, load.path).agg(F.sum("fact_rows"), F.sum("revenue")).first()
    assert tuple(report) == (33, sum(range(1, 34)))


def test_a_merge_that_stops_changes_nothing(spark, load):
    load(0, 1, 10)
    load(1, 11, 20)
    rows = rows_of_spark(fact_load.loaded_fact(spark, load.target))
    # Written, but never listed.
    compaction._write(spark, compaction.live_parts(spark, load.path), load.path, 0, {202403: 1}, "sale_id_nk")
    assert rows_of_spark(fact_load.loaded_fact(spark, load.target)) == rows
    assert {after for _, after in files(compaction.merge_months(spark, load.path)).values()} == {1}
    assert rows_of_spark(fact_load.loaded_fact(spark, load.target)) == rows


def test_large_months_have_several_files(spark, load):
    load(0, 1, 40)
    load(1, 41, 80)
    size = sum(r["bytes"] for r in compaction._files(compaction.live_parts(spark, load.path)).collect()) // 4
    found = files(compaction.merge_months(spark, load.path, file_size=size))
    assert all(1 < after <= 3 for _, after in found.values())
    assert fact_load.loaded_fact(spark, load.target).count() == 80
