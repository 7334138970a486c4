"""Merging the small files that a streaming load leaves.

A merge writes the rows of each month into a folder of its own and then adds one file to
the table's list of merges, which puts all of them in force at once. Nothing is deleted
or overwritten: readers that began earlier keep their files, and a merge that stops
halfway was never listed. Rows keep the number of their batch, so a batch that runs again
finds what it did before, and its files stay out of force.

One merge at a time is assumed. Files out of force may be removed once no reader needs them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.streaming.common import BATCH, live_parts, live_rows, merged_path, merges_path, read_if_exists

MONTH = schemas.FACT_PARTITION
#: Bytes of the small files that go into one merged file at most.
FILE_SIZE = 256 << 20
_PART = "file_part"


def _files(parts: list[DataFrame]) -> DataFrame:
    """``files`` and their ``bytes`` per month."""
    return reduce(DataFrame.unionAll, [
        p.select(MONTH, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")) for p in parts
    ]).distinct().groupBy(MONTH).agg(F.count("path").alias("files"), F.sum("size").alias("bytes"))


def merge_months(spark: SparkSession, path: str, order: str = "sale_id_nk", file_size: int = FILE_SIZE) -> DataFrame:
    """Merge the files of every month of the table at ``path`` that has new ones, and
    return ``sale_month, files_before, files_after``, the files that readers need.

    A month above ``file_size`` is split by a hash of ``order``, so that each task writes
    one file of bounded size.
    """
    parts = live_parts(spark, path)
    if not parts:
        raise LookupError(f"nothing loaded under {path}")
    before = {r[MONTH]: r for r in _files(parts).collect()}
    # The files of a DataFrame are listed when it is made: these are the batches that the rows below come from.
    fresh = {r[MONTH]: r["batches"] for r in parts[0].groupBy(MONTH).agg(F.collect_set(BATCH).alias("batches")).collect()}
    months = {m: -(-before[m]["bytes"] // file_size) for m in fresh if before[m]["files"] > 1}
    if months:
        listed = read_if_exists(spark, merges_path(path))
        earlier = {} if listed is None else {r[0]: r[1] for r in listed.groupBy(MONTH).agg(F.max_by("batches", "merge")).collect()}
        number = 0 if listed is None else listed.agg(F.max("merge")).first()[0] + 1
        number = _write(spark, parts, path, number, months, order)
        rows = [(number, m, sorted({*fresh[m], *earlier.get(m, [])})) for m in sorted(months)]
        spark.createDataFrame(rows, f"merge long, {MONTH} int, batches array<int>").coalesce(1).write.mode("append").parquet(
            merges_path(path))
    after = {r[MONTH]: r["files"] for r in _files(live_parts(spark, path)).collect()}
    return spark.createDataFrame([(m, before[m]["files"], after[m]) for m in sorted(before)],
                                 f"{MONTH} int, files_before long, files_after long")


def _write(spark: SparkSession, parts: list[DataFrame], path: str, number: int, months: dict[int, int], order: str) -> int:
    """Write the rows of ``months`` under the first free number from ``number`` on: one
    that stopped halfway has left its folder behind."""
    while read_if_exists(spark, merged_path(path, number)) is not None:
        number += 1
    pieces = F.create_map(*(F.lit(x) for pair in months.items() for x in pair))
    rows = reduce(DataFrame.unionByName, [p.select(parts[0].columns) for p in parts]).filter(F.col(MONTH).isin(list(months)))
    rows.withColumn(_PART, F.pmod(F.xxhash64(order), pieces[F.col(MONTH)]).cast("int")).repartition(MONTH, _PART).sortWithinPartitions(
        MONTH, _PART, order).write.partitionBy(MONTH, _PART).parquet(merged_path(path, number))
    return number


def merge_report(spark: SparkSession, path: str) -> DataFrame:
    """Merge the months of the sales fact at ``path``; per month its rows and revenue as
    read back afterwards, and the files before and after."""
    files = merge_months(spark, path)
    totals = live_rows(spark, path).groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
    return totals.join(files, MONTH).select(
        F.to_date(F.col(MONTH).cast("string"), "yyyyMM").alias("sale_month"), "fact_rows", "revenue", "files_before", "files_after")
