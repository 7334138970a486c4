"""Dense surrogate keys in natural-key order, at any data size.

A global ``row_number()`` would pull every key through one task, and
``monotonically_increasing_id`` alone leaves gaps that depend on the
partitioning. Instead the rows are range-partitioned by sampled quantiles (so a
dense cluster of keys still spreads over many tasks), sorted within each range,
and checkpointed so the partition contents are fixed. Each range then counts its
rows, a running sum over those counts (one row per range) gives each range's
offset, and the offsets are joined back. The result equals a global
``row_number()`` over the natural key and does not depend on partitioning,
parallelism or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.config import ensure_checkpoint_dir

_PART = "_sk_range"
_ROW = "_sk_row"
_BEFORE = "_sk_before"
_COPY = "_sk_copy"


def number_rows(df: DataFrame, order: str, out: str, offset: int = 0, ranges: int | None = None,
                distinct: bool = False) -> DataFrame:
    """Every row of ``df`` with ``out`` = ``offset`` + its 1-based position in
    ascending ``order``; rows that are equal in it get successive numbers or, where
    they count as copies (``distinct``), only one of them is kept.

    The rows are checkpointed to the session's checkpoint folder by the call.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(n, order)
    if distinct:
        # Copies lie in the same range, so they are found where the range is sorted anyway.
        copy = F.row_number().over(Window.partitionBy(order).orderBy(order))
        ranged = ranged.withColumn(_COPY, copy).filter(F.col(_COPY) == 1).drop(_COPY)
    ranged = (
        ranged.sortWithinPartitions(order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_BEFORE))
    # One row per range: bounded by the partition count, safe to broadcast.
    position = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(out, (F.col(_BEFORE) + position + F.lit(offset + 1)).cast("long"))
        .drop(_PART, _ROW, _BEFORE)
    )


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    out: str = "surrogate_key",
    offset: int = 0,
    ranges: int | None = None,
) -> DataFrame:
    """One row per distinct ``key`` (the first copy of repeated rows) with
    ``out`` = ``offset`` + its 1-based position in ascending ``key`` order.

    NULL keys are dropped: a NULL has no place in the order. Rows are shuffled
    once, with their copies; where a key has very many, remove them before.
    """
    return number_rows(df.filter(F.col(key).isNotNull()), key, out, offset, ranges, distinct=True)


def extend_surrogate_keys(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    out: str,
) -> DataFrame:
    """Keys for natural keys of ``incoming`` not yet in ``existing``: they
    continue from the current maximum in ascending natural-key order, and old
    keys are never reused or changed. Returns only the new rows."""
    new_rows = incoming.join(existing.select(key), key, "left_anti")
    current_max = existing.agg(F.coalesce(F.max(out), F.lit(0)).alias("m")).first()["m"]
    return assign_surrogate_keys(new_rows, key, out, offset=int(current_max))


# Reference SQL (DuckDB): dense keys for the distinct sale numbers of purchases.
SALE_KEYS_SQL = """SELECT sale_id, row_number() OVER (ORDER BY sale_id) AS surrogate_key
FROM (SELECT DISTINCT sale_id FROM purchases WHERE sale_id IS NOT NULL) t"""
