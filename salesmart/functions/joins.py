"""Joins on keys that are often NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_nullable_key(left: DataFrame, right: DataFrame, key: str, spread: int = 1024,
                           condition: Column | None = None) -> DataFrame:
    """Left join on a key that is often NULL (guest sales, for instance). A match
    must also meet the ``condition``, if there is one.

    A NULL key matches nothing, but in a shuffle join all NULLs hash to one
    reducer. The join therefore runs on the key together with a spread value: 0
    for a real key, and for a NULL key a number from 1 to ``spread`` hashed from
    the row itself. Both form one struct, because Spark would turn a separate
    constant column into a filter and shuffle on the key alone. The hash is of
    the row, so a retried task routes its rows the same way.
    """
    joined, other = "_join_key", "_other_key"

    def spread_key(value: Column) -> Column:
        return F.struct(F.col(key).alias("key"), value.cast("int").alias("spread"))

    scattered = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*left.columns), F.lit(spread)) + 1).otherwise(F.lit(0))
    match = F.col(joined) == F.col(other)
    return (
        left.withColumn(joined, spread_key(scattered))
        .join(right.withColumn(other, spread_key(F.lit(0))).drop(key), match if condition is None else match & condition, "left")
        .drop(joined, other)
    )
