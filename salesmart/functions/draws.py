"""Seeded pseudo-random draws that depend only on a seed and a row id.

A draw is a 64-bit hash of (seed, stream, id), so the same parameters give the
same values whatever the partitioning, on any number of executors, and a
retried task reproduces its rows exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, stream: str, row_id: Column) -> Column:
    """A non-negative 63-bit integer drawn for ``row_id`` from stream ``stream``."""
    return F.xxhash64(F.lit(int(seed)), F.lit(stream), row_id).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def uniform_int(seed: int, stream: str, row_id: Column, n: Column | int) -> Column:
    """Uniform integer in ``[0, n)``."""
    bound = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(draw(seed, stream, row_id), bound.cast("long"))


def weighted_choice(seed: int, stream: str, row_id: Column, weights: list[tuple[int, int]]) -> Column:
    """Value drawn with integer percent weights, e.g. ``[(1, 50), (2, 25), ...]``."""
    roll = uniform_int(seed, stream, row_id, sum(w for _, w in weights))
    expr = None
    upper = 0
    for value, weight in weights:
        upper += weight
        expr = (F.when(roll < upper, F.lit(value)) if expr is None
                else expr.when(roll < upper, F.lit(value)))
    return expr
