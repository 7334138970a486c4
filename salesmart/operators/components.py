"""Connected components of a link table, computed by joins.

Alternates two steps until nothing changes: every node passes its smallest
neighbour to its larger ones, then to its smaller ones. Each step keeps the
components and shortens the paths, so the links end as stars around the
smallest node of each component. Links stay distributed throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.config import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component
    is named by its smallest node. Loops and repeated links are allowed;
    nodes without another node do not appear. NULL ends are ignored."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .filter("u <> v").distinct().checkpoint()
    )
    before = None
    while True:
        edges = _to_smaller(_to_larger(edges)).checkpoint()
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return _with_centres(edges)
        before = state


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        edges.select(F.col("v").alias("u"), F.col("u").alias("larger"))
        .join(least, "u")
        .select(F.col("larger").alias("u"), F.least("u", "m").alias("v"))
        .distinct()
    )


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def _with_centres(stars: DataFrame) -> DataFrame:
    members = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = stars.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return members.union(centres)
