"""Exact nearest vectors by the threshold algorithm.

Vectors are cut into blocks of candidates and blocks of queries, and every two
blocks meet in one task. A task sorts its candidates once per dimension. A query
reads the lists of all dimensions from their best end, scores each vector it meets
in full, and adds up the values at its current depth: no vector further down can
score more. It stops as soon as that bound is below its ``k``-th best score. The
best of every block are merged at the end.

Components count as integers, ``floor(256 * x)``, so scores have no rounding error.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 1024

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class SortedLists:
    """The candidates of one block with a sorted list per dimension."""

    first_depth = 32

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.lists, axis=0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """``(vec_id, score)`` of the ``k`` highest scores, ties to the smaller
        id, without the query's own id."""
        count = len(self.ids)
        rising = query > 0
        dims = np.flatnonzero(query)
        open_rows = self.ids != query_id
        rows, scores = np.empty(0, np.int64), np.empty(0)
        depth, step = 0, self.first_depth
        while depth < count:
            end = min(count, depth + step)
            ahead = np.concatenate([self.lists[count - end:count - depth][:, dims[rising[dims]]].ravel(),
                                    self.lists[depth:end][:, dims[~rising[dims]]].ravel()])
            met = np.zeros(count, bool)
            # A query of zeros has no list to read and takes all rows at once.
            met[ahead if len(dims) else slice(None)] = True
            new = np.flatnonzero(met & open_rows)
            open_rows[new] = False
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            if len(rows) > k:
                kept = np.lexsort((rows, -scores))[:k]
                rows, scores = rows[kept], scores[kept]
            bound = np.where(rising, self.values[count - end], self.values[end - 1]) @ query
            if not len(dims) or len(rows) == k and bound < scores.min():
                break
            depth, step = end, 2 * step
        kept = np.lexsort((rows, -scores))
        return [(int(self.ids[rows[i]]), int(scores[i])) for i in kept]


def _usable(vector: Column) -> Column:
    largest = F.lit(float("inf"))
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the ``k``
    rows of ``vectors`` with the largest inner product.

    Both hold ``vec_id`` and ``embedding``. A vector that has no id, is NULL or holds a
    NULL or a non-finite component takes no part; shorter ones count as filled up with
    zeros. Ties go to the smaller id, and fewer rows come back where there are
    fewer candidates. Repeated queries are answered once.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector")
    vectors, queries = (df.filter("vec_id IS NOT NULL") for df in (vectors, queries))
    rows = vectors.filter(_usable(F.col("embedding"))).select("vec_id", scaled)
    asked = queries.filter(_usable(F.col("embedding"))).select("vec_id", scaled).dropDuplicates(["vec_id"])
    blocks = max(1, -(-vectors.count() // CANDIDATE_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)
        return df.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), everywhere)

    left = dealt(rows, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    right = dealt(asked, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(wanted):
            width = max(max(map(len, t.column("vector").to_pylist())) for t in (candidates, wanted))
            lists = SortedLists(candidates.column("vec_id").to_numpy(), _matrix(candidates, width))
            for query_id, query in zip(wanted.column("vec_id").to_pylist(), _matrix(wanted, width), strict=True):
                found += [(query_id, vec_id, score) for vec_id, score in lists.best(query_id, query, k)]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [[], [], []], schema=_FOUND)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of a data set for one row in fifty, searched
    among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))
