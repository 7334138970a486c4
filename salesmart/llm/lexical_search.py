"""Ranked lexical search over all documents, exact to the last place.

A document is a vector with one impact per term, and its score for an item is
the inner product with the weights of the item's terms. The best documents are
found without scoring all of them:

* Each task orders its vectors by length and cuts them into buckets. By
  Cauchy-Schwarz no vector of a bucket scores more than the item's length times
  that of the longest vector in it. An item whose ``k``-th best score is higher is
  done with that bucket and all shorter ones.
* Inside a bucket the largest impact of each term bounds what that coordinate can
  add. Terms are read from the largest bound down until the others together cannot
  lift a new document into the best ones; a document met on the way survives if
  its partial score and the bounds of the unread terms reach the ``k``-th best.
* Survivors are scored again in full, in 64-bit integers.

Terms are runs of letters, digits and non-ASCII characters; A-Z are lower-cased.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.config import scratch_path

#: Bytes of item texts that are searched for in one pass over the documents.
PASS_BYTES = 64 << 20
#: Impacts that a task holds at once, and vectors in a bucket.
HELD_IMPACTS = 8_000_000
BUCKET_VECTORS = 4096
#: Groups in which the tasks' best are ranked before they are ranked together.
RANK_GROUPS = 1024

_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; none for NULL."""
    return (text or b"").translate(_FOLD).split()


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents with a score
    above 0 for each item; ties go to the smaller ``doc_id``.

    ``docs`` holds ``doc_id`` and ``text``, ``items`` holds ``item_id`` and
    ``text``; other columns are ignored. A term counts once per item, and rows that
    share an ``item_id`` make one item. A NULL or empty text has no terms. Documents
    without an id count in the statistics but are not ranked; repeated rows are
    ranked each. Where either table is empty, so is the result.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // PASS_BYTES))
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = [_search(docs, items.filter(part == i), k) for i in range(passes)]
    return reduce(DataFrame.unionAll, found)


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ranking for as many items as one pass takes."""
    spark = docs.sparkSession
    asked: dict[int | None, set[bytes]] = {}
    for row in items.select("item_id", F.col("text").cast("binary").alias("text")).toLocalIterator():
        asked.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}

    path = scratch_path(spark, "term-vectors")
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        _counter(vocabulary), "doc_id long, size long, terms array<int>, counts array<int>").write.parquet(path)
    vectors = spark.read.parquet(path)
    total, length = vectors.agg(F.count(F.lit(1)), F.sum("size")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    names = list(asked)
    wanted = [np.array(sorted(vocabulary[t] for t in asked[name]), np.int64) for name in names]
    search = _searcher(wanted, weights, total, length or 1, k)
    best = vectors.filter("doc_id IS NOT NULL AND size(terms) > 0").select(
        "doc_id", "size", "terms", "counts").mapInArrow(search, "item int, doc_id long, score long")
    order = [F.desc("score"), "doc_id"]
    for keys in (["item", "part"], ["item"]):
        best = best.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(RANK_GROUPS))) if "part" in keys else best
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= k)
    ids = spark.createDataFrame(list(enumerate(names)), "item int, item_id long")
    return best.join(ids, "item").select("item_id", "rank", "doc_id", "score")


def _counter(vocabulary: dict[bytes, int]):
    """Counts the terms of the vocabulary in each text that has any term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, terms, counts, ends = [], [], [], [], [0]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                words = terms_of(text.as_py())
                if words:
                    found = Counter(map(vocabulary.get, words))
                    found.pop(None, None)
                    ids.append(doc_id)
                    sizes.append(len(words))
                    terms += found.keys()
                    counts += found.values()
                    ends.append(len(terms))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts))],
                ["doc_id", "size", "terms", "counts"])

    return count


class Bucket:
    """Vectors of similar length, with the impacts of each term in a row."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.ids, self.sizes = ids, sizes
        places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        self.terms, self.impacts = terms[places], impacts[places]
        self.starts = np.cumsum(sizes) - sizes
        by_term = np.argsort(self.terms, kind="stable")
        self.rows = np.repeat(np.arange(len(ids)), sizes)[by_term]
        self.listed = self.impacts[by_term]
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(self.terms, minlength=vocabulary))])
        self.largest = np.zeros(vocabulary, np.int64)
        held = np.flatnonzero(np.diff(self.ends))
        self.largest[held] = np.maximum.reduceat(self.listed, self.ends[held])

    def survivors(self, wanted: np.ndarray, weights: np.ndarray, least: int, k: int) -> np.ndarray:
        """Rows whose score may reach both ``least`` and the ``k`` best here."""
        bounds = weights[wanted] * self.largest[wanted]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        unread = int(bounds.sum())
        partial = np.zeros(len(self.ids), np.int64)
        for i in order:
            if unread < least:
                break
            a, b = self.ends[wanted[i]], self.ends[wanted[i] + 1]
            partial[self.rows[a:b]] += weights[wanted[i]] * self.listed[a:b]
            unread -= int(bounds[i])
        if len(partial) > k:
            least = max(least, int(np.partition(partial, -k)[-k]))
        return np.flatnonzero((partial > 0) & (partial + unread >= least))

    def scores(self, rows: np.ndarray, by_term: np.ndarray) -> np.ndarray:
        """Full scores of some rows; ``by_term`` holds the weight of each term."""
        sizes = self.sizes[rows]
        places = np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(by_term[self.terms[places]] * self.impacts[places], np.cumsum(sizes) - sizes)


def _searcher(wanted: list[np.ndarray], weights: np.ndarray, total: int, length: int, k: int):
    """Finds the best documents of a task for every item."""
    norms = [math.sqrt(float((weights[w].astype(float) ** 2).sum())) for w in wanted]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in wanted]
        by_term = np.zeros(len(weights), np.int64)
        for held in _gathered(batches, HELD_IMPACTS):
            open_items = [i for i, w in enumerate(wanted) if len(w)]
            for longest, bucket in _buckets(held, total, length, len(weights), BUCKET_VECTORS):
                still_open = []
                for i in open_items:
                    ids, scores = best[i]
                    least = int(scores[-1]) if len(scores) == k else 1
                    # The margin covers the rounding of both lengths.
                    if norms[i] * longest * (1 + 1e-9) < least:
                        continue
                    still_open.append(i)
                    rows = bucket.survivors(wanted[i], weights, least, k)
                    if len(rows):
                        by_term[wanted[i]] = weights[wanted[i]]
                        ids = np.concatenate([ids, bucket.ids[rows]])
                        scores = np.concatenate([scores, bucket.scores(rows, by_term)])
                        by_term[wanted[i]] = 0
                        order = np.lexsort((ids, -scores))[:k]
                        best[i] = ids[order], scores[order]
                open_items = still_open
        items = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*best, strict=True)) if best else (items, items)
        yield pa.RecordBatch.from_arrays(
            [pa.array(items, pa.int32()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], ["item", "doc_id", "score"])

    return search


def _gathered(batches: Iterator[pa.RecordBatch], impacts: int) -> Iterator[pa.Table]:
    """Batches joined until they hold enough impacts to be worth ordering."""
    held, size = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            size += len(batch.column("terms").flatten())
        if size >= impacts:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _buckets(held: pa.Table, total: int, length: int, vocabulary: int, vectors: int) -> Iterator[tuple[float, Bucket]]:
    """The vectors from the longest to the shortest, in buckets, each with the
    length of its longest."""
    lists = held.column("terms").combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    terms = lists.flatten().to_numpy()
    counts = held.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
    relative = 50 + 50 * held.column("size").to_numpy() * total // length
    impacts = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(relative, sizes))
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    lengths = np.sqrt(np.add.reduceat(impacts.astype(float) ** 2, starts))
    ids, order = held.column("doc_id").to_numpy(), np.argsort(-lengths, kind="stable")
    for first in range(0, len(order), vectors):
        rows = order[first:first + vectors]
        yield float(lengths[rows[0]]), Bucket(ids[rows], starts[rows], sizes[rows].astype(np.int64), terms, impacts, vocabulary)


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents of a data set for each of its benchmark items."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
