"""Near-duplicate documents by an LSH forest over MinHash signatures.

Two documents are linked when their sets of 5-word shingles reach a Jaccard
similarity of ``threshold`` percent; groups are the connected components.

* Every text becomes its shingle set and a signature of 128 MinHash values or more.
  Documents with equal sets form one class, so a text copied a million times
  costs one row from here on.
* The signature is read in fixed orders of eight values each. Classes that
  share the first four values of an order with another class are sorted by the
  whole order, which puts the longest common prefixes next to each other. Each
  class is compared with its neighbours up to ``REACH`` places on: a sparse
  region is covered completely, a dense one as deep as its prefixes go.
  There are as many orders as it takes for two classes at the threshold to share
  none of the prefixes with a probability below 0.00001: 16 at 85 %, 22 at 80 %.
* Neighbours whose signatures agree well enough form clusters. The full shingle
  sets of the clustered classes alone are compared, and only links confirmed on
  them count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.config import ensure_checkpoint_dir
from salesmart.llm.shingles import WordHashes, minhash, minhash_factors, set_key, shingle_set
from salesmart.operators.components import connected_components

LEAST_ORDERS = 16
DEPTH = 8
SHARED_PREFIX = 4
#: Largest share of pairs at the threshold that no order may bring together.
MISSED = 0.00001
SEED = 20_11
#: Places in the sorted order that a class looks ahead.
REACH = 1024
#: A signature differs from the true similarity by more than this in at most one
#: of 20,000 pairs, with 128 values at 85 % and with 176 values at 80 %.
SLACK = 0.13
#: Shingles that one task compares at once; a larger cluster is cut into
#: blocks and every two blocks meet in a task.
BLOCK_SHINGLES = 2_000_000


def forest_orders(threshold: int) -> int:
    """How many orders find the pairs at a threshold in percent."""
    apart, orders = 1 - (threshold / 100) ** SHARED_PREFIX, LEAST_ORDERS
    while apart**orders > MISSED:
        orders += 1
    return orders


def near_duplicates(docs: DataFrame, threshold: int = 85) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` of the group and ``kept`` is
    true for that document. Texts that are NULL or hold no word have no
    shingles, belong to nothing and are kept. Repeated rows give repeated
    result rows; rows without a ``doc_id`` are left out. Other columns are
    ignored. An empty table gives an empty result.
    """
    return _grouped_rows(docs.filter("doc_id IS NOT NULL"), threshold).select(
        "doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept"))


def _row_key() -> Column:
    """Tells apart rows that differ in id or text; either may be NULL."""
    return F.xxhash64("doc_id", "text")


def _grouped_rows(docs: DataFrame, threshold: int) -> DataFrame:
    """``row_key, doc_id, n_shingles, group_key, component_id`` for each row.
    ``component_id`` is NULL if no row of the group has a ``doc_id``."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(_row_key().alias("row_key"), "doc_id", F.col("text").cast("binary").alias("text"))
    sketches = texts.mapInArrow(
        partial(_sketch, values=forest_orders(threshold) * DEPTH),
        "row_key long, doc_id long, n_shingles long, set_key binary, signature binary, marks binary"
    ).checkpoint()
    classes = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles", "signature", "marks")
        .agg(F.min("row_key").alias("class_id"), F.min("doc_id").alias("first_id"))
        .checkpoint()
    )
    texts = texts.select(F.col("row_key").alias("doc_id"), "text")
    groups = connected_components(_links(texts, classes, threshold))
    grouped = classes.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "set_key", "first_id", F.coalesce("component", "class_id").alias("component"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.select("set_key", "component").join(first, "component").checkpoint()
    alone = F.col("component").isNull()
    return sketches.select("row_key", "doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "row_key", "doc_id", "n_shingles", F.coalesce("component", "row_key").alias("group_key"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, threshold: int = 85) -> DataFrame:
    """One row of each near-duplicate group, with its columns unchanged: one with
    the smallest ``doc_id``. Rows without a ``doc_id`` are compared like all
    others and kept if no row of their group has one. Of repeated rows one stays."""
    kept = _grouped_rows(docs, threshold).filter("doc_id <=> component_id").groupBy("group_key").agg(
        F.min("row_key").alias("kept_row")).select("kept_row")
    # One row of each key first, so that a row repeated very often is not moved as often.
    rows = docs.groupBy(_row_key().alias("kept_row")).agg(F.first(F.struct(*docs.columns)).alias("kept_doc"))
    return rows.join(kept, "kept_row", "left_semi").select("kept_doc.*")


def _sketch(batches: Iterator[pa.RecordBatch], values: int) -> Iterator[pa.RecordBatch]:
    seen, factors = WordHashes(), minhash_factors(values, SEED)
    for batch in batches:
        sizes, keys, signatures, marks = [], [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), seen)
            signature = minhash(shingles, factors)
            sizes.append(len(shingles))
            keys.append(set_key(shingles))
            signatures.append(signature.astype(">u4").tobytes())
            marks.append(signature.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_key"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(signatures, pa.binary()), pa.array(marks, pa.binary())],
            ["row_key", "doc_id", "n_shingles", "set_key", "signature", "marks"],
        )


def _links(texts: DataFrame, classes: DataFrame, threshold: int) -> DataFrame:
    """Links between classes, confirmed on their full shingle sets; of each
    cluster only as many as keep its groups connected."""
    alike = _neighbours(classes, threshold / 100 - SLACK, forest_orders(threshold))
    clusters = connected_components(alike)
    members = clusters.join(classes.select(F.col("class_id").alias("node"), "n_shingles"), "node").checkpoint()
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("node"), "blocks")
    placed = members.join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component", own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    pairs = texts.join(placed, "doc_id").select(
        "doc_id", "text", "component",
        F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
    )

    def confirm(batch: pa.Table) -> pa.Table:
        seen = WordHashes()
        ids = np.array(batch.column("doc_id").to_pylist(), np.int64)
        ids, where = np.unique(ids, return_index=True)
        column = batch.column("text")
        sets = [shingle_set(column[int(i)].as_py(), seen) for i in where]
        found = linked(sets, threshold)
        return pa.table({"a": pa.array(ids[[a for a, _ in found]] if found else [], pa.int64()),
                         "b": pa.array(ids[[b for _, b in found]] if found else [], pa.int64())})

    return pairs.groupBy("component", "first", "second").applyInArrow(confirm, "a long, b long")


def _neighbours(classes: DataFrame, least: float, orders: int) -> DataFrame:
    """Pairs ``(a, b)`` of classes near each other in an order of the forest
    whose signatures agree in at least a share ``least`` of their values."""
    order = F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(orders - 1)),
        lambda i: F.substring("signature", i * (4 * DEPTH) + 1, F.lit(4 * SHARED_PREFIX)),
    )).alias("forest_order", "prefix")
    places = classes.select("class_id", order).select(
        "class_id", "forest_order", F.xxhash64("forest_order", "prefix").alias("region")
    )
    shared = places.groupBy("region").agg(F.count("class_id").alias("n")).filter("n > 1").select("region")
    rows = (
        places.join(shared, "region")
        .join(classes.select("class_id", "signature", "marks"), "class_id")
        .select("region", "class_id", "marks",
                F.substring("signature", F.col("forest_order") * (4 * DEPTH) + 1, F.lit(4 * DEPTH)).alias("prefix"))
        .repartitionByRange("region", "prefix", "class_id")
        .sortWithinPartitions("region", "prefix", "class_id")
        .select("region", "class_id", "marks")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0
        for batch in batches:
            marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint8).reshape(-1, orders * DEPTH)
            held.append((batch.column("region").to_numpy(), batch.column("class_id").to_numpy(), marks))
            size += len(marks)
            if size >= 8 * REACH:
                rows = tuple(map(np.concatenate, zip(*held, strict=True)))
                yield _alike(*rows, least)
                held = [tuple(x[-REACH:] for x in rows)]
                size = REACH
        if size:
            yield _alike(*map(np.concatenate, zip(*held, strict=True)), least)

    return rows.mapInArrow(compare, "a long, b long")


def _alike(regions: np.ndarray, ids: np.ndarray, marks: np.ndarray, least: float) -> pa.RecordBatch:
    """A spanning forest of the agreeing neighbours in a run of sorted rows."""
    needed = least * marks.shape[1]
    groups = _Groups(len(ids))
    ends = np.searchsorted(regions, regions, "right")
    for i in range(len(ids) - 1):
        end = min(int(ends[i]), i + 1 + REACH)
        if end > i + 1:
            same = np.count_nonzero(marks[i + 1:end] == marks[i], axis=1)
            for j in np.flatnonzero(same >= needed):
                groups.join(i, i + 1 + int(j))
    pairs = [(groups.top(i), i) for i in range(len(ids)) if groups.top(i) != i]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[[p[k] for p in pairs]] if pairs else [], pa.int64()) for k in (0, 1)], ["a", "b"]
    )


def linked(sets: list[np.ndarray], threshold: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets linked at ``threshold`` percent.

    Every two sets that share a shingle are compared through the list of sets
    each shingle occurs in; of the links, one per set joined is returned.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    if len(sets) < 2 or not sizes.sum():
        return []
    names, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_token = np.argsort(tokens, kind="stable")
    holders = owner[by_token]
    starts = np.searchsorted(tokens[by_token], np.arange(len(names) + 1))
    counts = np.diff(starts)
    groups, found, at = _Groups(len(sets)), [], 0
    for i, size in enumerate(sizes):
        mine = tokens[at:at + size]
        at += size
        mine = mine[counts[mine] > 1]
        lengths = counts[mine]
        if not len(mine):
            continue
        places = np.repeat(starts[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(holders[places], minlength=i)[:i]
        for j in np.flatnonzero((common > 0) & (100 * common >= threshold * (size + sizes[:i] - common))):
            if groups.join(int(j), i):
                found.append((int(j), i))
    return found


class _Groups:
    """Disjoint groups of the rows one task holds."""

    def __init__(self, size: int):
        self.above = list(range(size))

    def top(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = i = self.above[self.above[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.top(i), self.top(j)
        self.above[max(i, j)] = min(i, j)
        return i != j


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a data set."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
