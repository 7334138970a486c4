"""A Merkle manifest of a dataset: one digest for all documents, and for each document
the witness that ties it to that digest.

The documents of a source, in order of their ids, are the leaves of a tree in which
every three neighbours become the digest of their digests; the last run may be
shorter. The roots of the sources are in turn the leaves of one last tree.

Trees are built by appending. A task takes an aligned block of leaves and appends one
after the other. A leaf starts with an empty witness; whenever a run of three is
complete, each leaf below it gets its siblings in that run, and their parent is
appended one level up. The root of a block is then appended to a tree over the blocks
of its source, and the witnesses within a block go on with that of its root. A source
with any number of documents is therefore spread over as many tasks as it has blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.config import scratch_path
from salesmart.operators.keys import number_rows

RUN = 3
#: Levels that one task builds.
BLOCK_LEVELS = 8

#: The columns of a document that its leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")

WITNESS = "array<struct<before:string,after:string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf_digest(columns: Sequence[Column | str] = COVERED) -> Column:
    """SHA-256 over the given values: each is its length in bytes, a colon and its text
    as UTF-8, or a dash for NULL, so no two documents read alike."""
    def framed(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def folded_root(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf leads to with its witness. It is the manifest's root if the
    document is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


class Appender:
    """A tree that grows leaf by leaf and keeps every leaf's witness."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        #: Per level: the nodes of the open run, each with the range of its leaves.
        self.open: list[list[tuple[str, int, int]]] = [[]]
        self.nodes = [0]

    def append(self, digest: str) -> None:
        place = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, (digest, place, place + 1))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
            self.nodes.append(0)
        self.open[level].append(node)
        self.nodes[level] += 1
        if len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Close the open run: extend the witnesses below it and append the parent."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, last) in enumerate(run):
            step = "".join(digests[:i]), "".join(digests[i + 1:])
            for leaf in range(first, last):
                self.witnesses[leaf].append(step)
        self._add(level + 1, (hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2]))

    def finish(self, levels: int | None = None) -> str:
        """Close all runs and return the root: the one node left, or with ``levels``
        the node at that level, however few nodes there are."""
        level = 0
        while self.nodes[level] > 1 if levels is None else level < levels:
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def _grow(rows: pa.Table, levels: int) -> tuple[Appender, str, pa.Table]:
    """The tree of one block, its root, and the rows in their order."""
    rows = rows.sort_by("place")
    tree = Appender()
    for digest in rows.column("digest").to_pylist():
        tree.append(digest)
    return tree, tree.finish(levels if rows.column("leaves")[0].as_py() > RUN**levels else None), rows


def _block_root(rows: pa.Table, levels: int) -> pa.Table:
    root = _grow(rows, levels)[1]
    first = rows.slice(0, 1)
    leaves = -(-first.column("leaves")[0].as_py() // RUN**levels)
    return pa.table({"tree": first.column("tree"), "place": first.column("block"), "leaves": pa.array([leaves], pa.int64()),
                     "digest": [root]})


def _witness_rows(rows: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Each leaf of a block with its witness in the block and that of the block's root."""
    tree, _, rows = _grow(rows, levels)
    rest = [(x["before"], x["after"]) for x in above.column("witness")[0].as_py()]
    steps = [{"before": a, "after": b} for witness in tree.witnesses for a, b in (*witness, *rest)]
    ends = [0]
    for witness in tree.witnesses:
        ends.append(ends[-1] + len(witness) + len(rest))
    witnesses = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(steps, _STEP))
    return rows.drop_columns(["leaves", "block"]).append_column("witness", witnesses)


class Forest:
    """Trees over ``nodes(tree, place, leaves, digest)``, where ``place`` counts the
    leaves of a tree from 0 and ``leaves`` is their number. A task builds ``levels``
    levels at once."""

    def __init__(self, nodes: DataFrame, levels: int):
        self.levels = levels
        self.path = scratch_path(nodes.sparkSession, "merkle")
        self.stages: list[DataFrame] = []
        self._append(nodes)
        # Each stage has 3**levels times fewer nodes, until every tree has one left.
        while self.stages[-1].filter("leaves > 1").head(1):
            self._append(self.stages[-1].select("tree", "block", "place", "leaves", "digest").groupBy("tree", "block").applyInArrow(
                lambda rows: _block_root(rows, levels), "tree long, place long, leaves long, digest string"))

    def _append(self, nodes: DataFrame) -> None:
        path = f"{self.path}/{len(self.stages)}"
        nodes.withColumn("block", F.floor(F.col("place") / RUN**self.levels)).write.parquet(path)
        self.stages.append(nodes.sparkSession.read.parquet(path))

    def roots(self) -> DataFrame:
        """``tree, digest`` of every root."""
        return self.stages[-1].select("tree", "digest")

    def witnesses(self, above: DataFrame) -> DataFrame:
        """The nodes with their other columns and a ``witness``. ``above(tree, witness)``
        says how the witnesses go on above the root of each tree."""
        levels = self.levels
        found = self.stages[-1].drop("leaves", "block").join(above, "tree")
        for stage in reversed(self.stages[:-1]):
            roots = found.select("tree", F.col("place").alias("block"), "witness")
            kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stage.drop("leaves", "block").schema)
            found = stage.groupBy("tree", "block").cogroup(roots.groupBy("tree", "block")).applyInArrow(
                lambda rows, root: _witness_rows(rows, root, levels), f"{kept}, witness {WITNESS}")
        return found


def build_manifest(docs: DataFrame, keep: Sequence[str] = (), levels: int = BLOCK_LEVELS) -> DataFrame:
    """``doc_id, leaf, subroot, root, witness`` for every document, and the columns named
    in ``keep``.

    ``docs`` has the columns ``COVERED``; any may be NULL. Documents without a source
    form a source of their own, which comes first; sources are ordered by their UTF-8
    bytes. Rows with one id are ordered by their leaves, and equal rows have places of
    their own. The witness holds, from the leaf up, the digests before and after it in
    each run. An empty table gives no rows.
    """
    leaves = docs.select(F.struct("source", "doc_id", leaf_digest().alias("leaf")).alias("position"),
                         F.struct("doc_id", *keep).alias("document"))
    numbered = number_rows(leaves, "position", "number").withColumn("source", F.col("position.source"))

    sources = numbered.groupBy("source").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("leaves"))
    sources = number_rows(sources, "source", "tree").withColumnRenamed("source", "of")
    by_source = Forest(numbered.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "leaves", F.col("position.leaf").alias("digest"), "document"), levels)

    subroots = by_source.roots()
    over_sources = Forest(subroots.select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(sources.count()).alias("leaves"), "digest"), levels)
    root = over_sources.roots().first() or {"digest": None}
    nothing = over_sources.roots().select("tree", F.array().cast(WITNESS).alias("witness"))
    above = over_sources.witnesses(nothing).select((F.col("place") + 1).alias("tree"), "witness")
    return by_source.witnesses(above).join(subroots.withColumnRenamed("digest", "subroot"), "tree").select(
        "document.doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root["digest"]).cast("string").alias("root"), "witness",
        *(F.col("document").getField(name).alias(name) for name in keep))
