"""Mixing sources to target weights, measured in words.

Each document gets a random key from a hash of its id. A source's documents in
key order form one long epoch; running sums of their sizes say which documents
lie before the source's budget. A budget beyond the source's size takes whole
epochs first, then the same order again up to the cut.

The running sums are distributed: the leading bits of the key deal the
documents into ranges, each range is summed on its own, and the sums before a
range are added to those within it. A source may therefore hold any share of
all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.config import ensure_checkpoint_dir

#: Most times that a document may be repeated.
MOST_EPOCHS = 3
#: Documents per range of the random order, on average.
RANGE_DOCUMENTS = 20_000

#: Runs of anything but ASCII white space.
_WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """How much of each document a mix takes: ``doc_id, size, source_size,
    target, taken``.

    ``weights`` is ``(source, weight)``, one row per source; a source without a
    row weighs nothing. By default the sources weigh 1, 2, 3, 1, 2, 3 and so on
    in code point order, NULL last. The targets share the words of the whole
    corpus by weight; none exceeds ``MOST_EPOCHS`` times its source, and what
    that leaves over is shared again among the others.

    ``size`` is the number of words of a text, 0 for NULL. ``taken`` is a
    multiple of it, as documents are taken whole, and the cut goes where it
    comes nearest to the budget. The result depends on ids, sizes, sources and
    ``seed`` alone. Repeated rows count each; an empty table gives no rows.
    """
    return _taken(docs, weights, seed).select("doc_id", "size", "source_size", "target", "taken")


def _row_key() -> Column:
    """Tells apart documents that share an id; any of the three may be NULL."""
    return F.xxhash64("doc_id", "source", "text")


def _taken(docs: DataFrame, weights: DataFrame | None, seed: int) -> DataFrame:
    """The result of ``mix_sources`` with the ``row_key`` of each document."""
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("key"), _row_key().alias("row_key"),
    ).checkpoint()
    n = sized.count()
    ranges = max(1, -(-n // RANGE_DOCUMENTS))
    placed = sized.withColumn("part", F.floor((F.col("key") / 2.0**64 + 0.5) * ranges).cast("long"))

    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("before_part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    sources = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    plan = offsets.join(sources, F.col("source").eqNullSafe(sources["named"])).select(
        F.col("source").alias("in_source"), F.col("part").alias("in_part"), "before_part", "source_size", "target")

    within = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size")
    running = placed.withColumn(
        "before", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.col("target") - epochs * F.col("source_size")
    middle = F.col("before_part") + F.col("before") + F.col("size") / 2
    return running.join(
        plan, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("part") == F.col("in_part"))
    ).select(
        "row_key", "doc_id", "size", "source_size", "target",
        (F.col("size") * (epochs + (middle < budget).cast("int"))).cast("long").alias("taken"),
    )


def source_targets(sizes: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """``named, source_size, target`` per source, from ``(source, source_size)``.

    A level says how many words one unit of weight is worth. Sources are full
    in the order of their size per weight, so the level that shares all words
    follows from running sums over the sources: there is one row per source
    here, however many documents they hold.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    if weights is None:
        weighed = sizes.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
    else:
        given = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select(
            "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    everything = Window.partitionBy()
    fullest = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    earlier = fullest.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * MOST_EPOCHS
    levels = (
        weighed.withColumn("ratio", F.when(F.col("weight") > 0, limit / F.col("weight")).otherwise(F.lit(float("inf"))))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("full", F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("level", F.when(F.col("open") > 1e-9, (F.col("total") - F.col("full")) / F.col("open")))
        # The first source that its share does not fill sets the level for the rest.
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"])
    )
    share = F.coalesce(F.col("level"), F.lit(float("inf"))) * F.col("weight")
    target = F.when(F.col("weight") > 0, F.least(limit.cast("double"), share)).otherwise(F.lit(0.0))
    return levels.select(F.col("source").alias("named"), "source_size", target.alias("target"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """The documents of the mix, a document taken several times in as many
    rows, with their columns unchanged. A document without an id is drawn by its
    text; documents that share an id are told apart by source and text."""
    drawn = docs.select(F.struct(*docs.columns).alias("document"), F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "source", "text")
    times = _taken(drawn, weights, seed).filter("taken > 0").groupBy("row_key").agg(
        F.max(F.col("taken") / F.col("size")).cast("int").alias("times"))
    return drawn.select("document", _row_key().alias("row_key")).join(times, "row_key").select(
        "document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def word_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The default mix of all documents of a data set."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
