"""Pieces shared by the streaming loads.

Each micro-batch writes only partitions tagged with its own batch id, in
dynamic overwrite mode. When a query restarts, Spark re-runs the last batch
whose offsets were logged but not committed, with the same input; it then
rewrites exactly the same partitions, so nothing is lost or loaded twice.
Repeated sales are recognised against what earlier batches wrote, reading
only the months the new batch touches (a copy of a sale has the same sale
time, hence the same month partition).

Batches leave many small files. ``compaction.merge_months`` merges them and lists what
it merged; readers go by that list (``live_parts``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas

BATCH = "load_batch"


#: Files that one batch takes at most, so that a long backlog is worked off in
#: batches of a size that the cluster can repeat after a failure.
FILES_PER_TRIGGER = 1000


def purchases_stream(spark: SparkSession, path: str, pattern: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Purchases arriving under ``path`` as an unbounded stream with the fixed
    schema, oldest files first. ``path`` is a landing folder, a table stored as a
    folder of part files, or a glob; ``pattern`` selects file names."""
    reader = spark.readStream.schema(schemas.PURCHASES).option(
        "maxFilesPerTrigger", int(files_per_trigger or FILES_PER_TRIGGER))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merges_path(path: str) -> str:
    """The list of merges of the table at ``path``: one row per merge and month."""
    return f"{path}_merges"


def merged_path(path: str, merge: int) -> str:
    return f"{path}_merged/{merge}"


def live_parts(spark: SparkSession, path: str) -> list[DataFrame]:
    """The files in force of a table written in batches, as one DataFrame per place: for
    each month those of its latest merge, and the batches which that did not hold."""
    merges = read_if_exists(spark, merges_path(path))
    # At most one row per month of the calendar.
    latest = [] if merges is None else merges.groupBy(schemas.FACT_PARTITION).agg(
        F.max_by(F.struct("merge", "batches"), "merge").alias("m")).select(schemas.FACT_PARTITION, "m.*").collect()
    batches = read_if_exists(spark, path)
    if batches is None:
        return []
    month = F.col(schemas.FACT_PARTITION)
    held: dict[int, list[int]] = {}
    for row in latest:
        batches = batches.filter(~((month == row[0]) & F.col(BATCH).isin(row["batches"])))
        held.setdefault(row["merge"], []).append(row[0])
    return [batches, *(spark.read.parquet(merged_path(path, m)).filter(month.isin(months)) for m, months in held.items())]


def live_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a table written in batches, or None before the first."""
    parts = live_parts(spark, path)
    return reduce(DataFrame.unionByName, [p.select(parts[0].columns) for p in parts]) if parts else None


class BatchExtent:
    """Where a micro-batch's sales lie: its month partitions and sale-id range.
    One small aggregate; the month list is bounded by the calendar."""

    def __init__(self, df: DataFrame, id_column: str = "sale_id"):
        row = df.agg(
            F.array_sort(F.collect_set(schemas.FACT_PARTITION)).alias("months"),
            F.min(id_column).alias("lo"),
            F.max(id_column).alias("hi"),
        ).first()
        self.months = [m for m in (row["months"] or []) if m is not None]
        self.lo, self.hi = row["lo"], row["hi"]


def earlier_rows(spark: SparkSession, path: str, extent: BatchExtent, batch_id: int,
                 id_column: str) -> DataFrame | None:
    """Rows written by earlier batches that could repeat a sale of this batch.

    Only the batch's months are read (partition pruning), and only row groups
    whose sale-id statistics overlap the batch's range (the range is a pushed
    filter; files are written sorted by sale id). A copy of a sale has the
    same id and month, so it is always within both.
    """
    existing = live_rows(spark, path)
    if existing is None or not extent.months:
        return None
    return existing.filter(
        F.col(schemas.FACT_PARTITION).isin(extent.months)
        & (F.col(BATCH) < F.lit(batch_id))
        & F.col(id_column).between(extent.lo, extent.hi))


def write_batch_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace exactly the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
