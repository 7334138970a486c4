"""A warehouse folder of versioned, all-or-nothing table sets.

Plain Parquet has no transactions, and overwriting a table that is being read
fails. Each publish therefore writes every table of a layer (staging, mart, ...)
under a fresh version folder and, only when all writes have succeeded, appends
one row to the warehouse's commit log, itself a small Parquet table. Readers
take the newest committed version of a layer, so they never see a partial set,
and a failed or interrupted load leaves the previous version readable. One
writer per layer is assumed. Old versions are kept; retention is left to the
operator of the warehouse.

A version may write only some months of its partitioned tables. Its commit then
says which version each month is read from.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampNTZType

from salesmart import schemas

LOG_SCHEMA = StructType(
    [
        StructField("layer", StringType(), False),
        StructField("version", StringType(), False),
        StructField("committed_at", TimestampNTZType(), False),
        StructField("fingerprint", StringType(), True),
        StructField("row_counts", MapType(StringType(), LongType()), True),
        StructField("month_versions", MapType(IntegerType(), StringType()), True),
        StructField("load_time", TimestampNTZType(), True),
    ]
)

# Tables stored partitioned, and by which column.
PARTITIONED = {"fact_sales_dw": schemas.FACT_PARTITION, "agg_daily_sales": schemas.FACT_PARTITION}


class Warehouse:
    """Versioned layers of tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ----------------------------------------------------------------- writing
    def publish(
        self,
        layer: str,
        tables: dict,
        fingerprint: str | None = None,
        kept_months: dict[int, str] | None = None,
        load_time: dt.datetime | None = None,
    ) -> dict[str, int]:
        """Write all ``tables`` as a new version of ``layer`` and commit it. The commit
        log keeps ``load_time``, the time that the load stands for.

        ``kept_months`` names months of the partitioned tables that are not among
        the written rows, with the version that holds them.

        A value may be a DataFrame or a function that receives the tables
        written so far (read back from storage) and returns a DataFrame; the
        fact is built that way from the dimensions exactly as written. Returns
        the rows written per table, counted during the write itself.
        """
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        counts: dict[str, int] = {}
        written: dict[str, DataFrame] = {}

        def write(name: str, df: DataFrame) -> None:
            counts[name] = write_counted(df, self.table_path(layer, version, name), PARTITIONED.get(name))
            written[name] = read_stored(self.spark, self.table_path(layer, version, name), name)

        # Tables given as DataFrames do not depend on each other: their jobs
        # are submitted together and share the cluster. Dependent tables
        # follow one by one, in the order given.
        independent = {n: v for n, v in tables.items() if not callable(v)}
        with ThreadPoolExecutor(max_workers=max(1, min(len(independent), 8))) as pool:
            for future in [pool.submit(write, n, v) for n, v in independent.items()]:
                future.result()
        for name, value in tables.items():
            if callable(value):
                write(name, value(written))
        months = None
        if kept_months is not None:
            partitioned = [n for n in tables if n in PARTITIONED]
            # At most one row per month of the calendar.
            new = {r[0] for n in partitioned for r in written[n].select(PARTITIONED[n]).distinct().collect()}
            months = kept_months | dict.fromkeys(new, version)
            for name in partitioned:
                counts[name] = self._from_months(layer, name, months).count()
        self._commit(layer, version, fingerprint, {n: counts[n] for n in tables}, months, load_time)
        return {n: counts[n] for n in tables}

    def _commit(self, layer: str, version: str, fingerprint: str | None, counts: dict[str, int],
                months: dict[int, str] | None, load_time: dt.datetime | None) -> None:
        row = (layer, version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), fingerprint, counts, months, load_time)
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    # ----------------------------------------------------------------- reading
    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def table_path(self, layer: str, version: str, name: str) -> str:
        return f"{self.root}/{layer}/{version}/{name}"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def current(self, layer: str):
        """The newest committed version row of ``layer``, or None."""
        rows = (
            self.commits()
            .filter(F.col("layer") == layer)
            .orderBy(F.col("committed_at").desc(), F.col("version").desc())
            .limit(1)
            .collect()
        )
        return rows[0] if rows else None

    def has(self, layer: str, names=None) -> bool:
        row = self.current(layer)
        if row is None:
            return False
        return all(n in (row["row_counts"] or {}) for n in (names or []))

    def table(self, layer: str, name: str, version: str | None = None, commit=None) -> DataFrame:
        """Read one table of the newest (or the given) committed version. A
        commit-log row that is at hand spares reading the log."""
        if commit is None and (version is None or name in PARTITIONED):
            commit = self.current(layer) if version is None else self.commits().filter(
                (F.col("layer") == layer) & (F.col("version") == version)).first()
            if commit is None:
                raise LookupError(f"layer {layer!r} has no committed version {version or ''} in {self.root}")
        if commit is not None and name in PARTITIONED and commit["month_versions"] is not None:
            return self._from_months(layer, name, commit["month_versions"])
        return read_stored(self.spark, self.table_path(layer, version or commit["version"], name), name)

    def _from_months(self, layer: str, name: str, months: dict[int, str]) -> DataFrame:
        """A partitioned table whose months lie in several versions."""
        held: dict[str, list[int]] = {}
        for month, version in months.items():
            held.setdefault(version, []).append(month)
        if not held:
            return self.spark.createDataFrame([], stored_schema(name))
        return reduce(DataFrame.unionAll, [
            read_stored(self.spark, self.table_path(layer, version, name), name).filter(F.col(PARTITIONED[name]).isin(part))
            for version, part in sorted(held.items())])


def write_counted(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "errorifexists") -> int:
    """Write ``df`` as Parquet and return the rows written, observed during
    the write itself."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def stored_schema(name: str) -> StructType:
    """A table's schema as stored, partition column included."""
    schema = schemas.ALL_TABLES[name]
    if name in PARTITIONED:
        return StructType(schema.fields + [StructField(PARTITIONED[name], IntegerType(), True)])
    return schema


def read_stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table written by ``Warehouse.publish`` with its declared schema."""
    return spark.read.schema(stored_schema(name)).parquet(path)
