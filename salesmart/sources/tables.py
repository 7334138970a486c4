"""Scanning named tables with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one Parquet table with its declared schema.

    The schema is given, not inferred, so a scan costs no extra job and the
    column types are the warehouse's own. Projections and filters applied
    later reach the Parquet reader (column pruning, pushed filters).
    """
    schema = schemas.ALL_TABLES[name]
    return spark.read.schema(schema).parquet(path)


@dataclass
class Tables:
    """The tables of one data set, found in a folder as ``<name><suffix>``.

    ``Tables(spark, "/data/sales")`` reads ``/data/sales/purchases.parquet`` and
    so on; a warehouse folder of table directories uses ``suffix=""``. Each
    table is scanned lazily on first use and the same DataFrame is reused, so
    Spark can share identical scans within one plan.
    """

    spark: SparkSession
    folder: str
    suffix: str = ".parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL_TABLES:
            raise AttributeError(name)
        return self.table(name)
