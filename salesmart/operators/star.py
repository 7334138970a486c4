"""The star schema as a set of DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions import dates
from salesmart.operators.mart import daily_aggregate


@dataclass
class Star:
    """The five mart tables and, when built, the daily aggregate. ``fact``
    and ``daily`` carry the ``sale_month`` storage partition column."""

    fact: DataFrame
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_location: DataFrame
    daily: DataFrame | None = None

    @classmethod
    def from_warehouse(cls, warehouse, layer: str = "mart", commit=None) -> "Star":
        """The newest committed star of ``warehouse``, or the one of the given
        commit-log row."""
        if commit is None:
            commit = warehouse.current(layer)
            if commit is None:
                raise LookupError(f"no committed {layer} in {warehouse.root}")
        has_daily = "agg_daily_sales" in (commit["row_counts"] or {})
        read = lambda name: warehouse.table(layer, name, commit=commit)
        return cls(
            fact=read("fact_sales_dw"), dim_date=read("dim_date"), dim_customer=read("dim_customer"),
            dim_product=read("dim_product"), dim_location=read("dim_location"),
            daily=read("agg_daily_sales") if has_daily else None,
        )

    def fact_table(self) -> DataFrame:
        """The fact with exactly its declared columns."""
        return self.fact.select([f.name for f in schemas.FACT_SALES.fields])

    def sales(self, start=None, end=None, product_id=None, location_id=None) -> DataFrame:
        """Fact rows of a period (whole days), optionally of one product and
        one store given by natural ids. The month partitions outside the
        period are pruned before any file is opened."""
        return self._select(self.fact, start, end, product_id, location_id)

    def daily_sales(self, start=None, end=None, product_id=None, location_id=None,
                    all_time: bool = False) -> DataFrame:
        """Sales per day, product and store (the daily aggregate's columns
        plus ``sale_date``) for a period of whole days, or all time. Read from
        the stored aggregate when the mart has one, else aggregated from the
        fact; both give the same rows."""
        source = self.daily if self.daily is not None else daily_aggregate(self.fact)
        rows = self._select(source, start, end, product_id, location_id, all_time)
        key = F.col("date_key")
        return rows.withColumn("sale_date", F.make_date(
            (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100))

    def _select(self, rows: DataFrame, start, end, product_id, location_id, all_time: bool = False) -> DataFrame:
        if not all_time:
            start_d, end_d = dates.check_period(start, end)
            rows = rows.filter(dates.fact_in_period(start_d, end_d))
        if product_id is not None:
            rows = rows.filter(F.col("product_key").isin(
                self.surrogate_keys(self.dim_product, "product_id_nk", "product_key", product_id)))
        if location_id is not None:
            rows = rows.filter(F.col("location_key").isin(
                self.surrogate_keys(self.dim_location, "location_id_nk", "location_key", location_id)))
        return rows

    @staticmethod
    def restrict(fact: DataFrame, dim_rows: DataFrame, key: str) -> DataFrame:
        """Keep fact rows whose ``key`` is among the keys of ``dim_rows``.

        The smallest and largest key are looked up first: as literals they
        reach the Parquet reader and skip row groups of the clustered fact. A
        semi-join, broadcast or shuffled as the planner sees fit, does the rest.
        """
        keys = dim_rows.select(key)
        ends = keys.agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
        return fact.filter(F.col(key).between(ends["low"], ends["high"])).join(keys, key, "left_semi")

    @staticmethod
    def surrogate_keys(dim: DataFrame, natural: str, surrogate: str, value) -> list[int]:
        """The surrogate keys of one natural id, looked up in the dimension.

        A dimension holds a natural id once, so this is one value; as a literal
        it reaches the Parquet reader of the fact, where row-group statistics
        skip other products.
        """
        return [r[0] for r in dim.filter(F.col(natural) == F.lit(value)).select(surrogate).collect()]

    def product_ids(self) -> DataFrame:
        return self.dim_product.select(
            "product_key", F.col("product_id_nk").alias("product_id"),
            "product_name", "category", "brand",
        )

    def location_ids(self) -> DataFrame:
        return self.dim_location.select(
            "location_key", F.col("location_id_nk").alias("location_id"),
            "location_name", "city", "country",
        )

    def with_natural_ids(self, by_keys: DataFrame) -> DataFrame:
        """Swap ``product_key``/``location_key`` of an aggregate for natural ids
        and labels (joins on the small aggregate, after the heavy work)."""
        return (
            by_keys.join(self.product_ids(), "product_key")
            .join(self.location_ids(), "location_key")
            .drop("product_key", "location_key")
        )
