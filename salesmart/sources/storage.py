"""Plain table storage: idempotent creation, appends with generated ids,
overwrites that report their rows, and parameter-bound SQL over the tables."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from salesmart import schemas
from salesmart.functions.dates import wall_clock
from salesmart.operators.keys import number_rows

CREATE_REPORT = StructType([
    StructField("table_name", StringType()),
    StructField("layer", StringType()),
    StructField("created", BooleanType()),
    StructField("row_count", LongType()),
])


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def create_tables(spark: SparkSession, root: str, layer: str | None = None) -> DataFrame:
    """Create every table of the warehouse (or of one layer) under ``root``
    as an empty Parquet table with its declared schema. Existing tables and
    their rows are left untouched. Returns one row per table: whether it was
    created and its row count."""
    layers = [layer] if layer else list(schemas.LAYERS)
    report = []
    for name_of_layer in layers:
        for name in schemas.LAYERS[name_of_layer]:
            path = f"{root.rstrip('/')}/{name}"
            created = not table_exists(spark, path)
            if created:
                spark.createDataFrame([], schemas.ALL_TABLES[name]).write.mode("errorifexists").parquet(path)
            rows = spark.read.schema(schemas.ALL_TABLES[name]).parquet(path).count()
            report.append((name, name_of_layer, created, rows))
    return spark.createDataFrame(report, CREATE_REPORT)


def overwrite_table(df: DataFrame, path: str) -> int:
    """Replace a table's contents with ``df`` and return the rows written.
    ``df`` must not read from ``path`` itself; write a new snapshot for that."""
    from salesmart.plans.warehouse import write_counted

    return write_counted(df, path, mode="overwrite")


# Id column, name column and defaults of the catalogue tables.
CATALOGUES = {
    "products": ("product_id", "product_name"),
    "stores": ("location_id", "location_name"),
}


def append_rows(spark: SparkSession, path: str, table: str, batch: DataFrame, load_time: dt.datetime,
                order_by: list[str] | None = None) -> DataFrame:
    """Append catalogue rows without ids to ``products`` or ``stores``.

    New ids continue after the table's current maximum, in ``order_by`` order
    (the name by default, then the other columns, so the numbering is
    repeatable); equal rows are numbered each. ``is_active`` defaults to true and the timestamps to
    ``load_time``. Returns the appended rows as written.
    """
    id_col, name_col = CATALOGUES[table]
    schema = schemas.ALL_TABLES[table]
    existing = spark.read.schema(schema).parquet(path)
    current_max = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).first()["m"]
    load = wall_clock(load_time)
    filled = batch
    for f in schema.fields:
        if f.name not in filled.columns:
            filled = filled.withColumn(f.name, F.lit(None).cast(f.dataType))
    filled = filled.withColumns({
        "is_active": F.coalesce("is_active", F.lit(True)),
        "created_at": F.coalesce("created_at", load),
        "updated_at": F.coalesce("updated_at", load),
    })
    columns = order_by or [name_col] + [c for c in filled.columns if c not in (id_col, name_col)]
    ordered = filled.drop(id_col).withColumn("_order", F.struct(*columns))
    keyed = number_rows(ordered, "_order", id_col, offset=int(current_max))
    rows = keyed.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    rows.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).filter(F.col(id_col) > F.lit(current_max))


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], statement: str,
            args: dict | None = None, prefix: str = "") -> DataFrame:
    """Run a caller-written SQL statement with named parameters (``:name``)
    over the given tables, registered as temporary views ``<prefix><name>``.
    Parameters are bound as typed literals, never spliced into the text."""
    for name, df in tables.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    return spark.sql(statement, args=args or {})
