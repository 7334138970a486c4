"""Data quality checks and the reconciliation of the two models.

Every check is a single pass per table that ends in a handful of counts; the
driver only ever sees those counts. Lookups of keys are anti- or left joins
against the distinct keys of the referenced table (broadcast when small,
shuffled otherwise), with NULL keys kept out of any shuffle hot spot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions import dates
from salesmart.functions.joins import left_join_nullable_key
from salesmart.functions.reference_sql import FACT_ROWS, WHOLE_DAYS_PERIOD
from salesmart.functions.text import folded
from salesmart.operators.analytics import STAR_PAIR, _daily, _star_daily, normalized_sales
from salesmart.operators.star import Star


def _flagged_keys(table: DataFrame, column: str, flag: str) -> DataFrame:
    return table.select(column).filter(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))


def _with_lookups(sales: DataFrame, shoppers: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales with one flag per reference: does the customer, product and
    store exist."""
    flagged = left_join_nullable_key(sales, _flagged_keys(shoppers, "customer_id", "_has_customer"), "customer_id")
    flagged = left_join_nullable_key(flagged, _flagged_keys(products, "product_id", "_has_product"), "product_id")
    return left_join_nullable_key(flagged, _flagged_keys(stores, "location_id", "_has_store"), "location_id")


def rows_per_id(sales: DataFrame, shoppers: DataFrame, products: DataFrame, stores: DataFrame,
                by: list[str] | None = None) -> DataFrame:
    """How many sales name each customer (``level`` 3), product (5) and store
    (6), and how many there are in all (7), per value of the columns ``by``:
    ``level, id, n, undated, known``.

    One scan counts; only the counts meet the lookups that say whether an id is
    ``known``.
    """
    by = by or []
    ids = ["customer_id", "product_id", "location_id"]
    sets = [[*by, c] for c in ids] + [by]
    counts = sales.select(*by, *ids, F.col("sale_timestamp").isNull().alias("undated")).groupingSets(
        [[F.col(c) for c in s] for s in sets], *by, *ids
    ).agg(F.grouping_id().alias("level"), F.count(F.lit(1)).alias("n"), F.count_if("undated").alias("undated"))

    def known(table: DataFrame, column: str, level: int) -> DataFrame:
        return _flagged_keys(table, column, "known").select(F.lit(level).alias("level"), F.col(column).alias("id"), "known")

    # grouping_id has a bit for every id that a level leaves out.
    known_ids = known(shoppers, "customer_id", 3).union(known(products, "product_id", 5)).union(
        known(stores, "location_id", 6))
    return counts.select(*by, "level", F.coalesce(*ids).alias("id"), "n", "undated").join(
        known_ids, ["level", "id"], "left")


def validation_report(sales: DataFrame, shoppers: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Counts over staged sales, every repeated row counted again: rows, NULL
    timestamps, and rows naming an unknown customer (guests are not orphans),
    product or store; passes when all four are zero. It only reports."""
    checked = rows_per_id(sales, shoppers, products, stores)

    def total(level: int, column: str = "n", condition=F.lit(True)):
        rows = F.when((F.col("level") == level) & condition, F.col(column))
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

    unknown = F.col("known").isNull()
    return checked.agg(
        total(7).alias("total_records"),
        total(7, "undated").alias("invalid_dates"),
        total(3, condition=unknown & F.col("id").isNotNull()).alias("orphan_customers"),
        total(5, condition=unknown).alias("orphan_products"),
        total(6, condition=unknown).alias("orphan_locations"),
    ).withColumn(
        "validation_passed",
        (F.col("invalid_dates") + F.col("orphan_customers") + F.col("orphan_products") + F.col("orphan_locations")) == 0,
    )


def invalid_dates(sales: DataFrame) -> DataFrame:
    """Staged sales with no sale time, as one count."""
    return sales.agg(F.count_if(F.col("sale_timestamp").isNull()).alias("invalid_dates"))


def orphan_customers(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Sales naming a customer id that no shopper has; guests are not orphans."""
    named = sales.select("customer_id").filter(F.col("customer_id").isNotNull())
    return named.join(shoppers.select("customer_id").distinct(), "customer_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_customers"))


def orphan_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales naming no known product (a NULL product counts)."""
    return sales.select("product_id").join(products.select("product_id").distinct(), "product_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_products"))


def orphan_locations(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales naming no known store (a NULL store counts)."""
    return sales.select("location_id").join(stores.select("location_id").distinct(), "location_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_locations"))


REASONS = ["bad_quantity", "null_timestamp", "repeated_row", "total_mismatch",
           "unknown_customer", "unknown_location", "unknown_product"]


def quarantine_bad_sales(purchases: DataFrame, shoppers: DataFrame, products: DataFrame,
                         stores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sales into ``(quarantine, clean)``; see ``judge_sales``."""
    judged = judge_sales(purchases, shoppers, products, stores)
    columns = [f.name for f in schemas.PURCHASES.fields]
    quarantine = judged.filter(F.size("reasons") > 0).select(*columns, "reasons")
    clean = judged.filter(F.size("reasons") == 0).select(*columns)
    return quarantine, clean


def judge_sales(purchases: DataFrame, shoppers: DataFrame, products: DataFrame,
                stores: DataFrame) -> DataFrame:
    """Every sales row with ``reasons``, the sorted names of the rules it
    breaks (empty for a clean row).

    A quarantined row carries the sorted names of the rules it breaks. Copies
    of one sale are identical rows: they are counted (first on the map side, so
    no group of copies is ever gathered in one task), judged once, and given
    out again, every copy after the first as ``repeated_row``. Quarantine plus
    clean rows equal the input rows.
    """
    columns = [f.name for f in schemas.PURCHASES.fields]
    counted = purchases.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    flagged = _with_lookups(counted, shoppers, products, stores).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    checks = {
        "bad_quantity": F.coalesce(F.col("quantity") <= 0, F.lit(False)),
        "null_timestamp": F.col("sale_timestamp").isNull(),
        "repeated_row": F.col("_copy") > 1,
        "total_mismatch": F.coalesce(
            F.col("total_amount") != (F.col("quantity") * F.col("unit_price")), F.lit(False)),
        "unknown_customer": F.col("customer_id").isNotNull() & F.col("_has_customer").isNull(),
        "unknown_location": F.col("_has_store").isNull(),
        "unknown_product": F.col("_has_product").isNull(),
    }
    reasons = F.array_sort(F.filter(
        F.array(*[F.when(checks[name], F.lit(name)) for name in REASONS]), lambda x: x.isNotNull()))
    return flagged.withColumn("reasons", reasons).select(*columns, "reasons")


def date_diagnostics(purchases: DataFrame) -> DataFrame:
    """Bad sale dates broken down, with the range of valid dates. A typed
    timestamp cannot hold the zero date, so ``zero_date`` counts only text
    sources (see ``zero_dates_in_text``)."""
    day = F.to_date("sale_timestamp")
    return purchases.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("sale_timestamp").isNull()).alias("null_timestamp"),
        F.lit(0).cast("bigint").alias("zero_date"),
        F.count_if(F.col("sale_timestamp").isNull()).alias("null_date_key"),
        F.count_distinct(day).alias("distinct_dates"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )


def zero_dates_in_text(raw: DataFrame, column: str) -> DataFrame:
    """For a timestamp held as text: NULL text, the zero date
    ``0000-00-00 ...``, and text that parses to no date."""
    text = F.col(column)
    parsed = F.try_to_timestamp(text)
    return raw.agg(
        F.count_if(text.isNull()).alias("null_timestamp"),
        F.count_if(text.startswith("0000-00-00")).alias("zero_date"),
        F.count_if(parsed.isNull()).alias("null_date_key"),
    )


def early_dates(purchases: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` earliest distinct sale dates with their date keys."""
    day = F.to_date("sale_timestamp")
    return (
        purchases.filter(F.col("sale_timestamp").isNotNull())
        .select(day.alias("sale_date")).distinct()
        .orderBy("sale_date").limit(n)
        .withColumn("date_key", dates.date_key(F.col("sale_date")))
    )


def date_key_audit(purchases: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sale days against the written calendar: zero or NULL keys, keys on
    several calendar rows, sale days without a calendar row and calendar rows
    without a sale day. All day sets are one row per day."""
    days = (
        purchases.filter(F.col("sale_timestamp").isNotNull())
        .select(F.to_date("sale_timestamp").alias("full_date")).distinct()
        .withColumn("key", dates.date_key(F.col("full_date")))
    )
    calendar = dim_date.select("date_key", "full_date")
    per_key = calendar.groupBy("date_key").agg(F.count(F.lit(1)).alias("n"))
    matched = days.join(calendar.select("full_date", F.lit(True).alias("_in_dim")), "full_date", "full_outer")
    day_counts = matched.agg(
        F.count_if(F.col("key").isNotNull()).alias("sale_days"),
        F.count_if(F.col("key").isNotNull() & (F.coalesce(F.col("key"), F.lit(0)) == 0)).alias("zero_keys"),
        F.count_if(F.col("key").isNotNull() & F.col("_in_dim").isNull()).alias("missing_days"),
        F.count_if(F.col("key").isNull() & F.col("_in_dim").isNotNull()).alias("extra_days"),
    )
    key_counts = per_key.agg(
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("dim_date_rows"),
    )
    return combine_single_rows(day_counts, key_counts).select(
        "sale_days", "zero_keys", "duplicate_keys", "dim_date_rows", "missing_days", "extra_days")


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row
    (a union of the rows, each padded with NULLs, then ``max`` per column)."""
    columns = [(c, f.schema[c].dataType) for f in frames for c in f.columns]
    padded = [f.select(*[F.col(c) if c in f.columns else F.lit(None).cast(t).alias(c) for c, t in columns])
              for f in frames]
    return reduce(DataFrame.unionByName, padded).agg(*[F.max(c).alias(c) for c, _ in columns])


def table_counts(tables: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Row count per table: ``{name: (layer, df)}`` -> one row each."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count")
        for name, (layer, df) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def sales_profile(purchases: DataFrame) -> DataFrame:
    """First and last sale time, distinct sales and rows."""
    return purchases.agg(
        F.min("sale_timestamp").alias("first_sale"),
        F.max("sale_timestamp").alias("last_sale"),
        F.count_distinct("sale_id").alias("total_sales"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each column rule of the source schema: required values,
    maximum lengths in characters, positive quantities. One pass per table;
    every rule gives a row, zero violations included."""
    parts = []
    for table in ["shoppers", "products", "stores", "purchases"]:
        rules = []
        for column in schemas.NOT_NULL_RULES.get(table, []):
            rules.append((column, "not_null", F.col(column).isNull()))
        for column, limit in schemas.MAX_LENGTH_RULES.get(table, {}).items():
            rules.append((column, "max_length", F.coalesce(F.char_length(column) > limit, F.lit(False))))
        for column in schemas.POSITIVE_RULES.get(table, []):
            rules.append((column, "positive", F.coalesce(F.col(column) <= 0, F.lit(False))))
        counted = tables[table].agg(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(r).alias("rule"), F.count_if(cond).alias("violations"))
            for c, r, cond in rules]).alias("r"))
        parts.append(counted.select(F.explode("r").alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, per declared key; NULL is exempt.
    E-mails compare under the case- and accent-insensitive collation and
    report their smallest spelling."""
    parts = []
    for table, column, insensitive in schemas.UNIQUE_KEYS:
        rows = tables[table].filter(F.col(column).isNotNull())
        group = folded(column).alias("_k") if insensitive else F.col(column).alias("_k")
        dup = rows.groupBy(group).agg(
            F.count(F.lit(1)).alias("occurrences"), F.min(F.col(column)).alias("_v")
        ).filter(F.col("occurrences") > 1)
        parts.append(dup.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("_v").cast("string").alias("key_value"), "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(tables: dict[str, DataFrame], star: Star | None = None) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row, per declared
    reference (and the mart's four when a star is given)."""
    refs = list(schemas.SOURCE_FOREIGN_KEYS)
    all_tables = dict(tables)
    if star is not None:
        refs += schemas.MART_FOREIGN_KEYS
        all_tables.update({"fact_sales_dw": star.fact, "dim_date": star.dim_date,
                           "dim_customer": star.dim_customer, "dim_product": star.dim_product,
                           "dim_location": star.dim_location})
    parts = []
    for child, c_col, parent, p_col in refs:
        values = all_tables[child].select(F.col(c_col).alias("_v")).filter(F.col("_v").isNotNull())
        keys = all_tables[parent].select(F.col(p_col).alias("_v")).distinct()
        # Counted per value first, so a value of very many rows shuffles as one.
        missing = values.groupBy("_v").agg(F.count(F.lit(1)).alias("n")).join(keys, "_v", "left_anti")
        parts.append(missing.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("violations"), F.count(F.lit(1)).alias("distinct_missing")
        ).select(F.lit(f"{child}.{c_col}").alias("child"), F.lit(f"{parent}.{p_col}").alias("parent"),
                 "violations", "distinct_missing"))
    return reduce(DataFrame.unionByName, parts)


HIERARCHY_CHECKS = [
    ("city_state", "cust_city", "cust_state_province"),
    ("state_country", "cust_state_province", "country_id"),
    ("country_subregion", "country_id", "country_subregion"),
    ("subregion_region", "country_subregion", "country_region"),
    ("country_name", "country_id", "country_name"),
]


def check_hierarchy(geo_customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Child values of the geography with more than one parent value.
    Distinct (child, parent) pairs are formed first, so the count per child is
    over a small set whatever the number of customers."""
    view = geo_customers.join(countries, "country_id")
    parts = []
    for name, child, parent in HIERARCHY_CHECKS:
        pairs = view.select(F.col(child).alias("_c"), F.col(parent).alias("_p")).distinct()
        parts.append(
            pairs.groupBy("_c").agg(F.count(F.lit(1)).alias("parents")).filter(F.col("parents") > 1)
            .select(F.lit(name).alias("check_name"), F.col("_c").cast("string").alias("child_value"), "parents"))
    return reduce(DataFrame.unionByName, parts)


def _pair_digest(daily: DataFrame, keys: list[str]) -> DataFrame:
    ranked = F.struct(F.col("number_of_sales"), F.col("daily_revenue"),
                      (-F.unix_date("sale_date")).alias("earlier"), F.col("sale_date"))
    return daily.groupBy(*keys).agg(
        F.sum("number_of_sales").alias("n"),
        F.sum("daily_revenue").alias("r"),
        F.max(ranked).alias("p"),
    ).select(*keys, "n", "r", F.col("p.sale_date").alias("d"), F.col("p.number_of_sales").alias("c"))


def reconcile_models(purchases: DataFrame, products: DataFrame, stores: DataFrame, star: Star,
                     start=None, end=None) -> DataFrame:
    """Per product and store, whether the normalized model and the star agree
    on sale count, revenue, peak day and peak-day count, both over whole days.
    Each side is one pass ending in one row per pair; a pair missing on one
    side disagrees on everything."""
    start_d, end_d = dates.check_period(start, end)
    rows = normalized_sales(purchases, products, stores, start_d, end_d, whole_days=True)
    left = _pair_digest(_daily(rows, ["product_id", "location_id"]), ["product_id", "location_id"])
    star_daily = _star_daily(star, start_d, end_d, None, None)
    right = star.with_natural_ids(_pair_digest(star_daily, STAR_PAIR)).select(
        "product_id", "location_id", *[F.col(c).alias(f"s_{c}") for c in ["n", "r", "d", "c"]])
    both = left.withColumn("_l", F.lit(True)).join(
        right.withColumn("_r", F.lit(True)), ["product_id", "location_id"], "full_outer")
    present = F.col("_l").isNotNull() & F.col("_r").isNotNull()

    def same(a, b):
        return present & F.coalesce(F.col(a) == F.col(b), F.lit(False))

    return both.select(
        "product_id", "location_id",
        same("n", "s_n").alias("sales_match"),
        same("r", "s_r").alias("revenue_match"),
        same("d", "s_d").alias("peak_day_match"),
        same("c", "s_c").alias("peak_count_match"),
    )


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the checks return on the source tables.
VALIDATION_REPORT_SQL = """SELECT count(*) AS total_records,
       count(*) FILTER (WHERE sale_timestamp IS NULL) AS invalid_dates,
       count(*) FILTER (WHERE customer_id IS NOT NULL
                        AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL))
           AS orphan_customers,
       count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN
                        (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphan_products,
       count(*) FILTER (WHERE location_id IS NULL OR location_id NOT IN
                        (SELECT location_id FROM stores WHERE location_id IS NOT NULL)) AS orphan_locations,
       (invalid_dates + orphan_customers + orphan_products + orphan_locations) = 0 AS validation_passed
FROM purchases"""

QUARANTINE_BAD_SALES_SQL = """WITH r AS (
  SELECT p.*, row_number() OVER (PARTITION BY sale_id) AS copy_no FROM purchases p),
j AS (
  SELECT sale_id, sale_timestamp, quantity, unit_price, total_amount, customer_id, product_id, location_id,
         recorded_at,
         list_sort(list_filter([
           CASE WHEN quantity <= 0 THEN 'bad_quantity' END,
           CASE WHEN sale_timestamp IS NULL THEN 'null_timestamp' END,
           CASE WHEN copy_no > 1 THEN 'repeated_row' END,
           CASE WHEN total_amount <> quantity * unit_price THEN 'total_mismatch' END,
           CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers)
                THEN 'unknown_customer' END,
           CASE WHEN location_id IS NULL OR location_id NOT IN (SELECT location_id FROM stores)
                THEN 'unknown_location' END,
           CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
                THEN 'unknown_product' END], lambda x: x IS NOT NULL)) AS reasons
  FROM r)
SELECT * FROM j WHERE len(reasons) > 0"""

DATE_DIAGNOSTICS_SQL = """SELECT count(*) AS total_rows, count(*) FILTER (WHERE sale_timestamp IS NULL) AS null_timestamp,
       CAST(0 AS BIGINT) AS zero_date, count(*) FILTER (WHERE sale_timestamp IS NULL) AS null_date_key,
       count(DISTINCT CAST(sale_timestamp AS DATE)) AS distinct_dates,
       min(CAST(sale_timestamp AS DATE)) AS first_date, max(CAST(sale_timestamp AS DATE)) AS last_date
FROM purchases"""

EARLY_SALE_DATES_SQL = """SELECT d AS sale_date, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key
FROM (SELECT DISTINCT CAST(sale_timestamp AS DATE) AS d FROM purchases WHERE sale_timestamp IS NOT NULL) t
ORDER BY d LIMIT 20"""

DATE_KEY_AUDIT_SQL = """SELECT n AS sale_days, CAST(0 AS BIGINT) AS zero_keys, CAST(0 AS BIGINT) AS duplicate_keys,
       n AS dim_date_rows, CAST(0 AS BIGINT) AS missing_days, CAST(0 AS BIGINT) AS extra_days
FROM (SELECT count(DISTINCT CAST(sale_timestamp AS DATE)) AS n FROM purchases) t"""

TABLE_COUNTS_SQL = """SELECT 'purchases' AS table_name, 'source' AS layer, count(*) AS row_count FROM purchases
UNION ALL SELECT 'shoppers', 'source', count(*) FROM shoppers
UNION ALL SELECT 'products', 'source', count(*) FROM products
UNION ALL SELECT 'stores', 'source', count(*) FROM stores
UNION ALL SELECT 'countries', 'geography', count(*) FROM countries
UNION ALL SELECT 'geo_customers', 'geography', count(*) FROM geo_customers
UNION ALL SELECT 'profile_changes', 'batch', count(*) FROM profile_changes
UNION ALL SELECT 'country_feed', 'batch', count(*) FROM country_feed"""

SALES_PROFILE_SQL = """SELECT min(sale_timestamp) AS first_sale, max(sale_timestamp) AS last_sale,
       count(DISTINCT sale_id) AS total_sales, count(*) AS total_rows FROM purchases"""


def _constraint_rows() -> list[str]:
    rows = []
    for table in ["shoppers", "products", "stores", "purchases"]:
        for column in schemas.NOT_NULL_RULES.get(table, []):
            rows.append(f"SELECT '{table}', '{column}', 'not_null', count(*) FILTER (WHERE {column} IS NULL) "
                        f"FROM {table}")
        for column, limit in schemas.MAX_LENGTH_RULES.get(table, {}).items():
            rows.append(f"SELECT '{table}', '{column}', 'max_length', "
                        f"count(*) FILTER (WHERE length({column}) > {limit}) FROM {table}")
        for column in schemas.POSITIVE_RULES.get(table, []):
            rows.append(f"SELECT '{table}', '{column}', 'positive', count(*) FILTER (WHERE {column} <= 0) "
                        f"FROM {table}")
    return rows


CHECK_CONSTRAINTS_SQL = ("SELECT * FROM (" + "\nUNION ALL ".join(_constraint_rows())
                         + ") t(table_name, column_name, rule, violations)")

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    + (f"min({c}) AS key_value, count(*) AS occurrences FROM {t} WHERE {c} IS NOT NULL "
       f"GROUP BY strip_accents(lower({c})) HAVING count(*) > 1" if ci else
       f"CAST({c} AS VARCHAR) AS key_value, count(*) AS occurrences FROM {t} WHERE {c} IS NOT NULL "
       f"GROUP BY {c} HAVING count(*) > 1")
    for t, c, ci in schemas.UNIQUE_KEYS
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL ".join(
    [f"SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent, count(*) AS violations, "
     f"count(DISTINCT {cc}) AS distinct_missing FROM {ct} "
     f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)"
     for ct, cc, pt, pc in schemas.SOURCE_FOREIGN_KEYS]
    + [f"SELECT '{ct}.{cc}', '{pt}.{pc}', CAST(0 AS BIGINT), CAST(0 AS BIGINT)"
       for ct, cc, pt, pc in schemas.MART_FOREIGN_KEYS]
)

CHECK_HIERARCHY_SQL = "WITH v AS (SELECT * FROM geo_customers g JOIN countries c USING (country_id))\n" + \
    "\nUNION ALL ".join(
        f"SELECT '{name}' AS check_name, CAST({child} AS VARCHAR) AS child_value, "
        f"count(DISTINCT {parent}) AS parents FROM v GROUP BY {child} HAVING count(DISTINCT {parent}) > 1"
        for name, child, parent in HIERARCHY_CHECKS)

RECONCILE_MODELS_SQL = f"""SELECT DISTINCT product_id, location_id, true AS sales_match, true AS revenue_match,
       true AS peak_day_match, true AS peak_count_match
FROM ({FACT_ROWS}) f WHERE {WHOLE_DAYS_PERIOD}"""
