"""Type-2 history of the geography customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.dates import wall_clock
from salesmart.operators.keys import assign_surrogate_keys

ATTRIBUTES = schemas.GEO_ATTRIBUTES


def scd2_customer_history(geo_customers: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per attribute version of each customer with its validity.

    The current dimension row is version 1 of a known customer (valid from its
    ``updated_at``); each change, in ``change_id`` order, starts a new version
    at ``changed_at`` only when some attribute differs from the version before
    it. A change that repeats the current values equals the current version,
    so comparing each row with the row just before it gives the same answer
    as comparing with the last version. Repeated change rows count once.

    No customer's history is gathered in one task: every row gets its global
    position in (customer, source, change) order from the range-partitioned
    dense-key operator, and "the row before" and "the next version" are
    equi-joins on positions, which spread evenly however many changes one
    customer has. Only the one-row-per-customer first-version table is joined
    on ``cust_id``.
    """
    base = geo_customers.select(
        "cust_id", F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("_seq"),
        *ATTRIBUTES, F.col("updated_at").alias("valid_from"))
    steps = changes.select(
        "cust_id", F.lit(1).alias("_src"), F.col("change_id").alias("_seq"),
        *ATTRIBUTES, F.col("changed_at").alias("valid_from"))
    rows = base.unionByName(steps).withColumn("_order", F.struct("cust_id", "_src", "_seq"))
    # Repeated change rows share their order key and collapse into one.
    positioned = assign_surrogate_keys(rows, "_order", "_pos")
    values = F.struct(*ATTRIBUTES)
    before = positioned.select(
        (F.col("_pos") + 1).alias("_pos"), F.col("cust_id").alias("_prev_cust"), values.alias("_prev"))
    starts = positioned.join(before, "_pos", "left").filter(
        F.col("_prev_cust").isNull()
        | (F.col("_prev_cust") != F.col("cust_id"))
        | ~F.col("_prev").eqNullSafe(values))
    ranked = assign_surrogate_keys(starts.drop("_order", "_prev", "_prev_cust"), "_pos", "_rank")
    first = ranked.groupBy("cust_id").agg(F.min("_rank").alias("_first"))
    following = ranked.select(
        (F.col("_rank") - 1).alias("_rank"), F.col("cust_id").alias("_next_cust"),
        F.col("valid_from").alias("_next_from"))
    versions = ranked.join(first, "cust_id").join(following, "_rank", "left")
    same_customer = F.coalesce(F.col("_next_cust") == F.col("cust_id"), F.lit(False))
    return versions.select(
        "cust_id",
        (F.col("_rank") - F.col("_first") + 1).cast("int").alias("version"),
        *ATTRIBUTES,
        "valid_from",
        F.when(same_customer, F.col("_next_from")).alias("valid_to"),
        (~same_customer).alias("is_current"),
    ).select([F.col(f.name).cast(f.dataType) for f in schemas.CUSTOMER_HISTORY.fields])


def customers_as_of(history_rows: DataFrame, at) -> DataFrame:
    """Each customer's attributes as they stood at time ``at``: the version
    with ``valid_from <= at`` and ``at`` before its ``valid_to`` (the current
    version has none). Customers whose first version starts later are absent.
    A filter on the history, so it scales with it."""
    moment = wall_clock(at)
    return history_rows.filter(
        (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    ).select("cust_id", "version", *ATTRIBUTES, "valid_from")


# ------------------------------------------------------------------------
# Reference SQL (DuckDB) for the type-2 history.
_ATTRS = ", ".join(ATTRIBUTES)
SCD2_CUSTOMER_HISTORY_SQL = f"""WITH r AS (
  SELECT cust_id, 0 AS src, CAST(NULL AS BIGINT) AS seq, {_ATTRS}, updated_at AS valid_from FROM geo_customers
  UNION ALL
  SELECT cust_id, 1, change_id, {_ATTRS}, changed_at FROM (SELECT DISTINCT * FROM profile_changes) d),
l AS (
  SELECT *, row_number() OVER w AS rn,
         {" OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in ATTRIBUTES)} AS differs
  FROM r WINDOW w AS (PARTITION BY cust_id ORDER BY src, seq)),
k AS (SELECT * FROM l WHERE rn = 1 OR differs)
SELECT cust_id, CAST(row_number() OVER w AS INTEGER) AS version, {_ATTRS}, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM k WINDOW w AS (PARTITION BY cust_id ORDER BY src, seq)"""

CUSTOMERS_AS_OF_SQL = f"""SELECT cust_id, version, {_ATTRS}, valid_from
FROM ({SCD2_CUSTOMER_HISTORY_SQL}) h
WHERE valid_from <= TIMESTAMP '2025-01-15 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-01-15 00:00:00')"""
