"""Keyed merges into dimension snapshots: the country list and the type-1
geography customer dimension.

Parquet tables have no MERGE, so each merge is a set-based job that produces
the complete new snapshot; the caller writes it in place of the old one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.dates import wall_clock
from salesmart.operators.keys import assign_surrogate_keys

ATTRIBUTES = schemas.GEO_ATTRIBUTES


def _name_key(col: str):
    """Country names compare trimmed of white space and ignoring case."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def upsert_countries(countries: DataFrame, feed: DataFrame) -> DataFrame:
    """The country list with the feed's new names added.

    Existing rows stay exactly as they are. A feed name matching no existing
    name (trimmed, case ignored) adds one row, from that name's earliest feed
    row; new ids continue from the largest id in ascending ``listed_at``
    order. Rerunning with the same feed adds nothing.
    """
    existing = countries.select(_name_key("country_name").alias("_k")).distinct()
    candidates = feed.withColumn("_k", _name_key("country_name")).join(existing, "_k", "left_anti")
    first = F.struct("listed_at", "country_name", "country_subregion", "country_region")
    added = candidates.groupBy("_k").agg(F.min_by(first, "listed_at").alias("f")).select("f.*")
    max_id = countries.agg(F.coalesce(F.max("country_id"), F.lit(0)).alias("m")).first()["m"]
    # The name decides between countries listed at the same time.
    ordered = added.withColumn("_order", F.struct("listed_at", "country_name"))
    keyed = assign_surrogate_keys(ordered, "_order", "country_id", offset=int(max_id))
    new_rows = keyed.select(
        "country_id",
        F.regexp_replace("country_name", r"^\s+|\s+$", "").alias("country_name"),
        "country_subregion",
        "country_region",
    )
    return countries.select(*schemas.COUNTRIES.fieldNames()).unionByName(new_rows)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per customer: the one with the highest
    ``change_id``. A partial ``max_by`` on the map side keeps one row per
    customer and task in the shuffle, however many changes a customer has."""
    return (
        changes.groupBy("cust_id")
        .agg(F.max_by(F.struct(*ATTRIBUTES), "change_id").alias("c"))
        .select("cust_id", "c.*")
    )


def upsert_customers_scd1(geo_customers: DataFrame, changes: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Type-1 upsert of a change batch into the geography customer dimension.

    Known customers take all ten attributes of their winning change, NULLs
    included, and keep ``customer_key`` and ``created_at``; ``updated_at``
    moves to ``load_time`` only when some attribute really changed. New
    customers get keys after the current maximum in ``cust_id`` order. The
    same batch applied twice changes nothing the second time.
    """
    load = wall_clock(load_time)
    winners = latest_changes(changes).select(
        "cust_id", *[F.col(a).alias(f"_new_{a}") for a in ATTRIBUTES], F.lit(True).alias("_changed"))
    old_values = F.struct(*[F.col(a) for a in ATTRIBUTES])
    new_values = F.struct(*[F.col(f"_new_{a}").alias(a) for a in ATTRIBUTES])
    updated = geo_customers.join(winners, "cust_id", "left").select(
        "customer_key", "cust_id",
        *[F.when(F.col("_changed"), F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a) for a in ATTRIBUTES],
        "created_at",
        F.when(F.col("_changed") & ~old_values.eqNullSafe(new_values), load)
        .otherwise(F.col("updated_at")).alias("updated_at"),
    )
    max_key = geo_customers.agg(F.coalesce(F.max("customer_key"), F.lit(0)).alias("m")).first()["m"]
    fresh = latest_changes(changes.join(geo_customers.select("cust_id"), "cust_id", "left_anti"))
    inserted = assign_surrogate_keys(fresh, "cust_id", "customer_key", offset=int(max_key)).select(
        "customer_key", "cust_id", *ATTRIBUTES, load.alias("created_at"), load.alias("updated_at"))
    out = updated.unionByName(inserted)
    return out.select([F.col(f.name).cast(f.dataType) for f in schemas.GEO_CUSTOMERS.fields])


# ------------------------------------------------------------------------
# Reference SQL (DuckDB); the customer upsert at load time 2025-01-01.
UPSERT_COUNTRIES_SQL = """WITH existing AS (SELECT DISTINCT lower(trim(country_name)) AS k FROM countries),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lower(trim(country_name)) ORDER BY listed_at) AS rn
                 FROM country_feed WHERE lower(trim(country_name)) NOT IN (SELECT k FROM existing)) t
  WHERE rn = 1)
SELECT country_id, country_name, country_subregion, country_region FROM countries
UNION ALL
SELECT (SELECT max(country_id) FROM countries) + row_number() OVER (ORDER BY listed_at) AS country_id,
       trim(country_name) AS country_name, country_subregion, country_region
FROM firsts"""

_LOAD = "TIMESTAMP '2025-01-01 00:00:00'"
UPSERT_CUSTOMERS_SCD1_SQL = f"""WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY change_id DESC) AS rn
                 FROM (SELECT DISTINCT * FROM profile_changes) d) t WHERE rn = 1)
SELECT g.customer_key, g.cust_id,
       {", ".join(f"CASE WHEN w.cust_id IS NULL THEN g.{a} ELSE w.{a} END AS {a}" for a in ATTRIBUTES)},
       g.created_at,
       CASE WHEN w.cust_id IS NOT NULL AND ({" OR ".join(f"g.{a} IS DISTINCT FROM w.{a}" for a in ATTRIBUTES)})
            THEN {_LOAD} ELSE g.updated_at END AS updated_at
FROM geo_customers g LEFT JOIN w ON g.cust_id = w.cust_id
UNION ALL
SELECT (SELECT max(customer_key) FROM geo_customers) + row_number() OVER (ORDER BY w.cust_id) AS customer_key,
       w.cust_id, {", ".join(f"w.{a}" for a in ATTRIBUTES)}, {_LOAD} AS created_at, {_LOAD} AS updated_at
FROM w WHERE w.cust_id NOT IN (SELECT cust_id FROM geo_customers)"""
