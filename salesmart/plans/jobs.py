"""One entry point per query: ``job(spark, source_dir, **params)``.

Each job reads the data set's tables from ``source_dir`` (one Parquet table
per ``<name>.parquet``), runs its operator with the given or default
parameters and returns a lazy DataFrame. Jobs that write use a fresh
warehouse folder under the session's shared folder unless one is passed.
Star queries read a mart built from the same sources: it is built once per
data set and rebuilt when a source file changes.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import config
from salesmart.operators import analytics, customers, forecast, geography, history, insights, lookups, mart, merge, monitoring, planning, quality, trends
from salesmart.operators.keys import assign_surrogate_keys as _assign_keys
from salesmart.operators.keys import extend_surrogate_keys
from salesmart.operators.star import Star
from salesmart.plans import pipeline
from salesmart.plans.warehouse import Warehouse, write_counted
from salesmart.sources.tables import Tables

DEFAULT_LOAD_TIME = dt.datetime(2025, 1, 1)


# ------------------------------------------------------------- plumbing
def tables(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, config.scratch_path(spark, purpose))


def data_set_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse that holds the mart of one source folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return Warehouse(spark, f"{config.shared_dir(spark)}/salesmart/warehouse/{digest}")


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """A digest of the names, sizes and modification times of the files that
    hold the four sources. The files themselves are not read."""
    t = tables(spark, source_dir)
    files = spark.read.format("binaryFile").load([t.path(n) for n in ["shoppers", "products", "stores", "purchases"]])
    state = files.agg(
        F.count("path"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{source_dir}|{state[0]}|{state[1]}"


def star_for(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> Star:
    """The star of a data set, built when missing or older than its sources."""
    wh = warehouse or data_set_warehouse(spark, source_dir)
    fp = source_fingerprint(spark, source_dir)
    current = wh.current("mart")
    if current is None or current["fingerprint"] != fp:
        t = tables(spark, source_dir)
        pipeline.build_mart(wh, t.shoppers, t.products, t.stores, t.purchases, fingerprint=fp)
        current = wh.current("mart")
    return Star.from_warehouse(wh, commit=current)


def _geo(spark, source_dir) -> DataFrame:
    t = tables(spark, source_dir)
    return geography.geo_view(t.geo_customers, t.countries)


# --------------------------------------------------- normalized analytics
def sales_summary(spark, source_dir, start=None, end=None, product_id=None, location_id=None):
    t = tables(spark, source_dir)
    return analytics.sales_summary(t.purchases, t.products, t.stores, start, end, product_id, location_id)


def daily_sales(spark, source_dir, start=None, end=None, product_id=None, location_id=None):
    t = tables(spark, source_dir)
    return analytics.daily_sales(t.purchases, t.products, t.stores, start, end, product_id, location_id)


def peak_day(spark, source_dir, start=None, end=None, product_id=None, location_id=None):
    t = tables(spark, source_dir)
    return analytics.peak_day(t.purchases, t.products, t.stores, start, end, product_id, location_id)


def daily_stats(spark, source_dir, start=None, end=None, product_id=None, location_id=None):
    t = tables(spark, source_dir)
    return analytics.daily_stats(t.purchases, t.products, t.stores, start, end, product_id, location_id)


def top_pairs_by_count(spark, source_dir, limit=10):
    t = tables(spark, source_dir)
    return analytics.top_pairs_by_count(t.purchases, t.products, t.stores, limit)


def top_pairs_by_revenue(spark, source_dir, limit=10):
    t = tables(spark, source_dir)
    return analytics.top_pairs_by_revenue(t.purchases, t.products, t.stores, limit)


def sample_active_pairs(spark, source_dir, seed=42):
    t = tables(spark, source_dir)
    return analytics.sample_active_pairs(t.purchases, t.products, t.stores, seed)


def sales_details(spark, source_dir):
    t = tables(spark, source_dir)
    return analytics.sales_details(t.purchases, t.products, t.stores, t.shoppers)


def approx_distinct_buyers(spark, source_dir):
    t = tables(spark, source_dir)
    return analytics.approx_distinct_buyers(t.purchases, t.stores)


def sale_amount_quantiles(spark, source_dir):
    t = tables(spark, source_dir)
    return analytics.sale_amount_quantiles(t.purchases, t.products)


def sales_with_buyer_version(spark, source_dir):
    t = tables(spark, source_dir)
    return customers.sales_with_buyer_version(t.purchases, t.products, t.stores, t.shoppers)


def buying_spells(spark, source_dir, days=14):
    t = tables(spark, source_dir)
    return customers.buying_spells(t.purchases, t.products, t.stores, t.shoppers, days)


def buyers_in_period(spark, source_dir, output: str | None = None):
    """Writes a summary of the buyers per store and day under ``output`` (a fresh
    folder by default) and answers the last week, month and year from it."""
    t = tables(spark, source_dir)
    out = output or config.scratch_path(spark, "daily_buyers")
    write_counted(customers.daily_buyers(t.purchases, t.stores), out)
    return customers.buyers_in_periods(spark.read.parquet(out))


def sales_level_shifts(spark, source_dir, start=None, end=None, shortest=28):
    t = tables(spark, source_dir)
    return trends.sales_level_shifts(t.purchases, t.products, t.stores, start, end, shortest)


def price_response(spark, source_dir):
    t = tables(spark, source_dir)
    return trends.price_response(t.purchases, t.products, t.stores)


def stock_levels(spark, source_dir, as_of=dt.date(2024, 12, 31), history=365, cover=14, service=0.95):
    t = tables(spark, source_dir)
    return planning.stock_levels(t.purchases, t.products, t.stores, as_of, history, cover, service)


def loyalty_scores(spark, source_dir):
    t = tables(spark, source_dir)
    return planning.loyalty_scores(t.purchases, t.products, t.stores, t.shoppers)


def likely_buyers(spark, source_dir, as_of=dt.date(2024, 12, 1), days=30):
    t = tables(spark, source_dir)
    return planning.likely_buyers(t.purchases, t.products, t.stores, t.shoppers, as_of, days)


# --------------------------------------------------------- star analytics
def sales_summary_star(spark, source_dir, start=None, end=None, product_id=None, location_id=None):
    return analytics.sales_summary_star(star_for(spark, source_dir), start, end, product_id, location_id)


def peak_day_star(spark, source_dir, start=None, end=None, product_id=None, location_id=None):
    return analytics.peak_day_star(star_for(spark, source_dir), start, end, product_id, location_id)


def daily_stats_star(spark, source_dir, start=None, end=None, product_id=None, location_id=None):
    return analytics.daily_stats_star(star_for(spark, source_dir), start, end, product_id, location_id)


def daily_sales_star(spark, source_dir, start=None, end=None, product_id=None, location_id=None):
    return analytics.daily_sales_star(star_for(spark, source_dir), start, end, product_id, location_id)


def pair_report(spark, source_dir, start=None, end=None, product_id=None, location_id=None):
    return analytics.pair_report(star_for(spark, source_dir), start, end, product_id, location_id)


def monthly_product_sales(spark, source_dir, product_id=None):
    return analytics.monthly_product_sales(star_for(spark, source_dir), product_id)


def monthly_product_insights(spark, source_dir, product_id=None):
    return analytics.monthly_product_insights(star_for(spark, source_dir), product_id)


def top_sales(spark, source_dir, product_name="sabra lens 56", city="Olmarsel", country=None, limit=10):
    return analytics.top_sales(star_for(spark, source_dir), product_name, city, country, limit)


def sales_by_customer(spark, source_dir):
    return analytics.sales_by_customer(star_for(spark, source_dir))


def sales_by_month_product(spark, source_dir):
    return analytics.sales_by_month_product(star_for(spark, source_dir))


def sales_by_location(spark, source_dir):
    return analytics.sales_by_location(star_for(spark, source_dir))


def fact_month_profile(spark, source_dir):
    return analytics.fact_month_profile(star_for(spark, source_dir))


def customer_cohorts(spark, source_dir):
    return insights.customer_cohorts(star_for(spark, source_dir))


def product_affinity(spark, source_dir):
    return insights.product_affinity(star_for(spark, source_dir))


def sales_cube(spark, source_dir):
    return insights.sales_cube(star_for(spark, source_dir), tables(spark, source_dir).countries)


def demand_forecast(spark, source_dir, as_of=dt.date(2024, 12, 3), horizon=28):
    return forecast.demand_forecast(star_for(spark, source_dir), as_of, horizon)


def trailing_dashboard(spark, source_dir, as_of=dt.date(2024, 12, 31), days=30, output: str | None = None):
    """Writes what the dashboard shows for its default period as the tables
    ``product_picker``, ``store_picker`` and ``period_change`` under ``output``
    (a fresh folder by default) and returns the last of them."""
    star = star_for(spark, source_dir)
    out = output or config.scratch_path(spark, "dashboard")
    write_counted(insights.product_picker(star), f"{out}/product_picker")
    write_counted(insights.store_picker(star), f"{out}/store_picker")
    write_counted(insights.period_change(star, as_of, days), f"{out}/period_change")
    return spark.read.parquet(f"{out}/period_change")


# ------------------------------------------------------------------ mart
def dim_date(spark, source_dir):
    return star_for(spark, source_dir).dim_date


def dim_customer(spark, source_dir):
    return star_for(spark, source_dir).dim_customer


def dim_product(spark, source_dir):
    return star_for(spark, source_dir).dim_product


def dim_location(spark, source_dir):
    return star_for(spark, source_dir).dim_location


def fact_sales(spark, source_dir):
    return star_for(spark, source_dir).fact_table()


def assign_surrogate_keys(spark, source_dir):
    """Dense keys for every distinct ``sale_id`` of purchases."""
    t = tables(spark, source_dir)
    return _assign_keys(t.purchases.select("sale_id"), "sale_id", "surrogate_key")


def build_mart(spark, source_dir, warehouse: Warehouse | None = None):
    t = tables(spark, source_dir)
    wh = warehouse or fresh_warehouse(spark, "mart")
    return pipeline.build_mart(wh, t.shoppers, t.products, t.stores, t.purchases)


def refresh_mart(spark, source_dir, warehouse: Warehouse | None = None):
    """Bring the star of a warehouse up to date and return its fact. A warehouse
    without a star first takes over ``mart_sales``, the fact of an earlier load."""
    from salesmart.operators import refresh

    t = tables(spark, source_dir)
    wh = warehouse or fresh_warehouse(spark, "refresh")
    if wh.current("mart") is None:
        wh.publish("mart", refresh.adopted_star(spark.read.parquet(t.path("mart_sales")), t.products, t.stores))
    pipeline.refresh_mart(wh, t.shoppers, t.products, t.stores, t.purchases)
    return Star.from_warehouse(wh).fact_table()


def run_etl(spark, source_dir, load_time=DEFAULT_LOAD_TIME, warehouse: Warehouse | None = None):
    t = tables(spark, source_dir)
    wh = warehouse or fresh_warehouse(spark, "etl")
    report, _ = pipeline.run_etl(wh, t.shoppers, t.products, t.stores, t.purchases, load_time)
    return report


def ensure_mart(spark, source_dir, force=False, load_time=DEFAULT_LOAD_TIME, warehouse: Warehouse | None = None):
    t = tables(spark, source_dir)
    wh = warehouse or fresh_warehouse(spark, "ensure")
    return pipeline.ensure_mart(wh, t.shoppers, t.products, t.stores, t.purchases, force, load_time)


# --------------------------------------------------------------- quality
def validation_report(spark, source_dir):
    t = tables(spark, source_dir)
    return quality.validation_report(t.purchases, t.shoppers, t.products, t.stores)


def quality_monitor(spark, source_dir, window=28, factor=2, output: str | None = None):
    """The checks per day of arrival. They are written under ``output`` (a fresh
    folder by default) as the table ``checks``, the alerting rows also as the
    table ``alerts``."""
    t = tables(spark, source_dir)
    out = output or config.scratch_path(spark, "quality_monitor")
    write_counted(monitoring.quality_monitor(t.purchases, t.shoppers, t.products, t.stores, window, factor), f"{out}/checks")
    checks = spark.read.parquet(f"{out}/checks")
    write_counted(checks.filter("alert"), f"{out}/alerts")
    return checks


def stale_mart_report(spark, source_dir):
    t = tables(spark, source_dir)
    stored = spark.read.parquet(t.path("mart_sales"))
    return monitoring.stale_sales(stored, t.purchases, t.shoppers, t.products, t.stores)


def quarantine_bad_sales(spark, source_dir, output: str | None = None):
    """Quarantined rows with their reasons. Clean and quarantined rows are
    written in one pass under ``output`` (a fresh folder by default), in the
    partitions ``status=clean`` and ``status=quarantined``; the quarantined
    rows are read back."""
    t = tables(spark, source_dir)
    judged = quality.judge_sales(t.purchases, t.shoppers, t.products, t.stores)
    status = F.when(F.size("reasons") > 0, F.lit("quarantined")).otherwise(F.lit("clean"))
    out = output or config.scratch_path(spark, "quarantine")
    write_counted(judged.withColumn("status", status), out, "status")
    stored = spark.read.parquet(out)
    return stored.filter(F.col("status") == "quarantined").drop("status")


def clean_sales(spark, output: str):
    """The clean rows a quarantine run wrote under ``output``, ready to load."""
    from salesmart import schemas

    stored = spark.read.parquet(output)
    return stored.filter(F.col("status") == "clean").select(*schemas.PURCHASES.fieldNames())


def date_diagnostics(spark, source_dir, preview_output: str | None = None):
    """The bad-date breakdown; the 20 earliest sale dates with their keys are
    written beside it as a preview (a fresh folder by default)."""
    purchases = tables(spark, source_dir).purchases
    out = preview_output or config.scratch_path(spark, "date_preview")
    write_counted(quality.early_dates(purchases, 20), out)
    return quality.date_diagnostics(purchases)


def early_sale_dates(spark, source_dir, n=20):
    return quality.early_dates(tables(spark, source_dir).purchases, n)


def date_key_audit(spark, source_dir):
    t = tables(spark, source_dir)
    return quality.date_key_audit(t.purchases, star_for(spark, source_dir).dim_date)


def table_counts(spark, source_dir):
    t = tables(spark, source_dir)
    layers = {"purchases": "source", "shoppers": "source", "products": "source", "stores": "source",
              "countries": "geography", "geo_customers": "geography",
              "profile_changes": "batch", "country_feed": "batch"}
    return quality.table_counts({n: (layer, t.table(n)) for n, layer in layers.items()})


def sales_profile(spark, source_dir):
    return quality.sales_profile(tables(spark, source_dir).purchases)


def check_constraints(spark, source_dir):
    t = tables(spark, source_dir)
    return quality.check_constraints({n: t.table(n) for n in ["shoppers", "products", "stores", "purchases"]})


def check_unique_keys(spark, source_dir):
    t = tables(spark, source_dir)
    names = ["purchases", "shoppers", "products", "stores", "countries", "geo_customers"]
    return quality.check_unique_keys({n: t.table(n) for n in names})


def check_foreign_keys(spark, source_dir):
    t = tables(spark, source_dir)
    names = ["purchases", "shoppers", "products", "stores", "countries", "geo_customers", "profile_changes"]
    return quality.check_foreign_keys({n: t.table(n) for n in names}, star_for(spark, source_dir))


def check_hierarchy(spark, source_dir):
    t = tables(spark, source_dir)
    return quality.check_hierarchy(t.geo_customers, t.countries)


def reconcile_models(spark, source_dir, start=None, end=None):
    t = tables(spark, source_dir)
    return quality.reconcile_models(t.purchases, t.products, t.stores, star_for(spark, source_dir), start, end)


# ------------------------------------------------------------ geography
def geo_flatten(spark, source_dir):
    t = tables(spark, source_dir)
    return geography.geo_flatten(t.geo_customers, t.countries)


def geo_all_levels(spark, source_dir):
    return geography.geo_all_levels(_geo(spark, source_dir))


def geo_region_summary(spark, source_dir):
    return geography.geo_region_summary(_geo(spark, source_dir))


def geo_rollup_region(spark, source_dir):
    return geography.geo_rollup_region(_geo(spark, source_dir))


def geo_rollup_subregion(spark, source_dir):
    return geography.geo_rollup_subregion(_geo(spark, source_dir))


def geo_rollup_country(spark, source_dir):
    return geography.geo_rollup_country(_geo(spark, source_dir))


def geo_drill_region(spark, source_dir, region="oriens"):
    return geography.geo_drill_region(_geo(spark, source_dir), region)


def geo_drill_country(spark, source_dir, country_name="ESTAVIA"):
    return geography.geo_drill_country(_geo(spark, source_dir), country_name)


def geo_totals(spark, source_dir):
    return geography.geo_totals(_geo(spark, source_dir))


def geo_rollup_all_levels(spark, source_dir):
    return geography.geo_rollup_all_levels(_geo(spark, source_dir))


# --------------------------------------------------------------- lookups
def list_products(spark, source_dir):
    return lookups.list_products(tables(spark, source_dir).products)


def list_locations(spark, source_dir):
    return lookups.list_locations(tables(spark, source_dir).stores)


def list_regions(spark, source_dir):
    return lookups.list_regions(_geo(spark, source_dir))


def list_countries(spark, source_dir):
    return lookups.list_countries(_geo(spark, source_dir))


def resolve_product(spark, source_dir, product_id=None):
    return lookups.resolve_product(tables(spark, source_dir).products, product_id)


# ----------------------------------------------------------- dimensions
def customers_as_of(spark, source_dir, at="2025-01-15 00:00:00"):
    """Geography customers as they stood at ``at``, from the type-2 history."""
    t = tables(spark, source_dir)
    return history.customers_as_of(history.scd2_customer_history(t.geo_customers, t.profile_changes), at)


def _geography_now(spark, source_dir, warehouse: Warehouse | None) -> tuple[Warehouse, dict]:
    """The geography tables in effect: the warehouse's newest committed
    geography version when there is one, else the data set's own tables."""
    wh = warehouse or fresh_warehouse(spark, "geography")
    current = wh.current("geography")
    if current is None:
        t = tables(spark, source_dir)
        return wh, {"countries": t.countries, "geo_customers": t.geo_customers}
    return wh, {n: wh.table("geography", n, current["version"]) for n in current["row_counts"]}


def upsert_countries(spark, source_dir, warehouse: Warehouse | None = None):
    """Publish the country list with the feed applied as the new geography
    version (customers carried over) and return it as stored."""
    t = tables(spark, source_dir)
    wh, now = _geography_now(spark, source_dir, warehouse)
    wh.publish("geography", {"countries": merge.upsert_countries(now["countries"], t.country_feed),
                             "geo_customers": now["geo_customers"]})
    return wh.table("geography", "countries")


def upsert_customers_scd1(spark, source_dir, load_time=DEFAULT_LOAD_TIME, warehouse: Warehouse | None = None):
    """Publish the geography customers with the change batch applied as the
    new geography version (countries carried over) and return them as stored."""
    t = tables(spark, source_dir)
    wh, now = _geography_now(spark, source_dir, warehouse)
    wh.publish("geography", {
        "geo_customers": merge.upsert_customers_scd1(now["geo_customers"], t.profile_changes, load_time),
        "countries": now["countries"]})
    return wh.table("geography", "geo_customers")


def scd2_customer_history(spark, source_dir, output: str | None = None):
    """The type-2 customer history, written and read back."""
    t = tables(spark, source_dir)
    out = output or config.scratch_path(spark, "customer_history")
    write_counted(history.scd2_customer_history(t.geo_customers, t.profile_changes), out)
    return spark.read.parquet(out)



# ------------------------------------------------------------- streaming
def _stream_target(spark, purpose: str) -> tuple[str, str]:
    root = config.scratch_path(spark, purpose)
    return f"{root}/tables", f"{root}/checkpoint"


def _arriving(spark, source_dir: str, pattern: str | None, files_per_trigger: int | None) -> DataFrame:
    """The purchases table of a data set as a stream; with a ``pattern``, the
    files of the folder whose names match it."""
    from salesmart.streaming import common

    if pattern:
        return common.purchases_stream(spark, source_dir, pattern, files_per_trigger)
    # Spark streams a single file only where the path is a glob, so the last
    # letter stands in brackets; a folder of part files matches as well.
    path = tables(spark, source_dir).path("purchases")
    return common.purchases_stream(spark, f"{path[:-1]}[{path[-1]}]", None, files_per_trigger)


def incremental_fact_load(spark, source_dir, pattern=None, files_per_trigger=None,
                          target: str | None = None, checkpoint: str | None = None):
    """Stream the purchases files of ``source_dir`` into a fact table; return
    the fact once everything that has arrived is loaded."""
    from salesmart.streaming import common, fact_load

    t = tables(spark, source_dir)
    default_target, default_checkpoint = _stream_target(spark, "fact_stream")
    target, checkpoint = target or default_target, checkpoint or default_checkpoint
    # A restart keeps the keys that loaded facts refer to and adds new members.
    dims = {"dim_customer": (mart.dim_customer(t.shoppers), "customer_id_nk", "customer_key"),
            "dim_product": (mart.dim_product(t.products), "product_id_nk", "product_key"),
            "dim_location": (mart.dim_location(t.stores), "location_id_nk", "location_key")}
    written = {}
    for name, (df, natural, surrogate) in dims.items():
        path = f"{target}/{name}"
        known = common.read_if_exists(spark, path)
        rows = df if known is None else extend_surrogate_keys(known, df.drop(surrogate), natural, surrogate).select(df.columns)
        write_counted(rows, path, mode="append")
        written[name] = spark.read.parquet(path)
    stream = _arriving(spark, source_dir, pattern, files_per_trigger)
    query = fact_load.start_fact_load(stream, target, checkpoint, written["dim_customer"],
                                      written["dim_product"], written["dim_location"])
    query.awaitTermination()
    return fact_load.loaded_fact(spark, target)


def live_pair_report(spark, source_dir, start=None, end=None, pattern=None,
                     files_per_trigger=None, target: str | None = None, checkpoint: str | None = None):
    """The pair report on the mart kept current by the streaming fact load:
    stream what has arrived, then answer from the streamed fact's daily
    aggregate."""
    from salesmart.streaming import fact_load

    default_target, default_checkpoint = _stream_target(spark, "live_mart")
    target, checkpoint = target or default_target, checkpoint or default_checkpoint
    incremental_fact_load(spark, source_dir, pattern, files_per_trigger, target, checkpoint)
    dims = {name: spark.read.parquet(f"{target}/{name}") for name in ("dim_customer", "dim_product", "dim_location")}
    live = fact_load.loaded_star(spark, target, dims["dim_customer"], dims["dim_product"], dims["dim_location"])
    return analytics.pair_report(live, start, end)


def streaming_daily_sales(spark, source_dir, pattern=None, files_per_trigger=None,
                          target: str | None = None, checkpoint: str | None = None):
    """Stream the purchases files of ``source_dir`` into running daily sales
    per store; return the table once everything that has arrived is applied."""
    from salesmart.streaming import daily_sales

    t = tables(spark, source_dir)
    default_target, default_checkpoint = _stream_target(spark, "daily_stream")
    target, checkpoint = target or default_target, checkpoint or default_checkpoint
    stream = _arriving(spark, source_dir, pattern, files_per_trigger)
    query = daily_sales.start_daily_sales(stream, t.stores, target, checkpoint)
    query.awaitTermination()
    return daily_sales.daily_sales_table(spark, target)


def late_sales_monitor(spark, source_dir, pattern=None, files_per_trigger=None, close_after=1,
                       target: str | None = None, checkpoint: str | None = None):
    """Stream the purchases files of ``source_dir`` and report per store and day what
    arrived after the day's figures were closed. The late sales themselves stay in
    the table ``late_sales`` under ``target``."""
    from salesmart.streaming import late_sales

    default_target, default_checkpoint = _stream_target(spark, "late_sales")
    target, checkpoint = target or default_target, checkpoint or default_checkpoint
    stream = _arriving(spark, source_dir, pattern, files_per_trigger)
    late_sales.start_late_sales(stream, tables(spark, source_dir).stores, target, checkpoint, close_after).awaitTermination()
    return late_sales.late_sales_report(spark, target)


# ------------------------------------------------------------ generation
def _registered_customers(spark, source_dir) -> int:
    return tables(spark, source_dir).shoppers.select("customer_id").distinct().count()


def generate_customers(spark, source_dir, n=None, seed=7, load_time=DEFAULT_LOAD_TIME):
    """Synthetic customers; by default as many as the data set registers."""
    from salesmart.operators import generate

    count = n if n is not None else _registered_customers(spark, source_dir)
    return generate.generate_customers(spark, count, seed, load_time)


def generate_sales(spark, source_dir, n=None, seed=7, as_of=DEFAULT_LOAD_TIME):
    """Synthetic sales over the data set's customers and catalogue; by
    default ten per registered customer."""
    from salesmart.operators import generate

    t = tables(spark, source_dir)
    count = n if n is not None else 10 * _registered_customers(spark, source_dir)
    return generate.generate_sales(t.shoppers, t.products, t.stores, count, seed, as_of)


def load_sample_data(spark, source_dir, n_customers=100, n_sales=1000, seed=7, as_of=DEFAULT_LOAD_TIME,
                     warehouse: Warehouse | None = None):
    """A demo data set over the catalogue of ``source_dir``."""
    t = tables(spark, source_dir)
    wh = warehouse or fresh_warehouse(spark, "sample")
    return pipeline.load_sample_data(wh, t.products, t.stores, n_customers, n_sales, seed, as_of)


# ------------------------------------------------------------------- SQL
# Timestamps are bound as text and cast in the statement, so the bound value
# is wall-clock time whatever the session's time zone.
DEFAULT_STATEMENT = """SELECT p.category, count(*) AS purchase_rows, sum(s.total_amount) AS revenue
FROM purchases s JOIN products p ON p.product_id = s.product_id
WHERE s.sale_timestamp >= CAST(:since AS TIMESTAMP_NTZ)
GROUP BY p.category"""


# Reference SQL (DuckDB) for the default statement and parameter.
CATEGORY_REVENUE_SINCE_2024_SQL = """SELECT p.category, count(*) AS purchase_rows,
       CAST(sum(s.total_amount) AS DECIMAL(22,2)) AS revenue
FROM purchases s JOIN products p ON p.product_id = s.product_id
WHERE s.sale_timestamp >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY p.category"""


def run_sql(spark, source_dir, statement=DEFAULT_STATEMENT, args=None, prefix=""):
    """A caller-written statement over the data set's tables and views, all
    registered under their names (optionally prefixed): the sources, the views
    ``vw_sales_details`` and ``vw_customers_geog_rollup``, and, where the
    statement names one, the mart tables."""
    from salesmart.sources.storage import run_sql as run

    t = tables(spark, source_dir)
    names = ["purchases", "shoppers", "products", "stores", "countries", "country_feed",
             "geo_customers", "profile_changes"]
    bound = args if args is not None else {"since": "2024-01-01 00:00:00"}
    available = {n: t.table(n) for n in names}
    available["vw_sales_details"] = sales_details(spark, source_dir)
    available["vw_customers_geog_rollup"] = geo_flatten(spark, source_dir)
    if any(name in statement for name in pipeline.MART_ORDER):
        star = star_for(spark, source_dir)
        available |= {"fact_sales_dw": star.fact_table(), "dim_date": star.dim_date, "dim_customer": star.dim_customer,
                      "dim_product": star.dim_product, "dim_location": star.dim_location}
    return run(spark, available, statement, bound, prefix)


__all__ = [name for name in dir() if not name.startswith("_")]
