"""Lasting changes and effects in the sales figures."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import dates
from salesmart.functions.reference_sql import FACT_ROWS
from salesmart.operators.customers import fact_rows


def level_shifts(counts: np.ndarray, shortest: int) -> list[tuple[int, float, float]]:
    """``(place, mean before, mean from there on)`` where a series changes its level.

    Of all ways to cut the series into stretches of at least ``shortest`` values, the
    cheapest is taken: squared distances from the means of the stretches, plus a price
    for each stretch that follows from the noise between successive values. Ties go to
    fewer stretches, then to earlier cuts.
    """
    n = len(counts)
    if n < 2 * shortest:
        return []
    counts = counts.astype(float)
    price = np.log(n) * np.mean(np.diff(counts) ** 2)
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (counts, counts**2))
    cost, stretches = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cuts: list[tuple[int, ...]] = [()] * (n + 1)
    cost[0] = 0
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + np.maximum(spread, 0) + price
        least = total.min()
        # Equal costs may differ by rounding.
        ties = np.flatnonzero(total <= least + 1e-9 * max(1.0, squares[end]))
        best = min(ties, key=lambda s: (stretches[s], (*cuts[s], s)))
        cost[end], stretches[end] = total[best], stretches[best] + 1
        cuts[end] = (*cuts[best], int(best))
    bounds = [*cuts[n], n]
    means = [(sums[b] - sums[a]) / (b - a) for a, b in zip(bounds, bounds[1:], strict=False)]
    return [(bounds[i], float(means[i - 1]), float(means[i])) for i in range(1, len(means))]


def sales_level_shifts(purchases: DataFrame, products: DataFrame, stores: DataFrame, start=None, end=None,
                       shortest: int = 28) -> DataFrame:
    """The dates on which a store's daily number of sales lastingly changed, with the
    mean level before and after.

    Sales are counted per store and day first, so the series that one task takes is
    no longer than the calendar, however many sales a store has.
    """
    first, last = dates.check_period(start, end)
    days = (last - first).days + 1
    day = F.to_date("sale_timestamp")
    daily = fact_rows(purchases, products, stores, "location_id").filter(
        dates.timestamp_in_period(F.col("sale_timestamp"), first, last, whole_days=True)
    ).groupBy("location_id", F.date_diff(day, F.lit(first)).alias("place")).agg(F.count(F.lit(1)).alias("n"))

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days, np.int64)
        counts[rows["place"]] = rows["n"]
        found = level_shifts(counts, shortest)
        return pd.DataFrame({
            "location_id": rows["location_id"].iloc[0],
            "place": pd.Series([p for p, _, _ in found], dtype="int32"),
            "level_before": pd.Series([b for _, b, _ in found], dtype=float),
            "level_after": pd.Series([a for _, _, a in found], dtype=float)})

    return daily.groupBy("location_id").applyInPandas(
        shifts, "location_id long, place int, level_before double, level_after double"
    ).select("location_id", F.date_add(F.lit(first), F.col("place")).alias("shift_date"), "level_before", "level_after")


def price_response(purchases: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """How the units of a sale follow its discount on the list price, per category: the
    least-squares line. Products without a positive list price are left out.

    One pass gathers the sums of each category; equal discounts in all sales give no
    line, equal quantities a flat one that explains nothing.
    """
    # In cents, whose quotients are equal whenever the discounts are.
    cents = lambda price: (F.col(price) * 100).cast("long")
    listed = products.filter("unit_price > 0").select("product_id", "category", cents("unit_price").alias("list_price"))
    sales = fact_rows(purchases, products, stores, "product_id", "quantity", "unit_price").join(listed, "product_id").select(
        "category", F.col("quantity").cast("double").alias("units"), (1 - cents("unit_price") / F.col("list_price")).alias("discount"))
    summed = sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("number_of_sales"), F.mean("discount").alias("mean_discount"),
        F.regr_slope("units", "discount").alias("line_slope"), F.regr_intercept("units", "discount").alias("line_intercept"),
        F.regr_r2("units", "discount").alias("line_share"),
        (F.min("discount") < F.max("discount")).alias("varied"), (F.min("units") < F.max("units")).alias("units_varied"),
        F.min("units").alias("least_units"))
    line = lambda value, flat: F.when(F.col("varied"), F.when(F.col("units_varied"), F.col(value)).otherwise(flat))
    return summed.select(
        "category", "number_of_sales", "mean_discount", line("line_slope", F.lit(0.0)).alias("slope"),
        line("line_intercept", F.col("least_units")).alias("intercept"), line("line_share", F.lit(None)).alias("r_squared"))


# ------------------------------------------------------------------------
# Reference SQL (DuckDB).
PRICE_RESPONSE_SQL = f"""WITH s AS (SELECT p.category, f.quantity::DOUBLE AS q,
    1 - (f.unit_price * 100)::BIGINT::DOUBLE / (p.unit_price * 100)::BIGINT AS d
  FROM ({FACT_ROWS}) f JOIN products p USING (product_id) WHERE p.unit_price > 0)
SELECT category, count(*), avg(d), CASE WHEN min(d) < max(d) THEN regr_slope(q, d) END,
       CASE WHEN min(d) < max(d) THEN regr_intercept(q, d) END,
       CASE WHEN min(d) < max(d) AND min(q) < max(q) THEN regr_r2(q, d) END
FROM s GROUP BY category"""
