"""Unit forecasts per product category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.star import Star

LEVEL_DAYS = 28
#: The same weekday a year before.
YEAR = 364
#: Units added to both sides of a ratio, so that few sales move it little.
PRIOR_UNITS = 100


def demand_forecast(star: Star, as_of: dt.date = dt.date(2024, 12, 3), horizon: int = 28) -> DataFrame:
    """Units each category will sell on each of the ``horizon`` days after
    ``as_of``, beside the mean of the last 28 days and what was really sold.

    A forecast is that mean times two factors shared by all categories: how the
    weekday compares with an average day of the last year, and how the week
    around the date compared with the 28 days up to ``as_of`` one year before.
    Without sales a year before, only the weekday counts. Later sales serve the
    ``actual_units`` alone.
    """
    day = lambda n: as_of + dt.timedelta(days=n)
    daily = star.daily_sales(all_time=True).join(star.product_ids().select("product_key", "category"), "product_key").groupBy(
        "category", "sale_date").agg(F.sum("total_quantity").alias("units"))

    def units(first: int, last: int, condition=F.lit(True)):
        inside = F.col("sale_date").between(F.lit(day(first)), F.lit(day(min(last, 0))))
        return F.coalesce(F.sum(F.when(inside & condition, F.col("units"))), F.lit(0)).cast("double")

    dates = range(1, horizon + 1)
    known = daily.agg(
        units(1 - YEAR, 0).alias("year"), units(1 - LEVEL_DAYS - YEAR, -YEAR).alias("level"),
        *[units(1 - YEAR, 0, F.weekday("sale_date") == w).alias(f"weekday{w}") for w in range(7)],
        *[units(n - YEAR - 3, n - YEAR + 3).alias(f"week{n}") for n in dates],
    ).first()
    usual = known["level"] * 7 / LEVEL_DAYS
    factors = []
    for n in dates:
        weekday = 7 * (known[f"weekday{day(n).weekday()}"] + PRIOR_UNITS) / (known["year"] + 7 * PRIOR_UNITS)
        season = (known[f"week{n}"] + PRIOR_UNITS) / (usual + PRIOR_UNITS) if usual else 1.0
        factors.append(F.struct(F.lit(day(n)).alias("date"), F.lit(weekday * season).alias("factor")))

    ahead = F.col("sale_date").between(F.lit(day(1)), F.lit(day(horizon)))
    return daily.groupBy("category").agg(
        (units(1 - LEVEL_DAYS, 0) / LEVEL_DAYS).alias("baseline_units"),
        F.min("sale_date").alias("first"),
        F.map_from_entries(F.collect_list(F.when(ahead, F.struct("sale_date", "units")))).alias("sold"),
    ).filter(F.col("first") <= F.lit(as_of)).select(
        "category", "baseline_units", "sold", F.explode(F.array(*factors)).alias("f")
    ).select(
        "category", F.col("f.date").alias("forecast_date"),
        (F.col("baseline_units") * F.col("f.factor")).alias("forecast_units"), "baseline_units",
        F.coalesce(F.col("sold")[F.col("f.date")], F.lit(0)).cast("bigint").alias("actual_units"))
