"""Forecast of the units that each category sells per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.times import calendar_date
from ledgerline.session import materialize

HORIZON_DAYS = 28
# Whole weeks of sales that a forecast learns from.
HISTORY_DAYS = 56
FORECAST_COLUMNS = "category string, sales_date date, units bigint, forecast double"


def _weekday_factors(totals: dict[int, int], first: int, until: int) -> list[float]:
    """Mean units of each weekday over the mean of all days, for the history that ends with day ``until``."""
    days = range(max(first, until - HISTORY_DAYS + 1), until + 1)
    mean = sum(totals.values()) / max(len(days), 1)
    occurs = [sum(day % 7 == weekday for day in days) for weekday in range(7)]
    return [max(totals.get(weekday, 0), 0) / occurs[weekday] / mean if mean > 0 and occurs[weekday] else 1.0
            for weekday in range(7)]


def forecast_category_units(txns: DataFrame) -> DataFrame:
    """Units per category and UTC date for the last four weeks and the next four, with a forecast of each.

    The forecast is the category's daily mean over ``HISTORY_DAYS``, times a factor
    of the weekday that all categories share, and at least 0. Dates up to the
    last one are forecast from sales before those four weeks, so that they test it.
    ``units`` is null after the last date. A null quantity counts as 0. Without
    transactions the result is empty.

    Only sums per weekday and the first and last date reach Spark's driver.
    """
    day = F.unix_date("sales_date")
    daily = materialize(txns.groupBy(F.col("product_category").alias("category"),
                                     calendar_date(F.col("transaction_date")).alias("sales_date"))
                        .agg(F.coalesce(F.sum(F.col("product_quantity").cast("bigint")), F.lit(0)).alias("units")))
    first, last = daily.agg(F.min(day), F.max(day)).first()
    if last is None:
        return txns.sparkSession.createDataFrame([], FORECAST_COLUMNS)
    ends = {"tested": last - HORIZON_DAYS, "ahead": last}

    def history(name: str) -> Column:
        inside = day.between(ends[name] - HISTORY_DAYS + 1, ends[name])
        return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0)).alias(name)

    weekdays = daily.groupBy(F.pmod(day, F.lit(7)).alias("weekday")).agg(*map(history, ends)).collect()
    calendar = []
    for name, until in ends.items():
        factors = _weekday_factors({row["weekday"]: row[name] for row in weekdays}, first, until)
        covered = min(HISTORY_DAYS, max(until - first + 1, 1))
        calendar += [F.struct(F.date_from_unix_date(F.lit(date)).alias("sales_date"),
                              F.greatest(F.col(name) * F.lit(factors[date % 7] / covered), F.lit(0.0)).alias("forecast"))
                     for date in range(until + 1, until + HORIZON_DAYS + 1)]
    dates = daily.groupBy("category").agg(*map(history, ends)).select("category", F.inline(F.array(*calendar)))
    units = F.when(F.unix_date("sales_date") <= last, F.coalesce("units", F.lit(0)))
    return (dates.join(daily.where(day > ends["tested"]), ["category", "sales_date"], "left")
            .select("category", "sales_date", units.alias("units"), "forecast"))
