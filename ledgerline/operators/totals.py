"""Sales totals over decoded transactions.

Every total counts each accepted message (a repeated transaction id counts
every time), adds currencies together, and uses UTC calendar dates. Sums are
exact decimals returned as doubles, so splitting, reordering or repartitioning
the input changes nothing. All totals are hash aggregates with a map-side
partial aggregation, so a hot category or day is folded inside each task
before the shuffle.

With ``dedupe=True`` the input may still hold redelivered copies of a
message: each total removes them from its own narrow projection, so the
de-duplication shuffles only the few columns the total reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import MONEY_SCALE, money_parts, money_total
from ledgerline.functions.times import calendar_date, calendar_month, calendar_year


def _total(scale: int) -> Column:
    return money_total(F.col("total_amount"), scale).alias("total_sales")


def _once(sales: DataFrame, dedupe: bool) -> DataFrame:
    """Copies of a message are identical, so their projections are too."""
    return sales.distinct() if dedupe else sales


def category_sale(txns: DataFrame, dedupe: bool = False) -> DataFrame:
    """The category branch's projection: ``seq, transaction_date, category, amount``."""
    return _once(txns.select(
        "seq",
        calendar_date(F.col("transaction_date")).alias("transaction_date"),
        F.col("product_category").alias("category"),
        F.col("total_amount"),
    ), dedupe)


def daily_sale(txns: DataFrame, dedupe: bool = False) -> DataFrame:
    """The daily branch's projection: ``seq, transaction_time, transaction_date, amount``."""
    return _once(txns.select(
        "seq",
        F.col("transaction_date").alias("transaction_time"),
        calendar_date(F.col("transaction_date")).alias("transaction_date"),
        F.col("total_amount"),
    ), dedupe)


def monthly_sale(txns: DataFrame, dedupe: bool = False) -> DataFrame:
    """The monthly branch's projection: ``seq, year, month, amount``."""
    return _once(txns.select(
        "seq",
        calendar_year(F.col("transaction_date")).alias("year"),
        calendar_month(F.col("transaction_date")).alias("month"),
        F.col("total_amount"),
    ), dedupe)


def sales_per_category(txns: DataFrame, scale: int = MONEY_SCALE, dedupe: bool = False) -> DataFrame:
    """Lifetime sales per exact category, labelled with the UTC date of the
    category's first-arriving row (smallest seq), as the live job's category
    table holds it. The label is a first arrival, not a sales day."""
    sales = category_sale(txns, dedupe)
    first = F.min_by("transaction_date", "seq").alias("transaction_date")
    return sales.groupBy("category").agg(first, _total(scale)).select("transaction_date", "category", "total_sales")


def sales_per_category_day(txns: DataFrame, scale: int = MONEY_SCALE, dedupe: bool = False) -> DataFrame:
    """Sales per UTC calendar date and exact category."""
    sales = category_sale(txns, dedupe)
    return sales.groupBy("transaction_date", "category").agg(_total(scale))


def sales_per_day(txns: DataFrame, scale: int = MONEY_SCALE, dedupe: bool = False) -> DataFrame:
    """Sales per UTC calendar date, however late the rows arrived."""
    sales = daily_sale(txns, dedupe)
    return sales.groupBy("transaction_date").agg(_total(scale))


def sales_per_month(txns: DataFrame, scale: int = MONEY_SCALE, dedupe: bool = False) -> DataFrame:
    """Sales per UTC calendar year and month."""
    sales = monthly_sale(txns, dedupe)
    return sales.groupBy("year", "month").agg(_total(scale))


def sales_per_millisecond(txns: DataFrame, scale: int = MONEY_SCALE, dedupe: bool = False) -> DataFrame:
    """Sales per exact millisecond instant, with the instant's last-arriving seq:
    ``transaction_time, transaction_date, total_sales, last_seq``. This is the
    grain the earlier job that wrote the stored daily table keyed by."""
    sales = daily_sale(txns, dedupe)
    return sales.groupBy("transaction_time", "transaction_date").agg(
        _total(scale),
        F.max("seq").alias("last_seq"),
    )


def days_as_written(per_millisecond: DataFrame) -> DataFrame:
    """Each day keeps the total of its last-arriving millisecond."""
    return per_millisecond.groupBy("transaction_date").agg(F.max_by("total_sales", "last_seq").alias("total_sales"))


def sales_per_day_as_written(txns: DataFrame, scale: int = MONEY_SCALE, dedupe: bool = False) -> DataFrame:
    """Daily totals as the stored daily table ends up under the earlier job.

    That job keyed its daily sums by the exact millisecond and overwrote the
    day's row on every record, so a day holds the total of the millisecond of
    its last-arriving row (largest seq); other instants of the day do not
    count. For reconciling with tables that job wrote.
    """
    return days_as_written(sales_per_millisecond(txns, scale, dedupe))


def reconcile_daily_totals(txns: DataFrame, scale: int = MONEY_SCALE,
                           tolerance: float = 0.005, dedupe: bool = False) -> DataFrame:
    """True daily totals beside the totals as written, flagging the days that differ.

    Both columns come from one millisecond aggregate: a day's true total is
    the exact sum of its milliseconds' totals, its written total the total of
    its last-arriving millisecond. The rows are shuffled once.
    """
    exact, rest = money_parts(F.col("total_amount"), scale)
    per_ms = daily_sale(txns, dedupe).groupBy("transaction_time", "transaction_date").agg(
        F.sum(exact).alias("exact"), F.sum(rest).alias("rest"), F.max("seq").alias("last_seq"))
    days = per_ms.groupBy("transaction_date").agg(
        (F.sum("exact").cast("double") + F.sum("rest")).alias("total_sales"),
        F.max_by(F.col("exact").cast("double") + F.col("rest"), "last_seq").alias("total_as_written"),
    )
    return days.select(
        "transaction_date",
        "total_sales",
        "total_as_written",
        (F.abs(F.col("total_sales") - F.col("total_as_written")) < F.lit(tolerance)).alias("agrees"),
    )
