"""Audits of the message stream: what the stored totals add together or hide.

The live job adds every currency into one total, trusts the producer's
amount, and lets a message of any age move an old total. These reports make
each of those visible, over the same accepted messages the totals count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import MONEY_SCALE, money_total
from ledgerline.functions.times import calendar_date

# Lateness classes of a message: how long after the sale the topic stored it.
LATENESS_CLASSES = [
    ("ahead of arrival", None, 0),
    ("within an hour", 0, 3600),
    ("within a day", 3600, 86400),
    ("within 30 days", 86400, 30 * 86400),
    ("later", 30 * 86400, None),
]


def sales_per_currency_day(txns: DataFrame, scale: int = MONEY_SCALE, dedupe: bool = False) -> DataFrame:
    """Sales per UTC date and currency, with the number of messages counted.

    A null currency is its own group. The sum over currencies of a date is
    that date's total in the daily sales.
    """
    sales = txns.select(
        "seq",
        calendar_date(F.col("transaction_date")).alias("transaction_date"),
        F.col("currency"),
        F.col("total_amount"),
    )
    if dedupe:
        sales = sales.distinct()
    return sales.groupBy("transaction_date", "currency").agg(
        money_total(F.col("total_amount"), scale).alias("total_sales"),
        F.count(F.lit(1)).alias("messages"),
    )


def amount_mismatches(txns: DataFrame, tolerance: float = 0.005, dedupe: bool = False) -> DataFrame:
    """Accepted messages whose amount is not price times quantity, beyond ``tolerance``.

    The difference is taken on exact decimals, so double noise such as
    ``196.20000000000002`` is not reported.
    """
    exact = "decimal(38,9)"
    expected = F.col("product_price").cast(exact) * F.col("product_quantity").cast(exact)
    rows = txns.select(
        "seq", "transaction_id", "product_price", "product_quantity", "total_amount",
        expected.alias("_expected"),
    )
    if dedupe:
        rows = rows.distinct()
    difference = F.col("total_amount").cast(exact) - F.col("_expected")
    return rows.where(F.abs(difference) > F.lit(tolerance).cast(exact)).select(
        "seq", "transaction_id", "product_price", "product_quantity", "total_amount",
        F.col("_expected").cast("double").alias("expected_amount"),
        difference.cast("double").alias("difference"),
    )


def _lateness_class(seconds):
    expr = None
    for name, low, high in LATENESS_CLASSES:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (seconds >= F.lit(low))
        if high is not None:
            cond = cond & (seconds < F.lit(high))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def late_arrival_profile(txns_with_arrival: DataFrame, scale: int = MONEY_SCALE,
                         dedupe: bool = False) -> DataFrame:
    """Per UTC arrival date and lateness class: messages and their sales.

    Input rows carry ``msg_time``, when the topic stored the message. The
    lateness is arrival minus the time of sale, in seconds; a negative
    lateness (a sale time after its arrival, from clock skew) is its own class.
    """
    rows = txns_with_arrival.select(
        "seq",
        calendar_date(F.col("msg_time")).alias("arrival_date"),
        ((F.unix_millis(F.col("msg_time")) - F.unix_millis(F.col("transaction_date"))) / 1000.0).alias("_late"),
        F.col("total_amount"),
    )
    if dedupe:
        rows = rows.distinct()
    return rows.groupBy("arrival_date", _lateness_class(F.col("_late")).alias("lateness")).agg(
        F.count(F.lit(1)).alias("messages"),
        money_total(F.col("total_amount"), scale).alias("total_sales"),
    )


def category_variants(txns: DataFrame, scale: int = MONEY_SCALE, dedupe: bool = False) -> DataFrame:
    """Exact categories that share a form once case and surrounding spaces are ignored.

    One row per exact category of such a group: the shared form, the exact
    category, its messages and sales. The totals keep them apart; this shows
    what merging them would combine.
    """
    rows = txns.select("seq", "product_category", "total_amount")
    if dedupe:
        rows = rows.distinct()
    per_category = rows.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("messages"),
        money_total(F.col("total_amount"), scale).alias("total_sales"),
    ).withColumn("normalized_category", F.lower(F.trim(F.col("product_category"))))
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized_category"))
    return (
        per_category.withColumn("_variants", variants).where(F.col("_variants") > 1)
        .select("normalized_category", F.col("product_category").alias("category"), "messages", "total_sales")
    )
