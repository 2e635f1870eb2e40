"""Summaries of customers, products and failed index deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import money_total
from ledgerline.functions.times import calendar_date, calendar_month, calendar_year

BREAKDOWN_COLUMNS = ("product_id", "product_category", "product_brand", "payment_method")
# The first attempt to index a document and two retries.
DELIVERY_ATTEMPTS = 3


def customer_summary(txns: DataFrame) -> DataFrame:
    """Per customer and currency: transactions, distinct products, sales, first and last purchase."""
    return txns.groupBy("customer_id", "currency").agg(
        F.count("*").alias("transactions"),
        F.count_distinct("product_id").alias("products"),
        money_total(F.col("total_amount")).alias("total_sales"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    )


def monthly_sales_breakdown(txns: DataFrame) -> DataFrame:
    """Per UTC month and currency: transactions, units and sales by each of ``BREAKDOWN_COLUMNS``.

    Currencies are never added together.
    """
    values = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value"))
                       for name in BREAKDOWN_COLUMNS])
    date = F.col("transaction_date")
    rows = txns.select(calendar_year(date).alias("year"), calendar_month(date).alias("month"),
                       "currency", "product_quantity", "total_amount", F.inline(values))
    return rows.groupBy("year", "month", "dimension", "value", "currency").agg(
        F.count("*").alias("transactions"),
        F.sum(F.col("product_quantity").cast("bigint")).alias("units"),
        money_total(F.col("total_amount")).alias("total_sales"),
    )


def customer_retention(txns: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month bought in each later month.

    A customer's ``cohort`` is the UTC month of their earliest purchase. Rows
    without a customer or a date count nowhere. The first shuffle carries one row
    per customer and month, the later ones a row per pair of months.
    """
    month = F.trunc(calendar_date(F.col("transaction_date")), "month").alias("month")
    active = (txns.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
              .groupBy("customer_id", month).agg(F.count("*").alias("transactions")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = active.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count("*").alias("customers"), F.sum("transactions").alias("transactions"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return cells.select("cohort", "month", size.alias("cohort_size"), "customers", "transactions")


def failed_index_deliveries(attempts: DataFrame) -> DataFrame:
    """Deliveries in an attempt log that never succeeded and used all their retries.

    Copies of a log row count once. ``status``, ``error`` and ``failed_at``
    come from the last attempt.
    """
    distinct = attempts.select("log_id", "seq", "document_id", "attempt", "sent_at", "status", "error").distinct()
    accepted = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    last = F.max_by(F.struct("status", "error", "sent_at"), "log_id")
    deliveries = distinct.groupBy("seq", "document_id").agg(
        F.count("*").alias("attempts"), F.max("attempt").alias("tried"),
        F.bool_or(accepted).alias("accepted"), last.alias("last"))
    return deliveries.where(~F.col("accepted") & (F.col("tried") >= DELIVERY_ATTEMPTS)).select(
        "seq", F.col("document_id").alias("_id"), "attempts", "last.status", "last.error",
        F.col("last.sent_at").alias("failed_at"))
