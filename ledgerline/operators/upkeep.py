"""Keeping stored totals and the search index in line with the transactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import money_parts, money_total
from ledgerline.functions.times import calendar_date, calendar_month, calendar_year
from ledgerline.operators.documents import document_source
from ledgerline.operators.latest import latest_per_key, latest_transactions
from ledgerline.operators.totals import category_sale
from ledgerline.schemas import (
    INDEX_NAME,
    SALES_PER_CATEGORY_TABLE,
    SALES_PER_DAY_TABLE,
    SALES_PER_MONTH_TABLE,
)
from ledgerline.session import materialize

TOTALS_TABLES = [SALES_PER_CATEGORY_TABLE, SALES_PER_DAY_TABLE, SALES_PER_MONTH_TABLE]
KEY_TYPES = {"transaction_date": "date", "category": "string", "year": "int", "month": "int"}
# Totals closer than this are equal.
TOLERANCE = 0.005


def with_all_keys(table: str, rows: DataFrame) -> DataFrame:
    """Rows of a totals table under the keys of all of them, null where the table has no such column."""
    keys = [F.col(k) if k in rows.columns else F.lit(None).cast(kind).alias(k) for k, kind in KEY_TYPES.items()]
    return rows.select(F.lit(table).alias("table_name"), *keys, *[c for c in rows.columns if c not in KEY_TYPES])


def totals_of_stored(stored: DataFrame) -> dict[str, DataFrame]:
    """The rows of each totals table that the stored transactions give, summed in one pass.

    Rows without a date count nowhere; those without a category in the daily and
    monthly totals only.
    """
    when = F.col("transaction_date")
    sales = stored.where(when.isNotNull()).select(
        calendar_date(when).alias("transaction_date"), F.col("product_category").alias("category"),
        calendar_year(when).alias("year"), calendar_month(when).alias("month"),
        F.coalesce("total_amount", F.lit(0.0)).alias("amount"))
    keys = [table.key for table in TOTALS_TABLES]
    summed = materialize(sales.groupingSets(keys, *KEY_TYPES).agg(
        money_total(F.col("amount")).alias("total_sales"), *[F.grouping(k).alias(f"without_{k}") for k in KEY_TYPES]))

    def of(table) -> DataFrame:
        grain = [F.col(f"without_{k}") == int(k not in table.key) for k in KEY_TYPES]
        complete = [F.col(k).isNotNull() for k in table.key]
        return summed.where(reduce(Column.__and__, grain + complete)).select(*table.columns)

    return {table.name: of(table) for table in TOTALS_TABLES}


def expected_totals(txns: DataFrame) -> dict[str, DataFrame]:
    """The rows of each totals table that the accepted messages give.

    Messages are summed once per date and category; the other totals add up those
    sums. Copies of a message in ``txns`` count once.
    """
    exact, rest = money_parts(F.col("total_amount"))
    cells = materialize(category_sale(txns, dedupe=True).groupBy("transaction_date", "category").agg(
        F.sum(exact).alias("exact"), F.sum(rest).alias("rest"), F.min("seq").alias("first_seq")))
    total = (F.sum("exact").cast("double") + F.sum("rest")).alias("total_sales")
    first = F.min_by("transaction_date", "first_seq").alias("transaction_date")
    return {
        SALES_PER_CATEGORY_TABLE.name: cells.groupBy("category").agg(first, total).select(*SALES_PER_CATEGORY_TABLE.columns),
        SALES_PER_DAY_TABLE.name: cells.groupBy("transaction_date").agg(total),
        SALES_PER_MONTH_TABLE.name: cells.groupBy(
            F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")).agg(total),
    }


def audit_totals(stored: dict[str, DataFrame], expected: dict[str, DataFrame]) -> DataFrame:
    """Stored and expected totals side by side, one row per table and key that either has.

    ``state`` is the first that applies: ``extra`` (not expected), ``missing`` (not
    stored, or null), ``equal``, ``low`` or ``high``.
    """
    audited = []
    for table in TOTALS_TABLES:
        old = stored[table.name].select(*table.key, F.col("total_sales").alias("stored_total"))
        new = expected[table.name].select(*table.key, F.col("total_sales").alias("expected_total"), F.lit(True).alias("is_expected"))
        audited.append(with_all_keys(table.name, old.join(new, table.key, "full")))
    difference = F.col("stored_total") - F.col("expected_total")
    state = (F.when(F.col("is_expected").isNull(), "extra").when(F.col("stored_total").isNull(), "missing")
             .when(F.abs(difference) < TOLERANCE, "equal").when(difference < 0, "low").otherwise("high"))
    return reduce(DataFrame.union, audited).withColumn("state", state).drop("is_expected")


def documents_to_repair(txns: DataFrame, attempts: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """Documents that the search index lacks (``missing``) or holds in another version (``stale``).

    ``attempts`` is the log of all deliveries; copies of a log row change nothing.
    Under each id the index holds the document of the last attempt that
    succeeded. The result has ``_index, _id, source, state`` and ``_version``, the
    seq of the id's newest message.
    """
    accepted = attempts.where(F.col("status").between(200, 299)).select("document_id", "log_id", "seq")
    held = latest_per_key(accepted, "document_id", "log_id").select(
        F.col("document_id").alias("transaction_id"), F.col("seq").alias("held_seq"))
    newest = latest_transactions(txns).join(held, "transaction_id", "left")
    wrong = newest.where(F.col("held_seq").isNull() | (F.col("held_seq") != F.col("seq")))
    return wrong.select(F.lit(index).alias("_index"), F.col("transaction_id").alias("_id"),
                        document_source(wrong).alias("source"),
                        F.when(F.col("held_seq").isNull(), "missing").otherwise("stale").alias("state"),
                        F.col("seq").alias("_version"))
