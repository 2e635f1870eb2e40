"""Upserts of transactions and totals into the keyed tables.

Writes are absolute values tagged with a version, never increments, so
applying a batch twice, or replaying it after a failure, changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import money_total
from ledgerline.operators.latest import latest_transactions
from ledgerline.operators.upkeep import TOLERANCE, expected_totals
from ledgerline.schemas import TRANSACTION_COLUMNS, TRANSACTIONS_TABLE, TableSpec
from ledgerline.session import materialize
from ledgerline.sinks.tables import VERSION

# Unicode characters that a text column of the database takes.
TEXT_LIMIT = 255


def versioned_transactions(txns: DataFrame) -> DataFrame:
    """Rows of the transactions table, versioned by their message's seq."""
    return txns.select(*TRANSACTION_COLUMNS, F.col("seq").alias(VERSION))


def transaction_changes(txns: DataFrame) -> DataFrame:
    """Per transaction id, the accepted message with the largest seq, as a
    table row versioned by that seq. It replaces all eleven other columns of
    the stored row, nulls included, or adds a row."""
    return versioned_transactions(latest_transactions(txns))


def _all(conditions: list[Column]) -> Column:
    return reduce(Column.__and__, conditions, F.lit(True))


def compare_rows(rows: DataFrame, current: DataFrame, spec: TableSpec) -> DataFrame:
    """New rows of a table with their ``state``: ``refused``, ``inserted``, ``updated`` or ``unchanged``.

    Rows with a text beyond ``TEXT_LIMIT`` are refused. Totals are equal within
    ``TOLERANCE``; everything else compares exactly, null equal to null.
    """
    texts = [f.name for f in spec.schema.fields if f.dataType.simpleString() == "string"]
    fits = _all([F.coalesce(F.length(name) <= TEXT_LIMIT, F.lit(True)) for name in texts])
    old = current.select(*spec.key, *[F.col(c).alias(f"_old_{c}") for c in spec.value_columns], F.lit(True).alias("_stored"))

    def same(name: str) -> Column:
        equal = F.col(name).eqNullSafe(F.col(f"_old_{name}"))
        if name != "total_sales":
            return equal
        return equal | F.coalesce(F.abs(F.col(name) - F.col(f"_old_{name}")) < TOLERANCE, F.lit(False))

    state = (F.when(~fits, "refused").when(F.col("_stored").isNull(), "inserted")
             .when(_all([same(name) for name in spec.value_columns]), "unchanged").otherwise("updated"))
    return rows.join(old, spec.key, "left").select(*rows.columns, state.alias("state"))


def sync_tables(tables, txns: DataFrame, commit: str) -> DataFrame:
    """Write what accepted messages change in the four output tables, and count it per table.

    ``tables`` is a :class:`~ledgerline.sinks.tables.TableStore` or a
    :class:`~ledgerline.sinks.jdbc.JdbcTables`. Only inserted and updated rows are
    written. Returns ``table_name, inserted, updated, unchanged, refused`` and
    ``total``, the sum of the table's amounts afterwards.
    """
    changes = {TRANSACTIONS_TABLE.name: transaction_changes(txns), **expected_totals(txns)}
    reports = []
    for name, rows in changes.items():
        # Written down first, since the table that it was compared with changes.
        compared = materialize(compare_rows(rows, tables.read(name), tables.spec(name)))
        changed = compared.where(F.col("state").isin("inserted", "updated")).drop("state")
        write = tables.write if VERSION in rows.columns else tables.replace
        write(name, changed, commit)
        amount = "total_amount" if name == TRANSACTIONS_TABLE.name else "total_sales"
        total = tables.read(name).agg(money_total(F.col(amount))).first()[0]
        counts = compared.agg(*[F.count_if(F.col("state") == state).alias(state)
                                for state in ("inserted", "updated", "unchanged", "refused")])
        reports.append(counts.select(F.lit(name).alias("table_name"), "*", F.lit(total).cast("double").alias("total")))
    return reduce(DataFrame.union, reports)
