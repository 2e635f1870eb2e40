"""JSON encodings of transactions: search documents and topic messages.

Both are one ``to_json(struct(...))`` expression with nulls kept, so the
encoder runs inside the JVM. Spark writes timestamps as strings by default,
so the time is formatted first: epoch milliseconds for documents, the
producer's text format for messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import line_total
from ledgerline.functions.times import epoch_millis, message_time_text
from ledgerline.schemas import DOCUMENT_FIELD_ORDER, FIELD_TO_COLUMN, MESSAGE_FIELD_ORDER

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _encode(fields: list[str], overrides: dict[str, Column]) -> Column:
    members = [
        overrides.get(name, F.col(FIELD_TO_COLUMN[name])).alias(name) for name in fields
    ]
    return F.to_json(F.struct(*members), _KEEP_NULLS)


def document_source(txns: DataFrame) -> Column:
    """The search document of a transaction: all twelve camelCase members,
    nulls kept, transactionDate as epoch milliseconds."""
    return _encode(
        DOCUMENT_FIELD_ORDER,
        {"transactionDate": epoch_millis(F.col("transaction_date"))},
    )


def indexable(txns: DataFrame) -> DataFrame:
    """Records the index can take: those with an id."""
    return txns.where(F.col("transaction_id").isNotNull())


def search_documents(txns: DataFrame) -> DataFrame:
    """``seq, _id, source`` for every indexable decoded message."""
    rows = indexable(txns)
    return rows.select("seq", F.col("transaction_id").alias("_id"), document_source(rows).alias("source"))


def message_value(txns: DataFrame) -> Column:
    """The producer's JSON message of a stored transaction.

    totalAmount is the stored amount, or price times quantity where it is
    null; transactionDate is ``yyyy-MM-ddTHH:mm:ss.SSSSSS+0000`` in UTC.
    """
    amount = F.coalesce(
        F.col("total_amount"), line_total(F.col("product_price"), F.col("product_quantity"))
    )
    return _encode(
        MESSAGE_FIELD_ORDER,
        {
            "transactionDate": message_time_text(F.col("transaction_date")),
            "totalAmount": amount,
        },
    )


def publish_messages(txns: DataFrame) -> DataFrame:
    """``seq, msg_key, msg_value``: one message per transaction, keyed by id.

    ``seq`` is distinct per row; ``monotonically_increasing_id`` gives it
    without a global sort, from each row's partition and position.
    """
    return txns.select(
        F.monotonically_increasing_id().alias("seq"),
        F.col("transaction_id").alias("msg_key"),
        message_value(txns).alias("msg_value"),
    )
