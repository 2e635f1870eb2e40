"""Builders of small message tables for the tests."""

from __future__ import annotations

import datetime as dt
import json

from ledgerline.schemas import MESSAGE_SCHEMA

BASE_TIME = dt.datetime(2025, 3, 1, 12, 0, 0)

# The eight-message golden fixture: seq, id, category, price, quantity, amount, currency, time.
GOLDEN = [
    (1, "t1", "electronic", 100.00, 2, 200.00, "USD", "2024-12-31T23:59:59.999999+0000"),
    (2, "t2", "fashion", 25.50, 2, 51.00, "GBP", "2025-01-01T00:00:00.000100+0000"),
    (3, "t3", "electronic", 10.00, 3, 30.00, "USD", "2025-01-01T00:00:00.000900+0000"),
    (4, "t4", "electronic", 400.00, 1, 400.00, "GBP", "2025-01-31T10:00:00.000000+0000"),
    (5, "t5", "grocery", 12.25, 4, 49.00, "USD", "2025-02-01T01:00:00.000000+0200"),
    (6, "t4", "electronic", 400.00, 2, 800.00, "GBP", "2025-01-31T10:00:00.000000+0000"),
    (7, "t6", "fashion", 20.00, 1, 20.00, "USD", "2024-01-15T08:00:00.000000+0000"),
    (8, "t7", "grocery", 15.00, 2, 30.00, "USD", "2025-02-01T09:00:00.000000+0000"),
]


def payload(transaction_id="t0", category="electronic", price=10.0, quantity=1, amount=None,
            currency="USD", when="2025-01-31T10:00:00.000000+0000", **extra) -> str:
    """A well-formed message payload; keyword arguments add or replace members."""
    body = {
        "transactionId": transaction_id,
        "productId": "product1",
        "productName": "laptop",
        "productCategory": category,
        "productPrice": price,
        "productQuantity": quantity,
        "productBrand": "apple",
        "currency": currency,
        "customerId": "user1",
        "transactionDate": when,
        "paymentMethod": "credit_card",
        "totalAmount": price * quantity if amount is None else amount,
    }
    for key, value in extra.items():
        if value is _DROP:
            body.pop(key, None)
        else:
            body[key] = value
    return json.dumps(body)


class _Drop:
    pass


_DROP = _Drop()


def without(*names: str) -> dict:
    """Keyword arguments for :func:`payload` that drop members."""
    return {name: _DROP for name in names}


def golden_rows() -> list[tuple]:
    rows = []
    for seq, tid, cat, price, qty, amount, cur, when in GOLDEN:
        rows.append((seq, tid, payload(tid, cat, price, qty, amount, cur, when), BASE_TIME + dt.timedelta(seconds=seq)))
    return rows


def frame(spark, rows: list[tuple]):
    """A message DataFrame from ``(seq, key, value, time)`` tuples."""
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
