"""A plain-Python decoder of transaction messages, one message at a time.

It states the decoding rules directly with the json module, as an independent
check of the Spark decoder.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = [
    "transactionId", "productId", "productName", "productCategory", "productPrice",
    "productQuantity", "productBrand", "totalAmount", "currency", "customerId",
    "transactionDate", "paymentMethod",
]
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$")
NUMBER = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return repr(value)
    return json.dumps(value, separators=(",", ":"))


def _time(text: str):
    text = text.strip()
    if re.fullmatch(r"-?\d{1,16}", text):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(text))
    match = ISO.match(text)
    if not match:
        return None
    year, month, day, hour, minute, second = (int(part or 0) for part in match.groups()[:6])
    fraction = match.group(7) or ""
    micros = int((fraction[1:] + "000000")[:6]) if fraction else 0
    try:
        local = dt.datetime(year, month, day, hour, minute, second, micros)
    except ValueError:
        return None
    zone = match.group(8) or "Z"
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        local -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:] or 0))
    return local.replace(microsecond=(local.microsecond // 1000) * 1000)


def decode(value: str | None):
    """``('accepted', row)``, ``('rejected', None)`` or ``('skipped', None)``."""
    if value is None or value.strip() == "":
        return "rejected", None
    try:
        body = json.loads(value)
    except ValueError:
        return "rejected", None
    if body is None:
        return "skipped", None
    if not isinstance(body, dict) or set(body) - set(FIELDS):
        return "rejected", None
    if any(isinstance(member, dict | list) for member in body.values()):
        return "rejected", None
    if any(body.get(name) is None for name in ("transactionId", "productCategory", "transactionDate")):
        return "rejected", None
    when = _time(_text(body["transactionDate"]))
    if when is None:
        return "rejected", None
    numbers = {}
    for name in ("productPrice", "productQuantity", "totalAmount"):
        raw = body.get(name)
        if raw is None:
            numbers[name] = 0.0
            continue
        text = _text(raw)
        if not NUMBER.match(text):
            return "rejected", None
        numbers[name] = float(text)
    row = {
        "transaction_id": _text(body["transactionId"]),
        "product_id": _text(body.get("productId")),
        "product_name": _text(body.get("productName")),
        "product_category": _text(body["productCategory"]),
        "product_price": numbers["productPrice"],
        "product_quantity": int(math.trunc(numbers["productQuantity"])),
        "product_brand": _text(body.get("productBrand")),
        "total_amount": numbers["totalAmount"],
        "currency": _text(body.get("currency")),
        "customer_id": _text(body.get("customerId")),
        "transaction_date": when,
        "payment_method": _text(body.get("paymentMethod")),
    }
    return "accepted", row
