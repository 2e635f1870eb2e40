"""Numbers that arrive as JSON numbers or as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with an optional exponent.
NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def is_number_text(text: Column) -> Column:
    """True when the text is a decimal number."""
    return text.rlike(NUMBER_TEXT)


def number_from_text(text: Column) -> Column:
    """The double a number's text denotes; null when it is not a number."""
    return F.when(is_number_text(text), F.trim(text).try_cast("double"))


def whole_toward_zero(number: Column) -> Column:
    """An int with the fraction dropped toward zero; null when out of range."""
    return number.try_cast("int")
