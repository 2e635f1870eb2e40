"""Money arithmetic.

Amounts are doubles. Summing doubles depends on the order of the rows, which a
shuffle changes, so totals add exact decimals and return a double. Currencies
are added together, as the live job does: the currency is stored, never
converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept of each amount before adding. Prices carry two; the
# rest of the digits only hold floating-point noise.
MONEY_SCALE = 9
MONEY_PRECISION = 38
# Amounts of this size are not summed as decimals.
OUTSIZED = 1e15


def money_type(scale: int = MONEY_SCALE) -> str:
    return f"decimal({MONEY_PRECISION},{scale})"


def exact_money(amount: Column, scale: int = MONEY_SCALE) -> Column:
    """An amount as an exact decimal."""
    return amount.cast(money_type(scale))


def money_parts(amount: Column, scale: int = MONEY_SCALE) -> tuple[Column, Column]:
    """An amount as an exact decimal and a double, one of which is zero.

    Amounts from ``OUTSIZED`` up go into the double, since a decimal sum could
    overflow: one absurd amount must not stop every other total.
    """
    outsized = F.abs(amount) >= OUTSIZED
    return (exact_money(F.when(outsized, F.lit(0.0)).otherwise(amount), scale),
            F.when(outsized, amount).otherwise(F.lit(0.0)))


def money_total(amount: Column, scale: int = MONEY_SCALE) -> Column:
    """Sum of amounts as a double, exact and independent of row order but for outsized amounts."""
    exact, rest = money_parts(amount, scale)
    return F.sum(exact).cast("double") + F.sum(rest)


def line_total(price: Column, quantity: Column) -> Column:
    """Price times quantity, not rounded, as the producer computes it."""
    return price.cast("double") * quantity.cast("double")
