"""Column expressions shared by the operators: times, money and number text."""

from ledgerline.functions.times import (
    parse_event_time,
    message_time_text,
    epoch_millis,
    calendar_date,
    calendar_year,
    calendar_month,
)
from ledgerline.functions.money import (
    MONEY_SCALE,
    exact_money,
    money_parts,
    money_total,
    line_total,
)
from ledgerline.functions.numbers import is_number_text, number_from_text, whole_toward_zero

__all__ = [
    "parse_event_time",
    "message_time_text",
    "epoch_millis",
    "calendar_date",
    "calendar_year",
    "calendar_month",
    "MONEY_SCALE",
    "exact_money",
    "money_parts",
    "money_total",
    "line_total",
    "is_number_text",
    "number_from_text",
    "whole_toward_zero",
]
