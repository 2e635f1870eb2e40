"""Time expressions: parse message times, format them, and derive calendar keys.

Calendar keys and message texts are in UTC whatever the session time zone:
they are computed from the epoch offset of the instant, not from a rendering
of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time, seconds optional, with a zone offset: Z, +hh, +hh:mm or +hhmm.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"
# The same without an offset, or a date alone: both are in UTC.
ISO_WITHOUT_OFFSET = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"
# Integer epoch milliseconds.
EPOCH_MILLIS = r"^-?\d{1,16}$"
# Instants beyond year 9999 are not times of sale.
_MAX_EPOCH_MILLIS = 253402300799999
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_SECOND = 1_000_000


def parse_event_time(text: Column) -> Column:
    """Text of an ISO-8601 time, or of integer epoch milliseconds, as the instant
    truncated to milliseconds. A time without an offset is in UTC, and a date
    alone is its midnight. Anything else gives null."""
    trimmed = F.trim(text)
    millis = trimmed.try_cast("bigint")
    from_millis = F.when(
        F.abs(millis) <= F.lit(_MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    )

    def instant(iso: Column) -> Column:
        # Seconds, if any, follow the 16 characters of date, hour and minute.
        minute, rest = F.substring(iso, 1, 16), F.substring(iso, 17, 100)
        with_seconds = F.when(rest.startswith(":"), iso).otherwise(F.concat(minute, F.lit(":00"), rest))
        return F.date_trunc("millisecond", with_seconds.try_cast("timestamp"))

    midnight = F.when(F.length(trimmed) == 10, F.lit("T00:00")).otherwise(F.lit(""))
    return (
        F.when(trimmed.rlike(ISO_WITH_OFFSET), instant(trimmed))
        .when(trimmed.rlike(EPOCH_MILLIS), from_millis)
        .when(trimmed.rlike(ISO_WITHOUT_OFFSET), instant(F.concat(trimmed, midnight, F.lit("Z"))))
        .cast("timestamp")
    )


def _utc_day(micros: Column) -> Column:
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("bigint")


def message_time_text(ts: Column) -> Column:
    """The message format of a time in UTC: ``2025-01-31T10:00:00.123456+0000``."""
    micros = F.unix_micros(ts.cast("timestamp"))
    day = _utc_day(micros)
    of_day = micros - day * F.lit(_MICROS_PER_DAY)
    return F.when(
        micros.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%06d+0000",
            F.date_from_unix_date(day.cast("int")).cast("string"),
            (of_day / F.lit(_MICROS_PER_HOUR)).cast("int"),
            ((of_day % F.lit(_MICROS_PER_HOUR)) / F.lit(_MICROS_PER_MINUTE)).cast("int"),
            ((of_day % F.lit(_MICROS_PER_MINUTE)) / F.lit(_MICROS_PER_SECOND)).cast("int"),
            (of_day % F.lit(_MICROS_PER_SECOND)).cast("int"),
        ),
    )


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of an instant, as search documents carry it."""
    return F.unix_millis(ts.cast("timestamp"))


def calendar_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(_utc_day(F.unix_micros(ts.cast("timestamp"))).cast("int"))


def calendar_year(ts: Column) -> Column:
    """The UTC calendar year of an instant."""
    return F.year(calendar_date(ts)).cast("int")


def calendar_month(ts: Column) -> Column:
    """The UTC calendar month (1 to 12) of an instant."""
    return F.month(calendar_date(ts)).cast("int")
