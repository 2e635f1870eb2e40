"""Decode JSON transaction messages into typed rows.

Each payload is parsed once with ``from_json`` into a map of member name to
member text, under strict JSON rules, so that unknown members can be found,
numbers given as text convert, and null and missing members can be told from
bad ones. Every rule is a column expression: decoding is a narrow projection
that never leaves the JVM.

A payload is rejected when it is null, empty or invalid JSON, not an object,
has a member outside the twelve transaction fields, lacks transactionId,
productCategory or transactionDate (or holds null there), has a time that is
neither ISO-8601 nor integer epoch milliseconds, or has a price, quantity or
amount that is not a number. The JSON literal ``null`` is skipped. Of a member
that is repeated, the last value counts.

Missing or null price, quantity and amount become 0; quantity drops its
fraction toward zero; a numeric id becomes its decimal text; times become the
UTC instant truncated to milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numbers import number_from_text, whole_toward_zero
from ledgerline.functions.times import parse_event_time
from ledgerline.schemas import DECODED_COLUMNS, FIELD_TO_COLUMN, STRING_FIELDS

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

REQUIRED_FIELDS = ["transactionId", "productCategory", "transactionDate"]


# Every member as text: numbers keep their JSON spelling and strings are
# unescaped. A payload that is not a JSON object under strict rules (no single
# quotes, NaN or raw control codes) gives null.
_MEMBER_SCHEMA = T.MapType(T.StringType(), T.StringType(), True)
_LAST_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in FIELD_TO_COLUMN])
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}
_LITERAL_NULL = r"^\s*null\s*$"


def _text(name: str) -> Column:
    """The text of a member, without spaces around it if it is a time or a number."""
    text = F.col("_members").getItem(name)
    return text if name in STRING_FIELDS else F.trim(text)


def _is_regular(members: Column) -> Column:
    """Whether a payload has every transaction field once and no other member.

    Most messages do, and their names need no further look.
    """
    return F.sort_array(F.map_keys(members)) == F.array(*[F.lit(name) for name in sorted(FIELD_TO_COLUMN)])


def _last_members(value: Column, members: Column) -> Column:
    """The members, each repeated name with its last value, where a map lookup would find the first.

    A payload that repeats a name is parsed once more into a struct, which keeps
    the last value of each field.
    """
    names = F.map_keys(members)
    known = F.transform(F.array(F.from_json(value, _LAST_SCHEMA, _JSON_OPTIONS)), lambda last: F.map_from_arrays(
        F.array(*[F.lit(name) for name in FIELD_TO_COLUMN]), F.array(*[last[name] for name in FIELD_TO_COLUMN])))[0]
    repeated = ~F.col("_regular") & (F.size(F.array_distinct(names)) < F.size(names))
    return F.when(repeated, known).otherwise(members)


def _is_flat_object(value: Column) -> Column:
    """Whether nothing follows the first object and no member is an object or array.

    Without escapes and strings, such a text has one pair of braces. Most have no
    other brace in their strings either, so the strings are seldom cut.
    """
    flat = r"^\s*\{[^{}\[\]]*\}\s*$"
    bare = F.regexp_replace(F.regexp_replace(value, r"(?s)\\.", ""), '"[^"]*"', "")
    return value.rlike(flat) | bare.rlike(flat)


def _reason(value: Column) -> Column:
    """The first broken rule of a message, or null when it is accepted."""
    # Only a payload that is not an object gets as far as the rules for those.
    unparsed = (
        F.when(value.isNull(), F.lit("null payload"))
        .when(F.trim(value) == "", F.lit("empty payload"))
        .when(F.trim(value).startswith("["), F.lit("not a JSON object: top-level array"))
        .when(value.rlike(r'^\s*(true|false|-?[0-9]|")'), F.lit("not a JSON object"))
        .otherwise(F.lit("invalid JSON"))
    )
    # Written without a lone brace, which Spark's explain("codegen") cannot indent.
    rules: list[tuple[Column, Column]] = [
        (F.col("_members").isNull(), unparsed),
        (~((F.ascii(F.substring(value, -1, 1)) == ord("}")) | value.rlike(r"\x7D\s*$")), F.lit("invalid JSON: data after the object")),
        (F.size("_unknown") > 0, F.concat(F.lit("unknown field: "), F.array_join(F.array_distinct("_unknown"), ", "))),
        (~_is_flat_object(value), F.lit("invalid JSON: nested value or data after the object")),
    ]
    for name in REQUIRED_FIELDS:
        rules.append((F.col(f"_{name}").isNull(), F.lit(f"missing {name}")))
    rules.append((F.col("_time").isNull(), F.lit("unparseable transactionDate")))
    for name, number in (("productPrice", "_price"), ("productQuantity", "_quantity"), ("totalAmount", "_amount")):
        rules.append((F.col(f"_{name}").isNotNull() & F.col(number).isNull(), F.lit(f"non-numeric {name}")))
    rules.append(
        (F.col("_quantity").isNotNull() & whole_toward_zero(F.col("_quantity")).isNull(),
         F.lit("productQuantity out of range"))
    )
    reason = F.lit(None).cast("string")
    for condition, text in reversed(rules):
        reason = F.when(condition, text).otherwise(reason)
    return reason


def _verdict(value: Column) -> Column:
    """The status, the reason and the typed transaction columns of a message."""
    skipped = F.col("_members").isNull() & F.coalesce(value.rlike(_LITERAL_NULL), F.lit(False))
    status = (
        F.when(skipped, F.lit(SKIPPED))
        .when(F.col("_reason").isNotNull(), F.lit(REJECTED))
        .otherwise(F.lit(ACCEPTED))
    )
    typed = {FIELD_TO_COLUMN[name]: F.col(f"_{name}") for name in STRING_FIELDS}
    typed["product_price"] = F.coalesce("_price", F.lit(0.0))
    typed["product_quantity"] = F.coalesce(whole_toward_zero(F.col("_quantity")), F.lit(0))
    typed["total_amount"] = F.coalesce("_amount", F.lit(0.0))
    typed["transaction_date"] = F.col("_time")
    return F.struct(
        status.alias("status"),
        F.when(~skipped, F.col("_reason")).alias("reason"),
        *[typed[c].alias(c) for c in DECODED_COLUMNS if c != "seq"],
    )


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every message row, keeping the verdict beside the typed columns.

    Returns ``seq, msg_value, status, reason`` followed by the twelve
    transaction columns and the ``keep`` columns of the input. ``status`` is
    ``accepted``, ``rejected`` or ``skipped`` (the JSON literal null).
    Repeated seq rows are not merged here.
    """
    value = F.col("msg_value")
    parsed = messages.select(
        F.col("seq").cast("bigint").alias("seq"),
        "msg_value",
        *keep,
        F.from_json(value, _MEMBER_SCHEMA, _JSON_OPTIONS).alias("_members"),
    ).withColumn("_regular", F.coalesce(_is_regular(F.col("_members")), F.lit(False)))
    unknown = F.filter(F.map_keys("_members"), lambda name: ~name.isin(*FIELD_TO_COLUMN))
    parsed = parsed.withColumns({
        "_unknown": F.when(~F.col("_regular"), unknown),
        "_members": _last_members(value, F.col("_members")),
    })
    # Trimmed texts are columns of their own. A bare lookup would be repeated wherever its value is used.
    texts = parsed.withColumns({f"_{name}": _text(name) for name in FIELD_TO_COLUMN})
    values = texts.withColumns({
        "_time": parse_event_time(F.col("_transactionDate")),
        "_price": number_from_text(F.col("_productPrice")),
        "_quantity": number_from_text(F.col("_productQuantity")),
        "_amount": number_from_text(F.col("_totalAmount")),
    })
    verdicts = values.withColumn("_reason", _reason(value)).withColumn("_verdict", _verdict(value))
    # A generator of exactly one row per message. Catalyst does not push filters through a generator, so
    # a filter on the verdict reads the finished row instead of judging the payload again.
    judged = verdicts.select("seq", "msg_value", *keep, F.inline(F.array("_verdict")))
    return judged.select("seq", "msg_value", "status", "reason", *[c for c in DECODED_COLUMNS if c != "seq"], *keep)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per seq: rows that repeat a seq are redeliveries of one message.

    Redelivered rows are exact copies, so a ``distinct`` over all columns
    removes them. Every column is a grouping key and there is no aggregate
    buffer, so Spark runs a hash aggregate whose map-side combine folds the
    copies of a message inside each task before the shuffle, however many
    copies there are.
    """
    return messages.distinct()


def accepted_rows(messages: DataFrame) -> DataFrame:
    """Typed rows of the accepted messages, redelivered copies still included.

    For consumers that de-duplicate what they project (the totals), or that
    need no de-duplication because copies are identical (latest per id).
    """
    decoded = decode_messages(messages)
    return decoded.where(F.col("status") == ACCEPTED).select(*DECODED_COLUMNS)


def accepted_transactions(messages: DataFrame) -> DataFrame:
    """Typed rows of the accepted messages, one per seq.

    Decoding is a narrow projection, so it runs before the seq de-duplication
    and only the typed columns reach the shuffle.
    """
    return distinct_messages(accepted_rows(messages))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """The quarantine output: ``seq, msg_value, reason`` per rejected seq."""
    decoded = decode_messages(messages)
    return distinct_messages(
        decoded.where(F.col("status") == REJECTED).select("seq", "msg_value", "reason")
    )


def strict_transactions(messages: DataFrame) -> DataFrame:
    """Decode in strict mode: any rejected message fails the whole job.

    The check sits in the row filter itself, so no projection or pruning can
    drop it; the job raises on the first rejected message it meets and writes
    nothing. The JSON literal null is skipped, not an error.
    """
    decoded = decode_messages(messages)
    check = F.when(
        F.col("status") == REJECTED,
        F.raise_error(
            F.concat(
                F.lit("rejected message seq="), F.col("seq").cast("string"),
                F.lit(": "), F.col("reason"),
            )
        ),
    ).otherwise(F.col("status") == ACCEPTED)
    return distinct_messages(decoded.where(check).select(*DECODED_COLUMNS))
