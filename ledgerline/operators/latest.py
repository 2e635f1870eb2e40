"""Latest row per key: the last arrival wins, whatever its event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: list[str] | str, order: str = "seq") -> DataFrame:
    """For each key, the row with the largest ``order`` value, all columns kept.

    A ``max_by`` hash aggregate: partial aggregation keeps one candidate per
    key and task before the shuffle, so a key sent many times costs no more
    than a key sent once. Unlike ``dropDuplicates`` it chooses the last row,
    not an arbitrary one. Earlier versions are dropped even when more complete.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in values])
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order)).alias("_latest"))
        .select(*keys, *[F.col("_latest")[c].alias(c) for c in values])
        .select(*rows.columns)
    )


def latest_transactions(txns: DataFrame) -> DataFrame:
    """One row per exact transaction id: its accepted message with the largest seq."""
    return latest_per_key(txns, "transaction_id", "seq")
