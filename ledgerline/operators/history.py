"""Every version of each transaction, with the messages that carry it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import TRANSACTION_COLUMNS
from ledgerline.session import materialize

# Seqs that one task compares in order; an id with more messages is split.
BUCKET_WIDTH = 1 << 20


def transaction_history(txns: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Per transaction id and version: its values, its range of seqs and its messages.

    A message that changes any of the eleven other columns begins a version; one
    that repeats them all belongs to the version before. ``txns`` has each seq once.

    Messages are compared within ranges of seqs, so that an id with very many of
    them takes many tasks. What then crosses a border is one summary per id and
    range: whether its first values go on from the range before, and how many
    versions came earlier. Ids within one range, most of them, need no summary.
    """
    values = F.struct(*[F.col(c) for c in TRANSACTION_COLUMNS if c != "transaction_id"])
    rows = txns.select("transaction_id", "seq", values.alias("row"),
                       F.floor(F.col("seq") / F.lit(bucket_width)).cast("bigint").alias("bucket"))
    inside = Window.partitionBy("transaction_id", "bucket").orderBy("seq")
    repeats = F.coalesce(F.col("row").eqNullSafe(F.lag("row").over(inside)), F.lit(False))
    begins = rows.withColumn("begins", F.when(repeats, 0).otherwise(1))
    runs = materialize(
        begins.withColumn("run", F.sum("begins").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("transaction_id", "bucket", "run")
        .agg(F.min("seq").alias("from_seq"), F.count("*").alias("messages"), F.min_by("row", "seq").alias("row")))

    in_order = Window.partitionBy("transaction_id").orderBy("bucket")
    summary = runs.groupBy("transaction_id", "bucket").agg(
        F.max("run").alias("runs"), F.min_by("row", "run").alias("first"), F.max_by("row", "run").alias("last"))
    goes_on = F.when(F.col("first").eqNullSafe(F.lag("last").over(in_order)), 1).otherwise(0)
    earlier = F.sum(F.col("runs") - F.col("goes_on")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    shifts = summary.withColumn("goes_on", goes_on).select(
        "transaction_id", "bucket", (earlier - F.col("goes_on")).alias("shift")).where("shift is not null")

    version = (F.col("run") + F.coalesce("shift", F.lit(0))).cast("int")
    numbered = runs.join(shifts, ["transaction_id", "bucket"], "left").withColumn("version", version)
    # Each version also tells the one before it where that ends.
    itself = F.struct("version", "from_seq", F.lit(None).cast("bigint").alias("to_seq"), "messages", "row")
    before = F.struct((F.col("version") - 1).alias("version"), F.lit(None).cast("bigint").alias("from_seq"),
                      F.col("from_seq").alias("to_seq"), F.lit(0).cast("bigint").alias("messages"),
                      F.lit(None).cast(numbered.schema["row"].dataType).alias("row"))
    told = numbered.select("transaction_id", F.inline(F.array(itself, before))).where("version > 0")
    versions = told.groupBy("transaction_id", "version").agg(
        F.min("from_seq").alias("from_seq"), F.min("to_seq").alias("to_seq"), F.sum("messages").alias("messages"),
        F.min_by("row", "from_seq").alias("row"))
    return versions.select("transaction_id", "version", "from_seq", "to_seq", "messages", "row.*")
