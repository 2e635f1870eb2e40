"""Running totals: the new total a keyed reduce emits after every record.

A plain window ``sum().over(partitionBy(key).orderBy(seq))`` sends every row
of a key to one task, and a category may hold a third of all messages. Here
each key is cut into seq-range buckets instead:

1. the running sum inside each ``(key, bucket)``, a window whose group never
   holds more than ``bucket_width`` rows, because seqs are distinct;
2. the total of each ``(key, bucket)``, an aggregate with a partial combine;
3. the sum of a key's earlier buckets, a window over those totals, which has
   one row per bucket only;
4. the running total is (1) plus (3), joined on ``(key, bucket)``.

The input is checkpointed once first, so the branches do not each decode it.

Sums are exact decimals, so the result does not depend on the partitioning.
Outsized amounts are added apart, as doubles. A stream adds each micro-batch
to the totals that earlier ones left for their keys (:func:`key_totals`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import MONEY_SCALE, money_parts
from ledgerline.operators.totals import category_sale, daily_sale, monthly_sale
from ledgerline.session import materialize

# Seq values per bucket; seqs are distinct, so also the most rows a bucket holds.
DEFAULT_BUCKET_WIDTH = 1 << 20


def key_totals(rows: DataFrame, keys: list[str], amount: str = "total_amount", order: str = "seq",
               scale: int = MONEY_SCALE, first_label: str | None = None,
               before: DataFrame | None = None) -> DataFrame:
    """What ``running_sum`` needs to carry on after these rows: per key the sums ``exact`` and ``rest``.

    ``before`` is the same of earlier rows. With ``first_label``, that column has
    its value on the key's first row of all.
    """
    exact, rest = money_parts(F.col(amount), scale)
    label = F.min_by(first_label, order) if first_label else F.lit(None).cast("date")
    now = rows.groupBy(*keys).agg(F.sum(exact).alias("exact"), F.sum(rest).alias("rest"), label.alias("label"))
    if before is None:
        return now
    earlier = before.select(*keys, F.col("exact").alias("_exact"), F.col("rest").alias("_rest"),
                            F.col("label").alias("_label"), F.lit(True).alias("_known"))
    return now.join(earlier, keys, "left").select(
        *keys,
        F.when(F.col("_known"), F.col("exact") + F.col("_exact")).otherwise(F.col("exact")).alias("exact"),
        F.when(F.col("_known"), F.col("rest") + F.col("_rest")).otherwise(F.col("rest")).alias("rest"),
        F.when(F.col("_known"), F.col("_label")).otherwise(F.col("label")).alias("label"),
    )


def running_sum(rows: DataFrame, keys: list[str], amount: str = "total_amount",
                order: str = "seq", bucket_width: int = DEFAULT_BUCKET_WIDTH,
                scale: int = MONEY_SCALE, output: str = "total_sales",
                first_label: str | None = None, before: DataFrame | None = None) -> DataFrame:
    """Add ``output``: the sum of ``amount`` over rows of the same keys with
    ``order`` up to and including this row. ``order`` must be distinct.

    With ``first_label``, that column is replaced by its value on the key's
    row with the smallest ``order``, taken from the bucket totals rather than
    from another pass over the rows. ``before`` holds the :func:`key_totals` of
    earlier rows, which the sums then carry on.
    """
    rows = materialize(rows)
    bucket = F.floor(F.col(order) / F.lit(bucket_width)).cast("bigint")
    exact, rest = money_parts(F.col(amount), scale)
    staged = rows.withColumns({"_bucket": bucket, "_exact": exact, "_rest": rest})

    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = staged.withColumns({"_exact": F.sum("_exact").over(inside), "_rest": F.sum("_rest").over(inside)})

    chunk_aggs = [F.sum("_exact").alias("_chunk_exact"), F.sum("_rest").alias("_chunk_rest")]
    if first_label:
        chunk_aggs += [F.min(order).alias("_first_order"), F.min_by(first_label, order).alias("_first_label")]
    chunks = staged.groupBy(*keys, "_bucket").agg(*chunk_aggs)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [*keys, "_bucket", F.sum("_chunk_exact").over(earlier).alias("_exact_offset"),
                   F.sum("_chunk_rest").over(earlier).alias("_rest_offset")]
    if first_label:
        whole_key = Window.partitionBy(*keys)
        offset_cols.append(F.min_by("_first_label", "_first_order").over(whole_key).alias("_label"))
    offsets = chunks.select(*offset_cols)
    total = F.col("_exact") + F.coalesce("_exact_offset", F.lit(0))
    outsized = F.col("_rest") + F.coalesce("_rest_offset", F.lit(0.0))
    label = F.col("_label")
    if before is not None:
        offsets = offsets.join(before.select(*keys, F.col("exact").alias("_exact_before"), F.col("rest").alias("_rest_before"),
                                             F.col("label").alias("_label_before")), keys, "left")
        total += F.coalesce("_exact_before", F.lit(0))
        outsized += F.coalesce("_rest_before", F.lit(0.0))
        label = F.coalesce("_label_before", "_label")
    joined = local.join(offsets, on=[*keys, "_bucket"], how="inner")
    added = {output: total.cast("double") + outsized}
    if first_label:
        added[first_label] = label
    return joined.withColumns(added).select(*dict.fromkeys([*rows.columns, output]))


def running_category_totals(txns: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                            scale: int = MONEY_SCALE, dedupe: bool = False) -> DataFrame:
    """Per accepted message: its category's running total, labelled with the
    UTC date of the category's first-arriving row."""
    sales = category_sale(txns, dedupe)
    totals = running_sum(sales, ["category"], bucket_width=bucket_width, scale=scale,
                         first_label="transaction_date")
    return totals.select("seq", "transaction_date", "category", "total_sales")


def running_millisecond_totals(txns: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                               scale: int = MONEY_SCALE, dedupe: bool = False) -> DataFrame:
    """Per accepted message: the running total of its exact millisecond instant."""
    sales = daily_sale(txns, dedupe)
    totals = running_sum(sales, ["transaction_time"], bucket_width=bucket_width, scale=scale)
    return totals.select("seq", "transaction_time", "transaction_date", "total_sales")


def running_monthly_totals(txns: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                           scale: int = MONEY_SCALE, dedupe: bool = False) -> DataFrame:
    """Per accepted message: the running total of its UTC year and month."""
    sales = monthly_sale(txns, dedupe)
    totals = running_sum(sales, ["year", "month"], bucket_width=bucket_width, scale=scale)
    return totals.select("seq", "year", "month", "total_sales")
