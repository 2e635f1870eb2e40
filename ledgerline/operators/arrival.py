"""Arrival order: numbering rows over all tasks, and merging the partitions of a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

# Offsets that one task reads in order to carry on a partition's latest time.
OFFSET_BUCKET = 1 << 17
# The row number within a task takes so many low bits of Spark's increasing ids.
ROW_BITS = 33


def number_rows(rows: DataFrame, order: list[str], output: str = "position") -> DataFrame:
    """Number all rows 1, 2, 3, ... in an order without ties, with many tasks.

    Rows are dealt out by ranges of the order and sorted there; a row's number is
    its place in its range plus the sizes of the ranges before. The sorted rows
    are written once, as another run might draw the ranges elsewhere.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = materialize(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
                         .withColumn("_id", F.monotonically_increasing_id()))
    task = F.shiftright("_id", ROW_BITS).alias("_task")
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(task).agg(F.count("*").alias("_size")).select(
        "_task", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1)) + 1
    numbered = ranges.withColumn("_task", task).join(F.broadcast(starts), "_task")
    return numbered.select(*rows.columns, (F.col("_start") + place).alias(output))


def latest_so_far(rows: DataFrame, partition: str, order: str, value: str, output: str,
                  bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Add the largest ``value`` of the partition up to and including each row.

    Partitions are few and long, so each is cut into buckets of its order. Every
    bucket starts from the largest value of those before it.
    """
    staged = rows.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket)).cast("bigint"))
    inside = Window.partitionBy(partition, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = staged.groupBy(partition, "_bucket").agg(F.max(value).alias("_largest")).select(
        partition, "_bucket", F.max("_largest").over(earlier).alias("_before"))
    return (staged.withColumn("_so_far", F.max(value).over(inside)).join(F.broadcast(carried), [partition, "_bucket"])
            .select(*rows.columns, F.greatest("_so_far", "_before").alias(output)))


def merge_partitions(messages: DataFrame) -> DataFrame:
    """Give the messages of all partitions of a topic one arrival order: ``position`` from 1.

    ``messages`` has ``partition``, ``offset`` and ``msg_time``, each pair of
    partition and offset once. A partition's messages arrived in the order of
    their offsets, even where their times step back, so a message arrived at the
    latest time of its partition so far. Equal times are in the order of the
    partitions, then of the offsets.
    """
    arrived = latest_so_far(messages, "partition", "offset", "msg_time", "_arrived")
    return number_rows(arrived, ["_arrived", "partition", "offset"]).drop("_arrived")
