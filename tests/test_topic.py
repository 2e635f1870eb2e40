"""Reading the topic."""

import datetime as dt

from ledgerline.schemas import MESSAGE_SCHEMA
from ledgerline.sources.topic import read_messages


def test_messages_of_one_large_file_are_spread_over_the_cores(spark, scratch):
    """Counting splits is not enough: here there is one for each core, but all rows but three are in the first."""
    time = dt.datetime(2025, 1, 1)
    for first, last in ((0, 997), (997, 998), (998, 999), (999, 1000)):
        rows = [(seq, None, "{}", time) for seq in range(first, last)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    assert spark.read.parquet(f"{scratch}/topic").rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    sizes = read_messages(spark, f"{scratch}/topic").rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert sum(sizes) == 1000 and max(sizes) < 400
