"""Numbering rows and merging topic partitions."""

import datetime as dt

from ledgerline.operators import arrival


def test_partitions_are_never_joined_in_few_tasks(spark, capsys):
    """A join on the partition would sort all its messages in one task."""
    start = dt.datetime(2025, 1, 1)
    rows = [(p, o, start + dt.timedelta(minutes=(7 * o + p) % 20)) for p in range(2) for o in range(30)]
    messages = spark.createDataFrame(rows, "partition int, offset bigint, msg_time timestamp")
    latest = {(p, o): max(t for q, n, t in rows if q == p and n <= o) for p, o, _ in rows}
    arrived = arrival.latest_so_far(messages.repartition(3), "partition", "offset", "msg_time", "arrived", bucket=7)
    assert {(r["partition"], r["offset"]): r["arrived"] for r in arrived.collect()} == latest
    merged = arrival.merge_partitions(messages)
    merged.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    order = sorted(latest, key=lambda key: (latest[key], key))
    assert [(r["partition"], r["offset"]) for r in merged.orderBy("position").collect()] == order
