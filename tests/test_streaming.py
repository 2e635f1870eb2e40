import datetime as dt
import os

import pytest

from ledgerline.schemas import CONSOLE_TABLE, REJECTS_TABLE, SALES_PER_CATEGORY_TABLE, SALES_PER_DAY_TABLE, SALES_PER_MONTH_TABLE, TRANSACTIONS_TABLE
from ledgerline.sinks import search_index
from ledgerline.sinks.tables import TableStore, create_output_tables
from ledgerline.sources.topic import read_message_stream
from ledgerline.streaming.jobs import (
    RecordOutputs,
    StreamSettings,
    start_all_totals,
    start_days_as_written,
    start_records,
    start_totals,
)
from ledgerline.streaming.running import running_table, start_running
from tests.messages import BASE_TIME, frame, golden_rows, payload

D = dt.date


def _deliver(spark, folder, name, rows):
    frame(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def _parts():
    rows = golden_rows()
    bad = (9, "x", '{"transactionId": "x"', rows[0][3])
    # Row 3 is redelivered in the next file, row 8 twice in its own file.
    return [rows[0:3], [rows[2], rows[3], rows[4], bad], [rows[5], rows[6], rows[7], rows[7]]]


def _run(starts):
    for query in starts:
        query.awaitTermination()


def _replay(spark, scratch, start, restart_last_batch=False):
    """Deliver three files, restarting the queries after the first two and after the last."""
    landing = f"{scratch}/landing"
    parts = _parts()
    settings = StreamSettings(checkpoint_root=f"{scratch}/checkpoints")
    for index, names in enumerate([[0, 1], [2]]):
        for n in names:
            _deliver(spark, landing, f"part-{n}", parts[n])
        messages = read_message_stream(spark, landing, max_files_per_trigger=1)
        _run(start(messages, settings))
    if restart_last_batch:
        # A failure after the sink write but before the commit: the batch runs again.
        for query_dir in os.listdir(settings.checkpoint_root):
            commits = f"{settings.checkpoint_root}/{query_dir}/commits"
            last = max(int(n) for n in os.listdir(commits) if n.isdigit())
            os.remove(f"{commits}/{last}")
            checksum = f"{commits}/.{last}.crc"
            if os.path.exists(checksum):
                os.remove(checksum)
        messages = read_message_stream(spark, landing, max_files_per_trigger=1)
        _run(start(messages, settings))


def _rows(df, *cols):
    return sorted(tuple(getattr(r, c) for c in cols) for r in df.collect())


@pytest.mark.parametrize("restart_last_batch", [False, True])
def test_stream_totals_equal_batch_totals_across_restarts(spark, scratch, restart_last_batch):
    store = TableStore(spark, f"{scratch}/tables")
    create_output_tables(store)

    def start(messages, settings):
        return [
            start_totals(messages, store, SALES_PER_CATEGORY_TABLE.name, "category", settings),
            start_totals(messages, store, SALES_PER_DAY_TABLE.name, "day", settings),
            start_totals(messages, store, SALES_PER_MONTH_TABLE.name, "month", settings),
        ]

    _replay(spark, scratch, start, restart_last_batch)
    assert _rows(store.read("sales_per_category"), "transaction_date", "category", "total_sales") == [
        (D(2024, 12, 31), "electronic", 1430.0), (D(2025, 1, 1), "fashion", 71.0), (D(2025, 1, 31), "grocery", 79.0)]
    assert _rows(store.read("sales_per_day"), "transaction_date", "total_sales") == [
        (D(2024, 1, 15), 20.0), (D(2024, 12, 31), 200.0), (D(2025, 1, 1), 81.0), (D(2025, 1, 31), 1249.0),
        (D(2025, 2, 1), 30.0)]
    assert _rows(store.read("sales_per_month"), "year", "month", "total_sales") == [
        (2024, 1, 20.0), (2024, 12, 200.0), (2025, 1, 1330.0), (2025, 2, 30.0)]


def test_stream_category_by_day_and_as_written(spark, scratch):
    cat_store = TableStore(spark, f"{scratch}/t1")
    day_store = TableStore(spark, f"{scratch}/t2")
    create_output_tables(cat_store)
    create_output_tables(day_store)

    def start(messages, settings):
        return [
            start_totals(messages, cat_store, SALES_PER_CATEGORY_TABLE.name, "category_day", settings),
            start_days_as_written(messages, day_store, SALES_PER_DAY_TABLE.name, settings),
        ]

    _replay(spark, scratch, start)
    assert len(cat_store.read("sales_per_category").collect()) == 7
    assert _rows(day_store.read("sales_per_day"), "transaction_date", "total_sales") == [
        (D(2024, 1, 15), 20.0), (D(2024, 12, 31), 200.0), (D(2025, 1, 1), 81.0), (D(2025, 1, 31), 1200.0),
        (D(2025, 2, 1), 30.0)]


@pytest.mark.parametrize("restart_last_batch", [False, True])
def test_stream_records_outputs(spark, scratch, restart_last_batch):
    store = TableStore(spark, f"{scratch}/tables")
    create_output_tables(store)
    outputs = RecordOutputs(transactions=TRANSACTIONS_TABLE.name, index=True, console=True,
                            print_console=False, rejects=True,
                            delivery={"transport_factory": search_index.AcceptingTransport})

    def start(messages, settings):
        return [start_records(messages, store, outputs, settings)]

    _replay(spark, scratch, start, restart_last_batch)
    txns = {r.transaction_id: r.total_amount for r in store.read("transactions").collect()}
    assert txns == {"t1": 200.0, "t2": 51.0, "t3": 30.0, "t4": 800.0, "t5": 49.0, "t6": 20.0, "t7": 30.0}
    assert sorted(r.seq for r in store.read(CONSOLE_TABLE.name).collect()) == list(range(1, 9))
    assert [(r.seq, r.msg_value) for r in store.read(REJECTS_TABLE.name).collect()] == [(9, '{"transactionId": "x"')]
    index = {r._id for r in search_index.index_content(store).collect()}
    assert index == set(txns)


@pytest.mark.parametrize("kind,expected", [
    ("category", {1: 200.0, 2: 51.0, 3: 230.0, 4: 630.0, 5: 49.0, 6: 1430.0, 7: 71.0, 8: 79.0}),
    ("month", {1: 200.0, 2: 51.0, 3: 81.0, 4: 481.0, 5: 530.0, 6: 1330.0, 7: 20.0, 8: 30.0}),
    ("millisecond", {1: 200.0, 2: 51.0, 3: 81.0, 4: 400.0, 5: 49.0, 6: 1200.0, 7: 20.0, 8: 30.0}),
])
def test_stream_running_totals_emit_once_per_message(spark, scratch, kind, expected):
    store = TableStore(spark, f"{scratch}/tables")

    def start(messages, settings):
        return [start_running(messages, store, kind, settings)]

    _replay(spark, scratch, start, restart_last_batch=True)
    got = {r.seq: r.total_sales for r in store.read(running_table(kind).name).collect()}
    assert got == expected
    if kind == "category":
        labels = {r.seq: r.transaction_date for r in store.read(running_table(kind).name).collect()}
        assert labels[6] == D(2024, 12, 31) and labels[8] == D(2025, 1, 31)


@pytest.mark.parametrize("redelivers", [True, False])
def test_later_messages_with_smaller_seqs_count(spark, scratch, redelivers):
    """Two topic partitions: the second one's positions are below those of the first."""
    store = TableStore(spark, f"{scratch}/tables")
    create_output_tables(store)
    settings = StreamSettings(checkpoint_root=f"{scratch}/checkpoints", redelivers=redelivers)
    arrivals = [(1 << 44, 5.0, "2025-03-03"), (0, 7.0, "2025-03-01"), (1, 1.0, "2025-03-02")]
    tables = {"category": SALES_PER_CATEGORY_TABLE.name, "month": SALES_PER_MONTH_TABLE.name}
    for seq, amount, day in arrivals:
        message = (seq, "k", payload(f"t{seq}", "toys", amount=amount, when=f"{day}T10:00:00.000000+0000"), BASE_TIME)
        _deliver(spark, f"{scratch}/landing", f"part-{amount}", [message])
        messages = read_message_stream(spark, f"{scratch}/landing")
        _run([start_all_totals(messages, store, tables, settings),
              start_running(messages, store, "category", settings),
              start_running(messages, store, "month", settings)])
    assert [tuple(r) for r in store.read("sales_per_category").collect()] == [(D(2025, 3, 3), "toys", 13.0)]
    assert [tuple(r) for r in store.read("sales_per_month").collect()] == [(2025, 3, 13.0)]
    for kind in ("category", "month"):
        got = {r.seq: r.total_sales for r in store.read(running_table(kind).name).collect()}
        assert got == {1 << 44: 5.0, 0: 12.0, 1: 13.0}


def test_partitions_of_one_batch_are_merged_by_time(spark, scratch):
    """Two topic partitions whose messages came in turns, all in one micro-batch."""
    store = TableStore(spark, f"{scratch}/tables")
    create_output_tables(store)
    second = 1 << 44
    arrivals = [(second, 1.0), (0, 2.0), (second + 1, 4.0), (1, 1e30), (2, 8.0)]
    rows = [(seq, "k", payload(f"t{seq}", "toys", amount=amount, when=f"2025-03-0{9 - n}T10:00:00+0000"),
             BASE_TIME + dt.timedelta(seconds=n)) for n, (seq, amount) in enumerate(arrivals)]
    _deliver(spark, f"{scratch}/landing", "part-0", rows)
    settings = StreamSettings(checkpoint_root=f"{scratch}/checkpoints", redelivers=False, partitioned=True)
    messages = read_message_stream(spark, f"{scratch}/landing")
    _run([start_totals(messages, store, SALES_PER_CATEGORY_TABLE.name, "category", settings),
          start_days_as_written(messages, store, SALES_PER_DAY_TABLE.name, settings),
          start_running(messages, store, "category", settings)])
    assert [tuple(r) for r in store.read("sales_per_category").collect()] == [(D(2025, 3, 9), "toys", 1e30)]
    assert store.read("sales_per_day").count() == 5
    got = {r.seq: r.total_sales for r in store.read(running_table("category").name).collect()}
    assert got == {second: 1.0, 0: 3.0, second + 1: 7.0, 1: 1e30, 2: 1e30}


def test_totals_stay_right_after_a_lost_checkpoint_and_a_backfill(spark, scratch):
    from ledgerline.plans.batch import OFFLINE_DELIVERY, backfill

    store = TableStore(spark, f"{scratch}/tables")
    create_output_tables(store)
    tables = {"day": SALES_PER_DAY_TABLE.name, "month": SALES_PER_MONTH_TABLE.name}
    rows = [(seq, "k", payload(f"t{seq}", amount=10.0), BASE_TIME) for seq in range(5)]

    def run(checkpoint, per_trigger=None):
        messages = read_message_stream(spark, f"{scratch}/landing", max_files_per_trigger=per_trigger)
        _run([start_all_totals(messages, store, tables, StreamSettings(f"{scratch}/{checkpoint}"))])
        return [store.read(table).first().total_sales for table in tables.values()]

    for seq in range(3):
        _deliver(spark, f"{scratch}/landing", f"part-{seq}", rows[seq:seq + 1])
    assert run("first", per_trigger=1) == [30.0, 30.0]
    _deliver(spark, f"{scratch}/landing", "part-3", rows[3:4])
    assert run("second") == [40.0, 40.0]
    backfill(store, frame(spark, rows[:2]), OFFLINE_DELIVERY)
    assert store.read(SALES_PER_DAY_TABLE.name).first().total_sales == 20.0
    _deliver(spark, f"{scratch}/landing", "part-4", rows[4:])
    assert run("second") == [50.0, 50.0]
    assert run("third") == [50.0, 50.0]


def test_seen_ranges_equal_a_set_of_seen_numbers():
    import random

    import numpy as np

    from ledgerline.streaming.deliveries import SeenRanges

    pick, seen, known = random.Random(4), SeenRanges([], []), set()
    for _ in range(60):
        numbers = [pick.randrange(-40, 200) for _ in range(pick.randrange(8))]
        fresh = [n for k, n in enumerate(numbers) if n not in known and n not in numbers[:k]]
        assert [numbers[k] for k in seen.add(np.array(numbers, np.int64))] == fresh
        known.update(numbers)
        covered = {n for first, last in zip(seen.firsts, seen.lasts) for n in range(first, last + 1)}
        assert covered == known and (seen.firsts[1:] > seen.lasts[:-1] + 1).all()
    in_order = SeenRanges([], [])
    for start in range(0, 100, 10):
        in_order.add(np.arange(start, start + 10))
    assert (in_order.firsts.tolist(), in_order.lasts.tolist()) == ([0], [99])


def test_seqs_with_equal_gaps_are_spread_over_many_states(spark):
    from pyspark.sql import functions as F

    from ledgerline.streaming.deliveries import BLOCK_SEQS, block_of

    for gap in (1, 128, 1000):
        blocks = spark.range(-gap * 5, 8 * BLOCK_SEQS, gap).groupBy(block_of(F.col("id")).alias("block")).count().collect()
        assert sorted(row["block"] for row in blocks) == list(range(-1, 8))
        assert max(row["count"] for row in blocks) <= BLOCK_SEQS // gap + 1


def test_a_landed_slice_is_written_by_many_tasks(spark, scratch):
    from ledgerline.sources.topic import land_topic

    rows = [(seq, "k", payload(f"t{seq}"), BASE_TIME) for seq in range(80)]
    first, second = land_topic(frame(spark, rows).repartition(4), f"{scratch}/landing", 2)
    assert len([name for name in os.listdir(first) if name.endswith(".parquet")]) == 4
    assert sorted(r.seq for r in spark.read.parquet(first).collect()) == list(range(40))
    assert sorted(r.seq for r in spark.read.parquet(second).collect()) == list(range(40, 80))


def test_an_empty_topic_streams_nothing_without_failing(spark, scratch):
    from ledgerline.sources.topic import land_topic

    store = TableStore(spark, f"{scratch}/tables")
    create_output_tables(store)
    landed = land_topic(frame(spark, []), f"{scratch}/landing", 4)
    assert len(landed) == 1
    settings = StreamSettings(checkpoint_root=f"{scratch}/checkpoints")
    messages = read_message_stream(spark, f"{scratch}/landing", max_files_per_trigger=1)
    _run([start_totals(messages, store, SALES_PER_DAY_TABLE.name, "day", settings)])
    assert store.read("sales_per_day").count() == 0


def test_published_messages_stream_back_as_the_stored_rows(spark, scratch):
    from ledgerline.operators.documents import publish_messages
    from ledgerline.schemas import TRANSACTION_SCHEMA
    from ledgerline.sinks.topic import write_message_folder

    stored = spark.createDataFrame(
        [("a", "P1", "mug", "home", 12.5, 3, "b", 37.5, "EUR", "u1", dt.datetime(2025, 1, 31, 10, 0, 0, 123000), "wallet"),
         ("b", "P2", None, "toys", 2.0, 1, None, 2.0, "USD", None, dt.datetime(2026, 12, 31, 23, 59, 59, 999000), None)],
        TRANSACTION_SCHEMA)
    write_message_folder(publish_messages(stored), f"{scratch}/topic/part-0")
    store = TableStore(spark, f"{scratch}/tables")
    create_output_tables(store)
    settings = StreamSettings(checkpoint_root=f"{scratch}/checkpoints")
    messages = read_message_stream(spark, f"{scratch}/topic")
    outputs = RecordOutputs(transactions=TRANSACTIONS_TABLE.name, rejects=True)
    _run([start_records(messages, store, outputs, settings)])
    assert sorted(store.read("transactions").collect()) == sorted(stored.collect())
    assert store.read(REJECTS_TABLE.name).count() == 0


def test_live_job_feeds_every_output_across_restarts(spark, scratch):
    from ledgerline.plans.batch import output_summary
    from ledgerline.plans.live import start_live_job
    from ledgerline.sinks.search_index import AcceptingTransport

    store = TableStore(spark, f"{scratch}/tables")
    create_output_tables(store)
    store.create(REJECTS_TABLE)
    store.create(CONSOLE_TABLE)

    def start(messages, settings):
        return start_live_job(messages, store, settings, {"transport_factory": AcceptingTransport}, print_console=False)

    _replay(spark, scratch, start, restart_last_batch=True)
    summary = {r.output: (r.rows, r.total) for r in output_summary(store).collect()}
    assert summary == {
        "transactions": (7, 1180.0), "sales_per_category": (3, 1580.0), "sales_per_day": (5, 1580.0),
        "sales_per_month": (4, 1580.0), "index": (7, 1180.0), "console": (8, 1580.0), "rejects": (1, None),
    }
