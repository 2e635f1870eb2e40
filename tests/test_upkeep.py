import datetime as dt
import itertools
import random

import pytest

from ledgerline.operators.arrival import merge_partitions
from ledgerline.operators.history import transaction_history
from ledgerline.operators.upkeep import documents_to_repair
from ledgerline.plans import upkeep
from ledgerline.plans.batch import open_output_tables
from ledgerline.schemas import DECODED_SCHEMA, OUTPUT_TABLES, SALES_PER_DAY_TABLE
from ledgerline.sinks.jdbc import JdbcTables
from ledgerline.sinks.tables import TableStore
from ledgerline.sources import decode
from tests.messages import BASE_TIME, frame, golden_rows, payload


@pytest.mark.parametrize("bucket_width", [1, 7, 1 << 20])
def test_history_equals_a_comparison_in_order(spark, bucket_width):
    pick = random.Random(6)
    when = dt.datetime(2025, 1, 1)
    rows = []
    for seq in range(-20, 180):
        name, brand = pick.choice(["x", None]), pick.choice(["y", None])
        rows.append((seq, pick.choice(["hot", "hot", "a", "b"]), "p", name, "c", 1.0, 1, brand, 1.0, "USD", None, when, None))
    expected = []
    for key, group in itertools.groupby(sorted(rows, key=lambda r: (r[1], r[0])), lambda r: r[1]):
        versions = [[seq for seq, *_ in run] + [values] for values, run in
                    ((values, list(run)) for values, run in itertools.groupby(group, lambda r: r[2:]))]
        for n, (first, *others, values) in enumerate(versions):
            after = versions[n + 1][0] if n + 1 < len(versions) else None
            expected.append((key, n + 1, first, after, 1 + len(others), *values))
    got = transaction_history(spark.createDataFrame(rows, DECODED_SCHEMA).repartition(5), bucket_width)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == expected


def test_partitions_merge_by_the_latest_time_so_far(spark):
    pick = random.Random(2)
    rows = [(p, o, BASE_TIME + dt.timedelta(seconds=pick.randrange(40))) for p in range(3) for o in range(30)]
    arrived = {}
    for p, o, time in rows:
        arrived[p, o] = max(time, arrived.get((p, o - 1), time))
    expected = {key: n + 1 for n, key in enumerate(sorted(arrived, key=lambda k: (arrived[k], k)))}
    messages = spark.createDataFrame(rows, "partition int, offset bigint, msg_time timestamp")
    got = {(r.partition, r.offset): r.position for r in merge_partitions(messages).collect()}
    assert got == expected
    assert merge_partitions(messages.limit(0)).count() == 0


def test_only_missing_and_stale_documents_are_repaired(spark):
    messages = frame(spark, [(n, "k", payload(i), BASE_TIME) for n, i in enumerate(["a", "b", "b", "c", "d", "e"])])
    log = [(1, 0, "a", 200), (2, 1, "b", 201), (3, 3, "c", 503), (4, 4, "d", None), (5, 5, "e", 200), (6, 5, "e", 500),
           (6, 5, "e", 500), (7, 9, "gone", 200)]
    attempts = spark.createDataFrame(log, "log_id long, seq long, document_id string, status int")
    found = documents_to_repair(decode.accepted_rows(messages), attempts).collect()
    assert sorted((r._id, r.state, r._version) for r in found) == [("b", "stale", 2), ("c", "missing", 3), ("d", "missing", 4)]


def test_restoring_and_syncing_again_changes_nothing(spark, scratch, data_root):
    folder = f"{data_root}/sf0.001"
    store = open_output_tables(spark, folder, "again", TableStore(spark, scratch))
    first = sorted(map(tuple, upkeep.restore_sales_totals(spark, folder, store).collect()), key=str)
    assert sorted(map(tuple, upkeep.restore_sales_totals(spark, folder, store).collect()), key=str) == first
    changed = upkeep.sync_sales_database(spark, folder, store).collect()
    assert sum(r.inserted + r.updated for r in changed) > 0
    again = upkeep.sync_sales_database(spark, folder, store).collect()
    assert sum(r.inserted + r.updated for r in again) == 0
    assert [r.total for r in again] == pytest.approx([r.total for r in changed])


class RecordingDatabase(JdbcTables):
    """Stands in for a database: keeps the statements and the staged rows, and fails some steps (a made-up outage)."""

    def __init__(self, spark, failures=0):
        super().__init__(spark, "jdbc:none", {}, retry_delay=0.0)
        self.failures, self.statements, self.staged, self.tables = failures, [], {}, set()

    def exists(self, name):
        return name in self.tables

    def _execute(self, statement):
        if self.failures:
            self.failures -= 1
            raise ConnectionError("connection reset")
        self.statements.append(statement)
        if statement.startswith("CREATE"):
            self.tables.add(statement.split('"')[1])

    def _stage(self, staging, rows):
        self.staged[staging] = sorted(map(tuple, rows.collect()), key=str)

    def read(self, name):
        rows = [row for staging, found in self.staged.items() if staging.startswith(f"{name}_staging") for row in found]
        return self.spark.createDataFrame(rows, self.spec(name).schema)


def test_a_database_takes_the_place_of_the_table_store(spark):
    from ledgerline.sinks.upserts import sync_tables

    database = RecordingDatabase(spark, failures=4)
    for spec in OUTPUT_TABLES:
        assert database.create(spec) and not database.create(spec)
    long = (20, "k", payload("long", "toys", productName="n" * 256), BASE_TIME)
    txns = decode.accepted_transactions(frame(spark, [*golden_rows(), long]))
    report = {r.table_name: tuple(r)[1:] for r in sync_tables(database, txns, "sync-1").collect()}
    assert report["transactions"] == (7, 0, 0, 1, 1180.0)
    assert report["sales_per_month"] == (4, 0, 0, 0, 1590.0)
    assert sum(s.startswith("INSERT") for s in database.statements) == 4
    again = sync_tables(database, txns, "sync-1").collect()
    assert all((r.inserted, r.updated) == (0, 0) for r in again)
    with pytest.raises(ConnectionError):
        RecordingDatabase(spark, failures=6).create(SALES_PER_DAY_TABLE)


def test_the_live_job_writes_its_tables_to_a_database(spark, scratch):
    from ledgerline.plans.batch import OFFLINE_DELIVERY
    from ledgerline.plans.live import start_live_job
    from ledgerline.sources.topic import read_message_stream
    from ledgerline.streaming.jobs import StreamSettings

    database, store = RecordingDatabase(spark), TableStore(spark, f"{scratch}/tables")
    for spec in OUTPUT_TABLES:
        database.create(spec)
    frame(spark, golden_rows()).write.parquet(f"{scratch}/landing/part-0")
    queries = start_live_job(read_message_stream(spark, f"{scratch}/landing"), store, StreamSettings(f"{scratch}/checkpoints"),
                             OFFLINE_DELIVERY, print_console=False, tables=database)
    for query in queries:
        query.awaitTermination()
    assert database.read("transactions").count() == 7
    assert sorted(tuple(r) for r in database.read("sales_per_month").collect())[0] == (2024, 1, 20.0)


def test_tables_with_a_broken_key_are_refused(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    row = (dt.date(2025, 1, 1), 1.0)
    spark.createDataFrame([row, row], SALES_PER_DAY_TABLE.schema).write.parquet(f"{scratch}/twice")
    store.create(SALES_PER_DAY_TABLE, f"{scratch}/twice")
    with pytest.raises(ValueError, match="breaks the key"):
        store.describe(["sales_per_day"])
