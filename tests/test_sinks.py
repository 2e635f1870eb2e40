import datetime as dt
import json

import pytest

from ledgerline.operators import documents
from ledgerline.schemas import OUTPUT_TABLES, SALES_PER_DAY_TABLE, TRANSACTION_SCHEMA
from ledgerline.sinks import search_index
from ledgerline.sinks.console import record_lines
from ledgerline.sinks.tables import TableStore, create_output_tables
from ledgerline.sinks.upserts import transaction_changes
from ledgerline.sources import decode
from tests.messages import BASE_TIME, frame, golden_rows


def test_tables_are_created_once_and_keep_rows(spark, scratch):
    store = TableStore(spark, scratch)
    prior = spark.createDataFrame([(dt.date(2024, 1, 1), 5.0)], SALES_PER_DAY_TABLE.schema)
    prior_path = f"{scratch}/prior_days"
    prior.write.parquet(prior_path)
    first = create_output_tables(store, {SALES_PER_DAY_TABLE.name: prior_path})
    assert all(first.values())
    second = create_output_tables(store)
    assert not any(second.values())
    assert store.read(SALES_PER_DAY_TABLE.name).collect()[0].total_sales == 5.0
    described = store.describe().collect()
    assert len(described) == sum(len(t.columns) for t in OUTPUT_TABLES)
    keys = {(r.table_name, r.column_name): r.key_position for r in described if r.key_position}
    assert keys == {("transactions", "transaction_id"): 1, ("sales_per_category", "transaction_date"): 1,
                    ("sales_per_category", "category"): 2, ("sales_per_day", "transaction_date"): 1,
                    ("sales_per_month", "year"): 1, ("sales_per_month", "month"): 2}


def test_upsert_replaces_by_key_and_replay_changes_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    store.create(SALES_PER_DAY_TABLE)
    day = dt.date(2025, 1, 1)
    rows = spark.createDataFrame([(day, 10.0, 5), (dt.date(2025, 1, 2), 1.0, 6)],
                                 "transaction_date date, total_sales double, _version bigint")
    store.write("sales_per_day", rows, "b1")
    newer = spark.createDataFrame([(day, 25.0, 9)], "transaction_date date, total_sales double, _version bigint")
    store.write("sales_per_day", newer, "b2")
    before = sorted(store.read("sales_per_day").collect())
    store.write("sales_per_day", newer, "b2")
    store.write("sales_per_day", rows, "b1")
    after = sorted(store.read("sales_per_day").collect())
    assert before == after
    assert {r.transaction_date: r.total_sales for r in after} == {day: 25.0, dt.date(2025, 1, 2): 1.0}


def test_latest_message_replaces_all_columns_nulls_included(spark, scratch):
    store = TableStore(spark, scratch)
    stored = spark.createDataFrame(
        [("t1", "p", "old", "home", 1.0, 1, "b", 1.0, "USD", "c", dt.datetime(2024, 1, 1), "wallet"),
         ("keep", "p", "n", "home", 2.0, 1, "b", 2.0, "USD", "c", dt.datetime(2024, 1, 1), "wallet")],
        TRANSACTION_SCHEMA)
    stored_path = f"{scratch}/stored"
    stored.write.parquet(stored_path)
    create_output_tables(store, {"transactions": stored_path})
    msgs = [
        (5, "t1", '{"transactionId": "t1", "productCategory": "toys", "transactionDate": "2025-01-01T00:00:00+0000", "currency": null}', BASE_TIME),
        (3, "t1", '{"transactionId": "t1", "productCategory": "books", "transactionDate": "2025-06-01T00:00:00+0000"}', BASE_TIME),
    ]
    txns = decode.accepted_transactions(frame(spark, msgs))
    store.write("transactions", transaction_changes(txns), "batch")
    got = {r.transaction_id: r for r in store.read("transactions").collect()}
    assert set(got) == {"t1", "keep"}
    assert got["t1"].product_category == "toys" and got["t1"].currency is None and got["t1"].product_name is None
    assert got["keep"].product_name == "n"


class FlakyTransport:
    """Fails an item with 429 once, always rejects 'bad' with 400, and drops the first request."""

    def __init__(self):
        self.calls = 0
        self.seen_retry = False

    def send(self, body: bytes) -> dict:
        self.calls += 1
        if self.calls == 1:
            raise ConnectionError("connection reset")
        lines = body.decode().splitlines()
        items = []
        for action in lines[0::2]:
            meta = json.loads(action)["index"]
            if meta["_id"] == "bad":
                items.append({"index": {"_id": "bad", "status": 400, "error": {"type": "mapper_parsing_exception"}}})
            elif meta["_id"] == "busy" and not self.seen_retry:
                self.seen_retry = True
                items.append({"index": {"_id": "busy", "status": 429}})
            else:
                items.append({"index": {"_id": meta["_id"], "status": 201}})
        return {"errors": True, "items": items}


def test_bulk_retries_with_backoff_and_reports_failures():
    delays = []
    transport = FlakyTransport()
    actions = [("transactions", i, json.dumps({"x": i})) for i in ("ok", "busy", "bad")]
    results = search_index.send_with_retries(transport, actions, retries=2, base_delay=1.0, sleep=delays.append)
    assert [r[0] for r in results] == [201, 201, 400]
    assert [r[2] for r in results] == [2, 3, 2]
    assert results[2][1] is not None
    assert delays == [1.0, 2.0]


def test_bulk_gives_up_after_two_retries():
    class Down:
        def send(self, body):
            raise ConnectionError("refused")

    delays = []
    results = search_index.send_with_retries(Down(), [("i", "a", "{}")], retries=2, base_delay=1.0, sleep=delays.append)
    assert results[0][0] == 503 and results[0][2] == 3
    assert delays == [1.0, 2.0]


def test_bulk_body_is_one_action_per_document():
    body = search_index.bulk_body([("transactions", "a", '{"x":1}'), ("transactions", "b", '{"x":2}')]).decode()
    lines = body.splitlines()
    assert json.loads(lines[0]) == {"index": {"_index": "transactions", "_id": "a"}}
    assert json.loads(lines[3]) == {"x": 2}
    assert body.endswith("\n")


def test_index_keeps_newest_document_and_resending_changes_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    txns = decode.accepted_transactions(frame(spark, golden_rows()))
    search_index.index_newest(store, txns, "first", transport_factory=search_index.AcceptingTransport)
    once = sorted(search_index.index_content(store).collect())
    search_index.index_newest(store, txns, "again", transport_factory=search_index.AcceptingTransport)
    assert sorted(search_index.index_content(store).collect()) == once
    docs = {r._id: json.loads(r.source) for r in once}
    assert docs["t4"]["totalAmount"] == 800.0
    assert docs["t1"]["transactionDate"] == 1735689599999
    assert list(docs["t1"]) == ["transactionId", "productId", "productName", "productCategory", "productPrice",
                                "productQuantity", "productBrand", "totalAmount", "currency", "customerId",
                                "transactionDate", "paymentMethod"]


def test_publish_then_decode_round_trips(spark):
    stored = spark.createDataFrame(
        [("a", "P1", "  Cañа ☕ ", "home", 12.5, 3, "b", 37.5, "EUR", "u", dt.datetime(2025, 1, 31, 10, 0, 0, 123000), None),
         ("b", None, None, "toys", 2.0, 1, None, None, "USD", None, dt.datetime(2026, 12, 31, 23, 59, 59, 999000), "wallet")],
        TRANSACTION_SCHEMA)
    messages = documents.publish_messages(stored).withColumn("msg_time", documents.F.current_timestamp())
    value = json.loads(messages.where("msg_key = 'a'").first().msg_value)
    assert value["transactionDate"] == "2025-01-31T10:00:00.123000+0000"
    assert list(value)[-1] == "totalAmount"
    back = {r.transaction_id: r for r in decode.accepted_transactions(messages).collect()}
    a = back["a"]
    assert (a.product_name, a.product_price, a.product_quantity, a.total_amount, a.payment_method) == \
        ("  Cañа ☕ ", 12.5, 3, 37.5, None)
    assert a.transaction_date == dt.datetime(2025, 1, 31, 10, 0, 0, 123000)
    assert back["b"].total_amount == 2.0
    assert len({r.seq for r in messages.collect()}) == 2


def test_console_lines_keep_every_column_untruncated(spark):
    long_name = "x" * 250
    rows = [(1, "a", json.dumps({"transactionId": "a", "productCategory": "c", "productName": long_name,
                                 "transactionDate": "2025-01-01T00:00:00+0000"}), BASE_TIME)]
    txns = decode.accepted_transactions(frame(spark, rows))
    line = json.loads(record_lines(txns).first().line)
    assert line["product_name"] == long_name and "currency" in line and line["currency"] is None


def test_a_replacing_write_ranks_above_all_earlier_ones(spark, scratch):
    store = TableStore(spark, scratch)
    store.create(SALES_PER_DAY_TABLE)

    def total(amount):
        return spark.createDataFrame([(dt.date(2024, 1, 2), amount)], SALES_PER_DAY_TABLE.schema)

    for commit, amount in (("stream-0", 1.0), ("batch", 2.0), ("stream-1", 3.0)):
        store.replace("sales_per_day", total(amount), commit)
        assert store.read("sales_per_day").first().total_sales == amount
    store.replace("sales_per_day", total(2.5), "batch")  # a repeated write keeps its rank
    assert store.read("sales_per_day").first().total_sales == 3.0
    assert len(store.commits("sales_per_day")) == 3


class FailFirstTransport:
    """Drops the first request of each task (a made-up outage), then accepts everything."""

    def __init__(self):
        self.failed = False

    def send(self, body: bytes) -> dict:
        if not self.failed:
            self.failed = True
            raise ConnectionError("connection reset")
        return search_index.AcceptingTransport().send(body)


def test_executors_retry_failed_bulk_requests(spark, scratch):
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    store = TableStore(spark, scratch)
    txns = decode.accepted_transactions(frame(spark, golden_rows())).repartition(3)
    search_index.index_newest(store, txns, "c", transport_factory=FailFirstTransport, base_delay=0.01,
                              max_actions=2)
    deliveries = store.changes(search_index.DELIVERIES_TABLE.name).collect()
    assert {r.status for r in deliveries} == {201}
    assert max(r.attempts for r in deliveries) == 2
    assert {r._id for r in search_index.index_content(store).collect()} == {f"t{i}" for i in range(1, 8)}
    assert search_index.failed_deliveries(store).count() == 0


def test_summary_of_outputs_reads_amounts_only(spark, scratch, capsys):
    """Whole transactions and records would be shuffled only to add up one column."""
    from ledgerline.plans.batch import OFFLINE_DELIVERY, backfill, output_summary

    store = TableStore(spark, scratch)
    backfill(store, frame(spark, golden_rows()), OFFLINE_DELIVERY)
    summary = output_summary(store)
    got = {r.output: (r.rows, r.total) for r in summary.collect()}
    assert got["transactions"] == got["index"] == (7, 1180.0)
    assert got["console"] == (8, 1580.0) and got["rejects"] == (0, None)
    capsys.readouterr()
    summary.explain()
    plan = capsys.readouterr().out
    assert "total_amount" in plan and "product_name" not in plan
