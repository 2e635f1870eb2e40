import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.schemas import FIELD_TO_COLUMN
from ledgerline.sources import decode
from tests import brute_force
from tests.messages import BASE_TIME, frame, payload, without


def _decode_one(spark, value):
    rows = decode.decode_messages(frame(spark, [(1, "k", value, BASE_TIME)])).collect()
    assert len(rows) == 1
    return rows[0]


CASES = [
    # (name, payload, expected status, checks on the accepted row)
    ("microseconds truncate", payload(when="2024-12-31T23:59:59.999999+0000"), "accepted",
     {"transaction_date": dt.datetime(2024, 12, 31, 23, 59, 59, 999000)}),
    ("epoch milliseconds", payload(when=1738367999999), "accepted",
     {"transaction_date": dt.datetime(2025, 1, 31, 23, 59, 59, 999000)}),
    ("offset converts to UTC", payload(when="2025-02-01T01:00:00+0200"), "accepted",
     {"transaction_date": dt.datetime(2025, 1, 31, 23, 0, 0)}),
    ("negative offset", payload(when="2025-01-31T20:00:00.5-0700"), "accepted",
     {"transaction_date": dt.datetime(2025, 2, 1, 3, 0, 0, 500000)}),
    ("quoted numbers convert", payload(price="1.5", quantity="2", amount="3.0"), "accepted",
     {"product_price": 1.5, "product_quantity": 2, "total_amount": 3.0}),
    ("fractional quantity drops toward zero", payload(quantity=2.9, amount=1.0), "accepted",
     {"product_quantity": 2}),
    ("negative fraction drops toward zero", payload(quantity=-2.9, amount=1.0), "accepted",
     {"product_quantity": -2}),
    ("numeric id becomes text", payload(transaction_id=7), "accepted", {"transaction_id": "7"}),
    ("missing numbers are zero", payload(**without("productPrice", "productQuantity", "totalAmount")),
     "accepted", {"product_price": 0.0, "product_quantity": 0, "total_amount": 0.0}),
    ("null numbers are zero", payload(productPrice=None, totalAmount=None), "accepted",
     {"product_price": 0.0, "total_amount": 0.0}),
    ("null string stays null", payload(currency=None), "accepted", {"currency": None}),
    ("escaped and raw text unescape alike",
     '{"transactionId": "a", "productCategory": "caf\\u00e9", "transactionDate": "2025-01-01T00:00:00+0000",'
     ' "productName": "café ☕"}', "accepted",
     {"product_category": "café", "product_name": "café ☕"}),
    ("pretty-printed with any member order",
     json.dumps({"transactionDate": "2025-01-01T00:00:00+0000", "productCategory": " apparel",
                 "transactionId": "a"}, indent=2), "accepted", {"product_category": " apparel"}),
    ("unparseable time", payload(when="yesterday"), "rejected", None),
    ("day-first time", payload(when="31/01/2025 10:00"), "rejected", None),
    ("empty time", payload(when=""), "rejected", None),
    ("impossible date", payload(when="2025-02-30T10:00:00+0000"), "rejected", None),
    ("unknown extra field", payload(couponCode="SAVE10"), "rejected", None),
    ("truncated JSON", payload()[:40], "rejected", None),
    ("top-level array", "[" + payload() + "]", "rejected", None),
    ("empty payload", "", "rejected", None),
    ("null payload", None, "rejected", None),
    ("JSON literal null", "null", "skipped", None),
    ("missing id", payload(**without("transactionId")), "rejected", None),
    ("null id", payload(transactionId=None), "rejected", None),
    ("missing time", payload(**without("transactionDate")), "rejected", None),
    ("missing category", payload(**without("productCategory")), "rejected", None),
    ("non-numeric price", payload(price="cheap", amount=1.0), "rejected", None),
    ("boolean amount", payload(totalAmount=True), "rejected", None),
    ("trailing data", payload() + " extra", "rejected", None),
    ("second brace", payload() + "}", "rejected", None),
    ("second object", payload() + ' {"x":1}', "rejected", None),
    ("text that ends in a brace", payload() + " junk }", "rejected", None),
    ("list as id", payload(transactionId=[1]), "rejected", None),
    ("braces and quotes in a name", payload(productName='a "{[b]}" \\ c'), "accepted",
     {"product_name": 'a "{[b]}" \\ c'}),
    ("time without seconds", payload(when="2025-01-31T10:00+0000"), "accepted",
     {"transaction_date": dt.datetime(2025, 1, 31, 10)}),
    ("hours as offset", payload(when="2025-01-31T10:00:00+02"), "accepted",
     {"transaction_date": dt.datetime(2025, 1, 31, 8)}),
    ("time without an offset is UTC", payload(when="2025-01-31T10:00:00.1239"), "accepted",
     {"transaction_date": dt.datetime(2025, 1, 31, 10, 0, 0, 123000)}),
    ("time without seconds or offset", payload(when="2025-01-31T10:05"), "accepted",
     {"transaction_date": dt.datetime(2025, 1, 31, 10, 5)}),
    ("date alone is midnight", payload(when="2025-01-31"), "accepted",
     {"transaction_date": dt.datetime(2025, 1, 31)}),
    ("impossible date alone", payload(when="2025-02-30"), "rejected", None),
    ("last of repeated members counts", payload("old")[:-1] + ', "transactionId": "new", "productPrice": 1, "productPrice": 2}',
     "accepted", {"transaction_id": "new", "product_price": 2.0, "product_category": "electronic"}),
    ("last of repeated members is null", payload()[:-1] + ', "transactionId": null}', "rejected", None),
    ("repeated unknown member", payload()[:-1] + ', "x": 1, "x": 2}', "rejected", None),
    ("wrong member case", payload().replace('"currency"', '"Currency"'), "rejected", None),
]


@pytest.mark.parametrize("name,value,status,checks", CASES, ids=[c[0] for c in CASES])
def test_edge_case(spark, name, value, status, checks):
    row = _decode_one(spark, value)
    assert row.status == status, row.reason
    if status == "rejected":
        assert row.reason
    else:
        assert row.reason is None
    for column, expected in (checks or {}).items():
        assert getattr(row, column) == expected, column
    expected_status, _ = brute_force.decode(value)
    assert expected_status == status


def test_repeated_seq_counts_once(spark):
    rows = [(1, "a", payload("a"), BASE_TIME), (1, "a", payload("a"), BASE_TIME), (2, "b", payload("b"), BASE_TIME)]
    got = decode.accepted_transactions(frame(spark, rows)).collect()
    assert sorted(r.seq for r in got) == [1, 2]


def test_accepted_rejected_skipped_cover_every_seq(spark):
    rows = [(i, "k", value, BASE_TIME) for i, (_, value, _, _) in enumerate(CASES)]
    messages = frame(spark, rows + rows[:3])
    accepted = {r.seq for r in decode.accepted_transactions(messages).collect()}
    rejected = {r.seq for r in decode.rejected_messages(messages).collect()}
    skipped = {r.seq for r in decode.decode_messages(messages).where("status = 'skipped'").collect()}
    assert not (accepted & rejected) and not (accepted & skipped) and not (rejected & skipped)
    assert accepted | rejected | skipped == set(range(len(CASES)))


def test_strict_mode_fails_on_a_bad_message(spark):
    messages = frame(spark, [(1, "a", payload("a"), BASE_TIME), (2, "b", "{broken", BASE_TIME)])
    with pytest.raises(Exception, match="rejected message seq=2"):
        decode.strict_transactions(messages).count()


def test_strict_mode_skips_literal_null(spark):
    messages = frame(spark, [(1, "a", payload("a"), BASE_TIME), (2, "b", "null", BASE_TIME)])
    assert [r.seq for r in decode.strict_transactions(messages).collect()] == [1]


def test_decoder_matches_plain_python_over_odd_table(spark, data_root):
    path = f"{data_root}/odd/txn_messages.parquet"
    messages = spark.read.parquet(path)
    got = {r.seq: r for r in decode.decode_messages(messages).collect()}
    table = pq.read_table(path, columns=["seq", "msg_value"]).to_pylist()
    for rec in table:
        status, expected = brute_force.decode(rec["msg_value"])
        row = got[rec["seq"]]
        assert row.status == status, (rec["seq"], row.reason)
        if status == "accepted":
            for column, value in expected.items():
                assert getattr(row, column) == value, (rec["seq"], column)


def test_decoding_fits_methods_that_the_jvm_compiles(spark, capsys):
    """The JVM interprets methods of 8,000 bytes or more, which takes several times as long."""
    messages = frame(spark, [(1, "k", payload(), BASE_TIME)])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for decoded in (decode.accepted_transactions(messages), decode.rejected_messages(messages),
                        decode.strict_transactions(messages)):
            decoded.explain("codegen")
            sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
            assert sizes and max(sizes) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_only_payloads_with_every_field_once_skip_the_look_at_names(spark):
    names = list(FIELD_TO_COLUMN)
    payloads = [names, names[::-1], names[1:], [*names, "extra"], [*names, names[0]], [*names[1:], names[1]]]
    texts = [(k, "{" + ", ".join(f'"{name}": null' for name in found) + "}") for k, found in enumerate(payloads)]
    members = F.from_json("text", decode._MEMBER_SCHEMA)
    rows = spark.createDataFrame(texts, "k int, text string").withColumn("members", members)
    assert [row[0] for row in rows.orderBy("k").select(decode._is_regular(F.col("members"))).collect()] == [
        True, True, False, False, False, False]
