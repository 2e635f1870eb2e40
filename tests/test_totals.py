import datetime as dt

import pytest

from ledgerline.operators import latest, running, totals
from ledgerline.sources import decode
from tests.messages import BASE_TIME, frame, golden_rows, payload

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    return decode.accepted_transactions(frame(spark, golden_rows())).cache()


def _rows(df, *cols):
    return sorted(tuple(getattr(r, c) for c in cols) for r in df.collect())


def test_category_lifetime(golden):
    got = _rows(totals.sales_per_category(golden), "transaction_date", "category", "total_sales")
    assert got == [(D(2024, 12, 31), "electronic", 1430.0), (D(2025, 1, 1), "fashion", 71.0),
                   (D(2025, 1, 31), "grocery", 79.0)]


def test_category_by_day(golden):
    got = _rows(totals.sales_per_category_day(golden), "transaction_date", "category", "total_sales")
    assert got == [
        (D(2024, 1, 15), "fashion", 20.0), (D(2024, 12, 31), "electronic", 200.0),
        (D(2025, 1, 1), "electronic", 30.0), (D(2025, 1, 1), "fashion", 51.0),
        (D(2025, 1, 31), "electronic", 1200.0), (D(2025, 1, 31), "grocery", 49.0),
        (D(2025, 2, 1), "grocery", 30.0),
    ]


def test_an_outsized_amount_counts_and_leaves_other_totals_exact(spark):
    rows = [*golden_rows(), (20, "x", payload("x", "toys", amount=1e30, when="2025-06-01T00:00:00.000000+0000"), BASE_TIME),
            (21, "y", payload("y", "toys", amount=5.5, when="2025-06-02T00:00:00.000000+0000"), BASE_TIME)]
    txns = decode.accepted_transactions(frame(spark, rows))
    days = {r.transaction_date: r.total_sales for r in totals.sales_per_day(txns).collect()}
    assert (days[D(2025, 6, 1)], days[D(2025, 6, 2)], days[D(2025, 1, 31)]) == (1e30, 5.5, 1249.0)
    months = {(r.year, r.month): r.total_sales for r in totals.sales_per_month(txns).collect()}
    assert (months[2025, 6], months[2025, 1]) == (1e30, 1330.0)


def test_days(golden):
    got = _rows(totals.sales_per_day(golden), "transaction_date", "total_sales")
    assert got == [(D(2024, 1, 15), 20.0), (D(2024, 12, 31), 200.0), (D(2025, 1, 1), 81.0),
                   (D(2025, 1, 31), 1249.0), (D(2025, 2, 1), 30.0)]


def test_days_as_written(golden):
    got = _rows(totals.sales_per_day_as_written(golden), "transaction_date", "total_sales")
    assert got == [(D(2024, 1, 15), 20.0), (D(2024, 12, 31), 200.0), (D(2025, 1, 1), 81.0),
                   (D(2025, 1, 31), 1200.0), (D(2025, 2, 1), 30.0)]


def test_reconcile_flags_the_overwritten_day(golden):
    got = {r.transaction_date: r.agrees for r in totals.reconcile_daily_totals(golden).collect()}
    assert got.pop(D(2025, 1, 31)) is False
    assert all(got.values())


def test_months(golden):
    got = _rows(totals.sales_per_month(golden), "year", "month", "total_sales")
    assert got == [(2024, 1, 20.0), (2024, 12, 200.0), (2025, 1, 1330.0), (2025, 2, 30.0)]


def test_latest_per_id(golden):
    got = _rows(latest.latest_transactions(golden), "transaction_id", "total_amount")
    assert got == [("t1", 200.0), ("t2", 51.0), ("t3", 30.0), ("t4", 800.0), ("t5", 49.0),
                   ("t6", 20.0), ("t7", 30.0)]


def test_grand_totals_agree(golden):
    grand = [sum(r.total_sales for r in f.collect()) for f in (
        totals.sales_per_category(golden), totals.sales_per_category_day(golden),
        totals.sales_per_day(golden), totals.sales_per_month(golden))]
    assert grand == [1580.0] * 4
    assert sum(r.total_amount for r in latest.latest_transactions(golden).collect()) == 1180.0


@pytest.mark.parametrize("width", [1, 2, 3, 1 << 20])
def test_running_category_totals_any_bucket_width(golden, width):
    got = _rows(running.running_category_totals(golden, bucket_width=width), "seq", "total_sales")
    assert got == [(1, 200.0), (2, 51.0), (3, 230.0), (4, 630.0), (5, 49.0), (6, 1430.0),
                   (7, 71.0), (8, 79.0)]


def test_running_labels_first_arrival(golden):
    got = {r.seq: (r.transaction_date, r.category) for r in running.running_category_totals(golden, 2).collect()}
    assert got[6] == (D(2024, 12, 31), "electronic")
    assert got[8] == (D(2025, 1, 31), "grocery")


def test_running_sum_matches_a_plain_window_on_a_hot_key(spark):
    # One category holds most rows, so the buckets split it across tasks.
    rows = []
    for seq in range(1, 301):
        cat = "hot" if seq % 5 else f"cold{seq % 3}"
        rows.append((seq, "k", payload(f"id{seq}", cat, price=seq * 0.01 + 1, quantity=1), BASE_TIME))
    txns = decode.accepted_transactions(frame(spark, rows))
    split = {r.seq: r.total_sales for r in running.running_category_totals(txns, bucket_width=7).collect()}
    whole = {r.seq: r.total_sales for r in running.running_category_totals(txns).collect()}
    assert split == pytest.approx(whole)
    expected, acc = {}, {}
    for r in sorted(txns.collect(), key=lambda r: r.seq):
        acc[r.product_category] = acc.get(r.product_category, 0) + r.total_amount
        expected[r.seq] = acc[r.product_category]
    assert split == pytest.approx(expected)


def test_totals_do_not_depend_on_partitioning(golden):
    base = _rows(totals.sales_per_month(golden), "year", "month", "total_sales")
    for n in (1, 3, 7):
        assert _rows(totals.sales_per_month(golden.repartition(n)), "year", "month", "total_sales") == base


def test_calendar_keys_are_utc_in_any_session_time_zone(spark, golden):
    from ledgerline.operators.documents import publish_messages

    utc = _rows(totals.sales_per_day(golden), "transaction_date", "total_sales")
    months = _rows(totals.sales_per_month(golden), "year", "month", "total_sales")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert _rows(totals.sales_per_day(golden), "transaction_date", "total_sales") == utc
            assert _rows(totals.sales_per_month(golden), "year", "month", "total_sales") == months
            text = publish_messages(golden.drop("seq").where("transaction_id = 't1'")).first().msg_value
            assert '"transactionDate":"2024-12-31T23:59:59.999000+0000"' in text
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
