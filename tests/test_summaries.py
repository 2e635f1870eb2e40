import datetime as dt

from ledgerline.operators import summaries

COLUMNS = ("customer_id string, currency string, product_id string, product_category string, product_brand string, "
           "payment_method string, product_quantity int, total_amount double, transaction_date timestamp")


def sale(customer, currency, product, quantity, amount, day):
    return customer, currency, product, "books", None, "wallet", quantity, amount, dt.datetime(2025, 1, day)


def test_customers_are_summed_per_currency(spark):
    rows = spark.createDataFrame([sale("ann", "USD", "P1", 1, 2.5, 3), sale("ann", "USD", "P1", 2, -1.0, 1),
                                  sale("ann", "EUR", None, 1, 4.0, 2), sale(None, None, "P2", 1, 1.0, 2)], COLUMNS)
    got = {(r["customer_id"], r["currency"]): tuple(r)[2:5] for r in summaries.customer_summary(rows).collect()}
    assert got == {("ann", "USD"): (2, 1, 1.5), ("ann", "EUR"): (1, 0, 4.0), (None, None): (1, 1, 1.0)}


def test_breakdown_counts_every_sale_once_per_dimension(spark):
    rows = spark.createDataFrame([sale("ann", "USD", "P1", 3, 2.5, 3), sale("bob", "USD", "P2", -1, -1.0, 1)], COLUMNS)
    got = summaries.monthly_sales_breakdown(rows).collect()
    assert {r["dimension"]: r["value"] for r in got if r["transactions"] == 2} == {
        "product_category": "books", "product_brand": None, "payment_method": "wallet"}
    for name in summaries.BREAKDOWN_COLUMNS:
        assert sum(r["transactions"] for r in got if r["dimension"] == name) == 2
        assert sum(r["units"] for r in got if r["dimension"] == name) == 2


def test_cohorts_begin_with_the_earliest_purchase(spark):
    months = [("ann", 3), ("ann", 1), ("ann", 1), ("bob", 1), ("bob", 2), ("cy", 2), ("", 3), (None, 1), ("cy", None)]
    rows = spark.createDataFrame([(c, m and dt.datetime(2025, m, 28, 23, 59)) for c, m in months],
                                 "customer_id string, transaction_date timestamp")
    got = {(r.cohort.month, r.month.month): tuple(r)[2:] for r in summaries.customer_retention(rows).collect()}
    assert got == {(1, 1): (2, 2, 3), (1, 2): (2, 1, 1), (1, 3): (2, 1, 1), (2, 2): (1, 1, 1), (3, 3): (1, 1, 1)}
    assert summaries.customer_retention(rows.limit(0)).count() == 0


def test_only_exhausted_deliveries_are_reported(spark):
    at = dt.datetime(2025, 1, 1)
    log = [(1, 7, "a", 1, at, 500, "busy"), (2, 7, "a", 2, at, 500, "busy"), (3, 7, "a", 3, at, None, None),
           (3, 7, "a", 3, at, None, None),  # a copied log row
           (4, 8, "b", 1, at, 500, "busy"),  # retries never made
           (5, 9, "c", 3, at, 400, "bad"), (6, 9, "c", 1, at, 201, None)]  # accepted in a later run
    rows = spark.createDataFrame(log, "log_id long, seq long, document_id string, attempt int, sent_at timestamp, "
                                      "status int, error string")
    assert [tuple(r)[:5] for r in summaries.failed_index_deliveries(rows).collect()] == [(7, "a", 3, None, None)]
