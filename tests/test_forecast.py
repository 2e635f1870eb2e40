import datetime as dt

import pytest

from ledgerline.operators.forecast import forecast_category_units
from ledgerline.operators.latest import latest_transactions
from ledgerline.plans import batch, inputs
from ledgerline.sources import decode

COLUMNS = "product_category string, transaction_date timestamp, product_quantity int"
START = dt.datetime(2025, 1, 1, 12)


def test_a_steady_week_is_forecast_exactly(spark):
    rows = [("books", START + dt.timedelta(days=n), 10 + n % 7) for n in range(120)]
    rows += [("toys", when, 2 * units) for _, when, units in rows]
    rows += [("ended", START, 5), ("returned", START + dt.timedelta(days=118), -9), ("unknown", START, None)]
    result = {(r.category, r.sales_date): r for r in forecast_category_units(spark.createDataFrame(rows, COLUMNS)).collect()}
    last = (START + dt.timedelta(days=119)).date()
    dates = [last + dt.timedelta(days=n) for n in range(-27, 29)]
    assert set(result) == {(c, d) for c in ("books", "toys", "ended", "returned", "unknown") for d in dates}
    for date in dates:
        expected = 10 + (date - START.date()).days % 7
        book = result["books", date]
        assert book.units == (expected if date <= last else None)
        # Units taken back in the last days lower the later forecasts a little.
        assert book.forecast == pytest.approx(expected, rel=1e-9 if date <= last else 0.1)
        assert result["toys", date].forecast == pytest.approx(2 * book.forecast)
        assert result["ended", date].forecast == result["returned", date].forecast == 0


def test_short_and_empty_histories(spark):
    one = forecast_category_units(spark.createDataFrame([("books", START, 4)], COLUMNS)).collect()
    assert len(one) == 56 and sum(r.units or 0 for r in one) == 4
    assert all(r.forecast >= 0 for r in one)
    assert forecast_category_units(spark.createDataFrame([], COLUMNS)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_week(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    result = batch.forecast_category_units(spark, data_dir).toPandas().dropna(subset=["units"])
    txns = latest_transactions(decode.accepted_rows(inputs.messages(spark, data_dir)))
    sales = txns.selectExpr("product_category c", "to_date(transaction_date) d", "product_quantity q").toPandas()
    units = sales.groupby(["c", "d"])["q"].sum().to_dict()
    last = sales["d"].max()
    forecast_error = ((result["units"] - result["forecast"]) ** 2).sum()
    plain_error = 0
    for category, date, sold in zip(result["category"], result["sales_date"], result["units"]):
        assert sold == units.get((category, date), 0)
        week_before = last - dt.timedelta(days=34 - (27 - (last - date).days) % 7)
        plain_error += (sold - units.get((category, week_before), 0)) ** 2
    assert forecast_error < plain_error
