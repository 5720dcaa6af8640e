"""Demand forecasts learn from past orders only and beat last year's figures; rows are made up."""

import datetime as dt

import pytest

from builders import bundle, line, order, product
from pyspark.sql import functions as F

from shelfwise.operators.forecast import demand_forecast
from shelfwise.sources.raw import RetailTables


def _shop(spark, months, late=1):
    """Two stores: store 1 sells ``months[m]`` units in month m, store 2 half of it; all in one category."""
    orders, lines = [], []
    for (month, units) in [*months.items(), ("2025-12", late)]:
        for store, share in ((1, units), (2, units // 2)):
            key = len(orders)
            orders.append(order(key, sid=store, when=f"{month}-09 10:00:00"))
            lines.append(line(key, key, 1, qty=share))
    return bundle(spark, sales_order=orders, sales_order_line=lines, product=[product(1)])


def _expected(tables):
    return {r.store_id: r.forecast_units for r in demand_forecast(tables).collect()}


def test_the_season_lifts_the_mean_month(spark):
    months = {f"{year}-{month:02}": 40 if month == 12 else 10
              for year in (2023, 2024, 2025) for month in range(1, 13) if (year, month) != (2025, 12)}
    assert _expected(_shop(spark, months)) == {1: pytest.approx(40), 2: pytest.approx(20)}
    assert _expected(_shop(spark, months)) == _expected(_shop(spark, months, late=1000))


def test_a_short_history_gives_the_mean_month(spark):
    assert _expected(_shop(spark, {"2025-10": 10, "2025-11": 20})) == {1: pytest.approx(15), 2: pytest.approx(7.5)}


def test_groups_without_recent_or_earlier_sales(spark):
    old = bundle(spark, product=[product(1), product(2, category=None)],
                 sales_order=[order(1, when="2020-05-01 00:00:00"), order(2, sid=None, when="2025-12-31 23:59:59")],
                 sales_order_line=[line(1, 1, 2, qty=3), line(2, 2, 1, qty=4)])
    assert [tuple(r) for r in demand_forecast(old).collect()] == [(1, None, 0.0, 0, 0)]
    assert demand_forecast(bundle(spark)).count() == 0


@pytest.mark.parametrize("scale,month", [
    ("sf0.001", "2025-12-01"), ("sf0.01", "2025-02-01"), ("sf0.01", "2025-09-01"), ("sf0.01", "2025-12-01"),
    ("sf0.1", "2025-02-01"), ("sf0.1", "2025-09-01"), ("sf0.1", "2025-12-01")])
def test_errors_stay_below_those_of_last_year(spark, data_dir, scale, month):
    rows = demand_forecast(RetailTables(spark, f"{data_dir}/{scale}"), dt.date.fromisoformat(month))
    ours, last_year = rows.agg(F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))),
                               F.sum(F.abs(F.col("last_year_units") - F.col("actual_units")))).first()
    assert ours <= last_year
