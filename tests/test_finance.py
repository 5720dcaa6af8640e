import datetime as dt
from decimal import Decimal

from builders import bundle, line, movement, order, product, store, shopper
from shelfwise.operators import finance
from shelfwise.operators.present import report_format
from shelfwise.operators.warehouse import Warehouse


def test_annual_profit_counts_completed_distinct_lines(spark):
    silver = bundle(
        spark,
        product=[product(1, price=10, cost=6), product(2, price=5, cost=5)],
        sales_order=[
            order(1, when="2024-03-01 09:00:00"),
            order(2, when="2024-07-01 09:00:00", status="completed"),  # mis-cased: not Completed
            order(3, when=None),  # no date
            order(4, when="2025-01-01 00:00:00"),
            order(5, when="2023-05-05 05:05:05"),
        ],
        sales_order_line=[
            line(1, 1, 1, qty=2, price=10),
            line(1, 1, 1, qty=2, price=10),  # replayed copy
            line(2, 1, 2, qty=1, price=5),
            line(3, 2, 1, qty=9, price=10),
            line(4, 3, 1, qty=9, price=10),
            line(5, 4, 9, qty=1, price=10),  # unknown product drops out
            line(6, 5, 2, qty=0, price=0),
        ],
    )
    rows = {r.year: r for r in finance.annual_profit(silver).collect()}
    assert set(rows) == {2023, 2024}
    assert rows[2024].orders == 1 and rows[2024].units == 3
    assert rows[2024].revenue == Decimal("25.00") and rows[2024].cogs == Decimal("17.00")
    assert rows[2024].profit == Decimal("8.00")
    assert abs(rows[2024].margin - 8 / 25) < 1e-12
    assert rows[2023].revenue == 0 and rows[2023].margin is None


def test_quarterly_yoy_lags_four_rows_not_four_quarters(spark):
    orders, lines = [], []
    quarters = ["2023-01-15", "2023-04-15", "2023-07-15", "2023-10-15", "2024-04-15"]  # 2024 Q1 missing
    for i, day in enumerate(quarters, start=1):
        orders.append(order(i, when=f"{day} 10:00:00"))
        lines.append(line(i, i, 1, qty=1, price=10 * i))
    silver = bundle(spark, product=[product(1, cost=1)], sales_order=orders, sales_order_line=lines)
    rows = finance.quarterly_yoy(silver).collect()
    last = rows[-1]
    assert (last.year, last.quarter) == (2024, 2)
    assert last.prior_revenue == Decimal("10.00")  # four rows back is 2023 Q1
    assert abs(last.growth - 4.0) < 1e-12
    assert rows[3].ytd_revenue == Decimal("100.00")
    assert all(r.prior_revenue is None for r in rows[:4])


def test_monthly_closing_stock_carries_forward_and_counts_history(spark):
    silver = bundle(
        spark,
        product=[product(1, cost=2)],
        retail_store=[store(1)],
        inventory_transaction=[
            movement(1, 1, 1, 10, "Restock", "2022-06-10 00:00:00"),
            movement(2, 1, 1, -3, "Sale", "2023-02-10 00:00:00"),
        ],
    )
    rows = finance.monthly_closing_stock(Warehouse(silver), start=dt.date(2023, 1, 1)).collect()
    values = {r.month_start: r.stock_value for r in rows}
    assert values[dt.date(2023, 1, 1)] == Decimal("20.00")
    assert values[dt.date(2023, 2, 1)] == Decimal("14.00")
    assert values[dt.date(2025, 12, 1)] == Decimal("14.00")
    early = finance.monthly_closing_stock(Warehouse(silver), start=dt.date(2020, 1, 1)).collect()
    assert early[0].stock_value is None


def test_store_revenue_share_merges_same_named_stores(spark):
    silver = bundle(
        spark,
        product=[product(1)],
        retail_store=[store(1, "A", city="X"), store(2, "A", city="X"), store(3, "B", city="Y")],
        shopper=[shopper(1)],
        sales_order=[order(1, sid=1), order(2, sid=2), order(3, sid=3)],
        sales_order_line=[line(1, 1, 1, 1, 1), line(2, 2, 1, 1, 1), line(3, 3, 1, 1, 1)],
    )
    rows = {r.store_name: r for r in finance.store_revenue_share(Warehouse(silver)).collect()}
    assert rows["A"].share == Decimal("66.67") and rows["B"].share == Decimal("33.33")


def test_report_format_examples(spark):
    df = spark.createDataFrame(
        [(1, Decimal("-1234.50"), Decimal("2.345"), 0.125), (2, None, Decimal("1234567.005"), None)],
        "year int, revenue decimal(18,3), cogs decimal(18,3), margin double",
    )
    rows = report_format(df, {"revenue": "C2", "cogs": "C", "margin": "P2"}, keep=("year",)).orderBy("year").collect()
    assert rows[0].revenue_text == "-$1,234.50"
    assert rows[0].cogs_text == "$2.35"
    assert rows[0].margin_text == "12.50%"
    assert rows[1].revenue_text is None and rows[1].margin_text is None
    assert rows[1].cogs_text == "$1,234,567.01"


def test_number_and_whole_formats(spark):
    from pyspark.sql import functions as F

    from shelfwise.functions.formats import format_text

    df = spark.createDataFrame([(Decimal("1234.5"), -0.0449)], "x decimal(18,2), p double")
    row = df.select(
        format_text(F.col("x"), "N0").alias("n0"), format_text(F.col("x"), "N1").alias("n1"),
        format_text(F.col("x"), "C0").alias("c0"), format_text(F.col("p"), "P1").alias("p1"),
        format_text(F.col("p"), "P0").alias("p0"),
    ).first()
    assert (row.n0, row.n1, row.c0, row.p1, row.p0) == ("1,235", "1,234.5", "$1,235", "-4.5%", "-4%")


def test_yoy_matrix_filters_and_calendar_alignment(spark):
    from shelfwise.operators.insights import customer_kpis, yoy_matrix

    silver = bundle(
        spark,
        product=[product(1, brand="A"), product(2, brand="B")],
        retail_store=[store(1, "North"), store(2, "South")],
        shopper=[shopper(1)],
        sales_order=[order(1, sid=1, when="2023-03-05 00:00:00"), order(2, sid=1, when="2024-03-07 00:00:00"),
                     order(3, sid=2, when="2024-03-09 00:00:00")],
        sales_order_line=[line(1, 1, 1, 1, 10), line(2, 2, 1, 1, 15), line(3, 3, 2, 1, 100)],
    )
    gold = Warehouse(silver)
    rows = {(r.year, r.month): r for r in yoy_matrix(gold, store="North").collect()}
    assert rows[(2024, 3)].prior_year_revenue == Decimal("10.00") and abs(rows[(2024, 3)].growth - 0.5) < 1e-12
    assert {(r.year, r.month): r.revenue for r in yoy_matrix(gold, brand="B").collect()} == {
        (2024, 3): Decimal("100.00")
    }
    kpis = customer_kpis(gold, start=dt.date(2024, 1, 1), end=dt.date(2024, 12, 31)).first()
    assert abs(kpis.avg_order_value - 57.5) < 1e-12
    none = customer_kpis(gold, start=dt.date(2024, 1, 1), end=dt.date(2024, 12, 31), state="nowhere").first()
    assert none.avg_order_value is None and none.vip_customers == 0


def test_store_stock_value_carries_forward_per_store(spark):
    silver = bundle(
        spark,
        product=[product(1, cost=2)],
        retail_store=[store(1), store(2)],
        shopper=[shopper(1)],
        inventory_transaction=[
            movement(1, 1, 1, 10, "Restock", "2022-06-10 00:00:00"),
            movement(2, 1, 2, 5, "Restock", "2023-03-10 00:00:00"),
        ],
        sales_order=[order(1, sid=1, when="2023-01-20 00:00:00")],
        sales_order_line=[line(1, 1, 1, qty=3, price=10)],
    )
    gold = Warehouse(silver)
    rows = {(r.store_id, r.month_start): r.stock_value for r in finance.stock_value_by_store(gold).collect()}
    assert rows[(1, dt.date(2023, 1, 1))] == Decimal("20.00") and rows[(1, dt.date(2025, 12, 1))] == Decimal("20.00")
    assert rows[(2, dt.date(2023, 2, 1))] is None and rows[(2, dt.date(2023, 3, 1))] == Decimal("10.00")
    turnover = {(r.store_id, r.month_start): r for r in finance.store_stock_turnover(gold).collect()}
    jan = turnover[(1, dt.date(2023, 1, 1))]
    assert jan.cogs == Decimal("6.00") and abs(jan.turnover - 0.3) < 1e-12
    assert turnover[(2, dt.date(2023, 1, 1))].turnover == 0.0
