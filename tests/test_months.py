"""The sales fact published by month, on a small hand-built shop."""

import datetime as dt

from builders import bundle, line, order, product, shopper, store
from shelfwise.operators.warehouse import fct_sales
from shelfwise.plans.months import MonthlySales
from shelfwise.sources.raw import RetailTables
from shelfwise.sources.schemas import RAW_TABLES


def _shop(spark, **more):
    tables = dict(
        product=[product(1), product(2)], retail_store=[store(1)], shopper=[shopper(1)],
        sales_order=[order(1), order(2, when="2024-02-03 10:00:00"), order(3, when=None), order(4, when="2031-01-01 10:00:00"), order(5, cid=9)],
        sales_order_line=[line(1, 1, 1, 3), line(1, 1, 1, 3), line(2, 2, 1, discount=1), line(3, 3, 1), line(4, 4, 1), line(5, 5, 1), line(6, 77, 1), line(7, 2, 77)],
        customer_return=[dict(return_id=i, sales_order_line_id=1, return_date=None, return_quantity=1) for i in (1, 2)])
    return bundle(spark, **{name: rows + more.get(name, []) for name, rows in tables.items()})


def _report(rows):
    return {r.month: tuple(r)[1:] for r in rows.collect()}


def test_refresh_reports_and_stores_only_what_changed(spark, tmp_path):
    sales, january, february, march = MonthlySales(spark, str(tmp_path)), dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    assert _report(sales.refresh(bundle(spark))) == {} and sales.published() == {}
    assert _report(sales.refresh(_shop(spark))) == {january: (0, 1, 0, 2, True), february: (0, 1, 0, 0, True)}
    first = sales.published()
    assert _report(sales.refresh(_shop(spark))) == {january: (1, 1, 2, 2, False), february: (1, 1, 0, 0, False)} and sales.published() == first

    later = _shop(spark, sales_order=[order(8, when="2024-03-31 23:59:59")], sales_order_line=[line(8, 8, 2), line(9, 2, 2)])
    assert _report(sales.refresh(later, ["2024-02", "2024-03"])) == {
        january: (1, 1, 2, 2, False), february: (1, 2, 0, 0, True), march: (0, 1, 0, 0, True)}
    assert sales.published()["2024-01"] == first["2024-01"]
    facts = fct_sales(later)
    assert sorted(map(str, sales.read().select(facts.columns).collect())) == sorted(map(str, facts.collect()))


def test_refresh_reads_the_sales_lines_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    def shop(**more):
        silver = _shop(spark, **more)
        lines = silver.raw("sales_order_line")
        return RetailTables.from_frames(spark, {t: silver.raw(t) for t in RAW_TABLES} | {"sales_order_line": lines.mapInPandas(counted, lines.schema)})

    sales = MonthlySales(spark, str(tmp_path))
    sales.refresh(shop())
    assert read.value == 8
    sales.refresh(shop(sales_order_line=[line(9, 2, 2)]))
    assert read.value == 8 + 9
