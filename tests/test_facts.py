"""Facts and audits on small hand-built tables: each row stands for one clause."""

from builders import bundle, d, line, money, movement, order, product, shopper, store, ts
from shelfwise.operators import finance, quality, supply, warehouse
from shelfwise.operators.warehouse import Warehouse


def _purchases(spark):
    po = lambda i, supplier, when="2024-02-01", due="2024-02-10": dict(
        purchase_order_id=i, supplier_id=supplier, store_id=1, order_date=d(when), expected_delivery_date=d(due), po_status="Closed")
    po_line = lambda i, order_id, product_id, units: dict(po_line_id=i, purchase_order_id=order_id, product_id=product_id, quantity_ordered=units, unit_cost=money(2))
    receipt = lambda i, shipment, line_id, when, units: dict(
        shipment_line_id=i, shipment_id=shipment, po_line_id=line_id, actual_arrival_date=ts(when), quantity_received=units)
    return bundle(
        spark, product=[product(1)], stock_supplier=[dict(supplier_id=1, supplier_name="North", email="n@x.example")],
        purchase_order=[po(1, 1), po(2, 99), po(3, 1, "2026-01-05", "2026-01-02")],
        purchase_order_line=[po_line(1, 1, 1, 10), po_line(2, 2, 1, 5), po_line(3, 3, 1, 4), po_line(4, 1, 777, 3), po_line(5, 888, 1, 3)],
        goods_receipt=[receipt(1, 50, 1, "2024-02-09 23:00:00", 6), receipt(2, 51, 1, "2024-02-18 01:00:00", 4),  # one line, two shipments
                       receipt(3, 52, 2, "2024-02-10 10:00:00", 5),  # unknown supplier
                       receipt(4, 53, 3, "2026-01-02 10:00:00", 4),  # after the calendar, before its order
                       receipt(5, 54, 4, "2024-02-10 10:00:00", 3), receipt(6, 54, 5, "2024-02-10 10:00:00", 3), receipt(7, 54, 999, "2024-02-10 10:00:00", 3)])


def test_purchasing_facts_keep_or_drop_unknown_keys(spark):
    silver = _purchases(spark)
    strict = {tuple(r) for r in warehouse.fct_purchasing(silver).collect()}
    assert strict == {(1, 1, 1, 20240209, 10, 6, 8), (2, 1, 1, 20240218, 10, 4, 17)}
    lenient = {tuple(r) for r in warehouse.fct_purchasing_lenient(silver).collect()}
    assert lenient == strict | {(3, 1, 0, 20240210, 5, 5, 9), (4, 1, 1, 0, 4, 4, -3)}


def test_shipment_delays_compare_days_and_repeat_ordered_units(spark):
    rows = {tuple(r) for r in supply.shipment_delays(_purchases(spark)).collect()}
    # Shipment 50 is a day early but short; 53 came in full on its day; order 2 has no supplier.
    assert rows == {("North", 50, 1, -1, 10, 6, 4, "On Time"), ("North", 51, 1, 8, 10, 4, 6, "Critical Delay")}


def _sales(spark):
    return bundle(
        spark, product=[product(1, cost=4), product(2)], retail_store=[store(1)], shopper=[shopper(1)],
        sales_order=[order(1), order(2, cid=9), order(3, sid=9), order(4, when=None), order(5, when="2026-01-01 00:00:00"),
                     order(6, when="2025-12-31 23:59:59", status="Cancelled"), order(7, when="2019-12-31 23:59:59")],
        sales_order_line=[line(1, 1, 1, 3, discount=1), line(1, 1, 1, 3, discount=1), line(2, 1, 99), line(3, 99, 1), line(10, 2, 1), line(11, 3, 1),
                          line(12, 4, 1), line(13, 5, 1), line(14, 6, 2, 2), line(15, 7, 1)],
        customer_return=[dict(return_id=i, sales_order_line_id=1, return_date=None, return_quantity=1) for i in (1, 2)],
        inventory_transaction=[movement(1, 1, 1, -3), movement(1, 1, 1, -3), movement(2, 1, 1, 10, when="2025-12-01 00:00:00"), movement(3, 77, 1, 5), movement(4, 1, 77, 5)])


def test_sales_fact_keeps_lines_with_all_parents_in_the_calendar(spark):
    rows = {tuple(r) for r in warehouse.fct_sales(_sales(spark)).collect()}
    assert rows == {(1, 1, 1, 1, 1, 20240110, 3, money(10), money(4), money(1), 2), (14, 6, 2, 1, 1, 20251231, 2, money(10), money(6), None, 0)}


def test_executive_figures_of_a_period(spark):
    gold = Warehouse(_sales(spark))
    figures = lambda **period: [r.value for r in finance.executive_kpis(gold, **period).orderBy("metric").collect()]
    assert figures() == [50.0, 24.0, 26.0, 7.0, None]
    assert figures(end=d("2024-12-31")) == [30.0, 12.0, 18.0, -3.0, None]
    assert figures(start=d("2025-01-01")) == [20.0, 12.0, 8.0, 7.0, None]  # stock counts all movements up to the end


def test_payments_are_held_against_what_is_due(spark):
    pay = lambda i, oid, value, status="Success": (i, oid, money(value), status)
    payments = spark.createDataFrame(
        [pay(1, 1, 20), pay(2, 1, 10), pay(3, 2, 10), pay(4, 2, 10, "Failed"), pay(5, 3, 5), pay(6, 99, 7), pay(7, 4, 9, "success"), pay(8, 5, 10), pay(9, 5, 10)],
        "payment_id bigint, sales_order_id bigint, payment_amount decimal(18,2), payment_status string")
    silver = bundle(spark, sales_order=[order(1), order(2), order(3, status="Cancelled"), order(4), order(5), order(6)],
                    sales_order_line=[line(1, 1, 1, 3, discount=2), line(1, 1, 1, 3, discount=2), line(2, 2, 1, 2), line(3, 3, 1), line(4, 4, 1), line(5, 5, 1), line(6, 77, 1)])
    rows = {r.sales_order_id: tuple(r)[1:] for r in quality.payment_reconciliation(silver, payments).collect()}
    assert rows == {2: ("Completed", money(20), money(10), money(-10), 1, 1), 3: ("Cancelled", money(0), money(5), money(5), 1, 0),
                    4: ("Completed", money(10), money(0), money(-10), 0, 0), 5: ("Completed", money(10), money(20), money(10), 2, 0),
                    77: (None, money(10), money(0), money(-10), 0, 0), 99: (None, money(0), money(7), money(7), 1, 0)}


def test_every_document_has_one_right_movement(spark):
    moved = lambda i, change, **names: {**movement(i, 1, 1, change), **names}
    silver = bundle(
        spark, sales_order=[order(1), order(2, status="Cancelled")],
        sales_order_line=[line(1, 1, 1, 3), line(2, 1, 1, 2), line(3, 1, 1, 1), line(4, 2, 1), line(5, 9, 1), line(6, 1, 1, 0)],
        goods_receipt=[dict(shipment_line_id=1, quantity_received=5), dict(shipment_line_id=2, quantity_received=5)],
        customer_return=[dict(return_id=1, return_quantity=1)],
        inventory_transaction=[moved(1, -3, reference_sales_line_id=1), moved(1, -3, reference_sales_line_id=1), moved(2, 2, reference_sales_line_id=2),
                               moved(3, 5, reference_shipment_line_id=1), moved(4, 1, reference_return_id=1), moved(5, 1, reference_return_id=1)])
    rows = {tuple(r) for r in quality.ledger_lineage_audit(silver).collect()}
    assert rows == {("sale", 2, -2, 1, 2, "wrong quantity"), ("sale", 3, -1, 0, 0, "missing"), ("sale", 6, 0, 0, 0, "missing"),
                    ("receipt", 2, 5, 0, 0, "missing"), ("return", 1, 1, 2, 2, "repeated")}
