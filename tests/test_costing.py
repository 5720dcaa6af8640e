"""Stock and sales at the prices paid for them, against a replay of single units and sales."""

import datetime as dt
import random

import pytest

from builders import bundle, line, money, order, product, ts
from shelfwise.operators import costing
from shelfwise.plans import jobs


def _tables(seed, receipts):
    rng = random.Random(seed)
    stock = [dict(inventory_id=i, store_id=1 + i % 2, product_id=1 + i // 2, quantity_on_hand=rng.choice([-3, 0, 1, 7, 30, 200, 10_000]),
                  last_updated=None) for i in range(40)]
    stock += [{**stock[2], "inventory_id": 90, "quantity_on_hand": 11}, {**stock[2], "inventory_id": 91, "quantity_on_hand": 60}]  # one pair, three rows
    orders = [dict(purchase_order_id=i, store_id=1 + i % 3, supplier_id=1, po_status="Cancelled") for i in range(20)]
    lines = [dict(po_line_id=i, purchase_order_id=rng.randrange(22), product_id=1 + int(20 * rng.random() ** 2), quantity_ordered=5,
                  unit_cost=money(rng.randint(1, 900) / 100)) for i in range(150)]
    times = ["2024-03-01 08:00:00", "2024-03-01 08:00:00", "2024-03-01 23:59:59", "2024-03-02 00:00:00", "2024-05-05 12:00:00", "2023-12-31 09:30:00"]
    arrived = [dict(shipment_line_id=i, shipment_id=i // 3, po_line_id=rng.randrange(155), actual_arrival_date=ts(rng.choice(times)),
                    quantity_received=rng.choice([-1, 0, 1, 2, 5, 9, 40])) for i in range(receipts)]
    rng.shuffle(arrived)
    return dict(inventory_balance=stock, purchase_order=orders, purchase_order_line=lines, goods_receipt=arrived)


def _replay(tables):
    orders = {o["purchase_order_id"]: o["store_id"] for o in tables["purchase_order"]}
    lines = {r["po_line_id"]: r for r in tables["purchase_order_line"]}
    found = {}
    for row in tables["inventory_balance"]:
        if row["quantity_on_hand"] <= 0:
            continue
        units = []
        for g in sorted(tables["goods_receipt"], key=lambda g: (g["actual_arrival_date"], g["shipment_line_id"]), reverse=True):
            line = lines.get(g["po_line_id"])
            if line and line["product_id"] == row["product_id"] and orders.get(line["purchase_order_id"]) == row["store_id"]:
                units += [(line["unit_cost"], g["actual_arrival_date"].date())] * max(0, g["quantity_received"])
        taken = units[: row["quantity_on_hand"]]
        found[row["inventory_id"]] = (row["store_id"], row["product_id"], row["quantity_on_hand"], len(taken), row["quantity_on_hand"] - len(taken),
                                      sum((c for c, _ in taken), money(0)), taken[-1][1] if taken else None)
    return found


@pytest.mark.parametrize("receipts", [0, 30, 900])
def test_fifo_value_equals_a_replay_of_units(spark, receipts):
    tables = _tables(receipts, receipts)
    rows = costing.fifo_stock_value(bundle(spark, **tables)).collect()
    assert {r.inventory_id: tuple(r)[1:] for r in rows} == _replay(tables) and len(rows) == len(_replay(tables))


def _trade(seed):
    """Sales and receipts at few different times, some with missing quantities, prices or times."""
    rng = random.Random(seed)
    times = ["2024-02-29 00:00:00", "2024-02-29 08:00:00", "2024-02-29 23:59:59", "2024-03-01 00:00:00", "2024-03-01 09:00:00", "2024-05-05 12:00:00"]
    orders = [order(i, when=rng.choice([*times, None]), status=rng.choice(["Completed"] * 4 + ["completed"])) for i in range(60)]
    lines = [{**line(i, rng.randrange(62), rng.choice([1, 1, 1, 2, 3, 4, 99]), price=rng.randint(1, 90)), "quantity": rng.choice([1, 2, 3, -1, None])} for i in range(200)]
    bought = [dict(po_line_id=i, product_id=rng.choice([1, 1, 2, 3, 99, None]), unit_cost=rng.choice([money(rng.randint(1, 50)), None])) for i in range(30)]
    arrived = [dict(shipment_line_id=i, po_line_id=rng.randrange(32), quantity_received=rng.choice([0, 1, 5, None]),
                    actual_arrival_date=ts(t) if (t := rng.choice([*times[1:], None])) else None) for i in range(seed)]
    return dict(product=[product(1), product(2, category=None), product(3, cost=7), product(4)], sales_order=orders, sales_order_line=lines + lines[:20],
                purchase_order_line=bought, goods_receipt=arrived)


def _sales_one_by_one(tables):
    products, orders = ({r[key]: r for r in tables[t]} for t, key in (("product", "product_id"), ("sales_order", "sales_order_id")))
    bought = {r["po_line_id"]: r for r in tables["purchase_order_line"]}
    receipts = sorted(((g["actual_arrival_date"] or dt.datetime.min, g["shipment_line_id"], bought[g["po_line_id"]]) for g in tables["goods_receipt"]
                       if (g["quantity_received"] or 0) > 0 and g["po_line_id"] in bought), key=lambda r: r[:2])
    found = {}
    for row in {r["sales_order_line_id"]: r for r in tables["sales_order_line"]}.values():
        sale, item, units = orders.get(row["sales_order_id"]), products.get(row["product_id"]), row["quantity"]
        if not sale or not item or not sale["order_date"] or sale["order_status"] != "Completed" or units is None:
            continue
        day, last = {}, None
        for at, _, price in receipts:  # of a day before the sale's, only the last receipt counts
            if price["product_id"] == row["product_id"] and at <= sale["order_date"]:
                day.setdefault(at.date(), []).append(price["unit_cost"])
        for date, costs in day.items():
            costs = [c for c in costs if c is not None] if date == sale["order_date"].date() else costs
            last = costs[-1] if costs and costs[-1] is not None else last
        sums = found.setdefault((sale["order_date"].date().replace(day=1), item["category_name"]), [0, 0, 0, 0])
        for i, x in enumerate([row["unit_price"], item["standard_cost"], item["standard_cost"] if last is None else last, last is None]):
            sums[i] += units * x
    return {key: (a, b, c, a - c, n) for key, (a, b, c, n) in found.items()}


@pytest.mark.parametrize("receipts", [0, 12, 80])
def test_profit_at_paid_cost_equals_single_sales(spark, receipts):
    tables = _trade(receipts)
    rows = costing.profit_at_paid_cost(bundle(spark, **tables)).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == _sales_one_by_one(tables) and len(rows) == len(_sales_one_by_one(tables))


def test_sales_without_a_quantity_have_no_revenue(spark):
    sold = [{**line(1, 1, 1), "quantity": None}, {**line(2, 1, 2), "quantity": None}]
    bought = dict(purchase_order_line=[dict(po_line_id=1, product_id=1, unit_cost=money(4))],
                  goods_receipt=[dict(shipment_line_id=1, po_line_id=1, quantity_received=1, actual_arrival_date=ts("2023-12-31 10:00:00"))])
    silver = bundle(spark, product=[product(1), product(2, category="Video")], sales_order=[order(1)], sales_order_line=sold, **bought)
    assert {tuple(r)[1:] for r in costing.profit_at_paid_cost(silver).collect()} == {
        ("Audio", None, None, 0, None, 0), ("Video", None, None, None, None, None)}


def test_profit_at_paid_cost_reads_each_table_once(spark, small_dir):
    plan = jobs.profit_at_paid_cost(spark, small_dir)._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 5
