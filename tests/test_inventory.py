import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import bundle, line, movement, order, product, store
from shelfwise.operators import inventory, operations, supply
from shelfwise.operators.warehouse import Warehouse


def test_stock_health_statuses(spark):
    snapshot = [
        dict(inventory_id=i, product_id=p, store_id=1, quantity_on_hand=q)
        for i, (p, q) in enumerate([(1, -5), (2, 0), (3, 20), (4, 100), (5, 5000), (6, 400), (7, 200), (8, 500), (9, 10)])
    ]
    orders = [order(1, when="2025-12-20 10:00:00"), order(2, when="2025-11-01 10:00:00")]
    lines = [
        line(1, 1, 3, qty=300),  # 20 on hand at 10/day: 2 days
        line(2, 1, 4, qty=3),  # 100 on hand, low quantity
        line(3, 1, 5, qty=3),  # 5000 at 0.1/day: dead stock
        line(4, 1, 7, qty=30),  # 200 at 1/day: healthy
        line(5, 2, 6, qty=30),  # sold before the window: no rate
        line(6, 1, 8, qty=5), line(7, 1, 8, qty=-5),  # net zero units: rate 0
        line(8, 1, 9, qty=-7),  # more given back than sold: a cover of -42.9 days, cut to -42
    ]
    silver = bundle(spark, inventory_balance=snapshot, sales_order=orders, sales_order_line=lines)
    rows = {r.product_id: r for r in inventory.stock_health(silver).collect()}
    assert rows[1].status == "DATA ERROR (Negative Stock)" and rows[1].days_to_stockout == 0
    assert rows[2].status == "OUT OF STOCK" and rows[2].days_to_stockout == 999
    assert rows[3].status == "CRITICAL (High Velocity)" and rows[3].days_to_stockout == 2
    assert rows[4].status == "Restock Needed (Low Qty)"
    assert rows[5].status == "Dead Stock (> 1 Year)"
    assert rows[6].status == "Healthy" and rows[6].daily_rate == 0.0 and rows[6].days_to_stockout == 999
    assert rows[7].status == "Healthy" and rows[7].days_to_stockout == 200
    assert rows[8].status == "Dead Stock (> 1 Year)" and rows[8].daily_rate == 0.0 and rows[8].days_to_stockout == 999
    assert rows[9].status == "CRITICAL (High Velocity)" and rows[9].days_to_stockout == -42


def test_low_stock_totals_equal_their_details(spark, small_dir):
    from shelfwise.plans import jobs

    all_stores = jobs.low_stock_all_stores_totals(spark, small_dir).collect()
    detail = [r for r in all_stores if r.level == "detail"]
    total = [r for r in all_stores if r.level == "total"]
    assert len(total) == 1 and total[0].current_stock == sum(r.current_stock for r in detail)
    for s in {r.store_name for r in detail}:
        sub = [r for r in all_stores if r.level == "store" and r.store_name == s]
        assert sub[0].current_stock == sum(r.current_stock for r in detail if r.store_name == s)
    assert all(r.stock_status is None for r in all_stores if r.level != "detail")
    one = jobs.low_stock_store_totals(spark, small_dir).collect()
    d1 = [r for r in one if r.level == "detail"]
    for c in {r.category_name for r in d1}:
        cat = [r for r in one if r.level == "category" and r.category_name == c]
        assert len(cat) == 1 and cat[0].current_stock == sum(r.current_stock for r in d1 if r.category_name == c)


def test_low_stock_bands_on_both_sides(spark):
    stocks = {1: 0, 2: 1, 3: 100, 4: 101, 5: 149, 6: 150}
    silver = bundle(
        spark,
        product=[product(p) for p in stocks],
        retail_store=[store(1, "Web Shop")],
        inventory_transaction=[movement(p, p, 1, q, "Restock") for p, q in stocks.items()],
    )
    rows = {r.product_name: r.stock_status for r in inventory.low_stock_store(Warehouse(silver)).collect()}
    assert rows == {"P1": "Critical - Out of Stock", "P2": "Urgent Reorder", "P3": "Urgent Reorder",
                    "P4": "Low Stock", "P5": "Low Stock"}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 4))
def test_inventory_merge_in_batches_equals_one_batch(spark, seed, parts):
    rng = random.Random(seed)
    ledger = [movement(t, rng.randint(1, 3), rng.randint(1, 2), rng.randint(-5, 5), rng.choice(["Sale", "x"]))
              for t in range(1, 25)]
    snapshot = [dict(inventory_id=1, product_id=1, store_id=1, quantity_on_hand=7)]
    silver = bundle(spark, inventory_balance=snapshot, inventory_transaction=ledger)
    whole = {(r.product_id, r.store_id): r.quantity_on_hand for r in
             operations.inventory_merge(silver.inventory_balance, silver.inventory_transaction).collect()}
    cuts = sorted(rng.sample(range(1, 24), parts - 1))
    state = silver.inventory_balance
    for lo, hi in zip([0] + cuts, cuts + [24]):
        batch = silver.inventory_transaction.filter(F.col("transaction_id").between(lo + 1, hi))
        state = operations.inventory_merge(state, batch)
    stepwise = {(r.product_id, r.store_id): r.quantity_on_hand for r in state.collect()}
    assert stepwise == whole


def test_supplier_tiers_truncate_the_mean(spark):
    def receipts(sid, leads, first_id):
        return [dict(shipment_line_id=first_id + i, shipment_id=first_id + i, po_line_id=first_id + i,
                     actual_arrival_date=__import__("datetime").datetime(2024, 1, 1) +
                     __import__("datetime").timedelta(days=lead), quantity_received=1)
                for i, lead in enumerate(leads)]

    import datetime as dt

    groups = {1: [15, 16], 2: [7, 8], 3: [5], 4: [7, 7, 8]}  # means 15.5, 7.5, 5, 7.33
    goods, po_lines, pos = [], [], []
    next_id = 1
    for sid, leads in groups.items():
        goods += receipts(sid, leads, next_id)
        for i, _ in enumerate(leads):
            po_lines.append(dict(po_line_id=next_id + i, purchase_order_id=next_id + i, product_id=1,
                                 quantity_ordered=1))
            pos.append(dict(purchase_order_id=next_id + i, supplier_id=sid, store_id=1, order_date=dt.date(2024, 1, 1),
                            expected_delivery_date=dt.date(2024, 1, 2), po_status="Closed"))
        next_id += len(leads)
    silver = bundle(spark, product=[product(1)],
                    stock_supplier=[dict(supplier_id=s, supplier_name=f"S{s}", email="e") for s in groups],
                    goods_receipt=goods, purchase_order_line=po_lines, purchase_order=pos)
    rows = {r.supplier_name: r for r in supply.supplier_tiers(Warehouse(silver)).collect()}
    assert rows["S1"].mean_lead_days == 15 and rows["S1"].tier == "Standard"
    assert rows["S2"].mean_lead_days == 7 and rows["S2"].tier == "Elite"
    assert rows["S3"].lead_stddev is None and rows["S3"].tier == "Standard"
    assert rows["S4"].tier == "Elite"
