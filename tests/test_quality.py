import datetime as dt

from builders import bundle, line, money, order, product, shopper, store
from shelfwise.operators import quality
from shelfwise.plans import jobs


def test_quarantine_rules_fire_and_nulls_pass(spark):
    silver = bundle(
        spark,
        retail_store=[store(1, store_type="online "), store(2, name="x" * 101), store(3)],
        shopper=[
            dict(customer_id=1, first_name=None, last_name="L" * 51, email="e", gender="XY"),
            dict(customer_id=2, first_name="A", last_name="B", email="e", gender=None, date_of_birth=dt.date(2000, 1, 1)),
        ],
        product=[product(1, price=-1, cost=-1, category_id=None), product(2)],
        sales_order=[order(1, status="Pending"), order(2)],
        sales_order_line=[line(1, 1, 1, qty=0, price=-1, discount=-1), line(2, 1, 1), line(2, 1, 1)],
        purchase_order=[dict(purchase_order_id=1, supplier_id=1, store_id=1, order_date=dt.date(2024, 2, 1),
                             expected_delivery_date=dt.date(2024, 1, 1), po_status="closed")],
        inventory_transaction=[dict(transaction_id=1, product_id=1, store_id=1, transaction_type="sale",
                                    quantity_change=-1)],
    )
    rows = {(r.table_name, r.row_id): r.rules for r in quality.silver_quarantine(silver).collect()}
    assert rows[("retail_store", 1)] == ["store_type_enum"]
    assert rows[("retail_store", 2)] == ["store_name_length"]
    assert rows[("shopper", 1)] == ["date_of_birth_required", "first_name_required", "gender_length",
                                    "last_name_length"]
    assert ("shopper", 2) not in rows
    assert rows[("product", 1)] == ["category_id_required", "standard_cost_range", "unit_price_range"]
    assert rows[("sales_order", 1)] == ["order_status_enum"]
    assert rows[("sales_order_line", 1)] == ["discount_amount_range", "quantity_range", "unit_price_range"]
    assert ("sales_order_line", 2) not in rows
    assert rows[("purchase_order", 1)] == ["delivery_after_order", "po_status_enum"]
    assert rows[("inventory_transaction", 1)] == ["transaction_type_enum"]


def test_unique_and_foreign_key_audits_find_planted_faults(spark):
    silver = bundle(
        spark,
        shopper=[shopper(1, email="a@x"), shopper(2, email="a@x"), shopper(3, email="A@x")],
        product=[product(1, sku="S"), product(2, sku="S"), product(3, sku="S")],
        sales_order=[order(1, cid=1), order(2, cid=9), order(3, cid=9)],
        sales_order_line=[line(1, 1, 1), line(1, 1, 1), line(2, 7, 5)],
    )
    keys = {(r.table_name, r.key_columns): r for r in quality.unique_key_audit(silver).collect()}
    assert len(keys) == 15
    assert (keys[("shopper", "email")].duplicated_values, keys[("shopper", "email")].surplus_rows) == (1, 1)
    assert (keys[("product", "sku")].duplicated_values, keys[("product", "sku")].surplus_rows) == (1, 2)
    assert keys[("sales_order_line", "sales_order_line_id")].surplus_rows == 1
    assert keys[("retail_store", "store_id")].surplus_rows == 0
    fks = {(r.child_table, r.child_column): r.orphan_rows for r in quality.foreign_key_audit(silver).collect()}
    assert fks[("sales_order", "customer_id")] == 2
    assert fks[("sales_order_line", "sales_order_id")] == 1
    assert fks[("sales_order_line", "product_id")] == 1
    assert fks[("sales_order", "store_id")] == 3


def test_silver_load_partitions_distinct_rows(spark, small_dir):
    report = {r.table_name: r for r in jobs.silver_load(spark, small_dir).collect()}
    assert len(report) == 12
    quarantine = jobs.silver_quarantine(spark, small_dir)
    per_table = {r.table_name: r["count"] for r in quarantine.groupBy("table_name").count().collect()}
    for name, r in report.items():
        distinct = spark.read.parquet(f"{small_dir}/{name}.parquet").distinct().count()
        assert r.rows_loaded + r.rows_quarantined == distinct
        assert r.rows_read - r.duplicates_dropped == distinct
        assert r.rows_quarantined == per_table.get(name, 0)
    assert report["sales_order_line"].duplicates_dropped > 0


def test_column_audit_reports_types_and_lengths(spark, small_dir):
    rows = {(r.table_name, r.column_name): r for r in jobs.column_contract_audit(spark, small_dir).collect()}
    assert rows[("product", "unit_price")].data_type == "decimal(18,2)"
    assert rows[("product", "unit_price")].max_length is None
    name = rows[("product", "product_name")]
    assert name.declared_max_length == 100 and name.max_length >= 1
    assert rows[("sales_order", "order_date")].null_count >= 0
    assert rows[("shopper", "email")].over_limit is not None
    assert rows[("shopper", "state")].over_limit is None


def test_gold_validation_flags_dropped_lines(spark):
    silver = bundle(
        spark,
        product=[product(1)], retail_store=[store(1)], shopper=[shopper(1)],
        sales_order=[order(1), order(2, when="2019-01-01 00:00:00")],
        sales_order_line=[line(1, 1, 1, 2, money(3)), line(2, 2, 1, 1, 4)],
    )
    from shelfwise.operators.warehouse import Warehouse

    rows = {r.check_name: r for r in quality.gold_validation_suite(silver, Warehouse(silver)).collect()}
    assert rows["sales_rows"].status == "MISMATCH" and rows["sales_rows"].gold_value == 1
    assert rows["revenue"].source_value == money(10) and rows["revenue"].gold_value == money(6)
    assert rows["orphan_sales_products"].status == "MATCH"
    assert rows["product_rows"].status == "MATCH"
