"""Operational flows: stock merges, purchase orders, receipts, payments and ledger
postings, each written as a set-based job over all stores and orders at once.

Every function returns the rows a flow would append or rewrite; the jobs in
``shelfwise.plans`` write them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.measures import TOTAL, amount, ts
from shelfwise.sources.raw import RetailTables


def inventory_merge(snapshot: DataFrame, movements: DataFrame, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Apply a batch of movements to a stock snapshot.

    Movements are summed per (product, store) first (partial sums map-side), then
    meet the snapshot in one full outer join: existing pairs add the sum, new
    pairs are inserted, touched pairs get ``last_updated = as_of`` even when the
    sum is 0. Nothing is capped; balances may go negative. Applying a ledger in
    any split of batches, one after another, gives the same balances.
    """
    sums = movements.groupBy("product_id", "store_id").agg(
        F.sum("quantity_change").alias("delta"), F.lit(True).alias("_moved")
    )
    snap = snapshot.select("product_id", "store_id", "quantity_on_hand", "last_updated")
    return snap.join(sums, ["product_id", "store_id"], "full").select(
        "product_id", "store_id",
        (F.coalesce(F.col("quantity_on_hand").cast("bigint"), F.lit(0))
         + F.coalesce(F.col("delta").cast("bigint"), F.lit(0))).alias("quantity_on_hand"),
        F.when(F.col("_moved"), ts(as_of)).otherwise(F.col("last_updated")).alias("last_updated"),
    )


#: Store and product pairs that one bucket of opening orders holds, and the fewest buckets.
PAIRS_PER_BUCKET, LEAST_BUCKETS = 1_000_000, 256


def _new_po_lines(rows: DataFrame, order_date: dt.date, expected_date: dt.date, qty: int,
                  supplier_id: int) -> DataFrame:
    return rows.select(
        "store_id", "product_id",
        F.lit(supplier_id).cast("bigint").alias("supplier_id"),
        F.lit(order_date).alias("order_date"),
        F.lit(expected_date).alias("expected_delivery_date"),
        F.lit("Closed").alias("po_status"),
        F.lit(qty).cast("int").alias("quantity_ordered"),
        F.col("standard_cost").alias("unit_cost"),
    )


def opening_stock_orders(silver: RetailTables, order_date: dt.date = dt.date(2022, 12, 15),
                         expected_date: dt.date = dt.date(2022, 12, 30), qty: int = 50,
                         supplier_id: int = 1, buckets: int | None = None) -> DataFrame:
    """One opening PO line for every (store, product), at standard cost.

    The result is every store times every product by definition. It is built as
    an equi-join on product buckets: each product falls in one of ``buckets``
    buckets by its id, each store row is repeated once per bucket, and the join
    pairs them bucket by bucket. Unless given, the number of buckets follows the
    pairs, ``PAIRS_PER_BUCKET`` in each, so a slice stays small at any size.
    """
    if buckets is None:
        rows = lambda table: silver.table(table).agg(F.count(F.lit(1))).scalar()
        wanted = F.greatest(F.lit(LEAST_BUCKETS), F.ceil(rows("retail_store") * rows("product") / PAIRS_PER_BUCKET))
    else:
        wanted = F.lit(buckets)
    stores = silver.retail_store.select("store_id", F.explode(F.sequence(F.lit(0).cast("bigint"), wanted - 1)).alias("_bucket"))
    products = silver.product.select(
        "product_id", "standard_cost", F.pmod(F.xxhash64("product_id"), wanted).alias("_bucket")
    )
    pairs = products.join(stores, "_bucket").drop("_bucket")
    return _new_po_lines(pairs, order_date, expected_date, qty, supplier_id)


def sellable_assortment(silver: RetailTables) -> DataFrame:
    """Snapshot rows with stock on hand, with the product's list price (discontinued stay)."""
    return (
        silver.inventory_balance.filter(F.col("quantity_on_hand") > 0)
        .join(silver.product.select("product_id", "unit_price"), "product_id")
        .select("store_id", "product_id", "quantity_on_hand", "unit_price")
    )


def prune_empty_orders(silver: RetailTables) -> tuple[DataFrame, DataFrame]:
    """Split order headers into (kept, removed): removed headers have no line."""
    lines = silver.sales_order_line.select("sales_order_id")
    kept = silver.sales_order.join(lines, "sales_order_id", "left_semi")
    removed = silver.sales_order.join(lines, "sales_order_id", "left_anti").select(
        "sales_order_id", "store_id", "order_date", "order_status"
    )
    return kept, removed


def order_payments(silver: RetailTables, method: str = "Credit Card") -> DataFrame:
    """One successful payment per order with lines, for its gross line total."""
    totals = silver.sales_order_line.groupBy("sales_order_id").agg(F.sum(amount()).cast(TOTAL).alias("amount"))
    return totals.join(silver.sales_order.select("sales_order_id", "order_date"), "sales_order_id").select(
        "sales_order_id",
        F.col("order_date").alias("payment_date"),
        F.lit(method).alias("payment_method"),
        F.col("amount").alias("payment_amount"),
        F.lit("Success").alias("payment_status"),
    )


def post_sales_to_ledger(silver: RetailTables) -> DataFrame:
    """One Sale movement of -quantity per distinct line of an existing order."""
    orders = silver.sales_order.select("sales_order_id", "store_id", "order_date")
    return silver.sales_order_line.join(orders, "sales_order_id").select(
        F.col("sales_order_line_id").alias("reference_sales_line_id"),
        "product_id", "store_id",
        F.col("order_date").alias("transaction_date"),
        F.lit("Sale").alias("transaction_type"),
        (-F.col("quantity")).cast("int").alias("quantity_change"),
    )


def replenishment_orders(silver: RetailTables, as_of: dt.date = dt.date(2026, 1, 1), reorder_below: int = 5,
                         qty: int = 20, lead_days: int = 7, supplier_id: int = 1) -> DataFrame:
    """Reorder ``qty`` units of every product a store holds fewer than ``reorder_below`` of."""
    low = silver.inventory_balance.filter(F.col("quantity_on_hand") < reorder_below).select("store_id", "product_id")
    rows = low.join(silver.product.select("product_id", "standard_cost"), "product_id")
    return _new_po_lines(rows, as_of, as_of + dt.timedelta(days=lead_days), qty, supplier_id)


def receive_purchase_orders(lines: DataFrame, carrier: str = "Restock Express") -> DataFrame:
    """Receive PO lines in full at midnight of their expected date."""
    return lines.select(
        "store_id", "product_id",
        F.lit(carrier).alias("carrier_name"),
        F.to_timestamp_ntz(F.col("expected_delivery_date").cast("string")).alias("actual_arrival_date"),
        F.col("quantity_ordered").alias("quantity_received"),
    )


def post_receipts_to_ledger(silver: RetailTables) -> DataFrame:
    """One Restock movement of +received quantity per receipt of an existing PO line and PO."""
    po_line = silver.purchase_order_line.select("po_line_id", "purchase_order_id", "product_id")
    po = silver.purchase_order.select("purchase_order_id", "store_id")
    return (
        silver.goods_receipt.select("shipment_line_id", "po_line_id", "actual_arrival_date", "quantity_received")
        .join(po_line, "po_line_id")
        .join(po, "purchase_order_id")
        .select(
            F.col("shipment_line_id").alias("reference_shipment_line_id"),
            "product_id", "store_id",
            F.col("actual_arrival_date").alias("transaction_date"),
            F.lit("Restock").alias("transaction_type"),
            F.col("quantity_received").alias("quantity_change"),
        )
    )
