"""Inventory analyses over the stock ledger and the stock snapshot: sales velocity,
stock health, movement flows by type, category, store and product, returns,
shrinkage and the low-stock reports with their subtotals.

Ledger queries first reduce the ledger to one row per (product[, store]) with
per-type sums (a map-side-combined aggregate), and only then join the product and
store tables for names, so the joins see one row per pair rather than one per
movement. Movement types compare exactly: 'sale' is not 'Sale'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.measures import TOTAL, decimal_ratio, ratio, ts
from shelfwise.operators.warehouse import Warehouse
from shelfwise.sources.raw import RetailTables

FLOW_TYPES = {"restocked": "Restock", "sold": "Sale", "returned": "Return", "adjusted": "Adjustment"}


def ledger_flows(ledger: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``: the signed sum of each movement type (NULL when absent), the
    total of all movements and the movement count."""
    sums = [F.sum(F.when(F.col("transaction_type") == kind, F.col("quantity_change"))).alias(f"_{name}")
            for name, kind in FLOW_TYPES.items()]
    return ledger.groupBy(*keys).agg(*sums, F.sum("quantity_change").alias("_all"), F.count(F.lit(1)).alias("_rows"))


def flow_columns(zero_when_absent: bool = True) -> list[Column]:
    """Flow sums from summed per-type partials: restocked, sold (absolute), returned, adjusted."""
    out = []
    for name in FLOW_TYPES:
        total = F.sum(f"_{name}")
        if name == "sold":
            total = F.abs(total)
        if zero_when_absent:
            total = F.coalesce(total, F.lit(0))
        out.append(total.cast("bigint").alias(name))
    return out


def sales_velocity(silver: RetailTables, as_of: str = "2026-01-01 00:00:00", days: int = 30) -> DataFrame:
    """Per store and product: units sold from ``as_of`` - ``days`` on, and units per day."""
    start = ts(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    orders = silver.sales_order.filter(F.col("order_date") >= start).select("sales_order_id", "store_id")
    return (
        silver.sales_order_line.join(orders, "sales_order_id")
        .groupBy("store_id", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
        .withColumn("daily_rate", F.col("units") / F.lit(float(days)))
    )


def stock_health(silver: RetailTables, as_of: str = "2026-01-01 00:00:00", days: int = 30,
                 critical_days: int = 7, low_qty: int = 150, dead_days: int = 365) -> DataFrame:
    """Per snapshot row: on-hand, daily rate, days until stockout and a status.

    Without recent sales the rate is NULL, so comparisons with it fail and unsold
    stock of ``low_qty`` or more is Healthy, as the rules intend.
    """
    velocity = sales_velocity(silver, as_of, days)
    snap = silver.inventory_balance.select("store_id", "product_id", F.col("quantity_on_hand").alias("on_hand"))
    rows = snap.join(velocity, ["store_id", "product_id"], "left")
    rate = F.col("daily_rate")
    cover = F.try_divide((F.col("on_hand").cast("bigint") * days).cast("double"), F.col("units").cast("double"))
    days_left = (
        F.when(F.col("on_hand") < 0, F.lit(0))
        .when(rate.isNull() | (rate == 0), F.lit(999))
        .otherwise(cover)
        .cast("int")
    )
    status = (
        F.when(F.col("on_hand") < 0, "DATA ERROR (Negative Stock)")
        .when(F.col("on_hand") == 0, "OUT OF STOCK")
        .when(cover < critical_days, "CRITICAL (High Velocity)")
        .when(F.col("on_hand") < low_qty, "Restock Needed (Low Qty)")
        .when((cover > dead_days) | ((rate == 0) & (F.col("on_hand") > 10)), "Dead Stock (> 1 Year)")
        .otherwise("Healthy")
    )
    return rows.select(
        "store_id", "product_id", "on_hand", F.coalesce(rate, F.lit(0.0)).alias("daily_rate"),
        days_left.alias("days_to_stockout"), status.alias("status"),
    )


def stock_movement_by_type(silver: RetailTables) -> DataFrame:
    """Per movement type as written: movement count and net quantity."""
    return (
        silver.inventory_transaction.groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("movements"), F.sum("quantity_change").cast("bigint").alias("net_quantity"))
        .orderBy(F.desc("movements"), "transaction_type")
    )


def category_stock_flow(silver: RetailTables) -> DataFrame:
    """Per category name: restocked, sold, returned, adjusted units and returned / sold."""
    per_product = ledger_flows(silver.inventory_transaction, "product_id").join(
        silver.product.select("product_id", "category_name"), "product_id"
    )
    return (
        per_product.groupBy("category_name")
        .agg(*flow_columns())
        .withColumn("return_ratio", ratio("returned", "sold"))
        .orderBy(F.desc("sold"), "category_name")
    )


def store_product_stock_flow(silver: RetailTables) -> DataFrame:
    """Per store name and product name: flow sums and current stock (all movements)."""
    per_pair = (
        ledger_flows(silver.inventory_transaction, "store_id", "product_id")
        .join(silver.product.select("product_id", "product_name"), "product_id")
        .join(silver.retail_store.select("store_id", "store_name"), "store_id")
    )
    return (
        per_pair.groupBy("store_name", "product_name")
        .agg(*flow_columns(), F.sum("_all").cast("bigint").alias("current_stock"))
    )


def top_returned_products(silver: RetailTables, min_sold: int = 20, n: int = 20) -> DataFrame:
    """The ``n`` (name, brand, list price) groups with the highest ledger return rate."""
    per_product = ledger_flows(silver.inventory_transaction, "product_id").join(
        silver.product.select("product_id", "product_name", "brand", "unit_price"), "product_id"
    )
    groups = per_product.groupBy("product_name", "brand", "unit_price").agg(*flow_columns())
    return (
        groups.filter(F.col("sold") > min_sold)
        .select(
            "product_name", "brand", "unit_price", "sold", "returned",
            ratio("returned", "sold").alias("return_rate"),
            (F.col("returned") * F.col("unit_price")).cast(TOTAL).alias("refund_value"),
        )
        .orderBy(F.desc_nulls_last("return_rate"), "product_name", F.asc_nulls_first("brand"), "unit_price")
        .limit(n)
    )


def product_return_rate(silver: RetailTables) -> DataFrame:
    """Per product in the ledger: units sold, units returned (NULL when absent), rate at 4 decimals."""
    ledger = silver.inventory_transaction
    per_product = ledger.groupBy("product_id").agg(
        F.sum(F.when(F.col("transaction_type") == "Sale", F.abs("quantity_change"))).cast("bigint").alias("sold"),
        F.sum(F.when(F.col("transaction_type") == "Return", F.col("quantity_change"))).cast("bigint").alias("returned"),
    )
    return per_product.join(silver.product.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "sold", "returned", decimal_ratio("returned", "sold", 4).alias("return_rate")
    )


def store_shrinkage(silver: RetailTables) -> DataFrame:
    """Per store name with adjustments: units lost downward and their value at standard cost."""
    adjustments = silver.inventory_transaction.filter(F.col("transaction_type") == "Adjustment")
    down = F.col("quantity_change") < 0
    per_pair = adjustments.groupBy("store_id", "product_id").agg(
        F.sum(F.when(down, -F.col("quantity_change")).otherwise(0)).alias("lost")
    )
    valued = (
        per_pair.join(silver.product.select("product_id", "standard_cost"), "product_id")
        .join(silver.retail_store.select("store_id", "store_name"), "store_id")
    )
    return (
        valued.groupBy("store_name")
        .agg(
            F.sum("lost").cast("bigint").alias("units_lost"),
            F.sum(-F.col("lost") * F.col("standard_cost")).cast(TOTAL).alias("value_lost"),
        )
        .orderBy("value_lost", "store_name")
    )


def stockout_episodes(silver: RetailTables, until: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Unbroken runs of days on which a store had none or less of a product, up to ``until``.

    Movements are added up per pair and day before they are ordered, so a pair has no
    more rows than the calendar has days, however busy it is. A day's balance lasts
    until the day before the next movement.
    """
    moved = silver.matching("inventory_transaction", F.col("transaction_date") < F.lit(until + dt.timedelta(days=1)).cast("timestamp_ntz"))
    days = moved.groupBy("store_id", "product_id", F.to_date("transaction_date").alias("day")).agg(F.sum("quantity_change").alias("change"))
    in_time = Window.partitionBy("store_id", "product_id").orderBy("day")
    spans = days.select(
        "store_id", "product_id", "day", F.sum("change").over(in_time).cast("bigint").alias("balance"),
        F.coalesce(F.date_sub(F.lead("day").over(in_time), 1), F.lit(until)).alias("last"))
    # The stocked spans before a span number the episodes: all spans between two of them belong together.
    runs = spans.withColumn("episode", F.count_if(F.col("balance") > 0).over(in_time)).filter("balance <= 0")
    return runs.groupBy("store_id", "product_id", "episode").agg(
        F.min("day").alias("first_day"), F.max("last").alias("last_day"), F.min("balance").alias("lowest_balance"),
    ).select("store_id", "product_id", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"), "lowest_balance",
             (F.col("last_day") == F.lit(until)).alias("ongoing"))


STORE_BANDS = ((0, "Critical - Out of Stock"), (100, "Urgent Reorder"), (None, "Low Stock"))
ALL_STORE_BANDS = ((100, "Critical"), (500, "Urgent"), (None, "Restock Needed"))


def _band(stock: Column, bands) -> Column:
    expr = None
    for limit, label in bands:
        if limit is None:
            return expr.otherwise(label)
        expr = F.when(stock <= limit, label) if expr is None else expr.when(stock <= limit, label)
    return expr


def _ledger_balances(gold: Warehouse, stores: DataFrame) -> DataFrame:
    """Ledger balance per (store, product) for the given stores, with names attached."""
    per_pair = (
        gold.stock_movements().join(stores.select("store_key"), "store_key", "left_semi")
        .groupBy("store_key", "product_key")
        .agg(F.sum("quantity_change").alias("stock"))
    )
    return per_pair.join(stores.select("store_key", "store_name"), "store_key").join(
        gold.dim_product.select("product_key", "category_name", "product_name", "sku"), "product_key"
    )


def low_stock_store(gold: Warehouse, store_name: str = "Web Shop", threshold: int = 150) -> DataFrame:
    """Low-stock report for the store(s) of one name: ledger balance below ``threshold``."""
    stores = gold.dim_store.filter(F.col("store_name") == store_name)
    rows = (
        _ledger_balances(gold, stores)
        .groupBy("store_name", "category_name", "product_name", "sku")
        .agg(F.sum("stock").cast("bigint").alias("current_stock"))
        .filter(F.col("current_stock") < threshold)
    )
    return rows.withColumn("stock_status", _band(F.col("current_stock"), STORE_BANDS)).orderBy(
        "current_stock", "category_name", "product_name", "sku"
    )


def _with_subtotals(detail: DataFrame, sets: list[list[str]], keys: list[str], levels: dict[int, str],
                    columns: list[str]) -> DataFrame:
    """Detail rows plus one subtotal row per grouping set (one aggregate with grouping sets).

    Only the requested levels are computed, and the text status is not
    aggregated, so the subtotal aggregate stays hash-based.
    """
    totals = detail.groupingSets(sets, *keys).agg(
        F.sum("current_stock").cast("bigint").alias("current_stock"), F.grouping_id().alias("_gid")
    )
    level = None
    for gid, name in levels.items():
        level = F.when(F.col("_gid") == gid, name) if level is None else level.when(F.col("_gid") == gid, name)
    subtotals = totals.select(
        level.alias("level"), *keys, *[F.lit(None).cast("string").alias(c) for c in columns if c not in keys],
        "current_stock", F.lit(None).cast("string").alias("stock_status"),
    )
    rows = detail.select(F.lit("detail").alias("level"), *keys,
                         *[c for c in columns if c not in keys], "current_stock", "stock_status")
    return rows.unionByName(subtotals)


def low_stock_store_totals(gold: Warehouse, store_name: str = "Web Shop", threshold: int = 150) -> DataFrame:
    """The one-store report plus a subtotal per category and a grand total."""
    detail = low_stock_store(gold, store_name, threshold)
    out = _with_subtotals(
        detail, [["category_name"], []], ["category_name"], {0: "category", 1: "total"},
        ["category_name", "product_name", "sku"],
    )
    return out.orderBy(F.asc_nulls_last("category_name"), F.desc(F.col("level") == "detail"), "current_stock")


def low_stock_all_stores(gold: Warehouse, threshold: int = 2000) -> DataFrame:
    """Low-stock report for every store name, with the all-store bands."""
    rows = (
        _ledger_balances(gold, gold.dim_store)
        .groupBy("store_name", "category_name", "product_name", "sku")
        .agg(F.sum("stock").cast("bigint").alias("current_stock"))
        .filter(F.col("current_stock") < threshold)
    )
    return rows.withColumn("stock_status", _band(F.col("current_stock"), ALL_STORE_BANDS)).orderBy(
        "store_name", "current_stock", "category_name", "product_name", "sku"
    )


def low_stock_all_stores_totals(gold: Warehouse, threshold: int = 2000) -> DataFrame:
    """The all-store report plus category and store subtotals and a grand total."""
    detail = low_stock_all_stores(gold, threshold)
    out = _with_subtotals(
        detail, [["store_name", "category_name"], ["store_name"], []], ["store_name", "category_name"],
        {0: "category", 1: "store", 3: "total"}, ["store_name", "category_name", "product_name", "sku"],
    )
    rank = F.when(F.col("level") == "detail", 0).when(F.col("level") == "category", 1).when(
        F.col("level") == "store", 2).otherwise(3)
    return out.orderBy(F.asc_nulls_last("store_name"), F.asc_nulls_last("category_name"), rank, "current_stock")
