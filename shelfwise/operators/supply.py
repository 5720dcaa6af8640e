"""Supply-chain analyses: late or short deliveries, supplier lead times and tiers,
and the supply risk of each sales category.

Lead-time statistics are aggregated per supplier (or product) key first and only
then joined to names, so the joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.measures import TOTAL, amount, decimal_ratio, ratio
from shelfwise.operators.warehouse import Warehouse
from shelfwise.sources.raw import RetailTables


def shipment_delays(silver: RetailTables, critical_days: int = 7) -> DataFrame:
    """Per supplier name, shipment and PO: days late, ordered, received and shortfall.

    The ordered quantity repeats on every receipt of a split line, so each part
    of a split delivery can look short; POs with no receipt do not appear.
    """
    po = silver.purchase_order.select("purchase_order_id", "supplier_id", "expected_delivery_date")
    rows = (
        silver.goods_receipt.select("shipment_id", "po_line_id", "actual_arrival_date", "quantity_received")
        .join(silver.purchase_order_line.select("po_line_id", "purchase_order_id", "quantity_ordered"), "po_line_id")
        .join(po, "purchase_order_id")
        .join(silver.stock_supplier.select("supplier_id", "supplier_name"), "supplier_id")
    )
    late = F.datediff(F.to_date("actual_arrival_date"), F.col("expected_delivery_date"))
    agg = rows.groupBy("supplier_name", "shipment_id", "purchase_order_id").agg(
        F.max(late).alias("days_late"),
        F.sum("quantity_ordered").cast("bigint").alias("ordered"),
        F.sum("quantity_received").cast("bigint").alias("received"),
    )
    status = (
        F.when(F.col("days_late") > critical_days, "Critical Delay")
        .when(F.col("days_late") > 0, "Minor Delay")
        .otherwise("On Time")
    )
    return (
        agg.withColumn("shortfall", F.col("ordered") - F.col("received"))
        .filter((F.col("days_late") > 0) | (F.col("shortfall") > 0))
        .select("supplier_name", "shipment_id", "purchase_order_id", F.col("days_late").cast("int").alias("days_late"),
                "ordered", "received", "shortfall", status.alias("status"))
    )


def _supplier_lead_stats(gold: Warehouse) -> DataFrame:
    """Purchasing facts of known suppliers, with supplier names attached."""
    return gold.fct_purchasing.join(gold.dim_supplier.select("supplier_key", "supplier_name"), "supplier_key")


def supplier_lead_time(gold: Warehouse) -> DataFrame:
    """Per supplier name: receipt lines and fractional mean lead time."""
    per_key = gold.fct_purchasing.groupBy("supplier_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lead_time_days").alias("total")
    )
    return (
        per_key.join(gold.dim_supplier.select("supplier_key", "supplier_name"), "supplier_key")
        .groupBy("supplier_name")
        .agg(F.sum("n").alias("receipt_lines"), F.sum("total").alias("total"))
        .select("supplier_name", "receipt_lines", ratio("total", "receipt_lines").alias("avg_lead_days"))
        .orderBy("supplier_name")
    )


def supplier_tiers(gold: Warehouse, elite_days: int = 7, elite_stddev: float = 2, risk_days: int = 15) -> DataFrame:
    """Per supplier name: receipt lines, whole-day mean lead time, its sample deviation, tier.

    The mean is an integer division truncated toward zero (15.5 days is 15), and a
    single receipt has no deviation and so is never Elite.
    """
    agg = _supplier_lead_stats(gold).groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("receipt_lines"),
        F.sum("lead_time_days").alias("total"),
        F.stddev_samp("lead_time_days").alias("lead_stddev"),
    )
    mean = F.expr("total div receipt_lines").cast("int")
    tier = (
        F.when((F.col("mean_lead_days") <= elite_days) & (F.col("lead_stddev") < elite_stddev), "Elite")
        .when(F.col("mean_lead_days") > risk_days, "High Risk")
        .otherwise("Standard")
    )
    return (
        agg.withColumn("mean_lead_days", mean)
        .withColumn("tier", tier)
        .select("supplier_name", "receipt_lines", "mean_lead_days", "lead_stddev", "tier")
        .orderBy("mean_lead_days", "supplier_name")
    )


def category_supply_risk(gold: Warehouse, risk_days: int = 14) -> DataFrame:
    """Per category with sales: revenue, mean purchasing lead time and a risk flag.

    Each fact is reduced to one row per product, named through the product
    dimension, then to categories; the two sides meet on a NULL-safe category
    key because a missing category is a group of its own.
    """
    products = gold.dim_product.select("product_key", "category_name")
    sales = (
        gold.sales_per_product().select("product_key", "revenue").join(products, "product_key")
        .groupBy("category_name").agg(F.sum("revenue").cast(TOTAL).alias("revenue"))
    )
    leads = (
        gold.fct_purchasing.groupBy("product_key").agg(
            F.sum("lead_time_days").alias("total"), F.count(F.lit(1)).alias("n")
        )
        .join(products, "product_key")
        .groupBy(F.col("category_name").alias("lead_category")).agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")
        )
    )
    joined = sales.join(leads, sales["category_name"].eqNullSafe(leads["lead_category"]), "left")
    status = F.when(F.col("total") > F.col("n") * risk_days, "Supply Chain Risk").otherwise("Healthy")
    return joined.select(
        "category_name", "revenue", decimal_ratio("total", "n", 2).alias("avg_lead_days"), status.alias("status")
    ).orderBy(F.desc("revenue"), "category_name")


def supplier_fill_rate(silver: RetailTables) -> DataFrame:
    """Per supplier name and month of the PO date: PO lines, units ordered (each line once),
    units received on them and received / ordered.

    Receipts are summed per PO line first, so a split delivery adds up instead of
    repeating the ordered quantity.
    """
    received = silver.goods_receipt.groupBy("po_line_id").agg(F.sum("quantity_received").alias("received"))
    lines = silver.purchase_order_line.select("po_line_id", "purchase_order_id", "quantity_ordered").join(
        received, "po_line_id", "left"
    )
    po = silver.purchase_order.select(
        "purchase_order_id", "supplier_id", F.date_format("order_date", "yyyy-MM").alias("month")
    )
    per_supplier = (
        lines.join(po, "purchase_order_id")
        .groupBy("supplier_id", "month")
        .agg(
            F.count(F.lit(1)).alias("po_lines"),
            F.sum("quantity_ordered").alias("ordered"),
            F.sum(F.coalesce(F.col("received"), F.lit(0))).alias("received"),
        )
    )
    return (
        per_supplier.join(silver.stock_supplier.select("supplier_id", "supplier_name"), "supplier_id")
        .groupBy("supplier_name", "month")
        .agg(
            F.sum("po_lines").cast("bigint").alias("po_lines"),
            F.sum("ordered").cast("bigint").alias("ordered"),
            F.sum("received").cast("bigint").alias("received"),
        )
        .withColumn("fill_rate", ratio("received", "ordered"))
        .orderBy("supplier_name", "month")
    )


def purchase_price_variance(silver: RetailTables) -> DataFrame:
    """Per supplier and product: the weighted price on purchase orders against current standard cost.

    Every order line counts, received or not. ``variance`` is positive where the
    supplier charges more than standard cost; ratios are NULL at a divisor of 0.
    Lines are added up before supplier and product are looked up.
    """
    po = silver.purchase_order.select("purchase_order_id", "supplier_id")
    bought = silver.purchase_order_line.join(po, "purchase_order_id").groupBy("supplier_id", "product_id").agg(
        F.sum("quantity_ordered").alias("units"), F.sum(F.col("quantity_ordered") * F.col("unit_cost")).alias("paid"))
    named = bought.join(silver.stock_supplier.select("supplier_id", "supplier_name"), "supplier_id").join(
        silver.product.select("product_id", "product_name", "standard_cost"), "product_id")
    expected = F.col("units") * F.col("standard_cost")
    return named.withColumn("variance", (F.col("paid") - expected).cast(TOTAL)).select(
        "supplier_id", "product_id", "supplier_name", "product_name", "units", ratio("paid", "units").alias("avg_unit_cost"),
        "standard_cost", "variance", ratio("variance", expected).alias("variance_rate"))
