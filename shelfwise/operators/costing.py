"""Stock valued at the prices that were paid for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.measures import TOTAL, amount
from shelfwise.operators.finance import completed_lines
from shelfwise.sources.raw import RetailTables

PAIR = ["store_id", "product_id"]


def priced_receipts(silver: RetailTables) -> DataFrame:
    """Every receipt of goods with its store, product, arrival and price; empty receipts are left out."""
    lines = silver.purchase_order_line.select("po_line_id", "purchase_order_id", "product_id", "unit_cost")
    orders = silver.purchase_order.select("purchase_order_id", "store_id")
    return (
        silver.goods_receipt.filter(F.col("quantity_received") > 0)
        .select("po_line_id", "shipment_line_id", F.col("actual_arrival_date").alias("arrival"), F.col("quantity_received").cast("bigint").alias("units"))
        .join(lines, "po_line_id").join(orders, "purchase_order_id")
        .select(*PAIR, "shipment_line_id", "arrival", F.to_date("arrival").alias("day"), "units", "unit_cost")
    )


def fifo_stock_value(silver: RetailTables) -> DataFrame:
    """Value of the stock on hand if the oldest units were sold first, per row of the snapshot.

    What is left then arrived last, so units are taken from the latest receipt
    backwards until the stock is covered. ``uncosted_units`` are those that no
    receipt covers.

    Receipts are added up per store, product and day. Running totals over these days
    settle all days but the one on which the stock is reached; only that day's
    receipts are then read one by one. A pair with very many receipts is therefore
    never sorted as a whole.
    """
    stock = silver.inventory_balance.filter(F.col("quantity_on_hand") > 0).select("inventory_id", *PAIR, F.col("quantity_on_hand").alias("on_hand"))
    receipts = priced_receipts(silver)
    later = Window.partitionBy(*PAIR).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = receipts.groupBy(*PAIR, "day").agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("unit_cost")).alias("value")).withColumn(
        "later_units", F.coalesce(F.sum("units").over(later), F.lit(0)))
    needed = stock.join(days, PAIR).withColumn("need", F.col("on_hand") - F.col("later_units")).filter("need > 0")
    whole = needed.filter("units <= need").select("inventory_id", "day", "units", "value")

    last_day = needed.filter("units > need").select("inventory_id", *PAIR, "day", "need")
    newer = Window.partitionBy("inventory_id").orderBy(F.desc("arrival"), F.desc("shipment_line_id")).rowsBetween(Window.unboundedPreceding, -1)
    single = last_day.join(receipts, [*PAIR, "day"]).withColumn("left", F.col("need") - F.coalesce(F.sum("units").over(newer), F.lit(0))).filter("left > 0")
    taken = F.least("units", "left")
    partial = single.select("inventory_id", "day", taken.alias("units"), (taken * F.col("unit_cost")).alias("value"))

    drawn = whole.unionByName(partial).groupBy("inventory_id").agg(
        F.sum("units").alias("costed_units"), F.sum("value").alias("stock_value"), F.min("day").alias("oldest_arrival"))
    costed = F.coalesce("costed_units", F.lit(0))
    return stock.join(drawn, "inventory_id", "left").select(
        "inventory_id", *PAIR, "on_hand", costed.alias("costed_units"), (F.col("on_hand") - costed).alias("uncosted_units"),
        F.coalesce("stock_value", F.lit(0)).cast("decimal(38,2)").alias("stock_value"), "oldest_arrival")


def profit_at_paid_cost(silver: RetailTables) -> DataFrame:
    """Per month and category of Completed orders: profit at the price last paid for each product before its sale.

    Goods sold before any receipt of their product cost its standard cost and count in
    ``unmatched_units``.

    Every sale needs the latest receipt before it. Receipts and sales are only put in order
    within one product and day, and then added up to one row. The last price of each day is
    carried forward over the days of a product, of which there are few, to the units sold
    before that day's first receipt.
    """
    sold = completed_lines(silver).select("product_id", F.col("order_date").alias("at"), F.col("quantity").alias("units"), "unit_price")
    lines = silver.purchase_order_line.select("po_line_id", "product_id", "unit_cost")
    paid = silver.goods_receipt.filter(F.col("quantity_received") > 0).join(lines, "po_line_id").select(
        "product_id", F.col("actual_arrival_date").alias("at"), F.col("shipment_line_id").alias("receipt"), "unit_cost")

    # A receipt at the very time of a sale comes before it: sales have no receipt number and sort last.
    so_far = Window.partitionBy("product_id", "day").orderBy("at", F.asc_nulls_last("receipt")).rowsBetween(Window.unboundedPreceding, 0)
    events = sold.unionByName(paid, allowMissingColumns=True).withColumn("day", F.to_date("at")).withColumn(
        "same_day", F.last("unit_cost", ignorenulls=True).over(so_far))
    is_sale = F.col("receipt").isNull()
    days = events.groupBy("product_id", "day").agg(
        F.max(is_sale).alias("has_sales"), F.sum("units").alias("units"), F.sum(amount("units")).alias("revenue"),
        F.sum(amount("units", "same_day")).alias("paid"),
        F.sum(F.when(is_sale, F.when(F.col("same_day").isNull(), F.col("units")).otherwise(0))).alias("open"),
        F.max_by("unit_cost", F.when(~is_sale, F.struct("at", "receipt"))).alias("last_cost"))

    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    priced = days.withColumn("carried", F.last("last_cost", ignorenulls=True).over(earlier)).filter("has_sales")
    unmatched = F.when(F.col("carried").isNull(), F.col("open")).otherwise(0)
    paid_cost = F.coalesce("paid", F.lit(0)) + F.coalesce(F.col("open") * F.col("carried"), F.lit(0)) + unmatched * F.col("standard_cost")
    return (
        priced.join(silver.product.select("product_id", "category_name", "standard_cost"), "product_id")
        .groupBy(F.trunc("day", "month").alias("month"), "category_name")
        .agg(F.sum("revenue").cast(TOTAL).alias("revenue"), F.sum(F.col("units") * F.col("standard_cost")).cast(TOTAL).alias("standard_cogs"),
             F.sum(paid_cost).cast(TOTAL).alias("paid_cogs"), F.sum(unmatched).cast("bigint").alias("unmatched_units"))
        .select("month", "category_name", "revenue", "standard_cogs", "paid_cogs",
                (F.col("revenue") - F.col("paid_cogs")).cast(TOTAL).alias("profit"), "unmatched_units")
    )
