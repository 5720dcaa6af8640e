"""Sets of products that are often bought together, of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.sinks import run_dir, table_write


def frequent_baskets(lines: DataFrame, fewest: int = 5, one_in: int = 10_000) -> DataFrame:
    """Every set of three or more products in at least ``fewest`` orders and one in ``one_in`` of all.

    One row per set and product in it: how many orders hold the set, how surely the
    product follows the others, and how much surer that is than for any order.

    Sets grow by one product at a time, in ascending order of ids. Only orders that hold
    a frequent set are extended, and only to sets whose parts without their first and
    without their last product are frequent, so rare combinations are never counted. Each size is stored, which
    keeps the plan short and a lost executor cheap.
    """
    spark, folder = lines.sparkSession, run_dir(lines.sparkSession, "baskets")

    def stored(df: DataFrame, name: str) -> DataFrame:
        table_write(df, f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    bought = stored(lines.select("sales_order_id", F.col("product_id").alias("product")).distinct(), "bought")
    orders = bought.select("sales_order_id").distinct().count()
    least = max(fewest, -(-orders // one_in))
    count = lambda sets: sets.groupBy("items").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= least)
    levels = [stored(count(bought.select(F.array("product").alias("items"))), "sets1")]
    single = levels[0].select(F.col("items")[0].alias("product"), F.col("orders").alias("product_orders"))
    bought = stored(bought.join(single, "product", "left_semi"), "likely")
    held = bought.select("sales_order_id", F.array("product").alias("items"))
    while not levels[-1].isEmpty():
        size = len(levels) + 1
        grown = held.join(bought, "sales_order_id").filter(F.col("product") > F.element_at("items", -1)).select(
            "sales_order_id", F.concat("items", F.array("product")).alias("items"))
        if size > 2:
            ends = levels[-1].select(F.col("items").alias("end"))
            grown = grown.join(ends, F.slice("items", 2, size - 1) == F.col("end"), "left_semi")
        levels.append(stored(count(grown), f"sets{size}"))
        held = stored(grown.join(levels[-1], "items", "left_semi").select("sales_order_id", "items"), f"held{size}")

    every = levels[1] if len(levels) > 1 else levels[0]
    for level in levels[2:]:
        every = every.unionByName(level)
    rows = every.filter(F.size("items") > 2).select("items", "orders", F.explode("items").alias("product")).withColumn("lead", F.array_remove("items", F.col("product")))
    leads = every.select(F.col("items").alias("lead"), F.col("orders").alias("lead_orders"))
    rate = F.col("orders") / F.col("lead_orders")
    return rows.join(leads, "lead").join(single, "product").select(
        F.array_join(F.col("lead").cast("array<string>"), ",").alias("lead_products"), F.col("product").alias("attached_product"), "orders",
        rate.alias("attachment_rate"), (rate / (F.col("product_orders") / orders)).alias("lift"))
