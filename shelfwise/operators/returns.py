"""Customer-return analyses: return rates per category and the reasons customers give.

Returns are summed per sales line before they meet the lines, so a line with
several returns is counted once as a line and fully in units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.measures import ratio
from shelfwise.operators.warehouse import returned_per_line
from shelfwise.sources.raw import RetailTables

UNSPECIFIED = "unspecified"


def category_return_rates(silver: RetailTables) -> DataFrame:
    """Per category name (NULL a group): lines, units sold, units returned, lines with a
    return and the unit return rate, over distinct lines of orders of every status."""
    lines = silver.sales_order_line.select("sales_order_line_id", "product_id", "quantity").join(
        returned_per_line(silver).select("sales_order_line_id", "returned"), "sales_order_line_id", "left"
    )
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units_sold"),
        F.sum(F.coalesce(F.col("returned"), F.lit(0))).alias("units_returned"),
        F.count_if(F.col("returned").isNotNull()).alias("returned_lines"),
    )
    return (
        per_product.join(silver.product.select("product_id", "category_name"), "product_id")
        .groupBy("category_name")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("units_sold").cast("bigint").alias("units_sold"),
            F.sum("units_returned").cast("bigint").alias("units_returned"),
            F.sum("returned_lines").cast("bigint").alias("returned_lines"),
        )
        .withColumn("return_rate", ratio("units_returned", "units_sold"))
        .orderBy(F.desc_nulls_last("return_rate"), "category_name")
    )


def clean_reason(c: str = "return_reason"):
    """A reason as customers mean it: trimmed, lower-cased, blank or NULL as 'unspecified'."""
    cleaned = F.lower(F.trim(F.col(c)))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit(UNSPECIFIED)).otherwise(cleaned)


def return_reasons(silver: RetailTables) -> DataFrame:
    """Per cleaned return reason: returns, units returned and the share of all returned units."""
    per_reason = silver.customer_return.groupBy(clean_reason().alias("reason")).agg(
        F.count(F.lit(1)).alias("returns"), F.sum("return_quantity").cast("bigint").alias("units")
    )
    total = silver.customer_return.agg(F.sum("return_quantity")).scalar()
    return per_reason.withColumn("unit_share", ratio("units", total)).orderBy(F.desc("units"), "reason")
