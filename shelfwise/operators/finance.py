"""Finance and sales analyses: profit by period, store and category, KPI scorecards,
closing stock value and turnover.

Revenue is quantity x the line's unit price (discounts and returns ignored), COGS
is quantity x the product's current standard cost, profit their difference and
margin profit / revenue. Money stays decimal until a ratio is taken. Wherever a
query needs a distinct count of orders, lines are first reduced to one row per
order, which the line-to-order join has already partitioned on, so the reduction
adds no shuffle and the final aggregate needs no ``Expand``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.measures import (
    CALENDAR_END,
    CALENDAR_START,
    TOTAL,
    amount,
    date_of_key,
    money_sum,
    decimal_ratio,
    pct_of,
    ratio,
    ts,
)
from shelfwise.operators.warehouse import Warehouse, returned_per_line
from shelfwise.sources.raw import RetailTables

COMPLETED = "Completed"


def completed_lines(silver: RetailTables, since: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Distinct lines (or the given ones) of orders whose status is exactly Completed and whose date is set."""
    orders = silver.sales_order.filter((F.col("order_status") == COMPLETED) & F.col("order_date").isNotNull())
    if since is not None:
        orders = orders.filter(F.col("order_date") >= ts(since))
    return (silver.sales_order_line if lines is None else lines).join(
        orders.select("sales_order_id", "customer_id", "store_id", "order_date"), "sales_order_id"
    )


def _with_costs(lines: DataFrame, silver: RetailTables) -> DataFrame:
    return lines.join(silver.product.select("product_id", "standard_cost"), "product_id")


def _order_grain(lines: DataFrame, *keys: str) -> DataFrame:
    """One row per (keys, order): units, revenue and COGS of its lines."""
    return lines.groupBy(*keys, "sales_order_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(amount()).alias("revenue"),
        F.sum(amount("quantity", "standard_cost")).alias("cogs"),
    )


def annual_profit(silver: RetailTables) -> DataFrame:
    """Per calendar year of Completed orders: orders, units, revenue, COGS, profit, margin."""
    lines = _with_costs(completed_lines(silver), silver).withColumn("year", F.year("order_date"))
    per_order = _order_grain(lines, "year")
    return (
        per_order.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").cast(TOTAL).alias("revenue"),
            F.sum("cogs").cast(TOTAL).alias("cogs"),
        )
        .withColumn("profit", (F.col("revenue") - F.col("cogs")).cast(TOTAL))
        .withColumn("margin", ratio("profit", "revenue"))
        .select(F.col("year").cast("int").alias("year"), "orders", "units", "revenue", "cogs", "profit", "margin")
        .orderBy("year")
    )


def quarterly_yoy(silver: RetailTables) -> DataFrame:
    """Per year and quarter with sales: revenue, YTD, the revenue four rows earlier, growth.

    The comparison is positional (four rows back), so a quarter without sales
    shifts it; ``yoy_matrix`` gives the calendar-aligned comparison.
    """
    per_product = completed_lines(silver).groupBy(
        F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"), "product_id",
    ).agg(F.sum(amount()).alias("revenue"), F.sum("quantity").alias("units"))
    quarters = (
        _with_costs(per_product, silver).groupBy("year", "quarter")
        .agg(money_sum(F.col("revenue")).alias("revenue"), money_sum(amount("units", "standard_cost")).alias("cogs"))
        .withColumn("profit", (F.col("revenue") - F.col("cogs")).cast(TOTAL))
    )
    ytd = Window.partitionBy("year").orderBy("quarter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Few rows (one per quarter), so a single ordered window is cheap here.
    in_time = Window.orderBy("year", "quarter")
    prior = F.lag("revenue", 4).over(in_time)
    return (
        quarters.select(
            F.col("year").cast("int").alias("year"),
            F.col("quarter").cast("int").alias("quarter"),
            "revenue",
            F.sum("revenue").over(ytd).cast(TOTAL).alias("ytd_revenue"),
            prior.cast(TOTAL).alias("prior_revenue"),
            "profit",
            F.sum("profit").over(ytd).cast(TOTAL).alias("ytd_profit"),
            ratio("profit", "revenue").alias("margin"),
        )
        .withColumn("growth", ratio(F.col("revenue") - F.col("prior_revenue"), "prior_revenue"))
        .select("year", "quarter", "revenue", "ytd_revenue", "prior_revenue", "growth", "profit", "ytd_profit",
                "margin")
        .orderBy("year", "quarter")
    )


def store_revenue_share(gold: Warehouse) -> DataFrame:
    """Per store name and city: revenue and its percentage of all revenue."""
    per_store = gold.sales_per_product("store_key").groupBy("store_key").agg(F.sum("revenue").alias("revenue")).join(
        gold.dim_store.select("store_key", "store_name", "city"), "store_key"
    )
    shares = per_store.groupBy("store_name", "city").agg(F.sum("revenue").cast(TOTAL).alias("revenue"))
    total = shares.agg(F.sum("revenue")).scalar()
    return shares.select("store_name", "city", "revenue", pct_of("revenue", total).alias("share")).orderBy(
        F.desc("share"), "store_name", "city"
    )


def store_performance(gold: Warehouse) -> DataFrame:
    """Per store name: revenue, distinct orders and the mean line value (not per order).

    An order belongs to one store, so orders per store name is a count of
    order-grain rows and needs no distinct aggregate.
    """
    per_order = gold.fct_sales.groupBy("store_key", "sales_order_id").agg(
        F.sum(amount()).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    named = per_order.join(gold.dim_store.select("store_key", "store_name"), "store_key")
    return (
        named.groupBy("store_name")
        .agg(
            F.sum("revenue").cast(TOTAL).alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("lines").alias("lines"),
        )
        .select("store_name", "revenue", "orders", ratio("revenue", "lines").alias("avg_line_value"))
        .orderBy(F.desc("revenue"), "store_name")
    )


def _by_category(gold: Warehouse, where: Column | None = None) -> DataFrame:
    """Product-level totals joined to the product dimension for names and categories."""
    return gold.sales_per_product(where=where).join(gold.dim_product.select("product_key", "product_name", "category_name"), "product_key")


def category_margins(gold: Warehouse) -> DataFrame:
    """Per category name (NULL a group): revenue, COGS, profit and margin percentage."""
    return (
        _by_category(gold)
        .groupBy("category_name")
        .agg(F.sum("revenue").cast(TOTAL).alias("revenue"), F.sum("cogs").cast(TOTAL).alias("cogs"))
        .withColumn("profit", (F.col("revenue") - F.col("cogs")).cast(TOTAL))
        .withColumn("margin_pct", pct_of("profit", "revenue"))
        .orderBy(F.desc_nulls_last("margin_pct"), "category_name")
    )


def top_margin_products(gold: Warehouse, since: dt.date = dt.date(2023, 1, 1), n: int = 10) -> DataFrame:
    """The ``n`` product name and category groups with the highest margin from ``since`` on."""
    groups = (
        _by_category(gold, F.col("date_key") >= int(since.strftime("%Y%m%d")))
        .groupBy("product_name", "category_name")
        .agg(F.sum("revenue").cast(TOTAL).alias("revenue"), F.sum("cogs").alias("cogs"))
        .withColumn("profit", (F.col("revenue") - F.col("cogs")).cast(TOTAL))
        .select("product_name", "category_name", "revenue", "profit", ratio("profit", "revenue").alias("margin"))
    )
    return groups.orderBy(F.desc_nulls_last("margin"), "product_name", "category_name").limit(n)


def product_list_margins(silver: RetailTables) -> DataFrame:
    """Per categorised product: category, parent category, list price, cost and list margin."""
    return (
        silver.product.filter(F.col("category_id").isNotNull())
        .select(
            "product_id", "product_name", "category_name", "parent_category_name", "unit_price", "standard_cost",
            ratio(F.col("unit_price") - F.col("standard_cost"), "unit_price").alias("margin"),
        )
    )


def _net_lines(silver: RetailTables) -> DataFrame:
    return silver.sales_order_line.join(
        silver.product.select("product_id", "product_name", "standard_cost"), "product_id"
    )


def loss_making_products(silver: RetailTables) -> DataFrame:
    """Per product name: lines sold below cost after the per-unit discount, and the loss."""
    net = F.col("unit_price") - F.coalesce(F.col("discount_amount"), F.lit(0))
    lines = _net_lines(silver).withColumn("net", net).filter(F.col("net") < F.col("standard_cost"))
    unit_margin = F.col("net") - F.col("standard_cost")
    return (
        lines.groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("loss_lines"),
            F.sum("net").alias("_net"),
            F.max("standard_cost").alias("max_cost"),
            F.sum(unit_margin).alias("_unit_margin"),
            money_sum(F.col("quantity") * unit_margin).alias("total_margin"),
        )
        .select(
            "product_name", "loss_lines", ratio("_net", "loss_lines").alias("avg_net_price"), "max_cost",
            ratio("_unit_margin", "loss_lines").alias("avg_unit_margin"), "total_margin",
        )
    )


def profitable_products(silver: RetailTables) -> DataFrame:
    """Per product name: discounted lines sold above cost, with mean net price and unit profit."""
    lines = (
        _net_lines(silver)
        .filter(F.col("discount_amount").isNotNull())
        .withColumn("net", F.col("unit_price") - F.col("discount_amount"))
        .filter(F.col("net") > F.col("standard_cost"))
    )
    return (
        lines.groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("net").alias("_net"),
            F.max("standard_cost").alias("max_cost"),
            F.sum(F.col("net") - F.col("standard_cost")).alias("_profit"),
        )
        .select(
            "product_name", ratio("_net", "_lines").alias("avg_net_price"), "max_cost",
            ratio("_profit", "_lines").alias("avg_unit_profit"),
        )
    )


def monthly_kpi_scorecard(silver: RetailTables, as_of: str = "2026-01-01 00:00:00", months: int = 12) -> DataFrame:
    """Per month of Completed orders from ``as_of`` - ``months`` on (open-ended)."""
    start = dt.datetime.fromisoformat(as_of)
    month = start.month - months
    year = start.year + (month - 1) // 12
    since = start.replace(year=year, month=(month - 1) % 12 + 1)
    lines = completed_lines(silver, since=since.isoformat(sep=" "))
    per_order = lines.groupBy(
        F.date_format("order_date", "yyyy-MM").alias("month"), "sales_order_id", "customer_id"
    ).agg(F.sum(amount()).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    return (
        per_order.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("revenue").cast(TOTAL).alias("revenue"),
            F.sum("lines").alias("lines"),
        )
        .select(
            "month", "orders", "customers", "revenue", ratio("revenue", "lines").alias("avg_line_value"),
            decimal_ratio("revenue", "customers", 2).alias("revenue_per_customer"),
        )
        .orderBy("month")
    )


def profit_snapshot(gold: Warehouse) -> DataFrame:
    """Per year, month, store name and category: revenue, profit and distinct orders.

    Lines meet the product once, for cost and category, and are reduced to one row
    per category and order. An order has one store, so orders are then counted rows.
    An order has few lines, so they are dealt out before they are added up: a task that
    joins them need not hold a table of all its orders.
    """
    products = gold.dim_product.select("product_key", "standard_cost", "category_name")
    lines = gold.sales_lines.select(
        (F.col("date_key") / 100).cast("int").alias("month_key"), "store_key", "product_key", "sales_order_id", "quantity", "unit_price")
    per_order = gold.dealt(lines.join(products, "product_key"), "sales_order_id").groupBy(
        "month_key", "store_key", "category_name", "sales_order_id").agg(
        F.sum(amount()).alias("revenue"), F.sum(amount("quantity", "standard_cost")).alias("cogs")
    )
    named = per_order.join(gold.dim_store.select("store_key", "store_name"), "store_key")
    first_day = F.make_date((F.col("month_key") / 100).cast("int"), (F.col("month_key") % 100).cast("int"), F.lit(1))
    return (
        named.groupBy("month_key", "store_name", "category_name")
        .agg(
            F.sum("revenue").cast(TOTAL).alias("revenue"),
            F.sum("cogs").alias("cogs"),
            F.count(F.lit(1)).alias("orders"),
        )
        .select(
            (F.col("month_key") / 100).cast("int").alias("year"),
            F.date_format(first_day, "MMM-yyyy").alias("month_label"),
            "store_name", "category_name", "revenue",
            (F.col("revenue") - F.col("cogs")).cast(TOTAL).alias("profit"),
            "orders", "month_key",
        )
        .orderBy(F.desc("month_key"), "category_name", F.desc("profit"), "store_name")
        .drop("month_key")
    )


EXECUTIVE_METRICS = (
    "1. Total Revenue",
    "2. Total COGS",
    "3. Gross Profit",
    "4. Current Stock (Units)",
    "5. Avg Lead Time (Days)",
)


def executive_kpis(gold: Warehouse, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Five headline figures of a period as (metric, value) rows; stock is that at its end.

    Each fact is aggregated once, as a scalar subquery, and the five values are
    unpivoted from a single row. Without ``start`` and ``end`` everything counts,
    receipts without a known date included.
    """
    first, last = (day.year * 10_000 + day.month * 100 + day.day for day in (start, end))
    in_period = F.col("date_key").between(first, last)
    sales = gold.sales_per_product(where=in_period).agg(
        F.struct(F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"))
    ).scalar()
    moved = gold.stock_movements().filter(F.col("date_key") <= last).groupBy("product_key").agg(F.sum("quantity_change").alias("units"))
    stock = moved.join(gold.dim_product.select("product_key"), "product_key", "left_semi").agg(F.sum("units")).scalar()
    undated = F.lit((start, end) == (CALENDAR_START, CALENDAR_END)) & (F.col("date_key") == 0)
    lead = gold.fct_purchasing.filter(in_period | undated).agg(F.avg("lead_time_days")).scalar()
    revenue, cogs = sales.getField("revenue"), sales.getField("cogs")
    values = [revenue, cogs, revenue - cogs, stock, lead]
    row = gold.spark.range(1).select(
        *[v.cast("double").alias(f"m{i}") for i, v in enumerate(values)]
    )
    pairs = ", ".join(f"'{name}', m{i}" for i, name in enumerate(EXECUTIVE_METRICS))
    return row.selectExpr(f"stack({len(values)}, {pairs}) as (metric, value)")


def _month_spine(gold: Warehouse) -> DataFrame:
    """One row per month of the calendar: month_key yyyyMM and its first day."""
    return (
        gold.dim_date.select((F.col("date_key") / 100).cast("int").alias("month_key"))
        .distinct()
        .withColumn("month_start", date_of_key(F.col("month_key") * 100 + 1))
    )


def _monthly_stock_delta(gold: Warehouse) -> DataFrame:
    per_product = gold.stock_movements().groupBy(
        (F.col("date_key") / 100).cast("int").alias("month_key"), "product_key"
    ).agg(F.sum("quantity_change").alias("units"))
    return (
        per_product.join(gold.dim_product.select("product_key", "standard_cost"), "product_key")
        .groupBy("month_key")
        .agg(F.sum(F.col("units") * F.col("standard_cost")).alias("delta"))
    )


def monthly_closing_stock(gold: Warehouse, start: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Closing stock value at standard cost per calendar month from ``start``.

    The running total is taken over every month of the calendar *before* the
    ``start`` filter, so history before ``start`` counts; quiet months carry
    the value forward and months before the first movement stay NULL. The
    window runs over at most one row per calendar month.
    """
    months = _month_spine(gold).join(_monthly_stock_delta(gold), "month_key", "left")
    running = Window.orderBy("month_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        months.withColumn("stock_value", F.sum("delta").over(running).cast(TOTAL))
        .filter(F.col("month_start") >= F.lit(start))
        .select("month_start", "stock_value")
        .orderBy("month_start")
    )


def stock_value_by_store(gold: Warehouse, start: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Closing stock value at standard cost per store and calendar month from ``start``.

    Each store row is expanded into the calendar's months (a fixed, bounded list)
    rather than joined to a month table; the running total is a window per store
    over at most one row per month, taken before the ``start`` filter so earlier
    history counts. NULL before the store's first movement.
    """
    first = F.lit(dt.date(CALENDAR_START.year, CALENDAR_START.month, 1))
    last = F.lit(dt.date(CALENDAR_END.year, CALENDAR_END.month, 1))
    months = gold.dim_store.select(
        "store_key", "store_name",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    ).withColumn("month_key", (F.year("month_start") * 100 + F.month("month_start")).cast("int"))
    per_product = gold.stock_movements().groupBy(
        "store_key", (F.col("date_key") / 100).cast("int").alias("month_key"), "product_key"
    ).agg(F.sum("quantity_change").alias("units"))
    deltas = (
        per_product.join(gold.dim_product.select("product_key", "standard_cost"), "product_key")
        .groupBy("store_key", "month_key")
        .agg(F.sum(F.col("units") * F.col("standard_cost")).alias("delta"))
    )
    running = Window.partitionBy("store_key").orderBy("month_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        months.join(deltas, ["store_key", "month_key"], "left")
        .withColumn("stock_value", F.sum("delta").over(running).cast(TOTAL))
        .filter(F.col("month_start") >= F.lit(start))
        .select(F.col("store_key").alias("store_id"), "store_name", "month_start", "stock_value")
        .orderBy("store_id", "month_start")
    )


def store_stock_turnover(gold: Warehouse, start: dt.date = dt.date(2023, 1, 1),
                         end: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Per store and month in [start, end): COGS of its sales, closing stock value and
    COGS / closing stock value (0 when the stock value is 0); the store drill-down
    of ``monthly_yoy_turnover``."""
    lo, hi = start.year * 100 + start.month, end.year * 100 + end.month
    cogs = gold.sales_per_product(
        F.col("store_key").alias("store_id"), (F.col("date_key") / 100).cast("int").alias("month_key")
    ).groupBy("store_id", "month_key").agg(money_sum(F.col("cogs")).alias("raw_cogs"))
    stock = stock_value_by_store(gold, start=start).withColumn(
        "month_key", (F.year("month_start") * 100 + F.month("month_start")).cast("int")
    ).filter((F.col("month_key") >= lo) & (F.col("month_key") < hi))
    zero = F.lit(0).cast(TOTAL)
    rows = stock.join(cogs, ["store_id", "month_key"], "left").select(
        "store_id", "store_name", "month_start",
        F.coalesce("raw_cogs", zero).alias("cogs"),
        F.coalesce("stock_value", zero).alias("stock_value"),
    )
    return rows.withColumn(
        "turnover", F.when(F.col("stock_value") == 0, F.lit(0.0)).otherwise(ratio("cogs", "stock_value"))
    ).orderBy("store_id", "month_start")


def monthly_yoy_turnover(gold: Warehouse, start: dt.date = dt.date(2023, 1, 1),
                         end: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Per month in [start, end): revenue, COGS, profit, closing stock, prior-year revenue,
    growth and turnover (COGS / closing stock value)."""
    lo, hi = start.year * 100 + start.month, end.year * 100 + end.month
    sales = (
        gold.sales_per_product((F.col("date_key") / 100).cast("int").alias("month_key")).groupBy("month_key")
        .agg(money_sum(F.col("revenue")).alias("raw_revenue"), money_sum(F.col("cogs")).alias("raw_cogs"))
    )
    stock = monthly_closing_stock(gold, start=start).select(
        (F.year("month_start") * 100 + F.month("month_start")).alias("month_key"), "stock_value"
    )
    spine = _month_spine(gold).filter((F.col("month_key") >= lo) & (F.col("month_key") < hi))
    zero = F.lit(0).cast(TOTAL)
    rows = spine.join(sales, "month_key", "left").join(stock.withColumnRenamed("stock_value", "raw_stock"),
                                                      "month_key", "left")
    in_time = Window.orderBy("month_key")
    prior = F.lag("raw_revenue", 12, 0).over(in_time).cast(TOTAL)
    return (
        rows.select(
            "month_key",
            F.date_format("month_start", "yyyy-MMM").alias("month_label"),
            F.coalesce("raw_revenue", zero).alias("revenue"),
            F.coalesce("raw_cogs", zero).alias("cogs"),
            F.coalesce("raw_stock", zero).alias("stock_value"),
            prior.alias("prior_revenue"),
        )
        .withColumn("profit", (F.col("revenue") - F.col("cogs")).cast(TOTAL))
        .withColumn(
            "growth",
            F.when(F.col("prior_revenue") == 0, F.lit(0.0)).otherwise(
                ratio(F.col("revenue") - F.col("prior_revenue"), "prior_revenue")
            ),
        )
        .withColumn(
            "turnover",
            F.when(F.col("stock_value") == 0, F.lit(0.0)).otherwise(ratio("cogs", "stock_value")),
        )
        .orderBy("month_key")
        .select("month_label", "revenue", "cogs", "profit", "stock_value", "prior_revenue", "growth", "turnover")
    )


def net_profit_bridge(silver: RetailTables) -> DataFrame:
    """Per month and category of Completed orders: gross sales, discounts, returns, net sales, cost and net profit.

    Returned units of a line count whatever the return's date and leave both sales
    and cost. Lines are added up per month and product before the product is
    looked up.
    """
    discount = F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(18,2)"))
    back = F.coalesce(F.col("returned"), F.lit(0).cast("bigint"))
    # Returns join on the partitioning by line that the replay check left.
    lines = completed_lines(silver, lines=silver.sales_order_line.join(
        returned_per_line(silver).select("sales_order_line_id", "returned"), "sales_order_line_id", "left"))
    per_product = lines.groupBy(F.trunc("order_date", "month").alias("month"), "product_id").agg(
        F.sum(amount()).alias("gross_sales"), F.sum(F.col("quantity") * discount).alias("discounts"),
        F.sum(back * (F.col("unit_price") - discount)).alias("returns"), F.sum(F.col("quantity") - back).alias("units"))
    return (
        per_product.join(silver.product.select("product_id", "category_name", "standard_cost"), "product_id")
        .groupBy("month", "category_name")
        .agg(*[F.sum(c).cast(TOTAL).alias(c) for c in ("gross_sales", "discounts", "returns")],
             F.sum(F.col("units") * F.col("standard_cost")).cast(TOTAL).alias("cost"))
        .withColumn("net_sales", (F.col("gross_sales") - F.col("discounts") - F.col("returns")).cast(TOTAL))
        .select("month", "category_name", "gross_sales", "discounts", "returns", "net_sales", "cost",
                (F.col("net_sales") - F.col("cost")).cast(TOTAL).alias("net_profit"))
    )
