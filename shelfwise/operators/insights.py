"""Dashboard measures: store row security, product attachment and unrealized
revenue, days to sell, customer KPIs, calendar-aligned year-over-year, revenue
trend, KPI alerts and what-if profit.

These follow the dashboards' descriptions; where no formula was given the
definition is stated on the function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.measures import TOTAL, amount, date_of_key, ratio
from shelfwise.operators.customers import SEGMENTS, warehouse_customer_segments
from shelfwise.operators.warehouse import Warehouse

#: Parts into which the buyers of one product are dealt.
BUYER_PARTS = 8


def _key(d: dt.date) -> int:
    return int(d.strftime("%Y%m%d"))


def store_row_security(facts: DataFrame, security_mapping: DataFrame, user: str) -> DataFrame:
    """Keep the rows of the stores mapped to ``user`` (exact match); no mapping, no rows.

    Works on any fact with a ``store_key`` and keeps its columns. A filter for
    reporting, not an access-control boundary.
    """
    allowed = security_mapping.filter(F.col("user_email") == user).select("store_key")
    return facts.join(allowed, "store_key", "left_semi").select(facts.columns)


def unrealized_revenue(gold: Warehouse) -> DataFrame:
    """Per ordered product pair (a, b) bought together: orders with both, a's attachment
    rate to b, and (orders with a but not b) x b's list price.

    Orders are collapsed to distinct (order, product) first, so the self-join
    emits one row per pair of distinct products in an order. Products are looked
    up for the totals only, one row per product or pair.
    """
    per_product, both = _basket_pairs(gold)
    orders_with_a = per_product.select(F.col("product_key").alias("product_a"), F.col("orders").alias("n_a"))
    prices = gold.dim_product.select(F.col("product_key").alias("product_b"), "unit_price")
    return (
        both.join(orders_with_a, "product_a")
        .join(prices, "product_b")
        .select(
            "product_a", "product_b", "orders_with_both",
            ratio("orders_with_both", "n_a").alias("attachment_rate"),
            ((F.col("n_a") - F.col("orders_with_both")) * F.col("unit_price")).cast(TOTAL).alias("unrealized_revenue"),
        )
    )


def _basket_pairs(gold: Warehouse) -> tuple[DataFrame, DataFrame]:
    """(orders per product, orders per ordered product pair) over distinct (order, product).

    A task first counts the pairs of its own orders, in a table that grows with them. Orders
    are therefore dealt to a number of tasks that follows the lines, so each table stays small.
    """
    baskets = gold.dealt(gold.sales_lines.select("sales_order_id", "product_key").distinct(), "sales_order_id")
    a = baskets.select("sales_order_id", F.col("product_key").alias("product_a"))
    b = baskets.select("sales_order_id", F.col("product_key").alias("product_b"))
    both = (
        a.join(b, "sales_order_id")
        .filter(F.col("product_a") != F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_with_both"))
    )
    per_product = baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders")).join(
        gold.dim_product.select("product_key"), "product_key", "left_semi")
    return per_product, both


def basket_lift(gold: Warehouse) -> DataFrame:
    """Per ordered product pair (a, b) bought together: support, confidence and lift.

    support = orders with both / all orders with facts; confidence = orders with
    both / orders with a; lift = confidence / (orders with b / all orders), above
    1 when b is bought with a more often than on its own.
    """
    per_product, both = _basket_pairs(gold)
    total = gold.fct_sales.agg(F.count_distinct("sales_order_id")).scalar()
    with_a = per_product.select(F.col("product_key").alias("product_a"), F.col("orders").alias("n_a"))
    with_b = per_product.select(F.col("product_key").alias("product_b"), F.col("orders").alias("n_b"))
    joined = both.join(with_a, "product_a").join(with_b, "product_b")
    confidence = ratio("orders_with_both", "n_a")
    return joined.select(
        "product_a", "product_b", "orders_with_both",
        ratio("orders_with_both", total).alias("support"),
        confidence.alias("confidence"),
        F.try_divide(confidence, ratio("n_b", total)).alias("lift"),
    )


def product_recommendations(gold: Warehouse, best: int = 5, least_orders: int = 5) -> DataFrame:
    """Per customer: the ``best`` products they never bought that go best with what they bought.

    A product's score is its highest attachment rate to any product of the customer,
    over pairs in at least ``least_orders`` orders; equal scores go by product key.

    A customer of n products needs only the first n + best - 1 partners of each: at most
    n - 1 of those are bought, so ``best`` better ones always remain before any later
    partner. Partners are therefore joined by product and by the length of their rank in
    bits, which skips the long tails and keeps the join an equality.

    The steps that sort or group by customer are dealt to tasks whose number follows the
    sales lines, so more customers make more tasks, not larger ones. Buyers of one
    product are spread over up to ``BUYER_PARTS`` tasks.
    """
    per_product, both = _basket_pairs(gold)
    orders_with_a = per_product.select(F.col("product_key").alias("product_a"), F.col("orders").alias("n_a"))
    known = gold.dim_product.select(F.col("product_key").alias("product_b"))
    likeliest = Window.partitionBy("product_a").orderBy(F.desc("score"), "product_b")
    bits = lambda number: F.length(F.bin(number))
    partners = (
        both.filter(F.col("orders_with_both") >= least_orders)
        .join(orders_with_a, "product_a")
        .join(known, "product_b", "left_semi")
        .withColumn("score", ratio("orders_with_both", "n_a"))
        .withColumn("place", F.row_number().over(likeliest))
        .select("product_a", "product_b", "score", "place", bits("place").alias("rank_bits"))
    )
    bought = gold.sales_lines.select("customer_key", "product_key").distinct()
    depth = F.count(F.lit(1)).over(Window.partitionBy("customer_key")) + (best - 1)
    wanted = gold.dealt(bought, "customer_key").withColumn("depth", depth).select(
        "customer_key", F.col("product_key").alias("product_a"), "depth",
        F.explode(F.sequence(F.lit(1), bits("depth"))).alias("rank_bits"),
        F.pmod(F.hash("customer_key"), F.lit(BUYER_PARTS)).alias("part"))
    partners = partners.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(BUYER_PARTS - 1))))
    keys = ["product_a", "rank_bits", "part"]
    offers = gold.dealt(wanted, *keys).join(partners, keys).filter("place <= depth").select(
        "customer_key", F.col("product_b").alias("product_key"), "score")
    scored = gold.dealt(offers, "customer_key", "product_key").groupBy("customer_key", "product_key").agg(F.max("score").alias("score"))
    favourites = Window.partitionBy("customer_key").orderBy(F.desc("score"), "product_key")
    return (
        gold.dealt(scored.join(bought, ["customer_key", "product_key"], "left_anti"), "customer_key")
        .withColumn("rank", F.row_number().over(favourites))
        .filter(F.col("rank") <= best)
        .select("customer_key", "rank", "product_key", "score")
    )


def product_days_to_sell(gold: Warehouse, start: dt.date = dt.date(2025, 1, 1),
                         end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Per product: revenue, profit and margin in [start, end], units on hand at ``end`` and
    days to sell them at the period's mean daily units sold (NULL when none sold)."""
    days = (end - start).days + 1
    sales = gold.sales_per_product(where=F.col("date_key").between(_key(start), _key(end))).select(
        "product_key", F.col("revenue").cast(TOTAL).alias("revenue"), "cogs", "units")
    stock = gold.stock_movements().filter(F.col("date_key") <= _key(end)).groupBy("product_key").agg(
        F.sum("quantity_change").cast("bigint").alias("closing_units")
    ).join(gold.dim_product.select("product_key"), "product_key", "left_semi")
    joined = sales.join(stock, "product_key", "full")
    units = F.col("units")
    return joined.select(
        "product_key", "revenue",
        (F.col("revenue") - F.col("cogs")).cast(TOTAL).alias("profit"),
        ratio(F.col("revenue") - F.col("cogs"), "revenue").alias("margin"),
        "closing_units",
        F.when(units != 0, F.col("closing_units").cast("double") * days / units.cast("double")).alias("days_to_sell"),
    )


def customer_kpis(gold: Warehouse, start: dt.date = dt.date(2025, 1, 1), end: dt.date = dt.date(2025, 12, 31),
                  state: str | None = None, segment: str | None = None, **thresholds) -> DataFrame:
    """Average order value, VIP customers and Churn Risk revenue over [start, end].

    Segments come from all history on the warehouse; the period, the customer's
    ``state`` and the ``segment`` filters apply afterwards.
    """
    segments = warehouse_customer_segments(gold, **thresholds).select("customer_key", "segment")
    if segment is not None:
        segments = segments.filter(F.col("segment") == segment)
    facts = gold.fct_sales.filter(F.col("date_key").between(_key(start), _key(end)))
    if state is not None:
        facts = facts.join(gold.dim_customer.filter(F.col("state") == state).select("customer_key"),
                           "customer_key", "left_semi")
    per_customer = facts.groupBy("customer_key").agg(
        F.sum(amount()).alias("revenue"), F.count_distinct("sales_order_id").alias("orders")
    ).join(segments, "customer_key", "left" if segment is None else "inner")
    return per_customer.agg(
        ratio(F.sum("revenue"), F.sum("orders")).alias("avg_order_value"),
        F.count_if(F.col("segment") == SEGMENTS[0]).cast("bigint").alias("vip_customers"),
        F.coalesce(F.sum(F.when(F.col("segment") == SEGMENTS[3], F.col("revenue"))), F.lit(0))
        .cast(TOTAL).alias("churn_risk_revenue"),
    )


def yoy_matrix(gold: Warehouse, store: str | None = None, brand: str | None = None,
               category: str | None = None) -> DataFrame:
    """Monthly revenue against the same calendar month one year earlier (NULL if none).

    Optional filters keep facts of stores with that name, products of that brand
    and products of that category; the comparison is by calendar month, so a
    month without sales never shifts it.
    """
    month = [(F.col("date_key") / 10000).cast("int").alias("year"), ((F.col("date_key") / 100) % 100).cast("int").alias("month")]
    facts = gold.sales_per_product(*month, *["store_key"] * (store is not None))
    if store is not None:
        facts = facts.join(gold.dim_store.filter(F.col("store_name") == store).select("store_key"),
                           "store_key", "left_semi")
    if brand is not None or category is not None:
        products = gold.dim_product
        if brand is not None:
            products = products.filter(F.col("brand") == brand)
        if category is not None:
            products = products.filter(F.col("category_name") == category)
        facts = facts.join(products.select("product_key"), "product_key", "left_semi")
    monthly = facts.groupBy("year", "month").agg(F.sum("revenue").cast(TOTAL).alias("revenue"))
    prior = monthly.select(
        (F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prior_year_revenue")
    )
    return (
        monthly.join(prior, ["year", "month"], "left")
        .withColumn("growth", ratio(F.col("revenue") - F.col("prior_year_revenue"), "prior_year_revenue"))
        .select("year", "month", "revenue", "prior_year_revenue", "growth")
        .orderBy("year", "month")
    )


def revenue_trend(gold: Warehouse, start: dt.date = dt.date(2023, 1, 1), end: dt.date = dt.date(2025, 12, 31),
                  by_store: bool = True) -> DataFrame:
    """Monthly revenue in [start, end], per store name when ``by_store``."""
    month = F.trunc(date_of_key("date_key"), "month").alias("month_start")
    facts = gold.sales_per_product(month, *["store_key"] * by_store, where=F.col("date_key").between(_key(start), _key(end)))
    if not by_store:
        return facts.groupBy("month_start").agg(F.sum("revenue").cast(TOTAL).alias("revenue")).orderBy("month_start")
    per_store = facts.groupBy("month_start", "store_key").agg(F.sum("revenue").alias("revenue"))
    return (
        per_store.join(gold.dim_store.select("store_key", "store_name"), "store_key")
        .groupBy("month_start", "store_name")
        .agg(F.sum("revenue").cast(TOTAL).alias("revenue"))
        .orderBy("month_start", "store_name")
    )


def kpi_alerts(kpis: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules (metric, direction 'below' or 'above', limit) whose KPI value crosses the limit."""
    joined = rules.join(kpis, "metric")
    crossed = ((F.col("direction") == "below") & (F.col("value") < F.col("limit"))) | (
        (F.col("direction") == "above") & (F.col("value") > F.col("limit"))
    )
    return joined.filter(crossed).select(
        "metric", "direction", F.col("limit").cast("double").alias("limit"), "value"
    ).orderBy("metric", "direction")


def what_if_profit(gold: Warehouse, scenarios: DataFrame, buckets: int = 64) -> DataFrame:
    """Revenue, profit and margin per scenario and category at constant volume.

    The result is every scenario (scenario, price_factor, cost_factor) for every
    category by definition. Facts are reduced to one row per category first. Each
    scenario falls into one of ``buckets`` buckets, each category is repeated once
    per bucket, and an equality join pairs them, so any number of scenarios
    spreads over the tasks.
    """
    per_category = (
        gold.sales_per_product().select("product_key", "revenue", "cogs").join(gold.dim_product.select("product_key", "category_name"), "product_key")
        .groupBy("category_name")
        .agg(F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"))
    )
    repeated = per_category.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    dealt = scenarios.withColumn("_bucket", F.pmod(F.xxhash64(*scenarios.columns), F.lit(buckets)).cast("int"))
    applied = dealt.join(repeated, "_bucket").select(
        "scenario", "category_name",
        (F.col("revenue").cast("double") * F.col("price_factor").cast("double")).alias("revenue"),
        (F.col("cogs").cast("double") * F.col("cost_factor").cast("double")).alias("cost"),
    )
    return applied.select(
        "scenario", "category_name", "revenue", (F.col("revenue") - F.col("cost")).alias("profit"),
        ratio(F.col("revenue") - F.col("cost"), "revenue").alias("margin"),
    ).orderBy("scenario", "category_name")


def branch_performance_by_user(gold: Warehouse, store_access: DataFrame) -> DataFrame:
    """Sales and stock figures of every store that a user may see, per user and store.

    Figures are added up per store once and then handed to its users, so all users
    of a store get the same ones. E-mails are compared as given.
    """
    orders = gold.fct_sales.groupBy("store_key", "sales_order_id").agg(
        F.sum(amount()).alias("revenue"), F.sum(amount("quantity", "standard_cost")).alias("cost"))
    sales = orders.groupBy("store_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"))
    stock = gold.fct_inventory.groupBy("store_key").agg(F.sum("quantity_change").alias("stock_units"))
    stores = gold.dim_store.select("store_key", "store_name").join(sales, "store_key", "left").join(stock, "store_key", "left")
    figure = lambda c: F.coalesce(F.col(c), F.lit(0))
    grants = store_access.select("user_email", F.col("store_id").alias("store_key")).distinct()
    return grants.join(stores, "store_key").select(
        "user_email", F.col("store_key").alias("store_id"), "store_name", figure("orders").cast("bigint").alias("orders"),
        figure("revenue").cast(TOTAL).alias("revenue"), (figure("revenue") - figure("cost")).cast(TOTAL).alias("profit"),
        figure("stock_units").cast("bigint").alias("stock_units"))
