"""Customer and basket analyses: cohorts, RFM segments and scores, attach rates,
bundles and distinct-customer estimates.

Basket pairs are counted on collapsed inputs: lines are first reduced to one row
per (basket, product) with a count, so a basket contributes one row per pair of
*distinct* items, weighted by the product of their counts, instead of one row per
pair of lines. Hot baskets or products are left to AQE's skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.measures import TOTAL, amount, date_of_key, month_offset, ratio
from shelfwise.operators.finance import completed_lines
from shelfwise.operators.keys import number_rows
from shelfwise.operators.warehouse import Warehouse
from shelfwise.sources.raw import RetailTables

SEGMENTS = ("1. VIP (High Value)", "2. Regular", "3. Occasional", "4. Churn Risk")


def cohort_activity(silver: RetailTables) -> DataFrame:
    """Per cohort month and month offset: active customers and cohort size.

    One shuffle by customer collects each customer's set of active months (at
    most one per calendar month, so bounded) and their first month; offsets are
    exploded from that set and counted per cohort.
    """
    orders = silver.sales_order.filter((F.col("order_status") == "Completed") & F.col("order_date").isNotNull())
    per_customer = orders.groupBy("customer_id").agg(
        F.collect_set(F.trunc("order_date", "month")).alias("months"),
        F.min(F.trunc("order_date", "month")).alias("cohort_month"),
    )
    active = per_customer.select("customer_id", "cohort_month", F.explode("months").alias("month"))
    counts = active.groupBy("cohort_month", month_offset("month", "cohort_month").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Offset 0 is the cohort's own month, where every member is active.
    sizes = counts.filter(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size"
    ).orderBy("cohort_month", "month_offset")


def cohort_retention(silver: RetailTables, offsets: tuple[int, ...] = (0, 1, 2, 3, 6, 12)) -> DataFrame:
    """One row per cohort ('yyyy-MM'): size and the share active at each offset (NULL if none)."""
    activity = cohort_activity(silver)
    shares = [
        F.max(F.when(F.col("month_offset") == k, ratio("active_customers", "cohort_size"))).alias(f"m{k}")
        for k in offsets
    ]
    return (
        activity.groupBy("cohort_month")
        .agg(F.max("cohort_size").alias("cohort_size"), *shares)
        .orderBy(F.desc("cohort_month"))
        .select(F.date_format("cohort_month", "yyyy-MM").alias("cohort"), "cohort_size", *[f"m{k}" for k in offsets])
    )


def rfm_segment(spend: Column, recency_days: Column, orders: Column, vip_spend: float = 200000,
                churn_days: int = 70, occasional_orders: int = 30, recent_days: int = 30) -> Column:
    """The rule-based segment; the first matching rule wins."""
    return (
        F.when(spend >= vip_spend, SEGMENTS[0])
        .when(recency_days >= churn_days, SEGMENTS[3])
        .when((orders < occasional_orders) & (recency_days <= recent_days), SEGMENTS[2])
        .otherwise(SEGMENTS[1])
    )


def rfm_measures(silver: RetailTables) -> DataFrame:
    """Per customer with Completed lines and a shopper row: last order, orders, spend, recency.

    Recency counts back from the latest order date of any status, taken as a
    scalar subquery rather than a join.
    """
    anchor = silver.sales_order.agg(F.max("order_date")).scalar()
    per_order = completed_lines(silver).groupBy("customer_id", "sales_order_id").agg(
        F.sum(amount()).alias("spend"), F.max("order_date").alias("order_date")
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("spend").cast(TOTAL).alias("spend"),
    )
    names = silver.shopper.select(
        "customer_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name")
    )
    return per_customer.join(names, "customer_id").select(
        "customer_id", "full_name",
        F.datediff(F.to_date(anchor), F.to_date("last_order")).alias("recency_days"),
        "orders", "spend",
    )


def rfm_segments(silver: RetailTables, **thresholds) -> DataFrame:
    """Per customer with Completed purchases: recency, frequency, spend and segment."""
    m = rfm_measures(silver)
    return m.withColumn(
        "segment", rfm_segment(F.col("spend"), F.col("recency_days"), F.col("orders"), **thresholds)
    )


def warehouse_customer_segments(gold: Warehouse, **thresholds) -> DataFrame:
    """Per customer key on fct_sales (all statuses): recency, orders, spend and segment."""
    per_order = gold.fct_sales.groupBy("customer_key", "sales_order_id").agg(
        F.sum(amount()).alias("spend"), F.max("date_key").alias("date_key")
    )
    per_customer = per_order.groupBy("customer_key").agg(
        F.max("date_key").alias("last_key"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("spend").cast(TOTAL).alias("spend"),
    )
    # The latest fact date is read off the per-customer rows, so the subquery
    # shares their stages instead of scanning the facts again.
    latest = per_customer.agg(F.max("last_key")).scalar()
    recency = F.datediff(date_of_key(latest), date_of_key("last_key"))
    return per_customer.select("customer_key", recency.alias("recency_days"), "orders", "spend").withColumn(
        "segment", rfm_segment(F.col("spend"), F.col("recency_days"), F.col("orders"), **thresholds)
    )


def rfm_segment_summary(gold: Warehouse, **thresholds) -> DataFrame:
    """Per segment on the warehouse: customers, minimum orders, mean and total spend."""
    return (
        warehouse_customer_segments(gold, **thresholds)
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.min("orders").alias("min_orders"),
            F.sum("spend").cast(TOTAL).alias("total_spend"),
        )
        .select("segment", "customers", "min_orders", ratio("total_spend", "customers").alias("avg_spend"),
                "total_spend")
        .orderBy("segment")
    )


def _quintile_score(value: Column, bounds: Column) -> Column:
    """1 + the number of quintile boundaries the value is strictly above."""
    passed = [F.when(value > bounds.getItem(i), 1).otherwise(0) for i in range(4)]
    return F.least(F.lit(1) + passed[0] + passed[1] + passed[2] + passed[3], F.lit(5)).cast("int")


def rfm_quintile_scores(silver: RetailTables) -> DataFrame:
    """Score each customer 1-5 on recency, frequency and spend.

    A customer's score is 1 + floor(5 p), p being the share of customers strictly
    worse on that measure. p >= k/5 exactly when the value is above the value at
    rank ceil(k N / 5), so four values per measure decide every score. They are
    read off the customers numbered in the order of each measure, with the
    customer id parting equal values between tasks. Recency is negated so that
    larger is better on all three measures.
    """
    m = rfm_measures(silver).select(
        "customer_id",
        (-F.col("recency_days")).cast(TOTAL).alias("r"),
        F.col("orders").cast(TOTAL).alias("f"),
        F.col("spend").alias("s"),
    )
    values = m.select("customer_id", F.posexplode(F.array("r", "f", "s")).alias("measure", "value"))
    ranked = number_rows(values, ["measure", "value", "customer_id"], name="rank")
    n = ranked.count() // 3
    ranks = [measure * n + -(-k * n // 5) for measure in range(3) for k in range(1, 5)]
    at = {row["rank"]: row["value"] for row in ranked.filter(F.col("rank").isin(ranks)).select("rank", "value").collect()}
    bounds = [F.array(*[F.lit(at.get(rank)).cast(TOTAL) for rank in ranks[i : i + 4]]) for i in (0, 4, 8)]
    scored = m.select(
        "customer_id",
        _quintile_score(F.col("r"), bounds[0]).alias("r_score"),
        _quintile_score(F.col("f"), bounds[1]).alias("f_score"),
        _quintile_score(F.col("s"), bounds[2]).alias("m_score"),
    )
    return scored.withColumn(
        "rfm_code", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                             F.col("m_score").cast("string"))
    )


def basket_attach_rate(silver: RetailTables, n: int | None = 50) -> DataFrame:
    """Directed line pairs within an order, per lead product and attached product name.

    Each order is first reduced to (order, product, line count), combining
    map-side, and paired with itself on the order: product pair (a, b) gets
    c(a) x c(b) line pairs, so an order emits one row per pair of distinct
    products, not per pair of lines. Only then are the pair totals, one row per
    product pair, named through the product table and summed per attached name.
    """
    per_order = silver.sales_order_line.groupBy("sales_order_id", "product_id").agg(F.count(F.lit(1)).alias("c"))
    lead = per_order.select("sales_order_id", F.col("product_id").alias("lead_product_id"), F.col("c").alias("ca"))
    other = per_order.select("sales_order_id", F.col("product_id").alias("other_id"), F.col("c").alias("cb"))
    product_pairs = (
        lead.join(other, "sales_order_id")
        .filter(F.col("lead_product_id") != F.col("other_id"))
        .groupBy("lead_product_id", "other_id")
        .agg(F.sum(F.col("ca") * F.col("cb")).alias("pairs"))
    )
    names = silver.product.select("product_id", "product_name")
    pairs = (
        product_pairs.join(names.withColumnRenamed("product_id", "other_id")
                           .withColumnRenamed("product_name", "attached_product_name"), "other_id")
        .groupBy("lead_product_id", "attached_product_name")
        .agg(F.sum("pairs").cast("bigint").alias("pair_count"))
    )
    lead_lines = per_order.groupBy(F.col("product_id").alias("lead_product_id")).agg(F.sum("c").alias("lead_lines"))
    leads = lead_lines.join(
        names.withColumnRenamed("product_id", "lead_product_id").withColumnRenamed("product_name", "lead_product_name"),
        "lead_product_id",
    )
    out = pairs.join(leads, "lead_product_id").select(
        "lead_product_id", "lead_product_name", "attached_product_name", "pair_count",
        ratio("pair_count", "lead_lines").alias("attach_rate"),
    ).orderBy("lead_product_name", F.desc("pair_count"), "lead_product_id", "attached_product_name")
    return out.limit(n) if n is not None else out


def store_bundles(gold: Warehouse, lead: str = "Laptops", attached: str = "Cables & Chargers",
                  parts: int = 8) -> DataFrame:
    """Lead-category lines paired with attached-category lines of the same customer and day.

    Only lines of the two categories are built, and both sides are collapsed to
    counts per customer, day and name before the join. The lead side of a
    customer's day is dealt over ``parts`` join keys and the attached side repeated
    on each, so one very busy customer does not pair up in a single task.
    """
    products = gold.dim_product.filter(F.col("category_name").isin(lead, attached)).select(
        "product_key", "product_name", "category_name")
    lines = gold.sales_lines.select("customer_key", "date_key", "store_key", "product_key").join(products, "product_key")
    counts = lines.groupBy("customer_key", "date_key", "store_key", "category_name", "product_name").agg(F.count(F.lit(1)).alias("n"))
    lead_side = (
        counts.filter(F.col("category_name") == lead)
        .join(gold.dim_store.select("store_key", "store_name"), "store_key")
        .groupBy("customer_key", "date_key", "store_name", F.col("product_name").alias("lead_product"))
        .agg(F.sum("n").alias("a"))
        .withColumn("part", F.pmod(F.xxhash64("store_name", "lead_product"), F.lit(parts)).cast("int"))
    )
    attached_side = (
        counts.filter(F.col("category_name") == attached)
        .groupBy("customer_key", "date_key", F.col("product_name").alias("attached_product"))
        .agg(F.sum("n").alias("b"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    )
    pairs = (
        lead_side.join(attached_side, ["customer_key", "date_key", "part"])
        .groupBy("store_name", "lead_product", "attached_product")
        .agg(F.sum(F.col("a") * F.col("b")).cast("bigint").alias("pair_count"))
    )
    per_lead = Window.partitionBy("store_name", "lead_product")
    return pairs.withColumn("share", ratio("pair_count", F.sum("pair_count").over(per_lead))).orderBy(
        "store_name", F.desc("pair_count"), "lead_product", "attached_product"
    )


def approx_monthly_customers(silver: RetailTables, rsd: float = 0.01) -> DataFrame:
    """Per store and month: exact order count and a HyperLogLog++ estimate of distinct customers.

    The sketch merges map-side, so no customer id crosses the shuffle; the
    estimate is clamped to [1, orders], which any true count satisfies.
    """
    orders = silver.sales_order.filter(F.col("order_date").isNotNull())
    agg = orders.groupBy("store_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).alias("estimate"),
    )
    customers = F.least(F.greatest(F.col("estimate"), F.lit(1)), F.col("orders")).cast("bigint")
    return agg.select("store_id", "month", "orders", customers.alias("customers"))


def customer_lifetime_value(gold: Warehouse) -> DataFrame:
    """Per customer with sales: first and last order date, months between, orders, revenue and profit.

    Covers all history and every order status, as the warehouse segments do.
    Lines are added up per order and then per customer.
    """
    per_order = gold.fct_sales.groupBy("customer_key", "sales_order_id").agg(
        F.min("date_key").alias("day"), F.sum(amount()).alias("revenue"),
        F.sum(amount("quantity", "standard_cost")).alias("cogs"))
    totals = per_order.groupBy("customer_key").agg(
        date_of_key(F.min("day")).alias("first_order_date"), date_of_key(F.max("day")).alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(TOTAL).alias("revenue"), F.sum("cogs").alias("cogs"))
    return totals.join(gold.dim_customer.select("customer_key", "full_name"), "customer_key").select(
        "customer_key", "full_name", "first_order_date", "last_order_date",
        month_offset("last_order_date", "first_order_date").alias("tenure_months"), "orders", "revenue",
        (F.col("revenue") - F.col("cogs")).cast(TOTAL).alias("profit"))


REACH = ["store_key", "month", "category_name"]


def customer_bitmaps(gold: Warehouse) -> DataFrame:
    """Who bought, per store, month and category: exact bitmaps of 64 customer keys each.

    Bitmaps of several groups merge into that of their union, so this table alone
    answers every roll-up without the facts. Each is one number: most groups have few
    customers, for whom wider bitmaps would be nearly empty.
    """
    month = F.trunc(date_of_key("date_key"), "month").alias("month")
    bought = gold.sales_lines.select("store_key", month, "product_key", "customer_key").distinct()
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("customer_key").bitwiseAND(F.lit(63)).cast("int"))
    return bought.join(gold.dim_product.select("product_key", "category_name"), "product_key").groupBy(
        *REACH, F.shiftright("customer_key", 6).alias("part")).agg(F.bit_or(bit).alias("customers"))


#: Stored bitmaps that one task adds to all roll-ups, and the fewest tasks.
BITMAPS_PER_TASK, LEAST_TASKS = 250_000, 16


def customer_reach(bitmaps: DataFrame) -> DataFrame:
    """Exact distinct customers for every choice of store, month and category, from ``customer_bitmaps``."""
    sets = [[name for i, name in enumerate(REACH) if kept >> i & 1] for kept in range(7, -1, -1)]
    gone = F.struct(*[F.grouping(name).alias(name) for name in REACH])
    # Bitmaps of the same customers meet in one task, which merges most of them before the shuffle.
    dealt = bitmaps.repartition(max(LEAST_TASKS, -(-bitmaps.count() // BITMAPS_PER_TASK)), "part")
    merged = dealt.groupingSets([[*kept, "part"] for kept in sets], *REACH, "part").agg(
        F.bit_count(F.bit_or("customers")).alias("customers"), gone.alias("gone"))
    names = [F.when(F.col(f"gone.{name}") == 0, F.lit(name.split("_")[0])) for name in REACH]
    level = F.concat_ws(",", *names)
    return merged.groupBy(F.when(level == "", "all").otherwise(level).alias("level"), *REACH).agg(F.sum("customers").alias("customers"))
