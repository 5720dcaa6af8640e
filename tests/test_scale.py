"""Plans and results that must hold when one product, store or customer dominates."""

from pyspark.sql import functions as F

from shelfwise.functions.formats import percent_text
from shelfwise.operators import customers, insights
from shelfwise.operators.warehouse import Warehouse
from shelfwise.plans import jobs
from shelfwise.sources.raw import RetailTables


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_more_than_a_thousand_scenarios(spark, small_dir):
    gold = Warehouse(RetailTables(spark, small_dir))
    scenarios = spark.range(1500).select(F.col("id").cast("string").alias("scenario"), F.lit(1.0).alias("price_factor"),
                                         F.lit(1.0).alias("cost_factor"))
    rows = insights.what_if_profit(gold, scenarios)
    per_scenario = rows.groupBy("scenario").agg(F.count(F.lit(1)).alias("n"), F.round(F.sum("revenue"), 2).alias("r"))
    assert per_scenario.count() == 1500 and per_scenario.select("n", "r").distinct().count() == 1


def test_lines_are_added_up_before_the_product_lookup(spark, small_dir):
    plan = _plan(jobs.category_margins(spark, small_dir))
    join = plan.index("standard_cost")
    assert "Aggregate [product_key" in plan[join:]


def test_ledger_date_range_reaches_the_scan(spark, small_dir):
    for job in (jobs.fct_inventory, jobs.low_stock_store):
        physical = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        scan = [line for line in physical.splitlines() if "FileScan" in line and "inventory_transaction" in line]
        assert scan and all("GreaterThanOrEqual(transaction_date" in line for line in scan)


def test_busy_customer_day_pairs_match_brute_force(spark, small_dir):
    gold = Warehouse(RetailTables(spark, small_dir))
    lines = spark.range(600).select(  # one customer's day, made up for the test
        F.lit(1).cast("bigint").alias("customer_key"), F.lit(20240105).alias("date_key"), F.lit(1).cast("bigint").alias("store_key"),
        (F.col("id") % 30).alias("product_key"))
    products = spark.range(30).select(
        F.col("id").alias("product_key"), F.concat(F.lit("p"), F.col("id") % 10).alias("product_name"),
        F.when(F.col("id") < 12, "Laptops").otherwise("Cables & Chargers").alias("category_name"))
    gold._cache |= {"sales_lines": lines, "dim_product": products}
    got = {(r.lead_product, r.attached_product): r.pair_count for r in customers.store_bundles(gold).collect()}
    expected = {}
    for a in range(12):
        for b in range(12, 30):
            key = (f"p{a % 10}", f"p{b % 10}")
            expected[key] = expected.get(key, 0) + 20 * 20
    assert got == expected


def test_percent_ties_round_away_from_zero(spark):
    row = spark.createDataFrame([(0.00035, -0.00035)], "a double, b double").select(percent_text(F.col("a")), percent_text(F.col("b"))).first()
    assert tuple(row) == ("0.04%", "-0.04%")
