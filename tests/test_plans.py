"""Plan checks: every analytical job stays in the JVM (no Python UDF), pushes its
filters into the scan, and pairs tables without a key only where the result is
by definition such a product."""

import re

import pytest

from shelfwise.plans import jobs

ANALYTICAL = [
    "annual_profit", "quarterly_yoy", "store_revenue_share", "store_performance", "category_margins",
    "top_margin_products", "product_list_margins", "loss_making_products", "profitable_products",
    "monthly_kpi_scorecard", "profit_snapshot", "executive_kpis", "monthly_closing_stock", "monthly_yoy_turnover",
    "cohort_activity", "cohort_retention", "rfm_segments", "rfm_segment_summary", "rfm_quintile_scores",
    "basket_attach_rate", "store_bundles", "approx_monthly_customers", "unrealized_revenue", "product_days_to_sell",
    "customer_kpis", "yoy_matrix", "revenue_trend", "fct_sales", "fct_purchasing", "fct_purchasing_lenient",
    "fct_inventory", "gold_validation_suite", "sales_velocity", "stock_health", "stock_movement_by_type",
    "category_stock_flow", "store_product_stock_flow", "top_returned_products", "product_return_rate",
    "store_shrinkage", "low_stock_store", "low_stock_store_totals", "low_stock_all_stores",
    "low_stock_all_stores_totals", "inventory_reconciliation", "sales_before_opening", "category_product_counts",
    "column_contract_audit", "foreign_key_audit", "unique_key_audit", "over_returned_lines", "shipment_delays",
    "supplier_lead_time", "supplier_tiers", "category_supply_risk", "sellable_assortment", "report_format",
    "stock_value_by_store", "category_return_rates", "return_reasons", "supplier_fill_rate", "basket_lift",
    "store_stock_turnover", "product_recommendations", "demand_forecast",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTICAL)
def test_no_python_and_no_keyless_pairs(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.monthly_kpi_scorecard(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "sales_order.parquet" in line][0]
    pushed = scan.split("PushedFilters: ")[1]
    assert "EqualTo(order_status,Completed)" in pushed and "GreaterThanOrEq" in pushed


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.store_shrinkage(spark, f"{data_dir}/sf0.001"))
    scan_lines = [line for line in plan.splitlines() if "FileScan parquet" in line and "product" in line]
    assert all("product_name" not in line and "brand" not in line for line in scan_lines)


@pytest.mark.parametrize("buckets", [8, None])
def test_store_by_product_lines_join_on_buckets(spark, data_dir, monkeypatch, buckets):
    from shelfwise.operators import operations
    from shelfwise.sources.raw import RetailTables

    silver = RetailTables(spark, f"{data_dir}/sf0.001")
    monkeypatch.setattr(operations, "PAIRS_PER_BUCKET", 10)  # more buckets than the fewest
    df = operations.opening_stock_orders(silver, buckets=buckets)
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert df.count() == silver.retail_store.count() * silver.product.count()
    assert df.select("store_id", "product_id").distinct().count() == df.count()


# Jobs whose ordered windows run over one row per calendar quarter or month.
CALENDAR_WINDOWS = {"quarterly_yoy", "monthly_closing_stock", "monthly_yoy_turnover"}


@pytest.mark.parametrize("name", ANALYTICAL)
def test_unpartitioned_windows_only_over_calendar_rows(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for line in plan.splitlines():
        if "windowspecdefinition(" not in line:
            continue
        spec = line.split("windowspecdefinition(", 1)[1]
        first = spec.split(",", 1)[0]
        if " ASC " in first or " DESC " in first:
            assert name in CALENDAR_WINDOWS, line.strip()[:160]


@pytest.mark.parametrize("name", ["basket_lift", "unrealized_revenue", "product_recommendations", "profit_snapshot"])
def test_orders_are_dealt_to_tasks_that_follow_the_lines(spark, data_dir, monkeypatch, name):
    from shelfwise.operators import warehouse

    lines = spark.read.parquet(f"{data_dir}/sf0.001/sales_order_line.parquet").count()
    monkeypatch.setattr(warehouse, "LINES_PER_TASK", 50)
    assert -(-lines // 50) > warehouse.LEAST_TASKS
    assert f", {-(-lines // 50)}), REPARTITION_BY_NUM" in _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))


def test_recommendations_are_ranked_in_tasks_that_follow_the_lines(spark, data_dir, monkeypatch):
    from shelfwise.operators import warehouse

    lines = spark.read.parquet(f"{data_dir}/sf0.001/sales_order_line.parquet").count()
    monkeypatch.setattr(warehouse, "LINES_PER_TASK", 50)
    dealt = [line for line in _plan(jobs.product_recommendations(spark, f"{data_dir}/sf0.001")).splitlines()
             if f", {-(-lines // 50)}), REPARTITION_BY_NUM" in line]
    for keys in (r"customer_key#\d+L?, \d", r"customer_key#\d+L?, product_key#\d+L?, \d", r"product_a#\d+L?, rank_bits#\d+, part#\d+, \d"):
        assert any(re.search(rf"hashpartitioning\({keys}", line) for line in dealt), keys


def test_customer_reach_never_sorts_bitmaps(spark, data_dir):
    assert "SortAggregate" not in _plan(jobs.customer_reach(spark, f"{data_dir}/sf0.001"))
