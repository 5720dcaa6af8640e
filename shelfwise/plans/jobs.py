"""Runnable jobs: each reads the raw retail tables at ``location`` and returns one
result DataFrame.

Analytical jobs are lazy: they return the plan and Spark runs it when the caller
collects or writes it. Jobs whose purpose is to change tables (loads, refreshes,
merges, postings, streams) write their tables under a fresh folder inside the
cluster's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import baskets, costing, customers, finance, forecast, insights, inventory, operations, persons, quality, returns, supply
from shelfwise.operators.keys import number_rows
from shelfwise.operators.present import report_format as render
from shelfwise.operators.warehouse import Warehouse
from shelfwise.operators import warehouse
from shelfwise.plans import gold as gold_plan
from shelfwise.plans import silver as silver_plan
from shelfwise.sources.raw import RetailTables, table_path
from shelfwise.sources.sinks import new_version, publish_version, read_version, run_dir, table_write
from shelfwise.streaming.ledger import StockTable, alert_table, ledger_stream, low_stock_list


def _silver(spark: SparkSession, location: str) -> RetailTables:
    return RetailTables(spark, location)


def _gold(spark: SparkSession, location: str) -> Warehouse:
    return Warehouse(RetailTables(spark, location))


# Finance and sales ---------------------------------------------------------------

def annual_profit(spark: SparkSession, location: str) -> DataFrame:
    """Profit and margin of Completed orders per calendar year."""
    return finance.annual_profit(_silver(spark, location))


def quarterly_yoy(spark: SparkSession, location: str) -> DataFrame:
    """Quarterly revenue and profit with year-to-date totals and a four-quarters-back comparison."""
    return finance.quarterly_yoy(_silver(spark, location))


def store_revenue_share(spark: SparkSession, location: str) -> DataFrame:
    """Each store's revenue and its percentage of all revenue."""
    return finance.store_revenue_share(_gold(spark, location))


def store_performance(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, order count and mean line value per store name."""
    return finance.store_performance(_gold(spark, location))


def category_margins(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, cost, profit and margin percentage per product category."""
    return finance.category_margins(_gold(spark, location))


def top_margin_products(spark: SparkSession, location: str) -> DataFrame:
    """The ten product groups with the best margin since 2023."""
    return finance.top_margin_products(_gold(spark, location))


def product_list_margins(spark: SparkSession, location: str) -> DataFrame:
    """List-price margin of each categorised product, with its parent category."""
    return finance.product_list_margins(_silver(spark, location))


def loss_making_products(spark: SparkSession, location: str) -> DataFrame:
    """Products sold below cost after discounts, with the loss they made."""
    return finance.loss_making_products(_silver(spark, location))


def profitable_products(spark: SparkSession, location: str) -> DataFrame:
    """Products sold above cost after a discount, with their unit profit."""
    return finance.profitable_products(_silver(spark, location))


def monthly_kpi_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Monthly orders, customers and revenue of the last twelve months."""
    return finance.monthly_kpi_scorecard(_silver(spark, location))


def profit_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, profit and orders per month, store and category."""
    return finance.profit_snapshot(_gold(spark, location))


def executive_kpis(spark: SparkSession, location: str) -> DataFrame:
    """The five headline figures of the executive page."""
    return finance.executive_kpis(_gold(spark, location))


def monthly_closing_stock(spark: SparkSession, location: str) -> DataFrame:
    """Stock value at standard cost at the end of each month."""
    return finance.monthly_closing_stock(_gold(spark, location))


def monthly_yoy_turnover(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue, cost, stock value, prior-year revenue, growth and turnover."""
    return finance.monthly_yoy_turnover(_gold(spark, location))


def stock_value_by_store(spark: SparkSession, location: str) -> DataFrame:
    """Stock value at standard cost per store at the end of each month."""
    return finance.stock_value_by_store(_gold(spark, location))


def store_stock_turnover(spark: SparkSession, location: str) -> DataFrame:
    """Per store and month: cost of sales over closing stock value."""
    return finance.store_stock_turnover(_gold(spark, location))


def category_return_rates(spark: SparkSession, location: str) -> DataFrame:
    """Customer return rate per category."""
    return returns.category_return_rates(_silver(spark, location))


def return_reasons(spark: SparkSession, location: str) -> DataFrame:
    """Returns and units per cleaned return reason."""
    return returns.return_reasons(_silver(spark, location))


def supplier_fill_rate(spark: SparkSession, location: str) -> DataFrame:
    """Units received against units ordered per supplier and month."""
    return supply.supplier_fill_rate(_silver(spark, location))


def report_format(spark: SparkSession, location: str) -> DataFrame:
    """annual_profit's money and margin as report display text."""
    profit = finance.annual_profit(_silver(spark, location))
    return render(profit, {"revenue": "C2", "cogs": "C2", "profit": "C2", "margin": "P2"}, keep=("year",))


# Customers and baskets -----------------------------------------------------------

def cohort_activity(spark: SparkSession, location: str) -> DataFrame:
    """Active customers per first-order cohort and month offset."""
    return customers.cohort_activity(_silver(spark, location))


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Share of each cohort active 0-12 months after its first order."""
    return customers.cohort_retention(_silver(spark, location))


def rfm_segments(spark: SparkSession, location: str) -> DataFrame:
    """Recency, frequency, spend and rule-based segment per customer."""
    return customers.rfm_segments(_silver(spark, location))


def rfm_segment_summary(spark: SparkSession, location: str) -> DataFrame:
    """Customers and spend per segment on the warehouse."""
    return customers.rfm_segment_summary(_gold(spark, location))


def rfm_quintile_scores(spark: SparkSession, location: str) -> DataFrame:
    """1-5 recency, frequency and spend scores per customer."""
    return customers.rfm_quintile_scores(_silver(spark, location))


def basket_attach_rate(spark: SparkSession, location: str) -> DataFrame:
    """Line pairs bought in one order, per lead product and attached name."""
    return customers.basket_attach_rate(_silver(spark, location))


def store_bundles(spark: SparkSession, location: str) -> DataFrame:
    """Laptop and cable purchases by one customer on one day, per store."""
    return customers.store_bundles(_gold(spark, location))


def approx_monthly_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct customers per store and month."""
    return customers.approx_monthly_customers(_silver(spark, location))


# Dashboard measures --------------------------------------------------------------

def unrealized_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Revenue left on the table where one product of a pair was bought without the other."""
    return insights.unrealized_revenue(_gold(spark, location))


def basket_lift(spark: SparkSession, location: str) -> DataFrame:
    """Support, confidence and lift of product pairs bought together."""
    return insights.basket_lift(_gold(spark, location))


def product_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """The five products each customer has not bought yet that best go with what they have."""
    return insights.product_recommendations(_gold(spark, location))


def demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Unit sales expected in December 2025 per store and category, so purchasing can order ahead."""
    return forecast.demand_forecast(_silver(spark, location))


def product_days_to_sell(spark: SparkSession, location: str) -> DataFrame:
    """Per product: 2025 revenue, margin and days to sell the closing stock."""
    return insights.product_days_to_sell(_gold(spark, location))


def customer_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Average order value, VIP count and churn-risk revenue for 2025."""
    return insights.customer_kpis(_gold(spark, location))


def yoy_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue against the same month one year earlier."""
    return insights.yoy_matrix(_gold(spark, location))


def revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue per store for 2023-2025."""
    return insights.revenue_trend(_gold(spark, location))


# Warehouse -----------------------------------------------------------------------

def dim_product(spark: SparkSession, location: str) -> DataFrame:
    """The product dimension."""
    return warehouse.dim_product(_silver(spark, location))


def dim_store(spark: SparkSession, location: str) -> DataFrame:
    """The store dimension."""
    return warehouse.dim_store(_silver(spark, location))


def dim_customer(spark: SparkSession, location: str) -> DataFrame:
    """The customer dimension."""
    return warehouse.dim_customer(_silver(spark, location))


def dim_supplier(spark: SparkSession, location: str) -> DataFrame:
    """The supplier dimension."""
    return warehouse.dim_supplier(_silver(spark, location))


def fct_sales(spark: SparkSession, location: str) -> DataFrame:
    """The sales fact, one row per sales line."""
    return warehouse.fct_sales(_silver(spark, location))


def fct_purchasing(spark: SparkSession, location: str) -> DataFrame:
    """The strict purchasing fact, one row per fully matched receipt."""
    return warehouse.fct_purchasing(_silver(spark, location))


def fct_purchasing_lenient(spark: SparkSession, location: str) -> DataFrame:
    """The published purchasing fact, unknown supplier or date as key 0."""
    return warehouse.fct_purchasing_lenient(_silver(spark, location))


def fct_inventory(spark: SparkSession, location: str) -> DataFrame:
    """The stock movement fact, one row per ledger movement."""
    return warehouse.fct_inventory(_silver(spark, location))


def gold_validation_suite(spark: SparkSession, location: str) -> DataFrame:
    """Row-count, orphan-key and revenue reconciliation of silver and gold."""
    silver = _silver(spark, location)
    return quality.gold_validation_suite(silver, Warehouse(silver))


def silver_load(spark: SparkSession, location: str) -> DataFrame:
    """Write silver and quarantine tables under a new run folder; report the counts."""
    target = silver_plan.write_silver(spark, location)
    return silver_plan.silver_report(spark, location, target)


def silver_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Write the quarantine table under a new run folder and return it."""
    target = run_dir(spark, "quarantine")
    # Each task writes its own files into the table's partition folder; no shuffle
    # by table name, which would send a large table's rejects to one task.
    table_write(quality.silver_quarantine(_silver(spark, location)), target, partition_by=["table_name"])
    return spark.read.schema(silver_plan.QUARANTINE_SCHEMA).parquet(target).select("table_name", "row_id", "rules")


def gold_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Load silver, publish a new gold version and report its row counts."""
    return gold_plan.gold_refresh(spark, location)


# Inventory -----------------------------------------------------------------------

def sales_velocity(spark: SparkSession, location: str) -> DataFrame:
    """Units sold per store and product in the last 30 days, and per day."""
    return inventory.sales_velocity(_silver(spark, location))


def stock_health(spark: SparkSession, location: str) -> DataFrame:
    """Days of cover and a stock status per snapshot row."""
    return inventory.stock_health(_silver(spark, location))


def stock_movement_by_type(spark: SparkSession, location: str) -> DataFrame:
    """Movement count and net quantity per ledger movement type."""
    return inventory.stock_movement_by_type(_silver(spark, location))


def category_stock_flow(spark: SparkSession, location: str) -> DataFrame:
    """Restocked, sold, returned and adjusted units per category."""
    return inventory.category_stock_flow(_silver(spark, location))


def store_product_stock_flow(spark: SparkSession, location: str) -> DataFrame:
    """Flows and current stock per store and product name."""
    return inventory.store_product_stock_flow(_silver(spark, location))


def top_returned_products(spark: SparkSession, location: str) -> DataFrame:
    """The twenty product groups with the highest return rate."""
    return inventory.top_returned_products(_silver(spark, location))


def product_return_rate(spark: SparkSession, location: str) -> DataFrame:
    """Units sold and returned per product, and their ratio."""
    return inventory.product_return_rate(_silver(spark, location))


def store_shrinkage(spark: SparkSession, location: str) -> DataFrame:
    """Units and value lost through downward adjustments per store."""
    return inventory.store_shrinkage(_silver(spark, location))


def low_stock_store(spark: SparkSession, location: str) -> DataFrame:
    """Low-stock report of the web shop."""
    return inventory.low_stock_store(_gold(spark, location))


def low_stock_store_totals(spark: SparkSession, location: str) -> DataFrame:
    """Low-stock report of the web shop with category and grand totals."""
    return inventory.low_stock_store_totals(_gold(spark, location))


def low_stock_all_stores(spark: SparkSession, location: str) -> DataFrame:
    """Low-stock report of every store."""
    return inventory.low_stock_all_stores(_gold(spark, location))


def low_stock_all_stores_totals(spark: SparkSession, location: str) -> DataFrame:
    """Low-stock report of every store with category, store and grand totals."""
    return inventory.low_stock_all_stores_totals(_gold(spark, location))


def stockout_episodes(spark: SparkSession, location: str) -> DataFrame:
    """When, how long and how deep each product was out of stock in each store."""
    return inventory.stockout_episodes(_silver(spark, location))


def customer_reach(spark: SparkSession, location: str) -> DataFrame:
    """Store the customers of every store, month and category; return the distinct customers of every roll-up."""
    stored = f"{run_dir(spark, 'customer_reach')}/customers"
    table_write(customers.customer_bitmaps(_gold(spark, location)), stored)
    return customers.customer_reach(spark.read.parquet(stored))


# Stock state and operational flows -----------------------------------------------

def inventory_merge(spark: SparkSession, location: str) -> DataFrame:
    """Apply the whole ledger to the snapshot and publish the result as a new snapshot version."""
    silver = _silver(spark, location)
    merged = operations.inventory_merge(silver.inventory_balance, silver.inventory_transaction)
    root = run_dir(spark, "inventory_merge")
    version = new_version()
    table_write(merged, f"{root}/{version}/inventory_balance")
    publish_version(spark, root, version)
    return read_version(spark, root, "inventory_balance")


def _follow_ledger(spark: SparkSession, location: str, root: str, table: StockTable) -> None:
    """Stream all of the ledger that the table has not read yet into it."""
    path = table_path(location, "inventory_transaction")
    # A one-character glob matches exactly this table (a file or a folder of
    # files), which the streaming file source needs to be given as a pattern.
    table.follow(ledger_stream(spark, f"{path[:-1]}[{path[-1]}]"), f"{root}/checkpoint").awaitTermination()


def inventory_stream(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Stream the ledger into a table of absolute balances until all of it is read; return the table.

    ``root`` names the folder of the table and its checkpoint. A later call with
    the same root reads only the files that are new since; without one, each call
    starts in a fresh folder from the snapshot.
    """
    root = root or run_dir(spark, "inventory_stream")
    table = StockTable(spark, f"{root}/table", _silver(spark, location).inventory_balance)
    _follow_ledger(spark, location, root, table)
    return table.read()


def low_stock_alert_stream(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Stream the ledger into the low-stock table until all of it is read; return the list.

    ``root`` works as in ``inventory_stream``.
    """
    silver, root = _silver(spark, location), root or run_dir(spark, "low_stock_alert_stream")
    table = alert_table(spark, f"{root}/table", silver.product, silver.retail_store)
    _follow_ledger(spark, location, root, table)
    return low_stock_list(table)


def _highest_id(spark: SparkSession, paths: list[str], id_col: str) -> int:
    """The largest id in those tables among ``paths`` that exist; 0 without any."""
    highest = 0
    for path in paths:
        try:
            table = spark.read.parquet(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        highest = max(highest, table.agg(F.max(id_col)).first()[0] or 0)
    return highest


def _append(spark: SparkSession, location: str, root: str, table: str, id_col: str, rows: DataFrame,
            order_cols: list[str] | None = None, source_id: str | None = None) -> DataFrame:
    """Append ``rows`` with new ids to ``table`` under ``root``; return them read back.

    Ids follow the largest one of the source table and of the table appended to.
    Rows are numbered in ``order_cols`` order (a total order), or take the id of
    their one source row on top, which needs neither a sort nor a stored copy.
    """
    path = f"{root}/{table}"
    top = _highest_id(spark, [table_path(location, table), path], id_col)
    if source_id:
        numbered = rows.withColumn(id_col, (F.lit(top) + F.col(source_id)).cast("bigint"))
    else:
        numbered = number_rows(rows, order_cols, start=top, name=id_col)
    table_write(numbered, path, mode="append")
    return spark.read.schema(numbered.schema).parquet(path).filter(F.col(id_col) > top)


PO_LINE_COLUMNS = ["store_id", "product_id", "supplier_id", "order_date", "expected_delivery_date", "po_status",
                   "quantity_ordered", "unit_cost"]


def _append_purchase_orders(spark: SparkSession, location: str, root: str, lines: DataFrame) -> DataFrame:
    """Append one new purchase order per store and its lines, with new ids; return the lines."""
    headers = _append(
        spark, location, root, "purchase_order", "purchase_order_id",
        lines.select("store_id", "supplier_id", "order_date", "expected_delivery_date", "po_status").distinct(), ["store_id"])
    written = _append(
        spark, location, root, "purchase_order_line", "po_line_id",
        lines.join(headers.select("store_id", "purchase_order_id"), "store_id"), ["store_id", "product_id"])
    return written.select(*PO_LINE_COLUMNS)


# The jobs below append to the tables under ``target``, or under a fresh folder without one.

def post_sales_to_ledger(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Append a Sale movement per sales line to a ledger table; return the movements."""
    movements = operations.post_sales_to_ledger(_silver(spark, location))
    root = target or run_dir(spark, "post_sales_to_ledger")
    return _append(spark, location, root, "inventory_transaction", "transaction_id", movements,
                   source_id="reference_sales_line_id").select(*movements.columns)


def post_receipts_to_ledger(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Append a Restock movement per goods receipt to a ledger table; return the movements."""
    movements = operations.post_receipts_to_ledger(_silver(spark, location))
    root = target or run_dir(spark, "post_receipts_to_ledger")
    return _append(spark, location, root, "inventory_transaction", "transaction_id", movements,
                   source_id="reference_shipment_line_id").select(*movements.columns)


def opening_stock_orders(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Append an opening purchase order per store covering every product; return its lines."""
    lines = operations.opening_stock_orders(_silver(spark, location))
    return _append_purchase_orders(spark, location, target or run_dir(spark, "opening_stock_orders"), lines)


def replenishment_orders(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Append a reorder per store for products below five units; return its lines."""
    lines = operations.replenishment_orders(_silver(spark, location))
    return _append_purchase_orders(spark, location, target or run_dir(spark, "replenishment_orders"), lines)


def receive_purchase_orders(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Receive the replenishment lines: one new shipment per store's order, one receipt per line."""
    receipts = operations.receive_purchase_orders(operations.replenishment_orders(_silver(spark, location)))
    root = target or run_dir(spark, "receive_purchase_orders")
    top = _highest_id(spark, [table_path(location, "goods_receipt"), f"{root}/goods_receipt"], "shipment_id")
    shipments = number_rows(receipts.select("store_id").distinct(), ["store_id"], start=top, name="shipment_id")
    return _append(spark, location, root, "goods_receipt", "shipment_line_id", receipts.join(shipments, "store_id"),
                   ["store_id", "product_id"]).select(*receipts.columns)


def order_payments(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Append one payment per order with lines, with new payment ids; return the payments."""
    payments = operations.order_payments(_silver(spark, location))
    root = target or run_dir(spark, "order_payments")
    return _append(spark, location, root, "payment", "payment_id", payments, source_id="sales_order_id").select(*payments.columns)


def prune_empty_orders(spark: SparkSession, location: str) -> DataFrame:
    """Rewrite the order headers without empty orders; return the removed headers."""
    kept, removed = operations.prune_empty_orders(_silver(spark, location))
    root = run_dir(spark, "prune_empty_orders")
    table_write(kept, f"{root}/sales_order")
    table_write(removed, f"{root}/removed_sales_order")
    return spark.read.parquet(f"{root}/removed_sales_order")


def merge_duplicate_customers(spark: SparkSession, location: str) -> DataFrame:
    """Write one customer per person, the map from old to surviving ids and the reassigned orders; return the customers."""
    silver, root = _silver(spark, location), run_dir(spark, "merge_duplicate_customers")
    table_write(persons.surviving_ids(silver.shopper), f"{root}/surviving_customer")
    survivors = spark.read.parquet(f"{root}/surviving_customer")
    table_write(persons.reassign(silver.sales_order, survivors), f"{root}/sales_order")
    table_write(persons.merged_customers(silver.shopper, spark.read.parquet(f"{root}/sales_order")), f"{root}/customer")
    return spark.read.parquet(f"{root}/customer")


def sellable_assortment(spark: SparkSession, location: str) -> DataFrame:
    """Products each store has in stock, with list price."""
    return operations.sellable_assortment(_silver(spark, location))


# Supply chain --------------------------------------------------------------------

def shipment_delays(spark: SparkSession, location: str) -> DataFrame:
    """Late or short deliveries per supplier, shipment and purchase order."""
    return supply.shipment_delays(_silver(spark, location))


def supplier_lead_time(spark: SparkSession, location: str) -> DataFrame:
    """Receipt lines and mean lead time per supplier."""
    return supply.supplier_lead_time(_gold(spark, location))


def supplier_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Lead-time tier of each supplier."""
    return supply.supplier_tiers(_gold(spark, location))


def category_supply_risk(spark: SparkSession, location: str) -> DataFrame:
    """Revenue and purchasing lead time per category, with a risk flag."""
    return supply.category_supply_risk(_gold(spark, location))


# Data quality --------------------------------------------------------------------

def inventory_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Snapshot rows that disagree with the ledger."""
    return quality.inventory_reconciliation(_silver(spark, location))


def sales_before_opening(spark: SparkSession, location: str) -> DataFrame:
    """Orders dated before their store opened."""
    return quality.sales_before_opening(_silver(spark, location))


def category_product_counts(spark: SparkSession, location: str) -> DataFrame:
    """Products per category of the product dimension."""
    return quality.category_product_counts(_gold(spark, location))


def column_contract_audit(spark: SparkSession, location: str) -> DataFrame:
    """Type, nulls and lengths of every raw column against its limits."""
    return quality.column_contract_audit(_silver(spark, location))


def foreign_key_audit(spark: SparkSession, location: str) -> DataFrame:
    """Orphan child rows per declared relationship."""
    return quality.foreign_key_audit(_silver(spark, location))


def unique_key_audit(spark: SparkSession, location: str) -> DataFrame:
    """Duplicated values per primary or unique key."""
    return quality.unique_key_audit(_silver(spark, location))


def over_returned_lines(spark: SparkSession, location: str) -> DataFrame:
    """Sales lines returned more than they sold."""
    return quality.over_returned_lines(_silver(spark, location))



# Detail behind the reports -------------------------------------------------------

def customer_lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    """Orders, revenue and profit of every customer over all history."""
    return customers.customer_lifetime_value(_gold(spark, location))


def purchase_price_variance(spark: SparkSession, location: str) -> DataFrame:
    """Prices paid per supplier and product against standard cost."""
    return supply.purchase_price_variance(_silver(spark, location))


def fifo_stock_value(spark: SparkSession, location: str) -> DataFrame:
    """Stock on hand at the prices paid for it, oldest units sold first."""
    return costing.fifo_stock_value(_silver(spark, location))


def profit_at_paid_cost(spark: SparkSession, location: str) -> DataFrame:
    """Profit per month and category at the prices last paid before each sale."""
    return costing.profit_at_paid_cost(_silver(spark, location))


def frequent_baskets(spark: SparkSession, location: str) -> DataFrame:
    """Sets of three or more products often bought together, and how surely each follows the others."""
    return baskets.frequent_baskets(_silver(spark, location).raw("sales_order_line"))


def net_profit_bridge(spark: SparkSession, location: str) -> DataFrame:
    """From gross sales to net profit per month and category."""
    return finance.net_profit_bridge(_silver(spark, location))


# Payments, lineage, access and the text feed ----------------------------------------

def payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Orders that are unpaid, partly paid, overpaid, cancelled but paid, or unknown."""
    return quality.payment_reconciliation(_silver(spark, location), spark.read.parquet(table_path(location, "payment")))


def ledger_lineage_audit(spark: SparkSession, location: str) -> DataFrame:
    """Documents that the stock ledger posts never, repeatedly or with a wrong quantity."""
    return quality.ledger_lineage_audit(_silver(spark, location))


def branch_performance_by_user(spark: SparkSession, location: str) -> DataFrame:
    """Each user's stores with their sales and stock figures."""
    return insights.branch_performance_by_user(_gold(spark, location), spark.read.parquet(table_path(location, "store_access")))


def text_feed_load(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Load the tills' text feed into a typed table and a quarantine table; return the rows of both."""
    return silver_plan.load_till_feed(spark.read.parquet(table_path(location, "till_feed")), target or run_dir(spark, "text_feed_load"))
