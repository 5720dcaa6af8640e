"""The dimensional warehouse: calendar, four dimensions and three facts.

Each dimension keeps its source row's id as its key, so keys are stable across
refreshes and facts need no lookup to find them. Facts keep only rows whose
dimension members exist (the joins are existence checks, written as semi joins
where no column is needed), and returns are summed per sales line *before* the
join so a line with several returns is never repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.measures import CALENDAR_END, CALENDAR_START, amount, date_key, in_calendar
from shelfwise.sources.raw import RetailTables


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Built from ``spark.range`` so the days are generated on executors.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
    )


def dim_product(silver: RetailTables) -> DataFrame:
    """Products with their own category name (not the parent's), as given."""
    return silver.product.select(
        F.col("product_id").alias("product_key"),
        F.col("product_id").alias("source_product_id"),
        "sku", "product_name", "category_name", "brand", "unit_price", "standard_cost", "is_discontinued",
    )


def dim_store(silver: RetailTables) -> DataFrame:
    """Stores, active or not."""
    return silver.retail_store.select(
        F.col("store_id").alias("store_key"),
        F.col("store_id").alias("source_store_id"),
        "store_name", "store_type", "city", "state",
    )


def dim_customer(silver: RetailTables) -> DataFrame:
    """Shoppers with full name = first + ' ' + last, NULL when either part is NULL."""
    return silver.shopper.select(
        F.col("customer_id").alias("customer_key"),
        F.col("customer_id").alias("source_customer_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email", "gender", "state",
    )


def dim_supplier(silver: RetailTables) -> DataFrame:
    """Suppliers with their contact person."""
    return silver.stock_supplier.select(
        F.col("supplier_id").alias("supplier_key"),
        F.col("supplier_id").alias("source_supplier_id"),
        "supplier_name", "contact_person",
    )


def returned_per_line(silver: RetailTables) -> DataFrame:
    """Total returned quantity and return count per sales line (partial sums map-side)."""
    return silver.customer_return.groupBy("sales_order_line_id").agg(
        F.sum("return_quantity").alias("returned"),
        F.count(F.lit(1)).alias("returns"),
    )


def sales_lines(silver: RetailTables) -> DataFrame:
    """Distinct sales lines whose order, store and customer exist, under the fact's names.

    The product is not looked up: reports that add up products do so first and
    then join one row per product, so a product on very many lines never gathers
    in one task. Orders are filtered to the calendar and to known stores and customers before
    they meet the lines, so the large join sees only rows that survive.
    """
    orders = (
        silver.sales_order
        .filter(in_calendar("order_date"))
        .join(silver.retail_store.select("store_id"), "store_id", "left_semi")
        .join(silver.shopper.select("customer_id"), "customer_id", "left_semi")
        .select("sales_order_id", "store_id", "customer_id", date_key("order_date").alias("date_key"))
    )
    # Returns (summed per line) join first, on the partitioning by line that the
    # replay check left; Catalyst drops that join when a query does not read them.
    returns = returned_per_line(silver).select("sales_order_line_id", "returned")
    return (
        silver.sales_order_line.join(returns, "sales_order_line_id", "left")
        .join(orders, "sales_order_id")
        .select(
            F.col("sales_order_line_id").alias("sales_line_key"),
            "sales_order_id",
            F.col("product_id").alias("product_key"),
            F.col("store_id").alias("store_key"),
            F.col("customer_id").alias("customer_key"),
            "date_key",
            "quantity",
            "unit_price",
            "discount_amount",
            F.coalesce(F.col("returned"), F.lit(0)).cast("bigint").alias("return_quantity"),
        )
    )


def fct_sales(silver: RetailTables) -> DataFrame:
    """One row per distinct sales line whose order, product, store and customer exist."""
    costs = silver.product.select(F.col("product_id").alias("product_key"), "standard_cost")
    return sales_lines(silver).join(costs, "product_key").select(
        "sales_line_key", "sales_order_id", "product_key", "store_key", "customer_key", "date_key", "quantity",
        "unit_price", "standard_cost", "discount_amount", "return_quantity",
    )


def _receipts(silver: RetailTables) -> DataFrame:
    """Receipts with their PO line, PO and an existing product (inner joins)."""
    po = silver.purchase_order.select("purchase_order_id", "supplier_id", F.col("order_date").alias("po_date"))
    po_line = silver.purchase_order_line.join(
        silver.product.select("product_id"), "product_id", "left_semi"
    ).select("po_line_id", "purchase_order_id", "product_id", "quantity_ordered")
    return (
        silver.goods_receipt.select("shipment_line_id", "po_line_id", "actual_arrival_date", "quantity_received")
        .join(po_line, "po_line_id")
        .join(po, "purchase_order_id")
    )


def _purchasing_columns(supplier_key, date_key_col, lead) -> list:
    return [
        F.col("shipment_line_id").alias("purchasing_key"),
        F.col("product_id").alias("product_key"),
        supplier_key.alias("supplier_key"),
        date_key_col.alias("date_key"),
        F.col("quantity_ordered").alias("qty_ordered"),
        F.col("quantity_received").alias("qty_received"),
        lead.alias("lead_time_days"),
    ]


def fct_purchasing(silver: RetailTables) -> DataFrame:
    """Strict purchasing fact: receipts whose PO line, PO, product, supplier and date all match."""
    lead = F.datediff(F.to_date("actual_arrival_date"), F.col("po_date"))
    return (
        _receipts(silver)
        .filter(in_calendar("actual_arrival_date"))
        .join(silver.stock_supplier.select("supplier_id"), "supplier_id", "left_semi")
        .select(*_purchasing_columns(F.col("supplier_id"), date_key("actual_arrival_date"), lead))
    )


def fct_purchasing_lenient(silver: RetailTables) -> DataFrame:
    """Refresh variant: an unknown supplier or an out-of-calendar arrival gets key 0.

    The supplier check is a left join against supplier ids with a flag, so no
    receipt is lost and none is repeated (supplier ids are unique).
    """
    known = silver.stock_supplier.select("supplier_id", F.lit(True).alias("_known"))
    lead = F.coalesce(F.datediff(F.to_date("actual_arrival_date"), F.col("po_date")), F.lit(0))
    supplier_key = F.when(F.col("_known"), F.col("supplier_id")).otherwise(F.lit(0).cast("bigint"))
    day = F.when(in_calendar("actual_arrival_date"), date_key("actual_arrival_date")).otherwise(F.lit(0))
    return (
        _receipts(silver)
        .join(known, "supplier_id", "left")
        .select(*_purchasing_columns(supplier_key, day, lead))
    )


def stock_movements(silver: RetailTables) -> DataFrame:
    """Distinct ledger movements in the calendar whose store exists, under the fact's names.

    The calendar reaches the scan. The product is not looked up, as in ``sales_lines``.
    """
    return (
        silver.matching("inventory_transaction", in_calendar("transaction_date"))
        .join(silver.retail_store.select("store_id"), "store_id", "left_semi")
        .select(
            F.col("transaction_id").alias("inventory_key"),
            F.col("product_id").alias("product_key"),
            F.col("store_id").alias("store_key"),
            date_key("transaction_date").alias("date_key"),
            "quantity_change",
            "transaction_type",
        )
    )


def fct_inventory(silver: RetailTables) -> DataFrame:
    """One row per distinct ledger movement whose product and store exist, in the calendar."""
    products = silver.product.select(F.col("product_id").alias("product_key"))
    moves = stock_movements(silver)
    return moves.join(products, "product_key", "left_semi").select(moves.columns)


#: Sales lines that one task takes in ``Warehouse.dealt``, and the fewest tasks.
LINES_PER_TASK, LEAST_TASKS = 250_000, 16


class Warehouse:
    """The gold model built lazily from a silver bundle.

    Each table is built once per bundle and reused, so a query that reads the
    same fact twice shares one plan subtree (and Spark reuses its exchanges).
    """

    TABLES = ("dim_date", "dim_product", "dim_store", "dim_customer", "dim_supplier",
              "fct_sales", "fct_purchasing", "fct_inventory")

    def __init__(self, silver: RetailTables):
        self.silver = silver
        self.spark = silver.spark
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dim_date(self.spark))

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: dim_product(self.silver))

    @property
    def dim_store(self) -> DataFrame:
        return self._get("dim_store", lambda: dim_store(self.silver))

    @property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: dim_customer(self.silver))

    @property
    def dim_supplier(self) -> DataFrame:
        return self._get("dim_supplier", lambda: dim_supplier(self.silver))

    @property
    def fct_sales(self) -> DataFrame:
        return self._get("fct_sales", lambda: fct_sales(self.silver))

    @property
    def fct_purchasing(self) -> DataFrame:
        """The published purchasing fact: the lenient variant, as the refresh writes it."""
        return self._get("fct_purchasing", lambda: fct_purchasing_lenient(self.silver))

    @property
    def fct_inventory(self) -> DataFrame:
        return self._get("fct_inventory", lambda: fct_inventory(self.silver))

    @property
    def sales_lines(self) -> DataFrame:
        """Sales lines before the product lookup, for reports that add up products first."""
        return self._get("sales_lines", lambda: sales_lines(self.silver))

    def most_lines(self) -> int:
        """At least the number of ``sales_lines``, from a count of the stored table alone."""
        return self.silver.raw("sales_order_line").count()

    def dealt(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Rows made from sales lines, dealt by ``keys`` to a number of tasks that follows the lines.

        For steps whose memory grows with the rows of a task.
        """
        return lines.repartition(max(LEAST_TASKS, -(-self.most_lines() // LINES_PER_TASK)), *keys)

    def stock_movements(self) -> DataFrame:
        """Ledger movements before the product lookup."""
        return stock_movements(self.silver)

    def sales_per_product(self, *keys: str | Column, where: Column | None = None) -> DataFrame:
        """Per ``keys`` and product of the dimension: units, revenue, COGS and lines.

        Lines are added up before they meet the product, which has one current
        cost, so the cost of a group is its units times that.
        """
        lines = self.sales_lines if where is None else self.sales_lines.filter(where)
        totals = lines.groupBy(*keys, "product_key").agg(
            F.sum("quantity").alias("units"), F.sum(amount()).alias("revenue"), F.count(F.lit(1)).alias("lines"))
        return totals.join(self.dim_product.select("product_key", "standard_cost"), "product_key").withColumn(
            "cogs", F.col("units") * F.col("standard_cost"))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class PublishedWarehouse(Warehouse):
    """The gold model read back from a published version folder."""

    def __init__(self, spark: SparkSession, version_path: str):
        self.spark = spark
        self.silver = None
        self.path = version_path.rstrip("/")
        self._cache = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.path}/{name}")
        return self._cache[name]

    @property
    def sales_lines(self) -> DataFrame:
        return self.fct_sales

    def most_lines(self) -> int:
        return self.fct_sales.count()

    def stock_movements(self) -> DataFrame:
        return self.fct_inventory


def published_warehouse(spark: SparkSession, root: str) -> PublishedWarehouse:
    """The newest committed gold version under a refresh root, for reports to read."""
    from shelfwise.sources.sinks import latest_version

    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed gold version under {root}")
    return PublishedWarehouse(spark, f"{root.rstrip('/')}/{version}")
