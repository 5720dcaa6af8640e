"""Data-quality checks and reconciliations: rule quarantine, column and key audits,
orphan foreign keys, snapshot-versus-ledger and silver-versus-gold reconciliation.

Audits over many tables are unions of one aggregate per table or relationship,
so Spark runs them as one job with independent branches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.functions.measures import TOTAL, amount
from shelfwise.functions.rules import LENGTH_LIMITS, broken_rules
from shelfwise.operators.warehouse import Warehouse
from shelfwise.sources.raw import RetailTables, collapse_replays
from shelfwise.sources.schemas import RAW_TABLES, REPLAYED_TABLES, key_column


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def flagged_rows(silver: RetailTables, table: str, broken: bool) -> DataFrame:
    """Distinct raw rows of ``table`` that break (or pass) every rule, with the rule names.

    Rules are checked on the rows as delivered and replayed copies are dropped
    afterwards: copies are identical, so they share their verdict, and only the
    selected rows go through the de-duplicating shuffle.
    """
    flagged = silver.raw(table).withColumn("_rules", broken_rules(table))
    chosen = flagged.filter(F.size("_rules") > 0) if broken else flagged.filter(F.size("_rules") == 0)
    return collapse_replays(chosen, table)


def silver_quarantine(silver: RetailTables, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """One row per distinct raw row that breaks a rule: table, its id and the rules."""
    frames = [
        flagged_rows(silver, t, broken=True)
        .select(F.lit(t).alias("table_name"), F.col(key_column(t)).alias("row_id"), F.col("_rules").alias("rules"))
        for t in tables
    ]
    return union_all(frames)


def ledger_sums(silver: RetailTables) -> DataFrame:
    """Sum of all distinct movements per (product_id, store_id), types ignored."""
    return silver.inventory_transaction.groupBy("product_id", "store_id").agg(
        F.sum("quantity_change").alias("ledger_sum")
    )


def inventory_reconciliation(silver: RetailTables) -> DataFrame:
    """Snapshot rows whose balance differs from their pair's ledger sum (0 if none)."""
    snap = silver.inventory_balance.select("product_id", "store_id", F.col("quantity_on_hand").alias("balance"))
    rows = snap.join(ledger_sums(silver), ["product_id", "store_id"], "left").withColumn(
        "ledger_sum", F.coalesce(F.col("ledger_sum"), F.lit(0)).cast("bigint")
    )
    return (
        rows.filter(F.col("balance") != F.col("ledger_sum"))
        .select("product_id", "store_id", "balance", "ledger_sum",
                (F.col("balance") - F.col("ledger_sum")).alias("variance"))
    )


def sales_before_opening(silver: RetailTables) -> DataFrame:
    """Orders whose calendar date is earlier than their store's opening date."""
    stores = silver.retail_store.select("store_id", "store_name", "opened_date")
    return (
        silver.sales_order.select("sales_order_id", "store_id", "order_date")
        .join(stores, "store_id")
        .filter(F.to_date("order_date") < F.col("opened_date"))
        .select("sales_order_id", "order_date", "store_name", "opened_date")
    )


def category_product_counts(gold: Warehouse) -> DataFrame:
    """Products per category name of the product dimension; NULL is its own group."""
    return gold.dim_product.groupBy("category_name").agg(F.count(F.lit(1)).alias("products")).orderBy(
        "category_name"
    )


def column_contract_audit(silver: RetailTables, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Per column of every raw table (as delivered): type, NULLs, longest value and limit.

    One wide aggregate per table computes every column's figures in a single
    scan; ``inline`` turns the resulting array of structs into rows.
    """
    frames = []
    for t in tables:
        df = silver.raw(t)
        limits = LENGTH_LIMITS.get(t, {})
        structs = []
        for field in df.schema.fields:
            c = F.col(field.name)
            is_text = isinstance(field.dataType, StringType)
            limit = limits.get(field.name)
            structs.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.lit(field.dataType.simpleString()).alias("data_type"),
                    F.count_if(c.isNull()).cast("bigint").alias("null_count"),
                    (F.max(F.char_length(c)) if is_text else F.lit(None)).cast("int").alias("max_length"),
                    F.lit(limit).cast("int").alias("declared_max_length"),
                    (F.count_if(F.char_length(c) > limit) if limit is not None else F.lit(None))
                    .cast("bigint").alias("over_limit"),
                )
            )
        frames.append(
            df.agg(F.array(*structs).alias("cols")).select(F.lit(t).alias("table_name"), F.inline("cols"))
        )
    return union_all(frames)


# Declared relationships: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("sales_order", "customer_id", "shopper", "customer_id"),
    ("sales_order", "store_id", "retail_store", "store_id"),
    ("purchase_order", "store_id", "retail_store", "store_id"),
    ("inventory_balance", "store_id", "retail_store", "store_id"),
    ("inventory_transaction", "store_id", "retail_store", "store_id"),
    ("sales_order_line", "product_id", "product", "product_id"),
    ("purchase_order_line", "product_id", "product", "product_id"),
    ("inventory_balance", "product_id", "product", "product_id"),
    ("inventory_transaction", "product_id", "product", "product_id"),
    ("sales_order_line", "sales_order_id", "sales_order", "sales_order_id"),
    ("customer_return", "sales_order_line_id", "sales_order_line", "sales_order_line_id"),
    ("inventory_transaction", "reference_sales_line_id", "sales_order_line", "sales_order_line_id"),
    ("purchase_order", "supplier_id", "stock_supplier", "supplier_id"),
    ("purchase_order_line", "purchase_order_id", "purchase_order", "purchase_order_id"),
    ("goods_receipt", "po_line_id", "purchase_order_line", "po_line_id"),
    ("inventory_transaction", "reference_shipment_line_id", "goods_receipt", "shipment_line_id"),
    ("inventory_transaction", "reference_return_id", "customer_return", "return_id"),
)


def foreign_key_audit(silver: RetailTables, relationships=FOREIGN_KEYS) -> DataFrame:
    """Per relationship: distinct child rows whose non-NULL key has no parent row.

    Every child table is scanned once: its keys are unfolded into one row per
    relationship, and one anti join looks all of them up. It runs on the rows as
    delivered; replayed copies share the row id, so distinct ids among the orphans
    count distinct rows.
    """
    numbered = list(enumerate(relationships))
    children = []
    for table in dict.fromkeys(child for child, *_ in relationships):
        keys = [F.struct(F.lit(i).alias("relationship"), F.col(column).alias("key")) for i, (child, column, *_) in numbered if child == table]
        rows = silver.raw(table).select(F.col(key_column(table)).alias("row_id"), F.explode(F.array(*keys)).alias("k"))
        children.append(rows.select("row_id", "k.*").filter("key IS NOT NULL"))
    parents = union_all([silver.raw(parent).select(F.lit(i).alias("relationship"), F.col(column).alias("key")) for i, (*_, parent, column) in numbered])
    orphans = union_all(children).join(parents, ["relationship", "key"], "left_anti").distinct().groupBy("relationship").agg(
        F.count(F.lit(1)).alias("found"))
    names = silver.spark.createDataFrame(
        [(i, *names) for i, names in numbered],
        "relationship int, child_table string, child_column string, parent_table string, parent_column string")
    return names.join(orphans, "relationship", "left").select(
        "child_table", "child_column", "parent_table", "parent_column", F.coalesce("found", F.lit(0)).alias("orphan_rows"))


def unique_keys(tables: tuple[str, ...] = RAW_TABLES) -> list[tuple[str, tuple[str, ...]]]:
    """Primary keys (each table's first column) and the declared unique keys."""
    keys = [(t, (key_column(t),)) for t in tables]
    keys += [("shopper", ("email",)), ("product", ("sku",)), ("inventory_balance", ("product_id", "store_id"))]
    return [(t, k) for t, k in keys if t in tables]


def unique_key_audit(silver: RetailTables, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Per key, over all rows as delivered: values seen more than once and their surplus rows."""
    frames = []
    for table, cols in unique_keys(tables):
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        counts = silver.raw(table).filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            counts.filter(F.col("n") > 1).agg(
                F.count(F.lit(1)).alias("duplicated_values"),
                F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
            ).select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                     "duplicated_values", "surplus_rows")
        )
    return union_all(frames)


def over_returned_lines(silver: RetailTables) -> DataFrame:
    """Distinct sales lines whose returns add up to more than the quantity sold."""
    returns = silver.customer_return.groupBy("sales_order_line_id").agg(
        F.sum("return_quantity").cast("bigint").alias("returned"), F.count(F.lit(1)).alias("returns")
    )
    return (
        silver.sales_order_line.select("sales_order_line_id", "quantity")
        .join(returns, "sales_order_line_id")
        .filter(F.col("returned") > F.col("quantity"))
        .select("sales_order_line_id", "quantity", "returned", "returns")
    )


VALIDATION_CHECKS = ("sales_rows", "product_rows", "orphan_sales_products", "orphan_inventory_dates", "revenue")


def _check(spark, name: str, source, gold) -> DataFrame:
    """One reconciliation row from two scalar figures."""
    return spark.range(1).select(
        F.lit(name).alias("check_name"),
        source.cast(TOTAL).alias("source_value"),
        gold.cast(TOTAL).alias("gold_value"),
    ).withColumn("status", F.when(F.col("source_value") == F.col("gold_value"), "MATCH").otherwise("MISMATCH"))


def _count(df: DataFrame):
    return df.agg(F.count(F.lit(1))).scalar()


def sales_count_check(silver: RetailTables, gold: Warehouse) -> DataFrame:
    """Distinct source sales lines against fact rows."""
    return _check(gold.spark, "sales_rows", _count(silver.sales_order_line), _count(gold.fct_sales))


def product_count_check(silver: RetailTables, gold: Warehouse) -> DataFrame:
    """Source product rows against product dimension rows."""
    return _check(gold.spark, "product_rows", _count(silver.product), _count(gold.dim_product))


def orphan_sales_products(gold: Warehouse) -> DataFrame:
    """Sales facts without a product key (expected none)."""
    orphans = gold.fct_sales.agg(F.count_if(F.col("product_key").isNull())).scalar()
    return _check(gold.spark, "orphan_sales_products", F.lit(0), orphans)


def orphan_inventory_dates(gold: Warehouse) -> DataFrame:
    """Inventory facts whose date key is not in the calendar (expected none)."""
    orphans = _count(gold.fct_inventory.join(gold.dim_date.select("date_key"), "date_key", "left_anti"))
    return _check(gold.spark, "orphan_inventory_dates", F.lit(0), orphans)


def revenue_check(silver: RetailTables, gold: Warehouse) -> DataFrame:
    """Revenue of distinct source lines against revenue of the sales facts."""
    source = F.coalesce(silver.sales_order_line.agg(F.sum(amount())).scalar(), F.lit(0))
    target = F.coalesce(gold.fct_sales.agg(F.sum(amount())).scalar(), F.lit(0))
    return _check(gold.spark, "revenue", source, target)


def gold_validation_suite(silver: RetailTables, gold: Warehouse) -> DataFrame:
    """Reconcile silver and gold: row counts, orphan keys and total revenue.

    Every figure is a scalar subquery over one table, so each check is a small
    distributed aggregate; the five one-row checks are unioned.
    """
    return union_all([
        sales_count_check(silver, gold),
        product_count_check(silver, gold),
        orphan_sales_products(gold),
        orphan_inventory_dates(gold),
        revenue_check(silver, gold),
    ])


def payment_reconciliation(silver: RetailTables, payment: DataFrame) -> DataFrame:
    """Orders whose successful payments differ from what is due.

    Due is the gross total of the order's distinct lines, 0 for a Cancelled order.
    Lines and payments are summed per order before they meet, so neither repeats
    the other; an order id that only one of the tables knows counts too.
    """
    due = silver.sales_order_line.groupBy("sales_order_id").agg(F.sum(amount()).alias("gross"))
    success = F.col("payment_status") == "Success"
    paid = payment.groupBy("sales_order_id").agg(
        F.sum(F.when(success, F.col("payment_amount"))).alias("paid"),
        F.count_if(success).alias("successful_payments"),
        F.count_if(F.col("payment_status") == "Failed").alias("failed_payments"),
    )
    orders = silver.sales_order.select("sales_order_id", "order_status")
    zero = F.lit(0)
    return (
        orders.join(due, "sales_order_id", "full").join(paid, "sales_order_id", "full")
        .filter(F.col("sales_order_id").isNotNull())
        .select(
            "sales_order_id", "order_status",
            F.when(F.col("order_status") == "Cancelled", zero).otherwise(F.coalesce("gross", zero)).cast(TOTAL).alias("due"),
            F.coalesce("paid", zero).cast(TOTAL).alias("paid"),
            F.coalesce("successful_payments", zero).cast("bigint").alias("successful_payments"),
            F.coalesce("failed_payments", zero).cast("bigint").alias("failed_payments"),
        )
        .filter(F.col("due") != F.col("paid"))
        .select("sales_order_id", "order_status", "due", "paid", (F.col("paid") - F.col("due")).cast(TOTAL).alias("difference"),
                "successful_payments", "failed_payments")
    )


def ledger_lineage_audit(silver: RetailTables) -> DataFrame:
    """Sales lines, receipts and returns without exactly one ledger movement of the right quantity.

    Every movement counts for each document it names. Movements are summed per
    document first, so a document named very often stays one row in the join.
    """
    orders = silver.sales_order.filter(~F.col("order_status").eqNullSafe("Cancelled")).select("sales_order_id")
    sources = [
        ("sale", silver.sales_order_line.join(orders, "sales_order_id", "left_semi"), "sales_order_line_id", -F.col("quantity")),
        ("receipt", silver.goods_receipt, "shipment_line_id", F.col("quantity_received")),
        ("return", silver.customer_return, "return_id", F.col("return_quantity")),
    ]
    documents = union_all([
        rows.select(F.lit(kind).alias("document"), F.col(key).alias("document_id"), change.cast("bigint").alias("expected_change"))
        for kind, rows, key, change in sources])
    references = F.array(*[F.struct(F.lit(kind).alias("document"), F.col(column).alias("document_id")) for kind, column in (
        ("sale", "reference_sales_line_id"), ("receipt", "reference_shipment_line_id"), ("return", "reference_return_id"))])
    posted = (
        silver.inventory_transaction.select("quantity_change", F.inline(references))
        .filter(F.col("document_id").isNotNull())
        .groupBy("document", "document_id")
        .agg(F.count(F.lit(1)).alias("movements"), F.sum("quantity_change").alias("posted_change"))
    )
    found = documents.join(posted, ["document", "document_id"], "left").select(
        "document", "document_id", "expected_change",
        F.coalesce("movements", F.lit(0)).cast("bigint").alias("movements"),
        F.coalesce("posted_change", F.lit(0)).cast("bigint").alias("posted_change"),
    )
    issue = (
        F.when(F.col("movements") == 0, "missing").when(F.col("movements") > 1, "repeated")
        .when(~F.col("posted_change").eqNullSafe(F.col("expected_change")), "wrong quantity")
    )
    return found.withColumn("issue", issue).filter(F.col("issue").isNotNull())
