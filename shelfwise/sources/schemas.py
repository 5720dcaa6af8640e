"""Declared schemas of the twelve raw retail tables.

Money is decimal(18,2), timestamps carry no time zone, ids are 64-bit.
Reading under a declared schema (rather than inferring one) keeps every job's
types stable whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "retail_store": _schema(
        ("store_id", LongType()),
        ("store_name", StringType()),
        ("store_type", StringType()),
        ("state", StringType()),
        ("city", StringType()),
        ("opened_date", DateType()),
        ("is_active", BooleanType()),
    ),
    "stock_supplier": _schema(
        ("supplier_id", LongType()),
        ("supplier_name", StringType()),
        ("contact_person", StringType()),
        ("email", StringType()),
        ("phone_number", StringType()),
        ("is_active", BooleanType()),
    ),
    "product": _schema(
        ("product_id", LongType()),
        ("sku", StringType()),
        ("product_name", StringType()),
        ("category_id", LongType()),
        ("category_name", StringType()),
        ("parent_category_name", StringType()),
        ("brand", StringType()),
        ("unit_price", MONEY),
        ("standard_cost", MONEY),
        ("created_date", TimestampNTZType()),
        ("is_discontinued", BooleanType()),
    ),
    "inventory_balance": _schema(
        ("inventory_id", LongType()),
        ("product_id", LongType()),
        ("store_id", LongType()),
        ("quantity_on_hand", IntegerType()),
        ("last_updated", TimestampNTZType()),
    ),
    "shopper": _schema(
        ("customer_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
        ("gender", StringType()),
        ("date_of_birth", DateType()),
        ("state", StringType()),
        ("created_date", TimestampNTZType()),
        ("is_active", BooleanType()),
    ),
    "sales_order": _schema(
        ("sales_order_id", LongType()),
        ("customer_id", LongType()),
        ("store_id", LongType()),
        ("order_date", TimestampNTZType()),
        ("order_status", StringType()),
    ),
    "sales_order_line": _schema(
        ("sales_order_line_id", LongType()),
        ("sales_order_id", LongType()),
        ("product_id", LongType()),
        ("quantity", IntegerType()),
        ("unit_price", MONEY),
        ("discount_amount", MONEY),
    ),
    "customer_return": _schema(
        ("return_id", LongType()),
        ("sales_order_line_id", LongType()),
        ("return_date", TimestampNTZType()),
        ("return_quantity", IntegerType()),
        ("return_reason", StringType()),
    ),
    "purchase_order": _schema(
        ("purchase_order_id", LongType()),
        ("supplier_id", LongType()),
        ("store_id", LongType()),
        ("order_date", DateType()),
        ("expected_delivery_date", DateType()),
        ("po_status", StringType()),
    ),
    "purchase_order_line": _schema(
        ("po_line_id", LongType()),
        ("purchase_order_id", LongType()),
        ("product_id", LongType()),
        ("quantity_ordered", IntegerType()),
        ("unit_cost", MONEY),
    ),
    "goods_receipt": _schema(
        ("shipment_line_id", LongType()),
        ("shipment_id", LongType()),
        ("carrier_name", StringType()),
        ("tracking_number", StringType()),
        ("actual_arrival_date", TimestampNTZType()),
        ("po_line_id", LongType()),
        ("quantity_received", IntegerType()),
    ),
    "inventory_transaction": _schema(
        ("transaction_id", LongType()),
        ("product_id", LongType()),
        ("store_id", LongType()),
        ("transaction_date", TimestampNTZType()),
        ("transaction_type", StringType()),
        ("quantity_change", IntegerType()),
        ("reference_sales_line_id", LongType()),
        ("reference_shipment_line_id", LongType()),
        ("reference_return_id", LongType()),
    ),
}

# Order in which the source system lists its tables; reports keep this order.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Tables whose feed may replay a row: such copies are exact and share the first
# column, so deduplicating on that id is the same as deduplicating whole rows.
REPLAYED_TABLES: frozenset[str] = frozenset({"sales_order_line", "inventory_transaction"})


def key_column(table: str) -> str:
    """The table's primary key: its first declared column."""
    return RAW_SCHEMAS[table].fields[0].name
