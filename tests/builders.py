"""Small hand-built retail tables for unit tests.

All names, emails and figures here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from shelfwise.sources.raw import RetailTables
from shelfwise.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def bundle(spark: SparkSession, **rows: list[dict]) -> RetailTables:
    """A RetailTables bundle over rows given as dicts; unspecified tables are empty."""
    frames = {}
    for table in RAW_TABLES:
        schema = RAW_SCHEMAS[table]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(table, [])]
        frames[table] = spark.createDataFrame(data, schema)
    return RetailTables.from_frames(spark, frames)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def product(pid, name=None, price=10, cost=6, category="Audio", category_id=1, sku=None, brand="B", parent=None):
    return dict(product_id=pid, sku=sku or f"SKU{pid}", product_name=name or f"P{pid}", category_id=category_id,
                category_name=category, parent_category_name=parent, brand=brand, unit_price=money(price),
                standard_cost=money(cost))


def store(sid, name=None, opened="2020-01-01", city="C", store_type="Physical"):
    return dict(store_id=sid, store_name=name or f"S{sid}", store_type=store_type, state="ST", city=city,
                opened_date=d(opened))


def shopper(cid, first="Ann", last="Lee", email=None):
    return dict(customer_id=cid, first_name=first, last_name=last, email=email or f"c{cid}@x.example",
                date_of_birth=d("1990-01-01"))


def order(oid, cid=1, sid=1, when="2024-01-10 10:00:00", status="Completed"):
    return dict(sales_order_id=oid, customer_id=cid, store_id=sid, order_date=ts(when) if when else None,
                order_status=status)


def line(lid, oid, pid, qty=1, price=10, discount=None):
    return dict(sales_order_line_id=lid, sales_order_id=oid, product_id=pid, quantity=qty, unit_price=money(price),
                discount_amount=None if discount is None else money(discount))


def movement(tid, pid, sid, qty, kind="Sale", when="2024-01-10 10:00:00"):
    return dict(transaction_id=tid, product_id=pid, store_id=sid, transaction_date=ts(when) if when else None,
                transaction_type=kind, quantity_change=qty)
