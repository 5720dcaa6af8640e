"""Source rules of the raw tables: required columns, length limits, allowed values,
ranges and cross-column checks.

Each rule is (table, rule name, failing condition). A condition that evaluates to
NULL passes, as a SQL CHECK does; only the *_required rules fail on NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values of the enumerated columns.
STORE_TYPES = ("Physical", "Online")
ORDER_STATUSES = ("Completed", "Cancelled", "Returned")
PO_STATUSES = ("Pending", "Closed", "Cancelled")
MOVEMENT_TYPES = ("Sale", "Restock", "Return", "Adjustment")

# Declared maximum length, in characters, of the limited string columns.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "retail_store": {"store_name": 100},
    "shopper": {"first_name": 50, "last_name": 50, "email": 100, "gender": 1},
    "product": {"product_name": 100, "sku": 50},
    "customer_return": {"return_reason": 200},
    "goods_receipt": {"carrier_name": 50, "tracking_number": 100},
}


def _required(c: str) -> Column:
    return F.col(c).isNull()


def _not_in(c: str, allowed: tuple[str, ...]) -> Column:
    return ~F.col(c).isin(*allowed)


def _below(c: str, bound: int = 0, inclusive: bool = False) -> Column:
    return F.col(c) <= bound if inclusive else F.col(c) < bound


def _too_long(table: str, c: str) -> Column:
    return F.char_length(c) > LENGTH_LIMITS[table][c]


def source_rules() -> dict[str, list[tuple[str, Column]]]:
    """Rules per table as (rule name, condition that marks a failing row)."""
    rules: dict[str, list[tuple[str, Column]]] = {
        "retail_store": [("store_type_enum", _not_in("store_type", STORE_TYPES))],
        "stock_supplier": [],
        "shopper": [
            ("first_name_required", _required("first_name")),
            ("date_of_birth_required", _required("date_of_birth")),
        ],
        "product": [
            ("category_id_required", _required("category_id")),
            ("unit_price_range", _below("unit_price")),
            ("standard_cost_range", _below("standard_cost")),
        ],
        "inventory_balance": [],
        "sales_order": [("order_status_enum", _not_in("order_status", ORDER_STATUSES))],
        "sales_order_line": [
            ("quantity_range", _below("quantity", inclusive=True)),
            ("unit_price_range", _below("unit_price")),
            ("discount_amount_range", _below("discount_amount")),
        ],
        "customer_return": [("return_quantity_range", _below("return_quantity", inclusive=True))],
        "purchase_order": [
            ("po_status_enum", _not_in("po_status", PO_STATUSES)),
            ("delivery_after_order", F.col("expected_delivery_date") < F.col("order_date")),
        ],
        "purchase_order_line": [
            ("quantity_ordered_range", _below("quantity_ordered", inclusive=True)),
            ("unit_cost_range", _below("unit_cost")),
        ],
        "goods_receipt": [("quantity_received_range", _below("quantity_received", inclusive=True))],
        "inventory_transaction": [("transaction_type_enum", _not_in("transaction_type", MOVEMENT_TYPES))],
    }
    for table, limits in LENGTH_LIMITS.items():
        rules[table].extend((f"{c}_length", _too_long(table, c)) for c in limits)
    return rules


def broken_rules(table: str) -> Column:
    """Sorted array of the rule names a row breaks (empty when it passes)."""
    checks = source_rules()[table]
    if not checks:
        return F.array().cast("array<string>")
    # A NULL condition passes: only an explicit TRUE marks the rule as broken.
    flagged = [F.when(cond.eqNullSafe(F.lit(True)), F.lit(name)) for name, cond in checks]
    return F.array_sort(F.array_compact(F.array(*flagged)))
