"""The tills' text feed as typed sales records.

Tills send every value as text, padded, blank or malformed at times. Each value is
checked against the way its column is written and then cast, so that nothing a
cast would forgive (a currency sign, another date format) slips through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = r"\A-?[0-9]+\z"
MONEY = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
MOMENT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
STATUSES = ("Completed", "Cancelled", "Returned")

#: Column -> (how it is written, its type, condition on the typed value).
COLUMNS: dict[str, tuple[str, str, str]] = {
    "sales_order_id": (WHOLE, "bigint", "true"),
    "store_id": (WHOLE, "bigint", "true"),
    "customer_id": (WHOLE, "bigint", "true"),
    "order_date": (MOMENT, "timestamp_ntz", "true"),
    "order_status": (rf"\A({'|'.join(STATUSES)})\z", "string", "true"),
    "product_id": (WHOLE, "bigint", "true"),
    "quantity": (WHOLE, "int", "quantity > 0"),
    "unit_price": (MONEY, "decimal(18,2)", "unit_price >= 0"),
    "discount_amount": (MONEY, "decimal(18,2)", "discount_amount >= 0"),
}
#: Columns that may be missing, with the value they then take.
OPTIONAL = {"order_date": None, "discount_amount": 0}


def _text(column: str) -> Column:
    """The column's text without surrounding spaces; null if nothing is left."""
    return F.nullif(F.trim(F.col(f"original.{column}")), F.lit(""))


def typed_sales(feed: DataFrame) -> DataFrame:
    """Typed columns of every feed row, ``rejected_columns`` and the ``original`` text.

    A faulty value is null and its column is named in ``rejected_columns``, in
    ascending order. Repeated rows stay; they get equal results.
    """
    rows = feed.select("feed_row_id", F.struct(*COLUMNS).alias("original"))
    cast = rows.select("feed_row_id", "original", *[
        F.when(_text(c).rlike(pattern), _text(c)).try_cast(dtype).alias(c) for c, (pattern, dtype, _) in COLUMNS.items()])
    good = {c: F.coalesce(F.expr(condition) & F.col(c).isNotNull(), F.lit(False)) for c, (_, _, condition) in COLUMNS.items()}
    for c in OPTIONAL:
        good[c] = good[c] | _text(c).isNull()
    values = []
    for c, (_, dtype, _) in COLUMNS.items():
        value = F.when(good[c], F.col(c))
        if OPTIONAL.get(c) is not None:
            value = F.when(_text(c).isNull(), F.lit(OPTIONAL[c]).cast(dtype)).otherwise(value)
        values.append(value.alias(c))
    faults = F.array_compact(F.array(*[F.when(~good[c], F.lit(c)) for c in sorted(COLUMNS)]))
    return cast.select("feed_row_id", *values, faults.alias("rejected_columns"), "original")
