"""Shared column expressions: money, ratios, rounding, calendar keys.

Money is summed as decimal and only turned into a double for ratios, so totals
are exact. Each helper returns a ``Column`` and stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "decimal(38,2)"

# First and last day of the warehouse calendar.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(quantity: str | Column = "quantity", price: str | Column = "unit_price") -> Column:
    """quantity x price as an exact decimal."""
    return col(quantity) * col(price)


def money_sum(c: Column) -> Column:
    """Exact decimal total with two decimals."""
    return F.sum(c).cast(TOTAL)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


# Ratios are divided as decimal(24,4) / decimal(24,4), which Spark carries at 14
# decimals (wider operands would leave it only 6), so rounding to the result
# scale afterwards is exact.
RATIO_OPERAND = "decimal(24,4)"


def decimal_ratio(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """numerator / denominator in exact decimals, rounded half up; NULL at 0 or NULL."""
    den = col(denominator)
    value = F.when(den != 0, col(numerator).cast(RATIO_OPERAND) / den.cast(RATIO_OPERAND))
    return F.round(value, scale).cast(f"decimal(18,{scale})")


def pct_of(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """100 x numerator / denominator in exact decimals, rounded half up; NULL at 0."""
    return decimal_ratio(col(numerator) * F.lit(100), denominator, scale)


def date_key(c: str | Column) -> Column:
    """yyyyMMdd integer key of a date or timestamp."""
    d = col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(c: str | Column) -> Column:
    """Calendar date of a yyyyMMdd key."""
    k = col(c)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def month_offset(later: str | Column, earlier: str | Column) -> Column:
    """Month boundaries crossed from ``earlier`` to ``later`` (31 Jan to 1 Feb is 1)."""
    a, b = col(later), col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def ts(value: str | dt.datetime) -> Column:
    """A timestamp-without-time-zone literal, e.g. ``ts('2026-01-01 00:00:00')``.

    Written as a typed SQL literal so no session time zone is ever applied.
    """
    stamp = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)
    return F.expr(f"TIMESTAMP_NTZ '{stamp.isoformat(sep=' ')}'")


def in_calendar(c: str | Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """A timestamp falls on a calendar day in [start, end]; NULL never does.

    Written as a range on the raw column so the scan can skip row groups.
    """
    lo = ts(dt.datetime.combine(start, dt.time()))
    hi = ts(dt.datetime.combine(end + dt.timedelta(days=1), dt.time()))
    return (col(c) >= lo) & (col(c) < hi)
