"""Report display formats: currency, number and percent text.

Format codes follow the report conventions: ``C0``/``C2`` currency ('-$1,234.50'),
``N0``-``N2`` grouped numbers ('1,234.5'), ``P0``-``P2`` percentages of a
fraction ('12.50%'). Values are rounded half away from zero first;
``format_number`` then only adds the separators. NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _signed(rounded: Column, decimals: int, prefix: str = "", suffix: str = "") -> Column:
    body = F.format_number(F.abs(rounded), decimals)
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit(prefix), body, F.lit(suffix))


def currency_text(c: Column, decimals: int = 2, symbol: str = "$") -> Column:
    """E.g. -1234.5 -> '-$1,234.50'."""
    rounded = F.round(c.cast("decimal(38,10)"), decimals)
    return F.when(c.isNotNull(), _signed(rounded, decimals, prefix=symbol))


def number_text(c: Column, decimals: int = 0) -> Column:
    """E.g. 1234.5 with one decimal -> '1,234.5'."""
    rounded = F.round(c.cast("decimal(38,10)"), decimals)
    return F.when(c.isNotNull(), _signed(rounded, decimals))


def percent_text(c: Column, decimals: int = 2) -> Column:
    """A fraction as a percentage, e.g. 0.125 -> '12.50%'."""
    rounded = F.round(c.cast("decimal(38,16)") * 100, decimals)
    return F.when(c.isNotNull(), _signed(rounded, decimals, suffix="%"))


def format_text(c: Column, code: str) -> Column:
    """Display text for a format code: C, C0, C2, N0, N1, N2, P0, P1, P2 (C alone means C2, P alone P2)."""
    kind, digits = code[0].upper(), code[1:]
    if kind == "C":
        return currency_text(c, int(digits or 2))
    if kind == "N":
        return number_text(c, int(digits or 2))
    if kind == "P":
        return percent_text(c, int(digits or 2))
    raise ValueError(f"unknown format code {code!r}")
