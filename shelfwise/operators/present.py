"""Presentation: turn report figures into display text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.formats import format_text


def report_format(df: DataFrame, formats: dict[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep ``keep`` columns and render each column of ``formats`` as ``<name>_text``.

    ``formats`` maps a column to a format code (C0, C2, N0-N2, P0-P2).
    """
    return df.select(*keep, *[format_text(F.col(c), code).alias(f"{c}_text") for c, code in formats.items()])
