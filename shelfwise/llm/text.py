"""Small helpers on text shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a longest run of characters other than space, tab, line feed,
#: vertical tab, form feed and carriage return. ``bytes.split()`` cuts at the
#: same six, so Python tasks use that on the UTF-8 bytes.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
