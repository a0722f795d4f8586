"""Report strings for prices and counts.

``format_number`` rounds exact halves to the even neighbour, as Python's
``'{:,.0f}'`` does, and groups digits with commas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yen_amount(col: Column) -> Column:
    """'¥' and the amount rounded to a whole number with thousands separators ('¥1,234')."""
    return F.concat(F.lit("¥"), F.format_number(col, 0))


def yen_mean(col: Column) -> Column:
    """'¥' and the amount with two decimals and separators ('¥187.50')."""
    return F.concat(F.lit("¥"), F.format_number(col, 2))


def grouped_count(col: Column) -> Column:
    """A whole number with thousands separators ('12,345')."""
    return F.format_number(col, 0)
