"""Text helpers shared by search, labels and title parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's str.strip() sees it: Unicode
# white space (with (?U)) plus the ASCII separators U+001C..U+001F.
STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_space(col: Column) -> Column:
    """Removes leading and trailing white space, Unicode spaces, tabs and line breaks included."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


def normalize_search_text(col: Column) -> Column:
    """Search form of a value: null is '', ASCII hyphens and spaces removed, upper-cased.

    Full-width spaces, tabs and the long-vowel mark stay as they are.
    """
    return F.upper(F.translate(F.coalesce(col.cast("string"), F.lit("")), "- ", ""))


def variant_label(
    name: Column, number: Column, card_set: Column, rarity: Column, color: Column
) -> Column:
    """``name [number] (set) - rarity/color``; a missing name reads 'None'.

    The other parts are expected to be cleaned already (missing text is '').
    """
    return F.concat(
        F.coalesce(name, F.lit("None")),
        F.lit(" ["),
        number,
        F.lit("] ("),
        card_set,
        F.lit(") - "),
        rarity,
        F.lit("/"),
        color,
    )
