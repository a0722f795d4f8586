"""Lenient and strict readers for numbers that are stored as text.

Stored prices and quantities are free text. A cell counts as a number only
when it is a plain decimal: an optional sign, ASCII digits and an optional
fraction. Spark's own casts accept more (``'NaN'``, ``'1d'``, ``'Infinity'``),
so every cast is gated by this pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction (".5" and "5." allowed).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_decimal(col: Column) -> Column:
    """The text as a double when it is a plain decimal, else null."""
    text = col.cast("string")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def _truncate_to_long(value: Column) -> Column:
    # Casting a double to long truncates toward zero; try_cast turns overflow into null.
    return value.try_cast("long")


def parse_price(col: Column) -> Column:
    """Stored price text as a double; anything that is not a plain decimal gives 0.0."""
    return F.coalesce(parse_decimal(col), F.lit(0.0))


def parse_quantity(col: Column) -> Column:
    """Stored quantity as a whole number truncated toward zero; non-numbers give 1."""
    return F.coalesce(_truncate_to_long(parse_decimal(col)), F.lit(1).cast("long"))


def whole_number(col: Column) -> Column:
    """Plain decimal text as a whole number truncated toward zero, else null."""
    return _truncate_to_long(parse_decimal(col))


def coerce_id_value(col: Column) -> Column:
    """A row id as a whole number: junk or null gives 0, fractions are truncated."""
    return F.coalesce(_truncate_to_long(parse_decimal(col)), F.lit(0).cast("long"))


def strict_decimal(col: Column, what: str) -> Column:
    """An edited number: null stays null, a non-number stops the job with an error."""
    text = col.cast("string")
    return F.when(text.isNull(), F.lit(None).cast("double")).when(
        text.rlike(DECIMAL_PATTERN), text.try_cast("double")
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"non-numeric {what} edit: "), text)).cast("double")
    )


def strict_whole(col: Column, what: str) -> Column:
    """An edited whole number, truncated toward zero; a non-number or one beyond 64 bits stops the job."""
    whole = _truncate_to_long(strict_decimal(col, what))
    return F.when(col.isNull() | whole.isNotNull(), whole).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} edit is too large: "), col.cast("string"))).cast("long")
    )


def plain_number(col: Column) -> Column:
    """A float or double as text without an exponent, keeping at least one decimal ('300.0', '0.5').

    The stored table keeps prices as text; this form reads back as exactly the
    same number. Spark writes large and small values as ``1.25E7``; here the
    decimal point is moved instead.
    """
    text = col.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    whole, fraction = (F.regexp_extract(text, r"^-?([0-9])\.([0-9]+)E", i) for i in (1, 2))
    digits = F.concat(whole, F.when(fraction == "0", "").otherwise(fraction))
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    size = F.length(digits)
    moved = (
        F.when(exponent < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits))
        .when(size > exponent + 1, F.concat(F.substring(digits, F.lit(1), exponent + 1), F.lit("."), F.substring(digits, exponent + 2, size)))
        .otherwise(F.concat(digits, F.repeat(F.lit("0"), exponent + 1 - size), F.lit(".0")))
    )
    return F.when(text.rlike("[0-9]E"), F.concat(sign, moved)).otherwise(text)
