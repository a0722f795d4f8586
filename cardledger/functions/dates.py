"""Day parsing for stored date text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly ten characters: four, two and two ASCII digits separated by hyphens.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_day(col: Column) -> Column:
    """The day named by ``yyyy-MM-dd`` text, or null for any other text or an impossible day.

    The pattern admits exactly the ISO form, so the plain (and much cheaper)
    string-to-date cast can do the calendar check.
    """
    text = col.cast("string")
    return F.when(text.rlike(ISO_DAY_PATTERN), text.try_cast("date"))


def day_or_today(value: dt.date | str | None) -> Column:
    """A fixed day as a literal (a date or ``yyyy-MM-dd`` text), or today when None."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
