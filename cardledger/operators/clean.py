"""Cleaning: from the stored table (text cells) to the typed table analytics read.

All steps are one projection and one filter, so Spark fuses them into the
scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from cardledger.functions import (
    coerce_id_value,
    iso_day,
    parse_price,
    parse_quantity,
    variant_label as label_expr,
)
from cardledger.schema import DEFAULTED_TEXT_COLUMNS


def coerce_id(df: DataFrame, name: str = "id_clean") -> DataFrame:
    """Keeps ``id`` and adds ``name``: the id as a whole number, junk or null as 0."""
    numeric = isinstance(df.schema["id"].dataType, NumericType)
    value = F.coalesce(F.col("id").try_cast("long"), F.lit(0).cast("long")) if numeric else coerce_id_value(F.col("id"))
    return df.select("id", value.alias(name))


def drop_invalid_dates(df: DataFrame) -> DataFrame:
    """Adds ``date_dt`` and keeps only rows whose ``date`` is a real ``yyyy-MM-dd`` day."""
    return df.withColumn("date_dt", iso_day(F.col("date"))).where(F.col("date_dt").isNotNull())


def fill_text_defaults(df: DataFrame) -> DataFrame:
    """Missing number, set, rarity, color and image text becomes ''. The name stays as is."""
    return df.select(
        *[
            F.coalesce(F.col(c).cast(StringType()), F.lit("")).alias(c)
            if c in DEFAULTED_TEXT_COLUMNS
            else F.col(c)
            for c in df.columns
        ]
    )


def coerce_measures(df: DataFrame) -> DataFrame:
    """Price text becomes a double (default 0.0), quantity a truncated whole number (default 1)."""
    return df.withColumn("price", parse_price(F.col("price"))).withColumn(
        "quantity", parse_quantity(F.col("quantity"))
    )


def clean_cards(stored: DataFrame) -> DataFrame:
    """The cleaned observation table: typed, defaults filled, rows with bad dates dropped.

    ``id`` and ``date`` are kept as stored, ``card_name`` stays null where null,
    and repeated observations stay separate rows.
    """
    day = iso_day(F.col("date"))
    return stored.select(
        F.col("id").cast("long").alias("id"),
        F.col("date").cast("string").alias("date"),
        F.coalesce(F.col("card_number").cast("string"), F.lit("")).alias("card_number"),
        F.col("card_name").cast("string").alias("card_name"),
        F.coalesce(F.col("card_set").cast("string"), F.lit("")).alias("card_set"),
        parse_price(F.col("price")).alias("price"),
        parse_quantity(F.col("quantity")).alias("quantity"),
        F.coalesce(F.col("rarity").cast("string"), F.lit("")).alias("rarity"),
        F.coalesce(F.col("color").cast("string"), F.lit("")).alias("color"),
        F.coalesce(F.col("image_url").cast("string"), F.lit("")).alias("image_url"),
        day.alias("date_dt"),
    ).where(F.col("date_dt").isNotNull())


def invalid_date_rows(stored: DataFrame) -> DataFrame:
    """Stored rows that cleaning drops because their date is not a real ``yyyy-MM-dd`` day."""
    return stored.where(iso_day(F.col("date")).isNull())


def with_variant_label(cleaned: DataFrame) -> DataFrame:
    """Adds ``unique_label``, ``name [number] (set) - rarity/color``, to cleaned rows."""
    return cleaned.withColumn(
        "unique_label",
        label_expr(
            F.col("card_name"), F.col("card_number"), F.col("card_set"), F.col("rarity"), F.col("color")
        ),
    )


def variant_label(cleaned: DataFrame) -> DataFrame:
    """Each cleaned row's id and variant label."""
    return with_variant_label(cleaned).select("id", "unique_label")


__all__ = [
    "clean_cards",
    "coerce_id",
    "coerce_measures",
    "drop_invalid_dates",
    "fill_text_defaults",
    "invalid_date_rows",
    "variant_label",
    "with_variant_label",
]


# Reference SQL (DuckDB dialect) over a view ``card_prices``: what each
# cleaning report returns. Tests compare the Spark reports with it.
_DECIMAL_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

PRICE_SQL = f"CASE WHEN regexp_full_match(price, {_DECIMAL_RE}) THEN CAST(price AS DOUBLE) ELSE 0.0 END"
QUANTITY_SQL = (
    f"CASE WHEN regexp_full_match(quantity, {_DECIMAL_RE}) "
    "THEN coalesce(TRY_CAST(trunc(CAST(quantity AS DOUBLE)) AS BIGINT), 1) ELSE 1 END"
)
DAY_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END"
)

CLEAN_CARDS_SQL = f"""
SELECT id, date,
       coalesce(card_number, '') AS card_number, card_name, coalesce(card_set, '') AS card_set,
       {PRICE_SQL} AS price, {QUANTITY_SQL} AS quantity,
       coalesce(rarity, '') AS rarity, coalesce(color, '') AS color, coalesce(image_url, '') AS image_url,
       {DAY_SQL} AS date_dt
FROM card_prices
WHERE {DAY_SQL} IS NOT NULL
"""

LABEL_SQL = (
    "coalesce(card_name, 'None') || ' [' || card_number || '] (' || card_set || ') - ' "
    "|| rarity || '/' || color"
)

LABELLED_CARDS_SQL = f"SELECT *, {LABEL_SQL} AS unique_label FROM ({CLEAN_CARDS_SQL})"

SCAN_CARDS_SQL = (
    "SELECT id, date, card_number, card_name, card_set, price, quantity, rarity, color, image_url "
    "FROM card_prices"
)
COERCE_ID_SQL = "SELECT id, coalesce(id, 0) AS id_clean FROM card_prices"
DROP_INVALID_DATES_SQL = f"SELECT id, date, date_dt FROM ({CLEAN_CARDS_SQL})"
FILL_TEXT_DEFAULTS_SQL = """
SELECT id, coalesce(card_number, '') AS card_number, card_name, coalesce(card_set, '') AS card_set,
       coalesce(rarity, '') AS rarity, coalesce(color, '') AS color, coalesce(image_url, '') AS image_url
FROM card_prices
"""
COERCE_MEASURES_SQL = f"SELECT id, {PRICE_SQL} AS price, {QUANTITY_SQL} AS quantity FROM card_prices"
VARIANT_LABEL_SQL = f"SELECT id, unique_label FROM ({LABELLED_CARDS_SQL})"
CARDS_BY_DATE_SQL = (
    "SELECT id, date, card_number, card_name, card_set, price, quantity, rarity, color, image_url, "
    "row_number() OVER (ORDER BY date DESC NULLS FIRST, id DESC) AS position FROM card_prices"
)
EXPORT_CSV_SQL = (
    f"SELECT *, row_number() OVER (ORDER BY date DESC, id DESC) AS position FROM ({CLEAN_CARDS_SQL})"
)
