"""Column lists and Spark schemas of the card price tables.

The stored table keeps every cell as it was written (text for everything but
``id``); the cleaned table is the typed form every analytic job reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Stored observation table, in its fixed column order.
STORED_COLUMNS = [
    "id",
    "date",
    "card_number",
    "card_name",
    "card_set",
    "price",
    "quantity",
    "rarity",
    "color",
    "image_url",
]

# Cleaned table: the stored columns, typed, plus the parsed day.
CLEAN_COLUMNS = STORED_COLUMNS + ["date_dt"]

# Text columns whose missing values read as the empty string (the name is not one).
DEFAULTED_TEXT_COLUMNS = ["card_number", "card_set", "rarity", "color", "image_url"]

# Columns an edit may change, in the order the patch lists them.
EDITABLE_COLUMNS = [
    "date",
    "card_number",
    "card_name",
    "card_set",
    "price",
    "quantity",
    "rarity",
    "color",
    "image_url",
]

TEXT_EDIT_COLUMNS = ["card_number", "card_name", "card_set", "rarity", "color", "image_url"]

STORED_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in STORED_COLUMNS[1:]]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("card_number", T.StringType(), True),
        T.StructField("card_name", T.StringType(), True),
        T.StructField("card_set", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("rarity", T.StringType(), True),
        T.StructField("color", T.StringType(), True),
        T.StructField("image_url", T.StringType(), True),
        T.StructField("date_dt", T.DateType(), True),
    ]
)

ENTRY_COLUMNS = [
    "entry_seq",
    "date",
    "card_number",
    "card_name",
    "card_set",
    "price",
    "quantity",
    "rarity",
    "color",
    "image_url",
]

CHANGE_COLUMNS = ["change_id", "batch_id", "saved_at", "id", "op", "field", "value"]

SUMMARY_COLUMNS = [
    "unique_label",
    "latest_price",
    "latest_image_url",
    "total_quantity",
    "avg_price",
    "max_price",
    "max_price_date",
    "min_price",
    "min_price_date",
    "record_count",
]

EXTRACTION_COLUMNS = [
    "page_id",
    "card_name",
    "card_number",
    "card_set",
    "card_rarity",
    "card_color",
    "image_url",
    "error",
]
