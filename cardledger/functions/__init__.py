"""Column -> Column building blocks, all built-in Spark expressions."""

from cardledger.functions.numbers import (
    DECIMAL_PATTERN,
    coerce_id_value,
    parse_decimal,
    parse_price,
    parse_quantity,
    plain_number,
    strict_decimal,
    strict_whole,
)
from cardledger.functions.dates import ISO_DAY_PATTERN, day_or_today, iso_day, utc_day
from cardledger.functions.text import (
    normalize_search_text,
    strip_space,
    variant_label,
)
from cardledger.functions.formatting import yen_amount, yen_mean, grouped_count

__all__ = [
    "DECIMAL_PATTERN",
    "ISO_DAY_PATTERN",
    "coerce_id_value",
    "day_or_today",
    "grouped_count",
    "iso_day",
    "normalize_search_text",
    "parse_decimal",
    "parse_price",
    "parse_quantity",
    "plain_number",
    "strict_decimal",
    "strict_whole",
    "strip_space",
    "utc_day",
    "variant_label",
    "yen_amount",
    "yen_mean",
]
