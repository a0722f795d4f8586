"""Search over cleaned rows: name/number/id pattern, set pattern and date range.

Both text searches are case-insensitive regular expressions (Java syntax).
The name query is normalised like the search key, so ``op01 016`` finds
``OP01-016`` and a match may run across name, number and id. Empty filters are
left out of the plan entirely, and the date range is a plain comparison on a
date column, which Parquet can prune when the cleaned table is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions import normalize_search_text
from cardledger.operators.clean import CLEAN_CARDS_SQL, LABELLED_CARDS_SQL, with_variant_label
from cardledger.operators.ranking import number_rows
from cardledger.schema import STORED_COLUMNS, TEXT_EDIT_COLUMNS

# Case-insensitive with Unicode case folding and classes; '.' stops only at '\n'.
REGEX_FLAGS = "(?iUd)"

# The dashboard's saved search: card numbers of series KX05, sets named like
# 'crown', observations from 2024 to mid-2025.
SAVED_SEARCH = {"q": "kx05", "s": "crown", "lo": dt.date(2024, 1, 1), "hi": dt.date(2025, 6, 30)}


def search_key(cleaned: DataFrame) -> Column:
    """Normalised name (or 'None') + number + id, joined with no separator."""
    return F.concat(
        normalize_search_text(F.coalesce(F.col("card_name"), F.lit("None"))),
        normalize_search_text(F.col("card_number")),
        normalize_search_text(F.col("id").cast("string")),
    )


def normalize_search_key(cleaned: DataFrame) -> DataFrame:
    """Each cleaned row's id and its search key."""
    return cleaned.select("id", search_key(cleaned).alias("search_key"))


def _normalized_query(q: str) -> str:
    return q.replace("-", "").replace(" ", "").upper()


def search_cards(cleaned: DataFrame, q: str | None) -> DataFrame:
    """Rows whose search key matches the normalised query ``q``; an empty query keeps all."""
    if not q:
        return cleaned
    pattern = _normalized_query(q)
    if not pattern:
        return cleaned
    return cleaned.where(search_key(cleaned).rlike(REGEX_FLAGS + pattern))


def filter_by_set(cleaned: DataFrame, s: str | None) -> DataFrame:
    """Rows whose set matches ``s`` as a case-insensitive pattern; ``s`` is not normalised."""
    if not s:
        return cleaned
    return cleaned.where(F.col("card_set").rlike(REGEX_FLAGS + s))


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def filter_by_date_range(
    cleaned: DataFrame, lo: dt.date | str | None = None, hi: dt.date | str | None = None
) -> DataFrame:
    """Rows with ``lo <= date_dt <= hi``; applied only when both ends are given."""
    lo_d, hi_d = _as_date(lo), _as_date(hi)
    if lo_d is None or hi_d is None:
        return cleaned
    return cleaned.where((F.col("date_dt") >= F.lit(lo_d)) & (F.col("date_dt") <= F.lit(hi_d)))


def filter_cards(
    cleaned: DataFrame,
    q: str | None = None,
    s: str | None = None,
    lo: dt.date | str | None = None,
    hi: dt.date | str | None = None,
) -> DataFrame:
    """The combined search; each empty or missing parameter is skipped.

    The predicates run cheapest first (date range, then set pattern, then the
    normalised name/number/id pattern), so the costly ones see fewer rows.
    """
    return search_cards(filter_by_set(filter_by_date_range(cleaned, lo, hi), s), q)


def card_listing(filtered: DataFrame) -> DataFrame:
    """The editable listing: ten columns with ``date`` as a day, numbered by id descending.

    A null name reads 'None'; a text cell equal to 'nan' reads ''.
    """
    def shown(c: str) -> Column:
        text = F.coalesce(F.col(c), F.lit("None")) if c == "card_name" else F.col(c)
        return F.when(text == "nan", F.lit("")).otherwise(text).alias(c)

    listing = filtered.select(
        "id",
        F.col("date_dt").alias("date"),
        *[shown(c) if c in TEXT_EDIT_COLUMNS else F.col(c) for c in STORED_COLUMNS[2:]],
    )
    return number_rows(listing, [F.col("id").desc()], name="position")


def select_variant(cleaned: DataFrame, label: str | None = None) -> DataFrame:
    """Cleaned rows of one variant, with ``unique_label``.

    Without ``label``, the most recently seen variant is used: latest day, ties
    broken by the smaller label.
    """
    labelled = with_variant_label(cleaned)
    if label is not None:
        return labelled.where(F.col("unique_label") == F.lit(label))
    first = (
        labelled.groupBy("unique_label")
        .agg(F.max("date_dt").alias("_last"))
        .orderBy(F.col("_last").desc(), F.col("unique_label").asc())
        .limit(1)
        .select(F.col("unique_label").alias("_chosen"))
    )
    # One row: the broadcast side is bounded by construction.
    return labelled.join(
        F.broadcast(first), labelled["unique_label"] == first["_chosen"], "left_semi"
    )


# Reference SQL (DuckDB dialect): the pattern searches and SAVED_FILTER_SQL for the
# saved search, everything else without search parameters.
def _norm_sql(x: str) -> str:
    return f"upper(replace(replace({x}, '-', ''), ' ', ''))"


SEARCH_KEY_SQL = (
    _norm_sql("coalesce(card_name, 'None')") + " || " + _norm_sql("card_number") + " || "
    + _norm_sql("CAST(id AS VARCHAR)")
)
NORMALIZE_SEARCH_TEXT_SQL = f"SELECT id, {SEARCH_KEY_SQL} AS search_key FROM ({CLEAN_CARDS_SQL})"
_SAVED_NAME = f"regexp_matches({SEARCH_KEY_SQL}, '(?i){_normalized_query(SAVED_SEARCH['q'])}')"
_SAVED_SET = f"regexp_matches(card_set, '(?i){SAVED_SEARCH['s']}')"
_SAVED_DATES = f"date_dt BETWEEN DATE '{SAVED_SEARCH['lo']}' AND DATE '{SAVED_SEARCH['hi']}'"
SEARCH_CARDS_SQL = f"SELECT * FROM ({CLEAN_CARDS_SQL}) WHERE {_SAVED_NAME}"
FILTER_BY_SET_SQL = f"SELECT * FROM ({CLEAN_CARDS_SQL}) WHERE {_SAVED_SET}"
FILTER_BY_DATE_RANGE_SQL = FILTER_CARDS_SQL = CLEAN_CARDS_SQL
SAVED_FILTER_SQL = (
    f"SELECT * FROM ({CLEAN_CARDS_SQL}) WHERE {_SAVED_NAME} AND {_SAVED_SET} AND {_SAVED_DATES}"
)


def _shown_sql(c: str) -> str:
    text = f"coalesce({c}, 'None')" if c == "card_name" else c
    return f"CASE WHEN {text} = 'nan' THEN '' ELSE {text} END AS {c}"


CARD_LISTING_SQL = f"""
SELECT id, date_dt AS date, {_shown_sql('card_number')}, {_shown_sql('card_name')},
       {_shown_sql('card_set')}, price, quantity, {_shown_sql('rarity')}, {_shown_sql('color')},
       {_shown_sql('image_url')}, row_number() OVER (ORDER BY id DESC) AS position
FROM ({FILTER_CARDS_SQL})
"""

SELECT_VARIANT_SQL = f"""
WITH l AS ({LABELLED_CARDS_SQL}),
first AS (SELECT unique_label FROM l GROUP BY unique_label
          ORDER BY max(date_dt) DESC, unique_label ASC LIMIT 1)
SELECT l.* FROM l JOIN first USING (unique_label)
"""
