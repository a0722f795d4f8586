"""Listing-title parsing: title text -> card name, number, set, rarity and color.

The steps run in order, each on the text the one before leaves behind:

1. rarity: the first ``【…】`` token anywhere;
2. color: the first ``《…》`` token;
3. the ``[…]`` block that ends the text, which holds set and number;
4. inside that block: a ``『…』`` set, else a trailing code as the number with
   the text before it as the set, else all of it as the set;
5. ``SPOP`` becomes ``OP`` in the number.

A taken token is replaced by one space everywhere it occurs and the text is
stripped. Everything is built-in regex and string functions in staged
projections, so each intermediate text is computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions import strip_space

# Title patterns, in Java regex syntax. (?U) gives Unicode \s and \d; (?d) makes
# '.' stop only at '\n'.
RARITY_PATTERN = r"(?d)【(.+?)】"
COLOR_PATTERN = r"(?d)《(.+?)》"
BRACKET_PATTERN = r"(?Ud)\[([^\]]+)\]\s*$"
SET_PATTERN = r"(?d)『(.+?)』"
NUMBER_PATTERN = r"(?Ud)([A-Za-z0-9]+-\d+)\s*$"


def _take(df: DataFrame, src: str, pattern: str, value: str, rest: str) -> DataFrame:
    """Adds ``value`` (the stripped token content, or '') and ``rest`` (text without the token)."""
    tok = f"_{value}_tok"
    staged = df.withColumn(tok, F.regexp_extract(F.col(src), pattern, 0)).withColumn(
        f"_{value}_in", F.regexp_extract(F.col(src), pattern, 1)
    )
    found = F.col(tok) != F.lit("")
    return staged.withColumn(
        value, F.when(found, strip_space(F.col(f"_{value}_in"))).otherwise(F.lit(""))
    ).withColumn(
        rest,
        F.when(found, strip_space(F.replace(F.col(src), F.col(tok), F.lit(" ")))).otherwise(F.col(src)),
    ).drop(tok, f"_{value}_in")


def take_rarity(df: DataFrame, src: str = "title", rest: str = "rest") -> DataFrame:
    """Adds ``rarity`` and the text with the rarity token removed."""
    return _take(df, src, RARITY_PATTERN, "rarity", rest)


def take_color(df: DataFrame, src: str = "title", rest: str = "rest") -> DataFrame:
    """Adds ``color`` and the text with the color token removed."""
    return _take(df, src, COLOR_PATTERN, "color", rest)


def take_end_bracket(df: DataFrame, src: str = "title", rest: str = "rest") -> DataFrame:
    """Adds ``bracket``, the content of the ``[…]`` block ending the text, and the remaining text."""
    return _take(df, src, BRACKET_PATTERN, "bracket", rest)


def split_bracket(df: DataFrame, src: str = "bracket") -> DataFrame:
    """Adds ``card_set`` and ``raw_number`` from a bracket's content."""
    b = F.col(src)
    staged = df.withColumn("_set_tok", F.regexp_extract(b, SET_PATTERN, 0)).withColumn(
        "_num", F.regexp_extract(b, NUMBER_PATTERN, 1)
    )
    has_set = F.col("_set_tok") != F.lit("")
    has_num = F.col("_num") != F.lit("")
    card_set = (
        F.when(has_set, strip_space(F.regexp_extract(b, SET_PATTERN, 1)))
        .when(has_num, strip_space(F.regexp_replace(b, NUMBER_PATTERN, "")))
        .otherwise(b)
    )
    raw_number = (
        F.when(has_set, strip_space(F.replace(b, F.col("_set_tok"), F.lit(""))))
        .when(has_num, strip_space(F.col("_num")))
        .otherwise(F.lit(""))
    )
    return staged.withColumn("card_set", card_set).withColumn("raw_number", raw_number).drop(
        "_set_tok", "_num"
    )


def normalize_card_number(col: Column) -> Column:
    """Every upper-case ``SPOP`` becomes ``OP``."""
    return F.replace(col, F.lit("SPOP"), F.lit("OP"))


def parse_steps(df: DataFrame, src: str = "title") -> DataFrame:
    """All parsing steps; adds rarity, color, bracket, card_set, raw_number, card_number, card_name."""
    out = take_rarity(df, src, "_after_rarity")
    out = take_color(out, "_after_rarity", "_after_color")
    out = take_end_bracket(out, "_after_color", "_after_bracket")
    out = split_bracket(out, "bracket")
    out = out.withColumn("card_number", normalize_card_number(F.col("raw_number")))
    return out.withColumn("card_name", strip_space(F.col("_after_bracket"))).drop(
        "_after_rarity", "_after_color", "_after_bracket"
    )


def parse_titles(titles: DataFrame, src: str = "title", key: str = "title_id") -> DataFrame:
    """Title -> card_name, card_number, card_set, rarity, color (empty pieces are '')."""
    return parse_steps(titles, src).select(key, "card_name", "card_number", "card_set", "rarity", "color")


def extract_rarity(titles: DataFrame) -> DataFrame:
    return take_rarity(titles).select("title_id", "rarity", "rest")


def extract_color(titles: DataFrame) -> DataFrame:
    return take_color(titles).select("title_id", "color", "rest")


def split_name_bracket(titles: DataFrame) -> DataFrame:
    return take_end_bracket(titles).select("title_id", "bracket", "rest")


def split_set_number(titles: DataFrame) -> DataFrame:
    return parse_steps(titles).select("title_id", "card_set", "raw_number")


def card_numbers(titles: DataFrame) -> DataFrame:
    return parse_steps(titles).select("title_id", "raw_number", "card_number")


def title_variant_labels(titles: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Each title's variant label from its parsed pieces, and whether a cleaned row carries it.

    Tracked labels are reduced to one row per label before the join, so the
    join side is unique per key. It is broadcast when a row count shows it is
    small enough; beyond that the join shuffles, and a label shared by very many
    titles is a skewed key on the title side only, which adaptive skew-join
    handling splits.
    """
    from cardledger.functions import variant_label as label_expr
    from cardledger.operators.clean import with_variant_label
    from cardledger.operators.broadcast import broadcast_if_small

    parsed = parse_steps(titles).select(
        "title_id",
        label_expr(
            F.col("card_name"), F.col("card_number"), F.col("card_set"), F.col("rarity"), F.col("color")
        ).alias("unique_label"),
    )
    tracked = (
        with_variant_label(cleaned).select("unique_label").distinct().withColumn("known", F.lit(True))
    )
    return parsed.join(broadcast_if_small(tracked), "unique_label", "left").select(
        "title_id", "unique_label", F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )


# Reference SQL (DuckDB dialect, RE2 patterns) of the title reports over a view
# ``card_titles``. White space is spelled out as the characters Python's
# str.strip() removes. Tests compare the Spark reports with it.
_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _take_sql(src: str, pattern: str, value: str, rest: str) -> str:
    tok = f"regexp_extract({src}, '{pattern}', 0)"
    inner = f"regexp_extract({src}, '{pattern}', 1)"
    return (
        f"CASE WHEN {tok} <> '' THEN {_strip_sql(inner)} ELSE '' END AS {value}, "
        f"CASE WHEN {tok} <> '' THEN {_strip_sql(f'replace({src}, {tok}, chr(32))')} ELSE {src} END AS {rest}"
    )


_RARITY_RE = "【(.+?)】"
_COLOR_RE = "《(.+?)》"
_BRACKET_RE = r"\[([^\]]+)\]" + _WS + "*$"
_SET_RE = "『(.+?)』"
_NUMBER_RE = r"([A-Za-z0-9]+-\p{Nd}+)" + _WS + "*$"

_PARSED_SQL = f"""
WITH r AS (SELECT title_id, {_take_sql('title', _RARITY_RE, 'rarity', 't1')} FROM card_titles),
c AS (SELECT *, {_take_sql('t1', _COLOR_RE, 'color', 't2')} FROM r),
b AS (SELECT *, {_take_sql('t2', _BRACKET_RE, 'bracket', 't3')} FROM c),
s AS (SELECT *, regexp_extract(bracket, '{_SET_RE}', 0) AS stok,
             regexp_extract(bracket, '{_SET_RE}', 1) AS sin,
             regexp_extract(bracket, '{_NUMBER_RE}', 1) AS num FROM b),
p AS (SELECT title_id, rarity, color, bracket, {_strip_sql('t3')} AS card_name,
             CASE WHEN stok <> '' THEN {_strip_sql('sin')}
                  WHEN num <> '' THEN {_strip_sql(f"regexp_replace(bracket, '{_NUMBER_RE}', '')")}
                  ELSE bracket END AS card_set,
             CASE WHEN stok <> '' THEN {_strip_sql("replace(bracket, stok, '')")}
                  WHEN num <> '' THEN {_strip_sql('num')} ELSE '' END AS raw_number
      FROM s)
SELECT *, replace(raw_number, 'SPOP', 'OP') AS card_number FROM p
"""

EXTRACT_RARITY_SQL = f"SELECT title_id, {_take_sql('title', _RARITY_RE, 'rarity', 'rest')} FROM card_titles"
EXTRACT_COLOR_SQL = f"SELECT title_id, {_take_sql('title', _COLOR_RE, 'color', 'rest')} FROM card_titles"
SPLIT_NAME_BRACKET_SQL = (
    f"SELECT title_id, {_take_sql('title', _BRACKET_RE, 'bracket', 'rest')} FROM card_titles"
)
SPLIT_SET_NUMBER_SQL = f"SELECT title_id, card_set, raw_number FROM ({_PARSED_SQL})"
NORMALIZE_CARD_NUMBER_SQL = f"SELECT title_id, raw_number, card_number FROM ({_PARSED_SQL})"
PARSE_TITLES_SQL = (
    f"SELECT title_id, card_name, card_number, card_set, rarity, color FROM ({_PARSED_SQL})"
)


def _title_labels_sql() -> str:
    from cardledger.operators.clean import LABELLED_CARDS_SQL

    label = "card_name || ' [' || card_number || '] (' || card_set || ') - ' || rarity || '/' || color"
    return f"""
SELECT title_id, {label} AS unique_label,
       {label} IN (SELECT unique_label FROM ({LABELLED_CARDS_SQL})) AS known
FROM ({_PARSED_SQL})
"""


TITLE_VARIANT_LABELS_SQL = _title_labels_sql()
