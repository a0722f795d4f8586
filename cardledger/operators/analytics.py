"""Per-variant price statistics, history and recent activity, for every variant at once.

Everything is grouped by the variant label. The statistics are one
``groupBy().agg()``: each task first folds its rows into one partial row per
label, so even a label holding a third of the table sends one row per task
through the shuffle. The latest row of a variant is the one with the greatest
``(date_dt, id)``: a higher id is later on the same day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import grouped_count, yen_amount, yen_mean
from cardledger.operators.clean import LABEL_SQL, LABELLED_CARDS_SQL, with_variant_label
from cardledger.operators.search import FILTER_CARDS_SQL
from cardledger.operators.ranking import number_rows
from cardledger.schema import SUMMARY_COLUMNS

LABEL = "unique_label"


def _labelled(cleaned: DataFrame) -> DataFrame:
    return cleaned if LABEL in cleaned.columns else with_variant_label(cleaned)


def _latest_key() -> Column:
    return F.struct(F.col("date_dt"), F.col("id"))


def latest_price_expr() -> Column:
    return F.max_by("price", _latest_key())


def latest_image_expr() -> Column:
    return F.max_by("image_url", _latest_key())


def max_price_date_expr() -> Column:
    # Among the rows with the highest price, the earliest day.
    return F.min_by("date_dt", F.struct(-F.col("price"), F.col("date_dt")))


def min_price_date_expr() -> Column:
    return F.min_by("date_dt", F.struct(F.col("price"), F.col("date_dt")))


def summary_aggregates() -> list[Column]:
    """The aggregate columns of ``variant_summary``, in output order."""
    return [
        latest_price_expr().alias("latest_price"),
        latest_image_expr().alias("latest_image_url"),
        F.try_sum("quantity").alias("total_quantity"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        max_price_date_expr().alias("max_price_date"),
        F.min("price").alias("min_price"),
        min_price_date_expr().alias("min_price_date"),
        F.count(F.lit(1)).alias("record_count"),
    ]


def variant_summary(cleaned: DataFrame) -> DataFrame:
    """Latest, mean, highest and lowest price, stock and record count per variant."""
    return _labelled(cleaned).groupBy(LABEL).agg(*summary_aggregates()).select(*SUMMARY_COLUMNS)


def latest_price(cleaned: DataFrame) -> DataFrame:
    """Price of each variant's latest row, even a defaulted 0.0."""
    return _labelled(cleaned).groupBy(LABEL).agg(latest_price_expr().alias("latest_price"))


def latest_image(cleaned: DataFrame) -> DataFrame:
    """Image address of each variant's latest row ('' when it has none; no fallback)."""
    return _labelled(cleaned).groupBy(LABEL).agg(latest_image_expr().alias("latest_image_url"))


def total_quantity(cleaned: DataFrame) -> DataFrame:
    """Sum of quantity per variant, defaults and zeros included; null beyond 64 bits."""
    return _labelled(cleaned).groupBy(LABEL).agg(F.try_sum("quantity").alias("total_quantity"))


def average_price(cleaned: DataFrame) -> DataFrame:
    """Plain mean price per variant, not weighted by quantity."""
    return _labelled(cleaned).groupBy(LABEL).agg(F.avg("price").alias("avg_price"))


def highest_price(cleaned: DataFrame) -> DataFrame:
    """Highest price per variant and the earliest day it was seen."""
    return _labelled(cleaned).groupBy(LABEL).agg(
        F.max("price").alias("max_price"), max_price_date_expr().alias("max_price_date")
    )


def lowest_price(cleaned: DataFrame) -> DataFrame:
    """Lowest price per variant and the earliest day it was seen."""
    return _labelled(cleaned).groupBy(LABEL).agg(
        F.min("price").alias("min_price"), min_price_date_expr().alias("min_price_date")
    )


def record_count(cleaned: DataFrame) -> DataFrame:
    """Number of observations per variant."""
    return _labelled(cleaned).groupBy(LABEL).agg(F.count(F.lit(1)).alias("record_count"))


def list_variants(cleaned: DataFrame) -> DataFrame:
    """Every label with its latest day, numbered from 1 by that day descending, then label."""
    last = _labelled(cleaned).groupBy(LABEL).agg(F.max("date_dt").alias("last_date"))
    return number_rows(last, [F.col("last_date").desc(), F.col(LABEL).asc()], name="position")


def price_history(cleaned: DataFrame) -> DataFrame:
    """Price points of every variant with two or more rows, numbered by ``(date_dt, id)``."""
    points = _labelled(cleaned).select(LABEL, "id", "date_dt", "price")
    numbered = number_rows(
        points, [F.col("date_dt").asc(), F.col("id").asc()], by=[LABEL], name="seq", next_flag="_more"
    )
    return numbered.where((F.col("seq") >= 2) | F.col("_more")).select(
        LABEL, "seq", "id", "date_dt", "price"
    )


def recent_entries(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` latest rows of every variant, ranked by ``(date_dt, id)`` descending.

    The rank filter becomes a per-task group limit before the shuffle, so each
    task sends at most ``n`` rows per label.
    """
    w = Window.partitionBy(LABEL).orderBy(F.col("date_dt").desc(), F.col("id").desc())
    return (
        _labelled(cleaned)
        .select(LABEL, "id", "date_dt", "price", "quantity", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= n)
        .select(
            LABEL,
            F.col("rank").cast("long").alias("rank"),
            "id",
            F.col("date_dt").alias("date"),
            "price",
            "quantity",
        )
    )


def format_summary(summary: DataFrame) -> DataFrame:
    """Report strings of each variant's summary."""
    return summary.select(
        LABEL,
        yen_amount(F.col("latest_price")).alias("latest_text"),
        yen_mean(F.col("avg_price")).alias("avg_text"),
        yen_amount(F.col("max_price")).alias("max_text"),
        F.date_format("max_price_date", "yyyy-MM-dd").alias("max_date_text"),
        yen_amount(F.col("min_price")).alias("min_text"),
        F.date_format("min_price_date", "yyyy-MM-dd").alias("min_date_text"),
        grouped_count(F.col("total_quantity")).alias("quantity_text"),
        F.col("record_count").cast("string").alias("records_text"),
    )


def approx_distinct_variants(cleaned: DataFrame, lg_config_k: int = 21) -> DataFrame:
    """Estimated number of distinct labels, from mergeable HLL sketches.

    Each task builds a sketch of at most 2^lg_config_k small registers and only
    sketches are shuffled. Small counts stay in the sketch's exact list mode.
    """
    return _labelled(cleaned).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(LABEL, lg_config_k)).cast("double").alias("approx_variants")
    )


# Reference SQL (DuckDB dialect) of the per-variant reports over a view
# ``card_prices``; tests compare the Spark reports with it.
def _summary_sql(rows_sql: str) -> str:
    return f"""
WITH l AS ({rows_sql}),
agg AS (SELECT unique_label, CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(price) AS avg_price,
               max(price) AS max_price, min(price) AS min_price, count(*) AS record_count
        FROM l GROUP BY unique_label),
latest AS (SELECT unique_label, price AS latest_price, image_url AS latest_image_url
           FROM (SELECT *, row_number() OVER (PARTITION BY unique_label ORDER BY date_dt DESC, id DESC) AS rn
                 FROM l) WHERE rn = 1),
hi AS (SELECT l.unique_label, min(l.date_dt) AS max_price_date FROM l JOIN agg a
       ON l.unique_label = a.unique_label AND l.price = a.max_price GROUP BY l.unique_label),
lo AS (SELECT l.unique_label, min(l.date_dt) AS min_price_date FROM l JOIN agg a
       ON l.unique_label = a.unique_label AND l.price = a.min_price GROUP BY l.unique_label)
SELECT agg.unique_label, latest_price, latest_image_url, total_quantity, avg_price,
       max_price, max_price_date, min_price, min_price_date, record_count
FROM agg JOIN latest USING (unique_label) JOIN hi USING (unique_label) JOIN lo USING (unique_label)
"""


VARIANT_SUMMARY_SQL = _summary_sql(LABELLED_CARDS_SQL)
LATEST_PRICE_SQL = f"SELECT unique_label, latest_price FROM ({VARIANT_SUMMARY_SQL})"
LATEST_IMAGE_SQL = f"SELECT unique_label, latest_image_url FROM ({VARIANT_SUMMARY_SQL})"
TOTAL_QUANTITY_SQL = f"SELECT unique_label, total_quantity FROM ({VARIANT_SUMMARY_SQL})"
AVERAGE_PRICE_SQL = f"SELECT unique_label, avg_price FROM ({VARIANT_SUMMARY_SQL})"
HIGHEST_PRICE_SQL = f"SELECT unique_label, max_price, max_price_date FROM ({VARIANT_SUMMARY_SQL})"
LOWEST_PRICE_SQL = f"SELECT unique_label, min_price, min_price_date FROM ({VARIANT_SUMMARY_SQL})"
RECORD_COUNT_SQL = f"SELECT unique_label, record_count FROM ({VARIANT_SUMMARY_SQL})"
SEARCH_VARIANT_SUMMARY_SQL = _summary_sql(f"SELECT *, {LABEL_SQL} AS unique_label FROM ({FILTER_CARDS_SQL})")

LIST_VARIANTS_SQL = f"""
SELECT unique_label, max(date_dt) AS last_date,
       row_number() OVER (ORDER BY max(date_dt) DESC, unique_label ASC) AS position
FROM ({LABELLED_CARDS_SQL}) GROUP BY unique_label
"""

PRICE_HISTORY_SQL = f"""
SELECT unique_label, seq, id, date_dt, price FROM (
  SELECT unique_label, row_number() OVER (PARTITION BY unique_label ORDER BY date_dt, id) AS seq,
         id, date_dt, price, count(*) OVER (PARTITION BY unique_label) AS n
  FROM ({LABELLED_CARDS_SQL})) WHERE n >= 2
"""

RECENT_ENTRIES_SQL = f"""
SELECT unique_label, rank, id, date_dt AS date, price, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_label ORDER BY date_dt DESC, id DESC) AS rank
  FROM ({LABELLED_CARDS_SQL})) WHERE rank <= 10
"""

FORMAT_SUMMARY_SQL = f"""
SELECT unique_label,
       '¥' || format('{{:,.0f}}', latest_price) AS latest_text,
       '¥' || format('{{:,.2f}}', avg_price) AS avg_text,
       '¥' || format('{{:,.0f}}', max_price) AS max_text,
       strftime(max_price_date, '%Y-%m-%d') AS max_date_text,
       '¥' || format('{{:,.0f}}', min_price) AS min_text,
       strftime(min_price_date, '%Y-%m-%d') AS min_date_text,
       format('{{:,}}', total_quantity) AS quantity_text,
       CAST(record_count AS VARCHAR) AS records_text
FROM ({VARIANT_SUMMARY_SQL})
"""

SINGLE_VARIANT_REPORT_SQL = f"""
WITH s AS ({SEARCH_VARIANT_SUMMARY_SQL}),
k AS (SELECT {LABEL_SQL} AS unique_label, date_dt FROM ({FILTER_CARDS_SQL})),
first AS (SELECT unique_label FROM k GROUP BY unique_label ORDER BY max(date_dt) DESC, unique_label LIMIT 1)
SELECT s.*,
       '¥' || format('{{:,.0f}}', latest_price) AS latest_text,
       '¥' || format('{{:,.2f}}', avg_price) AS avg_text,
       '¥' || format('{{:,.0f}}', max_price) AS max_text,
       '¥' || format('{{:,.0f}}', min_price) AS min_text,
       format('{{:,}}', total_quantity) AS quantity_text
FROM s JOIN first USING (unique_label)
"""
DASHBOARD_RUN_SQL = SEARCH_VARIANT_SUMMARY_SQL
