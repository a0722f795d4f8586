"""Reports on the quality of the stored observations, and on the collection as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.text import normalize_search_text
from cardledger.operators.clean import LABELLED_CARDS_SQL, SCAN_CARDS_SQL, with_variant_label
from cardledger.schema import STORED_COLUMNS


def double_submissions(stored: DataFrame) -> DataFrame:
    """Rows whose nine cells besides the id equal those of a row with a smaller id: ``id, first_id``.

    Cells are compared as stored text. Nulls are equal to each other. Deleting every
    returned id leaves each observation once.
    """
    keyed = stored.select("id", F.struct(*STORED_COLUMNS[1:]).alias("cells"))
    repeated = keyed.groupBy("cells").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return (
        keyed.join(repeated.where("first_id < last_id"), "cells").where("id > first_id").select("id", "first_id")
    )


def variant_spellings(cleaned: DataFrame) -> DataFrame:
    """Every variant label with the most frequent spelling of the same variant.

    Labels are spellings of one variant when they differ only in hyphens, spaces and
    case. Ties go to the smaller label.
    """
    counts = (
        with_variant_label(cleaned)
        .groupBy("unique_label")
        .agg(F.count("*").alias("record_count"))
        .withColumn("key", normalize_search_text(F.col("unique_label")))
    )
    variants = counts.groupBy("key").agg(
        F.min_by("unique_label", F.struct(-F.col("record_count"), "unique_label")).alias("main_label"),
        F.count("*").alias("spelling_count"),
    )
    return counts.join(variants, "key").select("unique_label", "main_label", "record_count", "spelling_count")


def collection_value_history(cleaned: DataFrame) -> DataFrame:
    """Variants, stock and market value of the collection at the end of every month.

    A month changes the total by what its observations change in their own variants, so only
    months in which a variant was seen are computed; the totals are running sums
    over one row per month.
    """
    seen = (
        with_variant_label(cleaned)
        .groupBy("unique_label", F.trunc("date_dt", "month").alias("month"))
        .agg(F.sum("quantity").alias("added"), F.max_by("price", F.struct("date_dt", "id")).alias("price"))
    )
    in_order = Window.partitionBy("unique_label").orderBy("month")
    valued = seen.withColumn("value", F.sum("added").over(in_order) * F.col("price"))
    before = F.lag("value").over(in_order)
    changes = valued.select(
        "month", "added", before.isNull().cast("long").alias("new"), (F.col("value") - F.coalesce(before, F.lit(0.0))).alias("gain")
    )
    monthly = changes.groupBy("month").agg(*(F.sum(c).alias(c) for c in ("new", "added", "gain")))
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month")
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far)
    return months.join(monthly, "month", "left").select(
        "month", total("new").alias("variant_count"), total("added").alias("total_quantity"), total("gain").alias("total_value")
    )


# Reference SQL (DuckDB dialect).
DOUBLE_SUBMISSIONS_SQL = f"""
SELECT id, first_id
FROM (SELECT id, min(id) OVER (PARTITION BY {', '.join(STORED_COLUMNS[1:])}) AS first_id FROM ({SCAN_CARDS_SQL}))
WHERE id > first_id
"""

VARIANT_SPELLINGS_SQL = f"""
WITH c AS (SELECT unique_label, count(*) AS record_count,
                  upper(replace(replace(unique_label, '-', ''), ' ', '')) AS k
           FROM ({LABELLED_CARDS_SQL}) GROUP BY unique_label)
SELECT unique_label,
       first_value(unique_label) OVER (PARTITION BY k ORDER BY record_count DESC, unique_label) AS main_label,
       record_count, count(*) OVER (PARTITION BY k) AS spelling_count
FROM c
"""

COLLECTION_VALUE_HISTORY_SQL = f"""
WITH l AS ({LABELLED_CARDS_SQL}),
m AS (SELECT unnest(generate_series(min(date_trunc('month', date_dt)), max(date_trunc('month', date_dt)), INTERVAL 1 MONTH))::DATE AS month FROM l),
s AS (SELECT month, unique_label, sum(quantity) AS stock, max_by(price, (date_dt, id)) AS price
      FROM m JOIN l ON date_dt < month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT month, count(*) AS variant_count, sum(stock)::BIGINT AS total_quantity, sum(stock * price) AS total_value
FROM s GROUP BY month
"""
