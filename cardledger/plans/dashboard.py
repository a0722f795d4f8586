"""Dashboard refresh jobs: search, list, summarise, chart data and export in one run.

One run reads and cleans the stored table once; the filtered rows feed the
listing, the statistics, the price history and the recent rows, and the whole
cleaned table feeds the CSV backup. Each output is a table below ``out_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.analytics import (
    price_history,
    recent_entries,
    summary_aggregates,
    variant_summary,
)
from cardledger.operators.clean import clean_cards, with_variant_label
from cardledger.operators.search import card_listing, filter_cards, select_variant
from cardledger.functions import grouped_count, yen_amount, yen_mean
from cardledger.schema import SUMMARY_COLUMNS
from cardledger.sources.csv_export import export_csv


def search_variant_summary(
    cleaned: DataFrame,
    q: str | None = None,
    s: str | None = None,
    lo: dt.date | str | None = None,
    hi: dt.date | str | None = None,
) -> DataFrame:
    """``variant_summary`` over the rows that the search keeps."""
    return variant_summary(filter_cards(cleaned, q, s, lo, hi))


def dashboard_run(
    spark: SparkSession,
    stored: DataFrame,
    out_dir: str,
    q: str | None = None,
    s: str | None = None,
    lo: dt.date | str | None = None,
    hi: dt.date | str | None = None,
) -> DataFrame:
    """Writes listing, summary, history, recent rows and the CSV export; returns the summary.

    The stored table is scanned twice: once for the search, whose kept rows are
    written to ``<out_dir>/kept`` and feed the four search outputs, and once for
    the export of the whole cleaned table.
    """
    cleaned = clean_cards(stored)
    if cleaned.isEmpty():
        return spark.createDataFrame([], variant_summary(cleaned).schema)
    with_variant_label(filter_cards(cleaned, q, s, lo, hi)).write.mode("errorifexists").parquet(
        f"{out_dir}/kept"
    )
    kept = spark.read.parquet(f"{out_dir}/kept")
    card_listing(kept.drop("unique_label")).write.mode("errorifexists").parquet(f"{out_dir}/listing")
    price_history(kept).write.mode("errorifexists").parquet(f"{out_dir}/history")
    recent_entries(kept).write.mode("errorifexists").parquet(f"{out_dir}/recent")
    variant_summary(kept).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    export_csv(cleaned, f"{out_dir}/export")
    return spark.read.parquet(f"{out_dir}/summary").select(*SUMMARY_COLUMNS)


def single_variant_report(
    spark: SparkSession,
    stored: DataFrame,
    out_dir: str,
    q: str | None = None,
    s: str | None = None,
    lo: dt.date | str | None = None,
    hi: dt.date | str | None = None,
    label: str | None = None,
) -> DataFrame:
    """The analysis card of one variant; writes its history points and recent rows too.

    The variant is ``label``, else the most recently seen variant among the
    rows the search keeps. Its rows are written once to ``<out_dir>/rows`` and
    every output reads them from there.
    """
    kept = filter_cards(clean_cards(stored), q, s, lo, hi)
    select_variant(kept, label).write.mode("errorifexists").parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    price_history(rows).write.mode("errorifexists").parquet(f"{out_dir}/history")
    recent_entries(rows).write.mode("errorifexists").parquet(f"{out_dir}/recent")
    summary = rows.groupBy("unique_label").agg(*summary_aggregates()).select(*SUMMARY_COLUMNS)
    report = summary.select(
        "*",
        yen_amount(F.col("latest_price")).alias("latest_text"),
        yen_mean(F.col("avg_price")).alias("avg_text"),
        yen_amount(F.col("max_price")).alias("max_text"),
        yen_amount(F.col("min_price")).alias("min_text"),
        grouped_count(F.col("total_quantity")).alias("quantity_text"),
    )
    report.write.mode("errorifexists").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")
