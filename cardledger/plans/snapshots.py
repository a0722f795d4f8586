"""Batch job: publish the cleaned table that analytics read.

Reads the stored table with its declared schema (a missing column fails the
job), writes the cleaned rows, and writes every row whose date is not a valid
day to a quarantine with its stored values, so cleaned plus quarantined rows
are the whole input. The stored table is only read. The cleaned table is
written in ranges of ``(date_dt, id)``, so a date search skips files and row
groups by their statistics, and the number of files follows the data's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.clean import clean_cards, invalid_date_rows
from cardledger.schema import STORED_SCHEMA
from cardledger.sources.cards import scan_cards


def clean_cards_snapshot(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Writes ``<out_dir>/cleaned`` and ``<out_dir>/quarantine``; returns the cleaned table as written."""
    stored = scan_cards(spark, source)
    order = ["date_dt", "id"]
    clean_cards(stored).repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(
        f"{out_dir}/cleaned"
    )
    invalid_date_rows(stored).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return read_cleaned(spark, out_dir)


def read_cleaned(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned table a snapshot job wrote."""
    schema = clean_cards(spark.createDataFrame([], STORED_SCHEMA)).schema
    return spark.read.schema(schema).parquet(f"{out_dir}/cleaned")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows a snapshot job set aside for invalid dates."""
    return spark.read.schema(STORED_SCHEMA).parquet(f"{out_dir}/quarantine")
