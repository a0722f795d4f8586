"""Batch jobs that add observations: entry forms and extracted shop pages.

Each run validates its drafts, records rejects with their reason, gives the
accepted ones consecutive ids after the stored maximum, and appends them to a
ledger. Runs that name the same ledger continue from its newest version and
write only their own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.operators.mutate import (
    accepted_rows,
    assign_ids,
    entries_as_stored,
    next_card_id_value,
    validate_entries,
)
from cardledger.operators.pages import extract_cards, prefill_entries
from cardledger.schema import STORED_COLUMNS
from cardledger.sources.versions import VersionedTable

ACCEPTED_COLUMNS = [
    "id",
    "entry_seq",
    "date",
    "card_number",
    "card_name",
    "card_set",
    "price_value",
    "quantity_value",
    "rarity",
    "color",
    "image_url",
]

ACCEPTED_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("entry_seq", T.LongType()), T.StructField("date", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ["card_number", "card_name", "card_set"]]
    + [T.StructField("price_value", T.DoubleType()), T.StructField("quantity_value", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ["rarity", "color", "image_url"]]
)


def add_entries_batch(
    spark: SparkSession,
    stored: DataFrame,
    entries: DataFrame,
    out_dir: str,
    as_of: dt.date | str | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Validates and appends one batch of entry forms; returns the accepted rows with new ids.

    Writes ``<out_dir>/rejected`` (entries with ``reject_reason``),
    ``<out_dir>/accepted``, and a new version of ``ledger``. Without one, a new
    ledger ``<out_dir>/stored`` starts from ``stored``.
    """
    store = VersionedTable(spark, ledger or f"{out_dir}/stored")
    newest = store.read()
    stored = stored if newest is None else newest
    validated = validate_entries(entries, as_of).persist()
    validated.where(~F.col("valid")).write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    with_ids = assign_ids(stored, validated, start=next_card_id_value(stored))
    accepted_rows(with_ids).write.mode("errorifexists").parquet(f"{out_dir}/accepted")
    accepted = spark.read.parquet(f"{out_dir}/accepted")
    _add_rows(store, newest, stored, entries_as_stored(_as_with_ids(accepted)))
    validated.unpersist()
    return accepted.select(*ACCEPTED_COLUMNS)


def _add_rows(store: VersionedTable, newest: DataFrame | None, stored: DataFrame, rows: DataFrame) -> None:
    """Adds ``rows`` to the ledger; a new ledger gets them together with the stored table."""
    if newest is None:
        store.commit(stored.select(*STORED_COLUMNS).unionByName(rows))
    else:
        store.commit(rows, append=True)


def _as_with_ids(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        "id",
        F.to_date("date").alias("date"),
        "card_number",
        "card_name",
        "card_set",
        F.col("price_value").alias("price"),
        F.col("quantity_value").alias("quantity"),
        "rarity",
        "color",
        "image_url",
    )


def pages_to_entries(
    spark: SparkSession,
    stored: DataFrame,
    pages: DataFrame,
    out_dir: str,
    as_of: dt.date | str | None = None,
    ledger: str | None = None,
) -> DataFrame:
    """Extracts cards from pages and appends them; returns the new stored rows.

    Writes ``<out_dir>/extracted`` (one row per page), ``<out_dir>/failed``
    (pages with their error), ``<out_dir>/accepted``, and a new version of ``ledger``,
    as ``add_entries_batch`` does. Ids follow ``page_id`` order over accepted drafts.
    """
    store = VersionedTable(spark, ledger or f"{out_dir}/stored")
    newest = store.read()
    stored = stored if newest is None else newest
    extract_cards(pages).write.mode("errorifexists").parquet(f"{out_dir}/extracted")
    extracted = spark.read.parquet(f"{out_dir}/extracted")
    extracted.where(F.col("error").isNotNull()).select("page_id", "error").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/failed")
    drafts = prefill_entries(extracted, as_of)
    validated = validate_entries(drafts.drop("page_id"), as_of)
    with_ids = assign_ids(stored, validated, start=next_card_id_value(stored))
    accepted_rows(with_ids).withColumnRenamed("entry_seq", "page_id").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/accepted")
    accepted = spark.read.parquet(f"{out_dir}/accepted")
    _add_rows(store, newest, stored, entries_as_stored(_as_with_ids(accepted)))
    return accepted.select(
        "id",
        "page_id",
        "date",
        "card_number",
        "card_name",
        "card_set",
        "price_value",
        "quantity_value",
        "rarity",
        "color",
        "image_url",
    )
