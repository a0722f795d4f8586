"""One ledger for entries, grid saves and reports.

A ledger is a folder of versions of the stored table. Every job goes on from the newest one: an entry
batch adds its accepted rows, a replay of saves writes the changed table. Each version tells which entries and saves
are in, so a job that is stopped and run again applies nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import mutate as M
from cardledger.operators.analytics import variant_summary
from cardledger.operators.clean import clean_cards
from cardledger.plans.changes import apply_change_batches
from cardledger.schema import STORED_COLUMNS
from cardledger.sources.cards import conform_stored
from cardledger.sources.csv_export import read_backup
from cardledger.sources.versions import VersionedTable


def open_ledger(spark: SparkSession, root: str, stored: DataFrame) -> VersionedTable:
    """The ledger at ``root``; a new one takes ``stored`` as its first version."""
    store = VersionedTable(spark, root)
    if store.latest() is None:
        store.commit(stored.select(*STORED_COLUMNS))
    return store


def commit_entries(store: VersionedTable, entries: DataFrame, as_of: dt.date | str | None = None) -> None:
    """Appends the accepted entries that are newer than the last committed one.

    Rejected entries go to the side table ``rejected`` with their reason.
    """
    last = store.latest().get("last_entry")
    pending = entries if last is None else entries.where(F.col("entry_seq") > last)
    top = pending.agg(F.max("entry_seq")).first()[0]
    if top is None:
        return
    validated = M.validate_entries(pending, as_of).checkpoint()
    store.commit(
        M.entries_as_stored(M.assign_ids(store.read(), validated)),
        append=True,
        last_entry=top,
        side={"rejected": validated.where(~F.col("valid"))},
    )


def ledger_cycle(
    spark: SparkSession,
    stored: DataFrame,
    entries: DataFrame,
    changes: DataFrame,
    root: str,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Adds new entries, then new grid saves, and reports every variant of the newest version."""
    store = open_ledger(spark, root, stored)
    commit_entries(store, entries, as_of)
    return variant_summary(clean_cards(apply_change_batches(spark, stored, changes, root)))


def import_table(spark: SparkSession, table: DataFrame, root: str) -> DataFrame:
    """Loads a whole observation table, typed or text, as the ledger's next version; returns it cleaned.

    Numbers are stored as text that reads back as the same number. Rows without
    a date stay in the ledger. A missing column fails the job before anything is written.
    """
    store = VersionedTable(spark, root)
    version = store.commit(conform_stored(table))
    return clean_cards(store.read(version))


def restore_backup(spark: SparkSession, backup: str, root: str) -> DataFrame:
    """Rebuilds the stored table from its CSV backup as the ledger's next version; returns it cleaned.

    Ids are kept. The backup writes missing and empty text alike; a name comes back as
    missing, the other columns as ''.
    """
    return import_table(spark, read_backup(spark, backup), root)


def version_changes(spark: SparkSession, root: str, older: int, newer: int | None = None) -> DataFrame:
    """What changed between two versions of a ledger (``newer`` defaults to its newest)."""
    store = VersionedTable(spark, root)
    return M.table_changes(store.read(older), store.read(newer))
