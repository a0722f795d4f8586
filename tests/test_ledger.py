"""Entries and grid saves go to one ledger, which every report then reads."""

import os

from pyspark.sql import functions as F

from cardledger import catalog
from cardledger.operators import analytics as A
from cardledger.operators import clean as C
from cardledger.operators import mutate as M
from cardledger.plans import ledger
from cardledger.sources import read_table, stored_cards
from cardledger.sources import VersionedTable


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_reports_follow_the_ledger(spark, data_root, run_dir):
    source = os.path.join(data_root, "sf0.001")
    for name in ("card_prices", "card_entries", "card_changes"):
        read_table(spark, source, name).write.parquet(f"{run_dir}/{name}.parquet")
    stored, entries, changes = (stored_cards(spark, source), *(read_table(spark, source, t) for t in ("card_entries", "card_changes")))
    grown = M.append_cards(stored, M.assign_ids(stored, M.validate_entries(entries, "2026-01-01")))
    wanted = _rows(A.variant_summary(C.clean_cards(M.replay_batches(grown, changes))))

    root = f"{run_dir}/ledger"
    half = entries.agg(F.percentile_approx("entry_seq", 0.5)).first()[0]
    store = ledger.open_ledger(spark, root, stored)
    ledger.commit_entries(store, entries.where(F.col("entry_seq") <= half), "2026-01-01")
    assert _rows(catalog.ledger_cycle(spark, run_dir, "2026-01-01", root)) == wanted
    versions = len(VersionedTable(spark, root).headers())
    assert _rows(catalog.ledger_cycle(spark, run_dir, "2026-01-01", root)) == wanted
    assert len(VersionedTable(spark, root).headers()) == versions
    assert _rows(catalog.variant_summary(spark, run_dir)) == wanted
    rejected = store.read_side("rejected")
    assert rejected.count() == M.validate_entries(entries, "2026-01-01").where("NOT valid").count()


def test_an_entry_batch_writes_only_its_rows(spark, data_root, run_dir):
    source = os.path.join(data_root, "sf0.001")
    entries = read_table(spark, source, "card_entries")
    from cardledger.plans.entries import add_entries_batch

    root = f"{run_dir}/ledger"
    first = add_entries_batch(spark, stored_cards(spark, source), entries, f"{run_dir}/a", "2026-01-01", root)
    second = add_entries_batch(spark, stored_cards(spark, source), entries, f"{run_dir}/b", "2026-01-01", root)
    assert second.agg(F.min("id")).first()[0] == first.agg(F.max("id")).first()[0] + 1
    rows = spark.read.parquet(f"{root}/table").where("version = 1 AND version_header IS NULL")
    assert rows.count() == second.count()
