"""The dashboard jobs' side outputs equal the named reports."""

import os

from pyspark.sql import functions as F

from cardledger import catalog
from cardledger.operators import analytics as A
from cardledger.operators import clean as C
from cardledger.operators import search as S
from cardledger.sources import stored_cards


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dashboard_outputs(spark, data_root, run_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    summary = catalog.dashboard_run(spark, data_dir, **S.SAVED_SEARCH, out_dir=run_dir)
    assert _same(summary, catalog.search_variant_summary(spark, data_dir, **S.SAVED_SEARCH))
    assert _same(spark.read.parquet(run_dir + "/listing"), catalog.card_listing(spark, data_dir, **S.SAVED_SEARCH))
    kept = S.filter_cards(C.clean_cards(stored_cards(spark, data_dir)), **S.SAVED_SEARCH)
    assert _same(spark.read.parquet(run_dir + "/history"), A.price_history(kept))
    assert _same(spark.read.parquet(run_dir + "/recent"), A.recent_entries(kept))
    assert len([p for p in os.listdir((run_dir + "/export").replace("file:", "")) if p.startswith("part-")]) >= 1


def test_single_variant_report(spark, data_root, run_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    (row,) = catalog.single_variant_report(spark, data_dir, out_dir=run_dir).collect()
    history = spark.read.parquet(run_dir + "/history")
    recent = spark.read.parquet(run_dir + "/recent")
    assert history.select("unique_label").distinct().collect()[0][0] == row["unique_label"]
    assert history.count() == row["record_count"] or row["record_count"] < 2
    assert recent.count() == min(10, row["record_count"])
    assert row["latest_text"].startswith("¥") and row["avg_text"].startswith("¥")


def test_pages_to_entries(spark, data_root, run_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    added = catalog.pages_to_entries(spark, data_dir, as_of="2024-01-01", out_dir=run_dir)
    extracted = catalog.extract_cards(spark, data_dir)
    good = extracted.where(F.col("error").isNull() & (F.col("card_name") != ""))
    assert added.count() == good.count()
    start = catalog.next_card_id(spark, data_dir).first()["next_id"]
    rows = sorted(added.collect(), key=lambda r: r["page_id"])
    assert [r["id"] for r in rows] == list(range(start, start + len(rows)))
    assert {r["date"] for r in rows} == {"2024-01-01"}
    assert {(r["price_value"], r["quantity_value"]) for r in rows} == {(0.0, 1)}
    failed = spark.read.parquet(run_dir + "/failed")
    assert failed.count() == extracted.where(F.col("error").isNotNull()).count()
