"""Plan shapes: shuffles, group limits, pushdown and where Python runs."""

import os

import pytest

from cardledger import catalog
from cardledger.operators import analytics as A
from cardledger.operators import clean as C
from cardledger.operators import pages as P
from cardledger.operators import search as S
from cardledger.operators import titles as X
from cardledger.sources import read_table, stored_cards


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def cleaned(spark, data_root):
    return C.clean_cards(stored_cards(spark, os.path.join(data_root, "sf0.001")))


def test_summary_has_one_shuffle_and_partial_aggregation(cleaned):
    plan = _plan(A.variant_summary(cleaned))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan and "partial_try_sum" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_recent_rows_limit_before_the_shuffle(cleaned):
    plan = _plan(A.recent_entries(cleaned))
    assert plan.count("WindowGroupLimit") == 2
    assert "Partial" in plan and "Final" in plan


def test_cleaning_prunes_columns_and_runs_in_codegen(spark, data_root):
    stored = stored_cards(spark, os.path.join(data_root, "sf0.001"))
    df = C.clean_cards(stored).select("id", "price")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,date:string,price:string>" in plan
    assert "*(" in df._jdf.queryExecution().toString() or "WholeStageCodegen" in plan


def test_title_parsing_is_all_jvm(spark, data_root):
    titles = read_table(spark, os.path.join(data_root, "sf0.001"), "card_titles")
    plan = _plan(X.parse_titles(titles))
    assert "Python" not in plan and "MapInArrow" not in plan and "Exchange" not in plan


def test_pages_scan_in_one_arrow_step_without_shuffle(spark, data_root):
    pages = read_table(spark, os.path.join(data_root, "sf0.001"), "shop_pages")
    plan = _plan(P.extract_cards(pages))
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


def test_date_range_reaches_the_snapshot_files(spark, data_root, run_dir):
    cleaned = catalog.clean_cards_snapshot(spark, os.path.join(data_root, "sf0.001"), out_dir=run_dir)
    kept = S.filter_by_date_range(cleaned, "2024-02-01", "2024-02-29")
    assert "PushedFilters: [IsNotNull(date_dt), GreaterThanOrEqual(date_dt" in _plan(kept)
    assert kept.count() == catalog.filter_by_date_range(spark, os.path.join(data_root, "sf0.001"), "2024-02-01", "2024-02-29").count()


def test_small_patch_is_broadcast(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _final_plan(catalog.upsert_cards(spark, data_dir, day="2024-01-01"))
    assert "BroadcastHashJoin" in plan
