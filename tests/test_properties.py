"""Properties: results do not depend on partitioning; normalisation and merges are idempotent."""

import os

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardledger import catalog
from cardledger.operators import analytics as A
from cardledger.operators import clean as C
from cardledger.operators import mutate as M
from cardledger.sources import read_table, stored_cards


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_summary_does_not_depend_on_partitioning(spark, data_root):
    stored = stored_cards(spark, os.path.join(data_root, "sf0.01"))
    base = A.variant_summary(C.clean_cards(stored))
    for n in (1, 5, 13):
        assert _same(base, A.variant_summary(C.clean_cards(stored.repartition(n))))


def test_history_does_not_depend_on_partitioning(spark, data_root):
    stored = stored_cards(spark, os.path.join(data_root, "sf0.001"))
    base = A.price_history(C.clean_cards(stored))
    assert _same(base, A.price_history(C.clean_cards(stored.repartition(7, "id"))))


def test_apply_changes_twice_equals_once_for_edits(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    stored = stored_cards(spark, data_dir)
    edits = read_table(spark, data_dir, "card_changes").where(F.col("op") == "edit")
    once = M.apply_changes(stored, edits, "2024-01-01")
    twice = M.apply_changes(once, edits, "2024-01-01")
    assert _same(once, twice)


def test_new_ids_are_unique_and_consecutive(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    ids = catalog.assign_ids(spark, data_dir, as_of="2024-01-01")
    start = catalog.next_card_id(spark, data_dir).first()["next_id"]
    rows = sorted(ids.collect(), key=lambda r: r["entry_seq"])
    assert [r["id"] for r in rows] == list(range(start, start + len(rows)))


def test_one_extraction_row_per_page(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    pages = read_table(spark, data_dir, "shop_pages")
    out = catalog.extract_cards(spark, data_dir)
    assert out.count() == pages.count() and out.select("page_id").distinct().count() == pages.count()


texts = st.text(alphabet=st.sampled_from(list("ab -AZ　ー\tß9")), max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=1, max_size=8))
def test_search_normalisation_is_idempotent(spark, values):
    from cardledger.functions import normalize_search_text

    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = normalize_search_text(F.col("v"))
    got = df.select(once.alias("a"), normalize_search_text(once).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in got)
    assert [r["a"] for r in got] == [v.replace("-", "").replace(" ", "").upper() for v in values]


def _odd_dir(data_root):
    inside = os.path.join(data_root, "odd")
    return inside if os.path.isdir(inside) else os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")


def test_distinct_estimate_is_close_and_exact_when_small(spark, data_root):
    for data_dir in [os.path.join(data_root, "sf0.001"), os.path.join(data_root, "sf0.01"), _odd_dir(data_root)]:
        cleaned = C.clean_cards(stored_cards(spark, data_dir))
        exact = C.with_variant_label(cleaned).select("unique_label").distinct().count()
        estimate = A.approx_distinct_variants(cleaned).first()["approx_variants"]
        assert abs(estimate - exact) <= 0.05 * exact
        if exact < 1000:
            assert estimate == exact


def test_pages_with_odd_rows_give_one_row_each(spark, data_root):
    data_dir = _odd_dir(data_root)
    pages = read_table(spark, data_dir, "shop_pages")
    out = catalog.extract_cards(spark, data_dir)
    assert out.count() == pages.count()
    errors = {r["error"] for r in out.select("error").distinct().collect()}
    assert errors <= {None, "bad_url", "fetch_error", "no_title", "parse_error"}
    assert out.where(F.col("error").isNotNull() & F.col("card_name").isNotNull()).count() == 0
