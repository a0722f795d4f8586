"""Cleaning, statistics and search on five hand-made observations of one card."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardledger.operators import analytics as A
from cardledger.operators import clean as C
from cardledger.operators import mutate as M
from cardledger.operators import search as S
from cardledger.schema import STORED_SCHEMA

ROWS = [
    (1, "2024-01-01", "OP01-016", "Nami", "Brand#2", "300", "2", "R", None, "a.jpg"),
    (2, "2024-01-05", "OP01-016", "Nami", "Brand#2", "n/a", None, "R", None, "b.jpg"),
    (3, "2024-02-01", "OP01-016", "Nami", "Brand#2", "300", "2.7", "R", None, "c.jpg"),
    (4, "2024-02-01", "OP01-016", "Nami", "Brand#2", "150", "1", "R", None, None),
    (5, "not-a-date", "OP01-016", "Nami", "Brand#2", "999", "9", "R", None, "e.jpg"),
]


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame(ROWS, STORED_SCHEMA)


@pytest.fixture(scope="module")
def cleaned(stored):
    return C.clean_cards(stored)


def test_summary(cleaned):
    (row,) = A.variant_summary(cleaned).collect()
    assert row["unique_label"] == "Nami [OP01-016] (Brand#2) - R/"
    assert row["record_count"] == 4
    assert row["total_quantity"] == 6
    assert row["avg_price"] == 187.5
    assert (row["max_price"], row["max_price_date"]) == (300.0, dt.date(2024, 1, 1))
    assert (row["min_price"], row["min_price_date"]) == (0.0, dt.date(2024, 1, 5))
    assert row["latest_price"] == 150.0
    assert row["latest_image_url"] == ""


def test_recent_order_and_next_id(stored, cleaned):
    ranks = [r["id"] for r in A.recent_entries(cleaned).orderBy("rank").collect()]
    assert ranks == [4, 3, 2, 1]
    assert M.next_card_id(stored).first()["next_id"] == 6


def test_history_needs_two_rows(spark, cleaned):
    single = cleaned.where("id = 1").withColumn("card_name", F.lit("Solo"))
    hist = A.price_history(cleaned.unionByName(single.withColumn("id", F.lit(99).cast("long"))))
    assert [r["id"] for r in hist.orderBy("seq").collect()] == [1, 2, 3, 4]


@pytest.mark.parametrize(
    "q,ids",
    [("op01 016", {1, 2, 3, 4}), ("miOP", {1, 2, 3, 4}), ("0163", {3}), ("n.mi", {1, 2, 3, 4}), ("-", {1, 2, 3, 4})],
)
def test_name_search(cleaned, q, ids):
    assert {r["id"] for r in S.search_cards(cleaned, q).collect()} == ids


def test_bad_pattern_is_an_error(cleaned):
    with pytest.raises(Exception):
        S.search_cards(cleaned, "(").collect()


@pytest.mark.parametrize("s,ids", [("brand#2", {1, 2, 3, 4}), ("brand #2", set())])
def test_set_search(cleaned, s, ids):
    assert {r["id"] for r in S.filter_by_set(cleaned, s).collect()} == ids


def test_date_range(cleaned):
    got = S.filter_by_date_range(cleaned, "2024-01-05", "2024-02-01")
    assert {r["id"] for r in got.collect()} == {2, 3, 4}
    assert S.filter_by_date_range(cleaned, "2024-02-01", None).count() == 4
    assert S.filter_by_date_range(cleaned, "2024-02-02", "2024-02-01").count() == 0


def test_format_summary(spark):
    summary = spark.createDataFrame(
        [("x", 1234.5, 187.5, 1235.5, dt.date(2024, 1, 1), -100.0, dt.date(2024, 1, 2), 12345, 4)],
        "unique_label string, latest_price double, avg_price double, max_price double, "
        "max_price_date date, min_price double, min_price_date date, total_quantity long, record_count long",
    )
    (row,) = A.format_summary(summary).collect()
    assert row["latest_text"] == "¥1,234"
    assert row["max_text"] == "¥1,236"
    assert row["min_text"] == "¥-100"
    assert row["avg_text"] == "¥187.50"
    assert row["quantity_text"] == "12,345"
    assert row["max_date_text"] == "2024-01-01"


def test_cleaning_rules(spark):
    dirty = spark.createDataFrame(
        [
            (1, "2024-02-30", None, None, None, "1,200", "x", None, None, None),
            (2, " 2024-03-05", None, None, None, "NaN", "", None, None, None),
            (3, "2024-03-05", None, None, None, "¥300", "-1", None, None, None),
            (4, "2024-03-05", None, None, None, "-100", "1.0", None, None, None),
            (5, "2024-3-5", None, None, None, "300.5", "0", None, None, None),
            (6, "2024-03-05 12:30:00", None, None, None, "1d", "2.7", None, None, None),
        ],
        STORED_SCHEMA,
    )
    got = {r["id"]: (r["price"], r["quantity"]) for r in C.coerce_measures(dirty).collect()}
    assert got == {1: (0.0, 1), 2: (0.0, 1), 3: (0.0, -1), 4: (-100.0, 1), 5: (300.5, 0), 6: (0.0, 2)}
    assert [r["id"] for r in C.clean_cards(dirty).collect()] == [3, 4]
    (row,) = C.clean_cards(dirty).where("id = 3").collect()
    assert (row["card_number"], row["card_name"], row["card_set"], row["color"], row["image_url"]) == ("", None, "", "", "")
