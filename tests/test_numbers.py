"""Numbers are read strictly and written so that they read back exactly."""

import struct

import pytest
from pyspark.sql import functions as F

from cardledger.functions import numbers
from cardledger.operators import clean as C
from cardledger.operators import mutate as M
from cardledger.schema import STORED_SCHEMA
from cardledger.sources import scan_cards
from cardledger.sources.cards import conform_stored


def test_any_double_survives_writing_and_reading(spark):
    import random

    rng = random.Random(7)
    values = [struct.unpack("<d", rng.randbytes(8))[0] for _ in range(2000)]
    values = [v for v in values if v == v and abs(v) != float("inf")]
    values += [0.0, 300.0, 0.5, 100 / 3, 0.123456789012345, 12345678.0, 1e31, 1e-5, -2.5e-7, 9.99e22, 1e7, 5e-324]
    frame = spark.createDataFrame([(v,) for v in values], "v double").select("v", numbers.plain_number(F.col("v")).alias("t"))
    found = frame.select("v", "t", numbers.parse_decimal(F.col("t")).alias("back")).collect()
    assert [r for r in found if r.v != r.back or "E" in r.t] == []
    assert {r.v: r.t for r in found if r.v in (300.0, 0.5, 12345678.0, 1e-5)} == {
        300.0: "300.0", 0.5: "0.5", 12345678.0: "12345678.0", 1e-5: "0.00001"
    }


def test_a_line_break_is_no_part_of_a_number_or_day(spark):
    stored = spark.createDataFrame(
        [(1, "2024-01-01\n") + ("x",) * 8, (2, "2024-01-01", "", "", "", "300\n", "2\n", "", "", "")], STORED_SCHEMA
    )
    assert [(r.id, r.price, r.quantity) for r in C.clean_cards(stored).collect()] == [(2, 0.0, 1)]


def test_typed_and_dirty_sources(spark):
    texts = ", ".join(f"{c} string" for c in ("date", "card_number", "card_name", "card_set", "rarity", "color", "image_url"))
    row = ("2024-01-01",) + ("x",) * 6
    typed = spark.createDataFrame([(12345678.0, *row, 12345678.0, 3)], f"id double, {texts}, price double, quantity int")
    found = C.clean_cards(conform_stored(typed)).first()
    assert (found.id, found.price, found.quantity) == (12345678, 12345678.0, 3)
    junk = spark.createDataFrame([(i, *row, "1", "1") for i in ("2.7", "x", None, "12")], f"id string, {texts}, price string, quantity string")
    assert [r.id_clean for r in C.coerce_id(conform_stored(junk)).collect()] == [2, 0, 0, 12]
    assert [r.id_clean for r in C.coerce_id(junk).collect()] == [2, 0, 0, 12]
    with pytest.raises(ValueError, match="numPartitions"):
        scan_cards(spark, "jdbc:none", fmt="jdbc", dbtable="cards")


def test_only_the_winning_edit_has_to_be_a_number(spark):
    schema = "change_id long, id long, op string, field string, value string"
    stored = spark.createDataFrame([(1, "2024-01-01") + ("1",) * 8], STORED_SCHEMA)
    overwritten = spark.createDataFrame([(1, 1, "edit", "price", "sold"), (2, 1, "edit", "price", "7")], schema)
    assert M.coerce_edits(overwritten).first().price == 7.0
    assert M.apply_changes(stored, overwritten).first().price == "7.0"
    for field, value in (("price", "sold"), ("quantity", "9" * 30)):
        with pytest.raises(Exception, match="edit"):
            M.apply_changes(stored, spark.createDataFrame([(1, 1, "edit", field, value)], schema)).collect()
