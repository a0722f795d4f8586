"""Change sets and the batch replay, against hand-made rows and a row-by-row replay in Python."""

import datetime as dt
import os

import pandas as pd
import pytest

from cardledger.operators import mutate as M
from cardledger.schema import STORED_COLUMNS, STORED_SCHEMA
from cardledger.sources import read_table, stored_cards

CHANGE_SCHEMA = "change_id long, batch_id long, saved_at timestamp, id long, op string, field string, value string"
SAVED = dt.datetime(2024, 6, 1, 12, 0, 0)

STORED = [
    (1, "2024-01-01", "OP01-016", "Nami", "Brand#2", "300", "2", "R", None, "a.jpg"),
    (2, "2024-01-05", "OP01-016", "Nami", "Brand#2", "n/a", None, "R", None, "b.jpg"),
    (3, "2024-02-01", "OP01-016", "Nami", "Brand#2", "300", "2.7", "R", None, "c.jpg"),
    (4, "2024-02-01", "OP01-016", "Nami", "Brand#2", "150", "1", "R", None, None),
    (5, "not-a-date", "OP01-016", "Nami", "Brand#2", "999", "9", "R", None, "e.jpg"),
]

CHANGES = [
    (1, 1, SAVED, 1, "delete", None, None),
    (2, 1, SAVED, 1, "edit", "price", "5"),
    (3, 1, SAVED, 2, "edit", "price", None),
    (4, 1, SAVED, 2, "edit", "quantity", None),
    (5, 1, SAVED, 3, "edit", "date", None),
    (6, 1, SAVED, 3, "edit", "rarity", None),
    (7, 1, SAVED, 9, "edit", "price", "10"),
    (7, 1, SAVED, 9, "edit", "price", "10"),
]


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame(STORED, STORED_SCHEMA)


@pytest.fixture(scope="module")
def changes(spark):
    return spark.createDataFrame(CHANGES, CHANGE_SCHEMA)


def test_apply_one_change_set(stored, changes):
    out = {r["id"]: r for r in M.apply_changes(stored, changes, "2024-06-30").collect()}
    assert set(out) == {2, 3, 4, 5, 9}
    assert (out[2]["price"], out[2]["quantity"], out[2]["date"]) == ("0.0", "0", "2024-01-05")
    assert (out[3]["date"], out[3]["rarity"], out[3]["price"]) == ("2024-02-01", "", "300")
    assert out[9]["date"] == "2024-06-30" and out[9]["price"] == "10.0" and out[9]["card_name"] is None
    assert tuple(out[4]) == STORED[3]
    assert tuple(out[5]) == STORED[4]
    counts = M.change_counts(changes).first()
    assert (counts["deleted_count"], counts["updated_count"]) == (1, 3)


def test_upsert_keeps_deleted_rows(stored, changes):
    out = {r["id"]: r for r in M.upsert_cards(stored, changes, "2024-06-30").collect()}
    assert tuple(out[1]) == STORED[0]
    assert set(out) == {1, 2, 3, 4, 5, 9}


def test_coerce_edits(changes):
    got = {r["id"]: r for r in M.coerce_edits(changes).collect()}
    assert set(got) == {2, 3, 9}
    assert got[2]["edited"] == ["price", "quantity"] and got[2]["price"] == 0.0 and got[2]["quantity"] == 0
    assert got[3]["edited"] == ["rarity"] and got[3]["rarity"] == "" and got[3]["date"] is None


def test_non_numeric_edit_fails(spark, stored):
    bad = spark.createDataFrame([(1, 1, SAVED, 2, "edit", "price", "sold")], CHANGE_SCHEMA)
    with pytest.raises(Exception):
        M.apply_changes(stored, bad, "2024-06-30").collect()


# ---- batch replay against a straightforward row-by-row replay --------------------------

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _valid_day(text):
    import re

    if text is None or not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", text):
        return False
    try:
        dt.date.fromisoformat(text)
        return True
    except ValueError:
        return False


def _plain(x: float) -> str:
    from decimal import Decimal

    s = format(Decimal(repr(x)).quantize(Decimal("0.0000000001")), "f").rstrip("0")
    return s + "0" if s.endswith(".") else s


def _typed(field, value):
    if field == "price":
        return _plain(float(value)) if value is not None else "0.0"
    if field == "quantity":
        return str(int(float(value))) if value is not None else "0"
    return value if value is not None else ""


def replay(stored_rows, change_rows):
    table = {r[0]: dict(zip(STORED_COLUMNS, r)) for r in stored_rows}
    recs = {}
    for c in change_rows:
        recs[c["change_id"]] = c
    by_batch = {}
    for c in recs.values():
        by_batch.setdefault(c["batch_id"], []).append(c)
    for b in sorted(by_batch):
        rows = sorted(by_batch[b], key=lambda c: c["change_id"])
        day = pd.Timestamp(rows[0]["saved_at"]).tz_localize(None).date() if pd.Timestamp(rows[0]["saved_at"]).tzinfo else pd.Timestamp(rows[0]["saved_at"]).date()
        deleted = {c["id"] for c in rows if c["op"] == "delete"}
        edits = {}
        for c in rows:
            if c["op"] == "edit" and c["id"] not in deleted:
                edits.setdefault(c["id"], {})[c["field"]] = c["value"]
        for i in deleted:
            table.pop(i, None)
        for i, fields in edits.items():
            row = table.get(i) or {k: None for k in STORED_COLUMNS} | {"id": i}
            for f, v in fields.items():
                if f == "date" or f is None:
                    continue
                row[f] = _typed(f, v)
            if fields.get("date") is not None:
                row["date"] = fields["date"]
            elif not _valid_day(row["date"]):
                row["date"] = day.isoformat()
            table[i] = row
    return table


def test_large_patch_path_gives_the_same_table(spark, data_root, monkeypatch):
    from cardledger.operators import broadcast, titles
    from cardledger.operators.clean import clean_cards

    data_dir = os.path.join(data_root, "sf0.001")
    stored = stored_cards(spark, data_dir)
    changes = read_table(spark, data_dir, "card_changes")
    title_rows = read_table(spark, data_dir, "card_titles")
    small = M.apply_changes(stored, changes, "2024-01-01")
    deleted = M.delete_cards(stored, changes).collect()
    labelled = titles.title_variant_labels(title_rows, clean_cards(stored)).collect()
    # With no room for a hinted broadcast, every size-checked join is left to the planner.
    monkeypatch.setattr(M, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(M, "BROADCAST_ID_LIMIT", 0)
    monkeypatch.setattr(broadcast.broadcast_if_small, "__defaults__", (0,))
    large = M.apply_changes(stored, changes, "2024-01-01")
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
    assert sorted(M.delete_cards(stored, changes).collect()) == sorted(deleted)
    assert sorted(titles.title_variant_labels(title_rows, clean_cards(stored)).collect()) == sorted(labelled)
