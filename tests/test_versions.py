"""Imports, restored backups, failed saves, version comparison and page appraisals."""

import datetime as dt
import os

import pytest
from cardledger.operators import clean as C
from cardledger.operators import mutate as M
from cardledger.operators import pages as P
from cardledger.plans import ledger
from cardledger.schema import STORED_SCHEMA
from cardledger.sources import MissingColumnError, export_csv, read_table, stored_cards

CHANGE_SCHEMA = "change_id long, batch_id long, saved_at timestamp, id long, op string, field string, value string"
SAVED = dt.datetime(2024, 6, 1, 12)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_typed_numbers_survive_the_import(spark, run_dir):
    values = [12345678.0, 1e300, 1.5e-9, 0.1 + 0.2, -3.0, None]
    typed = spark.createDataFrame(
        [(i, dt.date(2024, 1, 2) if i else None, None, None, "S", v, 2**60 if v else None, "R", "", None) for i, v in enumerate(values * 2)],
        "id long, date date, card_number string, card_name string, card_set string, price double, quantity long, rarity string, color string, image_url string",
    )
    out = {r["id"]: r for r in ledger.import_table(spark, typed, run_dir).collect()}
    assert sorted(out) == list(range(1, 12))
    for i, r in out.items():
        v = (values * 2)[i]
        assert (r["price"], r["quantity"], r["card_name"], r["card_number"]) == (v or 0.0, 2**60 if v else 1, None, "")
    assert len(ledger.open_ledger(spark, run_dir, None).read().collect()) == 12
    with pytest.raises(MissingColumnError):
        ledger.import_table(spark, typed.drop("color"), run_dir)


# Cell texts made up to be hard to keep in a CSV file.
ODD_TEXTS = [
    'a,b', 'say "hi"', '"', '""', '"quoted"', ' lead', 'trail ', '\ttab\t', 'two\nlines', 'cr\rhere', 'crlf\r\nend\r\n',
    '\n', '\r', ' ', 'NaN', 'null', '007', '#note', '\\', 'a\\"b', '\\"', "'", '全角 ', '﻿id', 'id', 'x' * 50000, '', None, ',', '",', '\n"',
]


def test_backup_restores_every_cell(spark, run_dir):
    rows = [(i, "2024-01-02", t, t, t, "3.5", "2", t, t, t) for i, t in enumerate(ODD_TEXTS, 1)] + [(99, "bad", *["x"] * 8)]
    cleaned = C.clean_cards(spark.createDataFrame(rows, STORED_SCHEMA))
    export_csv(cleaned, f"{run_dir}/csv")
    expected = {r["id"]: r.asDict() for r in cleaned.collect()}
    expected[ODD_TEXTS.index("") + 1]["card_name"] = None
    for _ in range(2):
        restored = ledger.restore_backup(spark, f"{run_dir}/csv", f"{run_dir}/ledger")
        assert {r["id"]: r.asDict() for r in restored.collect()} == expected
        assert restored.count() == len(expected)


def test_backup_without_a_column_is_refused(spark, run_dir):
    cleaned = C.clean_cards(spark.createDataFrame([(1, "2024-01-02", *["1"] * 8)], STORED_SCHEMA))
    export_csv(cleaned.drop("color"), f"{run_dir}/csv")
    with pytest.raises(MissingColumnError):
        ledger.restore_backup(spark, f"{run_dir}/csv", f"{run_dir}/ledger")


def test_number_forms_and_missing_prices_are_no_change(spark):
    old = spark.createDataFrame([(1, "d", "", "K", "", "300", None, "", "", ""), (2, "d", "", "K", "", None, "1", None, "", "")], STORED_SCHEMA)
    new = spark.createDataFrame([(1, "d", "", "K", "", "300.0", "1", "", "", ""), (2, "d", "", "K", "", "0", "1", "", "", "")], STORED_SCHEMA)
    assert [tuple(r) for r in M.table_changes(old, new).collect()] == [(2, "update", ["rarity"])]


def test_page_appraisals_equal_a_plain_comparison(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    pages, cleaned = read_table(spark, source, "shop_pages"), C.clean_cards(stored_cards(spark, source))

    def norm(*texts):
        return tuple((t or "").replace("-", "").replace(" ", "").upper() for t in texts)

    observed = {}
    for r in cleaned.collect():
        observed.setdefault(norm(r["card_name"], r["card_number"], r["rarity"]), []).append(r)
    got = {r["page_id"]: r for r in P.appraise_pages(pages, cleaned).collect()}
    extracted = P.extract_cards(pages).collect()
    assert len(got) == len(extracted)
    for page in extracted:
        key = norm(page["card_name"], page["card_number"], page["card_rarity"])
        rows = observed.get(key, []) if key[0] and key[1] else []
        r = got[page["page_id"]]
        assert (r["error"], r["card_name"], r["record_count"]) == (page["error"], page["card_name"], len(rows))
        if rows:
            last = max(rows, key=lambda o: (o["date_dt"], o["id"]))
            assert (r["latest_price"], r["latest_date"]) == (last["price"], last["date_dt"])
            assert r["min_price"] == min(o["price"] for o in rows)
            assert r["avg_price"] == pytest.approx(sum(o["price"] for o in rows) / len(rows))
        else:
            assert r["latest_price"] is r["latest_date"] is r["avg_price"] is r["min_price"] is None
    assert any(r["record_count"] for r in got.values())
