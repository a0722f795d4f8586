"""Title parsing on hand-made titles covering every branch of the rules."""

import pytest

from cardledger.operators import titles as X

# title, name, rarity, color, number, set
CASES = [
    ("ルフィ【SR】《赤》[OP01-024]", "ルフィ", "SR", "赤", "OP01-024", ""),
    ("Nami【R】[PROMO]", "Nami", "R", "", "", "PROMO"),
    ("Nami", "Nami", "", "", "", ""),
    ("Nami [OP01-016] sale", "Nami [OP01-016] sale", "", "", "", ""),
    ("A【R】B【R】C", "A B C", "R", "", "", ""),
    ("A【R】B【SR】", "A B【SR】", "R", "", "", ""),
    ("A[AB-CD-001]", "A", "", "", "CD-001", "AB-"),
    ("A [x [OP01-001]", "A", "", "", "OP01-001", "x ["),
    ("A　【　R　】[OP01-００１]", "A", "R", "", "OP01-００１", ""),
    ("【R】[P-001]", "", "R", "", "P-001", ""),
    ("SPOP[spop01-001『SPOP』]", "SPOP", "", "", "spop01-001", "SPOP"),
    ("A[]", "A[]", "", "", "", ""),
    ("A[P-001] B[P-001]", "A  B", "", "", "P-001", ""),
    ("Kai【SP】《赤》[SPOP07-001『QR02』]", "Kai", "SP", "赤", "OP07-001", "QR02"),
    ("Kai【UC】《赤》[【2nd MEMORIAL BOX】版KX01-006]", "Kai", "UC", "赤", "KX01-006", "【2nd MEMORIAL BOX】版"),
    ("Kai[【2nd MEMORIAL BOX】版KX01-006]", "Kai", "2nd MEMORIAL BOX", "", "KX01-006", "版"),
    ("", "", "", "", "", ""),
    ("\t Kai 《青/紫》 \n", "Kai", "", "青/紫", "", ""),
]


@pytest.fixture(scope="module")
def parsed(spark):
    titles = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "title_id long, title string")
    return {r["title_id"]: r for r in X.parse_titles(titles).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_parse_title(parsed, i):
    _, name, rarity, color, number, card_set = CASES[i]
    row = parsed[i]
    assert (row["card_name"], row["rarity"], row["color"], row["card_number"], row["card_set"]) == (
        name, rarity, color, number, card_set,
    )


def test_single_steps_work_on_the_title_itself(spark):
    titles = spark.createDataFrame(
        [(1, "Kai《青/紫》[KX01-001]"), (2, "A [x [KX01-001]"), (3, "A [KX01-016] sale")],
        "title_id long, title string",
    )
    color = {r["title_id"]: (r["color"], r["rest"]) for r in X.extract_color(titles).collect()}
    assert color[1] == ("青/紫", "Kai [KX01-001]")
    bracket = {r["title_id"]: (r["bracket"], r["rest"]) for r in X.split_name_bracket(titles).collect()}
    assert bracket[2] == ("x [KX01-001", "A")
    assert bracket[3] == ("", "A [KX01-016] sale")
    numbers = {r["title_id"]: r["card_number"] for r in X.card_numbers(titles).collect()}
    assert numbers[1] == "KX01-001"


def test_number_rule_is_case_sensitive(spark):
    titles = spark.createDataFrame(
        [(1, "X[SPKX07-001]"), (2, "X[spop01-001]"), (3, "X[SPOP07-001]")], "title_id long, title string"
    )
    got = {r["title_id"]: (r["raw_number"], r["card_number"]) for r in X.card_numbers(titles).collect()}
    assert got == {1: ("SPKX07-001", "SPKX07-001"), 2: ("spop01-001", "spop01-001"), 3: ("SPOP07-001", "OP07-001")}
