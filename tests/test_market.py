"""Name correction and price quantiles against plain computations, and streams that are fed piece by piece."""

import os
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cardledger import catalog
from cardledger.operators import clean as C
from cardledger.operators import market, names, quality
from cardledger.plans import forecast, tidy
from cardledger.schema import STORED_SCHEMA
from cardledger.sources import VersionedTable, read_table, stored_cards


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def norm(name):
    return (name or "").replace("-", "").replace(" ", "").upper()


def corrected(tracked: Counter, forms: list[tuple[int, str]]) -> dict[int, tuple[str, int]]:
    known = {norm(name) for name in tracked}
    out = {}
    for form_id, typed in forms:
        if norm(typed) and norm(typed) not in known:
            found = [(distance(norm(typed), norm(name)), -n, name) for name, n in tracked.items() if norm(name)]
            best = min(found, default=(9, 0, ""))
            if best[0] <= 2:
                out[form_id] = (best[2], best[0])
    return out


def test_names_equal_comparing_all(spark):
    """Made-up names over few letters, short ones included, and typed names up to four edits away."""
    rng = random.Random(4)
    letters = "abカ・"
    word = lambda most: "".join(rng.choice(letters) for _ in range(rng.randrange(most)))
    tracked = Counter({word(12): rng.randrange(1, 4) for _ in range(60)} | {"": 2, "- ": 1, "KAI-BA": 2, "kai ba": 2})
    forms = [(i, word(13)) for i in range(300)] + [(900, "Kai  bo"), (901, None), (902, "-"), (903, "kaiba"), (904, "a")]
    rows = [(i, "2024-01-02", "N", name, *["1"] * 6) for i, name in enumerate(tracked.elements())]
    cleaned = C.clean_cards(spark.createDataFrame(rows, STORED_SCHEMA))
    found = names.correct_typed_names(spark.createDataFrame(forms, "form_id long, card_name string"), cleaned)
    assert {r["form_id"]: (r["suggested_name"], r["edits"]) for r in found.collect()} == corrected(tracked, forms)


def test_names_of_any_length_equal_comparing_all(spark):
    """Made-up names around the length from which names are compared by segments."""
    rng = random.Random(5)
    tracked = Counter({"".join(rng.choice("abカ") for _ in range(size)): size % 3 + 1 for size in range(10, 22) for _ in range(3)})
    forms = []
    for name in tracked:
        for _ in range(4):
            typed = list(name)
            for _ in range(rng.randrange(1, 4)):
                at = rng.randrange(len(typed))
                typed[at : at + rng.randrange(2)] = rng.choice(["", "a", "x"])
            forms.append((len(forms), "".join(typed)))
    rows = [(i, "2024-01-02", "N", name, *["1"] * 6) for i, name in enumerate(tracked.elements())]
    cleaned = C.clean_cards(spark.createDataFrame(rows, STORED_SCHEMA))
    found = names.correct_typed_names(spark.createDataFrame(forms, "form_id long, card_name string"), cleaned)
    assert {r["form_id"]: (r["suggested_name"], r["edits"]) for r in found.collect()} == corrected(tracked, forms)


def test_short_names_are_not_compared_in_pairs(spark):
    """Among names of two letters all are neighbours; the rows compared grow with the names, not with their pairs."""
    letters = [chr(0x3041 + i) for i in range(40)]
    tracked = spark.createDataFrame([(a + b, a + b, 1) for a in letters[:20] for b in letters[:20]], "name string, card_name string, n long")
    typed = spark.createDataFrame([(a + b,) for a in letters[20:] for b in letters[20:]], "typed string")
    close = names._close_by_pattern(typed, tracked, 2)
    assert close.select("typed").distinct().count() == 400 and close.count() <= 10 * 400


def test_stored_names_are_suggested(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    tracked = Counter(r[0] for r in C.clean_cards(stored_cards(spark, folder)).select("card_name").collect() if r[0])
    forms = [tuple(r) for r in read_table(spark, folder, "quick_forms").select("form_id", "card_name").collect()]
    found = {r["form_id"]: (r["suggested_name"], r["edits"]) for r in catalog.correct_typed_names(spark, folder).collect()}
    assert found and found == corrected(tracked, forms)


def test_quantiles_are_within_one_percent_in_rank(spark, data_root):
    cleaned = C.clean_cards(stored_cards(spark, os.path.join(data_root, "sf0.01")))
    prices = defaultdict(list)
    for r in cleaned.select("rarity", F.date_format("date_dt", "yyyy-MM").alias("month"), "price").collect():
        prices[r["rarity"], r["month"]].append(r["price"])
        prices[r["rarity"], r["month"][:4]].append(r["price"])
    found = market.price_quantiles(cleaned).collect()
    assert len(found) == len(prices)
    for r in found:
        own = prices[r["rarity"], r["period"]]
        assert r["record_count"] == len(own) and r["p10"] <= r["p50"] <= r["p90"]
        for name, share in market.SHARES.items():
            assert sum(p < r[name] for p in own) <= (share + 0.01) * len(own)
            assert sum(p <= r[name] for p in own) >= (share - 0.01) * len(own)


def test_a_busy_variant_is_reduced_to_its_days(spark):
    """The part of the plan that puts one variant in order sees a row per day, not per observation."""
    rows = [(i, f"2024-01-{i % 9 + 1:02}", "N", "Kai", "S", str(i), "1", "R", "", "") for i in range(900)]
    entries = spark.createDataFrame(
        [(1, None, "N", "Kai", "S", 5.0, "R", ""), (2, None, "N", "Other", "S", None, "R", "")],
        "entry_seq long, date date, card_number string, card_name string, card_set string, price double, rarity string, color string",
    )
    cleaned = C.clean_cards(spark.createDataFrame(rows, STORED_SCHEMA))
    found = market.check_entry_prices(entries, cleaned, "2024-01-05").orderBy("entry_seq").collect()
    assert [(r["known_price"], str(r["known_date"])) for r in found] == [(895.0, "2024-01-05"), (None, "None")]


def _feed(df, folder, k, pieces):
    df.where(F.abs(F.hash(df.columns[0])) % pieces == k).coalesce(1).write.parquet(f"{folder}/part{k}")


def test_forecasts_beat_the_last_price(spark, data_root, run_dir):
    cleaned = C.clean_cards(stored_cards(spark, os.path.join(data_root, "sf0.01")))
    found = forecast.forecast_prices(cleaned, run_dir)
    errors = spark.read.parquet(f"{run_dir}/errors").first()
    assert found.count() == errors["n"] > 1000 and errors["mean_error"] < 0.95 * errors["last_price_error"]
    counted = cleaned.where("price > 0")
    day = forecast.split_day(counted)
    assert counted.where(F.col("date_dt") < day).count() < 0.9 * counted.count() <= counted.where(F.col("date_dt") <= day).count()
    labels = C.with_variant_label(counted).select("unique_label").distinct().count()
    assert spark.read.parquet(f"{run_dir}/next_days").count() == 30 * labels
    # Later prices change no forecast.
    later = cleaned.withColumn("price", F.when(F.col("date_dt") > day, F.col("price") * 7).otherwise(F.col("price")))
    assert found.exceptAll(forecast.forecast_prices(later, f"{run_dir}/later")).isEmpty()


def test_a_tidy_ledger_stays_as_it_is(spark, data_root, run_dir):
    stored = stored_cards(spark, os.path.join(data_root, "odd"))
    once = tidy.tidy_ledger(spark, stored, run_dir)
    twice = tidy.tidy_ledger(spark, stored, run_dir)
    assert once.count() == twice.count() and once.exceptAll(twice).isEmpty()
    table = VersionedTable(spark, run_dir)
    assert table.read(0).count() == stored.count() == once.count() + table.read_side("removed").count()
    assert quality.double_submissions(once).isEmpty()
    assert quality.variant_spellings(C.clean_cards(once)).where("spelling_count > 1").isEmpty()
