"""Pseudonyms keep their format, are valid, and are one-to-one."""

import random
import re
import time
from datetime import date

import pytest
from pyspark.sql import functions as F

from cardledger.llm import pii


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)[::-1]]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def replaced(spark, texts, key="test key"):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "found long, text string")
    return [r.text for r in pii.pseudonymise(frame, key).orderBy("found").collect()]


def test_formats(spark):
    # All values are made up for this test.
    texts = {
        "4539 1488 0343 6467": r"(\d{4} ){3}\d{4}",
        "4539148803436467": r"\d{16}",
        "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
        "555-010-9999": r"\d{3}-\d{3}-\d{4}",
        "078-05-1120": r"\d{3}-\d{2}-\d{4}",
        "1987-02-28": r"\d{4}-\d{2}-\d{2}",
        "28.02.1987": r"\d{2}\.\d{2}\.\d{4}",
        "233.254.104.120": r"\d{1,3}(\.\d{1,3}){3}",
        "Jo.Doe34@mail7.example.com": r"[a-z0-9]{2}\.[a-z0-9]{5}@mail7\.example\.com",
        "d48fd8e940a86f41832370bc4dd81bc9d95bf72b": r"[0-9a-f]{40}",
    }
    found = replaced(spark, [f"Call {t}, please. {t}" for t in texts])
    for (old, form), text in zip(texts.items(), found):
        new = re.fullmatch(rf"Call (.*), please\. (.*)", text)
        assert new[1] == new[2] != old and re.fullmatch(form, new[1]), text
    assert luhn(found[0].split("Call ")[1].split(",")[0]) and luhn(found[1].split("Call ")[1].split(",")[0])
    date.fromisoformat(found[5].split()[1].strip(","))
    assert replaced(spark, ["+1 (017) 555-7713"], "other key") != replaced(spark, ["+1 (017) 555-7713"])


def test_card_numbers_between_other_numbers(spark):
    # The card number is the made-up one from above.
    card, plain = "4539 1488 0343 6467", "4539148803436467"
    new, new_plain = replaced(spark, [card, plain])
    around = ["{} 12/25", "{} 124", "7 {}", "12 34 {} 5", "{} 1234 5678", "{0} {0}", "{} 2.5", "id 123-{}"]
    texts = [form.format(number) for number in (card, plain) for form in around]
    wanted = [form.format(number) for number in (new, new_plain) for form in around]
    assert replaced(spark, texts) == wanted
    phone, day = replaced(spark, ["555-010-9999", "1987-02-28"])
    assert replaced(spark, [f"555-010-9999 {card} 1987-02-28"]) == [f"{phone} {new} {day}"]


def test_long_rows_of_numbers(spark):
    """Made-up numbers with card numbers among them; time grows with their count."""
    rng = random.Random(8)
    card = "4539 1488 0343 6467"
    new = replaced(spark, [card])[0]
    numbers = lambda n: " ".join(f"{rng.randrange(100):02}" for _ in range(n))
    assert replaced(spark, [f"{numbers(999)} {card} {numbers(999)}"])[0].split()[999:1003] == new.split()
    seconds = []
    for count in (500, 16_000, 32_000):
        text = " ".join(f"{rng.randrange(10_000):04}" for _ in range(count))
        start = time.monotonic()
        found = replaced(spark, [text])[0]
        seconds.append(time.monotonic() - start)
        assert len(found) == len(text) and found != text
    assert seconds[2] < 3 * seconds[1] + 2


def test_a_key_is_needed(spark):
    with pytest.raises(ValueError):
        pii.pseudonymise(spark.createDataFrame([("x",)], "text string"), "")
    assert pii.pseudonymise(spark.createDataFrame([], "text string"), "k").count() == 0


def test_month_first_dates(spark):
    days = spark.sql("SELECT explode(sequence(date'1979-01-01', date'1982-12-31')) AS day").where("day(day) > 12")
    found = days.select(F.date_format("day", "MM/dd/yyyy").alias("v")).select("v", pii.pseudonym(F.col("v"), "k").alias("n")).collect()
    assert len({r.n for r in found}) == len(found) and sum(r.n == r.v for r in found) < 3
    assert all(int(r.n[:2]) <= 12 < int(r.n[3:5]) for r in found)


def test_other_text_stays(spark):
    texts = [None, "", "Version 2.0. Ist 3.", "4539148803436468", "999.1.1.1", "2023-02-30", "12345678901", "a@b", "99 items, 1,200 yen"]
    assert replaced(spark, texts) == texts


def test_permutations_are_one_to_one(spark):
    short = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    assert {r[0] for r in short.select(pii.permute(F.col("v"), pii.DIGITS, F.lit("k"))).collect()} == {f"{i:03}" for i in range(1000)}
    days = spark.range(146_097).select(F.expr("date_format(date_add(date'1800-01-01', cast(id as int)), 'yyyy-MM-dd')").alias("v"))
    new = days.select("v", pii._date(F.col("v"), F.lit("k")).alias("n"))
    assert new.agg(F.countDistinct("n"), F.min("n"), F.max("n")).first()[:] == (146_097, "1800-01-01", "2199-12-31")
