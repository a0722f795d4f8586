import random

import pytest

from cardledger.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: n[0] if n and counts[n[0]] >= 2 * counts[w] else None for w, n in near.items()}

    def root(word):
        return word if form[word] is None else root(form[word])

    return {w: (n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def rows(df) -> dict[str, tuple]:
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in df.collect()}


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    """Made-up words over few letters, so that nearly all have neighbours of every kind."""
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.choice([5, 5, 6, 6, 7, 8, 12]))) for _ in range(700)}
    words |= {"a" * n for n in range(5, 15)} | {"b" + "a" * n for n in range(4, 9)}
    return {word: rng.choice([3, 3, 4, 6, 12, 30]) for word in words}


def documents(spark, counts):
    bag = [word for word, n in counts.items() for _ in range(n)]
    random.Random(1).shuffle(bag)
    texts = [" ".join(bag[i : i + 500]).replace("ab", "Ab") for i in range(0, len(bag), 500)]
    odd = [None, "", " 123 ", "rare rare", "few few few", "single"]
    return spark.createDataFrame([(t, "clash") for t in texts + odd], "text string, word string")


def test_equals_comparing_all_pairs(spark, counts):
    assert rows(spellings.spelling_variants(documents(spark, counts))) == expected(counts)


def test_long_lists_are_cut_without_losing_pairs(spark, counts, monkeypatch):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").checkpoint()
    want = {w: (len(near), near[0]) for w in counts if (near := sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)))}
    for bound in (1, 8):
        monkeypatch.setattr(spellings, "BLOCK_ROWS", 50)
        found = spellings.near_words(words, list_words=bound).collect()
        assert {r["word"]: (r["n_near"], r["form"]) for r in found} == want


def test_texts_without_frequent_words_give_no_rows(spark):
    assert spellings.spelling_variants(spark.createDataFrame([(None,), ("",), ("one two",)], "text string")).count() == 0
    assert spellings.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_long_texts_are_counted_whole(spark):
    text = "übermut Ångström, naïveté! ÜBERMUT " * 40_000
    counted = spellings.count_words(spark.createDataFrame([(text,)], "text string"))
    assert {r["word"]: r["n"] for r in counted.collect()} == dict.fromkeys(["übermut", "Ångström", "naïveté", "Übermut"], 40_000)
