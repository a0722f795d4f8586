"""Accuracy on documents the classifier has not seen, and odd rows."""

from pyspark.ml.linalg import DenseVector
from pyspark.sql import functions as F

from cardledger.llm import language
from cardledger.llm.queries import table


def test_held_out_accuracy(spark, data_root):
    docs = table(spark, f"{data_root}/sf0.01", "documents")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    found = [r for r in language.identify_languages(docs).collect() if r.held_out]
    assert len(found) > 150
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    # Made-up text in the style of two languages of one family and one of another.
    words = {"en": "the shall with thing", "de": "der soll mit ding und", "fr": "le doit avec chose"}
    rows = [(i, words[lang] * (1 + i % 3), lang) for i in range(60) for lang in [list(words)[i % 3]]]
    rows += [(100, None, "en"), (101, "", "en"), (102, "12 !? 3", "fr"), (103, "le chose avec", None), (None, "the thing", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    found = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert len(found) == len(rows)
    assert {found[i].lang_pred for i in (100, 101, 102)} == {"und"}
    assert (found[103].lang_pred, found[None].lang_pred) == ("fr", "en")
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[:60]) == 60
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3
    assert {r.lang for r in kept.where("doc_id = 103").collect()} == {"fr"}
    without = language.keep_identified(docs, excluded=["fr"])
    assert {r.lang for r in without.collect()} == {"en", "de"} and without.count() == kept.where("lang <> 'fr'").count()
    assert language.identify_languages(docs.limit(0)).count() == 0


def test_every_labelled_language_is_learned(spark, monkeypatch):
    class Machine:
        """Stands in for a fitted machine, since fitting one for each pair takes long."""

        intercept = 0.0
        coefficients = DenseVector([0.0])

        def __init__(self, **settings):
            pass

        def fit(self, rows):
            return self

    monkeypatch.setattr(language, "LinearSVC", Machine)
    monkeypatch.setattr(language, "FEATURES", 1)
    monkeypatch.setattr(language, "_frequencies", lambda text: F.array(F.lit(0.0)))
    monkeypatch.setattr(language, "family_of", lambda lang: lang[:2])
    langs = [f"{i:03}" for i in range(120)]
    docs = spark.createDataFrame([(i, "text", lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string")
    assert sorted(lang for family in language.train(docs).families.values() for lang in family) == langs
