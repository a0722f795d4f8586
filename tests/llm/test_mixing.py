import random

import pytest
from pyspark.sql import functions as F

from cardledger.llm import mixing


def expected_targets(sizes: dict, weights: dict, budget: float, most: float) -> dict:
    targets, left, open_sources = {}, budget, set(sizes)
    while True:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_sources}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up sizes: one source holds a third of all documents, some are tiny, one has no name."""
    rng = random.Random(3)
    sources = ["big"] * 400 + [f"s{i % 30}" for i in range(700)] + ["tiny"] * 3 + [None] * 60
    rows = [(i, s, rng.choice([0, 1, 5, 80, 80, 4000])) for i, s in enumerate(sources)]
    return rows, spark.createDataFrame(rows, "doc_id long, source string, size long")


def weights_of(spark, rows):
    names = sorted({r[1] for r in rows}, key=lambda s: (s is None, s))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    return weights, spark.createDataFrame(list(weights.items()), "source string, weight int")


@pytest.mark.parametrize("budget", [None, 1000, 900_000])
def test_sources_meet_their_targets(spark, documents, budget):
    rows, docs = documents
    weights, table = weights_of(spark, rows)
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    want = expected_targets(sizes, weights, budget or sum(sizes.values()), 3)
    mixed = mixing.mix_sources(docs, table, budget).collect()
    assert sorted(r["doc_id"] for r in mixed) == [r[0] for r in rows]
    for source, target in want.items():
        own = [r for r in mixed if r["source"] == source]
        assert {r["source_size"] for r in own} == {sizes[source]}
        assert own[0]["target"] == pytest.approx(target)
        assert abs(sum(r["taken"] for r in own) - target) <= 1
        epochs = target // sizes[source]
        assert all(epochs * r["size"] <= r["taken"] <= min(3, epochs + 1) * r["size"] for r in own)
        # All but one document are taken whole or not at all in the last pass.
        assert sum(r["taken"] % r["size"] > 0 for r in own if r["size"]) <= 1


def test_reruns_agree_and_other_seeds_differ(spark, documents):
    rows, docs = documents
    _, table = weights_of(spark, rows)
    run = lambda docs, **options: {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs, table, 20_000, **options).collect()}
    assert run(docs) == run(docs.repartition(5)) != run(docs, seed=1)


def test_good_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("web").alias("source"), F.lit(10).cast("long").alias("size"))
    rated = docs.withColumn("quality", F.when(F.col("doc_id") % 2 == 0, 4.0))
    weights = spark.createDataFrame([("web", 1)], "source string, weight int")
    taken = mixing.mix_sources(rated, weights, 8_000).where("taken > 0").select(F.avg(1.0 - F.col("doc_id") % 2), F.count("*")).first()
    assert taken[1] == 800
    # With weights 4 and 1, a fifth of all draws takes about 78 of 100 from the better half.
    assert 0.73 < taken[0] < 0.83


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a", 0), (1, "a", 0), (None, None, 7), (2, "b", 5), (2, "b", 5)], "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 1), (None, 1)], "source string, weight int")
    mixed = mixing.mix_sources(docs.withColumn("target", F.lit("clash")), weights)
    assert sorted((r["source"] or "", r["taken"], r["target"]) for r in mixed.collect() if r["source"] != "b") == [("", 7, 7.0), ("a", 0, 0.0), ("a", 0, 0.0)]
    assert [(r["taken"], r["target"]) for r in mixed.where("source = 'b'").collect()] == [(0, None)] * 2
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", " \t ", "one", " two\nwords ", "a b c", "x " * 300_000]
    counted = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.count_words(F.col("text"))).collect()
    assert [r[0] for r in counted] == [0, 0, 0, 1, 2, 2, 300_000]
