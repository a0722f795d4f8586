"""Containment search against sets of shingles."""

import random

from cardledger.llm import decontaminate
from cardledger.llm.decontaminate import text_words


def test_same_as_comparing_every_pair(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    items = [(i, text(rng.randrange(5, 60))) for i in range(30)] + [(99, None), (98, "..."), (97, "tiny item"), (None, text(9))]
    items.append((96, items[3][1]))
    docs = [(1000, None), (1001, ""), (1002, "a Tiny, item here"), (1003, text(3000) + " " + items[0][1].upper() + "! " + text(3000))]
    for doc_id in range(60):
        words = rng.choice(items[:30])[1].split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = "changed"
        docs.append((doc_id, f"{text(40)} {' '.join(words)}. {text(rng.randrange(300))}"))

    def shingles(words, n):
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    wanted = set()
    for doc_id, doc in docs:
        for item_id, item in items[:30] + [(97, "tiny item"), items[-1]]:
            n = min(5, len(text_words(item)))
            own = shingles(text_words(item), n)
            if len(own & shingles(text_words(doc), n)) >= 0.8 * len(own):
                wanted.add((doc_id, item_id))
    assert len(wanted) > 20
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_leaks(frame, benchmark).collect()]
    assert sorted(found) == sorted(wanted)
    kept = decontaminate.drop_leaked_documents(frame, benchmark)
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, item in wanted if item != 97}
    assert kept.columns == frame.columns


def test_short_items_drop_no_documents(spark):
    docs = spark.createDataFrame([(1, "Yes, it is"), (2, "one two three four five six"), (3, "Here is the answer")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "yes"), (2, "the answer"), (3, "two three four five six")], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.drop_leaked_documents(docs, benchmark).orderBy("doc_id").collect()] == [1, 3]
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1, 1), (3, 2), (2, 3)}


def test_many_blocks_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three four five six"), (1, "one two three four five six")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, f"{w} two three four five") for i, w in enumerate("zero one".split())], "item_id long, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 8)
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_leaks(docs, benchmark).collect()] == [(1, 1)] * 2
    assert decontaminate.find_benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find_benchmark_leaks(docs.limit(0), benchmark).count() == 0


def test_several_items_in_a_document_and_texts_under_one_id(spark, monkeypatch):
    first, second, third = "one two three four five six", "red green blue black white grey", "north east south west up down"
    docs = [(1, f"{first} and {second}"), (2, f"x {third} y"), (3, "one two three"), (4, second)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    # Item 7 has two texts, and items 8 and 9 have the same one.
    benchmark = spark.createDataFrame([(7, first), (7, second), (8, third), (9, third)], "item_id long, text string")
    wanted = [(1, 7), (1, 7), (2, 8), (2, 9), (4, 7)]
    for size in (decontaminate.BLOCK_BYTES, 40):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        found = decontaminate.find_benchmark_leaks(docs, benchmark).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == wanted
        assert [r.doc_id for r in decontaminate.drop_leaked_documents(docs, benchmark).collect()] == [3]


def test_index_is_little_larger_than_its_texts():
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(9999)}" for _ in range(200)) for _ in range(500)]
    index = decontaminate.ItemIndex(texts, 5, 0.8)
    sketches = sum(hashes.nbytes + owners.nbytes for _, _, hashes, owners in index.partitions)
    assert sketches < sum(map(len, texts))
    assert [n for n, *_ in index.contained("start " + texts[7] + " end")] == [7]


def test_rows_with_one_id_are_judged_by_their_own_text(spark):
    item = "one two three four five six"
    docs = spark.createDataFrame([(1, item), (1, "clean"), (None, item), (None, "clean"), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontaminate.drop_leaked_documents(docs, benchmark).collect()
    assert sorted(kept, key=str) == [(1, "clean"), (2, None), (None, "clean")]
