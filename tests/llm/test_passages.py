"""Repeated passages against a dictionary of every window."""

import random

import numpy as np
import pytest

from cardledger.llm import passages


def plain_removal(docs, window):
    first, covered = {}, {}
    for doc_id, text in sorted(docs):
        words = (text or "").split()
        covered[doc_id] = set()
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i : i + window]), (doc_id, i)) != (doc_id, i):
                covered[doc_id].update(range(i, i + window))
    return {
        d: (" ".join(w for i, w in enumerate((t or "").split()) if i not in covered[d]), len((t or "").split()), len(covered[d]))
        for d, t in docs
    }


@pytest.mark.parametrize("window, mer, vocabulary", [(20, 5, 30), (6, 2, 3), (4, 4, 2)])
def test_same_as_plain_removal(spark, window, mer, vocabulary):
    rng = random.Random(window)
    word = lambda: rng.choice("Äx")[0] + str(rng.randrange(vocabulary))
    shared = [[word() for _ in range(rng.randrange(window, 60))] for _ in range(5)]
    docs = [(i, None) for i in (500, 501)] + [(502, ""), (503, "a b")]
    for doc_id in range(80):
        words = [word() for _ in range(rng.randrange(80))]
        for _ in range(rng.randrange(3)):
            words += rng.choice(shared) + [word()]
        docs.append((doc_id, rng.choice([" ", "\n", " \t"]).join(words)))
    rng.shuffle(docs)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, start int").repartition(5)
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in passages.remove_repeated_passages(frame, window, mer).collect()}
    assert found == plain_removal(docs, window)


def test_blocks_keep_the_first_copy_when_merged():
    words = [str(i).encode() for i in range(30)]
    late = passages.Block([(9, 0, words), (7, 4, words)])
    assert list(late.drop_later_copies()) == [(9, 0, 30)]
    left = [late.stretch_of(i, j) for i, j in zip(*(x.tolist() for x in late.runs()))]
    assert left == [(7, 4, words)]
    assert list(passages.Block([*left, (2, 1, words)]).drop_later_copies()) == [(7, 4, 34)]


def test_odd_rows(spark):
    text = " ".join(map(str, range(25)))
    frame = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in passages.remove_repeated_passages(frame).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 25)]
    assert passages.remove_repeated_passages(frame.limit(0)).count() == 0


def test_a_frequent_phrase_fills_no_bucket(spark, monkeypatch):
    """Made-up words that occur once, and between them one phrase with a hash that would attract most windows."""
    monkeypatch.setattr(passages, "FREQUENT", 40)
    phrases = [[f"{a}{i}".encode() for a in "xyz"] for i in range(500)]
    phrase = min(phrases, key=lambda p: passages.Block([(0, 0, p)], 3).rolled(3)[0])

    def largest_share(count):
        words = [[f"{d}-{i}".encode() for i in range(200)] for d in range(count)]
        docs = [(d, b" ".join(b" ".join([*own[i : i + 8], *phrase]) for i in range(0, 200, 8)).decode()) for d, own in enumerate(words)]
        frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
        frequent = passages.frequent_runs(frame, 20, 3)
        assert len(frequent) == 1
        block = passages.Block([(d, 0, text.encode().split()) for d, text in docs])
        sizes = [np.unique(block.minimisers(3, runs), return_counts=True)[1].max() for runs in (frequent[:0], frequent)]
        assert {r.n_removed for r in passages.remove_repeated_passages(frame).collect()} == {0}
        return sizes

    (before, after), (before_more, after_more) = largest_share(30), largest_share(150)
    assert before_more > 4 * before > 100 * after and after_more < 2 * after
