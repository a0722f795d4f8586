"""Packing is an exact round trip with little padding."""

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cardledger.llm import packing
from cardledger.llm.queries import table, tokenizer_path

words = packing.word_ids(tokenizer_path())


@settings(deadline=None, max_examples=300)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aB'sΣé́ \n\t.,<|>1")), max_size=40))
def test_ids_of_words_are_the_ids_of_the_text(text):
    for given_text in (text, f"It's {text} done. <|endoftext|> <|ENDOFTEXT|>"):
        wanted = words.tokenizer.encode(given_text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(given_text.encode()), "<u4").tolist() == wanted


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(1, 80), st.integers(1, 700)), max_size=60))
def test_sequences_hold_every_id_once(lengths):
    docs = [(i, np.arange(n, dtype="<u4").tobytes()) for i, n in enumerate(lengths)]
    pieces = defaultdict(dict)
    for sequence in packing.pack_ids(iter(docs), capacity=256):
        assert sum(len(ids) for _, _, ids, _ in sequence) <= 4 * 256
        for doc_id, start, ids, total in sequence:
            assert total == lengths[doc_id]
            pieces[doc_id][start] = ids
    assert {d: b"".join(p for _, p in sorted(parts.items())) for d, parts in pieces.items()} == dict(docs)


def test_documents(spark, data_root):
    docs = table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (-3, "x")], docs.schema))
    rows = packing.pack_documents(docs, tokenizer_path()).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        parts[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert parts.keys() == texts.keys()
    for doc_id, found in parts.items():
        ids = words.tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        at = 0
        for r in sorted(found, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    used = padded = 0
    for found in sequences.values():
        at = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
        used += at
        padded += at if at.bit_count() == 1 else 4096
    assert used >= 0.97 * padded


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, tokenizer_path()).count() == 0
