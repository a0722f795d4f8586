"""Packs tokenised documents into fixed-length training sequences.

Harmonic packing: a piece longer than ``capacity / (k + 1)`` and at most
``capacity / k`` tokens belongs to class k, and a sequence takes exactly k pieces of
its class. Every task fills its own sequences, so nothing is shuffled. To keep
padding small, documents are first cut at the largest class sizes (whole, half,
quarter, ... down to a sixteenth of the capacity); only the rest of at most a
sixteenth goes to the fine classes, where k pieces leave less than 1/k free. What is left in
unfinished classes at the end of a task is laid end to end and cut at the capacity.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

CAPACITY = 4096
END_ID = 2
_COARSEST_REST = 16
_CACHED_WORDS = 600_000
_PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class WordIds(dict):
    """Little-endian 32-bit ids of white-space separated words, filled on demand.

    For a tokenizer that drops white space and splits letters from punctuation,
    joining the words' ids gives the ids of the whole text. The cache is emptied when full.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        letters = word.rstrip(_PUNCTUATION)
        if letters and letters != word and letters.decode().isalpha():
            ids = self[letters] + self[word[len(letters) :]]
        else:
            if word.isalpha() and word.islower():
                # Plain letters pass the tokenizer's normalising and splitting unchanged.
                found = [token.id for token in self.tokenizer.model.tokenize(word.decode())]
            else:
                found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of one UTF-8 text, four bytes each."""
        # The tokenizer lower-cases words itself, but finds special tokens by their exact spelling.
        words = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, words))


_word_ids: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """This worker's tokenizer, loaded once and kept for later tasks."""
    if path not in _word_ids:
        _word_ids[path] = WordIds(path)
    return _word_ids[path]


def pack_ids(docs: Iterator[tuple[int, bytes]], capacity: int = CAPACITY) -> Iterator[list[tuple[int, int, bytes, int]]]:
    """Sequences over ``(doc_id, ids)``, each a list of ``(doc_id, start, ids, document's tokens)``.

    Only the last sequences of the run can be padded by more than their class
    leaves free; they are cut to powers of two, which need no padding.
    """
    open_classes: dict[int, list] = defaultdict(list)
    for doc_id, ids in docs:
        total = len(ids) // 4
        start = 0
        while start < total:
            rest, size = total - start, capacity
            while size > rest and size > capacity // _COARSEST_REST:
                size //= 2
            size = min(size, rest)
            piece = (doc_id, start, ids[4 * start : 4 * (start + size)], total)
            start += size
            fits = capacity // size
            open_classes[fits].append(piece)
            if len(open_classes[fits]) == fits:
                yield open_classes.pop(fits)
    yield from _lay_end_to_end([p for fits in sorted(open_classes) for p in open_classes[fits]], capacity)


def _lay_end_to_end(pieces: list, capacity: int) -> Iterator[list]:
    left = sum(len(p[2]) // 4 for p in pieces)
    room = 0
    sequence: list = []
    for doc_id, start, ids, total in pieces:
        while ids:
            if not room:
                if sequence:
                    yield sequence
                sequence, room = [], min(capacity, 1 << (left.bit_length() - 1))
                left -= room
            part = ids[: 4 * room]
            sequence.append((doc_id, start, part, total))
            start, room, ids = start + len(part) // 4, room - len(part) // 4, ids[len(part) :]
    if sequence:
        yield sequence


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Packs every document into sequences of at most ``capacity`` tokens (a power of two).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document is
    its text's ids followed by the end id; a null or blank text is the end id alone.
    Returns one row per piece: where it starts in its document, its length, the
    CRC-32 of its ids, the document's token count, and its sequence and offset
    there. Pieces of a document may lie in different sequences; each id lies in exactly
    one piece. Repeated rows and rows without an id are packed like any other.

    ``tokenizer_path`` names a tokenizer file that every executor can read.
    """

    def pack(batches):
        encode = word_ids(tokenizer_path).encode
        end = END_ID.to_bytes(4, "little")
        rows = (
            (doc_id, encode(text or b"") + end)
            for batch in batches
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist())
        )
        first = TaskContext.get().partitionId() << 40
        out: list[tuple] = []
        for number, sequence in enumerate(pack_ids(rows, capacity)):
            offset = 0
            for doc_id, start, ids, total in sequence:
                length = len(ids) // 4
                out.append((doc_id, start, length, zlib.crc32(ids), total, first + number, offset))
                offset += length
            if len(out) >= 10_000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    return docs.select("doc_id", "text").mapInArrow(pack, _SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
