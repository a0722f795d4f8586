"""Finds benchmark items inside documents by MinHash containment search.

A document contains an item when it holds at least ``threshold`` of the item's
distinct word shingles. If it does, then among any ``floor((1 - threshold) * n) + 1``
of the item's ``n`` shingles at least one is in the document. So an item's sketch is
that many of its smallest shingle hashes, and no item is missed however long the document around it is. Items are
partitioned by size: a document skips the partitions whose items are too long to fit into it.
Documents are scanned whole; every sketch hit is then verified with the exact shingles.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import md5
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.broadcast import broadcast_if_small

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Text of the items that one scan of the documents carries to its tasks; more items take more scans.
BLOCK_BYTES = 16 << 20
_WORD = re.compile(r"[^\W_]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits; punctuation and case do not hide a copy."""
    return _WORD.findall((text or "").lower())


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for every run of ``size`` word hashes."""
    total = len(words) - size + 1
    mixed = np.zeros(max(total, 0), dtype=np.uint64)
    for i in range(size if total > 0 else 0):
        mixed = (mixed ^ words[i : i + total]) * _STEP
        mixed ^= mixed >> np.uint64(29)
    return mixed


class ItemIndex:
    """Sketches of the texts of one block of items, with ``min_words`` or more, by shingle length and size.

    Only the texts themselves are kept beside the sketches; an item's shingles are cut again when it is verified.
    """

    def __init__(self, texts: list[str], shingle_words: int, threshold: float, min_words: int = 1):
        self.texts = texts
        self.shingle_words = shingle_words
        self.threshold = threshold
        partitions = defaultdict(list)
        for number, text in enumerate(texts):
            words = text_words(text)
            size = min(shingle_words, len(words))
            if not size or len(words) < min_words:
                continue
            hashes = np.unique(shingle_hashes(_hash_words(words), size))
            sketch = hashes[: floor((1 - threshold) * len(hashes) + 1e-9) + 1]
            # Items of one partition differ at most by the factor four in size.
            partitions[size, len(hashes).bit_length() // 2].append((len(hashes), number, sketch))
        self.partitions = []
        for (size, _), items in sorted(partitions.items()):
            lengths, numbers, sketches = zip(*items)
            hashes = np.concatenate(sketches)
            owners = np.repeat(np.array(numbers), [len(sketch) for sketch in sketches])
            order = np.argsort(hashes)
            self.partitions.append((size, threshold * min(lengths) - 1e-9, hashes[order], owners[order]))

    def contained(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """``(number, shared shingles, item's shingles)`` of every item text that ``text`` contains."""
        words = text_words(text)
        hashed = _hash_words(words)
        found, own = {}, {}
        for size, fewest, hashes, owners in self.partitions:
            if len(words) - size + 1 < fewest:
                continue
            if size not in found:
                found[size] = shingle_hashes(hashed, size)
            at = np.minimum(np.searchsorted(hashes, found[size]), len(hashes) - 1)
            hits = np.unique(found[size][hashes[at] == found[size]])
            if not len(hits):
                continue
            if size not in own:
                own[size] = _shingles(words, size)
            for number in np.unique(owners[np.isin(hashes, hits)]).tolist():
                item = _shingles(text_words(self.texts[number]), size)
                shared = len(item & own[size])
                if shared >= self.threshold * len(item) - 1e-9:
                    yield number, shared, len(item)


def _shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def _hash_words(words: list[str]) -> np.ndarray:
    import xxhash

    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), dtype=np.uint64, count=len(words))


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Every document that contains a benchmark item, with the items it contains.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id, item_id, n_shared,
    n_item, containment``. Items with the same text are searched once and each reported; different texts
    under one ``item_id`` are items of their own and may give a row each. An item shorter than a shingle is
    one shingle of its own length. Items without an id or without words match
    nothing, as do null and blank documents. Repeated document rows give
    repeated results.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    found = None
    blocks = ItemBlocks(items)
    for texts in blocks:
        part = _scan(docs, ItemIndex(texts, shingle_words, threshold))
        # Each block's results are written before the next index is built, so tasks hold one index at a time.
        part = part.checkpoint() if blocks.count > 1 else part
        found = part if found is None else found.union(part)
    named = broadcast_if_small(items.select("item_id", F.md5("text").alias("item_text")))
    return found.join(named, "item_text").select("doc_id", "item_id", "n_shared", "n_item", "containment")


class ItemBlocks:
    """The distinct item texts in blocks of bounded size; one empty block when there are none."""

    def __init__(self, items: DataFrame):
        total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        # Texts are dealt by hash, so blocks are planned at half the bound.
        self.count = 1 + 2 * total // BLOCK_BYTES if total > BLOCK_BYTES else 1
        self.texts = items.select("text").distinct().withColumn("block", F.pmod(F.xxhash64("text"), F.lit(self.count))).checkpoint()

    def __iter__(self) -> Iterator[list[str]]:
        for block in range(self.count):
            yield [row["text"] for row in self.texts.where(F.col("block") == block).collect()]


def _scan(docs: DataFrame, index: ItemIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    names = ["doc_id", "item_text", "n_shared", "n_item", "containment"]

    def search(batches):
        index = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                for number, n_shared, n_item in index.contained(text.as_py()):
                    key = md5(index.texts[number].encode()).hexdigest()
                    rows.append((doc_id.as_py(), key, n_shared, n_item, n_shared / n_item))
            if rows:
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, item_text string, n_shared long, n_item long, containment double"
    )


def drop_leaked_documents(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns are kept.

    Items shorter than a shingle drop nothing: a few common words are no sign of a leak.
    Each row is judged by its own text, so rows that repeat an id, or have none, are judged alike.
    A benchmark of one block is a plain filter. A larger one takes a scan for each block, which notes the digests
    of leaked texts, so that tasks never hold more than one index.
    """
    blocks = ItemBlocks(benchmark.where("text IS NOT NULL AND item_id IS NOT NULL"))
    leaked = None
    for texts in blocks:
        contains = _contains_item(docs["text"], ItemIndex(texts, shingle_words, threshold, min_words=shingle_words))
        if blocks.count == 1:
            return docs.where(~contains)
        found = docs.where(contains).select(F.sha2("text", 256).alias("leaked")).distinct().checkpoint()
        leaked = found if leaked is None else leaked.union(found)
    leaked = broadcast_if_small(leaked.distinct())
    return docs.join(leaked, F.sha2(docs["text"], 256) == leaked["leaked"], "left_anti")


def _contains_item(text: Column, index: ItemIndex) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(index)

    @F.arrow_udf("boolean")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([any(True for _ in shared.value.contained(text.as_py())) for text in texts], pa.bool_())

    return search(text)
