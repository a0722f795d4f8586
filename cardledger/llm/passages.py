"""Removes passages that repeat across documents, keeping the first copy.

A window is a run of ``WINDOW`` words. Its minimiser is the smallest hash of the
``MER``-word runs inside it, so equal windows have equal minimisers. Consecutive windows with
the same minimiser travel together as one packed string, a super-k-mer, to the
minimiser's bucket, and sorting a bucket brings equal windows together.

Before anything is sent, each task removes the later copies among its own
documents. A passage in a third of all documents thus sends one copy per task block,
and a bucket is worked off in blocks that each keep only the first copy of a window.

Runs of words that are very frequent would draw windows from everywhere into their bucket. They are
estimated from a small sample and become minimisers only of windows that hold nothing else. Any such list
gives the same result; it only spreads the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.session import shuffle_partitions

WINDOW = 20
MER = 3
# Bytes of text that a task holds as separate words at a time.
BLOCK_BYTES = 8 << 20
# A run that occurs more often than this is no minimiser if another one can be.
FREQUENT = BLOCK_BYTES // 64
# How often such a run is expected in the sample, and how many of them a task is told of: 8 MB.
SEEN = 32
MOST_FREQUENT = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Block:
    """Stretches of documents, each ``(doc_id, first word's position, words)``, in document order.

    The stretches of one document do not share a window.
    """

    def __init__(self, stretches: list[tuple[int, int, list[bytes]]], window: int = WINDOW):
        stretches = sorted(stretches, key=lambda s: s[:2])
        self.window = window
        self.words = [word for s in stretches for word in s[2]]
        sizes = np.array([len(s[2]) for s in stretches], dtype=np.int64)
        self.stretch = np.repeat(np.arange(len(stretches)), sizes)
        self.doc = np.array([s[0] for s in stretches], dtype=np.int64)
        # Added to an index into ``words``, this gives the word's position in its document.
        self.shift = np.array([s[1] for s in stretches], dtype=np.int64) - (np.cumsum(sizes) - sizes)
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        total = max(0, len(self.words) - window + 1)
        self.valid = self.stretch[:total] == self.stretch[window - 1 :][:total]

    def rolled(self, size: int) -> np.ndarray:
        """A hash of every run of ``size`` words."""
        total = max(0, len(self.words) - size + 1)
        mixed = np.zeros(total, dtype=np.uint64)
        for i in range(size if total else 0):
            mixed *= _STEP
            mixed += self.hashes[i : i + total]
        return mixed * _STEP ^ mixed >> np.uint64(31)

    def drop_later_copies(self) -> Iterator[tuple[int, int, int]]:
        """Marks windows whose words also start earlier as not valid; yields the words they cover.

        A result is ``(doc_id, first position, position after the last)``.
        """
        at = np.nonzero(self.valid)[0]
        if not len(at):
            return
        keys = self.rolled(self.window)[at]
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], at[order]
        opens = np.concatenate(([True], keys[1:] != keys[:-1]))
        first = at[np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))]
        copy, source = at[~opens], first[~opens]
        # Rows that repeat a document id and position are the same window, not an earlier one.
        same = (self.doc[self.stretch[copy]] == self.doc[self.stretch[source]]) & (
            copy + self.shift[self.stretch[copy]] == source + self.shift[self.stretch[source]]
        )
        copy, source = copy[~same], source[~same]
        order = np.argsort(copy)
        copy, source = copy[order], source[order]
        breaks = (np.diff(copy) != 1) | (np.diff(source) != 1) | (np.diff(self.stretch[copy]) != 0)
        starts = np.concatenate(([0], np.nonzero(breaks)[0] + 1)) if len(copy) else []
        ends = np.append(starts[1:], len(copy)) if len(copy) else []
        for lo, hi in zip(starts, ends):
            yield from self._verified(int(copy[lo]), int(source[lo]), int(hi - lo))

    def _verified(self, copy: int, source: int, windows: int) -> Iterator[tuple[int, int, int]]:
        """Compares the words themselves; equal hashes alone remove nothing."""
        length = windows + self.window - 1
        if self.words[copy : copy + length] == self.words[source : source + length]:
            self.valid[copy : copy + windows] = False
            stretch = self.stretch[copy]
            start = copy + int(self.shift[stretch])
            yield int(self.doc[stretch]), start, start + length
        elif windows > 1:
            for i in range(windows):
                yield from self._verified(copy + i, source + i, 1)

    def runs(self, key: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First and last windows of the runs of valid windows with the same key."""
        at = np.nonzero(self.valid)[0]
        if not len(at):
            return at, at
        breaks = (np.diff(at) != 1) | (np.diff(self.stretch[at]) != 0)
        if key is not None:
            breaks |= key[at[1:]] != key[at[:-1]]
        edges = np.nonzero(breaks)[0]
        return at[np.concatenate(([0], edges + 1))], at[np.append(edges, len(at) - 1)]

    def stretch_of(self, first: int, last: int) -> tuple[int, int, list[bytes]]:
        stretch = self.stretch[first]
        return int(self.doc[stretch]), int(first + self.shift[stretch]), self.words[first : last + self.window]

    def minimisers(self, mer: int, frequent: np.ndarray) -> np.ndarray:
        """The smallest hash among the ``mer``-word runs of every window, the sorted ``frequent`` ones coming last."""
        smallest, span, reach = self.rolled(mer), 1, self.window - mer + 1
        if len(frequent):
            known = frequent[np.minimum(np.searchsorted(frequent, smallest), len(frequent) - 1)] == smallest
            smallest = smallest >> np.uint64(1) | known.astype(np.uint64) << np.uint64(63)
        while span < reach:
            step = min(span, reach - span)
            smallest = np.minimum(smallest[: len(smallest) - step], smallest[step:])
            span += step
        return smallest


def _removals(rows: list[tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "stop"])


def _squeeze(numbers: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(numbers, prepend=0).tobytes())


def _unsqueeze(packed: bytes) -> list[int]:
    return np.cumsum(np.frombuffer(zstandard.decompress(packed), np.int64)).tolist()


def _blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Block]:
    """A task's documents, ``doc_id`` and ``text``, a bounded number of bytes at a time."""
    held, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            text = text.cast(pa.binary()).as_py()
            held.append((doc_id.as_py(), 0, text.split()))
            size += len(text)
            if size >= BLOCK_BYTES:
                yield Block(held, window)
                held, size = [], 0
    if held:
        yield Block(held, window)


def frequent_runs(texts: DataFrame, window: int, mer: int) -> np.ndarray:
    """Sorted hashes of the ``mer``-word runs that occur about ``FREQUENT`` times or more in all texts, the most frequent if there are many."""

    def count(batches):
        for block in _blocks(batches, window):
            runs, n = np.unique(block.rolled(mer), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(n)], ["run", "n"])

    share = min(1.0, SEEN / FREQUENT)
    sample = texts.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    counted = sample.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") >= share * FREQUENT).orderBy(F.desc("n"), "run").limit(MOST_FREQUENT).toArrow()
    return np.sort(found["run"].to_numpy().view(np.uint64))


def _pack(texts: DataFrame, buckets: int, window: int, mer: int) -> DataFrame:
    """Super-k-mers by bucket, one packed row for each bucket and task block.

    Later copies found on the way travel along, in rows without words whose
    ``docs`` and ``starts`` hold ids, first positions and ends one after the other.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_runs(texts, window, mer))

    def send(block: Block) -> Iterator[pa.RecordBatch]:
        removed = list(block.drop_later_copies())
        if not removed and not block.valid.any():
            return
        minimiser = block.minimisers(mer, frequent.value)
        firsts, lasts = block.runs(minimiser)
        bucket = minimiser[firsts] % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        rows = []
        for group in np.split(order, np.nonzero(np.diff(bucket[order]))[0] + 1) if len(order) else []:
            first = firsts[group]
            stretch = block.stretch[first]
            words = b"\n".join(
                b" ".join(block.words[i : j + window]) for i, j in zip(first.tolist(), lasts[group].tolist())
            )
            starts = first + block.shift[stretch]
            rows.append((int(bucket[group[0]]), _squeeze(block.doc[stretch]), _squeeze(starts), zstandard.compress(words)))
        if removed:
            doc, start, stop = np.array(removed, dtype=np.int64).T
            rows.append((int(start.sum() + doc[0]) % buckets, _squeeze(doc), _squeeze(np.append(start, stop)), None))
        types = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["bucket", "docs", "starts", "words"]
        )

    def pack(batches):
        for block in _blocks(batches, window):
            yield from send(block)

    return texts.mapInArrow(pack, "bucket long, docs binary, starts binary, words binary")


def _find_copies(packed: DataFrame, window: int) -> DataFrame:
    """Ranges of words covered by windows that start earlier elsewhere, from sorted buckets."""

    def find(batches):
        held, size, limit, current = [], 0, 0, None

        def settle(stretches: list) -> tuple[list, list]:
            block = Block(stretches, window)
            removed = list(block.drop_later_copies())
            return removed, [block.stretch_of(i, j) for i, j in zip(*(x.tolist() for x in block.runs()))]

        for batch in batches:
            removed = []
            for bucket, docs, starts, text in zip(*(c.to_pylist() for c in batch.columns)):
                docs, starts = _unsqueeze(docs), _unsqueeze(starts)
                if text is None:
                    removed += zip(docs, starts, starts[len(docs) :])
                    continue
                if bucket != current or size >= limit:
                    found, left = settle(held)
                    removed += found
                    held = left if bucket == current else []
                    size = sum(len(word) + 1 for s in held for word in s[2])
                    # Windows without copies stay; the next sort waits until they have doubled.
                    limit = 2 * max(BLOCK_BYTES, size)
                    current = bucket
                text = zstandard.decompress(text)
                held += [(d, s, words.split()) for d, s, words in zip(docs, starts, text.split(b"\n"))]
                size += len(text)
            yield from _removals(removed)
        yield from _removals(settle(held)[0])

    return packed.mapInArrow(find, "doc_id long, start long, stop long")


def repeated_passages(docs: DataFrame, window: int = WINDOW, mer: int = MER) -> DataFrame:
    """Word ranges ``doc_id, start, stop`` covered by windows that also start earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document. Ranges may overlap. Null texts, and rows without an id, have no windows.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = shuffle_partitions(docs.sparkSession)
    buckets = max(8 * partitions, 4 * size // BLOCK_BYTES)
    packed = _pack(texts, buckets, window, mer).repartition(partitions, "bucket").sortWithinPartitions("bucket")
    return _find_copies(packed, window)


def cut_words(text: bytes | None, ranges: list[dict] | None) -> tuple[str, int, int]:
    """The text's words outside the ranges, joined by spaces; how many words it had, and lost."""
    words = (text or b"").split()
    kept, done = [], 0
    for r in sorted(ranges or (), key=lambda r: r["start"]):
        kept += words[done : max(done, r["start"])]
        done = max(done, r["stop"])
    kept += words[done:]
    return b" ".join(kept).decode(), len(words), len(words) - len(kept)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, mer: int = MER) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place in it, has.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Words
    are separated by ASCII white space and compared unchanged. Returns ``doc_id,
    text, n_words, n_removed``; ``text`` holds the kept words joined by one space and is
    empty for a null text. Windows are judged on the input, not on what is left.
    """
    ranges = (
        repeated_passages(docs, window, mer)
        .groupBy(F.col("doc_id").alias("cut_id"))
        .agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    )

    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        found = [cut_words(t.cast(pa.binary()).as_py(), r.as_py()) for t, r in zip(texts, ranges)]
        columns = zip(*found) if found else ((), (), ())
        types = (pa.string(), pa.int64(), pa.int64())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["text", "n_words", "n_removed"])

    joined = docs.select("doc_id", "text").join(ranges, F.col("doc_id") == F.col("cut_id"), "left")
    return joined.select("doc_id", cut("text", "ranges").alias("cut")).select("doc_id", "cut.*")
