"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one per position that most of a text's shingle hashes
set. Two fingerprints within ``max_bits`` differing bits agree in at least
``8 - max_bits`` of their eight bytes. The byte-position index therefore files
every fingerprint under each choice of that many (position, byte) postings: two
fingerprints meet in a list exactly when their tally of shared positional bytes
reaches the guaranteed minimum. A list leaves ``max_bits`` bytes open, so it never
holds more than 256 ** max_bits fingerprints however many documents there are.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.components import connected_components
from cardledger.session import shuffle_partitions

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_BLOCK = 1 << 18


def fingerprint_text(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of one UTF-8 text; 0 for a null text or one without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i : i + total] for i in range(min(shingle_words, len(words))))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, dtype=np.int64)
    for done in range(0, total, _BLOCK):
        block = np.fromiter(hashes, dtype="<u8", count=min(_BLOCK, total - done))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash fingerprint of a text column as a signed long."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint_text(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64()
        )

    return run(text)


def simhash_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id, fingerprint, component_id``: the fingerprint as 16
    hexadecimal digits, and the smallest ``doc_id`` reachable over links of at
    most ``max_bits`` differing bits. Null and blank texts share fingerprint zero
    and are linked like any other. A row without ``doc_id`` gets its fingerprint
    and takes the group of its fingerprint. No row is dropped; repeated rows stay
    repeated.
    """
    marked = docs.select("doc_id", fingerprint(docs["text"], shingle_words).alias("bits")).checkpoint()
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(_links(classes.where("first_id IS NOT NULL"), max_bits))
    grouped = classes.join(found, classes["first_id"] == found["node"], "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(grouped, "bits").select(
        "doc_id", _digits(F.col("bits")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, one with the smallest id.

    All columns are kept. Where rows repeat an id, or have none, each is judged by its
    own text: a group whose smallest id occurs several times keeps one of those rows, and
    texts that only rows without an id have keep one row for each fingerprint.
    """
    groups = simhash_groups(docs, shingle_words, max_bits)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("other_id"))
    unclear = groups.groupBy(F.col("doc_id").alias("other_id")).count().where("other_id IS NULL OR count > 1")
    unclear = unclear.select("other_id").checkpoint()
    if unclear.isEmpty():
        return docs.join(copies, docs["doc_id"] == copies["other_id"], "left_anti")
    others = copies.union(unclear)
    clear = docs.where(docs["doc_id"].isNotNull()).join(others, docs["doc_id"] == others["other_id"], "left_anti")
    first = groups.where("doc_id <=> component_id").select("fingerprint", "component_id").distinct()
    rows = docs.join(unclear, docs["doc_id"].eqNullSafe(unclear["other_id"]), "left_semi").select(
        F.struct(*(docs[name] for name in docs.columns)).alias("row"),
        docs["doc_id"].alias("row_id"),
        _digits(fingerprint(docs["text"], shingle_words)).alias("row_fingerprint"),
    )
    chosen = (
        rows.join(first, (F.col("row_fingerprint") == F.col("fingerprint")) & F.col("row_id").eqNullSafe(F.col("component_id")))
        .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("alone"))
        .agg(F.first("row").alias("row"))
    )
    return clear.union(chosen.select("row.*"))


def _digits(bits: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def _links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links between the first documents of fingerprints that are close to each other."""
    postings = []
    for number, kept in enumerate(combinations(range(8), 8 - min(max_bits, 7))):
        mask = int.from_bytes(bytes(255 if i in kept else 0 for i in range(8)), "little", signed=True)
        postings.append(F.struct(F.lit(number).alias("positions"), F.col("bits").bitwiseAND(mask).alias("shared")))
    # Fingerprints are few bytes, but each becomes many postings, so they are spread out first.
    lists = (
        classes.repartition(shuffle_partitions(classes.sparkSession), "bits")
        .select("bits", "first_id", F.explode(F.array(*postings)).alias("posting"))
        .groupBy("posting")
        .agg(F.collect_list("bits").alias("bits"), F.collect_list("first_id").alias("ids"))
        .where(F.size("bits") > 1)
        .select("bits", "ids")
    )

    def verify(batches):
        for batch in batches:
            near, far = [], []
            for bits, ids in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.array(ids)
                label = _close_groups(np.array(bits, dtype=np.int64).view(np.uint64), max_bits)
                tied = label != np.arange(len(ids))
                near.append(ids[tied])
                far.append(ids[label[tied]])
            if near:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(near), pa.int64()), pa.array(np.concatenate(far), pa.int64())], ["a", "b"]
                )

    return lists.mapInArrow(verify, "a long, b long")


def _close_groups(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of one list, the index of the first one it is linked to, over any path."""
    label = np.arange(len(bits))
    if len(bits) <= 256:
        near = [np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits)]
    else:
        near = _close_pairs(bits, max_bits)
    while True:
        new = label.copy()
        for i, j in near:
            np.minimum.at(new, i, label[j])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _close_pairs(bits: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a long list, found by flipping up to ``max_bits`` of the bits that vary in it."""
    order = np.argsort(bits)
    ranked = bits[order]
    varying = int(np.bitwise_or.reduce(bits ^ bits[0]))
    single = [1 << i for i in range(64) if varying >> i & 1]
    pairs = []
    for size in range(1, max_bits + 1):
        for flips in combinations(single, size):
            wanted = bits ^ np.uint64(sum(flips))
            at = np.minimum(np.searchsorted(ranked, wanted), len(bits) - 1)
            hit = ranked[at] == wanted
            pairs.append((np.nonzero(hit)[0], order[at[hit]]))
    return pairs
