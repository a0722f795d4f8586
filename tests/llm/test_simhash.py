"""Fingerprints and groups against a plain statement of the rules."""

import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cardledger.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits, ids, most=2):
    group = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in combinations(range(len(ids)), 2):
            if (bits[a] ^ bits[b]).bit_count() <= most and group[ids[a]] != group[ids[b]]:
                group[ids[a]] = group[ids[b]] = min(group[ids[a]], group[ids[b]])
                changed = True
    return group


def test_documents(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice("Ab cd Éf gh ij kl".split()) + str(rng.randrange(50)) for _ in range(200)) for _ in range(6)]
    texts = base + [None, "", " \n", "one", "Two words", "two  WORDS"]
    for text in base:
        for _ in range(4):
            words = text.split()
            words[rng.randrange(200)] = "other"
            texts.append(" ".join(words))
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    bits = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(bits, [r[0] for r in rows])
    assert found == {i: (f"{b:016x}", groups[i]) for (i, _, _), b in zip(rows, bits)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_links_through_chains_and_long_lists(spark):
    rng = random.Random(2)
    bits = {rng.getrandbits(64) for _ in range(40)}
    start = rng.getrandbits(64)
    bits |= {start ^ i for i in range(400)}
    chain = start ^ 1 << 40
    for step in range(10):
        chain ^= 3 << 2 * step + 20
        bits.add(chain)
    bits = sorted(bits)
    rows = [(int(np.uint64(b).view(np.int64)), i) for i, b in enumerate(bits)]
    classes = spark.createDataFrame(rows, "bits long, first_id long")
    links = simhash._links(classes, 2)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    wanted = plain_groups(bits, list(range(len(bits))))
    assert {i: found.get(i, i) for i in wanted} == wanted


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (None, None)], "doc_id long, text string")
    found = simhash.simhash_groups(docs).collect()
    assert len(found) == 4
    assert {r.component_id for r in found if r.fingerprint != "0" * 16} == {1}
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(kept, key=str) == [(1, "a b c"), (None, None)]
    assert simhash.simhash_groups(docs.where(F.lit(False))).count() == 0


def test_rows_with_one_id_are_judged_by_their_own_text(spark):
    rows = [(1, "a b c", 1), (5, "a b c", 2), (5, "quite another text", 3), (9, "quite another text", 4), (7, "alone", 5)]
    rows += [(None, "quite another text", 6), (None, "without id", 7), (None, "without id", 7), (5, "quite another text", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int").repartition(3)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == [1, 3, 5, 7]
