import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from cardledger.llm import prefixes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    saved, leaves = Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].split()) if path else 0
            leaves[path[:depth]] += children[path] == 0
    rows = Counter()
    for path, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = sha256(ends.encode()).hexdigest()
        rows[min(own), len(path), parent, len(own), children[path], leaves[path], saved[path], digest] += 1
    return rows


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.select(COLUMNS).collect())


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    """Made-up chats: most start alike, many are copies, one is long and some have no turns."""
    rng = random.Random(2)
    out = {}
    for conv_id in range(600):
        opening = [("system", "be brief")] if rng.random() < 0.7 else []
        rest = [(rng.choice(["user", ""]), rng.choice(["yes", "no", "", "go on then", "yes no"])) for _ in range(rng.choice([0, 1, 2, 2, 6]))]
        out[conv_id * 7] = opening + rest
    out[5] = [("user", f"line {i}") for i in range(500)]
    return out


def turn_rows(conversations):
    return [(c, i, role or None, text or None, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_equals_counting_all_prefixes(spark, conversations):
    turns = turn_rows(conversations)
    random.Random(0).shuffle(turns)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert rows(prefixes.prefix_tree(df, ids)) == expected(conversations)
    assert rows(prefixes.prefix_tree(df, ids, shard_turns=40)) == expected(conversations)
    assert rows(prefixes.prefix_tree(df)) == expected({c: turns for c, turns in conversations.items() if turns})


def test_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    odd = [(1, None, "user", "b"), (1, 0, "user", "a"), (2, 3, "user", "b"), (2, 9, "user", "a"), (None, 1, "x", "y"), (3, 1, "a", "b c"), (3, 1, "a", "b c")]
    found = rows(prefixes.prefix_tree(spark.createDataFrame(odd, schema)))
    assert found == expected({1: [("user", "b"), ("user", "a")], 2: [("user", "b"), ("user", "a")], 3: [("a", "b c")] * 2})
    # Role and text stay apart, and so do neighbouring turns.
    alike = [(1, 0, "ab", "c"), (2, 0, "a", "bc"), (3, 0, "1", ":a"), (4, 0, "", "1:a")]
    assert prefixes.prefix_tree(spark.createDataFrame(alike, schema)).where("depth = 1").count() == 4
    assert prefixes.prefix_tree(spark.createDataFrame([], schema)).count() == 0
    alone = prefixes.prefix_tree(spark.createDataFrame([], schema), spark.createDataFrame([(4,), (9,)], "conv_id long"))
    assert rows(alone) == expected({4: [], 9: []})


@pytest.mark.parametrize("branching", [(50_000,), (3, 4000, 2), (2,) * 14, (300, 1, 1, 40)])
def test_double_array_holds_every_sequence(branching):
    """Codes are drawn at random, so siblings lie far apart and recur below other parents."""
    rng = np.random.default_rng(1)
    paths = [()]
    for width in branching:
        paths = [(*path, int(code)) for path in paths for code in rng.choice(60_000, width, replace=False)]
    paths = sorted(set(paths))
    lengths = np.array([len(path) for path in paths])
    trie = prefixes.DoubleArray(np.array(paths).ravel(), np.cumsum(lengths) - lengths, lengths)
    nodes = sum(len(set(at.tolist())) for _, at in trie.walk())
    assert nodes == len({path[:depth] for path in paths for depth in range(len(path) + 1)})
    assert nodes == 1 + (trie.check >= 0).sum()
    assert len(trie.check) < 40 * nodes + 500_000
