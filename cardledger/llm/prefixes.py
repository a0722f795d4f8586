"""Prefix tree of conversations, built as double-array tries.

Conversations that begin with the same turns share nodes, so the tree shows what a prefix cache saves. The distinct
conversations are sorted by their turns and cut into consecutive shards. Each
shard is packed into a double-array trie: its turns get dense ids, and the child of node ``s`` by turn id ``c`` is
``BASE[s] + c`` if ``CHECK`` holds ``s`` there. A shard knows all of a node's conversations unless
the node lies on the path of the shard's first or last one. Only these two paths are merged between shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.operators.broadcast import broadcast_if_small
from cardledger.session import shuffle_partitions

# Turns of one shard, on average: about 200 MB in its task.
SHARD_TURNS = 1 << 20
NO_CONVERSATION = sha256(b"").hexdigest()
_WINDOW = 1 << 12
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


class DoubleArray:
    """A trie over sorted, distinct sequences of small numbers; node 0 is the root."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.base = np.zeros(_WINDOW, dtype=np.int64)
        self.check = np.full(_WINDOW, -1, dtype=np.int64)
        # Nodes below this one are nearly all taken.
        self._low = 1
        # No node from this one on is taken.
        self._end = 1
        self.codes, self.starts, self.lengths = codes, starts, lengths
        at = np.zeros(len(lengths), dtype=np.int64)
        active, depth = np.flatnonzero(lengths > 0), 0
        while len(active):
            parent, code = at[active], codes[starts[active] + depth]
            new = np.concatenate(([True], (parent[1:] != parent[:-1]) | (code[1:] != code[:-1])))
            at[active] = self._place(parent[new], code[new])[np.cumsum(new) - 1]
            depth += 1
            active = active[lengths[active] > depth]

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, dtype=np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1, dtype=np.int64)))

    def _free(self, count: int) -> np.ndarray:
        """At least ``count`` free nodes, the lowest ones."""
        width = max(_WINDOW, 2 * count)
        while True:
            self._reserve(self._low + width)
            free = self._low + np.flatnonzero(self.check[self._low : self._low + width] < 0)
            if len(free) >= count:
                return free
            width *= 2

    def _place(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Gives each parent a base under which all its children fall on free nodes; returns these."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        count = np.diff(np.append(first, len(parents)))
        nodes = np.empty(len(parents), dtype=np.int64)
        for i, n in zip(first[count > 1].tolist(), count[count > 1].tolist()):
            least = codes[i : i + n].min()
            lowest = self._fit(codes[i : i + n] - least)
            nodes[i : i + n] = lowest - least + codes[i : i + n]
            self.check[nodes[i : i + n]] = parents[i]
            self.base[parents[i]] = lowest - least
            self._end = max(self._end, int(nodes[i : i + n].max()) + 1)
        single = first[count == 1]
        if len(single):
            nodes[single] = self._free(len(single))[: len(single)]
            self.check[nodes[single]] = parents[single]
            self.base[parents[single]] = nodes[single] - codes[single]
            self._low = max(self._low, int(nodes[single[-1]]) - _WINDOW)
            self._end = max(self._end, int(nodes[single[-1]]) + 1)
        return nodes

    def _fit(self, shifts: np.ndarray) -> int:
        """A node from which all ``shifts`` lead to free nodes: among the lowest free ones, anywhere, or behind all."""
        self._reserve(self._end + int(shifts.max()) + _WINDOW)
        anywhere = np.linspace(self._low, self._end, _WINDOW, dtype=np.int64)
        for tried in (self._free(1)[:64], anywhere[self.check[anywhere] < 0]):
            for shift in shifts:
                tried = tried[self.check[np.minimum(tried + shift, self._end)] < 0]
                if not len(tried):
                    break
            else:
                return int(tried[0])
        return self._end

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every depth, the sequences that reach it and the node each is at."""
        at = np.zeros(len(self.lengths), dtype=np.int64)
        active, depth = np.arange(len(at)), 0
        while len(active):
            yield active, at[active]
            active = active[self.lengths[active] > depth]
            node = self.base[at[active]] + self.codes[self.starts[active] + depth]
            if (self.check[node] != at[active]).any():
                raise AssertionError("a sequence leaves the trie")
            at[active] = node
            depth += 1


def _shard_nodes(shard: pa.Table) -> pa.RecordBatch:
    """Nodes of one shard of sorted conversations. Those it shares carry their name and sums without shared nodes below."""
    turns = shard["turns"].combine_chunks()
    lengths = pc.list_value_length(turns).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    flat = turns.flatten()
    # Turn ids follow the first appearance by depth, which keeps those of siblings close together.
    by_depth = np.argsort(np.arange(len(flat)) - np.repeat(starts, lengths), kind="stable")
    encoded = flat.take(pa.array(by_depth)).dictionary_encode()
    codes = np.empty(len(flat), dtype=np.int64)
    codes[by_depth] = encoded.indices.to_numpy()
    words = np.array([int.from_bytes(turn[16:]) for turn in encoded.dictionary.to_pylist()], dtype=np.int64)
    trie = DoubleArray(codes, starts, lengths)

    size = len(trie.check)
    convs, saved, children, leaves, cost = (np.zeros(size, dtype=np.int64) for _ in range(5))
    conv = np.full(size, np.iinfo(np.int64).max)
    end = np.full(size, -1)
    names: dict[int, str] = {}
    counts, ids = shard["n"].to_numpy(), shard["conv_id"].to_numpy()
    levels = []
    for depth, (rows, at) in enumerate(trie.walk()):
        new = np.flatnonzero(np.diff(at, prepend=-1))
        nodes = at[new]
        levels.append(nodes)
        convs[nodes] = np.add.reduceat(counts[rows], new)
        conv[nodes] = np.minimum.reduceat(ids[rows], new)
        if depth:
            cost[nodes] = words[codes[starts[rows[new]] + depth - 1]]
        ended = lengths[rows] == depth
        end[at[ended]] = rows[ended]
        for row in (0, len(lengths) - 1):
            if lengths[row] >= depth:
                node = int(at[np.searchsorted(rows, row)])
                last = flat[int(starts[row]) + depth - 1].as_py() if depth else b""
                names[node] = sha256(names[int(trie.check[node])].encode() + last).hexdigest()[:32] if depth else ""

    shared = np.zeros(size, dtype=bool)
    shared[list(names)] = True
    for nodes in reversed(levels):
        nodes = nodes[~shared[nodes]]
        leaves[nodes] += children[nodes] == 0
        saved[nodes] += (convs[nodes] - 1) * cost[nodes]
        for total, add in ((children, 1), (leaves, leaves[nodes]), (saved, saved[nodes])):
            np.add.at(total, trie.check[nodes], add)

    nodes = np.concatenate(levels)
    depths = np.repeat(np.arange(len(levels)), [len(level) for level in levels])
    parent = trie.check[nodes]
    apart = (parent < 0) | shared[parent]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(conv[nodes]),
            pa.array(depths),
            pa.array(conv[parent], mask=apart),
            *(pa.array(total[nodes]) for total in (convs, children, leaves, saved)),
            shard["ends_sha256"].combine_chunks().take(pa.array(end[nodes], mask=end[nodes] < 0)),
            pa.array(cost[nodes]),
            pa.array([names.get(node) for node in nodes.tolist()], pa.string()),
            pa.array([names.get(node) for node in parent.tolist()], pa.string()),
        ],
        [*(field.split()[0] for field in _NODE.split(", ")), "words", "node", "parent"],
    )


def _merge_shared(nodes: DataFrame) -> DataFrame:
    """The nodes that shards share, each with its whole subtree. There are two paths for each shard, so one task holds them."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("depth", "words", "parent", "ends_sha256")]
    merged = nodes.where("node IS NOT NULL").groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums, *same)

    def finish(batches):
        known = {row["node"]: row for batch in batches for row in batch.to_pylist()}
        for row in sorted(known.values(), key=lambda row: -row["depth"]):
            row["n_leaves"] += row["n_children"] == 0
            row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
            above = known.get(row["parent"])
            if above:
                above["n_children"] += 1
                above["n_leaves"] += row["n_leaves"]
                above["saved_tokens"] += row["saved_tokens"]
                row["parent_conv_id"] = above["conv_id"]
        if known:
            schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in [*_NODE.split(", "), "node string"]])
            yield pa.RecordBatch.from_pylist(list(known.values()), schema)

    return merged.repartition(1).mapInArrow(finish, f"{_NODE}, node string")


def _turn_key(role: Column, text: Column) -> Column:
    """What identifies a turn, in 24 bytes: a digest of role and text, and the number of words of the text."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.unhex(F.concat(digest, F.lpad(F.hex(words), 16, "0")))


def _distinct_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each distinct sequence of turns with the number of its conversations, their smallest id and the digest of their ids."""
    keyed = turns.select("conv_id", F.struct("turn", _turn_key(turns["role"], turns["text"]).alias("key")).alias("turn"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.select("conv_id", F.lit(None).cast(keyed.schema["turn"].dataType).alias("turn")))
    whole = keyed.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["key"].alias("turns"))
    whole = whole.withColumn("sequence", F.md5(F.array_join(F.transform("turns", F.hex), ""))).checkpoint()

    def digest(batches):
        name, count, first, hashed = None, 0, None, None
        for batch in batches:
            rows = []
            sequence, ids = batch.column(0), batch.column(1).to_pylist()
            codes = sequence.dictionary_encode().indices.to_numpy()
            edges = np.append(np.flatnonzero(np.diff(codes, prepend=-1)), len(ids)).tolist()
            for lo, hi in zip(edges, edges[1:]):
                if sequence[lo].as_py() != name:
                    if name is not None:
                        rows.append((name, count, first, hashed.hexdigest()))
                    name, count, first, hashed = sequence[lo].as_py(), 0, ids[lo], sha256()
                hashed.update((("," if count else "") + ",".join(map(str, ids[lo:hi]))).encode())
                count += hi - lo
            yield batch_of(rows)
        if name is not None:
            yield batch_of([(name, count, first, hashed.hexdigest())])

    def batch_of(rows):
        columns = zip(*rows) if rows else ((), (), (), ())
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["sequence", "n", "conv_id", "ends_sha256"])

    # A digest needs its ids in one task, in order, but they pass through it one batch at a time.
    ids = whole.select("sequence", "conv_id").repartition(shuffle_partitions(turns.sparkSession), "sequence")
    ends = ids.sortWithinPartitions("sequence", "conv_id").mapInArrow(digest, "sequence string, n long, conv_id long, ends_sha256 string")
    return whole.groupBy("sequence").agg(F.first("turns").alias("turns")).join(ends, "sequence").drop("sequence")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct beginning of a conversation, from the empty one on.

    ``turns`` needs ``conv_id, turn, role, text``, all but the last two numbers; ``conversations`` may name further ids, so that
    conversations without turns count too. Turns are ordered by number, null first, and equal numbers by content; a null
    role or text is empty. Rows without ``conv_id`` and other columns are ignored. No conversations give no rows.

    A node's ``conv_id`` is its smallest member's, that is, of the ``n_convs`` conversations that begin with it; ``depth`` counts
    its turns and ``parent_conv_id`` is its parent's ``conv_id``, null for the root. ``n_children`` counts the nodes one turn longer, ``n_leaves`` the childless
    nodes of its subtree, itself included. ``saved_tokens`` are the words of last turns that members after the first need not
    process again, over the subtree. ``ends_sha256`` is the digest of the ids, in order and joined by commas, of the
    conversations that end here. A conversation is held in one row, at 24 bytes for each turn.
    """
    distinct = _distinct_conversations(turns, conversations).checkpoint()
    total = distinct.agg(F.sum(F.size("turns"))).first()[0] or 0
    shards = max(shuffle_partitions(turns.sparkSession), total // shard_turns)

    def build(batches):
        rows = [batch for batch in batches if len(batch)]
        if rows:
            yield _shard_nodes(pa.Table.from_batches(rows))

    in_order = distinct.repartitionByRange(shards, "turns").sortWithinPartitions("turns")
    nodes = in_order.mapInArrow(build, f"{_NODE}, words long, node string, parent string").checkpoint()
    shared = broadcast_if_small(_merge_shared(nodes))
    columns = [field.split()[0] for field in _NODE.split(", ")]
    own = nodes.where("node IS NULL")
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above_id"))
    below = own.where("parent IS NOT NULL").join(above, "parent").withColumn("parent_conv_id", F.col("above_id"))
    found = own.where("parent IS NULL").select(columns).union(below.select(columns)).union(shared.select(columns))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_CONVERSATION)))
