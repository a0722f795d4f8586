"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Each distinct vector is compared with all vectors of its own cell. Vectors near the border
of a cell with a smaller number visit it as guests and are compared with those at home there, so
a link across a border is found once. Cells are compared in blocks of
bounded size, however many vectors fall into one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.components import connected_components

THRESHOLD = 0.95
# The cells are fitted on about this many vectors, chosen by a hash of their ids.
SAMPLE = 20_000
CELL_SIZE = 2_000
MAX_CELLS = 4_096
BLOCK_SIZE = 4_000


def fit_cells(sample: np.ndarray, cells: int, passes: int = 10) -> np.ndarray:
    """Unit centroids of spherical k-means over unit vectors."""
    rng = np.random.default_rng(0)
    centroids = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(passes):
        home = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centroids)
    return centroids


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat /= np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _visit_cells(classes: DataFrame, centroids: np.ndarray, threshold: float) -> DataFrame:
    """One row for every cell a vector belongs to or visits."""
    apart = np.linalg.norm(centroids[:, None] - centroids[None], axis=2) if len(centroids) <= 512 else None
    # The sine of the widest angle between linked vectors: none farther from a border has a link across it.
    reach = np.sqrt(1 - threshold**2)

    def visit(batches):
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                part = batch.slice(start, 1_000)
                near = _unit_rows(part.column("embedding")) @ centroids.T
                home = near.argmax(axis=1)
                gap = near[np.arange(len(near)), home][:, None] - near
                between = apart[home] if apart is not None else np.sqrt(np.maximum(0, 2 - 2 * centroids[home] @ centroids.T))
                visited = (gap <= reach * between) & (np.arange(near.shape[1]) < home[:, None])
                visited[np.arange(len(near)), home] = True
                row, cell = np.nonzero(visited)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(cell, pa.int64()), pa.array(home[row] == cell)],
                    ["first_id", "copies", "embedding", "cell", "at_home"],
                )

    return classes.select("first_id", "copies", "embedding").mapInArrow(
        visit, "first_id long, copies long, embedding array<float>, cell long, at_home boolean"
    )


def _compare(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links of one pair of blocks; each row's count, and the smallest id it is connected to."""
        table = table.combine_chunks()
        ids, copies, block = (table[c].to_numpy() for c in ("first_id", "copies", "block"))
        units = _unit_rows(table["embedding"].combine_chunks())
        one_block = table["low"][0].as_py() == table["high"][0].as_py()
        left = np.arange(len(ids)) if one_block else np.nonzero(block == table["low"][0].as_py())[0]
        right = left if one_block else np.nonzero(block != table["low"][0].as_py())[0]
        links = np.zeros(len(ids), dtype=np.int64)
        root = ids.copy()
        for start in range(0, len(left), 256):
            rows = left[start : start + 256]
            near = units[rows] @ units[right].T >= threshold
            near &= ids[rows][:, None] != ids[right][None]
            links[rows] += near @ copies[right]
            if not one_block:
                links[right] += copies[rows] @ near
            for i in np.nonzero(near.any(axis=1))[0]:
                joined = np.unique(root[np.append(right[near[i]], rows[i])])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
        told = (links > 0) | (root != ids)
        return pa.table({"vec": ids[told], "links": links[told], "root": root[told]})

    return compare


def _links_of_length(classes: DataFrame, count: int, threshold: float) -> DataFrame:
    share = int(min(1.0, SAMPLE / count) * (1 << 30))
    sample = classes.where(F.pmod(F.xxhash64("first_id"), F.lit(1 << 30)) <= share).select("embedding").toArrow()
    cells = min(MAX_CELLS, -(-count // CELL_SIZE))
    if cells == 1 or not len(sample):
        length = classes.select(F.size("embedding")).first()[0]
        centroids = np.eye(1, length)
    else:
        centroids = fit_cells(_unit_rows(sample["embedding"].combine_chunks()), cells)
    visits = _visit_cells(classes, centroids, threshold).checkpoint()
    # At most MAX_CELLS rows. Blocks of those at home come first, then the guests' blocks.
    home = F.col("at_home").cast("int")
    blocks = visits.groupBy("cell").agg(
        F.ceil(F.sum(home) / BLOCK_SIZE).alias("homes"), F.ceil(F.sum(1 - home) / BLOCK_SIZE).alias("guests")
    )
    pairs = (
        visits.join(F.broadcast(blocks), "cell")
        .withColumn("block", F.expr("IF(at_home, pmod(xxhash64(first_id), homes), homes + pmod(xxhash64(first_id), guests))"))
        .withColumn("other", F.explode(F.expr("sequence(0L, IF(at_home, homes + guests, homes) - 1)")))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    return pairs.groupBy("cell", "low", "high").applyInArrow(_compare(threshold), "vec long, links long, root long")


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Near-duplicate links and groups over all vectors.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of float); other
    columns are ignored. Returns one row per vector: ``vec_id, n_links`` (other
    vectors at a cosine of ``threshold`` or more), ``component_id`` (the smallest
    id reachable over links) and ``kept`` (true for one vector of each group).

    Vectors that are null, empty or zero, or hold a null or non-finite component, link
    with nothing, nor do vectors of different lengths or without an id. Equal
    vectors are compared once and counted as often as they occur.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", value.cast("array<float>").alias("embedding"))
    classes = (
        rows.where(usable)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .checkpoint()
    )
    found = None
    for row in classes.groupBy(F.size("embedding").alias("length")).count().collect():
        same = classes.where(F.size("embedding") == row["length"])
        part = _links_of_length(same, row["count"], threshold)
        found = part if found is None else found.union(part)
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if found is None:
        return alone.withColumn("kept", F.lit(True))
    found = found.checkpoint()
    groups = connected_components(found.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec").agg(F.sum("links").alias("links"))
    known = (
        classes.join(counts, classes["first_id"] == counts["vec"], "left")
        .join(groups, classes["first_id"] == groups["node"], "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    linked = rows.where(usable).join(known, "embedding").select("vec_id", "n_links", "component_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
