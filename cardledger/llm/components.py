"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    self-links do not matter, and rows with a null end link nothing. Returns
    ``node, component`` for every node with a link to another node.

    Each pass hangs every node below the smallest node seen so far in its
    neighbourhood, first for larger neighbours, then for smaller ones, so paths
    shrink geometrically and no node's neighbours are ever gathered in a row.
    The link table is checkpointed after each pass, which bounds the lineage and
    lets a pass restart after lost executors.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
        .checkpoint()
    )
    state = _state(edges)
    while state[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select("node", F.col("root").alias("component"))


def _state(edges: DataFrame) -> tuple[int, int]:
    """Row count and order-free checksum: equal before and after a pass when nothing moved."""
    mixed = F.pmod(F.xxhash64("node", "root"), F.lit(2**40))
    row = edges.agg(F.count("*").alias("n"), F.coalesce(F.sum(mixed), F.lit(0)).alias("mix")).first()
    return row["n"], row["mix"]


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("root", "node")).toDF("hub", "other")
    smallest = both.groupBy("hub").agg(F.least("hub", F.min("other")).alias("least"))
    return (
        both.where("other > hub")
        .join(smallest, "hub")
        .select(F.col("other").alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(smallest, "node").where("root > least").select("root", "least")
    return moved.union(smallest.select("node", "least")).toDF("node", "root").distinct()
