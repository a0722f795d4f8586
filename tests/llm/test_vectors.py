"""Links and groups against all pairs."""

import numpy as np
import pytest

from cardledger.llm import vectors
from cardledger.llm.components import connected_components


def all_pairs(ids, units, threshold=0.95):
    near = units @ units.T >= threshold
    np.fill_diagonal(near, False)
    group = np.array(ids)
    while True:
        new = np.minimum(group, np.where(near, group[None], group.max()).min(axis=1))
        if (new == group).all():
            return {i: (int(n), int(g)) for i, n, g in zip(ids, near.sum(axis=1), group)}
        group = new


@pytest.mark.parametrize("cell_size, block_size", [(2_000, 4_000), (60, 50)])
def test_all_links_are_found(spark, monkeypatch, cell_size, block_size):
    monkeypatch.setattr(vectors, "CELL_SIZE", cell_size)
    monkeypatch.setattr(vectors, "BLOCK_SIZE", block_size)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 64))
    near = np.repeat(base[:40], 6, axis=0) + rng.normal(scale=0.18, size=(240, 64))
    values = np.concatenate([base, near, base[:10], np.repeat(base[:1], 30, axis=0)]).astype(np.float32)
    rng.shuffle(values)
    ids = list(range(5, 5 + len(values)))
    rows = [(i, v.tolist(), 1) for i, v in zip(ids, values)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.link_vectors(frame).collect()}
    exact = values.astype(np.float64)
    assert found == all_pairs(ids, exact / np.linalg.norm(exact, axis=1, keepdims=True))


def test_links_across_borders_in_few_dimensions(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_SIZE", 60)
    angles = np.random.default_rng(5).uniform(0, 2 * np.pi, 300)
    values = np.zeros((300, 64), dtype=np.float32)
    values[:, 0], values[:, 1] = np.cos(angles), np.sin(angles)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.link_vectors(frame).collect()}
    exact = values.astype(np.float64)
    assert found == all_pairs(list(range(300)), exact / np.linalg.norm(exact, axis=1, keepdims=True))


def test_odd_rows(spark):
    rows = [
        (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]),
        (7, [1.0, 2.0]), (8, [2.0, 4.0]), (9, [1.0, 2.0, 0.0]), (None, [1.0, 2.0]), (7, [1.0, 2.0]),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vectors.link_vectors(frame).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        **{i: (0, i, True) for i in (1, 2, 3, 4, 5, 6, 9)}, 7: (2, 7, True), 8: (2, 7, False), None: (0, None, True),
    }
    assert vectors.link_vectors(frame.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(7, 7), (None, 3), (260, 259)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {k: v for k, v in found.items() if k != v} == {
        **dict.fromkeys(range(101, 161), 100), **dict.fromkeys(range(201, 261), 200)
    }
