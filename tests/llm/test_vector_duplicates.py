"""Groups of near vectors against all pairs."""

from __future__ import annotations

import numpy as np

from peoplestar.llm import vector_duplicates
from peoplestar.llm.vector_duplicates import Grid, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def all_pairs(rows: list[tuple], least: float) -> dict:
    rows = [(i, np.array(v, np.float32).astype(float), label) for i, v, label, _ in rows]
    vectors = np.array([v / np.linalg.norm(v) for _, v, _ in rows])
    labels = np.array([label for *_, label in rows])
    near = (vectors @ vectors.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    group = np.array([i for i, *_ in rows])
    while True:
        least_met = np.minimum(group, np.where(near, group, group.max()).min(1))
        if (least_met == group).all():
            return {i: (int(n), int(g)) for (i, *_), n, g in zip(rows, near.sum(1), group, strict=True)}
        group = least_met


def made(count: int, size: int, noise: float) -> list[tuple]:
    """Made-up vectors around ``count`` centres, in two labels that share centres."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(count, 16))
    return [(i, (centres[i % count] + noise * rng.normal(size=16)).tolist(), i % 2, "x") for i in range(count * size)]


def found(spark, rows: list[tuple]) -> dict:
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) and all(r.kept == (r.component_id == r.vec_id) for r in got)
    return {r.vec_id: (r.n_links, r.component_id) for r in got}


def test_equals_all_pairs_over_many_cells_and_parts(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CELL_ROWS", 20)
    monkeypatch.setattr(vector_duplicates, "PART_ROWS", 16)
    rows = made(41, 30, 0.15)
    expected = all_pairs(rows, 0.93)
    got = found(spark, rows)
    missed = 1 - sum(n for n, _ in got.values()) / sum(n for n, _ in expected.values())
    assert 0 <= missed < 0.002
    assert sum(got[i][1] != expected[i][1] for i in got) <= 2


def test_copies_and_unusable_vectors(spark):
    # made-up vectors: copies, the same one under another label, and some that can't be compared
    one = [0.5] * 16
    rows = [(i, one, 1, "") for i in range(50)] + [(60, one, 2, ""), (61, one, None, ""), (62, None, 1, ""), (63, [0.0] * 16, 1, ""),
            (64, [float("nan")] * 16, 1, ""), (65, [float("inf"), *one[1:]], 1, ""), (66, [1.0], 1, ""), (67, [1e-30] * 16, 1, "")]
    got = found(spark, rows)
    assert all(got[i] == (50, 0) for i in [*range(50), 67])
    assert all(got[i] == (0, i) for i in range(60, 67))


def test_empty_table(spark):
    assert found(spark, []) == {}
    assert found(spark, [(1, None, None, None)]) == {1: (0, 1)}


def test_visits_go_by_distance_until_the_recall_is_reached():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    grid = Grid(vectors, 12, 0.93, 0.99)
    row, cell = grid.visits(vectors[:200])
    first, second = grid.distances(vectors[:200])
    total = (first[:, :, None] + second[:, None, :]).reshape(200, -1)
    expected = total <= total.min(1, keepdims=True) + grid.reach
    visited = np.zeros_like(expected)
    visited[row, cell] = True
    assert len(row) == visited.sum() and (visited == expected).mean() > 0.9999
    assert visited.mean() < 0.5
