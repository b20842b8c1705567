"""Embedding operations on small tables made up for the tests, against plain numpy."""

import numpy as np
import pytest

from keyaudit.llm.hard_negatives import mine_hard_negatives, sort_tiles
from keyaudit.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, component string, query string, score string"
ODD = [(None, 0), ([], 1), ([None, 1.0, 0.0, 0.0, 0.0], 1), ([float("nan")] * 5, 2), ([float("inf")] * 5, 2), ([1.0, 2.0], 0)]


def _table(spark, count, seed=1):
    """Vectors in loose groups; every third one is the same, and the last ones can't take part."""
    pick = np.random.default_rng(seed)
    vectors = pick.normal(0, 0.4, (count, 5)) + np.repeat(np.eye(5), -(-count // 5), axis=0)[:count]
    vectors[::3] = vectors[0]
    rows = [(k, v.tolist(), int(pick.integers(3)), "", "", "") for k, v in enumerate(vectors)]
    odd = [(count + k, v, label, "", "", "") for k, (v, label) in enumerate(ODD)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    return table, np.array([r.embedding for r in table.limit(count).collect()], float), [r[2] for r in rows]


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_matches_numpy(spark, count_copies):
    table, vectors, _ = _table(spark, 60)
    grid = np.floor(64 * vectors).astype(int) + 1_000_000
    fitted = grid if count_copies else np.unique(grid, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    wanted = ((n * grid - sums) / n @ directions / np.sqrt(variances))[:, ::-1][:, :3]
    rows = whiten(table, components=3, count_copies=count_copies).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in range(60) for c in (1, 2, 3)]
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(wanted).ravel())
    assert [r.deviation for r in rows[::3]] == ((n * grid - sums) ** 2).sum(axis=1).tolist()
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9
    assert np.allclose([r.explained for r in rows[:3]], variances[::-1][:3] / variances.sum())


def test_whitening_without_variance_gives_no_rows(spark):
    table, _, _ = _table(spark, 4)
    assert whiten(table.limit(0)).count() == whiten(table.where("vec_id % 3 = 0")).count() == 0
    assert {r.component for r in whiten(table.where("vec_id < 2")).collect()} == {1}


def test_whitening_leaves_inexact_deviations_empty(spark):
    table = spark.createDataFrame([(1, [4e13, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert {r.deviation for r in whiten(table).collect()} == {None}


@pytest.mark.parametrize("sizes", [{}, {"leaf_rows": 4, "tile_rows": 30, "block_rows": 7}])
def test_hard_negatives_match_brute_force(spark, sizes):
    table, vectors, labels = _table(spark, 200)
    grid, ids, labels = np.floor(256 * vectors).astype(int), np.arange(200), np.array(labels)
    wanted = set()
    for anchor in ids[::10]:
        scores = grid @ grid[anchor]
        order = np.lexsort((ids, -scores))
        others = order[labels[order] != labels[anchor]]
        for positive in [k for k in order if labels[k] == labels[anchor] and k != anchor][:2]:
            top = scores[positive]
            fitting = others[(100 * scores[others] >= 30 * top) & (100 * scores[others] <= 90 * top)][:3]
            wanted |= {(anchor, positive, rank, k, top, scores[k]) for rank, k in enumerate(fitting, 1)}
    rows = mine_hard_negatives(table, anchor_every=10, positives=2, negatives=3, **sizes).collect()
    assert len(rows) == len(wanted) > 50 and {tuple(r) for r in rows} == wanted


def test_hard_negatives_of_few_rows(spark):
    table, _, _ = _table(spark, 6)
    assert mine_hard_negatives(table.limit(0)).count() == 0
    assert mine_hard_negatives(table.where("vec_id = 0")).count() == 0
    copies = table.where("vec_id < 3").union(table.where("vec_id = 0"))
    assert all(r.positive_id != r.anchor_id for r in mine_hard_negatives(copies).collect())


def test_tiles_hold_every_row_once():
    vectors = np.random.default_rng(2).integers(0, 3, (1000, 4))
    leaves = list(sort_tiles(vectors, np.arange(1000), [2, 0, 1], 30))
    assert sorted(np.concatenate(leaves)) == list(range(1000)) and max(map(len, leaves)) <= 30
