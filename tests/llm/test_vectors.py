"""Vector operators against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from forgelens.llm import vector_dedup, vector_search
from forgelens.llm.vector_dedup import lattice_points, linked_vectors
from forgelens.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links int, root string, copies int"
ODD = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None] * 8, 1), (904, [float("inf")] * 16, 1),
       (905, [1.0] * 16, None), (None, [1.0] * 16, 1), (906, [1.0] * 3, 1), (907, [], 1)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 0, "", 1) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def clustered():
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(12, 16))
    points = centres[draw.integers(12, size=300)] + 0.08 * draw.normal(size=(300, 16))
    points[250:] = points[:50] * 2  # same direction, other length
    points[240:250] = points[0]
    return points.astype(np.float32)


def test_lattice_points_are_in_e8_and_nearest():
    x = np.random.default_rng(1).normal(size=(500, 8)) * 2
    points = lattice_points(x)
    whole = (points % 2 == 0).all(axis=2) | (points % 2 != 0).all(axis=2)
    assert whole.all() and ((points.sum(axis=2) // 2) % 2 == 0).all()
    distance = ((points / 2 - x[:, None]) ** 2).sum(axis=2)
    assert (distance[:, 0] <= 1 + 1e-9).all() and (np.diff(distance, axis=1) >= 0).all()


@pytest.mark.parametrize("crowd", [1000, 7])
def test_links_equal_brute_force(spark, clustered, crowd, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CROWD", crowd)
    labels = np.arange(300) % 2
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(clustered, labels))]
    found = {r.vec_id: r for r in linked_vectors(frame(spark, rows + ODD)).collect()}
    unit = clustered.astype(float) / np.linalg.norm(clustered.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    root = np.arange(300)
    for _ in range(300):
        root = np.minimum(root, np.where(near, root[None, :], 300).min(axis=1))
    assert [found[i].n_links for i in range(300)] == near.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(300)] == root.tolist()
    assert all(found[i].kept == (root[i] == i) for i in range(300))
    assert all(found[r[0]].n_links == 0 for r in ODD) and len(found) == 300 + len(ODD)


def test_search_equals_brute_force(spark, clustered):
    rows = [(i, v.tolist(), 0) for i, v in enumerate(clustered)] + ODD
    vectors = frame(spark, rows)
    found = {}
    for r in nearest_vectors(vectors, vectors.filter("vec_id % 10 = 0"), k=15).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    x = clustered.astype(float)
    ids, points = np.r_[np.arange(300), 905], np.r_[x, np.ones((1, 16))]
    for query in range(0, 300, 10):
        scores = np.einsum("ij,ij->i", np.broadcast_to(points[query], points.shape), points)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:15]
        assert [v for v, _ in found[query]] == ids[best].tolist()
        assert np.allclose([s for _, s in found[query]], scores[best], rtol=1e-12)
    assert 900 not in found


def test_small_and_empty_tables(spark):
    none = frame(spark, [])
    assert linked_vectors(none).count() == 0 == nearest_vectors(none, none).count()
    pair = frame(spark, [(1, [1.0, 0.0], 3), (1, [1.0, 0.0], 3), (2, [1.0, 0.1], 3)])
    assert [(r.vec_id, r.n_links, r.component_id) for r in linked_vectors(pair).orderBy("vec_id").collect()] == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert [tuple(r)[:3] for r in nearest_vectors(pair, pair.filter("vec_id = 1"), k=5).collect()] == [(1, 1, 2)]


@pytest.mark.parametrize("values", [(0, 1), (-1, 0, 1, 2)])
@pytest.mark.parametrize("size", [700, 200])
def test_ties_go_to_the_smaller_id_in_every_shard(spark, values, size, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", size)
    points = np.random.default_rng(6).choice(values, size=(1200, 12))
    points[:, 0] = 1
    vectors = frame(spark, [(i, v.astype(float).tolist(), 0) for i, v in enumerate(points)])
    found = {}
    for r in nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), k=20).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scores = points @ points.T
    for query in range(0, 1200, 20):
        best = [i for i in np.lexsort((np.arange(1200), -scores[query])) if i != query][:20]
        assert found[query] == [(i, scores[query, i]) for i in best]


def test_a_smaller_factor_trades_recall(spark):
    centres = np.random.default_rng(7).normal(size=(40, 8))
    points = np.repeat(centres, 60, axis=0) + 0.2 * np.random.default_rng(8).normal(size=(2400, 8))
    vectors = frame(spark, [(i, v.tolist(), 0) for i, v in enumerate(points)])
    lists = [{(r.query_id, r.vec_id) for r in nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), 20, f).collect()} for f in (1.0, 0.8, 0.0)]
    recall = [len(found & lists[0]) / len(lists[0]) for found in lists]
    assert recall[0] == 1 > recall[2] and recall[1] >= recall[2] > 0.2
