"""Near copies among made-up vectors against brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from loglens.llm import lattice_dedup
from loglens.llm.lattice_dedup import nearest_points, similar_vectors


def test_nearest_point_is_the_nearest_of_the_lattice():
    rng = np.random.default_rng(1)
    x = rng.uniform(-1, 1, (200, 8))
    near = [p for p in itertools.product([-1, 0, 1], repeat=8) if sum(p) % 2 == 0]
    half = [p for p in itertools.product([-1.5, -0.5, 0.5, 1.5], repeat=8) if sum(v + .5 for v in p) % 2 == 0]
    points = np.array(near + half)
    best = np.array([((points - row) ** 2).sum(1).min() for row in x])
    found = nearest_points(x, 1)[:, 0] / 2
    assert np.allclose(((x - found) ** 2).sum(1), best)


def test_links_of_a_large_group_form_a_forest():
    rng = np.random.default_rng(5)
    p, q = np.nonzero(np.triu(np.ones((300, 300), bool), 1))
    p, q = np.append(p, [301, 302, 301]), np.append(q, [302, 303, 303])
    order = rng.permutation(len(p))
    group = np.arange(305)
    found = [len(lattice_dedup._forest(group, p[part], q[part])) for part in np.array_split(order, 7)]
    assert sum(found) == 299 + 2
    assert group.tolist() == [0] * 300 + [300, 301, 301, 301, 304]


@pytest.mark.parametrize("block", [4000, 5])
def test_links_like_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lattice_dedup, "CELL_BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 64))
    vectors = [c + rng.normal(size=64) * rng.choice([0.03, 0.1, 0.14]) for c in centres for _ in range(12)]
    vectors += [vectors[5]] * 4 + [vectors[6] * 3]
    labels = [int(rng.integers(0, 3)) for _ in vectors]
    rows = [(i, v.tolist(), k, 1) for i, (v, k) in enumerate(zip(vectors, labels))]
    n = len(rows)
    odd = [(n, None, 1, 1), (n + 1, [0.0] * 64, 1, 1), (n + 2, [float("nan")] + [1.0] * 63, 1, 1),
           (n + 3, [None] + [1.0] * 63, 1, 1), (n + 4, vectors[5].tolist(), None, 1), (n + 5, [1.0], 1, None)]
    found = {r.id: (r.n_links, r.component) for r in similar_vectors(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<double>, label int, node int")).collect()}
    assert all(found[r[0]] == (0, r[0]) for r in odd)
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.98) & (np.array(labels)[:, None] == labels) & ~np.eye(n, dtype=bool)
    counts = np.array([found[i][0] for i in range(n)])
    assert (counts <= links.sum(1)).all() and counts.sum() >= 0.97 * links.sum()
    assert all(found[i] == found[5] for i in range(n - 5, n - 1) if labels[i] == labels[5])


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
