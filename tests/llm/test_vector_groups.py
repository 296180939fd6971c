"""Groups of similar vectors against all cosines."""

from __future__ import annotations

import numpy as np

from roadlens.llm import vector_groups
from roadlens.llm.vector_groups import similar_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, comp string"


def slow_groups(ids, vectors, labels, threshold=0.98):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= threshold) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    least = ids.copy()
    while True:
        lower = np.minimum(least, np.where(near, least[None, :], least.max()).min(axis=1))
        if (lower == least).all():
            return near.sum(axis=1), least
        least = lower


def _near_copies(random, centre, count, cosine):
    """``count`` vectors at the given cosine from ``centre``."""
    aside = random.standard_normal((count, len(centre)))
    aside -= np.outer(aside @ centre, centre) / (centre @ centre)
    aside *= np.linalg.norm(centre) / np.linalg.norm(aside, axis=1, keepdims=True)
    return cosine * centre + np.sqrt(1 - cosine**2) * aside


def _table(spark, vectors, labels):
    rows = [(i, [float(x) for x in v], int(label), "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows, SCHEMA)


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "BLOCK", 64)  # large groups fall into blocks
    random = np.random.default_rng(1)
    parts = [random.standard_normal((300, 64))]
    for centre, count, cosine in zip(random.standard_normal((40, 64)), [2] * 30 + [20] * 9 + [250], [0.9999, 0.997, 0.993, 0.97] * 10):
        parts.append(_near_copies(random, centre, count, cosine))
    parts.append(np.repeat(parts[0][:3], 70, axis=0))  # equal vectors
    vectors = random.permutation(np.concatenate(parts)).astype(np.float32).astype(float)
    labels = random.integers(0, 2, len(vectors))
    links, least = slow_groups(np.arange(len(vectors)), vectors, labels)
    found = {row.vec_id: row for row in similar_vectors(_table(spark, vectors, labels)).collect()}
    assert len(found) == len(vectors) and links.sum() > 5000
    assert [found[i].n_links for i in range(len(vectors))] == links.tolist()
    assert [found[i].component_id for i in range(len(vectors))] == least.tolist()


def test_links_at_the_threshold_are_found(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((1000, 64))
    partners = np.concatenate([_near_copies(random, centre, 1, 0.9801) for centre in centres])
    vectors = np.concatenate([centres, partners])
    found = similar_vectors(_table(spark, vectors, np.zeros(2000)))
    assert found.where("n_links = 1").count() >= 0.97 * 2000
    assert found.where("n_links > 1").count() == 0


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 2.0, 3.0], 0), (2, [2.0, 4.0, 6.0], 0), (2, [1.0, 2.0, 3.0], 0), (3, [1.0, 2.0, 3.0], 1),
        (4, [1.0, 2.0, 3.0], None), (5, None, 0), (6, [], 0), (7, [0.0, 0.0, 0.0], 0), (8, [1.0, None, 3.0], 0),
        (9, [nan, 2.0, 3.0], 0), (10, [inf, 2.0, 3.0], 0), (11, [1.0, 2.0, 3.0, 0.0], 0), (None, [1.0, 2.0, 3.0], 0),
        (12, [-1.0, -2.0, -3.0], 0), (13, [1e30, 2e30, 3e30], 0),
    ]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    found = sorted((row.vec_id or 0, row.n_links, row.component_id) for row in similar_vectors(vectors).collect())
    linked = [(1, 3, 1), (2, 3, 1), (2, 3, 1), (13, 3, 1)]
    alone = [(i, 0, i) for i in (3, 4, 5, 6, 7, 8, 9, 10, 11, 12)]
    assert found == sorted([(0, 0, None), *linked, *alone])
    assert similar_vectors(vectors.where("vec_id = -1")).count() == 0
    assert similar_vectors(vectors.where("vec_id = 7")).collect()[0].component_id == 7
