"""Clustering against a plain loop over Python integers, with ties, odd vectors and empty input."""

from __future__ import annotations

import hashlib
import random
from math import floor

import numpy as np
import pytest

from tessera.llm.centroids import CentroidLists, cluster_vectors, whole_vectors, with_inertia

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(vectors: list[tuple[int, list[int]]], k: int, rounds: int, seed: int):
    """The same definition, vector by vector."""
    by_hash = sorted(vectors, key=lambda v: hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest())
    centroids = [v for _, v in by_hash[:k]]

    def assign(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        of = [assign(v)[1] for _, v in vectors]
        for n in range(len(centroids)):
            own = [v for (_, v), c in zip(vectors, of) if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    return {i: assign(v)[::-1] for i, v in vectors}, centroids


@pytest.mark.parametrize("spread", [1, 3, 1000])
@pytest.mark.parametrize("k,size", [(1, 3), (8, 4), (40, 6)])
def test_walk_finds_the_nearest(k, size, spread):
    rng = np.random.default_rng(k * spread)
    centroids, vectors = rng.integers(-spread, spread + 1, (k, size)), rng.integers(-spread, spread + 1, (500, size))
    every = ((vectors[:, None] - centroids) ** 2).sum(2)
    nearest, distance = CentroidLists(centroids).nearest(vectors)
    assert (nearest == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_clusters_equal_a_plain_loop(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1, 0, 2]) + rng.random() / 4 for _ in range(4)], "x") for i in range(300)]
    rows = [(i, np.float32(v).tolist(), c) for i, v, c in rows]
    odd = [(1000, None, "x"), (1001, [1.0] * 3, "x"), (1002, [1.0, None, 0.0, 0.0], "x"), (1003, [float("nan")] * 4, "x"),
           (1004, [float("inf")] * 4, "x"), (1005, [], None)]
    found = cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), k=6, rounds=4, size=4, seed=3)
    expected, centroids = plain_clusters([(i, [floor(1024 * x) for x in v]) for i, v, _ in rows], 6, 4, 3)
    result = with_inertia(found).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in result} == expected
    assert found.centroids.tolist() == centroids
    assert {r["inertia"] for r in result} == {sum(d for _, d in expected.values())}
    for r in result:
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])


def test_few_repeated_and_huge_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 0.5], "x"), (1, [0.5, 0.5], "x"), (None, [3e38, -3e38], "x")], SCHEMA)
    found = cluster_vectors(few, k=8, rounds=2, size=2)
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in found.assigned.collect()) == [(0, 0), (1, 0), (1, 0)]
    none = cluster_vectors(few.limit(0), k=8, rounds=2, size=2)
    assert with_inertia(none).columns == ["cluster", "vec_id", "distance", "cluster_inertia", "inertia", "centroid"]
    assert with_inertia(none).count() == 0
    assert whole_vectors(few, 3, 1024).count() == 0
