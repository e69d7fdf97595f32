"""Clusters against plain integer arithmetic, on vectors made up for the test."""

import hashlib
import math
import random

import numpy as np
import pytest

from harrow.llm.centroid_clusters import cluster_vectors, nearest_centroids, vantage_tree


def expected(rows, n_clusters, rounds, size):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:n_clusters]
    centroids = [v for _, v in first]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))
                for _, v in kept]

    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            members = [v for (_, v), (_, m) in zip(kept, near, strict=True) if m == n]
            if members:
                centroids[n] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    near = assign()
    inertia = {n: sum(d for d, m in near if m == n) for n in range(len(centroids))}
    return {(i, n, d, inertia[n], sum(inertia.values()),
             hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
            for (i, _), (d, n) in zip(kept, near, strict=True)}


@pytest.mark.parametrize("n_rows, n_clusters", [(300, 12), (5, 12), (1, 1)])
def test_clusters_equal_plain_arithmetic(spark, n_rows, n_clusters):
    draw = random.Random(n_rows)
    # Coarse values give many equal distances and equal vectors.
    rows = [(i, [draw.randint(-3, 3) / 256 for _ in range(4)]) for i in range(n_rows)]
    rows += [(1000, None), (1001, [0.1, None, 0.2, 0.3]), (1002, [0.1] * 3), (1003, [float("nan")] * 4),
             (1004, [float("inf"), 0.0, 0.0, 0.0]), (1005, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    found = cluster_vectors(table, n_clusters, rounds=3, size=4)
    assert {tuple(r) for r in found.collect()} == expected(rows, n_clusters, 3, 4)


def test_tree_search_finds_the_first_of_the_nearest():
    draw = np.random.default_rng(3)
    centroids = draw.integers(-4, 4, (60, 3))
    vectors = draw.integers(-6, 6, (2000, 3))
    number, square = nearest_centroids(vectors, centroids, vantage_tree(centroids))
    squares = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (number == squares.argmin(axis=1)).all()
    assert (square == squares.min(axis=1)).all()


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert cluster_vectors(table, 40, 5, 64).count() == 0
    assert cluster_vectors(table.limit(0), 40, 5, 64).count() == 0
