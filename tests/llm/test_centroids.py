"""Clusters of integer vectors against a plain k-means in whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from strata.llm import centroids


def plain_nearest(vector, centers):
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centers))


def plain_clusters(rows, clusters, rounds, seed):
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    digest = lambda i: hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()
    centers = [v for _, v in sorted((digest(i), v) for i, v in rows)[:clusters]]
    for _ in range(rounds):
        of = [plain_nearest(v, centers)[1] for _, v in rows]
        groups = [[v for (_, v), c in zip(rows, of) if c == k] for k in range(len(centers))]
        centers = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centers)]
    return [(i, *plain_nearest(v, centers)[::-1]) for i, v in rows], centers


@pytest.mark.parametrize("k", [1, 2, 7, 40])
def test_nearest_of_many_ties(k):
    rng = np.random.default_rng(k)
    for spread in (2, 50):
        v, c = rng.integers(-spread, spread, (300, 3)), rng.integers(-spread, spread, (k, 3))
        number, distance = centroids.nearest(v, c)
        assert list(zip(distance.tolist(), number.tolist())) == [plain_nearest(x, c.tolist()) for x in v.tolist()]


@pytest.fixture(scope="module")
def rows():
    """Two groups, copies, a repeated and a missing id, and vectors that don't count."""
    rng = np.random.default_rng(1)
    good = [(i, (rng.normal(i % 2, 0.2, 64)).tolist()) for i in range(60)]
    good += [(3, good[5][1]), (None, good[7][1]), (None, [-0.0004] * 64)] + [(100 + i, good[0][1]) for i in range(20)]
    bad = [(200, None), (201, [0.0] * 63), (202, [0.0] * 63 + [None]), (203, [0.0] * 63 + [math.nan]), (204, [0.0] * 63 + [-math.inf]), (205, [])]
    return good, bad


def test_clusters(spark, rows):
    good, bad = rows
    table = spark.createDataFrame([(i, v, 7) for i, v in good + bad], "vec_id long, embedding array<double>, cluster int").repartition(3)
    placed, centers = centroids.clustered(centroids.integer_vectors(table), clusters=5, rounds=4, seed=9)
    expected, expected_centers = plain_clusters(good, 5, 4, 9)
    assert centers.tolist() == expected_centers
    assert sorted(map(tuple, placed.collect()), key=str) == sorted(expected, key=str)
    assert centroids.clustered(centroids.integer_vectors(table.limit(0)))[0].count() == 0


def test_report(spark, rows, tmp_path):
    spark.createDataFrame(rows[0] + rows[1], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    placed, centers = plain_clusters(rows[0], 8, 10, 3)
    per = [sum(d for _, c, d in placed if c == k) for k in range(len(centers))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    expected = [(i, c, d, per[c], sum(per), digests[c]) for i, c, d in placed]
    assert sorted(map(tuple, centroids.vector_clusters(spark, str(tmp_path)).collect()), key=str) == sorted(expected, key=str)
