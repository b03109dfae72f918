"""Clustering against plain rounds over all distances."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendline.llm import clustering


def _plain(vectors, centroids, rounds):
    for _ in range(rounds):
        near = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([vectors[near == c].sum(axis=0) // max((near == c).sum(), 1) if (near == c).any() else centroids[c]
                              for c in range(len(centroids))])
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1), centroids


@pytest.mark.parametrize("scale", [3, 200, 2**26])
def test_clusters_equal_plain_rounds(spark, scale):
    rng = np.random.default_rng(scale)
    vectors = rng.integers(-scale, scale, (400, 5))
    vectors[10:20] = vectors[0]
    start = np.concatenate([vectors[:6], vectors[:1], [[scale] * 5]])
    rows = spark.createDataFrame([*enumerate(vectors.tolist())], "vec_id long, vector array<long>")
    got, centroids = clustering.cluster(rows, start)
    cluster, distance, want = _plain(vectors, start, 5)
    assert (centroids == want).all()
    assert {tuple(r) for r in got.collect()} == {*zip(range(400), cluster.tolist(), distance.tolist())}


def test_bounds_save_comparisons():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(at, 5, (300, 8)) for at in (0, 100, 200)]).astype(np.int64)
    memory, history, compared = clustering.Memory(900, 3), [vectors[[0, 300, 600]]], []
    for _ in range(4):
        compared.append(memory.assign(vectors, history))
        history.append(np.array([vectors[memory.cluster == c].mean(axis=0) // 1 for c in range(3)], np.int64))
    assert compared == [900, 0, 0, 0]


def test_displacement_is_the_norm_of_all_moves():
    history = [np.array([[0, 0]]), np.array([[3, 4]]), np.array([[0, 1]])]
    assert clustering.displacement(history).ravel().tolist() == [1, pytest.approx(18**0.5), 0]


def test_clusters_of_odd_rows(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (None, [5, 6]), (2, None), (3, []), (4, [1]), (5, [None, 1]), (6, [2**60, 0])]
    vectors = spark.createDataFrame([(*r, 3) for r in rows], "vec_id long, vector array<long>, cluster int")
    start = clustering.first_centroids(vectors.where(F.size("vector") == 2).where("vector[0] IS NOT NULL"), 40, 2)
    assert len(start) == 3
    got = clustering.cluster(vectors, start)[0].collect()
    assert sorted(r.vec_id or 0 for r in got) == [0, 1, 1, 6]
    assert clustering.cluster(vectors.limit(0), start)[0].count() == 0
