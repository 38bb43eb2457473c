"""Clusters of vectors against a comparison with every centroid."""

import hashlib
import math
import random

import numpy as np

from visitlens.llm import centroids


def test_nearest_agrees_with_all_distances():
    r = np.random.default_rng(4)
    for dims, count in ((1, 5), (3, 16), (64, 16), (2, 1)):
        middle, own = r.integers(-9, 9, (count, dims)), r.integers(-12, 12, (300, dims))
        exact = np.square(own[:, None] - middle).sum(axis=2)
        cluster, distance = centroids.nearest(own, middle)
        assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_clusters_and_odd_vectors(spark):
    r = random.Random(5)
    rows = [(i, [r.gauss(i % 5, 0.4) for _ in range(4)]) for i in range(300)]
    rows += [(300, rows[7][1]), (301, None), (302, [1.0]), (303, [1.0, None, 0.0, 0.0]), (304, [math.nan] * 4), (305, [math.inf] * 4), (306, [1e30] * 4), (307, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = {row.vec_id: row for row in centroids.cluster_vectors(vectors, clusters=6, rounds=3, dims=4).collect()}
    own = {i: [min(max(math.floor(64 * x), -2**26), 2**26) for x in v] for i, v in rows if i <= 300 or i == 306}
    middle = [own[i] for i in sorted(own, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:6]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: min(range(6), key=lambda c: (far(v, middle[c]), c)) for i, v in own.items()}
    for _ in range(3):
        of = assign()
        members = [[own[i] for i in own if of[i] == c] for c in range(6)]
        middle = [[sum(x) // len(m) for x in zip(*m)] if m else old for m, old in zip(members, middle)]
    of = assign()
    distance = {i: far(own[i], middle[of[i]]) for i in own}
    assert got.keys() == own.keys()
    for i, row in got.items():
        inertia = sum(distance[j] for j in own if of[j] == of[i])
        assert (row.cluster, row.distance, row.cluster_inertia, row.inertia, row.centroid) == (of[i], distance[i], inertia, sum(distance.values()), middle[of[i]])


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0])], "vec_id long, embedding array<double>")
    assert [r.distance for r in centroids.cluster_vectors(vectors, dims=2).collect()] == [0, 0]
    assert centroids.cluster_vectors(vectors.limit(0), dims=2).collect() == []
