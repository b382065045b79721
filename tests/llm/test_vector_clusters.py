"""Clusters of vectors against a plain version that measures every centroid."""

import hashlib
import math

import numpy as np
import pytest

from quarry.llm.vector_clusters import cluster_vectors, nearest_centroids, spread_pivots, squared

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, count=16, rounds=3):
    """Every vector against every centroid, in Python's own whole numbers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:count]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = lambda k: sum(d for _, c, d in found if k in (c, None))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((str(i), k, d, total(k), total(None), digests[k]) for i, k, d in found)


def clustered(spark, rows, **options):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(3)
    return sorted((str(r[0]), *r[1:]) for r in cluster_vectors(table, **options).collect())


def test_clusters_equal_a_full_search(spark):
    rng = np.random.default_rng(1)
    middles = rng.normal(0, 0.4, (9, 64))
    rows = [(i, (middles[i % 9] + rng.normal(0, 0.1, 64)).astype(np.float32).tolist()) for i in range(400)]
    odd = rows[7][1]
    rows += [(2**60 + 1, odd), (2**60 + 3, odd), (None, odd), (7, odd), (7, odd), (7, rows[8][1]), (901, None), (902, []), (903, odd[:63]),
             (904, [*odd, 1.0]), (905, [None, *odd[1:]]), (906, [math.nan, *odd[1:]]), (907, [-math.inf, *odd[1:]]), (908, [0.0] * 64)]
    assert clustered(spark, rows) == plain_clusters(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(5, [0.5] * 64)], [(i, [0.25] * 64) for i in range(30)]])
def test_few_and_equal_vectors(spark, rows):
    assert clustered(spark, rows) == plain_clusters(rows)


def test_distances_that_would_overflow_are_refused(spark):
    with pytest.raises(Exception, match="would overflow"):
        clustered(spark, [(1, [1e30] * 64), (2, [0.0] * 64)])


def test_pivots_spare_measurements():
    rng = np.random.default_rng(2)
    middles = rng.integers(-500, 500, (16, 64))
    vectors = middles[rng.integers(0, 16, 2000)] + rng.integers(-9, 10, (2000, 64))
    pivots = spread_pivots(middles)
    table = np.sqrt(np.stack([squared(vectors, p) for p in pivots], 1))
    cluster, distance, measured = nearest_centroids(vectors, table, pivots, middles)
    every = np.stack([squared(vectors, c) for c in middles], 1)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert measured < 2 * len(vectors)  # of 16 for each vector
