"""Clusters of vectors around centroids, in exact integers, with a table of pivot distances.

Every vector is measured once against a few fixed pivots, and these
distances are stored beside it.  In each round the centroids are measured
against the same pivots.  By the triangle inequality, a vector and a centroid
are at least as far apart as their distances to any one pivot differ, so most
centroids are ruled out by comparing stored numbers.  Only those that remain
are measured exactly, in whole numbers, so results never depend on the order
of rows or on the number of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root
from quarry.sources.tables import scan_table

COMPONENTS, SCALE = 64, 64
CENTROIDS, ROUNDS = 16, 3
PIVOTS = 12
# Larger whole numbers could make a squared distance overflow 64 bits.
LARGEST = 2**27
# A bound must exceed the best distance by this share to rule a centroid out, as square roots are rounded.
SLACK = 1e-9


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to ``point``."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def spread_pivots(points: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` of ``points``, each the one with the largest sum of distances to those before it."""
    chosen, total = [0], np.zeros(len(points))
    while len(chosen) < min(count, len(points)):
        total += np.sqrt(squared(points, points[chosen[-1]]))
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return points[chosen]


def nearest_centroids(vectors: np.ndarray, pivot_distances: np.ndarray, pivots: np.ndarray,
                      centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of each vector's nearest centroid (the smaller one of equals), its squared distance,
    and how many distances were measured."""
    table = np.sqrt(np.stack([squared(pivots, c) for c in centroids]))
    least = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(least, np.abs(pivot_distances[:, p, None] - table[:, p]), out=least)
    first = least.argmin(1)
    apart = vectors - centroids[first]
    best, cluster, measured = np.einsum("ij,ij->i", apart, apart), first.copy(), len(vectors)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((least[:, c] * (1 - SLACK) <= np.sqrt(best)) & (first != c))
        exact = squared(vectors[rows], centroid)
        nearer = (exact < best[rows]) | ((exact == best[rows]) & (c < cluster[rows]))
        best[rows[nearer]], cluster[rows[nearer]] = exact[nearer], c
        measured += len(rows)
    return cluster, best, measured


def _matrix(column: pd.Series, width: int = COMPONENTS) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.empty((0, width), np.int64)


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS) -> DataFrame:
    """Nearest of ``count`` centroids for each vector, after ``rounds`` of moving the centroids to their vectors' mean.

    Each component x counts as the whole number floor(64 * x).  The first
    centroids are the vectors with the smallest SHA-256 of ``1:<vec_id>``.
    Means are rounded down; a centroid without vectors stays where it is.
    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` (digest of the centroid's numbers, joined by commas).

    Only vectors with exactly 64 components, none missing or non-finite, take
    part.  Repeated rows count as often as they occur; rows that share an id
    compete for the first centroids by their components, and rows without id
    come last there.  With fewer vectors than ``count`` there are as many
    centroids as vectors.  Components of 2,097,152 and more would overflow a
    distance and raise an error.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    sound = (f"size(embedding) = {COMPONENTS} and "
             "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    # Ids travel as text: pandas would turn a batch's whole numbers into floats beside a missing one.
    kept = vectors.where(sound).select(F.col("vec_id").cast("string").alias("vec_id"), whole.alias("numbers"))
    mark = F.sha2(F.concat(F.lit("1:"), "vec_id"), 256)
    start = kept.orderBy(mark.asc_nulls_last(), "numbers").limit(count).collect()
    if not start:
        start = [(None, [0] * COMPONENTS)]
    centroids = np.array([r[1] for r in start], np.int64)
    pivots = spread_pivots(centroids)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers = _matrix(batch["numbers"])
            if len(numbers) and not -LARGEST <= numbers.min() <= numbers.max() <= LARGEST:
                raise ValueError(f"a vector has a component beyond {LARGEST // SCALE}; distances would overflow")
            table = np.sqrt(np.stack([squared(numbers, p) for p in pivots], 1))
            yield batch.assign(pivot_distances=list(table))

    stored = kept.mapInPandas(measure, "vec_id string, numbers array<long>, pivot_distances array<double>").checkpoint()

    def moved(centroids: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """One row for each cluster that the task has met, whatever the number of its vectors."""
            total, sizes = np.zeros((len(centroids), COMPONENTS), np.int64), np.zeros(len(centroids), np.int64)
            for batch in batches:
                numbers = _matrix(batch["numbers"])
                cluster, _, _ = nearest_centroids(numbers, _matrix(batch["pivot_distances"], len(pivots)), pivots, centroids)
                for c in np.unique(cluster):
                    total[c] += numbers[cluster == c].sum(0)
                sizes += np.bincount(cluster, minlength=len(centroids))
            if len(met := np.flatnonzero(sizes)):
                yield pd.DataFrame({"cluster": met, "n": sizes[met], "total": list(total[met])})

        parts = stored.select("numbers", "pivot_distances").mapInPandas(sums, "cluster int, n long, total array<long>")
        total = F.array(*[F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")) for i in range(COMPONENTS)])
        out = centroids.copy()
        for cluster, n, numbers in parts.groupBy("cluster").agg(F.sum("n"), total).collect():  # a row for each centroid
            out[cluster] = [int(s) // n for s in numbers]
        return out

    for _ in range(rounds):
        centroids = moved(centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cluster, distance, _ = nearest_centroids(_matrix(batch["numbers"]), _matrix(batch["pivot_distances"], len(pivots)), pivots, centroids)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance})

    assigned = stored.mapInPandas(assign, "vec_id string, cluster int, distance long").checkpoint()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame([(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in enumerate(digests)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(facts), "cluster")
            .select(F.col("vec_id").cast("long"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``embeddings`` around 16 centroids."""
    return cluster_vectors(scan_table(spark, sf_dir, "embeddings"))
