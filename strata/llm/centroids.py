"""K-means over integer vectors, exact to the last digit.

The nearest centroid is found by the threshold algorithm: each dimension has its
sorted list of centroid values, walked outward from the vector's own value. A
centroid not met so far is at least as far away as the next value of every list
together, so the walk stops once the sum of those squared distances exceeds the
best exact one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import drop_work_table, write_work_table

#: With components up to this size, squared distances of 64 dimensions fit 64 bits.
LARGEST = 1 << 27
AT_ONCE = 4096
_FAR = np.int64(1 << 30)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones the first."""
    n, k = len(vectors), len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    # Both ends of each list are closed by a value that is never the nearer one.
    dims = np.arange(centroids.shape[1])
    high = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in dims], axis=1) if n else np.zeros(vectors.shape, np.int64)
    low = high - 1
    seen = np.zeros((n, k), bool)
    best, number = np.full(n, np.iinfo(np.int64).max), np.zeros(n, np.int64)
    left = np.arange(n)
    while len(left):
        v, up, down = vectors[left], high[left], low[left]
        above = np.where(up < k, lists[np.minimum(up, k - 1), dims] - v, _FAR)
        below = np.where(down >= 0, v - lists[np.maximum(down, 0), dims], _FAR)
        # The frontier: no unseen centroid is nearer than this in any dimension.
        gap = np.minimum(above, below)
        open_ones = (gap < _FAR).all(axis=1) & ((gap * gap).sum(axis=1) <= best[left])
        left, v, up, down = left[open_ones], v[open_ones], up[open_ones], down[open_ones]
        upward = above[open_ones] <= below[open_ones]
        met = np.where(upward, order[np.minimum(up, k - 1), dims], order[np.maximum(down, 0), dims])
        high[left], low[left] = up + upward, down - ~upward
        for c in range(k):
            new = np.flatnonzero((met == c).any(axis=1) & ~seen[left, c])
            rows = left[new]
            seen[rows, c] = True
            distance = ((v[new] - centroids[c]) ** 2).sum(axis=1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (c < number[rows]))
            best[rows[closer]], number[rows[closer]] = distance[closer], c
    return number, best


def integer_vectors(vectors: DataFrame, dimensions: int = 64, scale: int = 1024) -> DataFrame:
    """``vec_id, cells``: the usable vectors, each component being ``floor(scale * x)``.

    Vectors that are null, of another length, or with a null or non-finite
    component are left out. A component beyond ``LARGEST`` is an error, as its
    distances would not fit 64 bits.
    """
    usable = f"size(embedding) = {dimensions} AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    scaled = f"transform(embedding, x -> floor({scale} * double(x)))"
    checked = f"transform({scaled}, c -> if(abs(c) <= {LARGEST}, c, raise_error('vector component too large')))"
    return vectors.where(usable).select("vec_id", F.expr(checked).alias("cells"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for b in batches:
        for at in range(0, len(b), AT_ONCE):
            part = b.slice(at, AT_ONCE)
            cells = part.column(1).flatten().to_numpy()
            yield part.column(0), cells.reshape(len(part), -1)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts vectors.
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, v in _matrices(batches):
            number, _ = nearest(v, centroids)
            np.add.at(total[:, :-1], number, v)
            total[:, -1] += np.bincount(number, minlength=len(centroids))
        cluster, cell = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(cell), pa.array(total[cluster, cell])], ["cluster", "cell", "total"])

    parts = vectors.select("vec_id", "cells").mapInArrow(run, "cluster long, cell long, total long")
    sums = parts.groupBy("cluster", "cell").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    total = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for cluster, cell, value in sums.collect():  # a row for each component of each centroid
        total[cluster, cell] = int(value)
    return np.array([[x // t[-1] for x in t[:-1]] if t[-1] else c for c, t in zip(centroids.tolist(), total)], np.int64)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of ``seed:vec_id``, in that order; a null id counts as empty."""
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r["cells"] for r in vectors.orderBy(chance, "cells").limit(clusters).collect()], np.int64)


def clustered(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of each row of :func:`integer_vectors`, and the final centroids.

    Rows with equal or null ids are vectors like any other. With fewer vectors
    than ``clusters``, each is a centroid; with none there are no centroids.
    ``distance`` is squared.
    """
    stored, path = write_work_table(vectors.select("vec_id", "cells"), "vectors")
    centroids = first_centroids(stored, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, moved(stored, centroids)
        if (before == centroids).all():
            break  # further rounds would change nothing

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, v in _matrices(batches):
            number, distance = nearest(v, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = stored.schema["vec_id"].dataType.simpleString()
    placed, _ = write_work_table(stored.mapInArrow(run, f"vec_id {kind}, cluster int, distance long"), "clusters")
    drop_work_table(vectors.sparkSession, path)
    return placed, centroids


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector's cluster with the inertia of that cluster and of all, and a digest of its centroid."""
    placed, centroids = clustered(integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = placed.agg(F.sum("distance").alias("inertia"))
    # One row for each centroid.
    about = named.join(inertia, "cluster").crossJoin(total)
    return placed.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
