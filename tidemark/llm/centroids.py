"""Centroid clustering with exact integer vectors and few distance computations.

Each vector keeps a lower bound on its distance to every centroid but its own.
When centroids move, the bound is loosened by no more than the move can bring any
vector of its cluster closer.  A cluster lies in a sphere around its old centroid;
seen in the plane through that centre and the moved centroid's two places, the
sphere spans an angle, and the cosine of the direction in it that gains most
limits the gain.  That is less than the whole drift, and nothing for a centroid
that moves away.  A vector nearer to its own centroid than its bound stays where
it is; all others are compared with every centroid.

Vectors are scaled and floored to integers, so distances and means are exact and
results don't depend on how rows are dealt.  Spark stores the vectors with their
bounds once a round; only sums and centroids, ``k`` of each, reach the driver.

Defined cases: vectors of another length, with null or non-finite components, or
with components beyond ``LARGEST`` after scaling are left out; null ids and
repeated rows are clustered like others; fewer vectors than ``k`` give fewer
centroids and an empty table gives no row; further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir

# Squared distances of larger components can leave the range of a long.
LARGEST = 1 << 26
_STATE = "vec_id long, vector array<int>, cluster int, distance long, bound double, compared boolean"


class Clusters(NamedTuple):
    """``rows``: ``vec_id, cluster, distance`` (squared), and whether the last round
    ``compared`` the vector with all centroids."""

    rows: DataFrame
    centroids: list[list[int]]


def integer_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id, vector``: whole numbers of ``1 / scale``, rounded down."""
    value = lambda x: F.floor(x.cast("double") * scale)
    sound = lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False))  # NaN exceeds every number
    # the size is tested first, so that other rows have no components to scale
    kept = F.when(F.size("embedding") == size, F.when(F.forall("embedding", sound), F.transform("embedding", value)))
    return vectors.select(F.col("vec_id").cast("long"), kept.cast("array<int>").alias("vector")).where("vector IS NOT NULL")


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """``k`` vectors drawn by the hash of seed and id; a null id comes last."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r.vector for r in vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()]


def bound_loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much closer any other centroid's move can come to a vector of its sphere.

    With ``m`` midway between a centroid's places ``p`` and ``q``, a vector ``x`` gains
    ``|x - p| - |x - q| <= |p - q| * cos(angle between x - m and q - p)``.
    """
    k, out = len(old), np.zeros(len(old))
    for i in range(k):
        for j in range(k):
            drift = float(np.linalg.norm(new[j] - old[j]))
            if i == j or drift == 0:
                continue
            to_centre = old[i] - (old[j] + new[j]) / 2
            away, gain = float(np.linalg.norm(to_centre)), drift
            if away > radius[i]:
                angle = math.acos(max(-1.0, min(1.0, float(to_centre @ (new[j] - old[j])) / (away * drift))))
                gain = drift * max(0.0, math.cos(max(0.0, angle - math.asin(radius[i] / away))))
            out[i] = max(out[i], gain)
    return out * (1 + 1e-9) + 1e-6  # rounding never tightens a bound


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid, its squared distance, and the distance of the next one."""
    squares = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    cluster = squares.argmin(axis=1)  # the smaller number of equals
    rows = np.arange(len(vectors))
    best = squares[rows, cluster]
    squares[rows, cluster] = np.iinfo(np.int64).max
    return cluster, best, np.sqrt(squares.min(axis=1).astype(float))


def _assign(state: DataFrame, centroids: list[list[int]], loosening: np.ndarray | None) -> DataFrame:
    places = np.array(centroids, np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("vector")
            vectors = lists.flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            if loosening is None:
                cluster, distance, bound = nearest(vectors, places)
                compared = np.ones(len(vectors), bool)
            else:
                cluster = batch.column("cluster").to_numpy().astype(np.int64)
                bound = batch.column("bound").to_numpy() - loosening[cluster]
                distance = ((vectors - places[cluster]) ** 2).sum(axis=1)
                compared = np.sqrt(distance.astype(float)) * (1 + 1e-9) >= bound
                if compared.any():
                    cluster[compared], distance[compared], exact = nearest(vectors[compared], places)
                    bound = bound.copy()
                    bound[compared] = exact
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), lists, pa.array(cluster, pa.int32()), pa.array(distance), pa.array(bound),
                 pa.array(compared)], ["vec_id", "vector", "cluster", "distance", "bound", "compared"])

    return state.mapInArrow(assign, _STATE)


def cluster_vectors(spark: SparkSession, vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64,
                    scale: int = 64, seed: int = 1) -> Clusters:
    """Assign vectors to ``k`` centroids, each ``rounds`` times moved to the mean of its vectors.

    The mean is rounded down; a centroid without vectors stays.  ``vectors`` holds
    ``vec_id`` and ``embedding``, of which ``size`` components are expected.
    """
    kept = integer_vectors(vectors, size, scale)
    centroids, folder = first_centroids(kept, k, seed), new_work_dir(spark, "centroids")
    if not centroids:
        return Clusters(spark.createDataFrame([], _STATE).drop("vector", "bound"), [])
    state, loosening = kept, None
    for number in range(rounds + 1):
        _assign(state, centroids, loosening).write.parquet(f"{folder}/{number}")
        state = spark.read.parquet(f"{folder}/{number}")
        if number == rounds:
            break
        sums = state.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"), F.max("distance").alias("far"),
            F.array(*[F.sum(F.col("vector")[i]) for i in range(size)]).alias("sums")).collect()
        old, radius = np.array(centroids, float), np.zeros(len(centroids))
        centroids = list(centroids)
        for row in sums:
            radius[row.cluster] = math.sqrt(row.far) * (1 + 1e-9)
            centroids[row.cluster] = [s // row.n for s in row.sums]
        loosening = bound_loosening(old, np.array(centroids, float), radius)
    return Clusters(state.select("vec_id", "cluster", "distance", "compared"), centroids)
