"""Vectors grouped around centroids, each with the one that is exactly nearest.

Every dimension has a list of the centroids in the order of their values.  From
a vector's own value each list is walked outwards, nearest value first, and the
centroids met on the way are compared in full.  Once the distances at which the
lists stand add up to more than the best full one, no centroid left out can
be nearer or as near, and the walk ends, as it does when none is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.scratch import stored

#: Larger components count as this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
#: Vectors whose lists are walked together.
BLOCK = 512
_FAR = 1 << 30


class Centroids:
    """Some centroids of whole numbers, and their order in every dimension."""

    def __init__(self, values: np.ndarray):
        self.values = values
        edge = np.full((1, values.shape[1]), _FAR)
        order = np.argsort(values, axis=0, kind="stable")
        nobody = np.zeros_like(edge)
        self.order = np.concatenate((nobody, order, nobody)).T.copy()
        self.sorted = np.concatenate((-edge, np.take_along_axis(values, order, 0), edge)).T.copy()

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smallest of equals, and the squared distance."""
        found = [self._nearest(vectors[i : i + BLOCK]) for i in range(0, len(vectors), BLOCK)]
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, (k, d) = len(vectors), self.values.shape
        dimension = np.arange(d)
        above = np.empty((n, d), np.int64)
        for j in range(d):
            above[:, j] = np.searchsorted(self.sorted[j], vectors[:, j])
        below = above - 1
        distances = np.full((n, k), np.iinfo(np.int64).max)
        met = np.zeros((n, k), bool)
        row = np.arange(n)
        for _ in range(k):
            own = vectors[row]
            up, down = self.sorted[dimension, above] - own, own - self.sorted[dimension, below]
            upwards = up < down
            reached = np.zeros((len(row), k), bool)
            reached[np.arange(len(row))[:, None], self.order[dimension, np.where(upwards, above, below)]] = True
            at, centroid = np.nonzero(reached & ~met[row])
            distances[row[at], centroid] = np.square(own[at] - self.values[centroid]).sum(1)
            met[row] |= reached
            going = (np.square(np.minimum(up, down)).sum(1) <= distances[row].min(1)) & ~met[row].all(1)
            row = row[going]
            if not len(row):
                break
            above, below = (above + upwards)[going], (below - ~upwards)[going]
        who = distances.argmin(1)
        return who, distances[np.arange(n), who]


def whole_numbers(vectors: DataFrame, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """vec_id and ``values``: floor(scale * x) of each component.

    Vectors with another number of components, or with one that is null or not
    finite, are left out; components beyond LARGEST count as that.  The rows are
    written once, for the rounds that read them.
    """
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bounded = F.transform(embedding, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    kept = vectors.where((F.size(embedding) == dimensions) & finite)
    return stored(kept.select(F.col("vec_id").cast("long"), bounded.alias("values")), "vectors")


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch["values"].flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)


def seeds(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids hash lowest under ``seed``; fewer if there aren't as many."""
    place = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = points.orderBy(place, "values").limit(clusters).collect()
    return np.array([r["values"] for r in first], np.int64).reshape(len(first), len(first[0]["values"]) if first else 0)


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the floor of the mean of its vectors; one without any stays."""
    k, d = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = Centroids(centroids)
        counts, sums = np.zeros(k, np.int64), np.zeros((k, d), np.int64)
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch, d)
                who, _ = lists.nearest(vectors)
                counts += np.bincount(who, minlength=k)
                for c in np.unique(who):
                    sums[c] += vectors[who == c].sum(0)
        yield pa.record_batch({"cluster": pa.array(range(k), pa.int32()), "count": pa.array(counts), "sums": pa.array(sums.tolist(), pa.list_(pa.int64()))})

    def total(x: Column) -> Column:
        return F.sum(x.cast("decimal(20,0)"))

    parts = points.mapInArrow(summed, "cluster int, count long, sums array<long>").where("count > 0")
    after = centroids.copy()
    for r in parts.groupBy("cluster").agg(total(F.col("count")), F.array(*[total(F.col("sums")[j]) for j in range(d)])).collect():
        after[r[0]] = [int(s) // int(r[1]) for s in r[2]]
    return after


def fitted(points: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> np.ndarray:
    """The centroids after some rounds over ``whole_numbers``; none without vectors."""
    centroids = seeds(points, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(points, centroids)
    return centroids


def assigned(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster (number of the nearest centroid, the smallest of equals) and distance (squared)."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = Centroids(centroids)
        for batch in batches:
            if len(batch):
                who, distance = lists.nearest(_matrix(batch, centroids.shape[1]))
                yield pa.record_batch({"vec_id": batch["vec_id"], "cluster": pa.array(who.astype(np.int32)), "distance": pa.array(distance)})

    return points.mapInArrow(assign, "vec_id long, cluster int, distance long")


def clustered(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """One row per whole vector: vec_id, cluster, distance, cluster_inertia, inertia and the cluster's centroid.

    The inertia is the squared distance summed over the cluster, and over all.
    Equal vectors are in one cluster; without vectors there are no rows.
    """
    points = whole_numbers(vectors, dimensions, scale)
    centroids = fitted(points, clusters, rounds, seed)
    rows = stored(assigned(points, centroids), "assigned")
    sums = {r["cluster"]: int(r["s"]) for r in rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("s")).collect()}
    table = [(c, s, sum(sums.values()), centroids[c].tolist()) for c, s in sums.items()]
    about = rows.sparkSession.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return rows.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
