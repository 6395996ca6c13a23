"""Nearest centroids and their rounds against a plain comparison of all with all."""

import hashlib
import os

import numpy as np
import pytest

from vigil.llm import centroids
from vigil.llm.centroids import Centroids


def plain(vectors: dict[int, list[int]], clusters: int, rounds: int) -> dict:
    ids, rows = list(vectors), np.array(list(vectors.values()))
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:clusters]
    middle = rows[first]
    for _ in range(rounds + 1):
        distance = np.square(rows[:, None] - middle[None]).sum(2)
        who, last = distance.argmin(1), middle
        middle = np.array([rows[who == c].sum(0) // (who == c).sum() if (who == c).any() else middle[c] for c in range(len(middle))])
    least = distance.min(1)
    return {i: (int(c), int(d), int(least[who == c].sum()), int(least.sum()), last[c].tolist()) for i, c, d in zip(ids, who, least)}


@pytest.mark.parametrize("k, d, largest", [(1, 3, 5), (16, 64, 2), (16, 64, 40), (40, 2, 6), (7, 5, centroids.LARGEST)])
def test_walked_lists_find_the_nearest_and_the_first_of_equals(k, d, largest):
    rng = np.random.default_rng(k)
    middle, vectors = rng.integers(-largest, largest, (k, d)), rng.integers(-largest, largest, (1500, d))
    distance = np.square(vectors[:, None] - middle[None]).sum(2)
    who, least = Centroids(middle).nearest(vectors)
    assert (who == distance.argmin(1)).all() and (least == distance.min(1)).all()


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_all_rounds_over_a_table(spark, request, folder):
    table = spark.read.parquet(os.path.join(request.getfixturevalue(folder), "embeddings.parquet"))
    whole = {r.vec_id: np.floor(64 * np.array(r.embedding, float)).astype(int).tolist() for r in table.collect() if r.embedding is not None}
    found = centroids.clustered(table.withColumn("values", table.vec_id).repartition(5)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == plain(whole, 16, 3)


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.01]), (2, [0.5, -0.01]), (3, None), (4, [1.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [1e300, -1e300])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    big = centroids.LARGEST
    found = {r.vec_id: tuple(r)[1:] for r in centroids.clustered(table, clusters=2, dimensions=2).collect()}
    assert found == plain({1: [32, -1], 2: [32, -1], 8: [big, -big]}, 2, 3)
    assert found[1] == found[2] and found[8][0] != found[1][0]
    assert centroids.clustered(table.where("vec_id = 3"), dimensions=2).count() == 0
