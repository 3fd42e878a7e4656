import random
from hashlib import sha256

import numpy as np
import pytest

from saleslens.llm.clustering import (BITS, Search, cluster_vectors, clustered_embeddings, fit_cells, pack, unpack,
                                      whole_vectors)
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, label string"


def brute_force(vectors, ids, clusters, rounds, seed=2):
    """k-means that compares every vector with every centroid."""
    order = sorted(range(len(ids)), key=lambda i: (sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), vectors[i].tolist()))
    centroids = vectors[order[:clusters]]
    for turn in range(rounds + 1):
        gaps = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = gaps.argmin(axis=1)
        if turn == rounds:
            return nearest, gaps.min(axis=1), centroids
        centroids = np.array([vectors[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else own
                              for c, own in enumerate(centroids)])


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_matches_comparing_all_centroids(spark, folder):
    table = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet")
    rows = whole_vectors(table, 64).collect()
    vectors, ids = np.array([r.vector for r in rows], np.int64), [r.vec_id for r in rows]
    nearest, distance, centroids = brute_force(vectors, ids, 40, 5)
    found = clustered_embeddings(spark, data_dir(folder)).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == sorted(
        zip(ids, nearest.tolist(), distance.tolist()))
    for r in found:
        assert r.inertia == distance.sum() and r.cluster_inertia == distance[nearest == r.cluster].sum()
        assert r.centroid_sha256 == sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_most_vectors_are_settled_by_their_cells(spark):
    vectors = whole_vectors(spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet"), 64)
    own = np.array([r.vector for r in vectors.collect()], np.int64)
    cells = fit_cells(vectors, 64)
    search = Search(cells, own[:40], BITS)
    nearest = search.nearest(pack(cells.numbers(own), BITS), own)
    assert (nearest == ((own[:, None] - own[:40]) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert search.compared < 0.25 * len(own) * 40


def test_cells_round_trip():
    numbers = np.random.default_rng(1).integers(0, 2 ** BITS, (50, 13)).astype(np.uint8)
    packed = pack(numbers, BITS)
    assert packed.shape[1] == -(-13 * BITS // 8) and (unpack(packed, 13, BITS) == numbers).all()


def test_odd_vectors(spark):
    rng = random.Random(3)
    good = [(i, [rng.choice([0.0, 0.25, -0.5, 3e30]) for _ in range(4)], None) for i in range(60)] * 2
    bad = [(100, None, ""), (101, [], ""), (102, [1.0, None, 0.0, 0.0], ""), (103, [float("nan"), 0.0, 0.0, 0.0], ""),
           (104, [float("-inf"), 0.0, 0.0, 0.0], ""), (105, [1.0] * 5, "")]
    table = spark.createDataFrame(good + bad, SCHEMA)
    rows = whole_vectors(table, 4).collect()
    vectors, ids = np.array([r.vector for r in rows], np.int64), [r.vec_id for r in rows]
    assert sorted(ids) == sorted(i for i, _, _ in good)
    nearest, distance, _ = brute_force(vectors, ids, 9, 3)
    found, _ = cluster_vectors(table, dimensions=4, clusters=9, rounds=3)
    assert sorted(map(tuple, found.collect())) == sorted(zip(ids, nearest.tolist(), distance.tolist()))


def test_few_or_no_vectors(spark):
    found, centroids = cluster_vectors(spark.createDataFrame([(1, [0.5, 1.0], ""), (None, [0.0, 0.0], "")], SCHEMA), 2)
    assert len(centroids) == 2 and {r.distance for r in found.collect()} == {0}
    found, centroids = cluster_vectors(spark.createDataFrame([(1, None, "")], SCHEMA), 2)
    assert len(centroids) == 0 and found.columns == ["vec_id", "cluster", "distance"] and found.count() == 0
