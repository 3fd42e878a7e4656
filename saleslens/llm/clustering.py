"""Cluster vectors around centroids by k-means over a vector-approximation file.

Every component is a whole number, and every dimension is cut into a few cells.
A vector is stored with the cells it lies in, a few bits each. For a centroid,
a table holds the least and the greatest squared difference to each cell;
adding them up over the dimensions bounds its distance to any vector. Only
where the bounds of several centroids overlap are the vector's own components
read, and only those centroids are compared.

All arithmetic is exact, so bounds, ties and centroids don't depend on how the
vectors are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.tables import read_table, stored

LIMIT = 1 << 27       # larger components are cut to this, so that squared distances fit in 64 bits
SLICE = 1 << 12       # vectors compared at a time
BITS = 5


class Cells(NamedTuple):
    """``edges[d]`` are the inner borders of dimension d; ``low`` and ``high`` its cells' least and greatest values."""
    edges: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def numbers(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, "right") for e, v in zip(self.edges, vectors.T)], axis=1).astype(np.uint8)

    def bounds(self, centroids: np.ndarray) -> np.ndarray:
        """For each dimension and cell, the least squared differences to all centroids, then the greatest."""
        below = self.low[:, :, None] - centroids.T[:, None, :]
        above = centroids.T[:, None, :] - self.high[:, :, None]
        least = np.maximum(np.maximum(below, above), 0)
        greatest = np.maximum(np.abs(below), np.abs(above))
        return np.concatenate([least * least, greatest * greatest], axis=2)


def whole_vectors(table: DataFrame, dimensions: int, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: components times ``scale``, rounded down.

    Vectors that are null, hold a null, NaN or infinity, or have another
    number of components are left out. Repeated rows stay.
    """
    usable = ((F.size("embedding") == dimensions)
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))))
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-float(LIMIT)), F.least(
        F.lit(float(LIMIT)), x.cast("double") * scale))).cast("int"))
    return table.where(F.coalesce(usable, F.lit(False))).select("vec_id", scaled.alias("vector"))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def fit_cells(vectors: DataFrame, dimensions: int, bits: int = BITS) -> Cells:
    """Cells of equal width around each dimension's mean, 2.5 deviations to either side; the outer ones reach to its ends."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(0), dimensions).astype(np.float64)
            if len(v):
                columns = [np.arange(dimensions), v.min(axis=0), v.max(axis=0), v.sum(axis=0), (v * v).sum(axis=0),
                           np.full(dimensions, len(v))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 0 else pa.float64())
                                                  for i, c in enumerate(columns)], ["d", "lo", "hi", "s", "q", "n"])

    rows = (vectors.select("vector").mapInArrow(measure, "d int, lo double, hi double, s double, q double, n double")
            .groupBy("d").agg(F.min("lo"), F.max("hi"), F.sum("s"), F.sum("q"), F.sum("n"))
            .orderBy("d").collect())  # one row for each dimension
    _, least, greatest, total, squares, count = np.array(rows, np.float64).T
    mean = total / count
    spread = np.sqrt(np.maximum(squares / count - mean * mean, 0))
    inner = mean[:, None] + spread[:, None] * np.linspace(-2.5, 2.5, 2 ** bits - 1)
    edges = np.ceil(np.clip(inner, least[:, None], greatest[:, None])).astype(np.int64)
    return Cells(edges, np.c_[least.astype(np.int64), edges], np.c_[edges - 1, greatest.astype(np.int64)])


def pack(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Cell numbers of each row as ``bits`` bits each."""
    return np.packbits(np.unpackbits(numbers[:, :, None], axis=2)[:, :, 8 - bits:].reshape(len(numbers), -1), axis=1)


def unpack(packed: np.ndarray, dimensions: int, bits: int) -> np.ndarray:
    flags = np.unpackbits(packed, axis=1)[:, :dimensions * bits].reshape(-1, dimensions, bits)
    return flags @ (1 << np.arange(bits)[::-1]).astype(np.uint8)


def approximated(vectors: DataFrame, cells: Cells, bits: int = BITS) -> DataFrame:
    """Add ``cells`` to ``vectors``: the cell of every component, packed."""
    known = vectors.sparkSession.sparkContext.broadcast(cells)

    @F.arrow_udf("binary")
    def approximate(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = known.value
        for column in columns:
            packed = pack(own.numbers(_matrix(column, len(own.edges))), bits)
            yield pa.array([row.tobytes() for row in packed], pa.binary())

    return vectors.withColumn("cells", approximate("vector"))


class Search:
    """Finds the nearest of some centroids, the first one among ties."""

    def __init__(self, cells: Cells, centroids: np.ndarray, bits: int):
        self.centroids, self.bits = centroids, bits
        bounds = cells.bounds(centroids)
        # Half the memory traffic where the sums fit.
        self.bounds = bounds.astype(np.int32) if bounds.max(axis=(1, 2)).sum() < 2**31 else bounds
        self.compared = 0     # distances calculated from full vectors

    def nearest(self, packed: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        count, dimensions = self.centroids.shape
        found = np.empty(len(packed), np.int32)
        for at in range(0, len(packed), SLICE):
            part = slice(at, at + SLICE)
            numbers = unpack(packed[part], dimensions, self.bits)
            bounds = np.zeros((len(numbers), 2 * count), self.bounds.dtype)
            for table, own in zip(self.bounds, numbers.T):
                bounds += table[own]
            open_ = bounds[:, :count] <= bounds[:, count:].min(axis=1, keepdims=True)
            own = open_.argmax(axis=1)
            rows, rivals = np.nonzero(open_ & (open_.sum(axis=1, keepdims=True) > 1))
            if len(rows):
                self.compared += len(rows)
                distance = distances(vectors[part][rows], self.centroids[rivals])
                order = np.lexsort((rivals, distance, rows))
                first = order[np.r_[True, np.diff(rows[order]) > 0]]
                own[rows[first]] = rivals[first]
            found[part] = own
        return found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a.astype(np.int64) - b
    return np.einsum("ij,ij->i", gap, gap)


def _batches(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch that has rows, with its vectors and their nearest centroids."""
    dimensions = search.centroids.shape[1]
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column("vector"), dimensions)
            packed = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(len(vectors), -1)
            yield batch, vectors, search.nearest(packed, vectors)


def moved_centroids(table: DataFrame, cells: Cells, centroids: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Assign every vector, then replace each centroid that has any by their mean, rounded down."""
    known = table.sparkSession.sparkContext.broadcast((cells, centroids))
    count, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, dimensions + 1), np.int64)
        for _, vectors, nearest in _batches(batches, Search(*known.value, bits)):
            order = np.argsort(nearest, kind="stable")
            clusters, first = np.unique(nearest[order], return_index=True)
            total[clusters, :-1] += np.add.reduceat(vectors[order].astype(np.int64), first)
            total[clusters, -1] += np.diff(np.r_[first, len(order)])
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster, pa.int32()), pa.array(place, pa.int32()),
                                          pa.array(total[cluster, place])], ["cluster", "place", "total"])

    # At most centroids x (dimensions + 1) rows from a task, and as many in all.
    rows = (table.select("vector", "cells").mapInArrow(add, "cluster int, place int, total long")
            .groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect())
    total = np.zeros((count, dimensions + 1), np.int64)
    for row in rows:
        total[row.cluster, row.place] = row.total
    size = total[:, -1:]
    return np.where(size > 0, total[:, :-1] // np.maximum(size, 1), centroids)


def assigned(table: DataFrame, cells: Cells, centroids: np.ndarray, bits: int = BITS) -> DataFrame:
    """``vec_id``, its ``cluster`` and the squared ``distance`` to that centroid."""
    known = table.sparkSession.sparkContext.broadcast((cells, centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors, nearest in _batches(batches, Search(*known.value, bits)):
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest), pa.array(
                distances(vectors, known.value[1][nearest]))], ["vec_id", "cluster", "distance"])

    kind = table.select("vec_id").schema.fields[0].dataType.simpleString()
    return table.select("vec_id", "vector", "cells").mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; equal ids stand in the order of their vectors."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.vector for r in vectors.orderBy(digest, "vector").limit(clusters).collect()], np.int64)


def cluster_vectors(table: DataFrame, dimensions: int = 64, clusters: int = 40, rounds: int = 5,
                    seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Assign the vectors of ``table`` (``vec_id, embedding``) after ``rounds`` moves of the centroids.

    Returns ``vec_id, cluster, distance`` of every vector that
    ``whole_vectors`` keeps, and the centroids. With fewer vectors than
    ``clusters`` there are fewer centroids; without any, no rows.
    """
    vectors = stored(whole_vectors(table, dimensions), "whole-vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    cells = fit_cells(vectors, dimensions)
    file = stored(approximated(vectors, cells), "vector-cells")
    for _ in range(rounds):
        centroids = moved_centroids(file, cells, centroids)
    return assigned(file, cells, centroids), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, with its distance, the inertia and a digest of the centroid."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    found = stored(found, "clusters")
    digests = spark.createDataFrame([(i, sha256(",".join(map(str, c)).encode()).hexdigest())
                                     for i, c in enumerate(centroids.tolist())], "cluster int, centroid_sha256 string")
    # One row for each centroid.
    inertia = (found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
               .join(digests, "cluster")
               .crossJoin(F.broadcast(found.agg(F.sum("distance").alias("inertia")))))
    return (found.join(F.broadcast(inertia), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
