"""Cluster vectors around centroids with a vector approximation file (VA-file).

Every vector is kept twice: whole, and as a row of cells of a few bits per component. For a
centroid, one table per component tells how near and how far a value in each cell can be. Summed
over a row of cells this gives an interval that holds the vector's distance. Where only one
centroid's interval reaches below the ends of all others, it is the nearest; the whole vector is
compared with centroids only where intervals overlap. The result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.storage import stored

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
BITS = 6
#: With components up to this size, distances and sums are exact in 64 bits.
LARGEST = 1 << 26


class Cells:
    """The cells of each component, all equally wide between its least and greatest value."""

    def __init__(self, least: list[int], greatest: list[int], bits: int) -> None:
        low, high = np.array(least, np.int64), np.array(greatest, np.int64)
        self.bits, self.low = bits, low
        self.width = np.maximum((high - low + (1 << bits)) >> bits, 1)
        start = low[:, None] + self.width[:, None] * np.arange(1 << bits)
        self.start, self.stop = np.minimum(start, high[:, None]), np.minimum(start + self.width[:, None] - 1, high[:, None])

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """The cells of each vector, ``bits`` per component, as rows of bytes."""
        cells = ((vectors - self.low) // self.width).astype(np.uint8)
        planes = np.unpackbits(cells[:, :, None], axis=2)[:, :, 8 - self.bits:]
        return np.packbits(planes.reshape(len(vectors), -1), axis=1)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        planes = np.unpackbits(packed, axis=1)[:, :len(self.low) * self.bits].reshape(len(packed), len(self.low), self.bits)
        return planes @ (1 << np.arange(self.bits)[::-1])

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each component and cell, the least and greatest squared distance to each centroid."""
        at = centroids.T[:, None, :]
        start, stop = self.start[:, :, None], self.stop[:, :, None]
        near = np.clip(at, start, stop) - at
        return near ** 2, np.maximum((start - at) ** 2, (stop - at) ** 2)


def nearest(vectors: np.ndarray, cells: np.ndarray, tables: tuple[np.ndarray, np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each vector, the smaller one in a tie, and whether its cells left a choice."""
    least = np.zeros((len(cells), len(centroids)), np.int64)
    most = least.copy()
    for at, (near, far) in enumerate(zip(*tables)):
        least += near[cells[:, at]]
        most += far[cells[:, at]]
    possible = least <= most.min(axis=1, keepdims=True)
    found = possible.argmax(axis=1)
    unclear = np.flatnonzero(possible.sum(axis=1) > 1)
    best = np.full(len(unclear), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[unclear, number])
        distance = ((vectors[unclear[rows]] - centroid) ** 2).sum(axis=1)
        nearer = distance < best[rows]
        best[rows[nearer]] = distance[nearer]
        found[unclear[rows[nearer]]] = number
    fetched = np.zeros(len(cells), bool)
    fetched[unclear] = True
    return found, fetched


def whole_numbers(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(scale * x), of all vectors with ``dimensions`` finite components."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    def rounded(x: Column) -> Column:
        whole = F.floor(x.cast("double") * scale)
        return F.when(F.abs(whole) <= LARGEST, whole).otherwise(F.raise_error(F.lit(f"a component is larger than {LARGEST // scale}"))).cast("int")

    usable = F.coalesce((F.size("embedding") == dimensions) & F.forall("embedding", finite), F.lit(False))
    return embeddings.where(usable).select("vec_id", F.transform("embedding", rounded).alias("vector"))


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def write_cells(vectors: DataFrame, dimensions: int, bits: int) -> tuple[DataFrame, Cells]:
    """The VA-file in the shared folder, each vector beside its cells, and what the cells stand for."""
    ends = vectors.agg(*[F.array(*[side(F.col("vector")[i]) for i in range(dimensions)]) for side in (F.min, F.max)]).first()
    cells = Cells(ends[0], ends[1], bits)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = cells.pack(_matrix(batch.column(1), dimensions))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in packed], pa.binary()), batch.column(1)], ["vec_id", "cells", "vector"])

    return stored(vectors.mapInArrow(describe, "vec_id long, cells binary, vector array<int>"), "vector-cells"), cells


def assign_clusters(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE, clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, bits: int = BITS, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors of whole numbers; returns the vectors' clusters and the centroids.

    The first centroids are the vectors whose ``seed:vec_id`` has the smallest SHA-256. In each
    round every vector goes to its nearest centroid (the smaller number in a tie); then a centroid
    becomes the mean of its vectors, rounded down, or stays if it has none. The clusters hold
    ``vec_id``, ``cluster``, ``distance`` (squared, to the final centroid) and ``fetched``, whether
    the cells alone did not decide.

    Vectors with another number of components, or with null, infinite or NaN ones, are left out. A
    null id counts as an empty one. Repeated rows count each time, also as first centroids. With fewer
    vectors than ``clusters`` each starts a cluster; an empty table gives none. Components beyond
    2^26 after scaling stop the run, as their distances would not be exact.
    """
    vectors = stored(whole_numbers(embeddings, dimensions, scale), "vectors")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(name, "vector").limit(clusters).select("vector").collect()
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.lit(False).alias("fetched")), np.zeros((0, dimensions), np.int64)
    centroids = np.array([x.vector for x in first], np.int64)
    file, cells = write_cells(vectors, dimensions, bits)

    def placed(batch: pa.RecordBatch, centroids: np.ndarray, tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = _matrix(batch.column("vector"), dimensions)
        packed = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(len(whole), -1)
        return whole, *nearest(whole, cells.unpack(packed), tables, centroids)

    for _ in range(rounds):
        def add(batches: Iterator[pa.RecordBatch], centroids=centroids) -> Iterator[pa.RecordBatch]:
            tables, sums, counts = cells.tables(centroids), np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                whole, found, _ = placed(batch, centroids, tables)
                np.add.at(sums, found, whole)
                counts += np.bincount(found, minlength=len(centroids))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

        added = file.mapInArrow(add, "cluster int, n long, sums array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(dimensions)]).alias("sums"))
        centroids = centroids.copy()
        for row in added.where("n > 0").collect():
            centroids[row.cluster] = np.array(row.sums, np.int64) // row.n

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = cells.tables(centroids)
        for batch in batches:
            whole, found, fetched = placed(batch, centroids, tables)
            distance = ((whole - centroids[found]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found, pa.int32()), pa.array(distance), pa.array(fetched)],
                                             ["vec_id", "cluster", "distance", "fetched"])

    return stored(file.mapInArrow(finish, "vec_id long, cluster int, distance long, fetched boolean"), "vector-clusters"), centroids


def cluster_vectors(embeddings: DataFrame, **options) -> DataFrame:
    """The clusters of ``assign_clusters`` with ``cluster_inertia`` and ``inertia``, the distances summed over
    the cluster and over all vectors, and ``centroid_sha256``, which names the final centroid."""
    placed, centroids = assign_clusters(embeddings, **options)
    names = [(i, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for i, x in enumerate(centroids.tolist())]
    named = embeddings.sparkSession.createDataFrame(names, "_cluster int, centroid_sha256 string")
    sums = {x.cluster: x.total for x in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    inertia = embeddings.sparkSession.createDataFrame(list(sums.items()), "_of int, cluster_inertia long")
    return placed.join(inertia, F.col("cluster") == F.col("_of")).join(named, F.col("cluster") == F.col("_cluster")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(sum(sums.values())).cast("long").alias("inertia"), "centroid_sha256", "fetched")
