"""Exact k-means on whole numbers with a vector approximation file.

Each vector is stored with a few-bit cell per dimension. For every round,
tables list by how much each centroid is nearer or farther than a common
reference point, at least and at most, for each cell of each dimension. Their
sums over a vector's cells give an interval per centroid. Only where intervals
overlap are the full vectors compared, and only with the centroids in question.
New centroids are sums per partition, added up by Spark; the driver sees one
row per centroid and dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.common import read_table, whole_number_vectors, written

SCALE = 256
DIMENSIONS = 64
CENTROIDS, ROUNDS = 40, 5
CELL_BITS = 6
BLOCK_ROWS = 2048
#: Entries below this keep sums of squares within a long.
LARGEST = 2.0 ** 18


def cell_borders(vectors: DataFrame, bits: int = CELL_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest value of every cell, by dimension and cell.

    Cells of a dimension hold about equally many values.
    """
    cells = 1 << bits
    shares = [k / cells for k in range(1, cells)]
    found = (vectors.select(F.posexplode("x").alias("place", "v")).groupBy("place")
             .agg(F.min("v").alias("low"), F.max("v").alias("high"),
                  F.percentile_approx("v", shares, 100 * cells).alias("inner"))
             .orderBy("place").collect())
    low = np.array([[row.low, *row.inner] for row in found], np.int64)
    high = np.array([[*(v - 1 for v in row.inner), row.high] for row in found], np.int64)
    return low, np.maximum(high, low)


def with_cells(vectors: DataFrame, low: np.ndarray) -> DataFrame:
    """``vectors`` with the binary column ``cells``, one byte per dimension."""
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
            cells = np.stack([np.searchsorted(own[1:], x[:, k], side="right") for k, own in enumerate(low)], axis=1)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(low)), len(x), [
                None, pa.py_buffer(np.ascontiguousarray(cells, np.uint8))])
            yield pa.record_batch({"vec_id": batch["vec_id"], "x": batch["x"].cast(pa.list_(pa.int32())),
                                   "cells": packed.cast(pa.binary())})
    return vectors.mapInArrow(compress, "vec_id long, x array<int>, cells binary")


class Nearest:
    """The nearest of a round's centroids for blocks of vectors."""

    def __init__(self, centroids: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.centroids = centroids
        reference = centroids.sum(axis=0) // len(centroids)

        def nearer(x: np.ndarray) -> np.ndarray:
            """Squared distance to each centroid less that to the reference, by dimension and cell."""
            return (x[:, :, None] - centroids.T[:, None]) ** 2 - (x - reference[:, None])[:, :, None] ** 2
        ends = np.stack([nearer(low), nearer(high)])
        # Linear in x, so the ends of a cell hold the extremes.
        tables = np.concatenate([ends.min(axis=0), ends.max(axis=0)], axis=2)
        small = np.abs(tables).max(axis=(1, 2)).sum() < 2 ** 31
        self.tables = tables.astype(np.int32 if small else np.int64)

    def assign(self, x: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid; of equal distances the smallest."""
        bounds = np.zeros((len(x), self.tables.shape[2]), self.tables.dtype)
        for place, table in enumerate(self.tables):
            bounds += table[cells[:, place]]
        least, most = np.split(bounds, 2, axis=1)
        possible = least <= most.min(axis=1)[:, None]
        nearest = possible.argmax(axis=1)
        unsure = np.flatnonzero(possible.sum(axis=1) > 1)
        rows, numbers = np.nonzero(possible[unsure])
        distances = np.full((len(unsure), len(self.centroids)), np.iinfo(np.int64).max)
        distances[rows, numbers] = ((x[unsure[rows]] - self.centroids[numbers]) ** 2).sum(axis=1)
        nearest[unsure] = distances.argmin(axis=1)
        return nearest


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(at, BLOCK_ROWS)
            x = block["x"].flatten().to_numpy().astype(np.int64).reshape(len(block), -1)
            yield block, x, np.frombuffer(b"".join(block["cells"].to_pylist()), np.uint8).reshape(len(block), -1)


def next_centroids(stored: DataFrame, nearest: Nearest) -> np.ndarray:
    """Floor of the mean of each centroid's vectors; a centroid without any stays."""
    k, size = nearest.centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 1), np.int64)
        for _, x, cells in _blocks(batches):
            own = nearest.assign(x, cells)
            order = np.argsort(own, kind="stable")
            numbers, starts = np.unique(own[order], return_index=True)
            sums[numbers, 0] += np.diff(np.r_[starts, len(own)])
            sums[numbers, 1:] += np.add.reduceat(x[order], starts)
        yield pa.record_batch({"place": pa.array(np.arange(sums.size)), "total": pa.array(sums.ravel())})

    rows = (stored.select("x", "cells").mapInArrow(add_up, "place long, total long")
            .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect())
    centroids = nearest.centroids.copy()
    for number in range(k):
        count, *sums = (int(row.total) for row in rows[number * (size + 1):(number + 1) * (size + 1)])
        if count:
            centroids[number] = [total // count for total in sums]
    return centroids


def cluster(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = DIMENSIONS,
            k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """Cluster of every usable vector: ``vec_id, cluster, distance,
    cluster_inertia, inertia, centroid_sha256``.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``. Vectors of another length, null ones and those with
    null, non-finite or huge entries (2^18 or more) are left out. Repeated rows
    are separate vectors; with fewer than ``k`` vectors each starts a cluster.
    Ties go to the smaller number. Other columns are ignored.
    """
    spark = rows.sparkSession
    vectors = whole_number_vectors(rows.where(F.size(vector_col) == dimensions), id_col, vector_col, SCALE, largest=LARGEST)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(rank.asc_nulls_last(), "x").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    low, high = cell_borders(vectors)
    stored = written(with_cells(vectors, low), "vector-cells")
    nearest = Nearest(np.array([row.x for row in first], np.int64), low, high)
    for _ in range(rounds):
        nearest = Nearest(next_centroids(stored, nearest), low, high)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, x, cells in _blocks(batches):
            own = nearest.assign(x, cells)
            distance = ((x - nearest.centroids[own]) ** 2).sum(axis=1)
            yield pa.record_batch({"vec_id": block["vec_id"], "cluster": pa.array(own, pa.int32()),
                                   "distance": pa.array(distance)})

    members = written(stored.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertias = {row.cluster: row.inertia for row in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() for own in nearest.centroids.tolist()]
    facts = spark.createDataFrame([(number, own, sum(inertias.values()), digests[number]) for number, own in inertias.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding after five exact rounds."""
    return cluster(read_table(spark, data_dir, "embeddings"))
