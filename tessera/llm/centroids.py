"""Clustering of embedding vectors around k centroids, with exact whole-number arithmetic.

The nearest centroid is found by the threshold algorithm of Fagin, Lotem and
Naor ("Optimal aggregation algorithms for middleware", 2003).  For each
dimension the centroids stand in a list sorted by their component.  All lists
are walked outward from the vector's own value at once, and every centroid met
for the first time is compared exactly.  No centroid still unmet can be nearer
than the sum of the squared distances at which the walks stand, so the search
ends when that sum exceeds the best distance found.

Vectors become whole numbers first: sums, means and distances then do not
depend on how rows are spread over tasks, and re-runs agree to the last digit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import keep

SLICE_ROWS = 2048


class CentroidLists:
    """The centroids' components sorted by dimension, to be walked from any vector's values."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        beyond = np.full((1, centroids.shape[1]), 4 * _limit(centroids.shape[1]), np.int64)
        self.values = np.concatenate([-beyond, np.take_along_axis(centroids, self.order, 0), beyond])
        self.order = np.concatenate([self.order[:1], self.order, self.order[-1:]])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid (of equals the smallest) and the squared distance."""
        n, size = vectors.shape
        k, dimension = len(self.centroids), np.arange(size)
        nearest, distance = np.zeros(n, np.int64), np.zeros(n, np.int64)
        below = np.stack([np.searchsorted(self.values[1:-1, d], vectors[:, d]) for d in dimension], axis=1)
        above = below + 1
        known = np.full((n, k), np.iinfo(np.int64).max)
        rows = np.arange(n)
        while len(rows):
            down, up = vectors - self.values[below, dimension], self.values[above, dimension] - vectors
            lower = down <= up
            met = np.zeros(known.shape, bool)
            met[np.arange(len(rows))[:, None], self.order[np.where(lower, below, above), dimension]] = True
            row, centroid = np.nonzero(met & (known == np.iinfo(np.int64).max))
            gap = vectors[row] - self.centroids[centroid]
            known[row, centroid] = np.einsum("ij,ij->i", gap, gap)
            best, frontier = known.min(1), np.minimum(down, up)
            open_ = np.einsum("ij,ij->i", frontier, frontier) <= best
            open_ &= known.max(1) == np.iinfo(np.int64).max  # a centroid is still unmet
            nearest[rows[~open_]], distance[rows[~open_]] = known[~open_].argmin(1), best[~open_]
            below, above = (below - lower)[open_], (above + ~lower)[open_]
            rows, vectors, known = rows[open_], vectors[open_], known[open_]
        return nearest, distance


@dataclass(frozen=True)
class Clustering:
    """Final ``centroids``, and every vector's columns with its ``cluster`` and squared ``distance``."""

    centroids: np.ndarray
    assigned: DataFrame


def _limit(size: int) -> int:
    """The largest component for which a squared distance between two vectors fits 64 bits."""
    return isqrt(2**62 // size) // 2


def whole_vectors(vectors: DataFrame, size: int, scale: int, vec_id: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``(vec_id, vector)``: floor(``scale`` times each component), packed as little-endian 64-bit integers.

    Only vectors with exactly ``size`` components, none NULL or non-finite, are
    kept.  Components too large for exact distances are set to the largest
    that is not: about 131,000 times a scale of 1024 at 64 components.
    """
    limit = _limit(size)
    chosen = vectors.select(F.col(vec_id).alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), size), False))
            parts = batch.column(1).flatten()
            values = parts.to_numpy(zero_copy_only=False).reshape(-1, size)  # NULL becomes NaN
            fit = np.isfinite(values).all(1)
            whole = np.clip(np.floor(values[fit] * scale), -limit, limit).astype("<i8")
            yield pa.record_batch([batch.column(0).filter(pa.array(fit)), pa.array([row.tobytes() for row in whole], pa.binary())],
                                  names=["vec_id", "vector"])

    return chosen.mapInArrow(run, chosen.select("vec_id", F.lit(b"").alias("vector")).schema)


def _unpacked(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            packed = b"".join(part.column(part.schema.get_field_index("vector")).to_pylist())
            yield part, np.frombuffer(packed, "<i8").reshape(-1, size)


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """For each centroid, its vectors' componentwise sum and, in the last column, their number.

    Tasks send one partial sum per cell, and the driver gets the cells' totals:
    k times (components + 1) numbers, whatever the number of vectors.
    """
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, total = CentroidLists(centroids), np.zeros((k, size + 1), np.int64)
        for _, part in _unpacked(batches, size):
            cluster, _ = lists.nearest(part)
            for c in np.unique(cluster):
                own = part[cluster == c]
                total[c, :size] += own.sum(0)
                total[c, size] += len(own)
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": pa.array(cells, pa.int64()), "total": pa.array(total.ravel()[cells], pa.int64())})

    sums = np.zeros(k * (size + 1), np.int64)
    for cell, total in vectors.select("vector").mapInArrow(run, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total")).collect():
        sums[cell] = total
    return sums.reshape(k, size + 1)


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, size: int, scale: int = 1024, seed: int = 0,
                    vec_id: str = "vec_id", column: str = "embedding") -> Clustering:
    """Cluster ``vectors`` in ``rounds`` rounds of assigning and averaging, then assign once more.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``; a centroid without vectors stays where it is.
    ``assigned`` has one row per kept vector (see :func:`whole_vectors`),
    repeated rows included, in a table written to the shared folder.  With
    fewer than ``k`` vectors there are as many centroids as vectors, and
    without any no rows.
    """
    whole = keep(whole_vectors(vectors, size, scale, vec_id, column), "whole-vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.select(place.alias("place"), "vector").orderBy("place", "vector").limit(k).collect()
    centroids = np.array([np.frombuffer(row["vector"], "<i8") for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        sums = _cluster_sums(whole, centroids)
        filled = sums[:, size] > 0
        moved = centroids.copy()
        moved[filled] = sums[filled, :size] // sums[filled, size:]
        if np.array_equal(moved, centroids):
            break  # every further round would repeat this one
        centroids = moved
    final = centroids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(final)
        for part, values in _unpacked(batches, size):
            cluster, distance = lists.nearest(values)
            yield pa.record_batch([part.column(0), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                  names=["vec_id", "cluster", "distance"])

    schema = whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")).schema
    return Clustering(final, keep(whole.mapInArrow(run, schema), "vector-clusters"))


def with_inertia(clustering: Clustering) -> DataFrame:
    """``assigned`` with ``cluster_inertia`` and ``inertia``, the distances' sums, and its ``centroid`` as ``array<bigint>``.

    A sum too large for 64 bits is NULL.
    """
    spark = clustering.assigned.sparkSession
    exact = F.sum(F.col("distance").cast("decimal(38,0)"))
    sums = {row["cluster"]: int(row["total"]) for row in clustering.assigned.groupBy("cluster").agg(exact.alias("total")).collect()}

    def fitting(total: int) -> int | None:
        return total if total < 2**63 else None

    rows = [(c, fitting(total), fitting(sum(sums.values())), clustering.centroids[c].tolist()) for c, total in sums.items()]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return clustering.assigned.join(F.broadcast(known), "cluster")  # one row per cluster
