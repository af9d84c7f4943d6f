"""Centroid clustering in whole numbers, with Ptolemy's inequality to leave out far centroids.

Vectors become integers, so every distance, mean and tie is exact and the same on every machine.
A round assigns all vectors to their nearest centroid and moves each centroid to the mean of its
vectors.

The starting centroids are the pivots. Each vector keeps its distances to them. For a vector q, a
centroid c and two pivots p and s, Ptolemy's inequality gives

    d(q, c) >= |d(q, p) d(c, s) - d(q, s) d(c, p)| / d(p, s)

Pivots are paired in a ring. The centroid with the smallest bound is measured first; the others are
measured only if their bound doesn't exceed that distance. Bounds are rounded down by more than
any error of double arithmetic, so the result never depends on them.

Vectors never move between machines. A task returns one sum for each centroid and component.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstate.llm.storage import stored

#: Components at least this large are left out: their squared distances may not fit 64 bits.
LARGEST = 1 << 27
#: Far above the relative error of a few double operations.
MARGIN = 1e-12


class Clustering(NamedTuple):
    """``assigned`` has id, cluster and squared distance; ``centroids`` has each one's components."""
    assigned: DataFrame
    centroids: list[list[int]]


def squared(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = points - centroid
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared(points, p) for p in pivots], axis=1).astype(np.float64))


def lower_bounds(points: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distances that no vector and centroid can fall below.

    All three arguments hold distances to the pivots: of the vectors, the centroids and the pivots.
    """
    bounds = np.zeros((len(points), len(centroids)))
    for p in range(len(pivots)):
        s = (p + 1) % len(pivots)
        if pivots[p, s] > 0:
            one = points[:, p, None] * centroids[None, :, s]
            other = points[:, s, None] * centroids[None, :, p]
            np.maximum(bounds, (np.abs(one - other) - MARGIN * (one + other)) / pivots[p, s], out=bounds)
    return bounds * bounds * (1 - MARGIN)


def assign(points: np.ndarray, cached: np.ndarray, centroids: np.ndarray,
           pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector and its squared distance; ties go to the smaller number."""
    bounds = lower_bounds(cached, pivot_distances(centroids, pivots), pivot_distances(pivots, pivots))
    cluster = bounds.argmin(axis=1)
    first = cluster.copy()
    apart = points - centroids[cluster]
    distance = np.einsum("ij,ij->i", apart, apart)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((first != c) & (bounds[:, c] <= distance))
        found = squared(points[rows], centroid)
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (c < cluster[rows]))
        rows = rows[nearer]
        cluster[rows], distance[rows] = c, found[nearer]
    return cluster, distance


def whole_numbers(vectors: DataFrame, id_column: str, vector_column: str, width: int,
                  scale: int) -> DataFrame:
    """``(id, v)`` of the vectors with so many components, all finite, as ``floor(scale * x)``."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            x = np.floor(x * scale)
            kept = (np.abs(x) < LARGEST).all(axis=1)  # false for NaN, which also stands for null
            flat = pa.array(x[kept].astype(np.int32).ravel())
            yield pa.record_batch({
                "id": batch["id"].filter(pa.array(kept)),
                "v": pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, width, np.int32), flat)})

    return vectors.select(F.col(id_column).cast("bigint").alias("id"),
                          F.col(vector_column).cast("array<double>").alias("v")) \
        .filter(F.size("v") == width).mapInArrow(convert, "id bigint, v array<int>")


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024,
            seed: str = "3", id_column: str = "vec_id", vector_column: str = "embedding") -> Clustering:
    """Group vectors around ``k`` centroids.

    Centroids start as the vectors with the smallest SHA-256 of ``<seed>:<id>``, in that order, and
    move ``rounds`` times; one without vectors stays. Means are rounded down. Vectors that are null,
    have another width, or hold a null, non-finite or huge component take no part. Rows without an
    id take part, but start a centroid only if there are too few others. Repeated rows count each.
    With fewer than ``k`` rows there are fewer centroids; an empty table gives an empty result.
    """
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    points = whole_numbers(vectors, id_column, vector_column, width, scale)
    first = points.orderBy(start.asc_nulls_last(), "v").limit(k).collect()
    centroids = pivots = np.array([r["v"] for r in first], np.int64).reshape(-1, width)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = pivot_distances(matrix(batch["v"], width).astype(np.int64), pivots) \
                if len(pivots) else np.zeros((0, 1))
            ends = np.arange(0, near.size + 1, near.shape[1], np.int32)
            yield pa.record_batch({"id": batch["id"], "v": batch["v"],
                                   "near": pa.ListArray.from_arrays(ends, pa.array(near.ravel()))})

    held = stored(points.mapInArrow(measure, "id bigint, v array<int>, near array<double>"), "vectors")

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = matrix(batch["v"], width).astype(np.int64)
        return own, *assign(own, matrix(batch["near"], len(pivots)), centroids, pivots)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((len(centroids), width), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            own, nearest, _ = assigned(batch)
            for c in range(len(centroids)):
                members = own[nearest == c]
                sums[c] += members.sum(axis=0)
                sizes[c] += len(members)
        yield pa.record_batch({
            "cluster": pa.array(np.repeat(np.arange(len(centroids), dtype=np.int32), width)),
            "place": pa.array(np.tile(np.arange(width, dtype=np.int32), len(centroids))),
            "total": pa.array(sums.ravel()), "members": pa.array(np.repeat(sizes, width))})

    for _ in range(rounds if len(pivots) else 0):
        sums = held.mapInArrow(total, "cluster int, place int, total bigint, members bigint") \
            .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                             F.sum("members").alias("members")).collect()
        centroids = centroids.copy()
        for r in sums:
            if r["members"]:
                centroids[r["cluster"], r["place"]] = int(r["total"]) // r["members"]

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest, distance = assigned(batch)
            yield pa.record_batch({"id": batch["id"], "cluster": pa.array(nearest.astype(np.int32)),
                                   "distance": pa.array(distance)})

    out = held.mapInArrow(final, "id bigint, cluster int, distance bigint")
    return Clustering(out.withColumnRenamed("id", id_column), centroids.tolist())
