"""Clusters of vectors around centroids, exact in whole numbers.

Vectors and centroids go through a Walsh-Hadamard transform, which keeps
squared distances up to a constant factor and gathers what neighbouring
components share in its first coefficients.  Squared differences are summed
from coarse to fine: after each step a centroid is dropped for a vector if its
sum so far is above the whole distance of another one, so most pairs never
reach the last coefficients.  What is left is summed over all of them, and the
result is the same as that of comparing every pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.tokens import read_table
from shopsignal.llm.vectors import whole_vectors

WIDTH = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
ROWS = 4096  # compared at a time


@lru_cache
def _coarse_to_fine(width: int) -> np.ndarray:
    """The order of the transform's coefficients by the number of sign changes of their patterns."""
    patterns = walsh_hadamard(np.eye(width, dtype=np.int64))
    return np.argsort((patterns[1:] != patterns[:-1]).sum(axis=0), kind="stable")


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of every row; the number of columns is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, width // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) per row of integers; ties go to the smaller number."""
    width = vectors.shape[1]
    order = _coarse_to_fine(width)
    x, c = walsh_hadamard(vectors)[:, order], walsh_hadamard(centroids)[:, order]
    row = np.repeat(np.arange(len(x)), len(c))
    which = np.tile(np.arange(len(c)), len(x))
    sums = np.zeros(len(row), np.int64)
    start, stop = 0, min(4, width)
    while True:
        sums += _squares(x[row, start:stop], c[which, start:stop])
        first = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.minimum.reduceat(sums, first)
        leads = np.flatnonzero(sums == least[row])
        leads = leads[np.diff(row[leads], prepend=-1) > 0]
        if stop == width:
            return which[leads], least // width
        whole = sums[leads] + _squares(x[row[leads], stop:], c[which[leads], stop:])
        alive = sums <= whole[row]
        row, which, sums = row[alive], which[alive], sums[alive]
        start, stop = stop, min(2 * stop, width)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: float) -> Iterator[tuple]:
    """(ids, vectors, clusters, distances) of the usable vectors, in pieces of bounded size."""
    for batch in batches:
        rows, vectors = whole_vectors(batch.column("embedding"), scale, centroids.shape[1])
        vectors = vectors.astype(np.int64)
        ids = batch.column("vec_id").take(pa.array(rows))
        for k in range(0, len(rows), ROWS):
            part = vectors[k : k + ROWS]
            yield ids.slice(k, ROWS), part, *nearest_centroids(part, centroids)


def _totals(centroids: np.ndarray, scale: float) -> Callable:
    """Per cluster and place: the sums of its vectors' components, then their number, then their distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        sums = np.zeros((k, width + 2), np.int64)
        for _, vectors, clusters, distances in _assigned(batches, centroids, scale):
            np.add.at(sums, clusters, np.column_stack([vectors, np.ones_like(distances), distances]))
        cluster, place = (x.ravel() for x in np.indices(sums.shape))
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums.ravel())], ["cluster", "place", "total"])

    return run


def _cluster_totals(vectors: DataFrame, centroids: np.ndarray, scale: float) -> np.ndarray:
    """The totals over all vectors: one row per cluster, at most ``width + 2`` numbers each."""
    parts = vectors.mapInArrow(_totals(centroids, scale), "cluster long, place long, total long")
    out = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
        out[cluster, place] = total
    return out


def _start(vectors: DataFrame, clusters: int, scale: float, width: int, seed: int) -> np.ndarray:
    """The usable vectors whose ids have the smallest digests."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = whole_vectors(batch.column("embedding"), scale, width)
            values = pa.array(whole.astype(np.int64).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * width, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), lists], ["vec_id", "whole"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.mapInArrow(usable, "vec_id long, whole array<long>").orderBy(digest.asc_nulls_last(), "whole").limit(clusters)
    return np.array([r.whole for r in chosen.collect()], np.int64).reshape(-1, width)


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: float = SCALE, width: int = WIDTH, seed: int = 2
) -> DataFrame:
    """The cluster of every usable vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    ``vectors`` has ``vec_id`` and ``embedding``; components are multiplied by
    ``scale`` and rounded down.  The first centroids are vectors chosen by a
    digest of ``seed`` and their ids; each of ``rounds`` steps moves every
    centroid to the mean of its vectors, rounded down, and leaves it where it
    has none.  Left out are null vectors, vectors of another length than
    ``width`` (a power of two), and those with a null, infinite, NaN or very
    large component (see ``vectors.LARGEST``).  Repeated rows all count and
    all return.  With fewer usable vectors than ``clusters`` each of them
    starts a cluster; without any the result is empty.

    A task sends one row per cluster and component, whatever the number of
    its vectors, and only centroids reach the driver.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    centroids = _start(vectors, clusters, scale, width, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    for _ in range(rounds):
        totals = _cluster_totals(vectors, centroids, scale)
        counts = totals[:, width : width + 1]
        centroids = np.where(counts > 0, totals[:, :width] // np.maximum(counts, 1), centroids)
    inertia = _cluster_totals(vectors, centroids, scale)[:, width + 1]
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, which, distances in _assigned(batches, centroids, scale):
            whole = np.full(len(which), inertia.sum())
            columns = [which.astype(np.int32), distances, inertia[which], whole, digests[which]]
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, columns)],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"],
            )

    return vectors.mapInArrow(assign, schema)


def run_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the ``embeddings`` table."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
