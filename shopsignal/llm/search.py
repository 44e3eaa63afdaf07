"""The highest inner products of query vectors with all vectors, by histogram selection.

Every score is an exact integer.  Instead of sorting scores, each pass counts
them per query in bins, finds the bin that holds the k-th highest score and
cuts this bin into finer ones, until a bin is a single score.  A last pass
then returns what lies above that score, and of the vectors tied at it those
with the smallest ids.  A task sends at most the bins that cover its own k
highest scores, so hot vectors and large tables don't widen the shuffle.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.llm.tokens import read_table
from shopsignal.llm.vectors import whole_vectors
from shopsignal.runtime import checkpoint_root

SCALE = 64
MATCHES = 20
BIN_BITS = 10
QUERIES = 4096  # about so many are searched at once
SCORES = 1 << 22  # held at a time
RESULT = "query_id long, rank int, vec_id long, score long"


def _norms(vectors: DataFrame, scale: float) -> float:
    """The largest length of a usable vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        largest = 0.0
        for batch in batches:
            _, matrix = whole_vectors(batch.column("embedding"), scale)
            largest = max(largest, float(np.einsum("ij,ij->i", matrix, matrix).max(initial=0)))
        yield pa.RecordBatch.from_arrays([pa.array([largest])], ["norm"])

    return (vectors.mapInArrow(run, "norm double").agg(F.max("norm")).first()[0] or 0.0) ** 0.5


class _Block:
    """Query vectors of bounded number and, per query, the range of scores that holds the k-th highest."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int, largest: float):
        longest = float(np.einsum("ij,ij->i", matrix, matrix).max(initial=0)) ** 0.5
        bound = int(longest * largest) + 2
        if bound >= 1 << 53:
            raise ValueError("The vectors are too long for exact scores.")
        self.ids, self.matrix = ids, matrix.astype(np.float32 if bound < 1 << 24 else np.float64)
        self.low = np.full(len(ids), -bound, np.int64)
        self.missing = np.full(len(ids), k, np.int64)  # how many of the k highest scores lie in the range or below
        self.shift = max(0, (2 * bound).bit_length() - BIN_BITS)
        self.bins = 1 << BIN_BITS  # in the range, each 2**shift wide

    def split(self) -> None:
        """Cut what was a bin into finer ones."""
        before, self.shift = self.shift, max(0, self.shift - BIN_BITS)
        self.bins = 1 << (before - self.shift)

    def scores(self, batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(vector ids, scores, which of them count): one row per query, one column per vector."""
        step = max(1, SCORES // max(1, len(self.ids)))
        for batch in batches:
            rows, matrix = whole_vectors(batch.column("embedding"), scale)
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)[rows]
            width = min(matrix.shape[1], self.matrix.shape[1])
            queries = self.matrix[:, :width]
            for k in range(0, len(ids), step):
                part = matrix[k : k + step, :width].astype(queries.dtype)
                yield ids[k : k + step], (queries @ part.T).astype(np.int64), ids[None, k : k + step] != self.ids[:, None]


def _histograms(block, scale: float) -> Callable:
    """Counts per query and bin, from the highest bin down to the one that holds the task's own k-th score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b = block.value
        bins = b.bins
        counts = np.zeros(len(b.ids) * bins, np.int64)
        base = np.arange(len(b.ids))[:, None] * bins
        for _, scores, others in b.scores(batches, scale):
            scores -= b.low[:, None]
            scores >>= b.shift
            inside = others & (scores >= 0) & (scores < bins)
            scores += base
            counts += np.bincount(scores[inside], minlength=len(counts))
        counts = counts.reshape(-1, bins)
        higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (higher < b.missing[:, None]))
        columns = [query, place, counts[query, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "bin", "n"])

    return run


def _refine(vectors: DataFrame, b: _Block, scale: float) -> None:
    """Narrow every query's range to the bin that holds the k-th highest score; to nothing if there are fewer scores."""
    shared = vectors.sparkSession.sparkContext.broadcast(b)
    counts = vectors.mapInArrow(_histograms(shared, scale), "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
    down = Window.partitionBy("query").orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.withColumn("reached", F.sum("n").over(down))

    def holds_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, n, total = (batch.column(c).to_numpy() for c in ("query", "n", "reached"))
            wanted = shared.value.missing[query]
            yield batch.filter(pa.array((total >= wanted) & (total - n < wanted)))

    found = reached.mapInArrow(holds_last, reached.schema).collect()  # one row per query of the block
    short = np.ones(len(b.ids), bool)
    for query, place, n, total in found:
        short[query] = False
        b.low[query] += place << b.shift
        b.missing[query] -= total - n
    b.low[short] = np.iinfo(np.int64).min // 2
    shared.unpersist()


def _matches(block, scale: float) -> Callable:
    """Scores above each query's k-th highest, and of those equal to it the ones with the smallest ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b = block.value
        names = ["query_id", "vec_id", "score"]
        query = ids = np.zeros(0, np.int64)
        for found, scores, others in b.scores(batches, scale):
            at, column = np.nonzero(others & (scores > b.low[:, None]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (b.ids[at], found[column], scores[at, column])], names)
            at, column = np.nonzero(others & (scores == b.low[:, None]))
            query, ids = np.concatenate([query, at]), np.concatenate([ids, found[column]])
            order = np.lexsort((ids, query))
            query, ids = query[order], ids[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            kept = place < b.missing[query]
            query, ids = query[kept], ids[kept]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (b.ids[query], ids, b.low[query])], names)

    return run


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = MATCHES, scale: float = SCALE) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``; components are multiplied
    by ``scale`` and rounded down, and ties go to the smaller id.  A query is
    not compared with vectors of its own id; with fewer than ``k`` others it
    gets all of them.  Null vectors and those with a null, infinite, NaN or
    very large component (see ``vectors.LARGEST``) take no part, nor do rows
    without id.  A shorter vector counts as if it ended in zeros.  Repeated
    vectors are matches of their own; a query's id must be unique.

    Queries are dealt by their ids into blocks of about ``QUERIES``, each
    broadcast and held against all vectors in turn, and every block's matches
    are stored in the checkpoint folder before the next one starts.
    """
    spark = vectors.sparkSession
    queries, vectors = (t.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding") for t in (queries, vectors))
    folder = posixpath.join(checkpoint_root(spark), f"matches-{uuid.uuid4().hex}")
    spark.createDataFrame([], RESULT).write.parquet(posixpath.join(folder, "block=-1"))
    largest = _norms(vectors, scale)
    blocks = -(-queries.count() // QUERIES)
    for number in range(blocks):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        rows, matrix = whole_vectors(table.column("embedding").chunk(0), scale)
        if not len(rows):
            continue
        b = _Block(table.column("vec_id").to_numpy()[rows], matrix, k, largest)
        while True:
            _refine(vectors, b, scale)
            if not b.shift:
                break
            b.split()
        shared = spark.sparkContext.broadcast(b)
        found = vectors.mapInArrow(_matches(shared, scale), "query_id long, vec_id long, score long")
        best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.parquet(posixpath.join(folder, f"block={number}"))
        shared.unpersist()
    return spark.read.schema(RESULT).parquet(folder).select("query_id", "rank", "vec_id", "score")


def run_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches in ``embeddings`` of every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_matches(vectors.where("vec_id % 20 = 0"), vectors)
