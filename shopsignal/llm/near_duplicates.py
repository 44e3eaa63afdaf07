"""Near-duplicate documents by banded MinHash with sequential Bayesian verification.

1. Every text becomes its set of distinct five-word shingles; documents with
   equal sets form a class that its smallest id stands for.
2. Classes that share a band of minimum hashes are candidates.  A band with
   many classes links each of them to its smallest one only, and candidates
   are grouped by connected components, so no list of pairs is ever written.
3. Each candidate group is verified in one task, or, above ``BLOCK_ROWS``
   classes, in one task per pair of its blocks.  Pairs are compared in batches
   of minimum hashes; a pair is dropped as soon as the posterior probability
   that its similarity reaches the threshold falls below ``MISS``, and pairs
   that survive are compared on their full sets.
4. Components of the confirmed links give each document its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.graph import connected_components
from shopsignal.llm.tokens import mix, read_table, reduce_rows, shingle_sets
from shopsignal.runtime import materialize

WORDS = 5
PERCENT = 75
BANDS, ROWS = 32, 5  # similarity 0.75 shares no band with probability (1 - 0.75^5)^32 < 0.0002
STEP, STEPS = 32, 5  # minimum hashes per comparison batch, and batches
MISS = 1e-5
BLOCK_ROWS = 2048


def minhashes(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Minimum hashes of every document's shingles, (documents, BANDS * ROWS)."""
    seeds = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out = np.empty((len(bounds) - 1, len(seeds)), np.uint32)
    for k, seed in enumerate(seeds):
        spread = ((ids ^ (seed >> np.uint64(12))) * (seed | np.uint64(1)) >> np.uint64(32)).astype(np.uint32)
        out[:, k] = reduce_rows(np.minimum, spread, bounds, 0xFFFFFFFF)
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop, bounds, ids in shingle_sets(batch.column(1), WORDS):
            hashes = minhashes(ids, bounds).reshape(-1, BANDS, ROWS).astype(np.uint64)
            band = np.zeros(hashes.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                band = mix(band + hashes[:, :, k])
            sums = [reduce_rows(np.add, x, bounds, 0) for x in (mix(ids + np.uint64(1)), mix(ids ^ np.uint64(0x5555)))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, stop - first),
                    pa.array(np.diff(bounds), pa.int64()),
                    *(pa.array(x.view(np.int64)) for x in sums),
                    pa.FixedSizeListArray.from_arrays(pa.array(band.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"],
            )


@lru_cache(maxsize=8)
def least_matches(seen: int) -> int:
    """Fewest equal hashes out of ``seen`` that leave a posterior chance over MISS of reaching the threshold.

    With a uniform prior the posterior of the similarity is Beta(m + 1, seen - m + 1),
    whose upper tail is a binomial sum.
    """
    t = PERCENT / 100
    tail = 0.0
    for m in range(seen + 1):
        tail += comb(seen + 1, m) * t**m * (1 - t) ** (seen + 1 - m)
        if tail > MISS:
            return m
    return seen


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity, in whole numbers."""
    small, large = (a, b) if len(a) < len(b) else (b, a)
    if not len(small) or 100 * len(small) < PERCENT * len(large):
        return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[at] == small).sum())
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def links(sets: list[np.ndarray], hashes: np.ndarray, split: int = 0) -> np.ndarray:
    """Group root (smallest position) of each set under confirmed links.

    With ``split``, only pairs of one set before and one from that position on are compared.
    """
    n = len(sets)
    root = np.arange(n)
    for i in range(split or n):
        left = np.arange(max(i + 1, split), n)
        left = left[root[left] != root[i]]
        seen = np.zeros(len(left), np.int32)
        for k in range(STEPS):
            seen += (hashes[left, k * STEP : (k + 1) * STEP] == hashes[i, k * STEP : (k + 1) * STEP]).sum(1, dtype=np.int32)
            keep = seen >= least_matches((k + 1) * STEP)
            left, seen = left[keep], seen[keep]
        for j in left[np.argsort(-seen, kind="stable")]:
            if root[i] != root[j] and similar(sets[i], sets[j]):
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
    return root


def _verify(key: tuple, table: pa.Table) -> pa.Table:
    """Confirmed links of one candidate group, or of one pair of its blocks."""
    table = table.sort_by([("block", "ascending"), ("doc_id", "ascending")])
    sets, hashes = [], []
    for _, _, bounds, ids in shingle_sets(table["text"], WORDS):
        hashes.append(minhashes(ids, bounds))
        sets += np.split(ids, bounds[1:-1])
    low, high = key[1].as_py(), key[2].as_py()
    split = int((table["block"].to_numpy() == low).sum()) if low != high else 0
    docs = table["doc_id"].to_numpy()
    root = links(sets, np.concatenate(hashes), split)
    own = root != np.arange(len(root))
    return pa.table({"a": docs[own], "b": docs[root[own]]})


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links of similarity
    0.75 or more, ``kept`` marks that document.  Null texts and texts without
    words have no shingles and are linked with nothing; a row without doc_id
    stays on its own with a null component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = materialize(
        docs.mapInArrow(_sketches, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>")
    )
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = (
        sketch.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("class_id"), F.min_by("bands", "doc_id").alias("bands"))
    )
    banded = classes.select("class_id", F.posexplode("bands").alias("band", "value"))
    centres = banded.groupBy("band", "value").agg(F.min("class_id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(
        banded.join(centres, ["band", "value"]).where("class_id <> centre").select(F.col("class_id").alias("a"), F.col("centre").alias("b"))
    )
    sizes = candidates.groupBy("component").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    placed = (
        candidates.join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            F.col("node").alias("doc_id"), "component", "block",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        )
    )
    confirmed = (
        placed.join(docs, "doc_id")
        .groupBy("component", "low", "high")
        .applyInArrow(_verify, "a long, b long")
    )
    groups = connected_components(confirmed)
    named = classes.join(groups, classes.class_id == groups.node, "left").select(
        *same, F.coalesce("component", "class_id").alias("component_id")
    )
    return (
        sketch.drop("bands")
        .join(named, same, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id.

    ``doc_id`` is expected to be unique: rows that share one stay or go together.
    """
    gone = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
