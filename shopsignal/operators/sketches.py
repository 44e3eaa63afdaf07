"""Bounded-memory summaries and resampling helpers.

- :func:`heavy_hitters`: weighted Misra-Gries summaries.  Each partition keeps
  at most ``counters`` keys while it streams its Arrow batches; the partition
  summaries are merged by key and cut back to ``counters`` keys once more.
  Every estimate is a lower bound of the exact weight, low by at most
  ``total / (counters + 1)``.
- :func:`resampled_auc`: ROC AUCs of same-size resamples drawn with
  replacement, all resamples in one pass over the sorted scores.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsignal.runtime import materialize

# The Python functions of this module run inside executor tasks; shipping them
# by value means executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNIFORM_BITS = 53


def _cut(summary: pd.DataFrame, counters: int) -> pd.DataFrame:
    """Misra-Gries reduction: subtract the (counters+1)-th largest weight and drop what is not positive."""
    if len(summary) <= counters:
        return summary
    threshold = np.partition(summary["_w"].to_numpy(), len(summary) - counters - 1)[len(summary) - counters - 1]
    kept = summary[summary["_w"] > threshold].copy()
    kept["_w"] = kept["_w"] - threshold
    return kept


def heavy_hitters(df: DataFrame, keys: Sequence[str], weight: Column, counters: int = 4000) -> DataFrame:
    """Keys with the largest total ``weight`` (non-negative) and a lower-bound estimate ``_w`` of it."""
    keys = list(keys)
    data = df.select(*[F.col(k) for k in keys], F.coalesce(weight.cast("long"), F.lit(0)).alias("_w"))
    out_schema = T.StructType([data.schema[k] for k in keys] + [T.StructField("_w", T.LongType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.DataFrame({**{k: pd.Series(dtype=object) for k in keys}, "_w": pd.Series(dtype="int64")})
        for batch in batches:
            grouped = batch.groupby(keys, dropna=False, sort=False, as_index=False)["_w"].sum()
            merged = pd.concat([summary, grouped], ignore_index=True)
            summary = _cut(merged.groupby(keys, dropna=False, sort=False, as_index=False)["_w"].sum(), counters)
        yield summary

    partial = data.mapInPandas(summarize, out_schema)
    # Stored, as both the threshold and the result read them: at most ``counters`` keys a task.
    merged = materialize(partial.groupBy(*keys).agg(F.sum("_w").alias("_w")))
    threshold_row = merged.orderBy(F.col("_w").desc()).limit(counters + 1).agg(
        F.count(F.lit(1)).alias("n"), F.min("_w").alias("w")
    ).first()
    if threshold_row["n"] <= counters:
        return merged
    threshold = int(threshold_row["w"])
    return merged.where(F.col("_w") > threshold).withColumn("_w", F.col("_w") - F.lit(threshold))


def resampled_auc(scored: DataFrame, score_col: str, label_col: str, resamples: int, seed: int = 17) -> DataFrame:
    """(``resample``, ``auc``) of same-size resamples of all rows of ``scored``, drawn with replacement.

    Label 1 is positive, every other value negative; ``auc`` is NULL where a
    resample lacks a class, and a NULL score ranks lowest.

    Rows are counted per score and sorted once; each task then keeps all
    resamples side by side while it reads its range of scores, so the shuffle
    does not grow with their number and no task sorts a whole resample.  The
    draw is a multinomial of N over N rows, split exactly in stages: the driver
    splits each resample over the partitions, each partition over its Arrow
    batches, each batch over its scores.  The sorted counts are checkpointed, so
    a retried task draws the same again.
    """
    positive = F.coalesce(F.col(label_col) == 1, F.lit(False))
    counts = scored.groupBy(F.col(score_col).cast("double").alias("score")).agg(
        F.count_if(~positive).alias("negatives"), F.count_if(positive).alias("positives")
    )
    rows = materialize(counts.orderBy("score").select(F.spark_partition_id().alias("part"), "negatives", "positives"))
    sizes = {r["part"]: r["n"] for r in rows.groupBy("part").agg(F.sum(F.col("negatives") + F.col("positives")).alias("n")).collect()}
    total = sum(sizes.values())
    share = np.array([n / total for n in sizes.values()])
    dealt = np.random.default_rng(seed).multinomial(total, share, size=resamples) if total else np.zeros((resamples, 0), int)
    draws = dict(zip(sizes, dealt.T))  # resamples x partitions, bounded by the partition count

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        negatives = positives = wins = np.zeros(resamples)
        for batch in batches:
            if not batch.num_rows:
                continue
            if part is None:
                part = batch.column(0)[0].as_py()
                generator, open_draws, open_rows = np.random.default_rng([seed, part]), draws[part], sizes[part]
            held = np.concatenate([batch.column(1).to_numpy(), batch.column(2).to_numpy()])
            size = int(held.sum())
            here = open_draws if size >= open_rows else generator.binomial(open_draws, size / open_rows)
            open_draws, open_rows = open_draws - here, open_rows - size
            drawn = np.zeros((resamples, len(held)))
            drawn[:, held > 0] = generator.multinomial(here, held[held > 0] / size)
            negative, positive = np.split(drawn, 2, axis=1)
            below = negatives[:, None] + np.cumsum(negative, axis=1) - negative
            wins = wins + (positive * (below + negative / 2)).sum(1)
            negatives, positives = negatives + negative.sum(1), positives + positive.sum(1)
        if part is not None:
            columns = [np.arange(resamples), np.full(resamples, part), negatives, positives, wins]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["resample", "part", "negatives", "positives", "wins"])

    parts = rows.mapInArrow(draw, "resample long, part long, negatives double, positives double, wins double")
    # One row per partition of scores: positives also win over the negatives of all lower partitions.
    lower = Window.partitionBy("resample").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.withColumn("wins", F.col("wins") + F.col("positives") * F.coalesce(F.sum("negatives").over(lower), F.lit(0.0)))
        .groupBy("resample")
        .agg(F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias("auc"))
    )
