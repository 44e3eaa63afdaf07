"""Ordering operators: top-k, top-k per group and a distributed global rank.

A global ``row_number()`` over an unpartitioned window moves every row into a
single task.  :func:`global_rank` instead range-partitions the rows on the
sort keys, numbers them inside each partition, and adds to each row the
number of rows of all earlier partitions.  Only one count per partition ever
reaches a single task, and that table is broadcast with a size bound equal to
the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.runtime import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    ``k`` rows per partition move; the rank is then numbered over those k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group with ``rank`` 1..k inside the group.

    The filter on ``row_number`` lets Spark insert a partial group limit before
    the shuffle, so a hot group sends at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(F.col(rank_col) <= k)


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number all rows 1..N in ``order`` without gaps; tied rows take adjacent ranks.

    The range-partitioned, locally sorted and numbered rows are checkpointed so
    that partition sizes and row numbers come from the same materialized data
    even if executors are lost in between.
    """
    # Without a fixed count, adaptive execution sizes the range partitions from
    # the data and may merge neighbouring ones, which keeps them in key order.
    ranged = df.repartitionByRange(*order) if num_partitions is None else df.repartitionByRange(num_partitions, *order)
    numbered = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    numbered = materialize(numbered)
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    ranked = numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    rank = F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(_LOCAL_MASK)) + F.lit(1)
    return ranked.withColumn(rank_col, rank.cast("long")).drop("_part", "_offset", "_row_id")


def running_total(df: DataFrame, order: Sequence[str], value: Column, total_col: str) -> DataFrame:
    """Sum of ``value`` over all rows up to and including each one, in ascending ``order`` of the whole table.

    ``order`` must tell all rows apart.  Ranges of rows are summed apart and
    then start from the sum of the ranges before them, so that no key, however
    frequent, has to fit one task.
    """
    ranged = materialize(df.withColumn("_value", value).repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    sums = ranged.groupBy("_part").agg(F.sum("_value").alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum("_value").over(inside)).join(F.broadcast(offsets), "_part")
    return local.withColumn(total_col, F.col("_offset") + F.col("_local")).drop("_part", "_value", "_local", "_offset")


def decile_of(rank: Column, total: Column, buckets: int = 10) -> Column:
    """Bucket ``ceiling(buckets × rank / total)`` of a 1-based rank."""
    return F.ceil(F.lit(buckets) * rank / total).cast("long")
