"""Ranking scored visitors and measuring what targeting the top of the ranking gains.

Ranks are numbered with the distributed :func:`global_rank`; the reports
then only need the total row count (one number) and aggregates over at most
ten buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions import columns as C
from shopsignal.operators.ranking import decile_of, global_rank

ID = "unique_session_id"


def rank_by_probability(scored: DataFrame, prob_col: str, id_col: str = ID) -> DataFrame:
    """Rank 1..N by probability descending, ties by id ascending."""
    return global_rank(scored, [F.col(prob_col).desc(), F.col(id_col).asc()])


def top_slice_size(n: int, percent: float) -> int:
    """``ceiling(percent × n / 100)`` computed without floating-point rounding for whole percents."""
    if float(percent).is_integer():
        return (int(percent) * n + 99) // 100
    return math.ceil(percent * n / 100)


def targeting_lift(ranked: DataFrame, percent: float = 6, label_col: str = C.LABEL) -> DataFrame:
    """Purchase rate and buyer capture of the top ``percent`` of a ranking against the overall rate."""
    n = ranked.count()
    n_top = top_slice_size(n, percent)
    is_buyer = F.col(label_col) == 1
    stats = ranked.agg(
        F.count_if(is_buyer & (F.col("rank") <= n_top)).alias("top_buyers"),
        F.count_if(is_buyer).alias("buyers"),
    )
    return stats.select(
        F.lit(n).cast("long").alias("n"),
        F.lit(n_top).cast("long").alias("n_top"),
        "top_buyers",
        "buyers",
        C.ratio(F.col("top_buyers"), F.lit(n_top)).alias("top_rate"),
        C.ratio(F.col("buyers"), F.lit(n)).alias("base_rate"),
        C.ratio(F.col("top_buyers"), F.col("buyers")).alias("capture"),
    ).withColumn("lift", F.try_divide(F.col("top_rate"), F.col("base_rate")))


def gain_chart(ranked: DataFrame, label_col: str = C.LABEL, buckets: int = 10) -> DataFrame:
    """Rows, buyers, cumulative capture and cumulative lift per decile of a ranking."""
    n = ranked.count()
    if n == 0:
        return ranked.sparkSession.createDataFrame(
            [], "decile bigint, rows bigint, buyers bigint, cum_rows bigint, cum_buyers bigint, cum_capture double, cum_lift double"
        )
    per_bucket = ranked.groupBy(decile_of(F.col("rank"), F.lit(n), buckets).alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label_col) == 1).alias("buyers")
    )
    upto = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)  # at most ``buckets`` rows
    everything = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = per_bucket.select(
        "decile",
        "rows",
        "buyers",
        F.sum("rows").over(upto).cast("long").alias("cum_rows"),
        F.sum("buyers").over(upto).cast("long").alias("cum_buyers"),
        F.sum("buyers").over(everything).alias("_all_buyers"),
    )
    return cum.select(
        "decile",
        "rows",
        "buyers",
        "cum_rows",
        "cum_buyers",
        C.ratio(F.col("cum_buyers"), F.col("_all_buyers")).alias("cum_capture"),
        F.try_divide(C.ratio(F.col("cum_buyers"), F.col("cum_rows")), C.ratio(F.col("_all_buyers"), F.lit(n))).alias("cum_lift"),
    )


def calibration_by_decile(ranked: DataFrame, prob_col: str, label_col: str = C.LABEL, buckets: int = 10) -> DataFrame:
    """Mean predicted probability and observed label-1 rate per decile of a ranking."""
    n = ranked.count()
    return (
        ranked.groupBy(decile_of(F.col("rank"), F.lit(max(n, 1)), buckets).alias("decile"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(prob_col).alias("mean_probability"),
            C.ratio(F.count_if(F.col(label_col) == 1), F.count(F.lit(1))).alias("observed_rate"),
        )
        .withColumn("gap", F.col("observed_rate") - F.col("mean_probability"))
    )
