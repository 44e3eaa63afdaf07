"""Approximate versions of the counting jobs, and resampled confidence intervals.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``),
quantiles the Greenwald-Khanna summaries of ``percentile_approx``, top
products weighted Misra-Gries summaries; all of them merge partial sketches
map-side, so memory per task stays bounded whatever the key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import columns as C
from shopsignal.operators.auc import class_counts, roc_auc
from shopsignal.operators.sketches import heavy_hitters, resampled_auc
from shopsignal.operators.unnest import explode_products
from shopsignal.plans.explore import CONVERSION_FIELDS
from shopsignal.plans.weights import WeightedScores
from shopsignal.sources.tables import read_sessions

VISITOR = "fullVisitorId"
# Relative standard deviation of the distinct-count sketches: 2^16 registers,
# so errors of 2% are more than four standard deviations away.
DISTINCT_RSD = 0.004
DAILY_RSD = 0.01  # two sketches for every date, so smaller ones; 5% is five standard deviations away
QUANTILE_ACCURACY = 10000


def approx_conversion_rate(sessions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Visitors, purchasers and conversion rate from distinct-count sketches."""
    visitor = F.col(VISITOR)
    est = sessions.agg(
        F.approx_count_distinct(visitor, rsd).alias("total_visitors"),
        F.approx_count_distinct(F.when(C.has_transactions(), visitor), rsd).alias("total_purchasers"),
    )
    return est.withColumn("conversion_rate", C.percent(F.col("total_purchasers"), F.col("total_visitors")))


def approx_distinct_visitors_by_day(sessions: DataFrame, rsd: float = DAILY_RSD) -> DataFrame:
    """Estimated distinct visitors and purchasers per date."""
    visitor = F.col(VISITOR)
    return sessions.groupBy("date").agg(
        F.approx_count_distinct(visitor, rsd).alias("visitors_estimate"),
        F.approx_count_distinct(F.when(C.has_transactions(), visitor), rsd).alias("purchasers_estimate"),
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_time_on_site_quantiles(sessions: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quantiles of first-visit time on site (NULL as 0) per device category, with group sizes."""
    rows = sessions.where(C.first_visit()).select(
        F.col("device.deviceCategory").alias("deviceCategory"), C.null_as("totals.timeOnSite", 0).alias("_v")
    )
    per_group = rows.groupBy("deviceCategory").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("_v", list(quantiles), accuracy).alias("_est"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_est").alias("v"))
    return per_group.select("deviceCategory", "rows", F.explode(pairs).alias("_p")).select(
        "deviceCategory", F.col("_p.q").alias("q"), "rows", F.col("_p.v").cast("long").alias("value_estimate")
    )


def approx_top_products(sessions: DataFrame, k: int = 20, counters: int = 4000) -> DataFrame:
    """Products with the most units sold, estimated from Misra-Gries summaries."""
    entries = explode_products(sessions, ()).select(
        F.col("p.v2ProductName").alias("v2ProductName"),
        F.col("p.v2ProductCategory").alias("v2ProductCategory"),
        F.col("p.productQuantity").alias("_units"),
    )
    summary = heavy_hitters(entries, ["v2ProductName", "v2ProductCategory"], F.col("_units"), counters)
    order = (F.col("_w").desc(), F.col("v2ProductName").asc_nulls_last(), F.col("v2ProductCategory").asc_nulls_last())
    return summary.orderBy(*order).limit(k).select(
        "v2ProductName", "v2ProductCategory", F.col("_w").cast("long").alias("units_estimate")
    )


def bootstrap_auc(
    scored: DataFrame, score_col: str, label_col: str, resamples: int = 200, level: float = 0.95, seed: int = 17
) -> tuple[float | None, float | None]:
    """(low, high) percentiles of the ROC AUC over same-size resamples of ``scored`` drawn with replacement."""
    aucs = resampled_auc(scored, score_col, label_col, resamples, seed).where("auc IS NOT NULL")
    tail = (1 - level) / 2
    row = aucs.agg(F.percentile("auc", [tail, 1 - tail]).alias("_q")).first()
    if row["_q"] is None:
        return None, None
    return float(row["_q"][0]), float(row["_q"][1])


# ---------------------------------------------------------------------------
# Jobs over a data folder


def run_approx_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_conversion_rate(read_sessions(spark, data_dir, CONVERSION_FIELDS))


def run_approx_distinct_visitors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_visitors_by_day(read_sessions(spark, data_dir, CONVERSION_FIELDS + ("date",)))


def run_approx_time_on_site_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ("device.deviceCategory", "totals.newVisits", "totals.timeOnSite")
    return approx_time_on_site_quantiles(read_sessions(spark, data_dir, fields))


def run_approx_top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    fields = ("hits.product.v2ProductName", "hits.product.v2ProductCategory", "hits.product.productQuantity")
    return approx_top_products(read_sessions(spark, data_dir, fields), k)


def run_bootstrap_auc_interval(spark: SparkSession, data_dir: str, resamples: int = 200, level: float = 0.95) -> DataFrame:
    """Exact evaluate-window AUC of both weight sets with a bootstrap interval."""
    scores = WeightedScores(spark, data_dir)
    rows = []
    for name, scored in (("basic", scores.basic()), ("session", scores.session())):
        part = scored.where(F.col("split") == "evaluate").select("probability", C.LABEL).persist()
        try:
            auc = roc_auc(part, "probability", C.LABEL, counts=class_counts(part, C.LABEL))
            low, high = bootstrap_auc(part, "probability", C.LABEL, resamples, level)
        finally:
            part.unpersist()
        rows.append((name, auc, low, high))
    return spark.createDataFrame(rows, "model_name string, roc_auc double, low double, high double")
