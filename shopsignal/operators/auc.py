"""ROC AUC of scored, labelled rows.

The area is the probability that a random positive row scores above a random
negative row, ties counting one half.  MLlib's binary evaluator computes it in
a distributed way: counts per distinct score, a range-partitioned sort of the
distinct scores, per-partition cumulative counts (one number per partition to
the driver) and the trapezoid sum, which gives ties exactly half credit.
With ``num_bins=0`` the curve is not down-sampled, so the area is exact.

Rows are first counted per (score, label) and handed to the evaluator as
weighted points, so its sort works on distinct scores rather than rows.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_counts(scored: DataFrame, label_col: str) -> tuple[int, int]:
    """(rows, positive rows)."""
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label_col) == 1).alias("p")).first()
    return int(row["n"]), int(row["p"])


def roc_auc(scored: DataFrame, score_col: str, label_col: str, num_bins: int = 0, counts=None) -> float | None:
    """Area under the ROC curve; None when either class is absent.

    ``num_bins > 0`` groups consecutive distinct scores into about that many
    bins, trading exactness for a smaller sort.
    """
    rows, positives = counts if counts is not None else class_counts(scored, label_col)
    if positives == 0 or positives == rows:
        return None
    points = scored.groupBy(
        F.col(score_col).cast("double").alias("_score"), F.col(label_col).cast("double").alias("_label")
    ).agg(F.count(F.lit(1)).cast("double").alias("_w"))
    return _area(points, num_bins)


def _area(points: DataFrame, num_bins: int) -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", weightCol="_w", metricName="areaUnderROC", numBins=num_bins
    )
    return float(evaluator.evaluate(points))


def roc_auc_by_group(scored: DataFrame, group_col: str, score_col: str, label_col: str, num_bins: int = 0) -> list:
    """[(group, rows, positives, auc)] for every group value, from one aggregation of the rows.

    Meant for a handful of groups (windows, models): the weighted points of all
    groups are built and kept once, then each group's area is computed on them.
    """
    points = (
        scored.groupBy(
            F.col(group_col).alias("_g"),
            F.col(score_col).cast("double").alias("_score"),
            F.col(label_col).cast("double").alias("_label"),
        )
        .agg(F.count(F.lit(1)).cast("double").alias("_w"))
        .persist()
    )
    try:
        totals = points.groupBy("_g").agg(
            F.sum("_w").cast("long").alias("n"), F.sum(F.when(F.col("_label") == 1, F.col("_w"))).cast("long").alias("p")
        ).collect()
        out = []
        for row in sorted(totals, key=lambda r: str(r["_g"])):
            n, p = int(row["n"]), int(row["p"] or 0)
            auc = None if p == 0 or p == n else _area(points.where(F.col("_g") == row["_g"]).drop("_g"), num_bins)
            out.append((row["_g"], n, p, auc))
        return out
    finally:
        points.unpersist()
