"""Refits of the nine-feature model: how well it holds up over time, and whether a new fit should serve."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import columns as C
from shopsignal.operators.auc import class_counts, roc_auc
from shopsignal.plans import model as M
from shopsignal.plans.features import SESSION_KEY
from shopsignal.plans.weights import SESSION, first_visit_values, score_with_weights, weight_set
from shopsignal.runtime import output_path, source_tag
from shopsignal.sources.tables import read_sessions, read_weights
from shopsignal.sources.versions import current_table, replace_table

VISITOR = "fullVisitorId"
FITS_AT_ONCE = 6  # small fits leave most of a cluster idle
MERGED_FROM = 50_000  # train rows; fewer are quick to pass over, and may have no finite fit, where the last digits decide

# ---------------------------------------------------------------------------
# Month by month


def dated_first_visits(sessions: DataFrame) -> DataFrame:
    """First visits with at least one hit and their month, features and the month of the visitor's first return purchase."""
    month = F.substring("date", 1, 6)
    bought = sessions.where(C.return_purchase()).groupBy(VISITOR).agg(F.min(month).alias("bought"))
    visits = sessions.where(C.first_visit() & C.has_hits()).select(
        month.alias("month"), C.session_id().alias("unique_session_id"), *first_visit_values(VISITOR)
    )
    return visits.join(bought, VISITOR, "left").drop(VISITOR)


def _merged(visits: DataFrame, label) -> DataFrame:
    """Feature rows; visits that share all features but their progress become one with the furthest progress."""
    keys = [C.LABEL, *SESSION_KEY[2:]]
    rows = visits.withColumn(C.LABEL, F.coalesce(label, F.lit(False)).cast("long"))
    return rows.groupBy("unique_session_id", *keys).agg(F.max("latest_ecommerce_progress").alias("latest_ecommerce_progress"))


def walk_forward_evaluation(sessions: DataFrame) -> DataFrame:
    """For every month: a model fitted on what was known before it, tested on the month's first visits.

    Train labels count only purchases dated before the month; test labels count
    all.  ``roc_auc`` is null if the train or the test rows hold one class.
    """
    spark = sessions.sparkSession
    visits = dated_first_visits(sessions).persist()
    months = sorted(r[0] for r in visits.select("month").distinct().collect())  # bounded by the calendar

    def evaluate(month: str) -> tuple:
        train = _merged(visits.where(F.col("month") < month), F.col("bought") < month).persist()
        test = _merged(visits.where(F.col("month") == month), F.col("bought").isNotNull()).persist()
        try:
            (n, positives), (tested, hits) = class_counts(train, C.LABEL), class_counts(test, C.LABEL)
            auc = None
            if 0 < positives < n and 0 < hits < tested:
                fit = M.fit_merged if n >= MERGED_FROM else M.fit
                scored = M.with_probability(fit(M.session_pipeline(), train.drop("unique_session_id")), test)
                auc = roc_auc(scored, M.PROB, C.LABEL, counts=(tested, hits))
            return month, n, positives, tested, hits, auc
        finally:
            train.unpersist()
            test.unpersist()

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        rows = list(pool.map(evaluate, months[1:]))
    visits.unpersist()
    return spark.createDataFrame(
        rows, "month string, train_rows bigint, train_positives bigint, test_rows bigint, test_positives bigint, roc_auc double"
    )


def run_walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return walk_forward_evaluation(read_sessions(spark, data_dir))


# ---------------------------------------------------------------------------
# Current against new

CURRENT, NEW = "current", "new"


def serving_path(spark: SparkSession, data_dir: str) -> str:
    """Where it is recorded which model serves."""
    return output_path(spark, "serving_model", source_tag(data_dir))


def serving_model(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    """The fitted model that serves; None while the fixed weights do, or before the first comparison."""
    record = current_table(spark, serving_path(spark, data_dir))
    folder = record and record.where("serves").first()["folder"]
    return PipelineModel.load(folder) if folder else None


def run_promote_better_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the nine-feature model anew; it serves from now on only if it beats the fixed weights on the evaluate window.

    The record of both models replaces the last one as a whole, so that a
    scoring job reads either the old or the new choice, and each model stays
    where it is for going back.
    """
    study = M.Study(spark, data_dir)
    rows = study.session("evaluate").persist()
    try:
        counts = class_counts(rows, C.LABEL)
        current = score_with_weights(rows, weight_set(read_weights(spark, data_dir), SESSION))
        aucs, folder = {CURRENT: roc_auc(current, "probability", C.LABEL, counts=counts), NEW: None}, None
        try:
            fitted = M.fit(M.session_pipeline(), study.session("train").drop("unique_session_id"))
            folder = M.save_model(spark, fitted, output_path(spark, "candidates", source_tag(data_dir)), M.SESSION_MODEL)
            aucs[NEW] = roc_auc(M.with_probability(fitted, rows), M.PROB, C.LABEL, counts=counts)
        except M.SingleClassError:
            pass  # nothing to learn from yet: the current model stays
    finally:
        rows.unpersist()
    better = None not in aucs.values() and aucs[NEW] > aucs[CURRENT]
    table = spark.createDataFrame(
        [(CURRENT, *counts, aucs[CURRENT], not better, None), (NEW, *counts, aucs[NEW], better, folder)],
        "model string, rows bigint, positives bigint, roc_auc double, serves boolean, folder string",
    )
    return replace_table(table, serving_path(spark, data_dir)).drop("folder")
