"""The propensity study end to end, and the ranking jobs on model 2's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import columns as C
from shopsignal.plans import model as M
from shopsignal.plans import targeting as T
from shopsignal.sources.versions import replace_table

PROBS = f"predicted_{C.LABEL}_probs"


def ranking_of_predictions(predictions: DataFrame) -> DataFrame:
    """Rank predicted rows by the probability of label 1."""
    prob1 = F.filter(F.col(PROBS), lambda e: e["label"] == 1)[0]["prob"]
    scored = predictions.select(T.ID, prob1.alias("prob"), C.LABEL)
    return T.rank_by_probability(scored, "prob").select("rank", T.ID, "prob", C.LABEL)


def run_rank_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-window first visits ranked by model 2's purchase probability."""
    study = M.Study(spark, data_dir)
    model = M._stored_or_trained(study, M.SESSION_MODEL)
    scored = study.session("score")
    probs = M.with_probability(model, scored, "prob").select(T.ID, "prob", C.LABEL)
    return T.rank_by_probability(probs, "prob").select("rank", T.ID, "prob", C.LABEL)


def run_targeting_lift(spark: SparkSession, data_dir: str, percent: float = 6) -> DataFrame:
    """Buyer rate and capture in the top ``percent`` of model 2's ranking against the overall rate."""
    return T.targeting_lift(run_rank_visitors(spark, data_dir), percent)


STUDY_SCHEMA = (
    "model_name string, train_rows bigint, train_positives bigint, eval_rows bigint, eval_positives bigint, roc_auc double"
)


def propensity_study(
    spark: SparkSession, data_dir: str, windows=C.DEFAULT_WINDOWS, k: int = 10, percent: float = 6
) -> DataFrame:
    """Labels, both feature sets, both models trained, stored and evaluated, and new visitors scored.

    Writes, replacing earlier runs: both models, the evaluation table, the
    predictions of the score window, the ranking with the lift of its top
    ``percent``, and a preview of the ``k`` longest first visits.  Returns one
    row per model with its training and evaluation counts and grade.
    """
    from shopsignal.plans.features import longest_first_visits

    study = M.Study(spark, data_dir, windows)
    study.persist_features()
    try:
        train_basic = study.basic("train")
        train_session = study.session("train")
        basic_model = study.train_basic()
        session_model = study.train_session()
        basic_counts = M.class_counts(train_basic, C.LABEL)
        session_counts = M.class_counts(train_session, C.LABEL)
        evaluations = study.evaluation_rows(basic_model, session_model)
        table = spark.createDataFrame(
            [
                (e["model_name"], tc[0], tc[1], e["rows"], e["positives"], e["roc_auc"])
                for e, tc in zip(evaluations, (basic_counts, session_counts))
            ],
            STUDY_SCHEMA,
        ).transform(M.graded)
        evaluation = replace_table(table, study.table_path("evaluation"))
        predictions = M.score_new_visitors(study, session_model)
        ranking = replace_table(ranking_of_predictions(predictions), study.table_path("ranking"))
        replace_table(T.targeting_lift(ranking, percent), study.table_path("lift"))
        preview = longest_first_visits(study.inputs.sessions, study.inputs.labels, k)
        replace_table(preview, study.table_path("longest_first_visits"))
    finally:
        study.release_features()
    return evaluation


def run_propensity_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return propensity_study(spark, data_dir)

