"""How far a freshly fitted model has moved from the stored weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.plans import model as M
from shopsignal.plans.features import _categorical_pairs
from shopsignal.plans.weights import SESSION, weight_set
from shopsignal.sources.tables import read_weights


def most_frequent_levels(rows: DataFrame) -> DataFrame:
    """(term, level): the most frequent non-NULL value of each categorical feature, the first by text among ties."""
    pairs = _categorical_pairs(rows).where(F.col("level").isNotNull())
    counts = pairs.groupBy(F.col("feature").alias("term"), "level").agg(F.count(F.lit(1)).alias("_rows"))
    return counts.groupBy("term").agg(F.min(F.struct(-F.col("_rows"), "level"))["level"].alias("level"))


def weights_drift(fitted: DataFrame, stored: DataFrame, bases: DataFrame) -> DataFrame:
    """Both weights of every (term, level) that either side holds, and their difference from a common base.

    A categorical term's weights are only defined up to a constant that the
    intercept can take over.  So each is compared less the weight of the term's
    base level, and the intercept with all base weights added.
    """
    none = F.lit(None).cast("double")
    both = (
        fitted.select("term", "level", F.col("weight").alias("fitted_weight"), none.alias("stored_weight"))
        .unionByName(stored.select("term", "level", none.alias("fitted_weight"), F.col("weight").alias("stored_weight")))
        .groupBy("term", "level")
        .agg(F.max("fitted_weight").alias("fitted_weight"), F.max("stored_weight").alias("stored_weight"))
    )
    base_weights = both.join(bases, ["term", "level"], "left_semi").select(
        "term", F.col("fitted_weight").alias("_fitted"), F.col("stored_weight").alias("_stored")
    )
    moved = base_weights.agg((-F.sum("_fitted")).alias("_fitted"), (-F.sum("_stored")).alias("_stored"))
    shifts = base_weights.unionByName(moved.select(F.lit("intercept").alias("term"), "_fitted", "_stored"))
    relative = both.join(F.broadcast(shifts), "term", "left").select(  # one row per categorical term and the intercept
        "term",
        "level",
        "fitted_weight",
        "stored_weight",
        (F.col("fitted_weight") - F.coalesce("_fitted", F.lit(0.0))).alias("fitted_relative"),
        (F.col("stored_weight") - F.coalesce("_stored", F.lit(0.0))).alias("stored_relative"),
    )
    return relative.withColumn("drift", F.col("fitted_relative") - F.col("stored_relative"))


def run_session_weights_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the nine-feature model fitted now against the stored session weights; stores no model."""
    study = M.Study(spark, data_dir)
    train = study.session("train")
    fitted = M.model_weights(spark, M.fit(M.session_pipeline(), train.drop("unique_session_id")))
    bases = most_frequent_levels(train.withColumn("split", F.lit("train")))
    return weights_drift(fitted, weight_set(read_weights(spark, data_dir), SESSION), bases)
