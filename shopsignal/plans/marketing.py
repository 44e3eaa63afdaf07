"""The nightly marketing list: new export lines in, the most promising first-time visitors out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import columns as C
from shopsignal.plans import targeting as T
from shopsignal.plans.weights import SESSION, first_visit_values, score_with_weights, weight_set
from shopsignal.runtime import output_path, source_tag
from shopsignal.sources.exports import merge_exports, merged_store_path
from shopsignal.sources.tables import read_export_lines, read_sessions, read_weights
from shopsignal.sources.versions import replace_table

VISITOR = "fullVisitorId"
SCORE_WINDOW = C.DEFAULT_WINDOWS[-1:]


def _with_logit(sessions: DataFrame, weights: DataFrame) -> DataFrame:
    """Sessions with the logit of first visits that can be targeted; null for all others."""
    values = sessions.select(F.struct(*sessions.columns).alias("_row"), (C.first_visit() & C.has_hits()).alias("_scored"), *first_visit_values())
    scored = score_with_weights(values, weights)
    return scored.select("_row.*", F.when(F.col("_scored"), F.col("logit")).alias("logit"))


def targeting_list(sessions: DataFrame, weights: DataFrame, percent: float = 6, window=SCORE_WINDOW) -> DataFrame:
    """The top ``percent`` of first-time visitors in ``window`` by purchase probability: rank, visitor, probability.

    A visitor with several first visits counts with the most promising one.
    """
    recent = sessions.where(C.in_windows(F.col("date"), window))
    scored = _with_logit(recent, weights).where("logit is not null")
    visitors = scored.groupBy(VISITOR).agg(C.sigmoid(F.max("logit")).alias("probability"))
    ranked = T.rank_by_probability(visitors, "probability", VISITOR)
    return ranked.where(F.col("rank") <= T.top_slice_size(ranked.count(), percent)).select("rank", VISITOR, "probability")


def targeting_list_path(spark: SparkSession, data_dir: str) -> str:
    """Where the current list lies."""
    return output_path(spark, "targeting_list", source_tag(data_dir))


def run_nightly_targeting_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export lines into the session store, score its first visits afresh and publish the list.

    Store, quarantine and list replace those of the last run as whole tables,
    so that campaigns may read them at any time and a repeated run changes nothing.
    """
    weights = weight_set(read_weights(spark, data_dir), SESSION)
    # Rows of one session that landed together differ at times; the store keeps the most promising one.
    store = _with_logit(read_sessions(spark, data_dir), weights)
    merged, _ = merge_exports(store, read_export_lines(spark, data_dir), merged_store_path(spark, data_dir), prefer="logit")
    return replace_table(targeting_list(merged, weights), targeting_list_path(spark, data_dir))
