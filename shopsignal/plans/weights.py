"""Scoring with fixed logistic weights from the weights table, and the reports built on it.

A weight set holds an intercept, one weight (and optional NULL fill value) per
numeric term, and one weight per categorical term and level.  Numeric weights
are a handful of numbers fixed by the model's feature list and become
literals of the scoring expression.  Level weights are joined on exact text,
by the join that the planner picks from their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import columns as C
from shopsignal.operators.auc import class_counts, roc_auc, roc_auc_by_group
from shopsignal.plans import targeting as T
from shopsignal.plans.explore import LABEL_FIELDS, return_buyer_label
from shopsignal.plans.features import (
    BASIC_FEATURES,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    SESSION_COLUMNS,
    SESSION_ROWS_SQL,
    FeatureInputs,
    _BASIC_ROWS_SQL,
    _categorical_pairs,
)
from shopsignal.sources.tables import read_sessions, read_weights

BASIC = "basic"
SESSION = "session"
TERMS = {BASIC: (BASIC_FEATURES, ()), SESSION: (NUMERIC_FEATURES, CATEGORICAL_FEATURES)}
ID = "unique_session_id"


def weight_set(weights: DataFrame, model_name: str) -> DataFrame:
    return weights.where(F.col("model_name") == model_name).dropDuplicates(["term", "level"])


def score_with_weights(
    rows: DataFrame,
    weights: DataFrame,
    numeric=NUMERIC_FEATURES,
    categorical=CATEGORICAL_FEATURES,
) -> DataFrame:
    """``rows`` plus ``logit``, ``probability`` and ``predicted`` (1 when probability > 0.5).

    ``weights`` is one weight set (term, level, weight, fill_value).  A NULL
    numeric value takes the term's fill value (contributing 0 if that is NULL
    too); a categorical value adds the weight of its exact level, 0 when no
    level matches or the value is NULL.
    """
    scalar_terms = ("intercept",) + tuple(numeric)
    scalars = {
        r["term"]: (r["weight"], r["fill_value"])
        for r in weights.where(F.col("level").isNull() & F.col("term").isin(*scalar_terms)).collect()
    }
    logit = F.lit(float(scalars.get("intercept", (0.0, None))[0]))
    for term in numeric:
        if term not in scalars:
            continue
        weight, fill = scalars[term]
        value = F.col(term).cast("double")
        if fill is not None:
            value = F.coalesce(value, F.lit(float(fill)))
        logit = logit + F.coalesce(F.lit(float(weight)) * value, F.lit(0.0))

    scored = rows
    if categorical:
        levels = weights.where(F.col("term").isin(*categorical) & F.col("level").isNotNull()).select(
            "term", "level", "weight"
        )
        for term in categorical:
            table = levels.where(F.col("term") == term).select(
                F.col("level").alias(f"_level_{term}"), F.col("weight").alias(f"_w_{term}")
            )
            scored = scored.join(table, scored[term] == table[f"_level_{term}"], "left").drop(f"_level_{term}")
            logit = logit + F.coalesce(F.col(f"_w_{term}"), F.lit(0.0))
    probability = C.sigmoid(F.col("logit"))
    out = scored.withColumn("logit", logit).withColumn("probability", probability)
    out = out.withColumn("predicted", F.when(F.col("probability") > 0.5, 1).otherwise(0).cast("long"))
    return out.select(*rows.columns, "logit", "probability", "predicted")


def first_visit_values(*keep: str) -> list[Column]:
    """The nine features of a session from its own values, after the columns ``keep``."""
    return [
        *[F.col(c) for c in keep],
        C.session_progress().alias("latest_ecommerce_progress"),
        C.null_as("totals.bounces", 0).alias("bounces"),
        C.null_as("totals.timeOnSite", 0).alias("time_on_site"),
        F.col("totals.pageviews").alias("pageviews"),
        F.col("trafficSource.source").alias("source"),
        F.col("trafficSource.medium").alias("medium"),
        F.col("channelGrouping"),
        F.col("device.deviceCategory").alias("deviceCategory"),
        C.null_as("geoNetwork.country", "").alias("country"),
    ]


def _weights_sql(model_name: str, numeric, categorical) -> tuple[str, str]:
    """(join clauses, logit expression) of the SQL form of :func:`score_with_weights`."""
    w = f"(SELECT DISTINCT term, level, weight, fill_value FROM propensity_weights WHERE model_name = '{model_name}')"
    joins = [f"LEFT JOIN {w} wi ON wi.term = 'intercept' AND wi.level IS NULL"]
    logit = "COALESCE(wi.weight, 0.0)"
    for i, term in enumerate(numeric):
        joins.append(f"LEFT JOIN {w} wn{i} ON wn{i}.term = '{term}' AND wn{i}.level IS NULL")
        logit = f"({logit} + COALESCE(wn{i}.weight * COALESCE(CAST(f.{term} AS DOUBLE), wn{i}.fill_value), 0.0))"
    for i, term in enumerate(categorical):
        joins.append(f"LEFT JOIN {w} wc{i} ON wc{i}.term = '{term}' AND wc{i}.level = f.{term}")
        logit = f"({logit} + COALESCE(wc{i}.weight, 0.0))"
    return " ".join(joins), logit


def _scored_sql(rows_sql: str, columns, model_name: str, numeric, categorical) -> str:
    joins, logit = _weights_sql(model_name, numeric, categorical)
    cols = ", ".join(f"f.{c}" for c in columns)
    return f"""
SELECT {cols}, logit, 1.0 / (1.0 + exp(-logit)) AS probability,
       CAST(CASE WHEN 1.0 / (1.0 + exp(-logit)) > 0.5 THEN 1 ELSE 0 END AS BIGINT) AS predicted
FROM (SELECT {cols}, {logit} AS logit FROM ({rows_sql}) f {joins}) f
"""


_SESSION_ROWS_SQL = SESSION_ROWS_SQL
BASIC_SCORE_COLUMNS = ("split", "fullVisitorId", "visitId", "bounces", "time_on_site", C.LABEL)

SCORE_BASIC_WITH_WEIGHTS_SQL = _scored_sql(_BASIC_ROWS_SQL, BASIC_SCORE_COLUMNS, BASIC, BASIC_FEATURES, ())
SCORE_SESSION_WITH_WEIGHTS_SQL = _scored_sql(
    _SESSION_ROWS_SQL, SESSION_COLUMNS, SESSION, NUMERIC_FEATURES, CATEGORICAL_FEATURES
)


class WeightedScores:
    """Feature rows of one data folder scored with both stored weight sets."""

    def __init__(self, spark: SparkSession, data_dir: str, windows=C.DEFAULT_WINDOWS):
        self.spark = spark
        self.inputs = FeatureInputs(spark, data_dir)
        self.weights = read_weights(spark, data_dir)
        self.windows = windows

    def basic(self) -> DataFrame:
        rows = self.inputs.basic_rows(self.windows[:2]).select(*BASIC_SCORE_COLUMNS)
        return score_with_weights(rows, weight_set(self.weights, BASIC), BASIC_FEATURES, ())

    def session(self) -> DataFrame:
        rows = self.inputs.session_rows(self.windows).select(*SESSION_COLUMNS)
        return score_with_weights(rows, weight_set(self.weights, SESSION))

    def ranked(self, split: str) -> DataFrame:
        rows = self.session().where(F.col("split") == split).select(ID, "probability", C.LABEL)
        return T.rank_by_probability(rows, "probability")


def run_score_basic_with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeightedScores(spark, data_dir).basic()


def run_score_session_with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeightedScores(spark, data_dir).session()


def run_rank_visitors_with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeightedScores(spark, data_dir).ranked("score").select("rank", ID, "probability", C.LABEL)


def run_targeting_lift_with_weights(spark: SparkSession, data_dir: str, percent: float = 6) -> DataFrame:
    return T.targeting_lift(WeightedScores(spark, data_dir).ranked("score"), percent)


def run_gain_chart_with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.gain_chart(WeightedScores(spark, data_dir).ranked("score"))


def run_calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.calibration_by_decile(WeightedScores(spark, data_dir).ranked("evaluate"), "probability")


def _auc_rows(scored: DataFrame, model_name: str, splits, num_bins: int = 0):
    """(model, split, rows, positives, auc) per split present in ``scored``."""
    rows = roc_auc_by_group(scored.where(F.col("split").isin(*splits)), "split", "probability", C.LABEL, num_bins)
    return [(model_name, split, n, p, auc) for split, n, p, auc in rows]


def run_roc_auc_with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC and grade of both weight sets in every window."""
    scores = WeightedScores(spark, data_dir)
    scores.inputs.labels = scores.inputs.labels.persist()  # shared by both feature sets
    try:
        rows = _auc_rows(scores.basic(), BASIC, [w[0] for w in scores.windows[:2]])
        rows += _auc_rows(scores.session(), SESSION, [w[0] for w in scores.windows])
    finally:
        scores.inputs.labels.unpersist()
    df = spark.createDataFrame(rows, "model_name string, split string, rows bigint, positives bigint, roc_auc double")
    return df.withColumn("model_quality", C.quality_grade(F.col("roc_auc")))


def run_approx_roc_auc(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    """ROC AUC of the session weights on the evaluate window from about ``num_bins`` score bins."""
    scored = WeightedScores(spark, data_dir).session().where(F.col("split") == "evaluate")
    part = scored.select("probability", C.LABEL).persist()
    try:
        n, positives = class_counts(part, C.LABEL)
        auc = roc_auc(part, "probability", C.LABEL, num_bins=num_bins, counts=(n, positives))
    finally:
        part.unpersist()
    return spark.createDataFrame([(n, positives, auc)], "rows bigint, positives bigint, roc_auc_estimate double")


def run_monthly_propensity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean probability of first visits under the basic weights, next to the observed label rate."""
    sessions = read_sessions(spark, data_dir, ("fullVisitorId", "date", "totals.newVisits", "totals.bounces", "totals.timeOnSite"))
    labels = return_buyer_label(read_sessions(spark, data_dir, LABEL_FIELDS))
    rows = sessions.where(C.first_visit()).select(
        "fullVisitorId",
        F.substring("date", 1, 6).alias("month"),
        C.null_as("totals.bounces", 0).alias("bounces"),
        C.null_as("totals.timeOnSite", 0).alias("time_on_site"),
    )
    labelled = rows.join(labels, "fullVisitorId", "left")
    scored = score_with_weights(labelled, weight_set(read_weights(spark, data_dir), BASIC), BASIC_FEATURES, ())
    return scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        C.ratio(F.count_if(F.col(C.LABEL) == 1), F.count(F.lit(1))).alias("observed_rate"),
    )


def run_unweighted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical values of the feature rows (all windows) without a weight in the session set."""
    scores = WeightedScores(spark, data_dir)
    pairs = _categorical_pairs(scores.inputs.session_rows(scores.windows))
    counts = pairs.groupBy(F.col("feature").alias("term"), "level").agg(F.count(F.lit(1)).alias("rows"))
    weighted = weight_set(scores.weights, SESSION).where(F.col("level").isNotNull()).select(
        F.col("term").alias("_term"), F.col("level").alias("_level")
    )
    cond = (counts["term"] == weighted["_term"]) & (counts["level"] == weighted["_level"])
    return counts.join(weighted, cond, "left_anti")


UNWEIGHTED_LEVELS_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS term, {f} AS level, COUNT(*) AS rows FROM ({_SESSION_ROWS_SQL}) f{i}
WHERE NOT EXISTS (SELECT 1 FROM propensity_weights w WHERE w.model_name = 'session' AND w.term = '{f}' AND w.level = f{i}.{f})
GROUP BY {f}"""
    for i, f in enumerate(CATEGORICAL_FEATURES)
)

MONTHLY_PROPENSITY_TREND_SQL = f"""
WITH l AS (SELECT fullVisitorId,
                  MAX(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS label
           FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY fullVisitorId),
     r AS (SELECT substr(s.date, 1, 6) AS month, COALESCE(s.totals.bounces, 0) AS bounces,
                  COALESCE(s.totals.timeOnSite, 0) AS time_on_site, l.label AS {C.LABEL}
           FROM web_sessions s LEFT JOIN l ON s.fullVisitorId = l.fullVisitorId WHERE s.totals.newVisits = 1)
SELECT month, COUNT(*) AS rows, AVG(probability) AS mean_probability,
       CAST(COUNT(*) FILTER (WHERE {C.LABEL} = 1) AS DOUBLE) / COUNT(*) AS observed_rate
FROM ({_scored_sql('SELECT * FROM r', ('month', 'bounces', 'time_on_site', C.LABEL), BASIC, BASIC_FEATURES, ()).replace('FROM (SELECT * FROM r) f', 'FROM r f')}) s
GROUP BY month
"""

RANK_VISITORS_WITH_WEIGHTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY probability DESC, {ID}) AS BIGINT) AS rank, {ID}, probability, {C.LABEL}
FROM ({SCORE_SESSION_WITH_WEIGHTS_SQL}) s WHERE split = 'score'
"""

TARGETING_LIFT_WITH_WEIGHTS_SQL = f"""
WITH r AS ({RANK_VISITORS_WITH_WEIGHTS_SQL}),
     n AS (SELECT COUNT(*) AS n, CAST(CEIL(6 * COUNT(*) / 100.0) AS BIGINT) AS n_top,
                  COUNT(*) FILTER (WHERE {C.LABEL} = 1) AS buyers FROM r),
     t AS (SELECT COUNT(*) FILTER (WHERE {C.LABEL} = 1) AS top_buyers FROM r, n WHERE r.rank <= n.n_top)
SELECT n.n, n.n_top, t.top_buyers, n.buyers,
       CAST(t.top_buyers AS DOUBLE) / NULLIF(n.n_top, 0) AS top_rate,
       CAST(n.buyers AS DOUBLE) / NULLIF(n.n, 0) AS base_rate,
       CAST(t.top_buyers AS DOUBLE) / NULLIF(n.buyers, 0) AS capture,
       (CAST(t.top_buyers AS DOUBLE) / NULLIF(n.n_top, 0)) / NULLIF(CAST(n.buyers AS DOUBLE) / NULLIF(n.n, 0), 0) AS lift
FROM n, t
"""

GAIN_CHART_WITH_WEIGHTS_SQL = f"""
WITH r AS ({RANK_VISITORS_WITH_WEIGHTS_SQL}),
     n AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE {C.LABEL} = 1) AS buyers FROM r),
     d AS (SELECT CAST(CEIL(10.0 * r.rank / n.n) AS BIGINT) AS decile, COUNT(*) AS rows,
                  COUNT(*) FILTER (WHERE {C.LABEL} = 1) AS buyers FROM r, n GROUP BY 1),
     c AS (SELECT decile, rows, buyers, CAST(SUM(rows) OVER (ORDER BY decile) AS BIGINT) AS cum_rows,
                  CAST(SUM(buyers) OVER (ORDER BY decile) AS BIGINT) AS cum_buyers FROM d)
SELECT c.decile, c.rows, c.buyers, c.cum_rows, c.cum_buyers, CAST(c.cum_buyers AS DOUBLE) / NULLIF(n.buyers, 0) AS cum_capture,
       (CAST(c.cum_buyers AS DOUBLE) / c.cum_rows) / NULLIF(CAST(n.buyers AS DOUBLE) / n.n, 0) AS cum_lift
FROM c, n
"""

CALIBRATION_BY_DECILE_SQL = f"""
WITH r AS (SELECT ROW_NUMBER() OVER (ORDER BY probability DESC, {ID}) AS rank, probability, {C.LABEL}
           FROM ({SCORE_SESSION_WITH_WEIGHTS_SQL}) s WHERE split = 'evaluate'),
     n AS (SELECT COUNT(*) AS n FROM r)
SELECT CAST(CEIL(10.0 * rank / n.n) AS BIGINT) AS decile, COUNT(*) AS rows, AVG(probability) AS mean_probability,
       CAST(COUNT(*) FILTER (WHERE {C.LABEL} = 1) AS DOUBLE) / COUNT(*) AS observed_rate,
       CAST(COUNT(*) FILTER (WHERE {C.LABEL} = 1) AS DOUBLE) / COUNT(*) - AVG(probability) AS gap
FROM r, n GROUP BY 1
"""
