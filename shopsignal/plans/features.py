"""Labelled feature sets of first visits, split by date window.

The label of a visitor looks at all dates; feature rows are first visits
(``totals.newVisits = 1``) whose date falls in one of the study windows.
Labels are built once per run with a visitor-level aggregate and attached to
feature rows with an equi-join on the visitor; adaptive execution chooses
broadcast or sort-merge from the runtime size of the label table and splits
a skewed visitor partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import columns as C
from shopsignal.operators.ranking import global_rank, top_k
from shopsignal.plans.explore import LABEL_FIELDS, return_buyer_label
from shopsignal.sources.tables import read_sessions

VISITOR = "fullVisitorId"
NUMERIC_FEATURES = ("latest_ecommerce_progress", "bounces", "time_on_site", "pageviews")
CATEGORICAL_FEATURES = ("source", "medium", "channelGrouping", "deviceCategory", "country")
BASIC_FEATURES = ("bounces", "time_on_site")
SESSION_KEY = (
    "split",
    "unique_session_id",
    "bounces",
    "time_on_site",
    "pageviews",
    "source",
    "medium",
    "channelGrouping",
    "deviceCategory",
    "country",
)
SESSION_COLUMNS = ("split", "unique_session_id", C.LABEL, "latest_ecommerce_progress") + SESSION_KEY[2:]

BASIC_WINDOWS = C.DEFAULT_WINDOWS[:2]

FEATURE_FIELDS = (
    VISITOR,
    "visitId",
    "date",
    "channelGrouping",
    "totals.newVisits",
    "totals.bounces",
    "totals.timeOnSite",
    "totals.pageviews",
    "trafficSource.source",
    "trafficSource.medium",
    "device.deviceCategory",
    "geoNetwork.country",
    "hits.eCommerceAction.action_type",
)
ALL_FIELDS = tuple(dict.fromkeys(FEATURE_FIELDS + LABEL_FIELDS))


def _window_sql(windows=C.DEFAULT_WINDOWS) -> str:
    cases = " ".join(f"WHEN date BETWEEN '{a}' AND '{b}' THEN '{n}'" for n, a, b in windows)
    return f"CASE {cases} END"


_LABELS_SQL = """
SELECT fullVisitorId,
       CAST(MAX(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS label
FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY fullVisitorId
"""

_PROGRESS_SQL = (
    "list_max(list_transform(hits, lambda h: CASE WHEN regexp_full_match(h.eCommerceAction.action_type, '[+-]?[0-9]+') "
    "THEN TRY_CAST(h.eCommerceAction.action_type AS BIGINT) END))"
)

# ---------------------------------------------------------------------------
# Splits


def temporal_split(sessions: DataFrame, windows=C.DEFAULT_WINDOWS) -> DataFrame:
    """Every first-visit row with the name of the window holding its date (NULL if none)."""
    return sessions.where(C.first_visit()).select(
        VISITOR, "visitId", "date", C.split_of(F.col("date"), windows).alias("split")
    )


TEMPORAL_SPLIT_SQL = f"""
SELECT fullVisitorId, visitId, date, {_window_sql()} AS split
FROM web_sessions WHERE totals.newVisits = 1
"""

# ---------------------------------------------------------------------------
# Basic (two-feature) rows


def basic_feature_rows(sessions: DataFrame, labels: DataFrame, windows=BASIC_WINDOWS) -> DataFrame:
    """First visits in the windows with NULL bounces and time on site as 0, labelled; repeats stay.

    Keeps the visitor and visit ids for scoring; :func:`basic_features` drops them.
    """
    rows = sessions.where(C.first_visit() & C.in_windows(F.col("date"), windows)).select(
        C.split_of(F.col("date"), windows).alias("split"),
        VISITOR,
        "visitId",
        C.null_as("totals.bounces", 0).alias("bounces"),
        C.null_as("totals.timeOnSite", 0).alias("time_on_site"),
    )
    return rows.join(labels, VISITOR).select("split", VISITOR, "visitId", "bounces", "time_on_site", C.LABEL)


def basic_features(sessions: DataFrame, labels: DataFrame, windows=BASIC_WINDOWS) -> DataFrame:
    return basic_feature_rows(sessions, labels, windows).select("split", "bounces", "time_on_site", C.LABEL)


_BASIC_ROWS_SQL = f"""
SELECT {_window_sql(BASIC_WINDOWS)} AS split, s.fullVisitorId, s.visitId,
       COALESCE(s.totals.bounces, 0) AS bounces, COALESCE(s.totals.timeOnSite, 0) AS time_on_site,
       l.label AS will_buy_on_return_visit
FROM web_sessions s JOIN ({_LABELS_SQL}) l ON s.fullVisitorId = l.fullVisitorId
WHERE s.totals.newVisits = 1 AND ({' OR '.join(f"date BETWEEN '{a}' AND '{b}'" for _, a, b in BASIC_WINDOWS)})
"""

BASIC_FEATURES_SQL = f"SELECT split, bounces, time_on_site, will_buy_on_return_visit FROM ({_BASIC_ROWS_SQL}) b"


def longest_first_visits(sessions: DataFrame, labels: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` first visits (any date) with the longest time on site, with bounce flag and label."""
    rows = sessions.where(C.first_visit()).select(
        VISITOR,
        C.null_as("totals.bounces", 0).alias("bounces"),
        C.null_as("totals.timeOnSite", 0).alias("time_on_site"),
    )
    labelled = rows.join(labels, VISITOR).drop(VISITOR)
    order = (F.col("time_on_site").desc(), F.col("bounces").asc(), F.col(C.LABEL).asc())
    return top_k(labelled, order, k).select("rank", "bounces", "time_on_site", C.LABEL)


LONGEST_FIRST_VISITS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY time_on_site DESC, bounces, will_buy_on_return_visit) AS BIGINT) AS rank,
       bounces, time_on_site, will_buy_on_return_visit
FROM (SELECT COALESCE(s.totals.bounces, 0) AS bounces, COALESCE(s.totals.timeOnSite, 0) AS time_on_site,
             l.label AS will_buy_on_return_visit
      FROM web_sessions s JOIN ({_LABELS_SQL}) l ON s.fullVisitorId = l.fullVisitorId
      WHERE s.totals.newVisits = 1) t
QUALIFY rank <= 10
"""

# ---------------------------------------------------------------------------
# Session (nine-feature) rows


def session_feature_rows(
    sessions: DataFrame, labels: DataFrame, windows=C.DEFAULT_WINDOWS, id_sep: str = "-"
) -> DataFrame:
    """Nine-feature labelled rows of first visits with at least one hit, one per distinct feature set.

    The checkout progress of each row is the maximum inside its hit array, so
    hits are never exploded; rows that share every key collapse in the final
    aggregate and keep the maximum of their progress values.  ``_visitor``
    carries the visitor behind each row for per-visitor counts.
    """
    rows = sessions.where(C.first_visit() & C.in_windows(F.col("date"), windows) & C.has_hits()).select(
        C.split_of(F.col("date"), windows).alias("split"),
        C.session_id(id_sep).alias("unique_session_id"),
        VISITOR,
        C.session_progress().alias("_progress"),
        C.null_as("totals.bounces", 0).alias("bounces"),
        C.null_as("totals.timeOnSite", 0).alias("time_on_site"),
        F.col("totals.pageviews").alias("pageviews"),
        F.col("trafficSource.source").alias("source"),
        F.col("trafficSource.medium").alias("medium"),
        "channelGrouping",
        F.col("device.deviceCategory").alias("deviceCategory"),
        C.null_as("geoNetwork.country", "").alias("country"),
    )
    labelled = rows.join(labels, VISITOR)
    return (
        labelled.groupBy("split", "unique_session_id", C.LABEL, *SESSION_KEY[2:])
        .agg(F.max("_progress").alias("latest_ecommerce_progress"), F.min(VISITOR).alias("_visitor"))
        .select(*SESSION_COLUMNS, "_visitor")
    )


def session_features(sessions: DataFrame, labels: DataFrame, windows=C.DEFAULT_WINDOWS, id_sep: str = "-") -> DataFrame:
    return session_feature_rows(sessions, labels, windows, id_sep).drop("_visitor")


def _session_rows_sql(id_sep: str = "-") -> str:
    windows = " OR ".join(f"date BETWEEN '{a}' AND '{b}'" for _, a, b in C.DEFAULT_WINDOWS)
    return f"""
SELECT split, unique_session_id, will_buy_on_return_visit, MAX(progress) AS latest_ecommerce_progress,
       bounces, time_on_site, pageviews, source, medium, channelGrouping, deviceCategory, country,
       MIN(fullVisitorId) AS visitor
FROM (SELECT {_window_sql()} AS split, s.fullVisitorId || '{id_sep}' || CAST(s.visitId AS VARCHAR) AS unique_session_id,
             s.fullVisitorId, l.label AS will_buy_on_return_visit, {_PROGRESS_SQL} AS progress,
             COALESCE(s.totals.bounces, 0) AS bounces, COALESCE(s.totals.timeOnSite, 0) AS time_on_site,
             s.totals.pageviews AS pageviews, s.trafficSource.source AS source, s.trafficSource.medium AS medium,
             s.channelGrouping, s.device.deviceCategory AS deviceCategory, COALESCE(s.geoNetwork.country, '') AS country
      FROM web_sessions s JOIN ({_LABELS_SQL}) l ON s.fullVisitorId = l.fullVisitorId
      WHERE s.totals.newVisits = 1 AND ({windows}) AND len(s.hits) > 0) r
GROUP BY ALL
"""


SESSION_ROWS_SQL = _session_rows_sql()

SESSION_FEATURES_SQL = f"""
SELECT split, unique_session_id, will_buy_on_return_visit, latest_ecommerce_progress, bounces, time_on_site,
       pageviews, source, medium, channelGrouping, deviceCategory, country
FROM ({SESSION_ROWS_SQL}) f
"""


def checkout_progress(sessions: DataFrame, id_sep: str = "-") -> DataFrame:
    """Furthest checkout step of every session (all dates), over all rows sharing its id."""
    rows = sessions.where(C.has_hits() & F.col(VISITOR).isNotNull() & F.col("visitId").isNotNull())
    return rows.groupBy(C.session_id(id_sep).alias("unique_session_id")).agg(
        F.max(C.session_progress()).alias("latest_ecommerce_progress")
    )


CHECKOUT_PROGRESS_SQL = f"""
SELECT fullVisitorId || '-' || CAST(visitId AS VARCHAR) AS unique_session_id, MAX({_PROGRESS_SQL}) AS latest_ecommerce_progress
FROM web_sessions
WHERE len(hits) > 0 AND fullVisitorId IS NOT NULL AND visitId IS NOT NULL
GROUP BY 1
"""

# ---------------------------------------------------------------------------
# Reports over the feature sets


def split_summary(basic_rows: DataFrame, session_rows: DataFrame) -> DataFrame:
    """Rows, positives and distinct visitors of both feature sets per window."""

    def summarize(df: DataFrame, name: str, visitor: str) -> DataFrame:
        return df.groupBy("split").agg(
            F.lit(name).alias("feature_set"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(C.LABEL) == 1).alias("positives"),
            F.count_distinct(visitor).alias("visitors"),
        )

    both = summarize(basic_rows, "basic", VISITOR).unionByName(summarize(session_rows, "session", "_visitor"))
    return both.select("feature_set", "split", "rows", "positives", "visitors")


SPLIT_SUMMARY_SQL = f"""
SELECT 'basic' AS feature_set, split, COUNT(*) AS rows, COUNT(*) FILTER (WHERE will_buy_on_return_visit = 1) AS positives,
       COUNT(DISTINCT fullVisitorId) AS visitors
FROM ({_BASIC_ROWS_SQL}) b GROUP BY split
UNION ALL
SELECT 'session', split, COUNT(*), COUNT(*) FILTER (WHERE will_buy_on_return_visit = 1), COUNT(DISTINCT visitor)
FROM ({SESSION_ROWS_SQL}) s GROUP BY split
"""


def _categorical_pairs(df: DataFrame, features=CATEGORICAL_FEATURES) -> DataFrame:
    """One row per (row, categorical feature): ``split``, ``feature``, ``level``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("level")) for f in features]))
    return df.select("split", pairs.alias("_p")).select("split", "_p.feature", "_p.level")


def feature_encoding_stats(session_rows: DataFrame) -> DataFrame:
    """Vocabulary of each categorical feature in the train split, most frequent first (ties by value)."""
    pairs = _categorical_pairs(session_rows.where(F.col("split") == "train")).where(F.col("level").isNotNull())
    counts = pairs.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("rows"))
    # Numbered over all features at once, then from each feature's first level: no task holds a whole vocabulary.
    ranked = global_rank(counts, [F.col("feature").asc(), F.col("rows").desc(), F.col("level").asc()], "_rank")
    firsts = ranked.groupBy("feature").agg(F.min("_rank").alias("_first"))  # one row per feature
    return ranked.join(F.broadcast(firsts), "feature").select(
        "feature", "level", "rows", (F.col("_rank") - F.col("_first")).alias("level_index")
    )


_CATEGORICAL_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT split, '{f}' AS feature, {f} AS level FROM ({SESSION_ROWS_SQL}) f{i}"
    for i, f in enumerate(CATEGORICAL_FEATURES)
)

FEATURE_ENCODING_STATS_SQL = f"""
SELECT feature, level, rows,
       CAST(ROW_NUMBER() OVER (PARTITION BY feature ORDER BY rows DESC, level) - 1 AS BIGINT) AS level_index
FROM (SELECT feature, level, COUNT(*) AS rows FROM ({_CATEGORICAL_PAIRS_SQL}) p
      WHERE split = 'train' AND level IS NOT NULL GROUP BY feature, level) c
"""


def feature_profile(session_rows: DataFrame) -> DataFrame:
    """Per split and numeric feature: rows, NULL count, min, max and mean of the non-NULL values."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("long").alias("value")) for f in NUMERIC_FEATURES])
    )
    long_form = session_rows.select("split", pairs.alias("_p")).select("split", "_p.feature", "_p.value")
    return long_form.groupBy("split", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.min("value").cast("double").alias("min_value"),
        F.max("value").cast("double").alias("max_value"),
        C.ratio(F.sum("value"), F.count("value")).alias("mean_value"),
    )


FEATURE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT split, '{f}' AS feature, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {f} IS NULL) AS nulls,
       CAST(MIN({f}) AS DOUBLE) AS min_value, CAST(MAX({f}) AS DOUBLE) AS max_value,
       CAST(SUM({f}) AS DOUBLE) / NULLIF(COUNT({f}), 0) AS mean_value
FROM ({SESSION_ROWS_SQL}) f{i} GROUP BY split"""
    for i, f in enumerate(NUMERIC_FEATURES)
)


def unseen_categories(session_rows: DataFrame) -> DataFrame:
    """Values of each categorical feature present in the evaluate or score split but never in train."""
    pairs = _categorical_pairs(session_rows)
    trained = pairs.where(F.col("split") == "train").select("feature", F.col("level").alias("_seen")).distinct()
    later = pairs.where(F.col("split").isin("evaluate", "score")).groupBy("feature", "split", "level").agg(
        F.count(F.lit(1)).alias("rows")
    )
    cond = (later["feature"] == trained["feature"]) & later["level"].eqNullSafe(trained["_seen"])
    return later.join(trained, cond, "left_anti").select("feature", "split", "level", "rows")


UNSEEN_CATEGORIES_SQL = f"""
WITH p AS ({_CATEGORICAL_PAIRS_SQL})
SELECT feature, split, level, COUNT(*) AS rows
FROM p l
WHERE split IN ('evaluate', 'score')
  AND NOT EXISTS (SELECT 1 FROM p t WHERE t.split = 'train' AND t.feature = l.feature
                  AND t.level IS NOT DISTINCT FROM l.level)
GROUP BY feature, split, level
"""


def label_rate_by_progress(session_rows: DataFrame) -> DataFrame:
    """Rows, positives and label-1 rate per split and checkout progress level."""
    return session_rows.groupBy("split", "latest_ecommerce_progress").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(C.LABEL) == 1).alias("positives"),
    ).withColumn("rate", C.ratio(F.col("positives"), F.col("rows")))


LABEL_RATE_BY_PROGRESS_SQL = f"""
SELECT split, latest_ecommerce_progress, rows, positives, CAST(positives AS DOUBLE) / rows AS rate
FROM (SELECT split, latest_ecommerce_progress, COUNT(*) AS rows,
             COUNT(*) FILTER (WHERE will_buy_on_return_visit = 1) AS positives
      FROM ({SESSION_ROWS_SQL}) f GROUP BY split, latest_ecommerce_progress) t
"""


def feature_drift_psi(session_rows: DataFrame, base: str = "train", target: str = "score") -> DataFrame:
    """Population stability index of each categorical feature between two splits.

    Counts are smoothed by adding 0.5 to every value's count so that values
    missing from one split keep the index finite.
    """
    pairs = _categorical_pairs(session_rows.where(F.col("split").isin(base, target)))
    per_value = pairs.groupBy("feature", "level").agg(
        F.count_if(F.col("split") == base).alias("_n_base"),
        F.count_if(F.col("split") == target).alias("_n_target"),
    )
    totals = per_value.groupBy("feature").agg(
        F.count(F.lit(1)).alias("values"),
        F.sum("_n_base").alias("_base_rows"),
        F.sum("_n_target").alias("_target_rows"),
    )
    p_base = (F.col("_n_base") + 0.5) / (F.col("_base_rows") + 0.5 * F.col("values"))
    p_target = (F.col("_n_target") + 0.5) / (F.col("_target_rows") + 0.5 * F.col("values"))
    terms = per_value.join(totals, "feature").select(
        "feature", "values", ((p_target - p_base) * F.log(p_target / p_base)).alias("_term")
    )
    return terms.groupBy("feature", "values").agg(F.sum("_term").alias("psi"))


FEATURE_DRIFT_PSI_SQL = f"""
WITH v AS (SELECT feature, level, CAST(COUNT(*) FILTER (WHERE split = 'train') AS DOUBLE) AS nt,
                  CAST(COUNT(*) FILTER (WHERE split = 'score') AS DOUBLE) AS ns
           FROM ({_CATEGORICAL_PAIRS_SQL}) p WHERE split IN ('train', 'score') GROUP BY feature, level),
     t AS (SELECT feature, COUNT(*) AS vals, SUM(nt) AS tt, SUM(ns) AS ts FROM v GROUP BY feature)
SELECT feature, vals AS "values",
       SUM(((ns + 0.5) / (ts + 0.5 * vals) - (nt + 0.5) / (tt + 0.5 * vals))
           * LN(((ns + 0.5) / (ts + 0.5 * vals)) / ((nt + 0.5) / (tt + 0.5 * vals)))) AS psi
FROM v JOIN t USING (feature) GROUP BY feature, vals
"""


def visitor_dates(sessions: DataFrame) -> DataFrame:
    """Per visitor: label, first return-purchase date and first first-visit date."""
    return (
        sessions.where(F.col(VISITOR).isNotNull())
        .groupBy(VISITOR)
        .agg(
            F.max(F.when(C.return_purchase(), 1).otherwise(0)).cast("long").alias(C.LABEL),
            F.min(F.when(C.return_purchase(), F.col("date"))).alias("purchase_date"),
            F.min(F.when(C.first_visit(), F.col("date"))).alias("first_date"),
        )
    )


def label_horizon_check(session_rows: DataFrame, dates: DataFrame, windows=C.DEFAULT_WINDOWS) -> DataFrame:
    """Per split: positive rows, and those whose label comes only from purchases after the window."""
    ends = F.create_map(*[x for name, _, end in windows for x in (F.lit(name), F.lit(end))])
    rows = session_rows.join(dates.select(F.col(VISITOR).alias("_visitor"), "purchase_date"), "_visitor", "left")
    positive = F.col(C.LABEL) == 1
    return (
        rows.groupBy("split")
        .agg(
            F.count_if(positive).alias("positives"),
            F.count_if(positive & (F.col("purchase_date") > ends[F.col("split")])).alias("positives_after_window"),
        )
        .withColumn("share", C.ratio(F.col("positives_after_window"), F.col("positives")))
    )


_WINDOW_END_SQL = "CASE " + " ".join(f"WHEN split = '{n}' THEN '{e}'" for n, _, e in C.DEFAULT_WINDOWS) + " END"

LABEL_HORIZON_CHECK_SQL = f"""
SELECT split, COUNT(*) FILTER (WHERE f.will_buy_on_return_visit = 1) AS positives,
       COUNT(*) FILTER (WHERE f.will_buy_on_return_visit = 1 AND d.purchase_date > {_WINDOW_END_SQL}) AS positives_after_window,
       CAST(COUNT(*) FILTER (WHERE f.will_buy_on_return_visit = 1 AND d.purchase_date > {_WINDOW_END_SQL}) AS DOUBLE)
       / NULLIF(COUNT(*) FILTER (WHERE f.will_buy_on_return_visit = 1), 0) AS share
FROM ({SESSION_ROWS_SQL}) f
JOIN (SELECT fullVisitorId, MIN(date) FILTER (WHERE totals.transactions > 0 AND totals.newVisits IS NULL) AS purchase_date
      FROM web_sessions GROUP BY fullVisitorId) d ON d.fullVisitorId = f.visitor
GROUP BY split
"""


def labels_before_cutoff(sessions: DataFrame, windows=C.DEFAULT_WINDOWS) -> DataFrame:
    """Per window and visitor first seen in it: whether they bought on a return visit by the window's last day.

    Later purchases never set a label, so a model trained on one window does
    not see the months it is evaluated on.
    """
    firsts = [
        F.max(C.first_visit() & F.col("date").between(start, end)).alias(f"_in_{name}") for name, start, end in windows
    ]
    visitors = (
        sessions.where(F.col(VISITOR).isNotNull())
        .groupBy(VISITOR)
        .agg(F.min(F.when(C.return_purchase(), F.col("date"))).alias("_bought"), *firsts)
    )
    rows = F.array(
        *(
            F.struct(
                F.lit(name).alias("split"),
                F.lit(end).alias("cutoff"),
                F.coalesce(F.col("_bought") <= end, F.lit(False)).cast("long").alias(C.LABEL),
                F.col(f"_in_{name}").alias("seen"),
            )
            for name, _, end in windows
        )
    )
    return visitors.select(VISITOR, F.explode(rows).alias("x")).where("x.seen").select("x.split", "x.cutoff", VISITOR, f"x.{C.LABEL}")


LABEL_BEFORE_CUTOFF_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS split, '{end}' AS cutoff, fullVisitorId,
       CAST(COALESCE(BOOL_OR(totals.transactions > 0 AND totals.newVisits IS NULL AND date <= '{end}'), FALSE) AS BIGINT)
       AS will_buy_on_return_visit
FROM web_sessions GROUP BY fullVisitorId
HAVING BOOL_OR(totals.newVisits = 1 AND date BETWEEN '{start}' AND '{end}')
"""
    for name, start, end in C.DEFAULT_WINDOWS
)


def _as_date(col: str):
    """yyyyMMdd text as a date; NULL when it is not a real date."""
    return F.try_to_timestamp(F.col(col), F.lit("yyyyMMdd")).cast("date")


def days_to_return_purchase(dates: DataFrame) -> DataFrame:
    """Histogram of days from a visitor's first visit to their first return-visit purchase."""
    buyers = dates.where(F.col("purchase_date").isNotNull())
    days = F.datediff(_as_date("purchase_date"), _as_date("first_date")).cast("long")
    return buyers.groupBy(days.alias("days")).agg(F.count(F.lit(1)).alias("visitors"))


DAYS_TO_RETURN_PURCHASE_SQL = """
SELECT CAST(date_diff('day', strptime(first_date, '%Y%m%d'), strptime(purchase_date, '%Y%m%d')) AS BIGINT) AS days,
       COUNT(*) AS visitors
FROM (SELECT fullVisitorId,
             MIN(date) FILTER (WHERE totals.transactions > 0 AND totals.newVisits IS NULL) AS purchase_date,
             MIN(date) FILTER (WHERE totals.newVisits = 1) AS first_date
      FROM web_sessions WHERE fullVisitorId IS NOT NULL GROUP BY fullVisitorId) v
WHERE purchase_date IS NOT NULL
GROUP BY 1
"""


def label_rate_by_first_channel(sessions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return-buyer rate of visitors per channel of their first-visit rows."""
    per_visitor = (
        sessions.where(C.first_visit() & F.col(VISITOR).isNotNull())
        .groupBy("channelGrouping", VISITOR)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_visitor.join(labels, VISITOR)
        .groupBy("channelGrouping")
        .agg(
            F.sum("_rows").cast("long").alias("first_visits"),
            F.count(F.lit(1)).alias("visitors"),
            F.sum(C.LABEL).cast("long").alias("return_buyers"),
        )
        .withColumn("rate", C.ratio(F.col("return_buyers"), F.col("visitors")))
    )


LABEL_RATE_BY_FIRST_CHANNEL_SQL = f"""
SELECT channelGrouping, first_visits, visitors, return_buyers, CAST(return_buyers AS DOUBLE) / visitors AS rate
FROM (SELECT s.channelGrouping, COUNT(*) AS first_visits, COUNT(DISTINCT s.fullVisitorId) AS visitors,
             COUNT(DISTINCT CASE WHEN l.label = 1 THEN s.fullVisitorId END) AS return_buyers
      FROM web_sessions s JOIN ({_LABELS_SQL}) l ON s.fullVisitorId = l.fullVisitorId
      WHERE s.totals.newVisits = 1 GROUP BY s.channelGrouping) t
"""

# ---------------------------------------------------------------------------
# Jobs over a data folder


class FeatureInputs:
    """Sessions and visitor labels of one data folder, each read once per job."""

    def __init__(self, spark: SparkSession, data_dir: str, fields=ALL_FIELDS):
        self.sessions = read_sessions(spark, data_dir, fields)
        self.labels = return_buyer_label(read_sessions(spark, data_dir, LABEL_FIELDS))

    def basic_rows(self, windows=BASIC_WINDOWS) -> DataFrame:
        return basic_feature_rows(self.sessions, self.labels, windows)

    def session_rows(self, windows=C.DEFAULT_WINDOWS, id_sep: str = "-") -> DataFrame:
        return session_feature_rows(self.sessions, self.labels, windows, id_sep)


def run_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal_split(read_sessions(spark, data_dir, (VISITOR, "visitId", "date", "totals.newVisits")))


def run_basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = FeatureInputs(spark, data_dir)
    return basic_features(inputs.sessions, inputs.labels)


def run_longest_first_visits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    inputs = FeatureInputs(spark, data_dir)
    return longest_first_visits(inputs.sessions, inputs.labels, k)


def run_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = FeatureInputs(spark, data_dir)
    return session_features(inputs.sessions, inputs.labels)


def run_checkout_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkout_progress(read_sessions(spark, data_dir, (VISITOR, "visitId", "hits.eCommerceAction.action_type")))


def run_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = FeatureInputs(spark, data_dir)
    return split_summary(inputs.basic_rows(), inputs.session_rows())


def run_feature_encoding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_encoding_stats(FeatureInputs(spark, data_dir).session_rows())


def run_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_profile(FeatureInputs(spark, data_dir).session_rows())


def run_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return unseen_categories(FeatureInputs(spark, data_dir).session_rows())


def run_label_rate_by_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_rate_by_progress(FeatureInputs(spark, data_dir).session_rows())


def run_feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_drift_psi(FeatureInputs(spark, data_dir).session_rows())


def run_label_horizon_check(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = FeatureInputs(spark, data_dir)
    dates = visitor_dates(read_sessions(spark, data_dir, LABEL_FIELDS + ("date",)))
    return label_horizon_check(inputs.session_rows(), dates)


def run_days_to_return_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_to_return_purchase(visitor_dates(read_sessions(spark, data_dir, LABEL_FIELDS + ("date",))))


def run_label_rate_by_first_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = read_sessions(spark, data_dir, (VISITOR, "channelGrouping", "totals.newVisits"))
    labels = return_buyer_label(read_sessions(spark, data_dir, LABEL_FIELDS))
    return label_rate_by_first_channel(sessions, labels)


def run_label_before_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return-buyer labels per window from purchases up to its last day."""
    fields = (VISITOR, "date", "totals.transactions", "totals.newVisits")
    return labels_before_cutoff(read_sessions(spark, data_dir, fields))
