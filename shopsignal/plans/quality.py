"""Data-quality reports on the session export: copies, late landings, bad codes and id clashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import columns as C
from shopsignal.operators.unnest import explode_hits
from shopsignal.plans.activity import CONTENT_COLUMNS
from shopsignal.sources.tables import read_sessions

VISITOR = "fullVisitorId"


def duplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions (visitor, visitId) held by two or more rows, with copies, dates and distinct versions."""
    rows = sessions.select(VISITOR, "visitId", "date", C.content_fingerprint(*CONTENT_COLUMNS).alias("_fp"))
    per_version = rows.groupBy(VISITOR, "visitId", "_fp").agg(
        F.count(F.lit(1)).alias("_copies"), F.collect_set("date").alias("_dates")
    )
    return (
        per_version.groupBy(VISITOR, "visitId")
        .agg(
            F.sum("_copies").cast("long").alias("copies"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_dates")))).cast("long").alias("dates"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("copies") >= 2)
    )


DUPLICATE_SESSIONS_SQL = """
SELECT fullVisitorId, visitId, COUNT(*) AS copies, COUNT(DISTINCT date) AS dates,
       COUNT(DISTINCT (channelGrouping, visitNumber, visitStartTime, date, totals, trafficSource, device, geoNetwork, hits)) AS versions
FROM web_sessions GROUP BY fullVisitorId, visitId HAVING COUNT(*) >= 2
"""


def valid_action_code(code) -> F.Column:
    """Decimal digits only, value 0 to the largest known code."""
    return F.coalesce(
        code.rlike(r"^[0-9]+\z") & code.try_cast("bigint").between(0, C.MAX_ACTION_CODE), F.lit(False)
    )


def invalid_action_codes(sessions: DataFrame) -> DataFrame:
    """Raw action codes that are missing, not integers, or outside 0..8, with hit and session counts."""
    hits = explode_hits(sessions, (VISITOR, "visitId")).select(
        VISITOR, "visitId", F.col("h.eCommerceAction.action_type").alias("action_type")
    )
    bad = hits.where(~valid_action_code(F.col("action_type")))
    per_session = bad.groupBy("action_type", VISITOR, "visitId").agg(F.count(F.lit(1)).alias("_hits"))
    return per_session.groupBy("action_type").agg(
        F.sum("_hits").cast("long").alias("hits"), F.count(F.lit(1)).alias("sessions")
    )


INVALID_ACTION_CODES_SQL = """
SELECT action_type, COUNT(*) AS hits, COUNT(DISTINCT (fullVisitorId, visitId)) AS sessions
FROM (SELECT w.fullVisitorId, w.visitId, h.eCommerceAction.action_type AS action_type
      FROM web_sessions w, unnest(w.hits) AS u(h)) t
WHERE NOT COALESCE(regexp_full_match(action_type, '[0-9]+') AND TRY_CAST(action_type AS BIGINT) BETWEEN 0 AND 8, FALSE)
GROUP BY action_type
"""


def late_export_report(sessions: DataFrame) -> DataFrame:
    """Rows, sessions and dates per number of days between a session's date and its UTC landing date."""
    landing_day = F.floor(F.unix_seconds("exported_at") / F.lit(86400)).cast("long")
    session_day = F.unix_date(F.try_to_timestamp(F.col("date"), F.lit("yyyyMMdd")).cast("date")).cast("long")
    rows = sessions.select(VISITOR, "visitId", "date", (landing_day - session_day).alias("lag_days"))
    # Distinct counts group by (lag, value) first, so a lag that holds nearly all sessions is spread over tasks.
    return rows.groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(VISITOR, "visitId")).alias("sessions"),
        F.count_distinct("date").alias("dates"),
    )


LATE_EXPORT_REPORT_SQL = """
SELECT lag_days, COUNT(*) AS rows, COUNT(DISTINCT (fullVisitorId, visitId)) AS sessions, COUNT(DISTINCT date) AS dates
FROM (SELECT fullVisitorId, visitId, date,
             CAST(date_diff('day', strptime(date, '%Y%m%d')::DATE, CAST(timezone('UTC', exported_at) AS DATE)) AS BIGINT) AS lag_days
      FROM web_sessions) t
GROUP BY lag_days
"""


def session_id_collisions(sessions: DataFrame) -> DataFrame:
    """Ids that clash when visitor id and visitId are joined without a separator."""
    pairs = sessions.where(F.col(VISITOR).isNotNull() & F.col("visitId").isNotNull()).select(VISITOR, "visitId").distinct()
    return (
        pairs.groupBy(C.session_id("").alias("joined_id"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct(VISITOR).alias("visitors"))
        .where(F.col("sessions") >= 2)
    )


SESSION_ID_COLLISIONS_SQL = """
SELECT joined_id, COUNT(*) AS sessions, COUNT(DISTINCT fullVisitorId) AS visitors
FROM (SELECT DISTINCT fullVisitorId, visitId, fullVisitorId || CAST(visitId AS VARCHAR) AS joined_id
      FROM web_sessions WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL) p
GROUP BY joined_id HAVING COUNT(*) >= 2
"""


def repeated_first_visits(sessions: DataFrame) -> DataFrame:
    """Visitors with a first-visit flag on two or more distinct sessions, with those sessions' dates."""
    firsts = sessions.where(C.first_visit() & F.col(VISITOR).isNotNull())
    per_session = firsts.groupBy(VISITOR, "visitId").agg(F.collect_set("date").alias("_dates"))
    return (
        per_session.groupBy(VISITOR)
        .agg(
            F.count("visitId").alias("first_visit_sessions"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("_dates")))).alias("dates"),
        )
        .where(F.col("first_visit_sessions") >= 2)
    )


REPEATED_FIRST_VISITS_SQL = """
SELECT fullVisitorId, COUNT(DISTINCT visitId) AS first_visit_sessions, list_sort(list_distinct(list(date))) AS dates
FROM web_sessions WHERE totals.newVisits = 1 AND fullVisitorId IS NOT NULL
GROUP BY fullVisitorId HAVING COUNT(DISTINCT visitId) >= 2
"""

# ---------------------------------------------------------------------------
# Jobs over a data folder


def run_duplicate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_sessions(read_sessions(spark, data_dir))


def run_invalid_action_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return invalid_action_codes(read_sessions(spark, data_dir, (VISITOR, "visitId", "hits.eCommerceAction.action_type")))


def run_late_export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_export_report(read_sessions(spark, data_dir, (VISITOR, "visitId", "date", "exported_at")))


def run_session_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_id_collisions(read_sessions(spark, data_dir, (VISITOR, "visitId")))


def run_repeated_first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_first_visits(read_sessions(spark, data_dir, (VISITOR, "visitId", "date", "totals.newVisits")))
