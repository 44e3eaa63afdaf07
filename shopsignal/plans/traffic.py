"""How much goes on in the shop: sessions open at once, and visitors of any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.runtime import output_path, source_tag
from shopsignal.sources.store import real_date
from shopsignal.sources.tables import read_sessions
from shopsignal.sources.versions import replace_table

DAY = 86_400
UTC_OFFSET = -8 * 3_600  # of the store's clock, all year
SKETCH_LOG2 = 14  # registers of a visitor summary: standard error about 0.8%
PERIODS = (7, 14, 28)


def peak_concurrent_sessions(sessions: DataFrame, utc_offset: int = UTC_OFFSET) -> DataFrame:
    """Per local day: the largest number of sessions open in the same second, and the first such second.

    Sessions become changes of the number of open ones, summed per second, so
    that a day's sweep has at most as many rows as the day has seconds.
    """
    spent = F.greatest(F.coalesce("totals.timeOnSite", F.lit(0)), F.lit(0))
    visits = sessions.groupBy("fullVisitorId", "visitId").agg(
        F.min("visitStartTime").alias("start"), F.max(F.col("visitStartTime") + spent).alias("end")
    )

    def day_of(second: str) -> Column:
        return F.floor((F.col(second) + F.lit(utc_offset)) / F.lit(DAY))

    daily = visits.select("start", "end", F.explode(F.sequence(day_of("start"), day_of("end"))).alias("day"))
    midnight = F.col("day") * DAY - utc_offset
    opens = F.struct(F.greatest("start", midnight).alias("second"), F.lit(1).alias("change"))
    closes = F.struct((F.col("end") + 1).alias("second"), F.lit(-1).alias("change"))
    changes = daily.select("day", midnight.alias("midnight"), F.inline(F.array(opens, closes))).where(F.col("second") < F.col("midnight") + DAY)
    per_second = changes.groupBy("day", "second").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("day").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = per_second.withColumn("open", F.sum("change").over(so_far))
    peak = F.max(F.struct(F.col("open"), (-F.col("second")).alias("earlier")))
    date = F.date_format(F.date_from_unix_date(F.col("day").cast("int")), "yyyyMMdd")
    return swept.groupBy("day").agg(peak.alias("peak")).select(
        date.alias("date"), F.col("peak.open").alias("peak_sessions"), (-F.col("peak.earlier")).alias("peak_at")
    )


PEAK_CONCURRENT_SESSIONS_SQL = """
WITH visits AS (
  SELECT MIN(visitStartTime) AS start, MAX(visitStartTime + GREATEST(COALESCE(totals.timeOnSite, 0), 0)) AS stop
  FROM web_sessions GROUP BY fullVisitorId, visitId
), daily AS (
  SELECT start, stop, unnest(range((start - 28800) // 86400, (stop - 28800) // 86400 + 1)) AS day FROM visits
), moments AS (SELECT DISTINCT day, GREATEST(start, day * 86400 + 28800) AS second FROM daily),
open AS (
  SELECT day, second, COUNT(*) AS n FROM moments JOIN daily USING (day) WHERE second BETWEEN start AND stop GROUP BY day, second
)
SELECT strftime(DATE '1970-01-01' + CAST(day AS INTEGER), '%Y%m%d') AS date, n AS peak_sessions, second AS peak_at
FROM open QUALIFY ROW_NUMBER() OVER (PARTITION BY day ORDER BY n DESC, second) = 1
"""


def daily_visitor_summaries(sessions: DataFrame) -> DataFrame:
    """One distinct-count sketch of the visitors of every date."""
    rows = sessions.where(real_date(F.col("date")) & F.col("fullVisitorId").isNotNull())
    return rows.groupBy("date").agg(F.hll_sketch_agg("fullVisitorId", SKETCH_LOG2).alias("visitors"))


def visitors_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated visitors of ``periods`` (period_end, days) from the stored summaries alone.

    A period covers ``days`` calendar days up to and including ``period_end``
    (yyyyMMdd); dates without a summary add nothing.
    """
    end = F.to_date("period_end", "yyyyMMdd")
    dates = F.explode(F.sequence(F.date_sub(end, F.col("days").cast("int") - 1), end))
    covered = periods.select("period_end", "days", dates.alias("_d")).withColumn("date", F.date_format("_d", "yyyyMMdd"))
    merged = covered.join(summaries, "date").groupBy("period_end", "days").agg(F.hll_union_agg("visitors").alias("visitors"))
    return merged.select("period_end", "days", F.hll_sketch_estimate("visitors").alias("visitors_estimate"))


def run_peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ("fullVisitorId", "visitId", "visitStartTime", "totals.timeOnSite")
    return peak_concurrent_sessions(read_sessions(spark, data_dir, fields))


def run_visitors_in_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a visitor summary per date and read off the visitors of the last 7, 14 and 28 days at every date."""
    summaries = daily_visitor_summaries(read_sessions(spark, data_dir, ("fullVisitorId", "date")))
    stored = replace_table(summaries, output_path(spark, "visitor_summaries", source_tag(data_dir)))
    lengths = F.explode(F.array(*[F.lit(n).cast("long") for n in PERIODS]))
    return visitors_in_periods(stored, stored.select(F.col("date").alias("period_end"), lengths.alias("days")))
