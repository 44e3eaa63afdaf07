"""What leads visitors to a purchase: channels on the way, steps in order, time until they come back to buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions import columns as C
from shopsignal.operators.ranking import running_total
from shopsignal.sources.store import real_date
from shopsignal.sources.tables import read_sessions

VISITOR = "fullVisitorId"
SESSION = [VISITOR, "visitId"]

# ---------------------------------------------------------------------------
# Channels on the way to a purchase


def channel_attribution(sessions: DataFrame) -> DataFrame:
    """Purchase revenue credited to the first, the last and, in equal parts, to all visits before each purchase.

    A purchase's path is its own session and the visitor's earlier ones back to
    their previous purchase.  Paths are told apart by the number of purchases
    before them in the whole table, which needs no task to hold a visitor.
    """
    bought = F.coalesce(F.max(F.col("totals.transactions") > 0), F.lit(False))
    visits = sessions.groupBy(*SESSION).agg(
        F.min("channelGrouping").alias("channelGrouping"),
        F.when(bought, F.coalesce(F.max("totals.transactionRevenue"), F.lit(0))).alias("revenue"),
    )
    buys = F.col("revenue").isNotNull().cast("long")
    numbered = running_total(visits, SESSION, buys, "purchase").withColumn("path", F.col("purchase") - buys)
    # One row per path and channel, then per path: a path of very many visits arrives summed up.
    per_channel = numbered.groupBy(VISITOR, "path", "channelGrouping").agg(
        F.count("*").alias("visits"), F.min("visitId").alias("first"), F.max("revenue").alias("revenue")
    )
    paths = (
        per_channel.groupBy(VISITOR, "path")
        .agg(
            F.sum("visits").alias("length"),
            F.max("revenue").alias("total"),
            F.min("first").alias("start"),
            F.collect_list(F.struct("channelGrouping", "visits", "first", "revenue")).alias("channels"),
        )
        .where("total is not null")
        .select("length", "total", "start", F.explode("channels").alias("c"))
    )
    units = F.col("total") / F.lit(1e6)
    return paths.groupBy("c.channelGrouping").agg(
        F.count("*").alias("purchases"),
        F.sum(F.when(F.col("c.first") == F.col("start"), units).otherwise(0.0)).alias("first_touch_revenue"),
        F.sum(F.when(F.col("c.revenue").isNotNull(), units).otherwise(0.0)).alias("last_touch_revenue"),
        F.sum(units * F.col("c.visits") / F.col("length")).alias("linear_revenue"),
    )


CHANNEL_ATTRIBUTION_SQL = """
WITH visits AS (
  SELECT fullVisitorId, visitId, MIN(channelGrouping) AS channelGrouping,
         CASE WHEN MAX(totals.transactions) > 0 THEN COALESCE(MAX(totals.transactionRevenue), 0) / 1e6 END AS revenue
  FROM web_sessions GROUP BY ALL
), paths AS (
  SELECT p.fullVisitorId, p.visitId, p.revenue, v.channelGrouping, v.visitId AS visit, COUNT(*) OVER path AS length,
         MIN(v.visitId) OVER path AS start
  FROM visits p JOIN visits v ON v.fullVisitorId = p.fullVisitorId AND v.visitId <= p.visitId AND p.revenue IS NOT NULL
  WHERE NOT EXISTS (FROM visits o WHERE o.fullVisitorId = p.fullVisitorId AND o.revenue IS NOT NULL
                    AND o.visitId >= v.visitId AND o.visitId < p.visitId)
  WINDOW path AS (PARTITION BY p.fullVisitorId, p.visitId)
)
SELECT channelGrouping, COUNT(DISTINCT (fullVisitorId, visitId)) AS purchases,
       SUM(CASE WHEN visit = start THEN revenue ELSE 0 END) AS first_touch_revenue,
       SUM(CASE WHEN visit = visitId THEN revenue ELSE 0 END) AS last_touch_revenue,
       SUM(revenue / length) AS linear_revenue
FROM paths GROUP BY channelGrouping
"""

# ---------------------------------------------------------------------------
# Checkout steps in order

STEPS = ("2", "3", "5", "6")  # product detail, add to cart, checkout, completed purchase


def _times_in_order(hits: Column) -> Column:
    """When each step was first completed after the ones before it; null if never. ``hits`` ascend."""

    def advance(times: Column, hit: Column) -> Column:
        def after(n: int) -> Column:
            in_turn = F.lit(True) if n == 0 else times[n - 1] < hit["at"]
            return F.when(times[n].isNull() & (hit["code"] == STEPS[n]) & in_turn, hit["at"]).otherwise(times[n])

        return F.array(*[after(n) for n in range(len(STEPS))])

    at = F.lit(None).cast("struct<date:string,hitNumber:bigint>")
    return F.aggregate(hits, F.array(*[at] * len(STEPS)), advance)


def ordered_checkout_funnel(sessions: DataFrame) -> DataFrame:
    """Sessions that go through the checkout steps one after the other, against those with a hit of the step at all.

    Hits with equal date and number are simultaneous, so neither follows the other.
    """
    hit = F.transform(
        "hits",
        lambda h: F.struct(
            F.struct(F.col("date"), h["hitNumber"].alias("hitNumber")).alias("at"), h["eCommerceAction"]["action_type"].alias("code")
        ),
    )
    steps = F.filter(hit, lambda h: h["at"]["hitNumber"].isNotNull() & h["code"].isin(*STEPS))
    rows = sessions.select(*SESSION, F.array_distinct(steps).alias("steps")).where(F.size("steps") > 0)
    folded = rows.groupBy(*SESSION).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("steps")))).alias("steps"))
    times = folded.select("steps", _times_in_order(F.col("steps")).alias("times"))
    counts = times.agg(
        *[F.count_if(F.col("times")[n].isNotNull()).alias(f"in_{n}") for n in range(len(STEPS))],
        *[F.count_if(F.array_contains("steps.code", code)).alias(f"any_{n}") for n, code in enumerate(STEPS)],
    )
    table = [
        F.struct(
            F.lit(n + 1).cast("long").alias("step"),
            F.lit(code).alias("action_type"),
            F.col(f"in_{n}").alias("in_order"),
            F.col(f"any_{n}").alias("any_order"),
            C.ratio(F.col(f"in_{n}"), F.col("in_0")).alias("share"),
        )
        for n, code in enumerate(STEPS)
    ]
    return counts.select(F.inline(F.array(*table)))


ORDERED_CHECKOUT_FUNNEL_SQL = """
WITH hit AS (
  SELECT DISTINCT fullVisitorId, visitId, h.eCommerceAction.action_type AS code, (date, h.hitNumber) AS place
  FROM (SELECT fullVisitorId, visitId, date, unnest(hits) AS h FROM web_sessions) WHERE h.hitNumber IS NOT NULL
), s1 AS (SELECT fullVisitorId, visitId, MIN(place) AS place FROM hit WHERE code = '2' GROUP BY ALL),
s2 AS (SELECT fullVisitorId, visitId, MIN(h.place) AS place FROM hit h JOIN s1 USING (fullVisitorId, visitId) WHERE code = '3' AND h.place > s1.place GROUP BY ALL),
s3 AS (SELECT fullVisitorId, visitId, MIN(h.place) AS place FROM hit h JOIN s2 USING (fullVisitorId, visitId) WHERE code = '5' AND h.place > s2.place GROUP BY ALL),
s4 AS (SELECT fullVisitorId, visitId, MIN(h.place) AS place FROM hit h JOIN s3 USING (fullVisitorId, visitId) WHERE code = '6' AND h.place > s3.place GROUP BY ALL),
counts AS (
  SELECT 1 AS step, '2' AS action_type, (SELECT COUNT(*) FROM s1) AS in_order
  UNION ALL SELECT 2, '3', (SELECT COUNT(*) FROM s2)
  UNION ALL SELECT 3, '5', (SELECT COUNT(*) FROM s3)
  UNION ALL SELECT 4, '6', (SELECT COUNT(*) FROM s4)
)
SELECT CAST(step AS BIGINT) AS step, action_type, in_order,
       (SELECT COUNT(DISTINCT (fullVisitorId, visitId)) FROM hit WHERE code = action_type) AS any_order,
       in_order / NULLIF((SELECT COUNT(*) FROM s1), 0) AS share
FROM counts
"""

# ---------------------------------------------------------------------------
# Days until a return visit's purchase


def return_purchase_survival(sessions: DataFrame) -> DataFrame:
    """Share of first-time visitors who have not yet bought on a return visit, by days since their first visit.

    Visitors without a purchase are followed up to the last date and then
    leave the count of those at risk (product-limit estimate).  The last steps
    work on one row per number of days, so they are bounded by the calendar.
    """
    day = F.unix_date(F.to_date("date", "yyyyMMdd"))
    rows = sessions.where(real_date(F.col("date"))).withColumn("day", day)
    last = rows.agg(F.max("day").alias("last"))
    visitors = rows.groupBy(VISITOR).agg(
        F.min(F.when(C.first_visit(), F.col("day"))).alias("first"), F.min(F.when(C.return_purchase(), F.col("day"))).alias("bought")
    )
    followed = visitors.where("first is not null and (bought is null or bought >= first)").join(F.broadcast(last))
    days = (F.coalesce("bought", "last") - F.col("first")).cast("long")
    per_day = followed.groupBy(days.alias("days")).agg(F.count("*").alias("n"), F.count("bought").alias("purchases"))
    later = Window.orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum("n").over(later)).where("purchases > 0")
    kept = F.product(1 - F.col("purchases") / F.col("at_risk")).over(so_far)
    return at_risk.select("days", "at_risk", "purchases", kept.alias("not_yet_bought"))


RETURN_PURCHASE_SURVIVAL_SQL = """
WITH rows AS (
  SELECT fullVisitorId, totals, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day FROM web_sessions
  WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
), visitors AS (
  SELECT fullVisitorId, MIN(day) FILTER (WHERE totals.newVisits = 1) AS first,
         MIN(day) FILTER (WHERE totals.transactions > 0 AND totals.newVisits IS NULL) AS bought
  FROM rows GROUP BY fullVisitorId
), followed AS (
  SELECT COALESCE(bought, (SELECT MAX(day) FROM rows)) - first AS days, bought IS NOT NULL AS buys
  FROM visitors WHERE first IS NOT NULL AND (bought IS NULL OR bought >= first)
), steps AS (
  SELECT days, COUNT(*) AS purchases, (SELECT COUNT(*) FROM followed o WHERE o.days >= f.days) AS at_risk
  FROM followed f WHERE buys GROUP BY days
)
SELECT days, at_risk, purchases,
       (SELECT product(1 - o.purchases / o.at_risk) FROM steps o WHERE o.days <= s.days) AS not_yet_bought
FROM steps s
"""

# ---------------------------------------------------------------------------
# Jobs over a data folder


def run_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = (*SESSION, "channelGrouping", "totals.transactions", "totals.transactionRevenue")
    return channel_attribution(read_sessions(spark, data_dir, fields))


def run_ordered_checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = (*SESSION, "date", "hits.hitNumber", "hits.eCommerceAction.action_type")
    return ordered_checkout_funnel(read_sessions(spark, data_dir, fields))


def run_return_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = (VISITOR, "date", "totals.transactions", "totals.newVisits")
    return return_purchase_survival(read_sessions(spark, data_dir, fields))
