"""Carts left without a purchase, reported once their time has run out.

Each batch adds to small keyed tables (carts, what they hold, purchases), each
row with the moment it first landed, and then decides the carts whose time ran
out since the batch before.  Later rows can't change such a decision, so every
cart is decided once, whatever the batches, and a repeated batch decides the
same carts again in place of its earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal import schema as S
from shopsignal.sources.tables import SESSIONS_TABLE
from shopsignal.sources.versions import ChangeTable
from shopsignal.streaming.jobs import StreamJob, StreamSource, _job, _run, table_source

SESSION = ["fullVisitorId", "visitId"]
ADDED = "3"  # action code of a hit that puts something into the cart
DAYS = 7
_KEY = "fullVisitorId string, visitId bigint"
_FIELDS = (*SESSION, "exported_at", "totals.transactions", "hits.eCommerceAction.action_type", "hits.product.productSKU")


def _first_landed(job: StreamJob, name: str, more: str = "") -> ChangeTable:
    """A table that keeps for every key the moment it first landed."""
    keys = [*SESSION, *[c.split()[0] for c in more.split(", ") if c]]
    return job.table(name, f"{', '.join([_KEY, *([more] if more else [])])}, at timestamp, earlier bigint", keys, order=["earlier"], cluster_by=["at"])


def _earliest(rows: DataFrame, *keys: str) -> DataFrame:
    found = rows.groupBy(*SESSION, *keys).agg(F.min("exported_at").alias("at"))
    return found.withColumn("earlier", -F.unix_micros("at"))


def abandoned_cart_table(job: StreamJob) -> ChangeTable:
    return job.table("abandoned", f"{_KEY}, landed_at timestamp, due_at timestamp, products bigint", SESSION)


def abandoned_carts_stream(spark: SparkSession, source: StreamSource, job: StreamJob, days: int = DAYS) -> DataFrame:
    """Carts without a purchase in the same or a later session within ``days`` after they landed.

    Rows come in landing order; time is that of the latest row.
    """
    carts, purchases, items = _first_landed(job, "carts"), _first_landed(job, "purchases"), _first_landed(job, "items", "sku string")
    clock, abandoned = job.table("clock", "n bigint, now timestamp", ["n"]), abandoned_cart_table(job)
    wait = F.make_dt_interval(F.lit(days))

    def apply(batch: DataFrame, batch_id: int) -> None:
        clock.store(batch.agg(F.lit(batch_id).cast("long").alias("n"), F.max("exported_at").alias("now")), batch_id)
        added = F.filter("hits", lambda h: h["eCommerceAction"]["action_type"] == ADDED)
        skus = F.flatten(F.array_compact(F.transform("added", lambda h: h["product"]["productSKU"])))
        # Only what carts and purchases need is kept for the three tables, not the hits of all sessions.
        rows = batch.select(*SESSION, "exported_at", (F.col("totals.transactions") > 0).alias("bought"), added.alias("added"))
        rows = rows.select(*SESSION, "exported_at", "bought", (F.size("added") > 0).alias("filled"), F.array_distinct(skus).alias("skus"))
        rows = rows.where("bought or filled").persist()
        filled = rows.where("filled")
        carts.store(_earliest(filled), batch_id)
        items.store(_earliest(filled.select(*SESSION, "exported_at", F.explode("skus").alias("sku")).where("sku is not null"), "sku"), batch_id)
        purchases.store(_earliest(rows.where("bought")), batch_id)
        rows.unpersist()
        before, now = clock.current().agg(F.max(F.when(F.col("n") < batch_id, F.col("now"))), F.max("now")).first()
        due = carts.current().where(F.col("at") <= F.lit(now) - wait)
        if before is not None:
            due = due.where(F.col("at") > F.lit(before) - wait)
        abandoned.store(_undone(due.select(*SESSION, F.col("at").alias("landed_at"), (F.col("at") + wait).alias("due_at")), purchases, items), batch_id)

    rows = source.read(spark, S.prune(S.SESSIONS, _FIELDS))
    _run(rows.writeStream.foreachBatch(apply), job.checkpoint)
    return abandoned.current()


def _undone(due: DataFrame, purchases: ChangeTable, items: ChangeTable) -> DataFrame:
    """The carts in ``due`` that no purchase settles in time, with the number of products put into them by then."""
    bought = purchases.current().select(F.col("fullVisitorId").alias("_v"), F.col("visitId").alias("_id"), F.col("at").alias("_at"))
    settles = (F.col("_v") == F.col("fullVisitorId")) & (F.col("_id") >= F.col("visitId")) & (F.col("_at") <= F.col("due_at"))
    left = due.join(bought, settles, "left_anti")
    held = left.join(items.current().select(*SESSION, "sku", "at"), SESSION, "left")
    return held.groupBy(*SESSION, "landed_at", "due_at").agg(F.count_if(F.col("at") <= F.col("due_at")).alias("products"))


ABANDONED_CARTS_SQL = """
WITH hit AS (SELECT fullVisitorId, visitId, exported_at, unnest(hits) AS h FROM web_sessions),
added AS (SELECT * FROM hit WHERE h.eCommerceAction.action_type = '3'),
item AS (SELECT fullVisitorId, visitId, exported_at, unnest(h.product).productSKU AS sku FROM added),
cart AS (
  SELECT fullVisitorId, visitId, MIN(exported_at) AS landed_at, MIN(exported_at) + INTERVAL 7 DAY AS due_at FROM added GROUP BY ALL
)
SELECT fullVisitorId, visitId, landed_at AT TIME ZONE 'UTC' AS landed_at, due_at AT TIME ZONE 'UTC' AS due_at,
       (SELECT COUNT(DISTINCT sku) FROM item i
        WHERE i.fullVisitorId = c.fullVisitorId AND i.visitId = c.visitId AND i.exported_at <= c.due_at) AS products
FROM cart c
WHERE due_at <= (SELECT MAX(exported_at) FROM web_sessions)
  AND NOT EXISTS (FROM web_sessions p WHERE p.fullVisitorId = c.fullVisitorId AND p.visitId >= c.visitId
                  AND p.totals.transactions > 0 AND p.exported_at <= c.due_at)
"""


def run_abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return abandoned_carts_stream(spark, table_source(spark, data_dir, SESSIONS_TABLE), _job(spark, "abandoned_carts", data_dir))
