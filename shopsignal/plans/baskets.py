"""Products that are bought in the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.sources.tables import read_sessions

SESSION = ("fullVisitorId", "visitId")
PURCHASE = "6"


def baskets(sessions: DataFrame) -> DataFrame:
    """The distinct products on the purchase hits of every session that has any."""
    hits = F.filter("hits", lambda h: h["eCommerceAction"]["action_type"] == PURCHASE)
    # A hit without products adds none; array_compact drops it, and products without a SKU.
    skus = F.array_compact(F.flatten(F.array_compact(F.transform(hits, lambda h: h["product"]["productSKU"]))))
    rows = sessions.select(*SESSION, F.array_distinct(skus).alias("skus")).where(F.size("skus") > 0)
    return rows.groupBy(*SESSION).agg(F.array_distinct(F.flatten(F.collect_list("skus"))).alias("skus"))


def products_bought_together(sessions: DataFrame) -> DataFrame:
    """Pairs of products with the number of baskets that hold both, and their lift over chance.

    Pairs are formed inside each basket and counted before they are shuffled,
    so the work follows the sizes of baskets, not the popularity of products.
    """
    held = baskets(sessions)
    single = held.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count("*").alias("n"))
    pairs = held.select("skus", F.explode("skus").alias("sku_a")).select(
        "sku_a", F.explode(F.filter("skus", lambda sku: sku > F.col("sku_a"))).alias("sku_b")
    )
    counted = pairs.groupBy("sku_a", "sku_b").agg(F.count("*").alias("baskets"))
    for side in ("a", "b"):
        counted = counted.join(single.select(F.col("sku").alias(f"sku_{side}"), F.col("n").alias(f"baskets_{side}")), f"sku_{side}")
    total = held.agg(F.count("*").alias("total"))
    lift = F.col("baskets").cast("double") * F.col("total") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return counted.join(F.broadcast(total)).select("sku_a", "sku_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH hit AS (SELECT fullVisitorId, visitId, unnest(hits) AS h FROM web_sessions),
item AS (
  SELECT DISTINCT fullVisitorId, visitId, p.productSKU AS sku
  FROM (SELECT fullVisitorId, visitId, unnest(h.product) AS p FROM hit WHERE h.eCommerceAction.action_type = '6')
  WHERE p.productSKU IS NOT NULL
), n AS (SELECT sku, COUNT(*) AS n FROM item GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, COUNT(*) AS baskets, ANY_VALUE(na.n) AS baskets_a, ANY_VALUE(nb.n) AS baskets_b,
       COUNT(*) * (SELECT COUNT(DISTINCT (fullVisitorId, visitId)) FROM item) / (ANY_VALUE(na.n) * ANY_VALUE(nb.n)) AS lift
FROM item a JOIN item b ON a.fullVisitorId = b.fullVisitorId AND a.visitId = b.visitId AND a.sku < b.sku
JOIN n na ON na.sku = a.sku JOIN n nb ON nb.sku = b.sku
GROUP BY a.sku, b.sku
"""


def run_products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = (*SESSION, "hits.eCommerceAction.action_type", "hits.product.productSKU")
    return products_bought_together(read_sessions(spark, data_dir, fields))
