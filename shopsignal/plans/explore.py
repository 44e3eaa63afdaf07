"""Exploratory jobs: conversion, top products and return buyers.

Every distinct count goes through a visitor-level aggregate first
(``groupBy(visitor)`` with map-side partial aggregation) instead of several
``count(DISTINCT ...)`` terms, which Spark would evaluate by duplicating each
row once per distinct term.  A visitor holding a large share of all rows is
collapsed to one row per input partition before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import columns as C
from shopsignal.operators.ranking import top_k, top_k_per_group
from shopsignal.operators.unnest import explode_products
from shopsignal.sources.tables import read_sessions

VISITOR = "fullVisitorId"

# ---------------------------------------------------------------------------
# Visitor labels


def return_buyer_label(sessions: DataFrame) -> DataFrame:
    """One row per visitor: 1 if any of their sessions is a purchase on a return visit."""
    return (
        sessions.where(F.col(VISITOR).isNotNull())
        .groupBy(VISITOR)
        .agg(F.max(F.when(C.return_purchase(), 1).otherwise(0)).cast("long").alias(C.LABEL))
    )


LABEL_FIELDS = (VISITOR, "totals.transactions", "totals.newVisits")

RETURN_BUYER_LABEL_SQL = """
SELECT fullVisitorId,
       CAST(MAX(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS will_buy_on_return_visit
FROM web_sessions
WHERE fullVisitorId IS NOT NULL
GROUP BY fullVisitorId
"""


def return_buyer_counts(labels: DataFrame) -> DataFrame:
    """Number of visitors per label value."""
    return labels.groupBy(C.LABEL).agg(F.count(F.lit(1)).alias("total_visitors")).select(
        "total_visitors", C.LABEL
    )


RETURN_BUYER_COUNTS_SQL = f"""
SELECT COUNT(*) AS total_visitors, will_buy_on_return_visit
FROM ({RETURN_BUYER_LABEL_SQL}) labels
GROUP BY will_buy_on_return_visit
"""


def return_buyer_share(labels: DataFrame) -> DataFrame:
    """Percentage of all visitors whose label is 1 (all visitors in the denominator)."""
    return labels.agg(
        F.coalesce(F.sum(C.LABEL), F.lit(0)).cast("long").alias("return_buyers"),
        F.count(F.lit(1)).alias("total_visitors"),
    ).select(
        "return_buyers", "total_visitors", C.percent(F.col("return_buyers"), F.col("total_visitors")).alias("share")
    )


RETURN_BUYER_SHARE_SQL = f"""
SELECT return_buyers, total_visitors,
       CASE WHEN total_visitors = 0 THEN NULL ELSE 100.0 * return_buyers / total_visitors END AS share
FROM (SELECT CAST(COALESCE(SUM(will_buy_on_return_visit), 0) AS BIGINT) AS return_buyers,
             COUNT(*) AS total_visitors
      FROM ({RETURN_BUYER_LABEL_SQL}) labels) t
"""

# ---------------------------------------------------------------------------
# Conversion


def visitor_purchases(sessions: DataFrame, *group_cols: str) -> DataFrame:
    """Per visitor (and optional groups): rows and whether any row has a transaction count."""
    return (
        sessions.where(F.col(VISITOR).isNotNull())
        .groupBy(*group_cols, VISITOR)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max(F.when(C.has_transactions(), 1).otherwise(0)).alias("_bought"),
        )
    )


def conversion_rate(sessions: DataFrame) -> DataFrame:
    """Distinct visitors, distinct visitors with any transaction count, and 100 × their ratio."""
    per_visitor = visitor_purchases(sessions)
    return per_visitor.agg(
        F.count(F.lit(1)).alias("total_visitors"),
        F.coalesce(F.sum("_bought"), F.lit(0)).cast("long").alias("total_purchasers"),
    ).select(
        "total_visitors",
        "total_purchasers",
        C.percent(F.col("total_purchasers"), F.col("total_visitors")).alias("conversion_rate"),
    )


CONVERSION_FIELDS = (VISITOR, "totals.transactions")

CONVERSION_RATE_SQL = """
SELECT total_visitors, total_purchasers,
       CASE WHEN total_visitors = 0 THEN NULL ELSE 100.0 * total_purchasers / total_visitors END AS conversion_rate
FROM (SELECT COUNT(DISTINCT fullVisitorId) AS total_visitors,
             COUNT(DISTINCT CASE WHEN totals.transactions IS NOT NULL THEN fullVisitorId END) AS total_purchasers
      FROM web_sessions) t
"""


def daily_conversion(sessions: DataFrame) -> DataFrame:
    """Visitors, purchasers and conversion rate per session date."""
    per_visitor = visitor_purchases(sessions, "date")
    return (
        per_visitor.groupBy("date")
        .agg(F.count(F.lit(1)).alias("visitors"), F.sum("_bought").cast("long").alias("purchasers"))
        .select("date", "visitors", "purchasers", C.percent(F.col("purchasers"), F.col("visitors")).alias("conversion_rate"))
    )


DAILY_CONVERSION_SQL = """
SELECT date, visitors, purchasers,
       CASE WHEN visitors = 0 THEN NULL ELSE 100.0 * purchasers / visitors END AS conversion_rate
FROM (SELECT date, COUNT(DISTINCT fullVisitorId) AS visitors,
             COUNT(DISTINCT CASE WHEN totals.transactions IS NOT NULL THEN fullVisitorId END) AS purchasers
      FROM web_sessions GROUP BY date) t
"""

SEGMENT_DIMENSIONS = (
    ("channelGrouping", "channelGrouping"),
    ("deviceCategory", "device.deviceCategory"),
    ("country", "geoNetwork.country"),
    ("medium", "trafficSource.medium"),
)


def conversion_by_segment(sessions: DataFrame, dimensions=SEGMENT_DIMENSIONS) -> DataFrame:
    """Sessions, visitors, purchasers and conversion per value of each segment dimension.

    Each row is expanded once per dimension and all dimensions are aggregated
    in one pass, so the table is read once.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(path).alias("value")) for name, path in dimensions])
    )
    expanded = sessions.select(VISITOR, "totals", pairs.alias("_seg")).select(
        VISITOR, "totals", "_seg.dimension", "_seg.value"
    )
    per_visitor = (
        expanded.groupBy("dimension", "value", VISITOR)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max(F.when(C.has_transactions(), 1).otherwise(0)).alias("_bought"),
        )
    )
    return (
        per_visitor.groupBy("dimension", "value")
        .agg(
            F.sum("_rows").cast("long").alias("sessions"),
            F.count(VISITOR).alias("visitors"),
            F.coalesce(F.sum(F.when(F.col(VISITOR).isNotNull(), F.col("_bought"))), F.lit(0)).cast("long").alias("purchasers"),
        )
        .select(
            "dimension", "value", "sessions", "visitors", "purchasers",
            C.percent(F.col("purchasers"), F.col("visitors")).alias("conversion_rate"),
        )
    )


CONVERSION_BY_SEGMENT_SQL = """
WITH seg AS (
  SELECT 'channelGrouping' AS dimension, channelGrouping AS value, fullVisitorId, totals.transactions AS tx FROM web_sessions
  UNION ALL SELECT 'deviceCategory', device.deviceCategory, fullVisitorId, totals.transactions FROM web_sessions
  UNION ALL SELECT 'country', geoNetwork.country, fullVisitorId, totals.transactions FROM web_sessions
  UNION ALL SELECT 'medium', trafficSource.medium, fullVisitorId, totals.transactions FROM web_sessions
)
SELECT dimension, value, sessions, visitors, purchasers,
       CASE WHEN visitors = 0 THEN NULL ELSE 100.0 * purchasers / visitors END AS conversion_rate
FROM (SELECT dimension, value, COUNT(*) AS sessions, COUNT(DISTINCT fullVisitorId) AS visitors,
             COUNT(DISTINCT CASE WHEN tx IS NOT NULL THEN fullVisitorId END) AS purchasers
      FROM seg GROUP BY dimension, value) t
"""

# ---------------------------------------------------------------------------
# Products

PRODUCT_FIELDS = (
    "hits.product.v2ProductName",
    "hits.product.v2ProductCategory",
    "hits.product.productQuantity",
    "hits.product.localProductRevenue",
)

def product_order():
    """Revenue, then units (both descending, NULL last), then name and category ascending."""
    return (
        F.col("revenue").desc_nulls_last(),
        F.col("units_sold").desc_nulls_last(),
        F.col("v2ProductName").asc_nulls_last(),
        F.col("v2ProductCategory").asc_nulls_last(),
    )


def product_sales(sessions: DataFrame, *extra_keys: str) -> DataFrame:
    """Units and revenue per (extra keys, name, category) over every product entry of every hit."""
    keep = tuple(extra_keys)
    entries = explode_products(sessions, keep)
    return (
        entries.groupBy(*keep, F.col("p.v2ProductName").alias("v2ProductName"), F.col("p.v2ProductCategory").alias("v2ProductCategory"))
        .agg(F.sum("p.productQuantity").alias("units_sold"), F.sum("p.localProductRevenue").alias("_revenue"))
        .withColumn("revenue", C.money(F.col("_revenue")))
        .drop("_revenue")
    )


def top_products(sessions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products (name, category) with the highest revenue, with units sold."""
    ranked = top_k(product_sales(sessions), product_order(), k)
    return ranked.select("rank", "v2ProductName", "v2ProductCategory", "units_sold", "revenue")


_MONEY_SQL = "CAST(SIGN({s}) * ((ABS({s}) + 5000) // 10000) AS DOUBLE) / 100"


def money_sql(expr: str) -> str:
    """SQL text rounding a sum of millionths to currency units, half away from zero."""
    return _MONEY_SQL.format(s=expr)


_PRODUCT_ENTRIES_SQL = """
SELECT substr(w.date, 1, 6) AS month, p.v2ProductName, p.v2ProductCategory, p.productQuantity,
       p.localProductRevenue, p.productSKU, h.eCommerceAction.action_type AS action_type
FROM web_sessions w, unnest(w.hits) AS u(h), unnest(h.product) AS v(p)
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, units_sold DESC NULLS LAST,
              v2ProductName ASC NULLS LAST, v2ProductCategory ASC NULLS LAST) AS BIGINT) AS rank,
       v2ProductName, v2ProductCategory, units_sold, revenue
FROM (SELECT v2ProductName, v2ProductCategory, CAST(SUM(productQuantity) AS BIGINT) AS units_sold,
             {money_sql('SUM(localProductRevenue)')} AS revenue
      FROM ({_PRODUCT_ENTRIES_SQL}) e GROUP BY v2ProductName, v2ProductCategory) g
QUALIFY rank <= 5
"""


def top_products_by_category(sessions: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling names by revenue within each category."""
    ranked = top_k_per_group(product_sales(sessions), ["v2ProductCategory"], product_order(), k)
    return ranked.select("v2ProductCategory", "rank", "v2ProductName", "units_sold", "revenue")


TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
SELECT v2ProductCategory, rank, v2ProductName, units_sold, revenue FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY v2ProductCategory ORDER BY revenue DESC NULLS LAST,
              units_sold DESC NULLS LAST, v2ProductName ASC NULLS LAST) AS BIGINT) AS rank
  FROM (SELECT v2ProductName, v2ProductCategory, CAST(SUM(productQuantity) AS BIGINT) AS units_sold,
               {money_sql('SUM(localProductRevenue)')} AS revenue
        FROM ({_PRODUCT_ENTRIES_SQL}) e GROUP BY v2ProductName, v2ProductCategory) g) r
WHERE rank <= 3
"""


def monthly_top_products(sessions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest revenue in each calendar month (yyyyMM)."""
    with_month = sessions.withColumn("month", F.substring("date", 1, 6))
    ranked = top_k_per_group(product_sales(with_month, "month"), ["month"], product_order(), k)
    return ranked.select("month", "rank", "v2ProductName", "v2ProductCategory", "units_sold", "revenue")


MONTHLY_TOP_PRODUCTS_SQL = f"""
SELECT month, rank, v2ProductName, v2ProductCategory, units_sold, revenue FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST,
              units_sold DESC NULLS LAST, v2ProductName ASC NULLS LAST, v2ProductCategory ASC NULLS LAST) AS BIGINT) AS rank
  FROM (SELECT month, v2ProductName, v2ProductCategory, CAST(SUM(productQuantity) AS BIGINT) AS units_sold,
               {money_sql('SUM(localProductRevenue)')} AS revenue
        FROM ({_PRODUCT_ENTRIES_SQL}) e GROUP BY month, v2ProductName, v2ProductCategory) g) r
WHERE rank <= 5
"""


def product_funnel(sessions: DataFrame) -> DataFrame:
    """Per product: detail views, add-to-cart and purchase entries, units bought, view-to-purchase ratio."""
    entries = explode_products(sessions, ())
    action = F.col("h.eCommerceAction.action_type")
    return (
        entries.groupBy(F.col("p.v2ProductName").alias("v2ProductName"), F.col("p.v2ProductCategory").alias("v2ProductCategory"))
        .agg(
            F.count_if(action == "2").alias("detail_views"),
            F.count_if(action == "3").alias("add_to_cart"),
            F.count_if(action == "6").alias("purchases"),
            F.coalesce(F.sum(F.when(action == "6", F.col("p.productQuantity"))), F.lit(0)).cast("long").alias("units"),
        )
        .withColumn("view_to_purchase", C.ratio(F.col("purchases"), F.col("detail_views")))
    )


PRODUCT_FUNNEL_FIELDS = ("hits.eCommerceAction.action_type",) + PRODUCT_FIELDS

PRODUCT_FUNNEL_SQL = f"""
SELECT v2ProductName, v2ProductCategory, detail_views, add_to_cart, purchases, units,
       CASE WHEN detail_views = 0 THEN NULL ELSE CAST(purchases AS DOUBLE) / detail_views END AS view_to_purchase
FROM (SELECT v2ProductName, v2ProductCategory,
             COUNT(*) FILTER (WHERE action_type = '2') AS detail_views,
             COUNT(*) FILTER (WHERE action_type = '3') AS add_to_cart,
             COUNT(*) FILTER (WHERE action_type = '6') AS purchases,
             CAST(COALESCE(SUM(CASE WHEN action_type = '6' THEN productQuantity END), 0) AS BIGINT) AS units
      FROM ({_PRODUCT_ENTRIES_SQL}) e GROUP BY v2ProductName, v2ProductCategory) t
"""


def sku_name_variants(sessions: DataFrame) -> DataFrame:
    """SKUs sold under two or more distinct names, with the sorted names and total revenue."""
    entries = explode_products(sessions, ()).where(F.col("p.productSKU").isNotNull())
    per_name = entries.groupBy(F.col("p.productSKU").alias("productSKU"), F.col("p.v2ProductName").alias("name")).agg(
        F.sum("p.localProductRevenue").alias("_revenue")
    )
    return (
        per_name.groupBy("productSKU")
        .agg(
            F.count("name").alias("names"),
            F.sort_array(F.collect_list("name")).alias("name_list"),
            F.sum("_revenue").alias("_revenue"),
        )
        .where(F.col("names") >= 2)
        .select("productSKU", "names", "name_list", C.money(F.col("_revenue")).alias("revenue"))
    )


SKU_FIELDS = ("hits.product.productSKU", "hits.product.v2ProductName", "hits.product.localProductRevenue")

SKU_NAME_VARIANTS_SQL = f"""
SELECT productSKU, CAST(COUNT(DISTINCT v2ProductName) AS BIGINT) AS names,
       list_sort(list_distinct(list(v2ProductName))) AS name_list,
       {money_sql('SUM(localProductRevenue)')} AS revenue
FROM ({_PRODUCT_ENTRIES_SQL}) e
WHERE productSKU IS NOT NULL
GROUP BY productSKU
HAVING COUNT(DISTINCT v2ProductName) >= 2
"""

# ---------------------------------------------------------------------------
# Jobs over a data folder


def run_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_rate(read_sessions(spark, data_dir, CONVERSION_FIELDS))


def run_daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_conversion(read_sessions(spark, data_dir, CONVERSION_FIELDS + ("date",)))


def run_conversion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = CONVERSION_FIELDS + ("channelGrouping", "device.deviceCategory", "geoNetwork.country", "trafficSource.medium")
    return conversion_by_segment(read_sessions(spark, data_dir, fields))


def run_return_buyer_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_buyer_label(read_sessions(spark, data_dir, LABEL_FIELDS))


def run_return_buyer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_buyer_counts(run_return_buyer_label(spark, data_dir))


def run_return_buyer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return return_buyer_share(run_return_buyer_label(spark, data_dir))


def run_top_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_products(read_sessions(spark, data_dir, PRODUCT_FIELDS), k)


def run_top_products_by_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return top_products_by_category(read_sessions(spark, data_dir, PRODUCT_FIELDS), k)


def run_monthly_top_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return monthly_top_products(read_sessions(spark, data_dir, PRODUCT_FIELDS + ("date",)), k)


def run_product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_funnel(read_sessions(spark, data_dir, PRODUCT_FUNNEL_FIELDS))


def run_sku_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return sku_name_variants(read_sessions(spark, data_dir, SKU_FIELDS))
