"""Flattening of the nested session rows.

Both levels use ``posexplode`` (inner semantics): a session whose ``hits`` is
NULL or empty yields no hit rows, and a hit without products yields no product
rows.  The explodes run inside the scan's stage; no shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_COLS = ("fullVisitorId", "visitId", "date")


def explode_hits(sessions: DataFrame, keep: tuple[str, ...] = SESSION_COLS) -> DataFrame:
    """One row per hit: the ``keep`` columns, ``hit_index`` (1-based) and the hit struct ``h``."""
    return sessions.select(*keep, F.posexplode("hits").alias("_hit_pos", "h")).select(
        *keep, (F.col("_hit_pos") + 1).cast("long").alias("hit_index"), "h"
    )


def explode_products(sessions: DataFrame, keep: tuple[str, ...] = SESSION_COLS) -> DataFrame:
    """One row per product entry: ``keep``, ``hit_index``, ``product_index``, the hit ``h`` and product ``p``."""
    hits = explode_hits(sessions, keep)
    return hits.select(
        *keep, "hit_index", "h", F.posexplode("h.product").alias("_product_pos", "p")
    ).select(*keep, "hit_index", (F.col("_product_pos") + 1).cast("long").alias("product_index"), "h", "p")


def hit_rows(sessions: DataFrame) -> DataFrame:
    """Flat table of hits with the session key and the hit's main fields."""
    return explode_hits(sessions).select(
        *SESSION_COLS,
        "hit_index",
        F.col("h.hitNumber").alias("hitNumber"),
        F.col("h.type").alias("type"),
        F.col("h.page.pagePath").alias("pagePath"),
        F.col("h.eCommerceAction.action_type").alias("action_type"),
        F.when(F.col("h.product").isNull(), F.lit(0)).otherwise(F.size("h.product")).cast("long").alias("product_count"),
    )


def product_rows(sessions: DataFrame) -> DataFrame:
    """Flat table of product entries with the session key, positions and action code."""
    return explode_products(sessions).select(
        *SESSION_COLS,
        "hit_index",
        "product_index",
        F.col("h.eCommerceAction.action_type").alias("action_type"),
        *[
            F.col(f"p.{name}").alias(name)
            for name in (
                "productSKU",
                "v2ProductName",
                "v2ProductCategory",
                "productPrice",
                "productQuantity",
                "localProductRevenue",
            )
        ],
    )
