"""Declared schemas of the session tables.

Sessions are one nested row per visit: visit-level structs (totals, traffic
source, device, geography) plus an ordered array of hits, each hit holding an
array of product entries.  Every field is nullable; readers apply these
schemas instead of inferring them so that a field missing from a file reads as
NULL and types never drift between files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

PRODUCT = T.StructType(
    [
        T.StructField("productSKU", T.StringType()),
        T.StructField("v2ProductName", T.StringType()),
        T.StructField("v2ProductCategory", T.StringType()),
        T.StructField("productPrice", T.LongType()),
        T.StructField("productQuantity", T.LongType()),
        T.StructField("localProductRevenue", T.LongType()),
    ]
)

HIT = T.StructType(
    [
        T.StructField("hitNumber", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("page", T.StructType([T.StructField("pagePath", T.StringType())])),
        T.StructField(
            "eCommerceAction",
            T.StructType(
                [
                    T.StructField("action_type", T.StringType()),
                    T.StructField("step", T.LongType()),
                ]
            ),
        ),
        T.StructField("product", T.ArrayType(PRODUCT)),
    ]
)

TOTALS = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in (
            "visits",
            "hits",
            "pageviews",
            "timeOnSite",
            "bounces",
            "transactions",
            "transactionRevenue",
            "newVisits",
        )
    ]
)

TRAFFIC_SOURCE = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("source", "medium", "campaign")]
)

DEVICE = T.StructType(
    [
        T.StructField("deviceCategory", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("isMobile", T.BooleanType()),
    ]
)

GEO_NETWORK = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("continent", "country", "city")]
)

# The session as delivered by the export feed (JSON lines carry exactly this).
SESSION_FIELDS = T.StructType(
    [
        T.StructField("fullVisitorId", T.StringType()),
        T.StructField("visitId", T.LongType()),
        T.StructField("visitNumber", T.LongType()),
        T.StructField("visitStartTime", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("channelGrouping", T.StringType()),
        T.StructField("totals", TOTALS),
        T.StructField("trafficSource", TRAFFIC_SOURCE),
        T.StructField("device", DEVICE),
        T.StructField("geoNetwork", GEO_NETWORK),
        T.StructField("hits", T.ArrayType(HIT)),
    ]
)

# The session table as stored: the delivered session plus its landing time.
SESSIONS = T.StructType(
    list(SESSION_FIELDS.fields) + [T.StructField("exported_at", T.TimestampType())]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

WEIGHTS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("fill_value", T.DoubleType()),
    ]
)

# Session key columns: a visit is identified by the visitor and visitId; the
# export feed and the store also key by the session date.
SESSION_KEY = ("fullVisitorId", "visitId", "date")


def prune(schema: T.StructType, paths: Iterable[str]) -> T.StructType:
    """Keep only the given dotted field paths of a (nested) schema.

    Arrays of structs are traversed transparently, so ``hits.product.v2ProductName``
    keeps that one leaf of the product entries.  Reading parquet with the pruned
    schema makes the scan fetch only those leaves, also below two levels of
    arrays where Catalyst's own nested pruning stops at the whole struct.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        for part in path.split("."):
            node = node.setdefault(part, {})

    def keep(dtype: T.DataType, node: dict) -> T.DataType:
        if not node:
            return dtype
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(keep(dtype.elementType, node), dtype.containsNull)
        if not isinstance(dtype, T.StructType):
            raise ValueError(f"cannot select sub-fields {sorted(node)} of {dtype.simpleString()}")
        by_name = {f.name: f for f in dtype.fields}
        unknown = set(node) - set(by_name)
        if unknown:
            raise ValueError(f"unknown fields {sorted(unknown)}")
        return T.StructType(
            [
                T.StructField(f.name, keep(f.dataType, node[f.name]), f.nullable)
                for f in dtype.fields
                if f.name in node
            ]
        )

    return keep(schema, tree)
