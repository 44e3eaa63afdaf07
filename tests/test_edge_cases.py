"""Eight hand-written sessions with answers worked out by hand (made up for the test)."""

import pytest
from pyspark.sql import functions as F

from shopsignal import schema as S
from shopsignal.functions import columns as C
from shopsignal.functions.columns import LABEL
from shopsignal.plans import explore, features


def _hit(action, products):
    return {"hitNumber": None, "time": None, "type": "PAGE", "page": {"pagePath": "/"},
            "eCommerceAction": {"action_type": action, "step": 1},
            "product": None if products is None else [
                {"productSKU": None, "v2ProductName": n, "v2ProductCategory": c, "productPrice": None,
                 "productQuantity": q, "localProductRevenue": r} for n, c, q, r in products]}


def _session(visitor, visit_id, date, new, tx, bounces, tos, pv, country, hits):
    return {
        "fullVisitorId": visitor, "visitId": visit_id, "visitNumber": 1, "visitStartTime": visit_id, "date": date,
        "channelGrouping": "Direct",
        "totals": {"visits": 1, "hits": None, "pageviews": pv, "timeOnSite": tos, "bounces": bounces,
                   "transactions": tx, "transactionRevenue": None, "newVisits": new},
        "trafficSource": {"source": "(direct)", "medium": "(none)", "campaign": None},
        "device": {"deviceCategory": "desktop", "browser": None, "isMobile": False},
        "geoNetwork": {"continent": None, "country": country, "city": None},
        "hits": hits, "exported_at": None,
    }


ROWS = [
    _session("001", 10, "20160801", 1, None, None, 300, 5, "US", [_hit("5", []), _hit("2", [("Mug", "Home", None, None)])]),
    _session("001", 20, "20170715", None, 1, None, 120, 3, "US",
             [_hit("6", [("Mug", "Home", 2, 25000000), ("Cap", "Wear", 1, 9990000)])]),
    _session("002", 30, "20170430", 1, 1, None, 900, 9, None, [_hit("6", [("Mug", "Home", 1, 12500000)])]),
    _session("003", 40, "20170501", 1, None, 1, None, None, "FR", [_hit("0", None)]),
    _session("004", 50, "20170630", 1, None, None, 60, 2, "FR", []),
    _session("004", 60, "20170701", None, 0, None, 30, 1, "FR", [_hit("1", [("Pen", "Office", None, None)])]),
    _session("1", 23, "20170801", 1, None, None, 45, 2, "US", [_hit("2", [])]),
    _session("12", 3, "20170801", 1, None, None, 45, 2, "US", [_hit("3", [])]),
]


@pytest.fixture(scope="module")
def sessions(spark):
    return spark.createDataFrame(ROWS, S.SESSIONS)


@pytest.fixture(scope="module")
def labels(sessions):
    return explore.return_buyer_label(sessions)


def test_conversion(sessions):
    r = explore.conversion_rate(sessions).first()
    assert (r["total_visitors"], r["total_purchasers"], r["conversion_rate"]) == (6, 3, 50.0)


def test_top_products(sessions):
    rows = [tuple(r) for r in explore.top_products(sessions).collect()]
    assert rows == [(1, "Mug", "Home", 3, 37.5), (2, "Cap", "Wear", 1, 9.99), (3, "Pen", "Office", None, None)]


def test_return_buyers(labels):
    counts = {r[LABEL]: r["total_visitors"] for r in explore.return_buyer_counts(labels).collect()}
    assert counts == {0: 5, 1: 1}
    assert {r["fullVisitorId"] for r in labels.where(F.col(LABEL) == 1).collect()} == {"001"}


def test_basic_features(sessions, labels):
    rows = sorted(tuple(r) for r in features.basic_features(sessions, labels).collect())
    assert rows == [("evaluate", 0, 60, 0), ("evaluate", 1, 0, 0), ("train", 0, 300, 1), ("train", 0, 900, 0)]


def test_session_features(sessions, labels):
    rows = {(r["split"], r["unique_session_id"]): r for r in features.session_features(sessions, labels).collect()}
    assert set(rows) == {("train", "001-10"), ("train", "002-30"), ("evaluate", "003-40"), ("score", "1-23"), ("score", "12-3")}
    assert rows[("train", "001-10")]["latest_ecommerce_progress"] == 5
    assert rows[("train", "002-30")]["latest_ecommerce_progress"] == 6
    assert rows[("train", "002-30")]["country"] == ""
    assert rows[("evaluate", "003-40")]["pageviews"] is None
    merged = features.session_features(sessions, labels, id_sep="").where(F.col("split") == "score").collect()
    assert [(r["unique_session_id"], r["latest_ecommerce_progress"]) for r in merged] == [("123", 3)]


def test_checkout_progress_is_the_maximum(sessions):
    rows = {r[0]: r[1] for r in features.checkout_progress(sessions).collect()}
    assert rows["001-10"] == 5 and rows["004-60"] == 1
    assert "004-50" not in rows


def test_integer_codes(spark):
    texts = ["5", "+5", "-5", "007", "5\n", " 5", "5.0", "", None, "99999999999999999999"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(C.integer_code(F.col("text"))).collect()
    assert [r[0] for r in found] == [5, 5, -5, 7] + [None] * 6
