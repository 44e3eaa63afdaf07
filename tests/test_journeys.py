"""Journeys, baskets and traffic, against SQL and hand-worked cases."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shopsignal.operators.ranking import running_total
from shopsignal.plans import baskets, journeys, traffic
from shopsignal.sources.tables import read_sessions
from tests.oracle import assert_same

CASES = [
    (journeys.run_channel_attribution, journeys.CHANNEL_ATTRIBUTION_SQL),
    (journeys.run_ordered_checkout_funnel, journeys.ORDERED_CHECKOUT_FUNNEL_SQL),
    (journeys.run_return_purchase_survival, journeys.RETURN_PURCHASE_SURVIVAL_SQL),
    (baskets.run_products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (traffic.run_peak_concurrent_sessions, traffic.PEAK_CONCURRENT_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data), data, sql, tol=6)


def test_running_total_over_ranges(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), "id").repartition(7)
    found = running_total(rows, ["k", "id"], F.col("id"), "total").orderBy("k", "id").collect()
    total = 0
    for r in found:
        total += r.id
        assert r.total == total


def test_steps_count_only_in_order(spark):
    """Made-up sessions: in order, reversed, simultaneous, over two rows, and with a step left out."""
    hits = "array<struct<hitNumber:long,eCommerceAction:struct<action_type:string>>>"
    rows = [
        ("1", "d1", [(1, "2"), (2, "3"), (3, "0"), (4, "5"), (5, "6")]),
        ("2", "d1", [(1, "6"), (2, "5"), (3, "3"), (4, "2")]),
        ("3", "d1", [(1, "2"), (1, "3"), (2, "5")]),
        ("4", "d2", [(1, "3"), (2, "5")]),
        ("4", "d1", [(9, "2"), (None, "6")]),
        ("5", "d1", [(1, "2"), (2, "3"), (3, "6")]),
        ("6", "d1", None),
    ]
    rows = [(v, 1, d, codes and [(n, (c,)) for n, c in codes]) for v, d, codes in rows]
    table = spark.createDataFrame(rows, f"fullVisitorId string, visitId long, date string, hits {hits}")
    found = {r.action_type: (r.in_order, r.any_order) for r in journeys.ordered_checkout_funnel(table).collect()}
    assert found == {"2": (5, 5), "3": (3, 5), "5": (2, 4), "6": (1, 3)}
    assert [r.share for r in journeys.ordered_checkout_funnel(table.limit(0)).collect()] == [None] * 4


def test_survival_with_ties_and_visitors_who_never_bought(spark):
    """Made-up visitors: two buy after 2 days, one after 5, one never, one left early."""
    visits = [("a", "20170101", 1), ("b", "20170102", 1), ("c", "20170101", 1), ("d", "20170101", 1), ("e", "20170108", 1)]
    buys = [("a", "20170103", None), ("b", "20170104", None), ("c", "20170106", None), ("x", "20170111", None)]
    rows = [(v, d, (None, n)) for v, d, n in visits] + [(v, d, (1, n)) for v, d, n in buys]
    table = spark.createDataFrame(rows, "fullVisitorId string, date string, totals struct<transactions:long,newVisits:long>")
    found = [tuple(r) for r in journeys.return_purchase_survival(table.union(table)).orderBy("days").collect()]
    assert found == [(2, 5, 2, pytest.approx(3 / 5)), (5, 2, 1, pytest.approx(3 / 10))]


def test_visitors_of_periods(spark, data_dir):
    exact = defaultdict(set)
    for r in read_sessions(spark, data_dir, ("fullVisitorId", "date")).distinct().collect():
        exact[r.date].add(r.fullVisitorId)
    found = traffic.run_visitors_in_any_period(spark, data_dir).collect()
    assert len(found) == 3 * len(exact)
    for r in found:
        end = datetime.strptime(r.period_end, "%Y%m%d")
        n = len(set().union(*[exact.get((end - timedelta(k)).strftime("%Y%m%d"), set()) for k in range(r.days)]))
        assert abs(r.visitors_estimate - n) <= max(2, 0.05 * n)
