import numpy as np
import pytest

from shopsignal.operators.sketches import resampled_auc
from shopsignal.plans import approx as AP
from shopsignal.plans import explore as X
from tests.oracle import rows_of_sql


def test_conversion_within_error(spark, data_dir):
    est = AP.run_approx_conversion_rate(spark, data_dir).first()
    exact = X.run_conversion_rate(spark, data_dir).first()
    assert abs(est["total_visitors"] - exact["total_visitors"]) <= 0.02 * exact["total_visitors"]
    assert abs(est["total_purchasers"] - exact["total_purchasers"]) <= 0.02 * exact["total_purchasers"]


def test_daily_distinct_within_error(spark, data_dir):
    est = {r["date"]: r for r in AP.run_approx_distinct_visitors_by_day(spark, data_dir).collect()}
    exact = {r["date"]: r for r in X.run_daily_conversion(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for d, e in exact.items():
        for a, b in (("visitors_estimate", "visitors"), ("purchasers_estimate", "purchasers")):
            bound = 2 if e[b] < 40 else 0.05 * e[b]
            assert abs(est[d][a] - e[b]) <= bound


def test_quantiles_within_rank_error(spark, data_dir):
    values = {}
    for dev, v in rows_of_sql(data_dir, "SELECT device.deviceCategory, COALESCE(totals.timeOnSite, 0) FROM web_sessions WHERE totals.newVisits = 1"):
        values.setdefault(dev, []).append(v)
    out = AP.run_approx_time_on_site_quantiles(spark, data_dir).collect()
    assert len(out) == 3 * len(values)
    for r in out:
        vals = sorted(values[r["deviceCategory"]])
        n = len(vals)
        assert r["rows"] == n
        assert r["value_estimate"] in vals
        lo = sum(v < r["value_estimate"] for v in vals)
        hi = sum(v <= r["value_estimate"] for v in vals)
        assert lo - 0.01 * n <= r["q"] * n <= hi + 0.01 * n


def test_top_products_within_error(spark, data_dir):
    exact = rows_of_sql(
        data_dir,
        "SELECT p.v2ProductName, p.v2ProductCategory, COALESCE(SUM(COALESCE(p.productQuantity, 0)), 0) "
        "FROM web_sessions w, unnest(w.hits) u(h), unnest(h.product) v(p) GROUP BY 1, 2",
    )
    units = {(a, b): int(c) for a, b, c in exact}
    total = sum(units.values())
    kth = sorted(units.values(), reverse=True)[19]
    got = AP.run_approx_top_products(spark, data_dir).collect()
    assert len(got) == 20
    listed = set()
    for r in got:
        key = (r["v2ProductName"], r["v2ProductCategory"])
        listed.add(key)
        assert abs(r["units_estimate"] - units[key]) <= 0.001 * total
        assert units[key] >= kth - 0.002 * total
    for key, u in units.items():
        if u > kth + 0.002 * total:
            assert key in listed


def _scored(spark, rows):
    return spark.createDataFrame(rows, "score double, label int").repartition(4)


@pytest.mark.parametrize("batch", ["10000", "7"])
def test_resampled_auc_of_known_orders(spark, batch):
    """Separated classes give 1, reversed ones 0 and equal scores one half in every resample, across partitions and batches."""
    rows = [(k / 400, int(k >= 150)) for k in range(400)]
    cases = [(rows, 1.0), ([(-s, y) for s, y in rows], 0.0), ([(0.5, y) for _, y in rows], 0.5)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for case, auc in cases:
            out = resampled_auc(_scored(spark, case), "score", "label", 20).collect()
            assert sorted(r["resample"] for r in out) == list(range(20))
            assert {r["auc"] for r in out} == {auc}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_resampled_auc_spreads_like_drawn_rows(spark):
    """Mean and spread equal those of resamples that draw single rows and compare all their pairs."""
    rng = np.random.default_rng(3)
    label = (rng.random(300) < 0.3).astype(int)
    score = np.round(rng.normal(label * 0.8, 1), 1)  # with ties
    want = []
    for _ in range(600):
        at = rng.integers(0, 300, 300)
        high, low = score[at][label[at] == 1][:, None], score[at][label[at] == 0][None, :]
        want.append(((high > low) + 0.5 * (high == low)).mean())
    rows = list(zip(score.tolist(), label.tolist()))
    got = [r["auc"] for r in resampled_auc(_scored(spark, rows), "score", "label", 600).collect()]
    assert abs(np.mean(got) - np.mean(want)) < 0.01
    assert 0.85 < np.std(got) / np.std(want) < 1.18


def test_resampled_auc_without_a_class(spark):
    only = resampled_auc(_scored(spark, [(0.1, 0), (0.2, 0)]), "score", "label", 5).collect()
    assert len(only) == 5 and all(r["auc"] is None for r in only)
    none = _scored(spark, [(0.1, 0)]).where("score > 1")
    assert resampled_auc(none, "score", "label", 5).count() == 0
    assert AP.bootstrap_auc(none, "score", "label", 5) == (None, None)


def test_bootstrap_interval(spark, data_dir):
    out = {r["model_name"]: r for r in AP.run_bootstrap_auc_interval(spark, data_dir).collect()}
    assert set(out) == {"basic", "session"}
    for r in out.values():
        assert 0 <= r["low"] <= r["high"] <= 1
        assert r["low"] - 0.05 <= r["roc_auc"] <= r["high"] + 0.05
