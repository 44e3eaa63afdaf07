"""Operators against brute-force versions on small rows built here, odd rows included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsignal.operators.ranking import global_rank, top_k, top_k_per_group
from shopsignal.operators.sketches import heavy_hitters
from shopsignal.schema import SESSIONS, prune


def test_global_rank_matches_sorting(spark):
    rng = np.random.default_rng(5)
    # heavy ties: a third of all rows share one score, and some rows repeat exactly
    scores = np.where(rng.random(3000) < 0.33, 0.5, rng.random(3000).round(3))
    rows = [(float(s), f"id{int(i) % 700:04d}") for i, s in enumerate(scores)] + [(0.5, "id0001")] * 20 + [(None, "idnull")]
    df = spark.createDataFrame(rows, "p double, id string").repartition(7)
    ranked = global_rank(df, [F.col("p").desc_nulls_last(), F.col("id").asc()]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(rows) + 1))
    ordered = sorted(ranked, key=lambda r: r["rank"])
    keys = [(-(r["p"] if r["p"] is not None else -1e9), r["id"]) for r in ordered]
    assert keys == sorted(keys)


def test_global_rank_with_fixed_partition_count(spark):
    df = spark.range(1000).select((F.col("id") % 13).alias("k"), "id")
    ranked = global_rank(df, [F.col("k").asc(), F.col("id").desc()], num_partitions=5).orderBy("rank").collect()
    assert [(r["k"], r["id"]) for r in ranked] == sorted(((i % 13, i) for i in range(1000)), key=lambda t: (t[0], -t[1]))


def test_top_k_and_per_group(spark):
    rows = [(g, v) for g in ("a", "b", None) for v in range(10)] + [("a", 9), ("c", 1)]
    df = spark.createDataFrame(rows, "g string, v long")
    head = top_k(df, [F.col("v").desc(), F.col("g").asc_nulls_last()], 3).orderBy("rank").collect()
    assert [(r["rank"], r["g"], r["v"]) for r in head] == [(1, "a", 9), (2, "a", 9), (3, "b", 9)]
    per = top_k_per_group(df, ["g"], [F.col("v").desc()], 2).collect()
    got = sorted((r["g"] or "", r["rank"], r["v"]) for r in per)
    assert got == sorted([("a", 1, 9), ("a", 2, 9), ("b", 1, 9), ("b", 2, 8), ("", 1, 9), ("", 2, 8), ("c", 1, 1)])


def test_heavy_hitters_bounds_on_skewed_weights(spark):
    rng = np.random.default_rng(11)
    keys = rng.zipf(1.3, 40000) % 5000
    weights = rng.integers(0, 5, 40000)
    rows = [(f"k{k}", None if k % 97 == 0 else "c", int(w)) for k, w in zip(keys, weights)]
    df = spark.createDataFrame(rows, "name string, cat string, w long").repartition(6)
    exact = {}
    for n, c, w in rows:
        exact[(n, c)] = exact.get((n, c), 0) + w
    total = sum(exact.values())
    est = {(r["name"], r["cat"]): r["_w"] for r in heavy_hitters(df, ["name", "cat"], F.col("w"), counters=200).collect()}
    assert len(est) <= 200
    for key, value in est.items():
        assert exact[key] - total / 201 <= value <= exact[key]
    for key, value in exact.items():
        if value > total / 201:
            assert key in est


def test_prune_keeps_only_named_leaves():
    pruned = prune(SESSIONS, ["fullVisitorId", "hits.product.v2ProductName", "totals.newVisits"])
    assert pruned.simpleString() == (
        "struct<fullVisitorId:string,totals:struct<newVisits:bigint>,hits:array<struct<product:array<struct<v2ProductName:string>>>>>"
    )
    with pytest.raises(ValueError):
        prune(SESSIONS, ["totals.nope"])
