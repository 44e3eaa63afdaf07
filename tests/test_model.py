from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsignal.functions.columns import LABEL
from shopsignal.operators.auc import roc_auc
from shopsignal.plans import model as M
from shopsignal.plans import study as S
from shopsignal.plans import targeting as T


def brute_force_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def study(spark, data_dir):
    return M.Study(spark, data_dir)


def test_basic_model_weights_and_mean_law(spark, study):
    model = study.train_basic()
    weights = {r["term"]: r["weight"] for r in M.model_weights(spark, model).collect()}
    assert set(weights) == {"intercept", "bounces", "time_on_site"}
    rows = study.basic("train")
    scored = M.with_probability(model, rows)
    mean_prob, share = scored.agg(F.avg(M.PROB), F.avg(LABEL)).first()
    assert abs(mean_prob - share) < 1e-4
    # the stored weights reproduce the fitted probabilities on the raw feature scale
    first = scored.first()
    logit = weights["intercept"] + weights["bounces"] * first["bounces"] + weights["time_on_site"] * first["time_on_site"]
    assert abs(1 / (1 + np.exp(-logit)) - first[M.PROB]) < 1e-9


def test_session_model_mean_law_and_levels(spark, study):
    model = study.train_session()
    weights = M.model_weights(spark, model)
    assert weights.columns == ["term", "level", "weight"]
    countries = {r["level"] for r in weights.where(F.col("term") == "country").collect()}
    train_countries = {r["country"] for r in study.session("train").select("country").distinct().collect()}
    assert countries == train_countries - {None}
    scored = M.with_probability(model, study.session("train"))
    mean_prob, share = scored.agg(F.avg(M.PROB), F.avg(LABEL)).first()
    assert abs(mean_prob - share) < 1e-3


def test_single_class_is_an_error(spark, study):
    rows = study.basic("train").withColumn(LABEL, F.lit(0).cast("long"))
    with pytest.raises(M.SingleClassError):
        M.fit(M.basic_pipeline(), rows)


def test_auc_matches_pair_count(spark, study):
    model = study.train_session()
    scored = M.with_probability(model, study.session("evaluate")).select(M.PROB, LABEL).collect()
    df = spark.createDataFrame(scored)
    expected = brute_force_auc([r[0] for r in scored], [r[1] for r in scored])
    assert roc_auc(df, M.PROB, LABEL) == pytest.approx(expected, abs=1e-12)
    assert roc_auc(df, M.PROB, LABEL, num_bins=1000) == pytest.approx(expected, abs=5e-3)


def test_auc_with_ties_and_one_class(spark):
    rows = [(0.5, 1), (0.5, 0), (0.7, 1), (0.2, 0), (0.7, 0), (0.9, 1)]
    df = spark.createDataFrame(rows, "s double, y long")
    assert roc_auc(df, "s", "y") == pytest.approx(brute_force_auc(*zip(*rows)))
    assert roc_auc(df.where("y = 1"), "s", "y") is None


def test_save_and_reload_scores_identically(spark, data_dir):
    out = M.run_save_and_reload_model(spark, data_dir)
    assert out.where(F.col("prob_fitted") != F.col("prob_reloaded")).count() == 0
    assert out.count() > 0


def test_predictions_rank_and_lift(spark, data_dir):
    preds = M.run_score_new_visitors(spark, data_dir)
    rows = preds.collect()
    for r in rows:
        probs = {e["label"]: e["prob"] for e in r[f"predicted_{LABEL}_probs"]}
        assert probs[0] + probs[1] == pytest.approx(1.0)
        assert r[f"predicted_{LABEL}"] == (1 if probs[1] > 0.5 else 0)
    classes = [r[f"predicted_{LABEL}"] for r in rows]
    assert classes == sorted(classes, reverse=True)

    ranked = S.run_rank_visitors(spark, data_dir).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(rows) + 1))
    probs = [r["prob"] for r in ranked]
    assert all(a >= b for a, b in zip(probs, probs[1:]))

    lift = S.run_targeting_lift(spark, data_dir).first()
    n_top = T.top_slice_size(len(ranked), 6)
    top = sum(r[LABEL] for r in ranked[:n_top])
    buyers = sum(r[LABEL] for r in ranked)
    assert (lift["n"], lift["n_top"], lift["top_buyers"], lift["buyers"]) == (len(ranked), n_top, top, buyers)


def test_end_to_end(spark, data_dir):
    out = S.run_propensity_end_to_end(spark, data_dir)
    assert out.columns == ["model_name", "train_rows", "train_positives", "eval_rows", "eval_positives", "roc_auc", "model_quality"]
    assert {r["model_name"] for r in out.collect()} == {M.BASIC_MODEL, M.SESSION_MODEL}
    # a re-run replaces the outputs
    assert S.run_propensity_end_to_end(spark, data_dir).count() == 2


def test_overlapping_jobs_share_the_stored_model(spark, small_dir):
    jobs = [M.run_train_basic_model, M.run_evaluate_basic_model, M.run_train_basic_model, M.run_evaluate_basic_model]
    with ThreadPoolExecutor(len(jobs)) as pool:
        counts = list(pool.map(lambda job: len(job(spark, small_dir).collect()), jobs))
    assert counts == [3, 1, 3, 1]
