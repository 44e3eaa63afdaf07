"""Refits over time and the marketing list, against passes over the same tables by other ways."""

import math
import os

import pytest
from pyspark.sql import functions as F

from shopsignal.plans import marketing, model, refits, weights
from shopsignal.plans.features import run_session_features
from shopsignal.sources.tables import read_sessions, read_weights
from tests.oracle import duck

WALK_FORWARD_COUNTS_SQL = """
WITH bought AS (
  SELECT fullVisitorId, MIN(date) AS bought FROM web_sessions WHERE totals.transactions > 0 AND totals.newVisits IS NULL GROUP BY ALL
), visit AS (
  SELECT s.date, s.visitId, s.fullVisitorId, bought, COALESCE(totals.bounces, 0) AS b, COALESCE(totals.timeOnSite, 0) AS t,
         totals.pageviews AS p, trafficSource.source AS src, trafficSource.medium AS m, channelGrouping AS c,
         device.deviceCategory AS d, COALESCE(geoNetwork.country, '') AS g
  FROM web_sessions s LEFT JOIN bought USING (fullVisitorId) WHERE totals.newVisits = 1 AND len(hits) > 0
), month AS (SELECT DISTINCT date[:6] AS month FROM visit),
train AS (SELECT DISTINCT month, COALESCE(bought < month, FALSE) AS y, fullVisitorId, visitId, b, t, p, src, m, c, d, g FROM visit JOIN month ON date < month),
test AS (SELECT DISTINCT date[:6] AS month, bought IS NOT NULL AS y, fullVisitorId, visitId, b, t, p, src, m, c, d, g FROM visit)
SELECT month, tr.n, tr.y, te.n, te.y
FROM (SELECT month, COUNT(*) AS n, COUNT(*) FILTER (WHERE y) AS y FROM train GROUP BY month) tr
JOIN (SELECT month, COUNT(*) AS n, COUNT(*) FILTER (WHERE y) AS y FROM test GROUP BY month) te USING (month) ORDER BY month
"""


def test_walk_forward(spark, small_dir):
    rows = refits.run_walk_forward_evaluation(spark, small_dir).orderBy("month").collect()
    assert [tuple(r)[:5] for r in rows] == duck(small_dir).execute(WALK_FORWARD_COUNTS_SQL).fetchall()
    for r in rows:
        one_class = r.train_positives in (0, r.train_rows) or r.test_positives in (0, r.test_rows)
        assert (r.roc_auc is None) == one_class and (one_class or 0 <= r.roc_auc <= 1)


def test_fit_on_merged_rows(spark):
    """Few distinct rows, each many times: the same model as from every row."""
    pick = "CAST(pmod(xxhash64('{0}', id), {1}) AS {2})"
    numbers = [pick.format(c, 5, "BIGINT") + f" AS {c}" for c in model.NUMERIC_INPUTS]
    levels = [pick.format(c, 2, "STRING") + f" AS {c}" for c in model.CATEGORICAL_FEATURES]
    rows = spark.range(400).selectExpr("id", f"{pick.format('y', 2, 'BIGINT')} AS will_buy_on_return_visit", *numbers, *levels)
    rows = rows.withColumn("pageviews", F.expr("nullif(pageviews, 0)")).withColumn("n", F.explode(F.expr("sequence(0, id % 7)"))).drop("id", "n")
    plain, merged = (fit(model.session_pipeline(), rows).stages[-1] for fit in (model.fit, model.fit_merged))
    # both levels of a feature have a weight, so that equally good weights differ; their least loss doesn't
    assert merged.summary.objectiveHistory[-1] == pytest.approx(plain.summary.objectiveHistory[-1], rel=1e-9)
    assert merged.summary.predictions.count() == rows.distinct().count() < rows.count()


def test_a_new_model_serves_only_if_it_is_better(spark, data_dir):
    assert refits.serving_model(spark, data_dir) is None
    current, new = refits.run_promote_better_model(spark, data_dir).orderBy("model").collect()
    held = weights.run_roc_auc_with_weights(spark, data_dir).where("model_name = 'session' and split = 'evaluate'").first()
    assert current.roc_auc == pytest.approx(held.roc_auc, abs=1e-12) and (current.rows, current.positives) == (new.rows, new.positives)
    assert current.rows == run_session_features(spark, data_dir).where("split = 'evaluate'").count()
    assert new.serves == (new.roc_auc > current.roc_auc) and current.serves != new.serves
    assert (refits.serving_model(spark, data_dir) is not None) == new.serves


def test_rows_that_landed_together(spark, data_dir):
    """The most promising of a session's tied rows counts, in whatever order they come."""
    model = weights.weight_set(read_weights(spark, data_dir), "session")
    one = read_sessions(spark, data_dir).where("totals.newVisits = 1 and size(hits) > 0 and date like '201707%'").limit(1)
    longer = one.withColumn("totals", F.col("totals").withField("pageviews", F.lit(99).cast("long")))
    scored = marketing._with_logit(one.unionByName(longer), model)
    assert scored.count() == scored.where("logit is not null").select("logit").distinct().count() == 2
