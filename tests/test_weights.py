import pytest

from shopsignal.plans import weights as W
from tests.oracle import assert_same, rows_of_sql

CASES = [
    (W.run_score_basic_with_weights, W.SCORE_BASIC_WITH_WEIGHTS_SQL),
    (W.run_score_session_with_weights, W.SCORE_SESSION_WITH_WEIGHTS_SQL),
    (W.run_rank_visitors_with_weights, W.RANK_VISITORS_WITH_WEIGHTS_SQL),
    (W.run_targeting_lift_with_weights, W.TARGETING_LIFT_WITH_WEIGHTS_SQL),
    (W.run_gain_chart_with_weights, W.GAIN_CHART_WITH_WEIGHTS_SQL),
    (W.run_calibration_by_decile, W.CALIBRATION_BY_DECILE_SQL),
    (W.run_unweighted_levels, W.UNWEIGHTED_LEVELS_SQL),
    (W.run_monthly_propensity_trend, W.MONTHLY_PROPENSITY_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def _pair_auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    if not pos or not neg:
        return None
    return sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))


def test_roc_auc_matches_pairs(spark, data_dir):
    out = {(r["model_name"], r["split"]): r for r in W.run_roc_auc_with_weights(spark, data_dir).collect()}
    for model, sql in (("basic", W.SCORE_BASIC_WITH_WEIGHTS_SQL), ("session", W.SCORE_SESSION_WITH_WEIGHTS_SQL)):
        scored = rows_of_sql(data_dir, f"SELECT split, probability, will_buy_on_return_visit FROM ({sql}) s", tol=15)
        for split in {s for s, _, _ in scored}:
            rows = [(p, y) for s, p, y in scored if s == split]
            got = out[(model, split)]
            assert got["rows"] == len(rows)
            assert got["roc_auc"] == pytest.approx(_pair_auc(rows), abs=1e-12)
    approx = W.run_approx_roc_auc(spark, data_dir).first()
    assert approx["roc_auc_estimate"] == pytest.approx(out[("session", "evaluate")]["roc_auc"], abs=5e-3)
