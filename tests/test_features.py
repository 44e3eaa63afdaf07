import pytest

from shopsignal.plans import features as FT
from tests.oracle import assert_same

CASES = [
    (FT.run_temporal_split, FT.TEMPORAL_SPLIT_SQL),
    (FT.run_basic_features, FT.BASIC_FEATURES_SQL),
    (FT.run_longest_first_visits, FT.LONGEST_FIRST_VISITS_SQL),
    (FT.run_session_features, FT.SESSION_FEATURES_SQL),
    (FT.run_checkout_progress, FT.CHECKOUT_PROGRESS_SQL),
    (FT.run_split_summary, FT.SPLIT_SUMMARY_SQL),
    (FT.run_feature_encoding_stats, FT.FEATURE_ENCODING_STATS_SQL),
    (FT.run_feature_profile, FT.FEATURE_PROFILE_SQL),
    (FT.run_unseen_categories, FT.UNSEEN_CATEGORIES_SQL),
    (FT.run_label_rate_by_progress, FT.LABEL_RATE_BY_PROGRESS_SQL),
    (FT.run_feature_drift_psi, FT.FEATURE_DRIFT_PSI_SQL),
    (FT.run_label_horizon_check, FT.LABEL_HORIZON_CHECK_SQL),
    (FT.run_label_before_cutoff, FT.LABEL_BEFORE_CUTOFF_SQL),
    (FT.run_days_to_return_purchase, FT.DAYS_TO_RETURN_PURCHASE_SQL),
    (FT.run_label_rate_by_first_channel, FT.LABEL_RATE_BY_FIRST_CHANNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_split_without_positives_has_a_row(spark):
    rows = spark.createDataFrame([("train", "1", 0), ("score", "2", 1)], f"split string, _visitor string, will_buy_on_return_visit long")
    dates = spark.createDataFrame([("1", None), ("2", "20170802")], "fullVisitorId string, purchase_date string")
    out = {r["split"]: tuple(r)[1:] for r in FT.label_horizon_check(rows, dates).collect()}
    assert out == {"train": (0, 0, None), "score": (1, 1, 1.0)}


def test_later_purchases_do_not_set_a_label(spark):
    schema = "fullVisitorId string, date string, totals struct<transactions:bigint,newVisits:bigint>"
    rows = [("a", "20160901", (None, 1)), ("a", "20170601", (1, None)), ("b", "20160901", (None, 1)), ("b", "20170430", (2, None))]
    out = {(r["split"], r["fullVisitorId"]): r["will_buy_on_return_visit"] for r in FT.labels_before_cutoff(spark.createDataFrame(rows, schema)).collect()}
    assert out == {("train", "a"): 0, ("train", "b"): 1}
