import pytest

from shopsignal.plans import explore as X
from tests.oracle import assert_same

CASES = [
    (X.run_conversion_rate, X.CONVERSION_RATE_SQL),
    (X.run_daily_conversion, X.DAILY_CONVERSION_SQL),
    (X.run_conversion_by_segment, X.CONVERSION_BY_SEGMENT_SQL),
    (X.run_return_buyer_label, X.RETURN_BUYER_LABEL_SQL),
    (X.run_return_buyer_counts, X.RETURN_BUYER_COUNTS_SQL),
    (X.run_return_buyer_share, X.RETURN_BUYER_SHARE_SQL),
    (X.run_top_products, X.TOP_PRODUCTS_SQL),
    (X.run_top_products_by_category, X.TOP_PRODUCTS_BY_CATEGORY_SQL),
    (X.run_monthly_top_products, X.MONTHLY_TOP_PRODUCTS_SQL),
    (X.run_product_funnel, X.PRODUCT_FUNNEL_SQL),
    (X.run_sku_name_variants, X.SKU_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), data_dir, sql)


def test_labels_add_up(spark, data_dir):
    counts = {r["will_buy_on_return_visit"]: r["total_visitors"] for r in X.run_return_buyer_counts(spark, data_dir).collect()}
    conv = X.run_conversion_rate(spark, data_dir).first()
    assert sum(counts.values()) == conv["total_visitors"]
