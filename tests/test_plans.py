"""Physical plans read only what they need, push filters to the scan and stay in the JVM."""

import pytest

from shopsignal.plans import explore, features, weights


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str):
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_session_features_prunes_and_pushes(spark, data_dir):
    plan = _plan(features.run_session_features(spark, data_dir))
    scans = _scans(plan)
    feature_scan = [s for s in scans if "newVisits" in s and "PushedFilters" in s and "date" in s]
    assert feature_scan, scans
    assert "product" not in feature_scan[0]
    assert "EqualTo(totals.newVisits,1)" in feature_scan[0]
    assert "GreaterThanOrEqual(date,20160801)" in feature_scan[0]


def test_top_products_reads_four_leaves(spark, data_dir):
    scan = _scans(_plan(explore.run_top_products(spark, data_dir)))[0]
    schema = scan.split("ReadSchema:")[1]
    for leaf in ("v2ProductName", "v2ProductCategory", "productQuantity", "localProductRevenue"):
        assert leaf in schema
    for other in ("productSKU", "productPrice", "pagePath", "eCommerceAction", "exported_at"):
        assert other not in schema
    assert "TakeOrderedAndProject" in _plan(explore.run_top_products(spark, data_dir))


def test_conversion_reads_two_fields(spark, data_dir):
    scan = _scans(_plan(explore.run_conversion_rate(spark, data_dir)))[0]
    assert "ReadSchema: struct<fullVisitorId:string,totals:struct<transactions:bigint>>" in scan
