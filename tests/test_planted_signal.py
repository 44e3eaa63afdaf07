"""Models recover a purchase signal planted in generated sessions (made up for the test)."""

import pytest
from pyspark.sql import functions as F

from shopsignal import schema as S
from shopsignal.functions.columns import LABEL
from shopsignal.plans import explore, features
from shopsignal.plans import model as M

VISITORS = 20000


def _uniform(i, salt):
    return (F.xxhash64(i, F.lit(salt)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / F.lit(float(1 << 53))


@pytest.fixture(scope="module")
def planted(spark):
    ids = spark.range(VISITORS).withColumnRenamed("id", "i")
    progress = F.floor(_uniform("i", 1) * 7).cast("long")
    tos = F.floor(_uniform("i", 2) * 1200).cast("long")
    mobile = (_uniform("i", 3) < 0.4)
    day = F.floor(_uniform("i", 4) * 330).cast("int")
    date = F.date_format(F.date_add(F.lit("2016-08-01").cast("date"), day), "yyyyMMdd")
    logit = F.lit(-5.0) + 0.8 * progress + 0.001 * tos - 0.7 * mobile.cast("double")
    buys = _uniform("i", 5) < (1 / (1 + F.exp(-logit)))
    base = ids.select(
        F.lpad(F.col("i").cast("string"), 8, "0").alias("fullVisitorId"), progress.alias("progress"), tos.alias("tos"),
        F.when(mobile, "mobile").otherwise("desktop").alias("device"), date.alias("date"), buys.alias("buys"),
        # a country seen only late, an empty country and missing page views exercise the encoders
        F.when(day > 300, "Late").when(_uniform("i", 6) < 0.1, "").otherwise("Home").alias("country"),
        F.when(_uniform("i", 7) < 0.3, None).otherwise(F.floor(_uniform("i", 8) * 10).cast("long")).alias("pv"),
    )

    def session(visit, new_visits, tx, date_col):
        hit = F.struct(
            F.lit(None).cast("long").alias("hitNumber"), F.lit(None).cast("long").alias("time"), F.lit("PAGE").alias("type"),
            F.struct(F.lit("/").alias("pagePath")).alias("page"),
            F.struct(F.col("progress").cast("string").alias("action_type"), F.lit(1).cast("long").alias("step")).alias("eCommerceAction"),
            F.array().cast(S.HIT["product"].dataType).alias("product"),
        )
        return base.select(
            "fullVisitorId", F.lit(visit).cast("long").alias("visitId"), F.lit(1).cast("long").alias("visitNumber"),
            F.lit(visit).cast("long").alias("visitStartTime"), date_col.alias("date"), F.lit("Direct").alias("channelGrouping"),
            F.struct(
                F.lit(1).cast("long").alias("visits"), F.lit(1).cast("long").alias("hits"), F.col("pv").alias("pageviews"),
                F.col("tos").alias("timeOnSite"), F.lit(None).cast("long").alias("bounces"), tx.alias("transactions"),
                F.lit(None).cast("long").alias("transactionRevenue"), new_visits.alias("newVisits"),
            ).alias("totals"),
            F.struct(F.lit("(direct)").alias("source"), F.lit("(none)").alias("medium"), F.lit(None).cast("string").alias("campaign")).alias("trafficSource"),
            F.struct(F.col("device").alias("deviceCategory"), F.lit(None).cast("string").alias("browser"), (F.col("device") == "mobile").alias("isMobile")).alias("device"),
            F.struct(F.lit(None).cast("string").alias("continent"), F.col("country").alias("country"), F.lit(None).cast("string").alias("city")).alias("geoNetwork"),
            F.array(hit).alias("hits"), F.lit(None).cast("timestamp").alias("exported_at"), "buys",
        )

    first = session(1, F.lit(1).cast("long"), F.lit(None).cast("long"), F.col("date")).drop("buys")
    later = session(2, F.lit(None).cast("long"), F.lit(1).cast("long"), F.lit("20170801")).where("buys").drop("buys")
    return first.unionByName(later).select(*S.SESSIONS.fieldNames()).persist()


def test_models_recover_the_signal(spark, planted):
    labels = explore.return_buyer_label(planted)
    basic = features.basic_feature_rows(planted, labels)
    session = features.session_feature_rows(planted, labels).drop("_visitor")
    m1 = M.fit(M.basic_pipeline(), basic.where("split = 'train'").select("bounces", "time_on_site", LABEL))
    m2 = M.fit(M.session_pipeline(), session.where("split = 'train'").drop("split", "unique_session_id"))
    w = {(r["term"], r["level"]): r["weight"] for r in M.model_weights(spark, m2).collect()}
    assert w[("latest_ecommerce_progress", None)] == pytest.approx(0.8, abs=0.15)
    assert w[("time_on_site", None)] == pytest.approx(0.001, abs=0.0005)
    assert w[("deviceCategory", "mobile")] - w[("deviceCategory", "desktop")] == pytest.approx(-0.7, abs=0.3)
    auc1 = M.evaluate(m1, basic.where("split = 'evaluate'").select("bounces", "time_on_site", LABEL))["roc_auc"]
    auc2 = M.evaluate(m2, session.where("split = 'evaluate'").drop("split"))["roc_auc"]
    assert auc2 > auc1 + 0.05
    # a country first seen after training scores without error and sets no indicator
    late = session.where("country = 'Late'")
    assert late.count() > 0 and M.with_probability(m2, late.drop("split")).where(F.col(M.PROB).isNull()).count() == 0
