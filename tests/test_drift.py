from shopsignal.plans import drift as D


def test_drift_from_common_base(spark):
    schema = "term string, level string, weight double"
    fitted = spark.createDataFrame(
        [("intercept", None, 1.0), ("bounces", None, 0.5), ("medium", "a", 2.0), ("medium", "b", 5.0), ("country", "", 1.0)], schema
    )
    # the same model with 2 moved from the medium levels to the intercept, no country, and one more level
    stored = spark.createDataFrame(
        [("intercept", None, 3.0), ("bounces", None, 0.25), ("medium", "a", 0.0), ("medium", "b", 3.0), ("medium", "c", 1.0)], schema
    )
    bases = spark.createDataFrame([("medium", "a"), ("country", "")], "term string, level string")
    rows = {(r["term"], r["level"]): tuple(r)[2:] for r in D.weights_drift(fitted, stored, bases).collect()}
    assert rows == {
        ("intercept", None): (1.0, 3.0, 4.0, 3.0, 1.0),
        ("bounces", None): (0.5, 0.25, 0.5, 0.25, 0.25),
        ("medium", "a"): (2.0, 0.0, 0.0, 0.0, 0.0),
        ("medium", "b"): (5.0, 3.0, 3.0, 3.0, 0.0),
        ("medium", "c"): (None, 1.0, None, 1.0, None),
        ("country", ""): (1.0, None, 0.0, None, None),
    }


def test_most_frequent_level_ties_and_nulls(spark):
    columns = ("source", "medium", "channelGrouping", "deviceCategory", "country")
    values = [("b", None, "x", "d", ""), ("a", None, "x", "d", ""), ("c", "m", "y", "d", "Peru")]
    rows = spark.createDataFrame([("train", *v) for v in values], ["split", *columns])
    found = {r["term"]: r["level"] for r in D.most_frequent_levels(rows).collect()}
    assert found == {"source": "a", "medium": "m", "channelGrouping": "x", "deviceCategory": "d", "country": ""}


def test_every_weight_is_compared(spark, data_dir):
    rows = D.run_session_weights_drift(spark, data_dir).collect()
    assert len({(r["term"], r["level"]) for r in rows}) == len(rows)
    numeric = [r for r in rows if r["level"] is None]
    assert {r["term"] for r in numeric} == {"intercept", "latest_ecommerce_progress", "bounces", "time_on_site", "pageviews"}
    assert all(r["drift"] is not None for r in numeric)
