"""Stored tables: replaced as a whole, changed batch by batch, folded, and read while others write."""

import random

import pytest
from shopsignal.runtime import new_version
from shopsignal.sources.versions import ChangeTable, current_table, replace_table, superseded


def test_only_complete_versions_count(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    assert current_table(spark, path) is None and superseded(spark, path) == []
    for n in range(1, 5):
        assert replace_table(spark.range(n), path).count() == n
    spark.range(9).write.parquet(f"{new_version(path)}/table")  # a run that stopped before its end
    assert current_table(spark, path).count() == 4
    old = superseded(spark, path, keep=2)
    assert sorted(spark.read.parquet(f"{v}/table").count() for v in old) == [1, 2]


@pytest.mark.parametrize("order", [("batch",), ("at",)])
def test_changes_with_stops_repeats_and_folds(spark, scratch_dir, order):
    rng = random.Random(3)
    schema = "k string, part string, at long"
    table = ChangeTable(spark, f"{scratch_dir}/changes", schema, ["k", "part"], order=order, cluster_by=["part"])
    assert table.current().count() == 0
    expected = {}
    if order == ("at",):
        expected = {(str(k), "a"): 50 for k in range(5)}
        table.start(spark.createDataFrame([(*k, v) for k, v in expected.items()], schema))
        table.start(spark.createDataFrame([("x", "x", 1)], schema))  # ignored: the table has begun
    for batch in range(6):
        rows = {(str(rng.randrange(12)), rng.choice("ab")): rng.randrange(100) for _ in range(6)}
        df = spark.createDataFrame([(*k, v) for k, v in rows.items()], schema)
        if batch % 2:  # an attempt that stopped, and one that is repeated
            df.write.parquet(new_version(table._folder("changes", batch), "attempt="))
            table.store(df.limit(2), batch)
        table.store(df, batch)
        for k, v in rows.items():
            if order == ("batch",) or v > expected.get(k, -1):
                expected[k] = v
        if batch in (2, 3):
            df.limit(1).write.parquet(new_version(table._folder("snapshots", batch), "attempt="))  # a fold that stopped
            assert {(r.k, r.part): r.at for r in table.current().collect()} == expected
            table.compact()
            table.compact()
        assert {(r.k, r.part): r.at for r in table.current().collect()} == expected
    table.compact()
    assert {(r.k, r.part): r.at for r in table.current().collect()} == expected
    assert all("snapshots" in f for f in table.current().inputFiles())
