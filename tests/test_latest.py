"""One row per key, and which rows have to move for it."""

from pyspark.sql import functions as F
from shopsignal.sources.versions import ChangeTable
from tests.oracle import rows_of_spark


def test_only_repeated_keys_move(spark, scratch_dir):
    table = ChangeTable(spark, f"{scratch_dir}/t", "k bigint, text string, task int", ["k"])
    task = F.spark_partition_id()
    table.store(spark.range(0, 1000, 1, 4).select(F.col("id").alias("k"), F.lit("first").alias("text"), task.alias("task")), 0)
    table.store(spark.range(995, 1010, 1, 1).select(F.col("id").alias("k"), F.lit("second").alias("text"), F.lit(9).alias("task")), 1)
    places = table.current().where("text = 'first'").select("task", task).distinct()
    assert places.count() == 4  # what one task wrote, one task reads
    before = rows_of_spark(table.current())
    assert len(before) == 1010 and table.current().where("text = 'second'").count() == 15
    table.compact()
    assert rows_of_spark(table.current()) == before
