"""Written tables that later jobs can find, replaced as a whole or changed batch by batch.

Nothing is ever overwritten.  A complete table or batch gets a folder of its
own and counts only once a marker file says that it is complete, so readers
always see one whole state, a stopped write leaves no trace in the data, and
overlapping runs don't disturb each other.

Superseded folders are left in place, as another job may still read them;
:func:`superseded` lists those that an operator can remove.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsignal.operators.latest import latest_rows
from shopsignal.runtime import PUBLISHED, folder_names, latest_version, new_version, path_exists, publish

TABLE = "table"


def replace_tables(path: str, tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> str:
    """Write tables, each with its partition columns, that replace those at ``path`` together; returns their folder."""
    version = new_version(path)
    for name, (df, partition_by) in tables.items():
        df.write.partitionBy(*partition_by).parquet(posixpath.join(version, name))
    publish(df.sparkSession, version)
    return version


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the current version of the table at ``path``; returns it as written."""
    return open_table(df.sparkSession, replace_tables(path, {TABLE: (df, partition_by)}), TABLE, df.schema).select(*df.columns)


def current_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None, name: str = TABLE) -> DataFrame | None:
    """The current version of the table at ``path``; None if none was ever completed."""
    version = latest_version(spark, path)
    return None if version is None else open_table(spark, version, name, schema)


def open_table(spark: SparkSession, version: str, name: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A table of one version."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(posixpath.join(version, name))


def superseded(spark: SparkSession, path: str, keep: int = 3) -> list[str]:
    """Version folders under ``path`` that are older than the newest ``keep`` complete ones.

    No new reader opens them; wait until jobs that started before are through.
    """
    names = sorted(folder_names(spark, path), reverse=True)
    complete = [n for n in names if path_exists(spark, posixpath.join(path, n, PUBLISHED))]
    return [posixpath.join(path, n) for n in names if len(complete) > keep and n < complete[keep - 1]]


class ChangeTable:
    """A keyed table kept as a snapshot and the changes of the batches after it.

    Of several rows of a key the one with the highest ``order`` counts: by
    default the one of the latest batch.  A batch that is written again, as
    after a stop, replaces its earlier attempt.  :meth:`compact` folds all
    complete batches into a new snapshot, after which readers open only that
    and later batches.  If there are ``cluster_by`` columns, its files hold
    ranges of them, so that filters on them skip most files; this moves every
    row, so it is meant for narrow tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType | str,
        keys: Sequence[str],
        order: Sequence[str] = ("batch",),
        cluster_by: Sequence[str] = (),
    ):
        self.spark, self.path, self.keys, self.order, self.cluster_by = spark, path, list(keys), list(order), list(cluster_by)
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._stored = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])

    def _folder(self, kind: str, number: int | None = None) -> str:
        path = posixpath.join(self.path, kind)
        return path if number is None else posixpath.join(path, f"upto={number:012d}")

    def _numbers(self, kind: str) -> list[int]:
        """Batches with a folder of ``kind``, the latest first."""
        return sorted((int(n.split("=")[1]) for n in folder_names(self.spark, self._folder(kind)) if "=" in n), reverse=True)

    def _put(self, df: DataFrame, kind: str, number: int) -> None:
        if self.cluster_by and kind == "snapshots":
            layout = [*self.cluster_by, *[k for k in self.keys if k not in self.cluster_by]]
            df = df.repartitionByRange(*layout).sortWithinPartitions(*layout)
        version = new_version(self._folder(kind, number), "attempt=")
        df.select(*self._stored.fieldNames()).write.option("compression", "zstd").parquet(version)
        publish(self.spark, version)

    def _read(self, versions: list[str]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self._stored)
        return self.spark.read.schema(self._stored).option("recursiveFileLookup", "true").parquet(*versions)

    def start(self, df: DataFrame) -> None:
        """Begin with the latest row of each key of ``df``, unless there is a snapshot already."""
        if self._snapshot()[1] is None:
            rows = df.withColumn("batch", F.lit(-1).cast("long"))
            self._put(latest_rows(rows, self.keys, self.order), "snapshots", -1)

    def store(self, df: DataFrame, batch: int) -> None:
        """Store the changes of one batch."""
        self._put(df.withColumn("batch", F.lit(batch).cast("long")), "changes", batch)

    def changes_of(self, batch: int) -> DataFrame:
        return self._read([latest_version(self.spark, self._folder("changes", batch))])

    def _snapshot(self) -> tuple[int, str | None]:
        for number in self._numbers("snapshots"):
            version = latest_version(self.spark, self._folder("snapshots", number))
            if version:
                return number, version
        return -2, None

    def _state(self, keep: F.Column | None = None) -> tuple[int, DataFrame]:
        """(the last batch that counts, the current rows with their batch), of the keys that ``keep`` admits."""
        upto, snapshot = self._snapshot()
        later = {n: latest_version(self.spark, self._folder("changes", n)) for n in self._numbers("changes") if n > upto}
        later = {n: version for n, version in later.items() if version}
        rows = self._read([*later.values(), *([snapshot] if snapshot else [])])
        rows = rows if keep is None else rows.where(keep)
        return max([upto, *later]), latest_rows(rows, self.keys, self.order) if later else rows

    def current(self, keep: F.Column | None = None) -> DataFrame:
        """One row per key; only of the keys that ``keep``, a condition on key columns, admits."""
        return self._state(keep)[1].select(*self.schema.fieldNames())

    def compact(self) -> None:
        """Fold all complete batches into a new snapshot; does nothing if there are none after the last one."""
        upto, rows = self._state()
        if upto > self._snapshot()[0]:
            self._put(rows, "snapshots", upto)
