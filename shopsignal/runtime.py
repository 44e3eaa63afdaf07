"""Session settings and shared storage locations.

Jobs never pick machine-local folders: models, written tables and lineage
checkpoints all live under folders the cluster configuration names
(``spark.sql.warehouse.dir`` and ``spark.checkpoint.dir``), so they survive
executor loss and are visible to every node.
"""

from __future__ import annotations

import hashlib
import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

PUBLISHED = "_PUBLISHED"  # marker file of a complete version folder

# Settings this library is designed for.  Adaptive execution re-plans joins
# and partition counts from runtime sizes, splits skewed shuffle partitions
# (one visitor can hold a large share of all rows) and turns small join sides
# into broadcasts only once their real size is known.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shopsignal", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.
    Only when neither is configured does it fall back to ``checkpoints`` under
    the warehouse root, which is shared storage as well; lineage checkpoints
    never go to a folder of one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    sc.setCheckpointDir(configured or output_path(spark, "checkpoints"))
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for written tables and stored models (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A location under the warehouse root."""
    return posixpath.join(warehouse_root(spark), *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the (shared) file system of the session."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def new_version(path: str, prefix: str = "version-") -> str:
    """A folder under ``path`` that no other run writes to; later ones have larger names."""
    return posixpath.join(path, f"{prefix}{time.time_ns():020d}-{uuid.uuid4().hex}")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(folder)]


def publish(spark: SparkSession, version: str) -> None:
    """Mark a completely written version folder as ready to be read."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(version, PUBLISHED))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest published version folder under ``path``; versions still being written don't count."""
    versions = (posixpath.join(path, name) for name in sorted(folder_names(spark, path), reverse=True))
    return next((v for v in versions if path_exists(spark, posixpath.join(v, PUBLISHED))), None)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system of the session."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds at least one committed file.

    Markers and what a stopped write left in a temporary folder don't count:
    no part of a file's path below ``path`` may start with ``_`` or ``.``.
    """
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    above = fs.getFileStatus(hadoop_path).getPath().depth()
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        below = files.next().getPath().toUri().getPath().split("/")[above + 1 :]
        if not any(part.startswith(("_", ".")) for part in below):
            return True
    return False


def source_tag(path: str) -> str:
    """Short stable tag of an input location, used to keep outputs of different inputs apart."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a later step must see exactly the rows an earlier pass counted
    (for example partition sizes before numbering rows) and where recomputing
    a long lineage after executor loss would be expensive.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
