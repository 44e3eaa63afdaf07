"""Readers of the three input tables.

A data folder holds one parquet dataset per table (``<table>.parquet``).  All
readers apply the declared schema; the session reader can narrow it to the
fields a job needs so that the parquet scan reads only those leaves.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal import schema as S

SESSIONS_TABLE = "web_sessions"
EXPORTS_TABLE = "session_exports"
WEIGHTS_TABLE = "propensity_weights"


def table_path(data_dir: str, table: str) -> str:
    return posixpath.join(data_dir, f"{table}.parquet")


def read_sessions(spark: SparkSession, data_dir: str, fields: Iterable[str] | None = None) -> DataFrame:
    """Session rows, optionally only the given dotted field paths."""
    declared = S.SESSIONS if fields is None else S.prune(S.SESSIONS, fields)
    return spark.read.schema(declared).parquet(table_path(data_dir, SESSIONS_TABLE))


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON lines delivered by the export feed."""
    return spark.read.schema(S.EXPORT_LINES).parquet(table_path(data_dir, EXPORTS_TABLE))


def read_weights(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    """Fixed logistic weights; one row per model, term and level."""
    df = spark.read.schema(S.WEIGHTS).parquet(table_path(data_dir, WEIGHTS_TABLE))
    if model_name is not None:
        df = df.where(F.col("model_name") == model_name)
    return df
