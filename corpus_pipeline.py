"""Cleaning a text corpus for training, stage by stage.

Every stage takes (spark, docs, data_dir), works on all documents that the one
before it kept, and returns documents again; the last one returns their pieces.
``run`` chains the stages over the ``documents`` table, ``run_stage_report``
tells what each of them removes.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm import contamination, language, near_duplicates, pieces, secrets
from shopsignal.llm.tokens import read_table
from shopsignal.runtime import checkpoint_root


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no known language."""
    return language.keep_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    cleaned = secrets.redact_secrets(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of the texts."""
    return pieces.encode_documents(docs, pieces.load_pieces())


STAGES = [
    ("known language", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark leaks", without_benchmarks),
    ("secrets", without_secrets),
    ("pieces", encoded),
]


# What a stage removes, for readers of the report.
REASONS = {
    "known language": "in no known language",
    "near-duplicates": "near-duplicate of an earlier document",
    "benchmark leaks": "holds a benchmark item",
    "secrets": "secrets replaced by a mark",
}


def _outputs(spark: SparkSession, data_dir: str, stages: list) -> list[DataFrame]:
    """The ``documents`` table and what each of ``stages`` makes of it, written to shared storage before the next reads it."""
    folder = posixpath.join(checkpoint_root(spark), f"pipeline-{uuid.uuid4().hex}")
    found = [read_table(spark, data_dir, "documents")]
    for number, (_, stage) in enumerate(stages):
        path = posixpath.join(folder, f"stage-{number}")
        stage(spark, found[-1], data_dir).write.parquet(path)
        found.append(spark.read.parquet(path))
    return found


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    return _outputs(spark, data_dir, STAGES)[-1]


def run_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, stage_number, stage, reason, documents, characters): what each cleaning stage removes from every source.

    A source is its exact text, null included.  ``characters`` counts dropped
    documents whole and cuts inside documents that stay.  A stage that removes
    nothing from a source has a row with zeros and no reason.  The last stage,
    ``kept``, holds what is left, so the rows of a source add up to its table.
    """
    stages = [(name, stage) for name, stage in STAGES if name in REASONS]
    tables = _outputs(spark, data_dir, stages)
    counts = None
    for number, docs in enumerate(tables):
        part = docs.groupBy("source").agg(
            F.count("*").alias("documents"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("characters")
        ).withColumn("after", F.lit(number))
        counts = part if counts is None else counts.unionByName(part)
    # One row per source with its totals after every stage; a stage removes the difference of two neighbours.
    totals = counts.groupBy("source").agg(
        *(
            F.coalesce(F.sum(F.when(F.col("after") == k, F.col(of))), F.lit(0)).alias(f"{of}_{k}")
            for k in range(len(tables))
            for of in ("documents", "characters")
        )
    )
    rows = []
    for k, (name, _) in enumerate(stages):
        documents, characters = (F.col(f"{of}_{k}") - F.col(f"{of}_{k + 1}") for of in ("documents", "characters"))
        reason = F.when((documents != 0) | (characters != 0), F.lit(REASONS[name]))
        rows.append((k + 1, name, reason, documents, characters))
    last = len(stages)
    rows.append((last + 1, "kept", F.lit(None).cast("string"), F.col(f"documents_{last}"), F.col(f"characters_{last}")))
    lines = F.array(
        *(
            F.struct(
                F.lit(number).cast("long").alias("stage_number"),
                F.lit(name).alias("stage"),
                reason.alias("reason"),
                documents.alias("documents"),
                characters.alias("characters"),
            )
            for number, name, reason, documents, characters in rows
        )
    )
    return totals.select("source", F.explode(lines).alias("line")).select("source", "line.*")
