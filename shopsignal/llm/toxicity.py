"""Toxicity of documents and of their sentences by multiple-instance learning.

Only whole documents are labelled.  A document is toxic if at least one of its
sentences is: with sentence probabilities p from a logistic model over words,
its probability is 1 - prod(1 - p).  Fitting this noisy-or to the labels also
tells which sentences are to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.language import held_out
from shopsignal.llm.tokens import ASCII_LOWER, LETTERS, SpanHasher, read_table, reduce_rows, runs, slices

TRAINING_DOCUMENTS = 8000  # labelled documents that the model is fitted on, chosen by a hash of their id
WORD_BITS = 18
LEAST_DOCUMENTS = 5  # rarer words of the training documents are ignored
STEPS = 150
RATE = 0.15
PENALTY = 4e-4  # per document and unit of absolute weight, so that words without evidence weigh nothing

_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass
class SentenceModel:
    """Weight of each word bucket and the log-odds of a sentence without known words."""

    weights: np.ndarray
    bias: float


def _sentences(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]]:
    """(first row, end row, word buckets, sentences' bounds in words, documents' bounds in sentences,
    (bytes, spans of sentences in them))."""
    for first, stop, raw, bounds in slices(texts):
        data = ASCII_LOWER[raw]
        starts, ends, doc = runs(data, bounds, LETTERS)
        words = (SpanHasher(data)(starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int32)
        stops = np.append(0, np.cumsum(_ENDS[data]))[starts]
        fresh = np.ones(len(starts), bool)
        fresh[1:] = (stops[1:] != stops[:-1]) | (doc[1:] != doc[:-1])
        begins = np.flatnonzero(fresh)
        sentences = np.append(begins, len(words))
        spans = np.stack([starts[begins], ends[sentences[1:] - 1]], axis=1) if len(begins) else np.zeros((0, 2), int)
        yield first, stop, words, sentences, np.searchsorted(doc[begins], np.arange(stop - first + 1)), (raw, spans)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop, words, sentences, docs, _ in _sentences(batch.column(1)):
            at = sentences[docs]
            lengths = np.diff(sentences)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, stop - first),
                    pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(words)),
                    pa.ListArray.from_arrays(pa.array(docs.astype(np.int32)), pa.array(lengths.astype(np.int32))),
                ],
                ["toxic", "words", "lengths"],
            )


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model's non-zero weights as rows (bucket, weight); bucket -1 is the bias."""
    rows = list(batches)
    if not sum(batch.num_rows for batch in rows):
        return
    table = pa.Table.from_batches(rows)
    toxic = table["toxic"].to_numpy().astype(bool)
    words = table["words"].combine_chunks().flatten().to_numpy()
    lengths = table["lengths"].combine_chunks().flatten().to_numpy()
    doc_bounds = np.append(0, np.cumsum(table["lengths"].combine_chunks().value_lengths().to_numpy()))
    doc_of = np.repeat(np.arange(len(toxic)), np.diff(doc_bounds))
    sentence = np.repeat(np.arange(len(lengths)), lengths)
    pairs = np.unique((sentence.astype(np.int64) << WORD_BITS) | words)
    sentence, words = pairs >> WORD_BITS, pairs & ((1 << WORD_BITS) - 1)
    once = np.unique((doc_of[sentence].astype(np.int64) << WORD_BITS) | words) & ((1 << WORD_BITS) - 1)
    known = np.flatnonzero(np.bincount(once, minlength=1 << WORD_BITS) >= LEAST_DOCUMENTS)
    place = np.full(1 << WORD_BITS, -1)
    place[known] = np.arange(len(known))
    keep = place[words] >= 0
    sentence, words = sentence[keep], place[words[keep]]
    bounds = np.searchsorted(sentence, np.arange(len(lengths) + 1))

    n = max(len(toxic), 1)
    w, bias = np.zeros(len(known)), -5.0
    m1, m2 = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, STEPS + 1):
        score = bias + reduce_rows(np.add, w[words], bounds, 0)
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        clean = np.exp(reduce_rows(np.add, np.log1p(-np.minimum(p, 1 - 1e-12)), doc_bounds, 0))
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0)[doc_of] * p / n
        grad = np.append(np.bincount(words, pull[sentence], len(known)), pull.sum())
        m1 = 0.9 * m1 + 0.1 * grad
        m2 = 0.99 * m2 + 0.01 * grad * grad
        size = RATE / (np.sqrt(m2 / (1 - 0.99**step)) + 1e-5)
        move = size * m1 / (1 - 0.9**step)
        w = w - move[:-1]
        w = np.sign(w) * np.maximum(np.abs(w) - size[:-1] * PENALTY, 0)
        bias -= move[-1]
    used = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(-1, known[used])), pa.array(np.append(bias, w[used]))], ["bucket", "weight"]
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """Fit on up to ``TRAINING_DOCUMENTS`` rows of (doc_id, text) with a 0/1 ``toxic`` in (doc_id, toxic).

    Rows without label or text are left out.  Without any labelled text every
    sentence has the same low probability.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(TRAINING_DOCUMENTS)
    )
    rows = (
        docs.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("toxic", "text")
        .mapInArrow(_features, "toxic int, words array<int>, lengths array<int>")
        .repartition(1)
        .mapInArrow(_fit, "bucket long, weight double")
        .toArrow()
    )
    weights, bias = np.zeros(1 << WORD_BITS, np.float32), -5.0
    if rows.num_rows:
        bucket, weight = rows["bucket"].to_numpy(), rows["weight"].to_numpy()
        weights[bucket[1:]] = weight[1:]
        bias = float(weight[0])
    return SentenceModel(weights, bias)


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """(doc_id, score, n_toxic_sentences, worst_sentence) of every row of (doc_id, text).

    ``worst_sentence`` is the likeliest offender, where there is one with even
    odds or worse.  A text without words, null included, scores as one sentence
    without known words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, words, sentences, docs, (raw, spans) in _sentences(batch.column(1)):
                fresh = np.sort((np.repeat(np.arange(len(sentences) - 1), np.diff(sentences)) << WORD_BITS) | words)
                once = np.ones(len(fresh), bool)
                once[1:] = fresh[1:] != fresh[:-1]
                fresh = fresh[once]
                at = np.searchsorted(fresh >> WORD_BITS, np.arange(len(sentences)))
                odds = model.bias + reduce_rows(np.add, model.weights[fresh & ((1 << WORD_BITS) - 1)], at, 0).astype(float)
                p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                base = np.log1p(-1 / (1 + np.exp(-model.bias)))
                total = 1 - np.exp(reduce_rows(np.add, np.log1p(-np.minimum(p, 1 - 1e-12)), docs, base))
                bad = np.append(0, np.cumsum(p >= 0.5))
                counts = bad[docs[1:]] - bad[docs[:-1]]
                worst: list[str | None] = [None] * (stop - first)
                for k in np.flatnonzero(counts):
                    s = docs[k] + int(p[docs[k] : docs[k + 1]].argmax())
                    worst[k] = raw[slice(*spans[s])].tobytes().decode()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, stop - first), pa.array(np.clip(total, 0, 1)), pa.array(counts), pa.array(worst, pa.string())],
                    ["doc_id", "score", "n_toxic_sentences", "worst_sentence"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id long, score double, n_toxic_sentences long, worst_sentence string"
    )


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of four fifths of them."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    found = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out("doc_id"))))
    return found.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_toxic_sentences", "worst_sentence",
    )
