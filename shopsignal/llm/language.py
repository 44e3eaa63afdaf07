"""Language identification as inference over a mixture of languages.

Every labelled document contributes counts of letter trigrams to its language.
A short phrase of a text is drawn from one language with a probability given by
its trigrams; expectation-maximisation estimates the share of each language in the
document, and the language set is the one with the best likelihood after a
penalty per language.  The prediction is the language with the largest share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.tokens import LETTERS, read_table, reduce_rows, slices

UNKNOWN = "und"
BUCKETS = 1 << 16
ROUNDS = 8
PHRASE_BYTES = 24  # letters drawn from one language together


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the fifth that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def _trigrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, end row, trigram buckets, starts of phrases, documents' bounds in phrases) of lower-cased texts.

    One trigram is centred on each letter; anything but letters counts as a space.
    """
    for first, stop, data, bounds in slices(pc.utf8_lower(texts.cast(pa.large_string()))):
        letters = LETTERS[data]
        at = np.flatnonzero(letters)
        padded = np.full(len(data) + 2, 0x20, np.uint32)
        np.copyto(padded[1:-1], data, where=letters)
        code = (padded[at] << np.uint32(16)) | (padded[at + 1] << np.uint32(8)) | padded[at + 2]
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
        letter_bounds = np.searchsorted(at, bounds)
        phrases = -(-np.diff(letter_bounds) // PHRASE_BYTES)
        phrase_bounds = np.append(0, np.cumsum(phrases))
        doc = np.repeat(np.arange(stop - first), phrases)
        begins = letter_bounds[doc] + PHRASE_BYTES * (np.arange(len(doc)) - phrase_bounds[doc])
        yield first, stop, code, begins, phrase_bounds


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in pc.unique(batch.column(0)).to_pylist():
            for _, _, grams, *_ in _trigrams(batch.column(1).filter(pc.equal(batch.column(0), lang))):
                total[lang] = total.get(lang, 0) + np.bincount(grams, minlength=BUCKETS)
    for lang, counts in total.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(at)).cast(pa.string()), pa.array(at), pa.array(counts[at].astype(np.int64))], ["lang", "gram", "n"]
        )


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities (languages, BUCKETS) of their trigrams, from all rows of (lang, text).

    Rows with a null language or text teach nothing.
    """
    rows = (
        labelled.where("lang is not null and text is not null")
        .select("lang", "text")
        .mapInArrow(_counts, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    langs = sorted(pc.unique(rows["lang"]).to_pylist())
    counts = np.zeros((len(langs), BUCKETS))
    place = pc.index_in(rows["lang"], pa.array(langs, pa.string())).to_numpy()
    counts[place, rows["gram"].to_numpy()] = rows["n"].to_numpy()
    counts += 0.5
    return langs, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def shares(likely: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Language shares (languages, documents) from phrases' log-likelihoods (languages, phrases).

    The languages are ranked by their share when all take part; of the sets of
    the first k, the one with the best penalised likelihood is taken.
    """
    langs, n = len(likely), len(bounds) - 1
    size = np.diff(bounds)
    doc = np.repeat(np.arange(n), size)
    likely = np.exp(likely - likely.max(0))

    def fit(share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            part = likely * share[:, doc]
            part /= part.sum(0) + np.float32(1e-30)
            share = np.stack([reduce_rows(np.add, x, bounds, 0) for x in part]) / np.maximum(size, 1).astype(np.float32)
        fitted = np.log((likely * share[:, doc]).sum(0) + np.float32(1e-30))
        return share, reduce_rows(np.add, fitted, bounds, 0)

    share, _ = fit(np.full((langs, n), 1 / langs, np.float32), ROUNDS)
    rank = np.argsort(np.argsort(-share, axis=0, kind="stable"), axis=0)
    best, out = np.full(n, -np.inf), share
    for k in range(1, langs + 1):
        start = np.where(rank < k, share + np.float32(1e-6), np.float32(0))
        now, value = fit(start / start.sum(0), ROUNDS // 2 if k > 1 else 0)
        value = value - (k - 1) * np.log(np.maximum(size, 2))
        out = np.where(value > best, now, out)
        best = np.maximum(best, value)
    return out


def predict_languages(docs: DataFrame, langs: list[str], grams: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score, languages, explained) of every row of (doc_id, text).

    ``score`` is the share of the predicted language, ``languages`` the selected
    set, largest share first.  A null text, a text without letters, or a
    prediction without any learned language gives ``und`` with score 0.
    ``explained`` is the mean log-probability of a letter's trigram under the
    selected languages, above that of equally likely trigrams.
    """
    names = np.array([*langs, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, codes, begins, bounds in _trigrams(batch.column(1)):
                n = stop - first
                best, score, chosen, explained = np.full(n, len(langs)), np.zeros(n), [[]] * n, np.zeros(n)
                if langs and len(codes):
                    likely = np.stack([np.add.reduceat(x[codes], begins) for x in grams])
                    share = shares(likely, bounds)
                    doc = np.repeat(np.arange(n), np.diff(bounds))
                    fitted = np.where(share[:, doc] > 0.01, likely, -np.inf).max(0).astype(float)
                    letters = np.bincount(doc, np.diff(np.append(begins, len(codes))), n)
                    explained = np.where(letters > 0, np.bincount(doc, fitted, n) / np.maximum(letters, 1) + np.log(BUCKETS), 0.0)
                    known = batch.column(2).slice(first, n).to_numpy(zero_copy_only=False) & (share.sum(0) > 0)
                    best = np.where(known, share.argmax(0), len(langs))
                    score = np.where(known, np.clip(share.max(0), 0, 1), 0.0)
                    order = np.argsort(-share, axis=0, kind="stable").T
                    chosen = [[langs[j] for j in o if s[j] > 0.01] if k else [] for o, s, k in zip(order, share.T, known)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n),
                        pa.array(names[best], pa.string()),
                        pa.array(score.astype(float)),
                        pa.array(chosen, pa.list_(pa.string())),
                        pa.array(explained),
                    ],
                    ["doc_id", "lang_pred", "score", "languages", "explained"],
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", lettered.alias("lettered")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages array<string>, explained double"
    )


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    found = predict_languages(docs, *fit_languages(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "languages")


def keep_known_languages(docs: DataFrame, model: Callable[[], tuple[list[str], np.ndarray]] | None = None) -> DataFrame:
    """``docs`` without texts that are in no learned language: null, without letters, or explained no better than by chance.

    How many languages a text mixes doesn't matter.  Without any labelled text
    no language is known to reject others by, and all documents stay.
    """
    langs, grams = model() if model else fit_languages(docs.where(~held_out("doc_id")))
    if not langs:
        return docs
    found = predict_languages(docs, langs, grams)
    gone = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("explained") <= 0)).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").where("text is not null").select(*docs.columns)
