"""Document scores from a masked language model.

A small window network predicts the class of every word from the two words
before and the two after it.  Classes are the most frequent words of the corpus
and hash groups of the rest; a word's probability inside its class comes from
its own count over the whole corpus.  The summed conditional log-probabilities
are the pseudo-likelihood of a document: low values mark text that reads unlike
the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.sums import array_row, sum_arrays
from shopsignal.llm.tokens import ASCII_LOWER, NOT_WHITE, SpanHasher, read_table, reduce_rows, runs, slices
from shopsignal.runtime import materialize

FREQUENT, RARE_GROUPS = 191, 64
NO_WORD = FREQUENT + RARE_GROUPS  # class of the places beyond a text's ends
CLASSES = NO_WORD + 1
KNOWN_WORDS = 1 << 18  # most words whose counts every task holds; those of all other words are joined
COUNTED_WORDS = 1 << 21  # words a task counts at once
UNSEEN = 0.1  # count of a word the vocabulary lacks
WINDOW = (-2, -1, 1, 2)
MARGIN = 2
WIDTH = 24
MASKED = 8  # every 8th word is masked at a time, until each word has been a training target
STEP_WORDS = 2048
BLOCK_WORDS = 1 << 20  # words one network is trained on before networks are averaged
RATE = 0.01
FIRST_DOCUMENTS = 400  # documents the shared starting point of all networks is trained on, chosen by a hash
FIRST_PASSES = 6
SAFE_EXPONENT = 80.0


@dataclass
class Vocabulary:
    """Word counts of a corpus: class totals, the counts of frequent words, and a table (word, n) of the others."""

    frequent: np.ndarray  # hashes of the words that are classes of their own, ascending
    frequent_class: np.ndarray
    known: np.ndarray  # hashes of the words whose counts are at hand, ascending
    known_log: np.ndarray
    class_log: np.ndarray
    others: DataFrame
    n_words: int


def _find(table: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each word in the ascending ``table``, and whether it is there."""
    if not len(table):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return at, table[at] == words


def _classes(words: np.ndarray, frequent: np.ndarray, frequent_class: np.ndarray) -> np.ndarray:
    out = (FREQUENT + (words & np.uint64(RARE_GROUPS - 1))).astype(np.uint8)
    at, found = _find(frequent, words)
    out[found] = frequent_class[at[found]]
    return out


@dataclass
class WindowNetwork:
    """One embedding table per window position, and the class scores of the hidden layer; their last row is the bias."""

    embed: np.ndarray
    out: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([self.embed.ravel(), self.out.ravel()])

    @classmethod
    def from_flat(cls, x: np.ndarray) -> WindowNetwork:
        x = x.astype(np.float32)
        cut = len(WINDOW) * CLASSES * WIDTH
        return cls(x[:cut].reshape(len(WINDOW), CLASSES, WIDTH), x[cut:].reshape(WIDTH + 1, CLASSES))

    @classmethod
    def fresh(cls) -> WindowNetwork:
        rng = np.random.default_rng(7)
        out = np.vstack([rng.normal(0, 0.1, (WIDTH, CLASSES)), np.zeros((1, CLASSES))])
        return cls(rng.normal(0, 0.1, (len(WINDOW), CLASSES, WIDTH)).astype(np.float32), out.astype(np.float32))

    def odds(self, codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hidden values, unscaled class probabilities and their sums for the places ``at`` of padded ``codes``."""
        hidden = np.ones((len(at), WIDTH + 1), np.float32)
        summed = self.embed[0].take(codes[at + WINDOW[0]], axis=0)
        for table, shift in zip(self.embed[1:], WINDOW[1:]):
            summed += table.take(codes[at + shift], axis=0)
        np.tanh(summed, out=hidden[:, :WIDTH])
        scores = hidden @ self.out
        if np.abs(self.out).sum(0).max() > SAFE_EXPONENT:  # hidden values lie within 1, so smaller scores can't overflow
            scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        return hidden, scores, scores.sum(1)

    def log_probabilities(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the class at each of the places ``at``, given the classes around it."""
        value = np.empty(len(at))
        for low in range(0, len(at), STEP_WORDS):
            part = at[low : low + STEP_WORDS]
            _, odds, total = self.odds(codes, part)
            own = odds[np.arange(len(part)), codes[part]]
            value[low : low + STEP_WORDS] = np.log(np.maximum(own, np.float32(1e-37)) / total)
        return value


def _sums_by_class(rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Sum of the rows of each class, (CLASSES, columns)."""
    out = np.zeros((CLASSES, rows.shape[1]), np.float32)
    count = np.bincount(classes, minlength=CLASSES)
    found = np.flatnonzero(count)
    out[found] = np.add.reduceat(rows[np.argsort(classes, kind="stable")], (np.cumsum(count) - count)[found], axis=0)
    return out


class Trainer:
    """Adam steps on a network."""

    def __init__(self, net: WindowNetwork):
        self.net, self.steps = net, 0
        self.moments = [(np.zeros_like(x), np.zeros_like(x)) for x in (net.embed, net.out)]

    def step(self, codes: np.ndarray, at: np.ndarray) -> None:
        """Learn to predict the classes at the places ``at`` from those around them."""
        net, target = self.net, codes[at]
        hidden, odds, total = net.odds(codes, at)
        scale = (1 / (total * len(at)))[:, None].astype(np.float32)
        share = np.float32(1 / len(at))
        # The gradient by class score is (probability - 1 for the target) / words; the two parts are multiplied out apart.
        back = (odds @ net.out[:WIDTH].T) * scale - net.out[:WIDTH].T.take(target, axis=0) * share
        back *= 1 - hidden[:, :WIDTH] ** 2
        out = (hidden * scale).T @ odds - _sums_by_class(hidden, target).T * share
        embed = np.stack([_sums_by_class(back, codes[at + shift]) for shift in WINDOW])
        self.steps += 1
        for part, grad, (mean, square) in zip((net.embed, net.out), (embed, out), self.moments):
            mean += np.float32(0.1) * (grad - mean)
            square += np.float32(0.01) * (grad * grad - square)
            rate = np.float32(RATE / (1 - 0.9**self.steps))
            part -= rate * mean / (np.sqrt(square * np.float32(1 / (1 - 0.99**self.steps))) + np.float32(1e-6))


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, word hashes, documents' bounds in them)."""
    for first, stop, data, bounds in slices(texts):
        data = ASCII_LOWER[data]
        starts, ends, doc = runs(data, bounds, NOT_WHITE)
        yield first, stop, SpanHasher(data)(starts, ends), np.searchsorted(doc, np.arange(stop - first + 1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    parts: list[np.ndarray] = []
    for batch in batches:
        for _, _, words, _ in _words(batch.column(0)):
            parts.append(words)
            if sum(map(len, parts)) >= COUNTED_WORDS:
                yield counted(parts)
                parts = []
    if parts:
        yield counted(parts)


def count_words(docs: DataFrame) -> Vocabulary:
    """Vocabulary from all words of all rows of (text); every word is counted by itself."""
    level = F.floor(F.log2("n") * 8).cast("int")
    counts = materialize(
        docs.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).withColumn("level", level)
    )
    # A few hundred levels of frequency by 64 groups of rare words: small whatever the corpus.
    totals = counts.groupBy("level", F.col("word").bitwiseAND(RARE_GROUPS - 1).alias("part")).agg(
        F.count("*").alias("words"), F.sum("n").alias("n")
    ).toPandas()
    by_level = totals.groupby("level")["words"].sum().sort_index(ascending=False).cumsum()
    held = by_level.index[by_level <= KNOWN_WORDS]
    least = int(held.min()) if len(held) else 1 << 30
    known = counts.where(F.col("level") >= least).select("word", "n").toArrow()
    words, n = known["word"].to_numpy().astype(np.int64).view(np.uint64), known["n"].to_numpy().astype(float)
    order = np.lexsort((words, -n))
    top = order[:FREQUENT]
    class_total = np.zeros(CLASSES)
    np.add.at(class_total, FREQUENT + totals["part"].to_numpy(int), totals["n"].to_numpy(float))
    np.subtract.at(class_total, FREQUENT + (words[top] & np.uint64(RARE_GROUPS - 1)).astype(int), n[top])
    class_total[: len(top)] = n[top]
    by_hash, all_by_hash = np.argsort(words[top]), np.argsort(words)
    return Vocabulary(
        frequent=words[top][by_hash],
        frequent_class=np.arange(len(top), dtype=np.uint8)[by_hash],
        known=words[all_by_hash],
        known_log=np.log(n[all_by_hash]).astype(np.float32),
        class_log=np.log(np.maximum(class_total, UNSEEN)),
        others=counts.where(F.col("level") < least).select("word", "n"),
        n_words=int(totals["n"].sum()),
    )


def _encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(key, codes): the word classes of every text, one byte each."""
    frequent, frequent_class = vocabulary.frequent, vocabulary.frequent_class

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, words, bounds in _words(batch.column(1)):
                codes = _classes(words, frequent, frequent_class)
                rows = pa.Array.from_buffers(
                    pa.binary(), stop - first, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(codes)]
                )
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, stop - first), rows], ["key", "codes"])

    return docs.select("key", "text").mapInArrow(encode, "key long, codes binary")


def _trained(encoded: DataFrame, start: WindowNetwork, passes: int) -> DataFrame:
    """One row (total) per block of rows (block, key, codes): the network trained on it and 1, times its number of words."""
    flat = start.flat()

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("codes", "ascending")])
        edge = bytes([NO_WORD]) * MARGIN
        codes = np.frombuffer(edge + edge.join(table["codes"].to_pylist()) + edge, np.uint8)
        trainer, seen = Trainer(WindowNetwork.from_flat(flat)), 0
        for _ in range(passes):
            for low in range(0, len(codes), BLOCK_WORDS):
                places = low + np.flatnonzero(codes[low : low + BLOCK_WORDS] != NO_WORD)
                seen += len(places)
                for offset in range(MASKED):
                    masked = places[offset::MASKED]
                    for at in range(0, len(masked), STEP_WORDS):
                        trainer.step(codes, masked[at : at + STEP_WORDS])
        return pa.Table.from_batches([array_row(np.append(trainer.net.flat().astype(float), 1) * (seen // passes))])

    return encoded.groupBy("block").applyInArrow(train, "total binary")


def _average(trained: DataFrame, blocks: int, start: WindowNetwork) -> WindowNetwork:
    """Mean of the trained networks by number of words; ``start`` if there were none to learn from."""
    total = sum_arrays(trained, blocks, np.float64)
    return start if total is None or not total[-1] else WindowNetwork.from_flat(total[:-1] / total[-1])


def train_network(docs: DataFrame, vocabulary: Vocabulary) -> WindowNetwork:
    """Network trained on every word of all rows of (doc_id, text), masked in turn.

    A first network from a bounded set of documents is the common start.  A hash
    deals the documents into blocks of about ``BLOCK_WORDS`` words; each block
    trains the network further, and the mean is the result.  It does not depend
    on how the rows are partitioned.
    """
    docs = docs.where("text is not null").select(F.xxhash64("doc_id", "text").alias("key"), "text")
    first = docs.select("key").distinct().orderBy("key").limit(FIRST_DOCUMENTS)
    chosen = _encoded(docs.join(F.broadcast(first), "key", "left_semi"), vocabulary).withColumn("block", F.lit(0))
    start = _average(_trained(chosen, WindowNetwork.fresh(), FIRST_PASSES), 1, WindowNetwork.fresh())
    blocks = -(-vocabulary.n_words // BLOCK_WORDS) or 1
    tasks = min(blocks, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks // 64))
    dealt = _encoded(docs, vocabulary).withColumn("block", F.pmod("key", F.lit(blocks))).repartition(tasks, "block")
    return _average(_trained(dealt, start, 1), blocks, start)


def score_documents(docs: DataFrame, vocabulary: Vocabulary, net: WindowNetwork) -> DataFrame:
    """(doc_id, n_words, log_likelihood, per_word) of every row of (doc_id, text).

    A text without words, null included, has log-likelihood 0 and a null
    ``per_word``.  Equal rows get a result each.
    """
    frequent, frequent_class = vocabulary.frequent, vocabulary.frequent_class
    known, known_log, class_log = vocabulary.known, vocabulary.known_log, vocabulary.class_log

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, words, bounds in _words(batch.column(2)):
                size = np.diff(bounds)
                doc = np.repeat(np.arange(stop - first), size)
                codes = np.full(len(words) + MARGIN * (stop - first + 1), NO_WORD, np.uint8)
                at = np.arange(len(words)) + MARGIN * (doc + 1)
                codes[at] = classes = _classes(words, frequent, frequent_class)
                value = net.log_probabilities(codes, at)
                rare = np.flatnonzero(classes >= FREQUENT)
                place, found = _find(known, words[rare])
                value[rare] -= class_log[classes[rare]]
                value[rare[found]] += known_log[place[found]]
                other = rare[~found]
                rows, ids = batch.column(0).slice(first, stop - first), batch.column(1).slice(first, stop - first)
                names = ["row", "doc_id", "n_words", "value", "word"]
                yield pa.RecordBatch.from_arrays(
                    [rows, ids, pa.array(size.astype(np.int64)), pa.array(reduce_rows(np.add, value, bounds, 0)), rows], names
                )
                none = [pa.nulls(len(other), t) for t in (pa.int64(), pa.int64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([rows.take(pa.array(doc[other])), *none, pa.array(words[other].view(np.int64))], names)

    # A document gives one row with what its task could tell, and one for each word whose count has to be joined.
    parts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    ).mapInArrow(score, "row long, doc_id long, n_words long, value double, word long")
    count = F.coalesce(F.col("n").cast("double"), F.lit(UNSEEN))
    return (
        parts.join(vocabulary.others, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.sum(F.when(F.col("n_words").isNull(), F.log(count)).otherwise(F.col("value"))).alias("log_likelihood"),
        )
        .select("doc_id", "n_words", "log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("per_word"))
    )


def run_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.col("text").cast("string").alias("text"))
    vocabulary = count_words(docs)
    return score_documents(docs, vocabulary, train_network(docs, vocabulary))
