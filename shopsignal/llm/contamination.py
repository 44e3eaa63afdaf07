"""Benchmark items that leaked into documents, verbatim or reworded.

Documents and benchmark items are cut into overlapping passages of words and
weighted by inverse document frequency.  A randomised singular value
decomposition, computed over Spark tasks, maps passages to a short latent
vector; passages close to an item by cosine are candidates.  A candidate is a
leak if the longest common subsequence of words covers most of the item and its
answer, the last sentence, is there as well.  Items of a few words count only
where they are word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.sums import array_row, sum_arrays
from shopsignal.llm.tokens import ASCII_LOWER, LETTERS_DIGITS, SpanHasher, read_table, runs, slices

FEATURE_BITS = 13
LATENT = 96
SPARE = 16  # further random directions that make the decomposition accurate
STRIDE, STEPS = 12, 2  # words between passages, and strides in a passage
ITEM_STRIDE = 8
SUMMED_STRIDES = 512  # strides and words whose vectors are summed at once, few enough for a core's cache
SUMMED_WORDS = 256
COVERED = 0.6  # least share of an item's words in the common subsequence
ALIGNED = 0.5  # least share of those words in one passage, however the item lies across passages
WHOLE_WORDS = 12  # items with fewer words must be there word for word, as ordinary text holds most of their words by chance
ANSWERED = 0.5  # least share of the answer's words near the match
BLOCK_ITEMS = 2000
REGION_WORDS = 1 << 20  # words around candidates that are looked up at once
_FEATURES = 1 << FEATURE_BITS


@dataclass
class LatentSpace:
    """Inverse document frequencies and the whitened latent vector of each word bucket, already weighted."""

    idf: np.ndarray
    vectors: np.ndarray


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, end row, word hashes, documents' bounds in them, number of sentence ends before each word)."""
    for first, stop, data, bounds in slices(texts):
        data = ASCII_LOWER[data]
        starts, ends, doc = runs(data, bounds, LETTERS_DIGITS)
        yield first, stop, SpanHasher(data)(starts, ends), np.searchsorted(doc, np.arange(stop - first + 1)), starts


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _strides(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every stride of words and the document it belongs to; a stride doesn't cross documents."""
    count = -(-np.diff(bounds) // STRIDE)
    doc = np.repeat(np.arange(len(count)), count)
    before = np.cumsum(count) - count
    return bounds[doc] + STRIDE * (np.arange(len(doc)) - before[doc]), doc


def _stride_sums(vectors: np.ndarray, buckets: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the word vectors of every stride; the last row of ``vectors`` is zero and fills short strides."""
    at = begins + np.arange(STRIDE)[:, None]
    rows = np.append(buckets, len(vectors) - 1)[np.where(at < ends, at, len(buckets))]
    parts = np.empty((len(begins), vectors.shape[1]), vectors.dtype)
    for low in range(0, len(begins), SUMMED_STRIDES):
        block = parts[low : low + SUMMED_STRIDES]
        more = np.empty_like(block)
        vectors.take(rows[0, low : low + SUMMED_STRIDES], 0, block, "clip")  # "clip" writes to the block without a copy
        for k in range(1, STRIDE):
            block += vectors.take(rows[k, low : low + SUMMED_STRIDES], 0, more, "clip")
    return parts


def _joined(parts: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Sums of ``STEPS`` strides in a row, fewer at a document's end."""
    out = parts.copy()
    for k in range(1, STEPS):
        same = np.flatnonzero(doc[k:] == doc[:-k]) if len(doc) > k else np.zeros(0, int)
        out[same] += parts[same + k]
    return out


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Inverse document frequency of every word bucket, and the number of tasks that read ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(_FEATURES, np.int64), 0
        for batch in batches:
            for first, stop, words, bounds, _ in _words(batch.column(0)):
                doc = np.repeat(np.arange(stop - first), np.diff(bounds))
                there = np.zeros((stop - first) << FEATURE_BITS, bool)
                there[(doc << FEATURE_BITS) | _bucket(words)] = True
                total += there.reshape(-1, _FEATURES).sum(0)
                n += stop - first
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, _FEATURES)), pa.array(np.append([1, n], total))], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_FEATURES + 2)
    counts[rows["bucket"].to_numpy() + 2] = rows["n"].to_numpy()
    return np.log((1 + counts[1]) / (1 + counts[2:])) + 0.1, int(counts[0])


def _lengths(buckets: np.ndarray, begins: np.ndarray, ends: np.ndarray, doc: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Euclidean length of the weighted word counts of the passage from every stride."""
    at = np.repeat(np.arange(len(begins)), ends - begins)
    keys = [(at << FEATURE_BITS) | buckets]
    for k in range(1, STEPS):
        inside = np.flatnonzero((at >= k) & (doc[at] == doc[np.maximum(at - k, 0)]))
        keys.append(((at[inside] - k) << FEATURE_BITS) | buckets[inside])
    found = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    weights = np.diff(np.append(first, len(found))) * idf[found[first] & (_FEATURES - 1)]
    return np.sqrt(np.bincount(found[first] >> FEATURE_BITS, weights * weights, len(begins))) + 1e-9


def _add_by_bucket(total: np.ndarray, buckets: np.ndarray, vectors: np.ndarray, at: np.ndarray) -> None:
    """Add to each word's bucket the vector of the stride it is ``at``."""
    order = np.argsort(buckets.astype(np.uint16), kind="stable")
    for low in range(0, len(order), SUMMED_WORDS):
        words = order[low : low + SUMMED_WORDS]
        part = buckets[words]
        there = part[np.append(True, part[1:] != part[:-1])]
        total[there] += (there[:, None] == part).astype(vectors.dtype) @ vectors[at[words]]


def fit_latent_space(docs: DataFrame) -> LatentSpace:
    """Latent space of the passages of all rows of (doc_id, text)."""
    idf, tasks = _document_frequencies(docs)

    def product(basis: np.ndarray) -> np.ndarray:
        """A^T A basis for the weighted passages A, each of length one."""
        weighted = np.vstack([idf[:, None] * basis, np.zeros((1, basis.shape[1]))]).astype(np.float32)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(basis.shape)
            for batch in batches:
                for _, _, words, bounds, _ in _words(batch.column(0)):
                    if not len(words):
                        continue
                    begins, doc = _strides(bounds)
                    buckets, ends = _bucket(words), np.append(begins[1:], len(words))
                    passages = _joined(_stride_sums(weighted, buckets, begins, ends), doc)
                    passages /= (_lengths(buckets, begins, ends, doc, idf) ** 2)[:, None].astype(np.float32)
                    strides = passages.copy()  # for each stride, the sum of the passages it is part of
                    for k in range(1, STEPS):
                        same = np.flatnonzero(doc[k:] == doc[:-k])
                        strides[same + k] += passages[same]
                    at = np.repeat(np.arange(len(begins)), ends - begins)
                    _add_by_bucket(total, buckets, strides, at)
            yield array_row((idf[:, None] * total).astype(np.float32))

        total = sum_arrays(docs.select("text").mapInArrow(multiply, "total binary"), tasks, np.float32)
        return np.zeros(basis.shape) if total is None else total.reshape(basis.shape)

    # With the product P = A^T A S for random directions S, A^T A is close to P (S^T P)^-1 P^T: one pass is enough.
    start = np.linalg.qr(np.random.default_rng(11).normal(size=(_FEATURES, LATENT + SPARE)))[0].astype(np.float32)
    found = product(start)
    shift = max(1e-5 * np.linalg.norm(found), 1e-9)  # keeps the factorisation below stable; taken off the values again
    found += shift * start
    inner = start.T.astype(float) @ found
    basis, roots, _ = np.linalg.svd(np.linalg.solve(np.linalg.cholesky((inner + inner.T) / 2), found.T).T, full_matrices=False)
    values = np.maximum(roots**2 - shift, 0)[:LATENT]
    scale = np.sqrt(np.maximum(values, 1e-6 * max(values.max(), 1e-6)))
    return LatentSpace(idf, (idf[:, None] * basis[:, :LATENT] / scale).astype(np.float32))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / (np.linalg.norm(x, axis=1, keepdims=True) + np.float32(1e-9))


def _short(words: np.ndarray) -> np.ndarray:
    """Short codes of words; equal words have equal codes, and 0 and 1 are left for fillers."""
    return (words & np.uint64(0xFFFF)).astype(np.uint16) | np.uint16(2)


def _codes(words: np.ndarray, begins: np.ndarray, ends: np.ndarray, filler: int) -> np.ndarray:
    """Short codes of the words of every passage, (passages, words); ``filler`` stands after a passage's end."""
    at = begins[:, None] + np.arange(STRIDE * STEPS)
    return np.where(at < ends[:, None], _short(words)[np.minimum(at, len(words) - 1)], np.uint16(filler))


def _shared(passages: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """How many words of each window are in the passage beside it, or more where codes coincide."""
    out = np.zeros(len(passages), np.int64)
    for low in range(0, len(passages), 2048):
        a, b = passages[low : low + 2048].T.copy(), windows[low : low + 2048].T.copy()
        for word in b:
            out[low : low + 2048] += (a == word).any(0)
    return out


@dataclass
class _Item:
    """A benchmark item, prepared for the comparison with the words around a candidate passage."""

    item_id: int
    size: int
    mask: dict[int, int]  # word to its positions, as bits
    order: list[int]  # the words in sequence if they are few, else nothing
    answer: set[int]
    codes: np.ndarray  # distinct short codes of the words
    counts: np.ndarray  # for each code, how many words of the item and how many distinct ones of the answer have it

    @classmethod
    def of(cls, item_id: int, words: np.ndarray, answer: set[int]) -> _Item:
        mask: dict[int, int] = {}
        for k, w in enumerate(words.tolist()):
            mask[w] = mask.get(w, 0) | 1 << k
        codes, code = np.unique(_short(words), return_inverse=True)
        last = np.searchsorted(codes, _short(np.array(list(answer), np.uint64)))
        counts = np.stack([np.bincount(x, minlength=len(codes)) for x in (code, last)], 1).astype(float)
        return cls(item_id, len(words), mask, words.tolist() if len(words) < WHOLE_WORDS else [], answer, codes, counts)

    def possible(self, codes: np.ndarray, lows: np.ndarray, highs: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Which regions of ``codes`` hold enough of the item's and its answer's words in any order.

        ``numbers`` is scratch space with a zero for every code, and is left so.
        """
        numbers[self.codes] = np.arange(1, len(self.codes) + 1)
        width = STRIDE * STEPS + 2 * self.size
        step = max(1, REGION_WORDS // width)
        out = np.zeros(len(lows), bool)
        for k in range(0, len(lows), step):
            at = lows[k : k + step, None] + np.arange(width)
            found = np.where(at < highs[k : k + step, None], numbers[codes[np.minimum(at, len(codes) - 1)]], 0)
            there = np.zeros((len(at), len(self.codes) + 1))
            there[np.arange(len(at))[:, None], found] = 1
            words, answer = (there[:, 1:] @ self.counts).T
            out[k : k + step] = (words / self.size >= COVERED) & (answer / max(1, len(self.answer)) >= ANSWERED)
        numbers[self.codes] = 0
        return out

    def match(self, region: list[int]) -> tuple[float, float] | None:
        """(covered, answered) if the words of ``region`` hold the item."""
        answered = len(self.answer.intersection(region)) / max(1, len(self.answer))
        if answered < ANSWERED:  # far cheaper to tell than the subsequence
            return None
        covered = common_length(self.mask, self.size, region) / self.size
        if self.size < WHOLE_WORDS and not (covered == 1 and in_a_row(self.order, region)):
            return None
        return (covered, answered) if covered >= COVERED else None


def common_length(item: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence, all of the item's positions at once in one whole number."""
    full = (1 << size) - 1
    free = full
    for w in words:
        hit = free & item.get(w, 0)
        free = ((free + hit) | (free - hit)) & full
    return size - free.bit_count()


def in_a_row(item: list[int], words: list[int]) -> bool:
    """Whether ``words`` hold all of ``item`` without a gap."""
    return any(words[k : k + len(item)] == item for k in range(len(words) - len(item) + 1))


def find_leaks(docs: DataFrame, benchmark: DataFrame, space: LatentSpace | None = None) -> DataFrame:
    """(doc_id, item_id, covered, answered, cosine), the best match of each leaked item in each document.

    ``docs`` has (doc_id, text), ``benchmark`` (item_id, text).  Null and empty
    texts on either side match nothing.  Items are searched in blocks of about
    ``BLOCK_ITEMS``, so a large benchmark takes more passes, not more memory.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    space = space or fit_latent_space(docs)
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow()
        part = _search(docs, block, space)
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(
        F.max("covered").alias("covered"), F.max("answered").alias("answered"), F.max("cosine").alias("cosine")
    )


def _search(docs: DataFrame, items: pa.Table, space: LatentSpace) -> DataFrame:
    found, vectors, owner, lengths, windows = [], [], [], [], []
    for item_id, text in zip(items["item_id"].to_pylist(), items["text"].to_pylist()):
        for _, _, words, _, starts in _words(pa.array([text])):
            if not len(words):
                continue
            raw = text.encode()
            cut = max(raw.rstrip(b".!?\n ").rfind(c) for c in (b".", b"!", b"?", b"\n"))
            begins = range(0, max(1, len(words) - STRIDE * STEPS + ITEM_STRIDE), ITEM_STRIDE)
            vectors += [space.vectors[_bucket(words[b : b + STRIDE * STEPS])].sum(0) for b in begins]
            owner += [len(found)] * len(begins)
            lengths += [min(STRIDE * STEPS, len(words) - b) for b in begins]
            windows.append(_codes(words, np.array(begins), np.full(len(begins), len(words)), 0))
            found.append(_Item.of(item_id, words, set(words[starts > cut].tolist())))
    latent = np.ascontiguousarray(_unit(np.array(vectors, np.float32).reshape(-1, LATENT)).T)
    owners = np.array(owner, int)
    # A passage with n of a window's m words has a cosine of about n / sqrt(m * its own words).
    needed = ALIGNED * COVERED * np.array(lengths, float)
    cosines = (needed / np.sqrt(np.maximum(lengths, 1) * np.float64(STRIDE * STEPS))).astype(np.float32)
    window_codes = np.concatenate(windows) if windows else np.zeros((0, STRIDE * STEPS), np.uint16)
    padded = np.vstack([space.vectors, np.zeros((1, LATENT), np.float32)])

    def candidates(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """(item, first word, document, cosine) of passages close to an item, by item and each pair once."""
        begins, doc = _strides(bounds)
        buckets, ends = _bucket(words), np.append(begins[1:], len(words))
        passages = _codes(words, begins, np.minimum(begins + STRIDE * STEPS, bounds[doc + 1]), 1)
        keys, values = [], []
        for low in range(0, len(begins), 4096):
            high = min(low + 4096, len(begins))
            end = min(high + STEPS - 1, len(begins))
            parts = _stride_sums(padded, buckets, begins[low:end], ends[low:end])
            near = _unit(_joined(parts, doc[low:end])[: high - low]) @ latent
            at = np.flatnonzero(near >= cosines)
            close, window = np.divmod(at, len(owners))
            held = _shared(passages[low + close], window_codes[window]) >= needed[window]
            keys.append(owners[window[held]] * len(begins) + low + close[held])
            values.append(near.ravel()[at[held]])
        pairs, first = np.unique(np.concatenate(keys), return_index=True)
        item, passage = np.divmod(pairs, len(begins))
        return item, begins[passage], doc[passage], np.concatenate(values)[first]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.zeros(1 << 16, np.int64)
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for first, _, words, bounds, _ in _words(batch.column(1)):
                if not len(words) or not found:
                    continue
                item, at, doc, cosine = candidates(words, bounds)
                codes = _short(words)
                groups = np.flatnonzero(np.append(True, item[1:] != item[:-1])) if len(item) else []
                for low, high in zip(groups, np.append(groups[1:], len(item))):
                    i = int(item[low])
                    size = found[i].size
                    lows = np.maximum(bounds[doc[low:high]], at[low:high] - size)
                    highs = np.minimum(bounds[doc[low:high] + 1], at[low:high] + STRIDE * STEPS + size)
                    for k in np.flatnonzero(found[i].possible(codes, lows, highs, numbers)):
                        match = found[i].match(words[lows[k] : highs[k]].tolist())
                        if match:
                            pair = first + int(doc[low + k]), i
                            best[pair] = max(best.get(pair, (0, 0, 0)), (*match, float(cosine[low + k])))
            docs_of = batch.column(0).take(pa.array([r for r, _ in best], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [docs_of, pa.array([found[i].item_id for _, i in best], pa.int64()), *(pa.array([x[k] for x in best.values()], pa.float64()) for k in range(3))],
                ["doc_id", "item_id", "covered", "answered", "cosine"],
            )

    return docs.mapInArrow(search, "doc_id long, item_id long, covered double, answered double, cosine double")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def run_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
