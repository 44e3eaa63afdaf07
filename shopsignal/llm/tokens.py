"""Vectorised tokenising and hashing of text columns inside Arrow batches.

Texts are handled as one flat array of UTF-8 bytes with document bounds, cut
into slices of bounded size, so a task's memory does not depend on how many
or how long the documents of a batch are (a single longer text is one slice).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shopsignal.sources.tables import table_path

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096  # so that a document's number in its slice fits 12 bits
ID_BITS = 52
ID_MASK = np.uint64((1 << ID_BITS) - 1)

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_WHITE = ~WHITE
_CODE = np.arange(256)
LETTERS = ((_CODE | 32) >= ord("a")) & ((_CODE | 32) <= ord("z")) | (_CODE >= 128)
LETTERS_DIGITS = LETTERS | (_CODE >= ord("0")) & (_CODE <= ord("9"))
ASCII_LOWER = np.where((_CODE >= ord("A")) & (_CODE <= ord("Z")), _CODE + 32, _CODE).astype(np.uint8)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, document bounds) of consecutive slices; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        stop = int(np.searchsorted(at, at[start] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), start + SLICE_ROWS, n)
        yield start, stop, flat[at[start] : at[stop]], at[start : stop + 1] - at[start]
        start = stop


def runs(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and document numbers of the maximal runs of bytes that ``inside`` holds."""
    kept = inside[data]
    filled = bounds[:-1] < bounds[1:]
    fresh = np.ones(len(data), bool)
    fresh[1:] = ~kept[:-1]
    fresh[bounds[:-1][filled]] = True
    last = np.ones(len(data), bool)
    last[:-1] = ~kept[1:]
    last[bounds[1:][filled] - 1] = True
    starts = np.flatnonzero(kept & fresh)
    ends = np.flatnonzero(kept & last) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit permutation of ``x``."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHasher:
    """64-bit hashes of any byte spans of one array, from prefix sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data)).bit_length())
        up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, width: int) -> np.ndarray:
        """Hashes of the spans of ``width`` bytes from every position that has one."""
        sums = self.sums[width:] - self.sums[: len(self.sums) - width]
        sums *= self.down[: len(sums)]
        return mix(sums)


def hash_text(text: str | bytes) -> int:
    """The span hash of a whole text."""
    data = np.frombuffer(text.encode() if isinstance(text, str) else text, np.uint8)
    return int(SpanHasher(data)(np.array([0]), np.array([len(data)]))[0])


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct word shingles per document: (first row, end row, bounds, shingle ids ascending per document).

    Words are runs of bytes other than ASCII white space, A-Z lower-cased.  A
    document with fewer than ``width`` words has one shingle of all its words.
    """
    for first, stop, data, bounds in slices(texts):
        data = ASCII_LOWER[data]
        starts, ends, doc = runs(data, bounds, NOT_WHITE)
        words = SpanHasher(data)(starts, ends)
        n = len(words)
        joined = words.copy()
        length = np.ones(n, np.uint64)
        factor = 1
        for k in range(1, width):
            factor = factor * _BASE % (1 << 64)
            same = np.zeros(n, bool)
            same[: max(0, n - k)] = doc[k:] == doc[: max(0, n - k)]
            at = np.flatnonzero(same)
            joined[at] += words[at + k] * np.uint64(factor)
            length[at] += np.uint64(1)
        head = np.ones(n, bool)
        head[1:] = doc[1:] != doc[:-1]
        full = (length == width) | head
        ids = mix(joined[full] + length[full]) >> np.uint64(64 - ID_BITS)
        keys = np.sort((doc[full].astype(np.uint64) << np.uint64(ID_BITS)) | ids)
        fresh = np.ones(len(keys), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        keys = keys[fresh]
        yield first, stop, np.searchsorted((keys >> np.uint64(ID_BITS)).astype(np.int64), np.arange(stop - first + 1)), keys & ID_MASK


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty) -> np.ndarray:
    """``ufunc`` over each document's values; ``empty`` where there are none."""
    out = np.full((len(bounds) - 1, *values.shape[1:]), empty, values.dtype)
    filled = bounds[:-1] < bounds[1:]
    if filled.any():
        out[filled] = ufunc.reduceat(values, bounds[:-1][filled], axis=0)
    return out
