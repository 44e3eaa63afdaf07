"""Encoding texts into the pieces of a public SentencePiece model, and back.

Words are encoded once each, all new ones of a slice of texts together.  Their
lattice of bounded-length substrings is matched against the piece table by
hash, and each word is folded along the lattice in the order the model gives:
of all neighbouring pieces whose union is a piece too, the best-scored union is
taken first.  Characters outside the table become byte pieces, so decoding
restores every text exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.tokens import SpanHasher, hash_text, read_table, slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
HEAD_BITS = 18
REMEMBERED_WORDS = 1 << 19
_NEVER = np.int32(2**31 - 1)


@dataclass
class PieceTable:
    """Pieces as sorted hashes with id and merge order, byte pieces, and every piece's bytes for decoding."""

    hashes: np.ndarray
    ids: np.ndarray
    order: np.ndarray
    byte_ids: np.ndarray
    flat: np.ndarray
    bounds: np.ndarray
    longest: int

    def __post_init__(self) -> None:
        heads = (self.hashes >> np.uint64(64 - HEAD_BITS)).astype(np.int64)
        self.heads = np.searchsorted(heads, np.arange(1 << HEAD_BITS)).astype(np.int32)
        self.depth = int(np.bincount(heads).max())
        self.padded = np.append(self.hashes, np.zeros(self.depth, np.uint64))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the table and whether it is there; equal first bits lead to a handful of entries."""
        at = self.heads[hashes >> np.uint64(64 - HEAD_BITS)]
        hit = self.padded[at] == hashes
        for k in range(1, self.depth):
            more = np.flatnonzero(~hit)
            more = more[self.padded[at[more] + k] == hashes[more]]
            at[more] += k
            hit[more] = True
        return at, hit


def load_pieces(path: str | None = None) -> PieceTable:
    """Piece table of a merge-based model with byte pieces; by default the one in the folder TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    texts, rows = [b""] * model.vocab_size(), []
    byte_ids = np.zeros(256, np.int32)
    for k in range(model.vocab_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            byte_ids[int(piece[1:-1], 16)] = k
            texts[k] = bytes([int(piece[1:-1], 16)])
        elif not (model.is_control(k) or model.is_unknown(k)):
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {piece!r} spans words")
            texts[k] = piece.replace(SPACE, " ").encode()
            rows.append((hash_text(texts[k]), k, -model.get_score(k)))
    rows.sort()
    hashes, ids, cost = (np.array(c, t) for c, t in zip(zip(*rows), (np.uint64, np.int32, float)))
    return PieceTable(
        hashes, ids, np.unique(cost, return_inverse=True)[1].astype(np.int32), byte_ids,
        np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([len(x) for x in texts])), max(map(len, texts)),
    )


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def _fold(table: PieceTable, spans: SpanHasher, starts: np.ndarray, ends: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge characters (starts, ends, word number) into pieces; returns the same three arrays of pieces."""

    def order(s: np.ndarray, e: np.ndarray) -> np.ndarray:
        out = np.full(len(s), _NEVER)
        short = np.flatnonzero(e - s <= table.longest)
        at, hit = table.find(spans(s[short], e[short]))
        out[short[hit]] = table.order[at[hit]]
        return out

    done: list[tuple[np.ndarray, ...]] = []
    rank = np.full(len(starts), _NEVER)  # of a symbol's union with the next one
    pair = np.flatnonzero(word[1:] == word[:-1])
    rank[pair] = order(starts[pair], ends[pair + 1])
    while len(starts):
        begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        size = np.diff(np.append(begins, len(word)))
        best = np.repeat(np.minimum.reduceat(rank, begins), size)
        over = best == _NEVER
        if over.any():
            done.append((starts[over], ends[over], word[over]))
            starts, ends, word, rank, best = (x[~over] for x in (starts, ends, word, rank, best))
            if not len(starts):
                break
        take = np.flatnonzero(rank == best)
        first = np.append(True, np.diff(take) > 1)  # of overlapping unions every other one, from the left
        run = np.flatnonzero(first)[np.cumsum(first) - 1]
        take = take[(np.arange(len(take)) - run) % 2 == 0]
        ends[take] = ends[take + 1]
        keep = np.ones(len(starts), bool)
        keep[take + 1] = False
        place = np.cumsum(keep) - 1
        starts, ends, word, rank = (x[keep] for x in (starts, ends, word, rank))
        new = place[take]
        changed = np.unique(np.concatenate([new, new[new > 0] - 1]))
        rank[changed] = _NEVER
        changed = changed[changed + 1 < len(word)]
        changed = changed[word[changed] == word[changed + 1]]
        rank[changed] = order(starts[changed], ends[changed + 1])
    starts, ends, word = (np.concatenate(x) for x in zip(*done))
    by = np.lexsort((starts, word))
    return starts[by], ends[by], word[by]


class WordCodes:
    """Piece ids of the words met so far, by word hash; forgotten when they outgrow ``REMEMBERED_WORDS``."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def missing(self, words: np.ndarray) -> np.ndarray:
        """Positions of the words without ids; makes room for them first."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, words)
        there = at < len(self.hashes)
        there[there] = self.hashes[at[there]] == words[there]
        return np.flatnonzero(~there)

    def add(self, words: np.ndarray, spans: SpanHasher, data: np.ndarray, begins: np.ndarray, closes: np.ndarray) -> None:
        size = closes - begins
        at = _spread(begins, size)
        heads = np.flatnonzero((data[at] & 0xC0) != 0x80)
        word = np.repeat(np.arange(len(words)), size)[heads]
        char = at[heads]
        starts, ends, word = _fold(self.table, spans, char, char + np.diff(np.append(heads, len(at))), word)
        place, known = self.table.find(spans(starts, ends))
        width = np.where(known, 1, ends - starts)
        ids = self.table.byte_ids[data[_spread(starts, width)]]
        ids[(np.cumsum(width) - width)[known]] = self.table.ids[place[known]]
        sizes = np.bincount(np.repeat(word, width), minlength=len(words))
        hashes = np.concatenate([self.hashes, words])
        by = np.argsort(hashes, kind="stable")
        self.hashes = hashes[by]
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])[by]
        self.sizes = np.concatenate([self.sizes, sizes])[by]
        self.ids = np.concatenate([self.ids, ids])


def encode(texts: pa.Array, codes: WordCodes) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, piece ids, documents' bounds in them) of consecutive slices of ``texts``."""
    for first, stop, raw, bounds in slices(texts):
        filled = bounds[1:] > bounds[:-1]
        data = np.insert(raw, bounds[:-1][filled], np.uint8(0x20))  # a text starts with a space of its own
        bounds = bounds + np.append(0, np.cumsum(filled))
        blank = data == 0x20
        fresh = np.append(True, blank[1:] & ~blank[:-1])[: len(data)]
        fresh[bounds[:-1][filled]] = True
        begins = np.flatnonzero(fresh)
        if not len(begins):
            yield first, stop, np.zeros(0, np.int32), bounds
            continue
        closes = np.append(begins[1:], len(data))
        spans = SpanHasher(data)
        words, sample, which = np.unique(spans(begins, closes), return_index=True, return_inverse=True)
        new = codes.missing(words)
        if len(new):
            codes.add(words[new], spans, data, begins[sample[new]], closes[sample[new]])
        at = np.searchsorted(codes.hashes, words)[which]
        sizes = codes.sizes[at]
        tokens = np.append(0, np.cumsum(sizes))
        yield first, stop, codes.ids[_spread(codes.starts[at], sizes)], tokens[np.searchsorted(begins, bounds)]


def decode(ids: np.ndarray, bounds: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of the texts with the given piece ids."""
    sizes = np.diff(table.bounds)[ids]
    data = table.flat[_spread(table.bounds[ids], sizes)]
    at = np.append(0, np.cumsum(sizes))[bounds]
    filled = at[1:] > at[:-1]
    return np.delete(data, at[:-1][filled]), at - np.append(0, np.cumsum(filled))


def encode_documents(docs: DataFrame, table: PieceTable) -> DataFrame:
    """(doc_id, ids, n_pieces, restored) of every row of (doc_id, text).

    ``restored`` tells that decoding the ids gave back the text.  Empty texts
    have no pieces; a null text has null ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(table)
        for batch in batches:
            texts = batch.column(1)
            for (first, stop, ids, bounds), (_, _, raw, raw_bounds) in zip(encode(texts, codes), slices(texts)):
                data, at = decode(ids, bounds, table)
                same = len(data) == len(raw) and np.array_equal(at, raw_bounds)
                wrong = np.append(0, np.cumsum(data != raw)) if same else None
                restored = wrong[at[1:]] == wrong[at[:-1]] if same else np.zeros(stop - first, bool)
                missing = texts.slice(first, stop - first).is_null()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, stop - first),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids), mask=missing),
                        pa.array(np.diff(bounds).astype(np.int64)),
                        pa.array(restored),
                    ],
                    ["doc_id", "ids", "n_pieces", "restored"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, n_pieces long, restored boolean"
    )


def run_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them again."""
    return encode_documents(read_table(spark, data_dir, "documents"), load_pieces())
