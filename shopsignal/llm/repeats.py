"""Removal of long byte strings that earlier documents hold already.

1. Every 50-byte window of a text has an anchor: the smallest hash of the
   16-byte strings in it.  Equal windows have equal anchors, so only windows
   whose anchor several documents share can repeat.
2. Those windows are cut into pieces of one anchor each and meet by anchor.
   Equal pieces are joined first; one stands for all.
3. The remaining pieces in which the hash of some window repeats get a
   run-length index: their suffixes in order, the Burrows-Wheeler transform
   reduced to its runs, and match lengths compared at run ends only.  Streaming
   over the text from sample to sample yields every position's match length,
   and matches of 50 bytes or more lead to the smallest document that holds them.
4. Marked windows are merged per document and cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.tokens import SpanHasher, mix, read_table, slices

LENGTH = 50
ANCHOR = 16
PIECE_BITS = 3  # pieces are dealt to 2^3 times as many buckets as anchors, for they take more room
NO_ID = -(1 << 63)


def _present(column: str) -> Column:
    """``column`` as one that is never null, so that joins on it need no filter."""
    return F.coalesce(column, F.lit(NO_ID)).alias(column)


def bucket_bits(spark: SparkSession) -> int:
    """Anchors are dealt to at least as many buckets as there are shuffle partitions, so buckets stay small."""
    return max(6, (int(spark.conf.get("spark.sql.shuffle.partitions")) * 2 - 1).bit_length())


def window_anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, SpanHasher]:
    """(start, anchor, document) of every window that lies inside a document, and the hasher of ``data``."""
    spans = SpanHasher(data)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int), spans
    least = spans.every(ANCHOR)
    width, need = 1, LENGTH - ANCHOR + 1
    while 2 * width <= need:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (need - width)], least[need - width :])
    inside = np.ones(n, bool)
    for end in bounds[1:-1]:
        inside[max(0, end - LENGTH + 1) : end] = False
    at = np.flatnonzero(inside)
    return at, mix(least[at]), np.searchsorted(bounds, at, "right") - 1, spans  # least hashes are small; spread them again


def _listed(bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _anchors(bits: int):
    """Distinct anchors per document, packed by bucket: (bucket, docs, counts, keys)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, bounds in slices(batch.column(1)):
                ids = batch.column(0).slice(first, stop - first).to_numpy()
                _, anchor, doc, _ = window_anchors(data, bounds)
                fresh = np.ones(len(anchor), bool)
                fresh[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
                anchor, doc = anchor[fresh] >> np.uint64(32 - bits), doc[fresh]
                bucket = (anchor >> np.uint64(32)).astype(np.int32)
                by = np.argsort((bucket.astype(np.int64) << 12) | doc, kind="stable")
                bucket, doc, key = bucket[by], doc[by], anchor[by].astype(np.uint32).view(np.int32)
                head = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (doc[1:] != doc[:-1]))) if len(doc) else np.zeros(0, int)
                kinds, start = np.unique(bucket, return_index=True)
                of = np.searchsorted(head, np.append(start, len(bucket)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(kinds),
                        _listed(of, ids[doc[head]]),
                        _listed(of, np.diff(np.append(head, len(doc))).astype(np.int32)),
                        _listed(np.append(start, len(bucket)), key),
                    ],
                    ["bucket", "docs", "counts", "keys"],
                )

    return run


def _shared(table: pa.Table) -> pa.Table:
    """(doc_id, anchor) of the anchors of a bucket that several documents have."""
    docs, counts, keys = (table[c].combine_chunks().flatten().to_numpy() for c in ("docs", "counts", "keys"))
    docs = np.repeat(docs, counts)
    by = np.argsort(keys, kind="stable")
    keys, docs = keys[by], docs[by]
    head = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    if len(head):
        several = np.minimum.reduceat(docs, head) < np.maximum.reduceat(docs, head)
        keep = np.repeat(several, np.diff(np.append(head, len(keys))))
        keys, docs = keys[keep], docs[keep]
    bucket = table["bucket"][0].as_py()
    return pa.table({"doc_id": docs, "anchor": (np.int64(bucket) << 32) | keys.view(np.uint32).astype(np.int64)})


_PIECES = "bucket int, doc_id array<long>, text_key array<long>, start array<int>, size array<int>, anchor array<int>, bytes binary"


def _pieces(bits: int):
    """Windows with shared anchors as pieces, packed by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, bounds in slices(batch.column(2)):
                at, anchor, doc, spans = window_anchors(data, bounds)
                anchor = (anchor >> np.uint64(32 - bits)).astype(np.int64)
                listed = batch.column(3).slice(first, stop - first)
                owner = np.repeat(np.arange(stop - first), listed.value_lengths().to_numpy())
                known = np.unique((listed.flatten().to_numpy() << 12) | owner)
                head = np.ones(len(at), bool)
                head[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
                start = np.flatnonzero(head)
                last = np.append(start[1:], len(at))[: len(start)] - 1
                want = (anchor[start] << 12) | doc[start]
                place = np.minimum(np.searchsorted(known, want), max(len(known) - 1, 0))
                hit = known[place] == want if len(known) else np.zeros(len(want), bool)
                start, last = start[hit], last[hit]
                anchor, doc, begin, end = anchor[start], doc[start], at[start], at[last] + LENGTH
                ids, text_keys = (batch.column(k).slice(first, stop - first).to_numpy()[doc] for k in (0, 1))
                group = anchor >> (32 - PIECE_BITS)
                by = np.argsort(group, kind="stable")
                kinds, groups = np.unique(group[by], return_index=True)
                groups = np.append(groups, len(by))
                rows = []
                for k, kind in enumerate(kinds.tolist()):
                    x = by[groups[k] : groups[k + 1]]
                    size = end[x] - begin[x]
                    before = np.cumsum(size) - size
                    text = pa.compress(data[np.arange(size.sum()) + np.repeat(begin[x] - before, size)], codec="zstd", asbytes=True)
                    own = anchor[x].astype(np.uint32).view(np.int32)
                    rows.append((kind, ids[x], text_keys[x], (begin[x] - bounds[doc[x]]).astype(np.int32), size.astype(np.int32), own, text))
                types = [pa.int32(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.int32())] * 3, pa.binary()]
                columns = zip(*rows) if rows else [[]] * 7
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(columns, types)],
                    ["bucket", "doc_id", "text_key", "start", "size", "anchor", "bytes"],
                )

    return run


def suffix_order(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, each ending with its piece; equal ones by position.

    ``left`` is the number of bytes from each position to its piece's end.
    """
    n = len(data)
    padded = np.append(data.astype(np.int64) + 1, np.zeros(7, np.int64))
    key = np.zeros(n, np.int64)
    for k in range(7):
        key = (key << 9) | np.where(left > k, padded[k : n + k], 0)
    reach, longest = 7, int(left.max())
    while True:
        order = np.argsort(key)
        ranked = key[order]
        fresh = np.append(True, ranked[1:] != ranked[:-1])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh)
        if fresh.all():
            return order
        if reach >= longest:
            return np.argsort(rank * n + np.arange(n))
        later = np.zeros(n, np.int64)
        more = np.flatnonzero(left > reach)
        later[more] = rank[more + reach]
        key = rank * (n + 1) + later
        reach *= 2


def match_lengths(data: np.ndarray, left: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length that each position's suffix shares with the one before it in ``order``.

    Only positions sampled at the ends of runs of the Burrows-Wheeler transform
    are compared byte by byte.  From one sample to the next on its left, a match
    starts one byte earlier and ends at the same place.
    """
    n = len(data)
    row = np.empty(n, np.int64)
    row[order] = np.arange(n)
    first_of_piece = np.append(True, left[:-1] == 1)
    before = np.where(first_of_piece[order], -1 - order, data[order - 1].astype(np.int64))  # each piece start is a run
    run_head = np.append(True, before[1:] != before[:-1])
    sampled = left == 1
    heads = order[run_head & ~first_of_piece[order]]
    sampled[heads - 1] = True
    at = np.flatnonzero(sampled)
    other = np.where(row[at] > 0, order[row[at] - 1], -1)
    length = np.zeros(len(at), np.int64)
    live = np.flatnonzero(other >= 0)
    limit = np.minimum(left[at], left[other])
    while len(live):
        live = live[length[live] < limit[live]]
        live = live[data[at[live] + length[live]] == data[other[live] + length[live]]]
        length[live] += 1
    ends = at + length
    return ends[np.searchsorted(at, np.arange(n))] - np.arange(n)


def repeating_pieces(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each of the joined pieces has a window whose hash occurs again, in it or in another piece."""
    ends = np.cumsum(sizes)
    windows = np.maximum(sizes - LENGTH + 1, 0)
    piece = np.repeat(np.arange(len(sizes)), windows)
    at = np.arange(len(piece)) + np.repeat(ends - sizes - np.cumsum(windows) + windows, windows)
    hashes = SpanHasher(data)(at, at + LENGTH)
    ordered = np.sort(hashes)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    out = np.zeros(len(sizes), bool)
    out[piece[np.isin(hashes, again)]] = True
    return out


def earliest_documents(data: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each position of the joined pieces, the smallest document with its next ``LENGTH`` bytes."""
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(data))
    owner = np.repeat(docs, sizes)
    order = suffix_order(data, left)
    apart = match_lengths(data, left, order)[order] < LENGTH
    apart[0] = True
    heads = np.flatnonzero(apart)
    out = np.empty(len(data), np.int64)
    out[order] = np.repeat(np.minimum.reduceat(owner[order], heads), np.diff(np.append(heads, len(data))))
    return out


def _marks(table: pa.Table) -> pa.Table:
    """(doc_id, text_key, start, end) of what earlier documents hold, from all pieces of one bucket."""
    doc, key, start, size, anchor = (table[c].combine_chunks().flatten().to_numpy() for c in ("doc_id", "text_key", "start", "size", "anchor"))
    lengths = [int(np.sum(x)) for x in (row.values.to_numpy() for row in table["size"])]
    packed = zip(table["bytes"].to_pylist(), lengths)
    data = np.frombuffer(b"".join(pa.decompress(x, n, codec="zstd", asbytes=True) for x, n in packed), np.uint8)
    begin = np.cumsum(size.astype(np.int64)) - size
    digest = SpanHasher(data)(begin, begin + size)
    by = np.lexsort((doc, digest))
    head = np.flatnonzero(np.append(True, digest[by][1:] != digest[by][:-1]))
    first = np.repeat(doc[by][head], np.diff(np.append(head, len(by))))
    later = by[doc[by] > first]
    found = [(doc[later], key[later], start[later], start[later] + size[later])]

    distinct = by[head]
    _, which, variants = np.unique(anchor[distinct], return_inverse=True, return_counts=True)
    distinct = distinct[variants[which] > 1]
    if len(distinct):
        distinct = distinct[np.lexsort((distinct, doc[distinct]))]
        sizes = size[distinct].astype(np.int64)
        before = np.cumsum(sizes) - sizes
        text = data[np.arange(sizes.sum()) + np.repeat(begin[distinct] - before, sizes)]
        again = repeating_pieces(text, sizes)
        text, distinct, sizes = text[np.repeat(again, sizes)], distinct[again], sizes[again]
        before = np.cumsum(sizes) - sizes
    if len(distinct):
        earliest = earliest_documents(text, sizes, doc[distinct])
        inside = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text)) >= LENGTH
        hit = inside & (earliest < np.repeat(doc[distinct], sizes))
        edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
        low, high = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        # Runs never cross pieces: the last LENGTH - 1 positions of a piece start no window.
        piece = np.searchsorted(before, low, "right") - 1
        own = distinct[piece]
        # All copies of a piece in its first document repeat what the piece repeats.
        copies = by[doc[by] == first]
        rank = np.searchsorted(digest[copies], digest[own])
        for step in range(int(np.bincount(np.searchsorted(digest[by][head], digest[copies])).max())):
            place = np.minimum(rank + step, len(copies) - 1)
            same = digest[copies[place]] == digest[own]
            if step and not same.any():
                break
            x = copies[place[same]]
            found.append((doc[x], key[x], start[x] + (low - before[piece])[same], start[x] + (high - 1 - before[piece])[same] + LENGTH))
    doc, key, start, end = (np.concatenate(x) for x in zip(*found))
    return pa.table({"doc_id": doc, "text_key": key, "start": start.astype(np.int32), "end": end.astype(np.int32)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text, spans in zip(*batch.columns[1:]):
            raw = (text.as_py() or "").encode()
            edge = np.zeros(len(raw) + 1, np.int32)
            if spans.is_valid:
                keys, starts, ends = (spans.values.field(k).to_numpy() for k in range(3))
                own = keys == key.as_py()
                np.add.at(edge, starts[own], 1)
                np.add.at(edge, ends[own], -1)
            gone = np.cumsum(edge[:-1]) > 0
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes() if gone.any() else raw
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text) of every row of (doc_id, text).

    A byte is removed if a ``LENGTH``-byte string that covers it is also in a
    document with a smaller doc_id.  Null texts count as empty.  Rows without
    doc_id are never cut, and rows that share a doc_id don't count as earlier
    than each other.  ``kept_text`` leaves out characters that were cut apart.
    """
    bits = bucket_bits(docs.sparkSession)
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.pmod(F.xxhash64("text"), F.lit(1 << 16)).alias("text_key"),  # tells rows with equal doc_id apart
        F.col("text").cast("string").alias("text"),
    )
    shared = (
        docs.where((F.col("doc_id") != NO_ID) & (F.octet_length("text") >= LENGTH))
        .select("doc_id", "text")
        .mapInArrow(_anchors(bits), "bucket int, docs array<long>, counts array<int>, keys array<int>")
        .groupBy("bucket")
        .applyInArrow(_shared, "doc_id long, anchor long")
        .groupBy(_present("doc_id"))
        .agg(F.collect_list("anchor").alias("anchors"))
    )
    # Both joins deal the texts by doc_id alone, in the same columns, so that Spark shuffles them once.
    marks = (
        docs.join(shared, "doc_id")
        .select("doc_id", "text_key", "text", "anchors")
        .mapInArrow(_pieces(bits), _PIECES)
        .groupBy("bucket")
        .applyInArrow(_marks, "doc_id long, text_key long, start int, end int")
        .groupBy(_present("doc_id"))
        .agg(F.collect_list(F.struct("text_key", "start", "end")).alias("spans"))
    )
    return (
        docs.join(marks, "doc_id", "left")
        .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "text_key", "text", "spans")
        .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    )


def run_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings that earlier ones hold."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept_text")
