"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns.  Two conversations share a node
if the digests of these turns agree.  A count-min sketch of all digests comes
first: where it counts one, no other conversation has this opening, nor any
longer one, so the rest of the conversation is a chain of its own and its
nodes are written where they are.  Only openings that may be shared are
shuffled and grouped exactly, so false alarms of the sketch cost work, not
correctness.

What a node sums over its subtree is summed over its member conversations
instead.  Each node belongs to its smallest member, and the nodes of one
conversation are the last turns of its path.  So it is enough to know where
a conversation's own nodes begin: no level-by-level walk is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.tokens import mix
from shopsignal.runtime import materialize

SKETCH_BITS = 26  # at most so many cells a row: the sketch that tasks read stays below 2 x 8 MiB
CELLS_PER_TURN = 8
BLOCK = 1 << 16  # cells merged at a time
IDS = 1 << 16  # range of ids joined at a time

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd 64-bit factors
_KEY = ["d1", "d2", "depth"]
_SCREENED = (
    "conv_id long, depth long, d1 long, d2 long, p1 long, p2 long, before long, size long, last boolean, alone boolean, head boolean"
)


def _ordered_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Digests and sizes of all turns, ranged by conversation and turn, each conversation behind an opening row."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.lit(1).alias("kind"),
        F.col("turn").cast("long"),
        F.xxhash64(role, text).alias("h1"),
        F.xxhash64(text, role).alias("h2"),
        F.octet_length(text).cast("long").alias("size"),
    )
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    opening = ids.distinct().select(
        "conv_id", F.lit(0).alias("kind"), zero.alias("turn"), zero.alias("h1"), zero.alias("h2"), zero.alias("size")
    )
    keys = ["conv_id", "kind", "turn", "h1", "h2"]
    ranged = rows.unionByName(opening).repartitionByRange(*keys).sortWithinPartitions(*keys)
    return materialize(ranged.withColumn("part", F.spark_partition_id()))


@np.errstate(over="ignore")
def _sums(batch: pa.RecordBatch, carried: tuple | None) -> tuple[dict[str, np.ndarray], tuple]:
    """Digests of every row's opening, and what the last conversation carries on into the next rows.

    The digest of an opening is a polynomial in its turns' digests, so the
    part before a cut only has to be added.
    """
    conv = batch.column("conv_id").to_numpy()
    size = batch.column("size").to_numpy()
    n = len(conv)
    fresh = np.diff(conv, prepend=conv[0] - 1) != 0
    goes_on = carried is not None and carried[0] == conv[0]
    start = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    old = carried[1:] if goes_on else (0, 0, 0, 0)
    first = start == 0
    depth = np.arange(n) - start + np.where(first, old[0], 0)
    out = {"conv_id": conv, "depth": depth, "size": size}
    for k, base in enumerate(_BASES):
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        terms = batch.column(f"h{k + 1}").to_numpy().view(np.uint64) * powers[np.arange(n) - start]
        terms[first] *= np.uint64(pow(base, old[0], 1 << 64))
        total = np.cumsum(terms)
        before = total - terms
        total = total - before[start] + np.where(first, np.uint64(old[1 + k]), np.uint64(0))
        out[f"d{k + 1}"], out[f"p{k + 1}"] = total, total - terms
    total = np.cumsum(size)
    out["before"] = total - size - (total - size)[start] + np.where(first, old[3], 0)
    return out, (int(conv[-1]), int(depth[-1]) + 1, int(out["d1"][-1]), int(out["d2"][-1]), int(out["before"][-1] + size[-1]))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per partition: its number of rows, its first conversation and what its last one carries on."""
    carried, rows, first, part = None, 0, None, None
    for batch in batches:
        if batch.num_rows:
            if not rows:
                first, part = (batch.column(c)[0].as_py() for c in ("conv_id", "part"))
            rows += batch.num_rows
            carried = _sums(batch, carried)[1]
    if rows:
        names = ["part", "n", "first", "conv_id", "depth", "d1", "d2", "size"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, (part, rows, first, carried[0], carried[1], *map(str, carried[2:4]), carried[4])))])


def _carries(ordered: DataFrame) -> tuple[int, dict[int, tuple], dict[int, int]]:
    """(number of rows, what runs on into each partition, the first conversation behind it): one row per partition."""
    schema = "part long, n long, first long, conv_id long, depth long, d1 string, d2 string, size long"
    parts = sorted(ordered.mapInArrow(_ends, schema).collect())
    into, behind, carried = {}, {}, None
    for k, (part, _, first, conv, depth, d1, d2, size) in enumerate(parts):
        into[part] = carried
        if k + 1 < len(parts):
            behind[part] = parts[k + 1][2]
        ends = (int(d1), int(d2))
        if carried is not None and carried[0] == first == conv:
            ends = tuple((old + end * pow(base, carried[1], 1 << 64)) % (1 << 64) for old, end, base in zip(carried[2:4], ends, _BASES))
            depth, size = depth + carried[1], size + carried[4]
        carried = (conv, depth, *ends, size)
    return sum(p[1] for p in parts), into, behind


def _openings(batches: Iterator[pa.RecordBatch], into: dict[int, tuple]) -> Iterator[dict[str, np.ndarray]]:
    carried, part = None, None
    for batch in batches:
        if batch.num_rows:
            if part is None:
                part = batch.column("part")[0].as_py()
                carried = into[part]
            columns, carried = _sums(batch, carried)
            columns["part"] = part
            yield columns


def _cells(columns: dict[str, np.ndarray], bits: int) -> list[np.ndarray]:
    """The sketch cell of every opening in both rows of the sketch."""
    return [(mix(columns[d] + columns["depth"].astype(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64) for d in ("d1", "d2")]


def _sketch(ordered: DataFrame, into: dict[int, tuple], bits: int) -> np.ndarray:
    """For each row of the sketch one bit per cell, set if the cell counts more than one opening."""
    size = min(BLOCK, 1 << bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _openings(batches, into):
            for row, cells in enumerate(_cells(columns, bits)):
                cells, n = np.unique(cells, return_counts=True)
                block, first = np.unique(cells // size, return_index=True)
                bounds = [*first, len(cells)]
                where = (cells % size).astype(np.uint16)
                yield pa.RecordBatch.from_pylist(
                    [
                        {"block": row * (1 << bits) // size + int(k), "once": where[a:b].tobytes(), "more": where[a:b][n[a:b] > 1].tobytes()}
                        for k, a, b in zip(block, bounds, bounds[1:])
                    ]
                )

    def start(_) -> np.ndarray:
        return np.zeros(size, np.uint8)

    def add(counts: np.ndarray, row: dict) -> None:
        counts[np.frombuffer(row["once"], np.uint16)] += 1
        counts[np.frombuffer(row["more"], np.uint16)] += 1
        np.minimum(counts, 2, out=counts)

    counted = ordered.mapInArrow(count, "block long, once binary, more binary")
    merged = _fold(counted, ["block"], [], start, add, lambda counts: np.packbits(counts > 1).tobytes(), "bits binary")
    out = np.zeros((2 << bits) // 8, np.uint8)
    for block, found in merged.collect():
        out[block * size // 8 : (block + 1) * size // 8] = np.frombuffer(found, np.uint8)
    return out.reshape(2, -1)


def _fold(rows: DataFrame, keys: list[str], order: list[str], start: Callable, add: Callable, finish: Callable, result: str) -> DataFrame:
    """One value per key, folded over its rows in order; a task holds one state and one batch, however many rows a key has."""
    kinds = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    name = result.split()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                key = tuple(row[k] for k in keys)
                if key != now:
                    if now is not None:
                        done.append(dict(zip(keys, now)) | {name: finish(state)})
                    now, state = key, start(key)
                add(state, row)
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if now is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(keys, now)) | {name: finish(state)}])

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, f"{kinds}, {result}")


def _screened(ordered: DataFrame) -> DataFrame:
    """All openings; ``alone`` if the sketch proves that no other conversation has them, ``head`` at the first such."""
    n, into, behind = _carries(ordered)
    bits = min(SKETCH_BITS, max(10, (CELLS_PER_TURN * n).bit_length()))
    sketch = ordered.sparkSession.sparkContext.broadcast(_sketch(ordered, into, bits))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, alone_before = None, None

        def finished(columns: dict[str, np.ndarray], following: int | None) -> pa.RecordBatch:
            nonlocal alone_before
            conv = columns["conv_id"]
            shared = np.ones(len(conv), bool)
            for bitmap, cells in zip(sketch.value, _cells(columns, bits)):
                shared &= (bitmap[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
            start = np.flatnonzero(np.diff(conv, prepend=conv[0] - 1))
            proofs = np.cumsum(~shared)
            earlier = np.repeat((proofs - ~shared)[start], np.diff([*start, len(conv)]))
            alone = proofs > earlier
            if alone_before == conv[0]:
                alone |= conv == conv[0]
            head = alone.copy()
            head[1:] &= ~(alone[:-1] & (conv[1:] == conv[:-1]))
            head[0] &= alone_before != conv[0]
            alone_before = int(conv[-1]) if alone[-1] else None
            last = np.append(conv[1:] != conv[:-1], following != conv[-1])
            columns |= {"last": last, "alone": alone, "head": head}
            columns |= {k: columns[k].view(np.int64) for k in ("d1", "d2", "p1", "p2")}
            names = [f.split()[0] for f in _SCREENED.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(columns[k]) for k in names], names)

        for columns in _openings(batches, into):
            if held is not None:
                yield finished(held, int(columns["conv_id"][0]))
            held = columns
        if held is not None:
            yield finished(held, behind.get(held["part"]))

    return materialize(ordered.mapInArrow(screen, _SCREENED))


def _end_digests(shared: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at a node, joined by commas."""
    pieces = (
        shared.where("last")
        .groupBy(*_KEY, F.floor(F.col("conv_id") / F.lit(IDS)).alias("range"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )

    def start(_) -> list:
        return [hashlib.sha256(), b""]

    def add(state: list, row: dict) -> None:
        state[0].update(state[1] + row["ids"].encode())
        state[1] = b","

    return _fold(pieces, _KEY, ["range"], start, add, lambda state: state[0].hexdigest(), "ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one (the root) included.

    ``turns`` has ``conv_id``, ``turn`` (their order, null first), ``role`` and
    ``text`` (null counts as empty); equal numbers within a conversation are
    ordered by digest.  ``conversations`` may name further ``conv_id`` that have
    no turns: they are members of the root.  Rows without ``conv_id`` are left
    out, other columns are ignored, and without conversations there is no row.

    Returns conv_id (the smallest member), depth (turns), parent_conv_id (the
    parent's conv_id, null at the root), n_convs (members), n_children,
    n_leaves (childless nodes in the subtree), saved_tokens (UTF-8 bytes of
    last turns, summed over the subtree, that members other than the first
    would not have to store or compute again) and ends_sha256 (digest of the
    ids of the conversations that end here, ascending, joined by commas).

    One conversation may span several tasks, and an opening that very many
    conversations share sends one row per task.
    """
    rows = _screened(_ordered_turns(turns, conversations))
    shared, alone = rows.where("not alone"), rows.where("alone")
    nodes = shared.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if("last").alias("n_ends"),
        *[F.min(c).alias(c) for c in ("p1", "p2", "before")],
    )
    # Where each conversation's own nodes begin, the bytes before them, and whether it ends in a leaf of its own.
    own = (
        nodes.select("conv_id", "depth", "before", (F.col("n_ends") == F.col("n_convs")).alias("leaf"))
        .unionByName(alone.where("head").select("conv_id", "depth", "before", F.lit(True).alias("leaf")))
        .unionByName(
            shared.where("last").select(
                "conv_id", F.lit(None).cast("long").alias("depth"), (F.col("before") + F.col("size")).alias("before"), F.lit(False).alias("leaf")
            )
        )
        .groupBy("conv_id")
        .agg(F.min("depth").alias("own_depth"), F.min("before").alias("own_before"), F.max("leaf").alias("leaf"))
    )
    sums = (
        shared.join(own, "conv_id")
        .groupBy(*_KEY)
        .agg(
            F.count_if(~F.col("last") & (F.col("own_depth") <= F.col("depth") + 1)).alias("n_children"),
            F.count_if("leaf").alias("n_leaves"),
            F.sum(F.greatest(F.col("own_before") - F.col("before"), F.lit(0).cast("long"))).alias("saved_tokens"),
        )
    )
    none = F.lit(hashlib.sha256(b"").hexdigest())
    grouped = nodes.join(sums, _KEY).join(_end_digests(shared), _KEY, "left")
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    found = grouped.select("conv_id", "depth", "p1", "p2", *counts, F.coalesce("ends_sha256", none).alias("ends_sha256"))
    one = F.lit(1).cast("long")
    chains = alone.select(
        "conv_id",
        "depth",
        "p1",
        "p2",
        one.alias("n_convs"),
        F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
        one.alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(none).alias("ends_sha256"),
        "head",
    )
    parents = nodes.select(F.col("d1").alias("p1"), F.col("d2").alias("p2"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent"))
    linked = found.unionByName(chains.where("head").drop("head")).join(parents, ["p1", "p2", "depth"], "left")
    parent = F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id")
    return linked.select("conv_id", "depth", parent, *counts, "ends_sha256").unionByName(
        chains.where("not head").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *counts, "ends_sha256")
    )
