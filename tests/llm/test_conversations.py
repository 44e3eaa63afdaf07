"""The prefix trie, against a plain one in memory."""

import hashlib
import random
from collections import defaultdict

import pytest

from shopsignal.llm import conversations

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(paths: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in members[node] if len(paths[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        row = (members[node][0], len(node), parent, len(members[node]), len(below), leaves[node], saved[node])
        out.append((*row, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def _found(trie):
    return sorted((tuple(r) for r in trie.select(*COLUMNS).collect()), key=lambda r: r[:2])


@pytest.fixture(scope="module")
def paths():
    """Made-up chats: few different turns, so that many openings are shared, many copies, and one very long chat."""
    rng = random.Random(5)
    turns = [(role, text) for role in ("user", "assistant") for text in ("", "a", "é", "long text " * 3)]
    out = {k: [turns[min(int(rng.expovariate(1)), 7)] for _ in range(rng.randrange(8))] for k in range(400)}
    out |= {k: out[3] for k in range(1000, 1200)}
    out |= {70_000 + k: out[7] for k in range(3)}
    out[5000] = [("user", str(k % 7)) for k in range(5000)]
    out[5001] = out[5000][:4000] + [("user", "other")] * 500
    return out


def _table(spark, paths):
    rows = [(c, n, role or None, text or None, 1) for c, path in paths.items() for n, (role, text) in enumerate(path)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")


def _ids(spark, paths):
    return spark.createDataFrame([(c,) for c in paths], "conv_id long")


@pytest.mark.parametrize("tasks", ["1", "23"])
def test_trie(spark, paths, tasks):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _found(conversations.prefix_trie(_table(spark, paths), _ids(spark, paths))) == plain_trie(paths)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_a_full_sketch_changes_nothing(spark, paths, monkeypatch):
    monkeypatch.setattr(conversations, "SKETCH_BITS", 10)
    assert _found(conversations.prefix_trie(_table(spark, paths), _ids(spark, paths))) == plain_trie(paths)


def test_few_conversations(spark):
    none = _table(spark, {1: [("user", "a")]}).limit(0)
    assert not conversations.prefix_trie(none).count()
    assert _found(conversations.prefix_trie(none, _ids(spark, [4]))) == plain_trie({4: []})
    odd = spark.createDataFrame([(None, 0, "user", "a"), (1, None, "user", "b"), (1, 0, None, None)], "conv_id long, turn long, role string, text string")
    assert _found(conversations.prefix_trie(odd)) == plain_trie({1: [("user", "b"), ("", "")]})
