"""Clusters and matches of vectors, against plain versions that compare every pair."""

import hashlib
import math

import pytest

from shopsignal.llm import clustering, search


@pytest.fixture(scope="module")
def vectors(spark, small_dir):
    """The small table, with odd rows made up for the test."""
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding")
    first = table.orderBy("vec_id").first().embedding
    odd = [None, [], [1.0] * 3, [None] * 64, [math.nan] * 64, [math.inf] * 64, [1e30] * 64, [0.0] * 64, [-0.5] * 64]
    copies = [first] * 30  # more ties than a query has matches
    return table.unionByName(spark.createDataFrame([(10_000 + k, v) for k, v in enumerate(odd + copies)], table.schema)).cache()


def _whole(vectors, scale, width=None):
    out = {}
    for r in vectors.collect():
        v = r.embedding
        if v is None or (width and len(v) != width) or any(x is None or not abs(x) < 1e6 for x in v):
            continue
        out[r.vec_id] = [math.floor(scale * x) for x in v]
    return out


def test_clusters(vectors):
    rows = _whole(vectors, 256, 64)

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    start = sorted(rows, key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())[:40]
    centroids = [rows[k] for k in start]
    for _ in range(2):
        members = {}
        for v in rows.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for k, vs in members.items():
            centroids[k] = [sum(x) // len(vs) for x in zip(*vs)]
    expected = {k: nearest(v) for k, v in rows.items()}
    found = clustering.cluster_vectors(vectors, rounds=2).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert r.inertia == sum(d for d, _ in expected.values())
        assert r.cluster_inertia == sum(d for d, k in expected.values() if k == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


@pytest.mark.parametrize("scale", [64, 4096])
def test_matches(vectors, scale):
    rows = _whole(vectors, scale)
    queries = {k: v for k, v in rows.items() if k % 20 == 0}
    expected = []
    for q, a in queries.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), k) for k, b in rows.items() if k != q)
        expected += [(q, n + 1, k, -s) for n, (s, k) in enumerate(scores[:20])]
    found = search.top_matches(vectors.where("vec_id % 20 = 0"), vectors, scale=scale)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_few_and_no_vectors(spark, vectors):
    few = vectors.where("vec_id in (0, 1, 2)")
    assert sorted((r.query_id, r.rank) for r in search.top_matches(few, few).collect()) == [(k, n) for k in range(3) for n in (1, 2)]
    assert [r.distance for r in clustering.cluster_vectors(few).collect()] == [0, 0, 0]
    none = few.limit(0)
    assert not search.top_matches(none, few).count() and not search.top_matches(few, none).count()
    assert not clustering.cluster_vectors(none).count()


def test_queries_in_several_blocks(monkeypatch, vectors):
    queries = vectors.where("vec_id % 20 = 0")
    whole = sorted(map(tuple, search.top_matches(queries, vectors).collect()))
    monkeypatch.setattr(search, "QUERIES", 5)
    assert sorted(map(tuple, search.top_matches(queries, vectors).collect())) == whole
