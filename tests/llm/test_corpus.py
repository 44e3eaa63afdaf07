"""Operators that compare documents with each other, against brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

import corpus_pipeline
from shopsignal.llm import contamination, near_duplicates, repeats


def _rows(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark, small_dir):
    sets = {k: _shingles(t) for k, t in _rows(spark, small_dir).items()}
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    out = near_duplicates.run_near_duplicates(spark, small_dir).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == {
        k: (len(s), group[k], group[k] == k) for k, s in sets.items()
    }


def test_groups_larger_than_a_block(spark, monkeypatch):
    base = [f"w{k}" for k in range(60)]
    texts = [" ".join([*base[:50], f"x{k}", *base[51:]]) for k in range(12)] + [" ".join(f"y{k}" for k in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    out = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert out == {k: 0 for k in range(12)} | {12: 12}


def test_repeats_match_all_windows(spark, small_dir):
    seen, want = set(), {}
    for doc_id, text in sorted(_rows(spark, small_dir).items()):
        data = text.encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, w in enumerate(windows):
            if w in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(x for x, g in zip(data, gone) if not g)
        want[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    out = repeats.run_repeats(spark, small_dir).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in out} == want


def test_leaks_verbatim_and_reworded(spark, small_dir):
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    wanted = {(d, r.item_id) for d, t in _rows(spark, small_dir).items() for r in items.collect() if r.text in t}
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    item = max(items.collect(), key=lambda r: len(r.text))
    words = item.text.split()
    reworded = " ".join(w for k, w in enumerate(words) if k % 9 != 4)
    docs = docs.unionByName(spark.createDataFrame([(10_000, reworded), (10_001, None), (10_002, "")], docs.schema))
    found = {(r.doc_id, r.item_id) for r in contamination.find_leaks(docs, items).collect()}
    assert wanted | {(10_000, item.item_id)} <= found
    assert len(found - wanted) <= 3


def test_leaks_in_words_of_few_documents(spark):
    """Made-up texts: one in its own vocabulary among many that share another."""
    rng = random.Random(5)
    usual = [f"w{k}" for k in range(300)]
    texts = [" ".join(rng.choices(usual, k=60)) for _ in range(1500)]
    rare = [f"q{k}z" for k in range(40)]
    docs = spark.createDataFrame([*enumerate(texts), (5000, " ".join(rare))], "doc_id long, text string")
    space = contamination.fit_latent_space(docs)
    words = next(contamination._words(pa.array([" ".join(rare)])))[2]
    assert np.abs(space.vectors[contamination._bucket(words)]).max(1).min() > 0
    items = spark.createDataFrame([(1, " ".join(rare[8:28]))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contamination.find_leaks(docs, items, space).collect()] == [(5000, 1)]


def test_short_reworded_items_at_every_offset(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    space = contamination.fit_latent_space(docs)
    short = sorted((r for r in items.collect() if len(r.text.split()) >= 15), key=lambda r: len(r.text.split()))[:8]
    rows, wanted = [], set()
    for n, item in enumerate(short):
        words = item.text.split()
        for offset in range(contamination.STRIDE):
            # Every third word is replaced by a made-up one.
            reworded = [f"x{k}y" if k % 3 == 1 else w for k, w in enumerate(words)]
            rows.append((100 * n + offset, " ".join([f"a{k}b" for k in range(24 + offset)] + reworded + [f"c{k}d" for k in range(30)])))
            wanted.add((100 * n + offset, item.item_id))
    found = contamination.find_leaks(spark.createDataFrame(rows, docs.schema), items, space)
    assert wanted <= {(r.doc_id, r.item_id) for r in found.collect()}


def test_items_of_few_words(spark, small_dir):
    """Made-up item whose words ordinary texts hold by chance."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    rows = [(10_000, "They ask: who is he? Nobody knows."), (10_001, "He who is old is wise, is he not?")]
    items = spark.createDataFrame([(1, "Who is he?")], "item_id long, text string")
    found = contamination.find_leaks(docs.unionByName(spark.createDataFrame(rows, docs.schema)), items)
    wanted = {d for d, t in _rows(spark, small_dir).items() if re.search(r"\bwho\W+is\W+he\b", t or "", re.IGNORECASE)}
    assert {r.doc_id for r in found.collect()} == wanted | {10_000}


def test_only_regions_with_enough_words_are_aligned():
    """Made-up words; a region is compared in sequence only if it holds enough of the item's words in any order."""
    rng = random.Random(3)
    item = np.array([rng.getrandbits(64) for _ in range(30)], np.uint64)
    wanted = contamination._Item.of(1, item, set(item[20:].tolist()))
    regions = []
    for kept in range(31):
        others = np.array([rng.getrandbits(64) for _ in range(60)], np.uint64)
        others[rng.sample(range(60), kept)] = item[sorted(rng.sample(range(30), kept))][:: rng.choice((1, -1))]
        regions.append(others)
    lows = np.arange(31) * 60
    numbers = np.zeros(1 << 16, np.int64)
    tried = wanted.possible(contamination._short(np.concatenate(regions)), lows, lows + 60, numbers)
    shared = [(len(set(item.tolist()) & set(r.tolist())), len(wanted.answer & set(r.tolist()))) for r in regions]
    assert tried.tolist() == [n >= 18 and answer >= 5 for n, answer in shared]
    assert all(t or wanted.match(r.tolist()) is None for t, r in zip(tried, regions))
    assert not numbers.any()


def test_sums_by_word_bucket():
    rng = np.random.default_rng(4)
    for words in (0, 1, 255, 3000):
        buckets, at = rng.integers(0, 1 + words // 4, words).astype(np.int32), rng.integers(0, 50, words)
        vectors = rng.integers(-9, 9, (50, 7)).astype(np.float32)
        total, wanted = np.ones((1000, 7)), np.ones((1000, 7))
        np.add.at(wanted, buckets, vectors[at])
        contamination._add_by_bucket(total, buckets, vectors, at)
        assert (total == wanted).all()


def test_odd_and_empty_tables(spark, odd_documents):
    n = odd_documents.count()
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(odd_documents).collect()}
    assert groups == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}
    assert repeats.remove_repeats(odd_documents).where("n_removed = 0").count() == n
    none = odd_documents.where("false")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    items = spark.createDataFrame([(1, None), (2, "")], "item_id long, text string")
    assert contamination.find_leaks(odd_documents, items).count() == 0
    assert contamination.find_leaks(none, items).count() == 0


def test_pipeline_keeps_clean_documents(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir).collect()
    kept = near_duplicates.run_near_duplicates(spark, small_dir).where("kept").count()
    assert 0.9 * kept <= len(out) <= kept and all(r.restored for r in out)


def test_stage_report_adds_up(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/documents.parquet").select("source", "text").collect()
    rows = corpus_pipeline.run_stage_report(spark, odd_dir).collect()
    for source in {r.source for r in table}:
        own = [r for r in rows if r.source == source]
        texts = [r.text or "" for r in table if r.source == source]
        assert sorted(r.stage_number for r in own) == [1, 2, 3, 4, 5]
        assert (sum(r.documents for r in own), sum(r.characters for r in own)) == (len(texts), sum(map(len, texts)))
        assert all((r.reason is None) == (r.stage == "kept" or r.documents == r.characters == 0) for r in own)
    # Secrets are cut out of documents that stay; copies are dropped with their whole text.
    gone = {name: [r for r in rows if r.stage == name] for name in ("near-duplicates", "secrets")}
    assert sum(r.documents for r in gone["secrets"]) == 0
    assert all(r.characters > 0 for r in gone["near-duplicates"] if r.documents)
    assert sum(r.documents for r in gone["near-duplicates"]) > 0


def test_pieces_with_repeated_windows():
    # Made-up bytes: the second and third piece share 50 bytes, the first only 49, and the last is too short for a window.
    common = bytes(range(50))
    parts = [common[1:] + b"a" * 3, b"b" + common, common + b"c", b"d" * 20]
    again = repeats.repeating_pieces(np.frombuffer(b"".join(parts), np.uint8), np.array([len(p) for p in parts]))
    assert again.tolist() == [False, True, True, False]
