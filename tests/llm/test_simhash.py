"""Near copies by fingerprint agree with comparing every pair."""

import numpy as np
import pytest
import xxhash

from shoplytics.llm import simhash
from shoplytics.llm.components import components


def brute_components(points, reach):
    label = {int(p): int(p) for p in points}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if (a ^ b).bit_count() <= reach and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def clustered_points(n, seed):
    """Random points with close and very close ones around some of them."""
    rng = np.random.default_rng(seed)
    points = list(rng.integers(0, 1 << 63, n, dtype=np.uint64))
    for _ in range(n):
        points.append(points[rng.integers(len(points))] ^ np.uint64(1 << int(rng.integers(64))))
    return np.unique(np.array(points, np.uint64))


def test_fingerprint_counts_every_shingle():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c a", b"c a b", b"a b c")]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 2)
    assert simhash.simhash("A b\tc a\x0b b  C ") == want
    assert simhash.simhash("É b") == xxhash.xxh64_intdigest("É b".encode(), 42)
    assert simhash.simhash(" \n") == 0


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_POINTS", 40)
    monkeypatch.setattr(simhash, "LEAF_POINTS", 8)
    points = clustered_points(200, 3)
    df = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    found = {r.node: r.component for r in components(simhash.linked_points(df, 2)).collect()}
    want = brute_components(points, 2)
    groups, again = {}, {}
    for p in points:
        groups.setdefault(want[int(p)], set()).add(int(p))
        again.setdefault(found.get(int(p.view(np.int64)), int(p.view(np.int64))), set()).add(int(p))
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, again.values()))


@pytest.mark.parametrize("dense", [False, True])
def test_no_shard_exceeds_the_limit(spark, monkeypatch, dense):
    monkeypatch.setattr(simhash, "SHARD_LIMIT", 300)
    monkeypatch.setattr(simhash, "MAX_DEPTH", 1)
    monkeypatch.setattr(simhash, "SHARD_POINTS", 40)
    if dense:
        # All within three bits of one value, so that no distance parts them well.
        bits = np.random.default_rng(5).integers(0, 64, (700, 3)).astype(np.uint64)
        points = np.unique(np.bitwise_xor.reduce(np.uint64(1) << bits, axis=1))
    else:
        points = clustered_points(500, 4)
    df = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    whole = df.selectExpr("1L AS shard", "fingerprint", "true AS home")
    sizes = simhash.bounded_shards(whole, 2).groupBy("shard", "cell").count().collect()
    assert len(sizes) > 1 and max(r["count"] for r in sizes) <= 300
    found = {r.node: r.component for r in components(simhash.linked_points(df, 2)).collect()}
    want, met = brute_components(points, 2), {}
    for p in points:
        signed = int(p.view(np.int64))
        met.setdefault(want[int(p)], set()).add(found.get(signed, signed))
    assert all(len(m) == 1 for m in met.values())
    assert len(set.union(*met.values())) == len(met)


def test_near_copies_of_odd_rows(spark):
    # Made-up texts: copies, an edited copy, nulls and an extra column.
    text = " ".join(f"word{i % 97}x{i}" for i in range(3000))
    rows = [(5, text, 1), (3, text, 2), (3, text, 2), (9, text + " end", 3), (7, None, 4), (8, "", 5),
            (11, "other words entirely", 6), (None, text, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = {(r.doc_id, r.component_id) for r in simhash.near_copies(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 3), (7, 7), (8, 7), (11, 11), (None, 3)}
    assert simhash.near_copies(docs).count() == len(rows)
    assert simhash.near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("links, want", [
    ([(1, 2), (2, 3), (3, 4), (4, 5), (9, 8), (7, 7), (None, 1)], {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 8: 8, 9: 8, 7: 7}),
    ([(i, i + 1) for i in range(60)], {i: 0 for i in range(61)}),
    ([], {})])
def test_components(spark, links, want):
    df = spark.createDataFrame(links, "a long, b long")
    assert {r.node: r.component for r in components(df).collect()} == want
