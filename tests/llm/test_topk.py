"""The tree search finds the rows that comparing every vector finds."""

import numpy as np
from pyspark.sql import functions as F

from shoplytics.llm import topk


def brute(vectors, k):
    out = set()
    for q, a in vectors.items():
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items()
                            if i != q and len(a) == len(b))
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_nearest_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_VECTORS", 150)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 10)
    monkeypatch.setattr(topk, "SEED_VECTORS", 60)
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-9, 9, 6).tolist() for i in range(600)}
    vectors |= {600 + i: vectors[0] for i in range(90)} | {900: [1, 2], 901: [2, 1], 920: [3, 3], 940: [], 941: []}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    got = topk.nearest(df, F.col("vec_id") % 20 == 0, 10)
    assert {tuple(r) for r in got.collect()} == brute(vectors, 10)
    assert topk.nearest(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_queries_visit_only_regions_that_can_win(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_VECTORS", 50)
    monkeypatch.setattr(topk, "SEED_VECTORS", 100)
    searched = []
    answers = topk._answers
    monkeypatch.setattr(topk, "_answers", lambda rows, asked, k: searched.append((rows, asked)) or answers(rows, asked, k))
    rng = np.random.default_rng(2)
    middles = rng.integers(-900, 900, (16, 8))
    vectors = {i: (middles[i % 16] + rng.integers(-9, 9, 8)).tolist() for i in range(1, 1601)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    assert {tuple(r) for r in topk.nearest(df, F.col("vec_id") % 20 == 0, 10).collect()} == brute(vectors, 10)
    sizes = searched[0][0].groupBy("region").count()
    compared = sum(asked.join(sizes, "region").agg(F.sum("count")).first()[0] or 0 for _, asked in searched)
    assert compared < 0.4 * len(vectors) * 80


def test_quantized_components(spark):
    rows = [([0.5, -0.0001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(topk.quantized("v")).collect()] == [[512, -1], None, None, None, None, []]
