"""Sampling and positions are repeatable and do not depend on partitioning."""

import math
from collections import Counter

from pyspark.sql import functions as F

from shoplytics.operators.interactions import interaction_map
from shoplytics.operators.sampling import (every_nth, hash_sample, hash_split, with_occurrence,
                                           with_position)
from shoplytics.plans.features import holdout_split
from shoplytics.plans.labelling import negative_sample, unconverted_views


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_every_nth_on_any_partitioning(spark):
    base = spark.range(1, 201).withColumnRenamed("id", "k")
    for parts in (1, 3, 7):
        got = every_nth(base.repartition(parts), 59, [F.col("k")]).select("position", "k")
        assert sorted(tuple(r) for r in got.collect()) == [(59, 59), (118, 118), (177, 177)]


def test_positions_cover_every_row_once_with_payload_columns(spark):
    n = 400_000
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), F.uuid().alias("payload"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = with_position(df, [F.col("k")]).agg(
            F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position"),
            F.sum(F.abs(F.col("position") - F.col("k") - 1))).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (n, n, 1, n, 0)


def test_with_occurrence_keeps_the_multiset(spark):
    # Made-up rows with repeats, including a group larger than one chunk.
    rows = [(1, "a")] * 25 + [(2, "b")] * 3 + [(3, None)]
    df = spark.createDataFrame(rows, "x int, y string")
    out = with_occurrence(df, chunk=4)
    assert _rows(out.drop("occurrence")) == _rows(df)
    per = {}
    for r in out.collect():
        per.setdefault((r["x"], r["y"]), []).append(r["occurrence"])
    assert sorted(per[(1, "a")]) == list(range(1, 26))


def test_hash_sample_ignores_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 700).alias("k"))
    a = _rows(hash_sample(df.repartition(1), 0.3, 7))
    b = _rows(hash_sample(df.repartition(9), 0.3, 7))
    assert a == b
    n = sum(a.values())
    assert abs(n - 1500) <= 4 * math.sqrt(5000 * 0.3 * 0.7)


def test_hash_split_parts_cover_the_rows(spark):
    df = spark.range(0, 3000).select((F.col("id") % 37).alias("k"))
    a, b = hash_split(df, [0.9, 0.1], 11)
    assert _rows(a) + _rows(b) == _rows(df)


def test_user_shop_map_sums_across_partitions(spark):
    pay = spark.createDataFrame([(1, 7), (1, 7)], "user_id long, shop_id long").repartition(2)
    assert interaction_map(pay).collect()[0]["shops"] == {7: 2}


def test_negative_sample_bounds(spark, sf001):
    cand = unconverted_views(spark, sf001)
    kept = negative_sample(spark, sf001)
    n = {r["period"]: r["count"] for r in cand.groupBy("period").count().collect()}
    k = {r["period"]: r["count"] for r in kept.groupBy("period").count().collect()}
    for p, total in n.items():
        assert abs(k.get(p, 0) - 0.14 * total) <= 4 * math.sqrt(0.1204 * total)
    assert not (_rows(kept.drop("label", "view_times")) - _rows(cand))


def test_holdout_bounds(spark, sf001):
    held = holdout_split(spark, sf001)
    from shoplytics.plans.common import Inputs
    from shoplytics.plans.features import all_feature_rows
    test_rows = all_feature_rows(Inputs(spark, sf001)).where("period = 'test'")
    total = test_rows.count()
    assert abs(held.count() - 0.1 * total) <= 4 * math.sqrt(0.09 * total)
    assert not (_rows(held) - _rows(test_rows))
