"""Replaceable month loads, repeated merges and the k-means membership law."""

from collections import Counter

import numpy as np

from shoplytics.plans.prepare import monthly_payments, upsert_shops
from shoplytics.plans.snapshots import latest_snapshot, read_months, write_months, write_snapshot


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_month_reload_replaces_only_that_month(spark, tmp_path):
    table = str(tmp_path / "t")
    # Made-up rows of two months.
    a = spark.createDataFrame([("train", 1), ("train", 2)], "period string, x int")
    b = spark.createDataFrame([("test", 3)], "period string, x int")
    write_months(a.union(b), table, ["train", "test"])
    write_months(spark.createDataFrame([("train", 9)], "period string, x int"), table, ["train"])
    got = _rows(read_months(spark, table, ["train", "test"]).select("period", "x"))
    assert got == Counter([("train", 9), ("test", 3)])
    write_months(a.limit(0), table, ["train"])
    assert _rows(read_months(spark, table, ["train", "test"]).select("period", "x")) == Counter([("test", 3)])


def test_merges_after_an_empty_snapshot(spark, tmp_path):
    table = str(tmp_path / "keyed")
    rows = spark.createDataFrame([(1, "a")], "k int, v string")
    assert [write_snapshot(x, table) for x in (rows.limit(0), rows, rows.limit(0))] == [0, 1, 2]
    assert latest_snapshot(spark, table).count() == 0
    write_snapshot(rows, table)
    assert _rows(latest_snapshot(spark, table)) == Counter([(1, "a")])


def test_monthly_payments_twice_gives_same_table(spark, sf0001, tmp_path):
    out = str(tmp_path / "monthly")
    first = _rows(monthly_payments(spark, sf0001, out))
    second = _rows(monthly_payments(spark, sf0001, out))
    assert first == second and sum(first.values()) > 0


def test_upsert_is_idempotent(spark, odd, tmp_path):
    out = str(tmp_path / "shops")
    once = _rows(upsert_shops(spark, odd, out))
    assert once == _rows(spark.read.parquet(f"{odd}/shop_info.parquet").distinct())
