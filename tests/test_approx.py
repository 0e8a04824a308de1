"""One-pass estimates stay within their stated error of the exact answers."""

import numpy as np
from pyspark.sql import functions as F

from shoplytics.plans import reports
from shoplytics.plans.common import Inputs


def test_distinct_buyers_within_5_percent(spark, sf001):
    pay = Inputs(spark, sf001).pay
    exact = {r["shop_id"]: (r["p"], r["b"]) for r in pay.groupBy("shop_id").agg(
        F.count("*").alias("p"), F.countDistinct("user_id").alias("b")).collect()}
    for r in reports.approx_distinct_buyers_per_shop(spark, sf001).collect():
        p, b = exact[r["shop_id"]]
        assert r["payments"] == p
        assert abs(r["approx_buyers"] - b) <= 0.05 * b


def test_quantile_ranks(spark, sf001):
    counts = np.sort(np.array([r[0] for r in Inputs(spark, sf001).pay.groupBy("user_id")
                               .count().select("count").collect()]))
    n = len(counts)
    for r in reports.approx_user_pay_quantiles(spark, sf001).collect():
        assert r["users"] == n
        lo = np.searchsorted(counts, r["value"], side="left") + 1
        hi = np.searchsorted(counts, r["value"], side="right")
        q = r["quantile"]
        assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def test_heavy_hitters(spark, sf001):
    pay = Inputs(spark, sf001).pay
    total = pay.count()
    share = {r["shop_id"]: r["count"] / total for r in pay.groupBy("shop_id").count().collect()}
    got = {r["shop_id"]: r["share"] for r in reports.approx_top_shops(spark, sf001).collect()}
    assert {s for s, v in share.items() if v >= 0.01} <= set(got)
    for s, v in got.items():
        assert share[s] >= 0.009 and abs(v - share[s]) <= 0.1 * share[s]


def test_distinct_users_per_period(spark, sf001):
    inp = Inputs(spark, sf001)
    est = {r["period"]: r for r in reports.approx_distinct_users_per_period(spark, sf001).collect()}
    for name, col in (("user_pay", "payers"), ("user_view", "viewers")):
        exact = {r["period"]: r["n"] for r in inp.periodic(name).groupBy("period")
                 .agg(F.countDistinct("user_id").alias("n")).collect()}
        for p, n in exact.items():
            assert abs(est[p][col] - n) <= 0.02 * n
