"""One-pass estimates with bounded error: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_buyers_per_shop(pay: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per shop: exact payment rows and a HyperLogLog++ estimate of distinct buyers."""
    return pay.groupBy("shop_id").agg(
        F.count("*").alias("payments"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_buyers"))


def per_user_count_quantiles(pay: DataFrame, quantiles=(0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Quantiles of payments per user, rank error at most 1/accuracy, beside the exact user count."""
    per_user = pay.groupBy("user_id").agg(F.count("*").alias("n"))
    summary = per_user.agg(
        F.percentile_approx("n", list(quantiles), accuracy).alias("values"),
        F.count("*").alias("users"))
    return summary.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"),
                              F.col("values").alias("value"))),
        "users").select("quantile", F.col("value").cast("long").alias("value"), "users")


def heavy_hitters(pay: DataFrame, key: str = "shop_id", min_share: float = 0.01) -> DataFrame:
    """Keys holding at least `min_share` of all rows, with their share.

    Counts are combined map-side, so each task ships one row per key it saw; the total is a
    scalar subquery over the same aggregate.
    """
    counts = pay.groupBy(key).agg(F.count("*").alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return (counts.select(key, (F.col("n") / total).alias("share"))
            .where(F.col("share") >= min_share))


def distinct_users_per_period(pay: DataFrame, view: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per period: estimated distinct payers and viewers (inputs carry a `period` column)."""
    tagged = (pay.select("period", "user_id", F.lit("pay").alias("src"))
              .unionByName(view.select("period", "user_id", F.lit("view").alias("src"))))
    return tagged.groupBy("period").agg(
        F.approx_count_distinct(F.when(F.col("src") == "pay", F.col("user_id")), rsd)
        .cast("double").alias("payers"),
        F.approx_count_distinct(F.when(F.col("src") == "view", F.col("user_id")), rsd)
        .cast("double").alias("viewers"))
