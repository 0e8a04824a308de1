"""Linking page views to the payments that follow them.

A view at v attributes to a payment at p of the same user, shop and period when
p - lookback < v <= p. This is a range join; it is planned as an equi-join on
(period, user_id, shop_id, bucket), where a bucket is one look-back long: a view lies in its own
bucket and a payment is offered to its own and the previous one, which are the only buckets a
matching view can be in. Hot user/shop pairs are thus split by time, and each join group holds
at most two look-backs of one pair's events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.times import ONE_DAY, interval, seconds_since_epoch
from shoplytics.operators.spread import spread

KEYS = ["period", "user_id", "shop_id"]


def _bucket(ts_col: str, span: timedelta):
    return F.floor(seconds_since_epoch(ts_col) / int(span.total_seconds()))


def pair_events(pay: DataFrame, view: DataFrame) -> DataFrame:
    """Every view with each payment of its user, shop and period; unmatched views get a null pay_time.

    Repeated rows pair separately, as in a right outer join of payments to views.
    """
    p = pay.select(*KEYS, F.col("event_time").alias("pay_time"))
    v = view.select(*KEYS, F.col("event_time").alias("view_time"))
    return v.join(p, KEYS, "left").select(*KEYS, "view_time", "pay_time")


def view_outcomes(pay: DataFrame, view: DataFrame) -> DataFrame:
    """Every view row with `matched`, whether its user paid at its shop in the period at all, and
    `next_pay_time`, the first such payment in the same second or later.

    Views and payments are read in one line from the latest to the earliest, so a pair with very many
    of both costs no more than its rows.
    """
    pays = pay.select(*KEYS, "event_time").distinct().select(
        *KEYS, "event_time", F.col("event_time").alias("pay_time"))
    line = view.select(*KEYS, "event_time", F.lit(None).cast("timestamp_ntz").alias("pay_time")).unionByName(pays)
    backwards = Window.partitionBy(*KEYS).orderBy(F.desc("event_time"), F.desc_nulls_last("pay_time"))
    found = line.select(
        *KEYS, "event_time", "pay_time",
        F.count("pay_time").over(Window.partitionBy(*KEYS)).alias("_paid"),
        F.last("pay_time", ignorenulls=True).over(
            backwards.rowsBetween(Window.unboundedPreceding, 0)).alias("next_pay_time"))
    return found.where(F.col("pay_time").isNull()).select(
        *KEYS, F.col("event_time").alias("view_time"), (F.col("_paid") > 0).alias("matched"), "next_pay_time")


def _without_copies(events: DataFrame, cols: list[str]) -> DataFrame:
    """One row for each value of `cols`, sorted by them inside every partition."""
    copy = F.row_number().over(Window.partitionBy(*cols).orderBy(cols[-1]))
    return events.withColumn("_copy", copy).where(F.col("_copy") == 1).drop("_copy")


def attribute_views(pay: DataFrame, view: DataFrame,
                    lookback: timedelta = ONE_DAY) -> DataFrame:
    """Distinct (period, user_id, shop_id, pay_time, view_time) with pay_time - lookback < view_time <= pay_time.

    Both sides are hash-partitioned once on the join key (period, user, shop, bucket). Copies are dropped
    in the order that the join sorts by, so a task holds each side once and no table of seen rows.
    """
    join_keys = KEYS + ["bucket"]
    pays = (pay.select(*KEYS, F.col("event_time").alias("pay_time"))
            .withColumn("_b", _bucket("pay_time", lookback))
            .withColumn("bucket", F.explode(F.array(F.col("_b") - 1, F.col("_b")))).drop("_b")
            .transform(spread, *join_keys).transform(_without_copies, [*join_keys, "pay_time"]))
    views = (view.select(*KEYS, F.col("event_time").alias("view_time"))
             .withColumn("bucket", _bucket("view_time", lookback))
             .transform(spread, *join_keys).transform(_without_copies, [*join_keys, "view_time"]))
    cond = ((views.view_time > pays.pay_time - interval(lookback))
            & (views.view_time <= pays.pay_time))
    joined = pays.alias("p").join(
        views.alias("v"),
        [F.col(f"p.{k}") == F.col(f"v.{k}") for k in join_keys] + [cond],
        "inner")
    return joined.select(*[F.col(f"p.{k}").alias(k) for k in KEYS],
                         F.col("p.pay_time"), F.col("v.view_time"))


def views_before_payment(pay: DataFrame, view: DataFrame,
                         lookback: timedelta = ONE_DAY) -> DataFrame:
    """Positive examples: per payment time, the number of distinct view times in its look-back."""
    return (attribute_views(pay, view, lookback)
            .groupBy(*KEYS, "pay_time").agg(F.count("*").alias("view_times")))


def unconverted_views(pay: DataFrame, view: DataFrame) -> DataFrame:
    """Candidate negatives: view rows (repeats kept) of pairs with no payment in the period.

    Both sides are dealt over all tasks, as they take far more room sorted than exchanged.
    """
    paid = pay.select(*KEYS).transform(spread, *KEYS)
    return (view.select(*KEYS, F.col("event_time").alias("view_time")).transform(spread, *KEYS)
            .join(paid, KEYS, "left_anti"))


def label_examples(pay: DataFrame, view: DataFrame, lookback: timedelta = ONE_DAY,
                   negatives: DataFrame | None = None) -> DataFrame:
    """period, label, user_id, shop_id, view_times: positives with label 1, negatives with 0 and 1 view.

    `negatives` replaces the full set of unconverted views, e.g. by a sample of it.
    """
    pos = views_before_payment(pay, view, lookback).select(
        "period", F.lit(1).alias("label"), "user_id", "shop_id", "view_times")
    neg = negatives if negatives is not None else unconverted_views(pay, view)
    neg = neg.select("period", F.lit(0).alias("label"), "user_id", "shop_id",
                     F.lit(1).cast("long").alias("view_times"))
    return pos.unionByName(neg)


def event_time_bounds(pay: DataFrame, span: timedelta = ONE_DAY) -> DataFrame:
    """Per distinct payment time: the instants `span` before and after it."""
    d = pay.select("user_id", "shop_id", F.col("event_time").alias("pay_time")).dropDuplicates()
    return d.select("user_id", "shop_id", "pay_time",
                    (F.col("pay_time") - interval(span)).alias("window_start"),
                    (F.col("pay_time") + interval(span)).alias("window_end"))
