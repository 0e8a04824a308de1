"""Labelling view activity by whether a payment followed, per month.

Positives are distinct payment times with at least one distinct view of the same user and shop
in the day before; negatives are view rows of pairs that never paid that month. Payments with no
recent view, and out-of-window views of paying pairs, belong to neither class. Note that every
negative has view_times = 1, so a higher value reveals a positive.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.times import LABEL_PERIODS, ONE_DAY, noon_as_midnight
from shoplytics.operators import attribution as attr
from shoplytics.operators.events import in_periods, valid
from shoplytics.operators.sampling import hash_sample
from shoplytics.plans.common import Inputs, run_dir, written
from shoplytics.sources.textio import joined_line, write_lines

NEGATIVE_FRACTION = 0.14
NEGATIVE_SEED = 20160701
EXAMPLE_COLUMNS = ["period", "label", "user_id", "shop_id", "view_times"]


def pay_view_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every view with each payment of its user and shop in the same month; unmatched views kept."""
    inp = Inputs(spark, tables)
    return attr.pair_events(inp.periodic("user_pay"), inp.periodic("user_view"))


def attributed_views(spark: SparkSession, tables: str, lookback: timedelta = ONE_DAY) -> DataFrame:
    """Each payment time with every distinct view of its user and shop in the preceding day."""
    inp = Inputs(spark, tables)
    return attr.attribute_views(inp.periodic("user_pay"), inp.periodic("user_view"), lookback)


def views_before_payment(spark: SparkSession, tables: str,
                         lookback: timedelta = ONE_DAY) -> DataFrame:
    """Distinct view count in the look-back of each payment time, for payments that have one."""
    inp = Inputs(spark, tables)
    return attr.views_before_payment(inp.periodic("user_pay"), inp.periodic("user_view"), lookback)


def unconverted_views(spark: SparkSession, tables: str) -> DataFrame:
    """View rows of user/shop pairs with no valid payment in the same month."""
    inp = Inputs(spark, tables)
    return attr.unconverted_views(inp.periodic("user_pay"), inp.periodic("user_view"))


def view_outcomes(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """What became of every view; matched and unmatched views are written to folders of their own."""
    inp = Inputs(spark, tables)
    outcomes = attr.view_outcomes(inp.periodic("user_pay"), inp.periodic("user_view"))
    columns = ["period", "user_id", "shop_id", "view_time", "matched", "next_pay_time"]
    return written(spark, outcomes, run_dir(spark, "view_outcomes", out), ["matched"]).select(*columns)


def sample_negatives(candidates: DataFrame, fraction: float = NEGATIVE_FRACTION,
                     seed: int = NEGATIVE_SEED) -> DataFrame:
    """Each unconverted view row kept with probability `fraction`, repeatably."""
    return hash_sample(candidates, fraction, seed,
                       ["period", "user_id", "shop_id", "view_time"])


def negative_sample(spark: SparkSession, tables: str, fraction: float = NEGATIVE_FRACTION,
                    seed: int = NEGATIVE_SEED) -> DataFrame:
    """About 14% of unconverted views, as negative examples with one view each."""
    inp = Inputs(spark, tables)
    cand = attr.unconverted_views(inp.periodic("user_pay"), inp.periodic("user_view"))
    return sample_negatives(cand, fraction, seed).select(
        "period", F.lit(0).alias("label"), "user_id", "shop_id",
        F.lit(1).cast("long").alias("view_times"), "view_time")


def all_examples(inp: Inputs, lookback: timedelta = ONE_DAY) -> DataFrame:
    """Positives and every negative of the train and test months."""
    return attr.label_examples(inp.label_pay(), inp.label_view(), lookback)


def sampled_examples(inp: Inputs, fraction: float = NEGATIVE_FRACTION,
                     seed: int = NEGATIVE_SEED, lookback: timedelta = ONE_DAY) -> DataFrame:
    """Every positive and a repeatable `fraction` of negatives, train and test months."""
    pay, view = inp.label_pay(), inp.label_view()
    negatives = sample_negatives(attr.unconverted_views(pay, view), fraction, seed)
    return attr.label_examples(pay, view, lookback, negatives=negatives)


def _write_examples(spark, df: DataFrame, job: str, out: str | None) -> DataFrame:
    return written(spark, df, run_dir(spark, job, out), partition_by=["period"]).select(
        *EXAMPLE_COLUMNS)


def label_examples_all(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """All labelled examples of the train and test months, written per period."""
    return _write_examples(spark, all_examples(Inputs(spark, tables)), "label_examples_all", out)


def label_examples(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every positive and about 14% of negatives, written per period."""
    return _write_examples(spark, sampled_examples(Inputs(spark, tables)), "label_examples", out)


def label_examples_ref_clock(spark: SparkSession, tables: str) -> DataFrame:
    """All examples with times read on a 12-hour clock: every 12:xx taken as 00:xx of the same day."""
    inp = Inputs(spark, tables)

    def shifted(name):
        v = valid(inp.table(name)).withColumn("event_time", noon_as_midnight("event_time"))
        return in_periods(v, periods=inp.periods, names=LABEL_PERIODS)

    return attr.label_examples(shifted("user_pay"), shifted("user_view")).select(*EXAMPLE_COLUMNS)


def examples_text_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """All examples as `label,user_id,shop_id,view_times` lines, one text folder per period."""
    ex = all_examples(Inputs(spark, tables))
    lines = ex.select("period", joined_line(["label", "user_id", "shop_id", "view_times"])
                      .alias("line"))
    path = write_lines(lines, run_dir(spark, "examples_text_export", out), "line", ["period"])
    # Without any example there is no period folder to read the column from.
    found = spark.read.text(path)
    period = F.col("period") if "period" in found.columns else F.lit(None).cast("string")
    return found.select(period.alias("period"), F.col("value").alias("line"))


def shop_conversion(spark: SparkSession, tables: str, lookback: timedelta = ONE_DAY) -> DataFrame:
    """Per shop and month: payments, views, converted payments and unconverted views."""
    inp = Inputs(spark, tables)
    pay, view = inp.periodic("user_pay"), inp.periodic("user_view")
    keys = ["period", "shop_id"]
    pays = pay.groupBy(*keys).agg(F.count("*").alias("payments"))
    views = view.groupBy(*keys).agg(F.count("*").alias("views"))
    converted = (attr.attribute_views(pay, view, lookback)
                 .select("period", "shop_id", "user_id", "pay_time").distinct()
                 .groupBy(*keys).agg(F.count("*").alias("converted_payments")))
    unconv = (attr.unconverted_views(pay, view)
              .groupBy(*keys).agg(F.count("*").alias("unconverted_views")))
    out = pays.join(views, keys, "full").join(converted, keys, "left").join(unconv, keys, "left")
    return out.select(*keys, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                               ("payments", "views", "converted_payments", "unconverted_views")])
