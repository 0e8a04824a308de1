"""Positive examples found as views and payments stream in.

Rows landing more than 48 hours after their event are ignored. A payment time's count is final
once views and payments have both arrived from more than 48 hours past it: every view that counts
(at or before the payment) has landed by then. Each positive is then emitted once, never revised.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.times import ONE_DAY, interval, parse_event_time
from shoplytics.operators.attribution import views_before_payment
from shoplytics.operators.events import in_periods
from shoplytics.session import new_run_dir
from shoplytics.streaming.common import append_new, read_stream, read_table, run_until_caught_up

LATENESS = timedelta(hours=48)
KEYS = ["period", "user_id", "shop_id", "event_time"]
POSITIVE_KEYS = ["period", "user_id", "shop_id", "pay_time"]


def _watermark(spark: SparkSession, out: str):
    """How far both views and payments have landed, or None until both have begun.

    They land at their own pace: the one further behind decides what is closed.
    """
    progress = read_table(spark, f"{out}/progress")
    if progress is None:
        return None
    seen = progress.groupBy("source").agg(F.max("landed_at").alias("landed_at"))
    sources, watermark = seen.agg(F.count("*"), F.min("landed_at")).first()
    return watermark if sources == 2 else None


def _new_positives(spark: SparkSession, out: str, watermark, lateness: timedelta,
                   lookback: timedelta) -> DataFrame:
    """Positives not yet emitted, of payments closed by `watermark`."""
    pay = spark.read.parquet(f"{out}/pay").where(F.col("event_time") + interval(lateness) < F.lit(watermark))
    emitted = read_table(spark, f"{out}/positives")
    if emitted is not None:
        pay = pay.join(emitted.select(*POSITIVE_KEYS).withColumnRenamed("pay_time", "event_time"),
                       KEYS, "left_anti")
    return views_before_payment(pay, spark.read.parquet(f"{out}/view"), lookback)


def _open_positives(spark: SparkSession, out: str, watermark, lateness: timedelta,
                    lookback: timedelta) -> DataFrame:
    """Positives so far of payments that `watermark` has not closed, or of all without one."""
    pay, view = spark.read.parquet(f"{out}/pay"), spark.read.parquet(f"{out}/view")
    if watermark is not None:
        opened = F.lit(watermark) - interval(lateness)
        pay = pay.where(F.col("event_time") >= opened)
        view = view.where(F.col("event_time") > opened - interval(lookback))
    return views_before_payment(pay, view, lookback)


def positive_batches(events: DataFrame, out: str, checkpoint: str,
                     lateness: timedelta = LATENESS, lookback: timedelta = ONE_DAY) -> None:
    """`events` carries a `source` column, 'pay' or 'view', beside the raw event columns."""

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        typed = (df.withColumn("event_time", parse_event_time("time_stamp"))
                 .where(F.col("event_time").isNotNull())
                 .where(F.col("landed_at") <= F.col("event_time") + interval(lateness)))
        tagged = in_periods(typed)
        for source in ("pay", "view"):
            rows = tagged.where(F.col("source") == source).select(*KEYS).distinct()
            append_new(rows, f"{out}/{source}", KEYS)
        progress = df.groupBy("source").agg(F.max("landed_at").alias("landed_at")).withColumn(
            "batch_id", F.lit(batch_id).cast("long")).withColumn("run", F.lit(checkpoint))
        append_new(progress.where(F.col("landed_at").isNotNull()), f"{out}/progress", ["run", "batch_id", "source"])
        watermark = _watermark(spark, out)
        if watermark is not None:
            append_new(_new_positives(spark, out, watermark, lateness, lookback), f"{out}/positives", POSITIVE_KEYS)

    run_until_caught_up(events, batch, checkpoint)


def stream_views_before_payment(spark: SparkSession, tables: str, out: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Positives of everything landed so far; only those of closed payments are final and kept."""
    out = out or new_run_dir(spark, "stream_views_before_payment")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    pay = read_stream(spark, tables, "user_pay").withColumn("source", F.lit("pay"))
    view = read_stream(spark, tables, "user_view").withColumn("source", F.lit("view"))
    positive_batches(pay.unionByName(view), out, checkpoint)
    so_far = _open_positives(spark, out, _watermark(spark, out), LATENESS, ONE_DAY)
    kept = read_table(spark, f"{out}/positives")
    return so_far if kept is None else kept.unionByName(so_far)
