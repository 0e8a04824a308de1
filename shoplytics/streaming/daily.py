"""Per shop and event day, payments and buyers counted as payments stream in.

A row counts only when it landed at most 48 hours after the end of its event day. Counted rows
are kept once per (user, shop, event time); a day is emitted once every row that may still
count for it has had the chance to land, judged by the latest arrival time seen.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.times import parse_event_time
from shoplytics.operators.spread import spread
from shoplytics.session import new_run_dir
from shoplytics.streaming.common import append_new, read_stream, run_until_caught_up

ALLOWANCE = timedelta(hours=48)
DAY_KEYS = ["shop_id", "event_date"]
ROW_KEYS = ["shop_id", "event_date", "user_id", "event_time"]


def _day_close(date_col, allowance: timedelta):
    end = F.date_add(date_col, 1).cast("timestamp_ntz")
    return end + F.expr(f"INTERVAL {int(allowance.total_seconds())} SECONDS")


def _counted(rows: DataFrame) -> DataFrame:
    """Payments and buyers of each shop and day; rows meet by user first, so both are counted in one pass."""
    times = (spread(rows.select(*ROW_KEYS), *DAY_KEYS, "user_id").distinct()
             .groupBy(*DAY_KEYS, "user_id").agg(F.count("event_time").alias("times")))
    return times.groupBy(*DAY_KEYS).agg(
        F.sum(F.when(F.col("user_id").isNotNull(), F.col("times")).otherwise(0)).alias("payments"),
        F.count("user_id").alias("buyers"))


def _watermark(spark: SparkSession, out: str):
    """The latest arrival seen, or None."""
    return spark.read.parquet(f"{out}/progress").select(F.max("landed_at")).first()[0]


def daily_payment_batches(pay: DataFrame, out: str, checkpoint: str,
                          allowance: timedelta = ALLOWANCE) -> None:
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        typed = (df.withColumn("event_time", parse_event_time("time_stamp"))
                 .where(F.col("event_time").isNotNull())
                 .withColumn("event_date", F.to_date("event_time")))
        counted = typed.where(F.col("landed_at") <= _day_close(F.col("event_date"), allowance))
        append_new(counted.select(*ROW_KEYS).distinct(), f"{out}/rows", ROW_KEYS)
        progress = df.agg(F.max("landed_at").alias("landed_at")).withColumn(
            "batch_id", F.lit(batch_id).cast("long")).withColumn("run", F.lit(checkpoint))
        append_new(progress.where(F.col("landed_at").isNotNull()), f"{out}/progress", ["run", "batch_id"])
        watermark = _watermark(spark, out)
        if watermark is not None:
            closed = _day_close(F.col("event_date"), allowance) < F.lit(watermark)
            append_new(_counted(spark.read.parquet(f"{out}/rows").where(closed)), f"{out}/daily", DAY_KEYS)

    run_until_caught_up(pay, batch, checkpoint)


def stream_shop_daily_payments(spark: SparkSession, tables: str, out: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Daily counts of all payments landed so far; only closed days are final and kept in the table."""
    out = out or new_run_dir(spark, "stream_shop_daily_payments")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    daily_payment_batches(read_stream(spark, tables, "user_pay"), out, checkpoint)
    closed = spark.read.parquet(f"{out}/daily")
    still_open = _day_close(F.col("event_date"), ALLOWANCE) >= F.lit(_watermark(spark, out))
    so_far = _counted(spark.read.parquet(f"{out}/rows").where(still_open))
    return closed.unionByName(so_far.join(closed.select(*DAY_KEYS), DAY_KEYS, "left_anti"))
