"""The user profile table kept current as history-month payments stream in.

Each micro-batch adds its payments to a keyed profile table that holds every user's count and price sum.
A user's row names the run and the batch that changed it last, so a batch that is repeated after a stop
adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.times import PERIOD_MONTHS, in_month, parse_event_time
from shoplytics.operators.shops import distinct_shops
from shoplytics.plans.snapshots import latest_snapshot, write_snapshot
from shoplytics.session import new_run_dir
from shoplytics.streaming.common import read_stream, run_until_caught_up


def profile_updates(pay: DataFrame, shops: DataFrame, month: str = PERIOD_MONTHS["history"]) -> DataFrame:
    """(user_id, pay_times, price_sum) of the month's payments at known shops."""
    price = distinct_shops(shops).select("shop_id", F.coalesce("per_pay", F.lit(0.0)).alias("p"))
    # Valid times begin with their month; asking for that first leaves fewer texts to parse.
    hist = (pay.where(F.trim("time_stamp").startswith(month))
            .withColumn("event_time", parse_event_time("time_stamp"))
            .where(in_month("event_time", month)))
    return (hist.join(price, "shop_id")
            .groupBy("user_id").agg(F.count("*").alias("pay_times"), F.sum("p").alias("price_sum")))


def add_profiles(current: DataFrame | None, updates: DataFrame, run: str, batch_id: int) -> DataFrame:
    """The profile table with a batch added to what `run` has counted; counts of earlier runs are replaced."""
    changes = updates.withColumns({"run": F.lit(run), "batch_id": F.lit(batch_id).cast("long")})
    if current is None:
        return changes
    # A user has at most one row in either table, and the later one holds the greater batch of a run.
    own = F.col("run") == run
    totals = current.unionByName(changes).groupBy("user_id", own.alias("own")).agg(
        F.struct(F.sum("pay_times").alias("pay_times"), F.sum("price_sum").alias("price_sum"),
                 F.max("run").alias("run"), F.max("batch_id").alias("batch_id")).alias("profile"))
    return totals.groupBy("user_id").agg(F.max_by("profile", "own").alias("profile")).select("user_id", "profile.*")


def upsert_profiles(pay: DataFrame, shops: DataFrame, table: str, checkpoint: str) -> None:
    """Merges the payments of each micro-batch into the profile table."""

    def batch(df: DataFrame, batch_id: int) -> None:
        current = latest_snapshot(df.sparkSession, table)
        if current is not None and not current.where(
                (F.col("run") == checkpoint) & (F.col("batch_id") >= batch_id)).isEmpty():
            return
        write_snapshot(add_profiles(current, profile_updates(df, shops), checkpoint, batch_id), table)

    run_until_caught_up(pay, batch, checkpoint)


def stream_user_profile_upsert(spark: SparkSession, tables: str, out: str | None = None,
        checkpoint: str | None = None) -> DataFrame:
    """The profile table after every landed payment has been merged."""
    out = out or new_run_dir(spark, "stream_user_profile_upsert")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    shops = spark.read.parquet(f"{tables.rstrip('/')}/shop_info.parquet")
    upsert_profiles(read_stream(spark, tables, "user_pay"), shops, f"{out}/profiles", checkpoint)
    return latest_snapshot(spark, f"{out}/profiles").select(
        "user_id", "pay_times", (F.col("price_sum") / F.col("pay_times")).alias("avg_per_pay"))
