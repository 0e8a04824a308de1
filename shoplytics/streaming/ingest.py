"""Streaming ingestion of landed lines and of payments into de-duplicated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.times import parse_event_time
from shoplytics.sources import feeds
from shoplytics.session import new_run_dir
from shoplytics.streaming.common import append_new, read_stream, read_table, run_until_caught_up

LINE_KEYS = ["file_name", "line_no"]
PAYMENT_KEYS = ["user_id", "shop_id", "event_time"]


def ingest_feed_batches(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Parses each arriving batch of pay and view lines; accepted lines go to one table per
    feed and the others to `rejects`. Lines are keyed by (file_name, line_no), so a replayed
    batch adds nothing."""

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = feeds.parse_event_lines(df.where(F.col("feed").isin(*feeds.EVENT_FEEDS))).persist()
        try:
            ok = parsed.where(F.col("status") == "ok").select(
                "feed", *LINE_KEYS, "user_id", "shop_id", "event_time")
            for feed in feeds.EVENT_FEEDS:
                append_new(ok.where(F.col("feed") == feed), f"{out}/{feed}", LINE_KEYS)
            append_new(parsed.where(F.col("status") != "ok")
                       .select("feed", *LINE_KEYS, "line_text"), f"{out}/rejects", LINE_KEYS)
        finally:
            parsed.unpersist()

    run_until_caught_up(lines, batch, checkpoint)


def stream_feed_ingest(spark: SparkSession, tables: str, out: str | None = None,
        checkpoint: str | None = None) -> DataFrame:
    """Ingests landed pay and view lines as they appear; returns both typed tables."""
    out = out or new_run_dir(spark, "stream_feed_ingest")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    ingest_feed_batches(read_stream(spark, tables, "feed_lines"), out, checkpoint)
    parts = [read_table(spark, f"{out}/{feed}") for feed in feeds.EVENT_FEEDS]
    parts = [p for p in parts if p is not None]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def ingest_payment_batches(pay: DataFrame, out: str, checkpoint: str) -> None:
    """Keeps the first delivery of each (user, shop, event_time); re-deliveries add nothing.
    Rows without a valid time go to `rejects`."""

    def batch(df: DataFrame, batch_id: int) -> None:
        typed = df.withColumn("event_time", parse_event_time("time_stamp")).persist()
        try:
            firsts = (typed.where(F.col("event_time").isNotNull())
                      .groupBy(*PAYMENT_KEYS).agg(F.min("landed_at").alias("first_landed_at")))
            append_new(firsts, f"{out}/payments", PAYMENT_KEYS)
            bad = typed.where(F.col("event_time").isNull()).select(
                "user_id", "shop_id", "time_stamp", "landed_at",
                F.lit(checkpoint).alias("run"), F.lit(batch_id).cast("long").alias("batch_id"))
            append_new(bad, f"{out}/rejects", ["run", "batch_id"])
        finally:
            typed.unpersist()

    run_until_caught_up(pay, batch, checkpoint)


def stream_ingest_payments(spark: SparkSession, tables: str, out: str | None = None,
        checkpoint: str | None = None) -> DataFrame:
    """The de-duplicated payment table after every landed payment has been ingested."""
    out = out or new_run_dir(spark, "stream_ingest_payments")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    ingest_payment_batches(read_stream(spark, tables, "user_pay"), out, checkpoint)
    return spark.read.parquet(f"{out}/payments")
