"""Data-quality measures over the landed payment and view tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.times import PERIOD_MONTHS, is_padded_time, parse_event_time, period_of
from shoplytics.operators.events import EVENT_COLUMNS, tag_source


def quality_report(pay: DataFrame, view: DataFrame, shops: DataFrame) -> DataFrame:
    """Per source: rows, null and bad times, padded times, repeated rows, unknown shops, late rows."""
    raw = tag_source(pay, "pay").unionByName(tag_source(view, "view"))
    known = shops.select("shop_id").distinct().withColumn("_known", F.lit(True))
    ts = parse_event_time("time_stamp")
    flagged = (raw.join(known, "shop_id", "left")
               .withColumn("_t", ts))
    per_row = flagged.groupBy("source").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("time_stamp").isNull(), 1)).alias("null_times"),
        F.count(F.when(F.col("time_stamp").isNotNull() & F.col("_t").isNull(), 1)).alias("bad_times"),
        F.count(F.when(is_padded_time("time_stamp"), 1)).alias("padded_times"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_shop_rows"),
        F.count(F.when(F.col("landed_at") > F.col("_t") + F.expr("INTERVAL 1 DAY"), 1))
        .alias("late_rows"))
    distinct_rows = (raw.select("source", *EVENT_COLUMNS).distinct()
                     .groupBy("source").agg(F.count("*").alias("_distinct")))
    return (per_row.join(distinct_rows, "source")
            .select("source", "rows", "null_times", "bad_times", "padded_times",
                    (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                    "unknown_shop_rows", "late_rows"))


def _month_index(c: str):
    return F.year(c) * 12 + F.month(c)


def late_arrivals(pay: DataFrame, view: DataFrame,
                  periods: dict[str, str] | None = None) -> DataFrame:
    """Per source and event period: rows, rows over an hour late, worst delay, rows landing after the month."""
    periods = periods or PERIOD_MONTHS
    raw = tag_source(pay, "pay").unionByName(tag_source(view, "view"))
    t = raw.withColumn("event_time", parse_event_time("time_stamp")).where("event_time IS NOT NULL")
    delay_us = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("landed_at"))
    return (t.withColumn("period", period_of("event_time", periods, other="other"))
            .groupBy("source", "period").agg(
                F.count("*").alias("rows"),
                F.count(F.when(delay_us > 3_600_000_000, 1)).alias("late_rows"),
                F.max(delay_us / 1e6).alias("max_delay_seconds"),
                F.count(F.when(_month_index("landed_at") > _month_index("event_time"), 1))
                .alias("landed_next_month")))


def unknown_shop_payments(pay: DataFrame, shops: DataFrame) -> DataFrame:
    """Per shop_id paid at but missing from the shop table: payments, buyers and valid time range."""
    unknown = pay.join(shops.select("shop_id"), "shop_id", "left_anti")
    t = parse_event_time("time_stamp")
    return unknown.groupBy("shop_id").agg(
        F.count("*").alias("payments"),
        F.countDistinct("user_id").alias("buyers"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"))
