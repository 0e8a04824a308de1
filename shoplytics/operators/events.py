"""Typing raw payment and view rows, tagging source and month, and quarantining bad times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.times import PERIOD_MONTHS, parse_event_time, period_of

EVENT_COLUMNS = ("user_id", "shop_id", "time_stamp", "landed_at")


def tag_source(df: DataFrame, source: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), *EVENT_COLUMNS)


def conform_events(pay: DataFrame, view: DataFrame, periods: dict[str, str] | None = None) -> DataFrame:
    """Every payment and view row, typed, with its `outcome`.

    `accepted` rows have a valid time as event_time and the period of its month; repeats are kept.
    `rejected` rows have the raw time_stamp and a reason, `null` or `malformed`.
    """
    raw = tag_source(pay, "pay").unionByName(tag_source(view, "view"))
    typed = raw.withColumn("event_time", parse_event_time("time_stamp"))
    bad = F.col("event_time").isNull()
    return typed.select(
        "source", "user_id", "shop_id", "event_time", period_of("event_time", periods).alias("period"),
        "landed_at", F.when(bad, F.col("time_stamp")).alias("time_stamp"),
        F.when(bad & F.col("time_stamp").isNull(), "null").when(bad, "malformed").alias("reason"),
        F.when(bad, "rejected").otherwise("accepted").alias("outcome"))


def valid(events: DataFrame) -> DataFrame:
    """user_id, shop_id, event_time, landed_at of rows whose time text is valid."""
    return (events.withColumn("event_time", parse_event_time("time_stamp"))
            .where(F.col("event_time").isNotNull())
            .select("user_id", "shop_id", "event_time", "landed_at"))


def in_periods(events: DataFrame, time_col: str = "event_time",
               periods: dict[str, str] | None = None,
               names: tuple[str, ...] | None = None) -> DataFrame:
    """Rows whose time falls in one of the named periods' months, with a `period` column."""
    periods = periods or PERIOD_MONTHS
    chosen = {k: v for k, v in periods.items() if names is None or k in names}
    return (events.withColumn("period", period_of(time_col, chosen))
            .where(F.col("period").isNotNull()))


def payment_dedup(events: DataFrame) -> DataFrame:
    """One row per (user_id, shop_id, event_time) with copies and first and last arrival."""
    return (valid(events).groupBy("user_id", "shop_id", "event_time")
            .agg(F.count("*").alias("copies"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at")))
