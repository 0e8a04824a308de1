"""Loading the marketplace tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.functions.times import parse_event_time

TABLES = ("shop_info", "user_pay", "user_view", "feed_lines", "pay_docs")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the folder; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def read_events(spark: SparkSession, base: str, name: str) -> DataFrame:
    """`user_pay` or `user_view` with the parsed `event_time` beside the raw columns."""
    df = read_table(spark, base, name)
    return df.withColumn("event_time", parse_event_time("time_stamp"))
