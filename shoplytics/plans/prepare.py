"""Preparing the event and shop tables: typing, month partitioning, de-duplication and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.times import PERIOD_MONTHS
from shoplytics.operators import events, sampling, shops
from shoplytics.operators.attribution import event_time_bounds as bounds
from shoplytics.plans.common import Inputs, run_dir, written
from shoplytics.plans.snapshots import latest_snapshot, read_months, write_months, write_snapshot


def conform_events(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Typed payment and view rows; rows with a missing or malformed time are quarantined.

    One scan and one write: accepted and rejected rows land in one table partitioned by
    `outcome`, and the accepted partition is returned.
    """
    inp = Inputs(spark, tables)
    rows = events.conform_events(inp.pay, inp.view, inp.periods)
    table = written(spark, rows, run_dir(spark, "conform_events", out), partition_by=["outcome"])
    return table.where(F.col("outcome") == "accepted").select(
        "source", "user_id", "shop_id", "event_time", "period", "landed_at")


def monthly_payments(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Valid payments of the three event months as a table partitioned by period.

    All months are written in one pass. Readers see only the latest load of each, so reloading a
    month replaces only that month and running the job twice gives the same table.
    """
    inp = Inputs(spark, tables)
    table = run_dir(spark, "monthly_payments", out)
    rows = inp.periodic("user_pay").select("period", "user_id", "shop_id", "event_time")
    write_months(rows, table, list(PERIOD_MONTHS))
    return read_months(spark, table, list(PERIOD_MONTHS)).select(
        "period", "user_id", "shop_id", "event_time")


def payment_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One payment per user, shop and second, with copies and first and last arrival."""
    return events.payment_dedup(Inputs(spark, tables).pay)


def every_59th_payment(spark: SparkSession, tables: str, n: int = 59) -> DataFrame:
    """Every n-th payment row in arrival order (landed_at, user_id, shop_id, time_stamp)."""
    order = [F.col(c).asc_nulls_first() for c in ("landed_at", "user_id", "shop_id", "time_stamp")]
    picked = sampling.every_nth(Inputs(spark, tables).pay, n, order)
    return picked.select("position", "user_id", "shop_id", "time_stamp", "landed_at")


def event_time_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct payment time with its one-day look-back and look-ahead bounds."""
    return bounds(Inputs(spark, tables).valid("user_pay"))


def encode_shops(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The encoded shop table later jobs read, written as Parquet."""
    encoded = shops.encode_shops(Inputs(spark, tables).shops)
    return written(spark, encoded, run_dir(spark, "encode_shops", out))


def shop_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """Each shop's numeric model attributes, city and location encoded, gaps zero-filled."""
    return shops.shop_attributes(shops.encode_shops(Inputs(spark, tables).shops))


def city_hash_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Each exact city spelling with its numeric code and number of shops."""
    return shops.city_codes(Inputs(spark, tables).shops)


def upsert_shops(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merges the shop list into a keyed shop table, twice; the second merge changes nothing."""
    table = run_dir(spark, "upsert_shops", out)
    incoming = Inputs(spark, tables).shops.select(*shops.SHOP_COLUMNS)
    for _ in range(2):
        current = latest_snapshot(spark, table)
        write_snapshot(shops.merge_by_key(current, incoming, ["shop_id"]), table)
    return latest_snapshot(spark, table)
