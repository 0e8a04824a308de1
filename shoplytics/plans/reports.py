"""Reports on the landed data: quality, arrival delays, cities, unknown shops and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.hashing import java_string_hash
from shoplytics.operators import approx, quality
from shoplytics.operators.interactions import by_category, retention
from shoplytics.operators.shops import distinct_shops
from shoplytics.plans.common import Inputs


def data_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per source table: bad times, padded times, repeated rows, unknown shops and late rows."""
    inp = Inputs(spark, tables)
    return quality.quality_report(inp.pay, inp.view, inp.shops)


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Arrival delay per source and event month."""
    inp = Inputs(spark, tables)
    return quality.late_arrivals(inp.pay, inp.view, inp.periods)


def unknown_shop_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Shops paid at but missing from the shop table."""
    inp = Inputs(spark, tables)
    return quality.unknown_shop_payments(inp.pay, inp.shops)


def city_payment_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per exact city spelling: its code, shops, payments and distinct buyers."""
    inp = Inputs(spark, tables)
    city_of = inp.shops.select("shop_id", "city_name").distinct()
    shops = city_of.groupBy("city_name").agg(F.countDistinct("shop_id").alias("shops"))
    paid = (inp.pay.select("shop_id", "user_id").join(city_of, "shop_id")
            .groupBy("city_name").agg(F.count("*").alias("payments"),
                                      F.countDistinct("user_id").alias("buyers")))
    return (shops.join(paid, "city_name", "left")
            .select("city_name", java_string_hash("city_name").alias("city_number"), "shops",
                    F.coalesce("payments", F.lit(0)).alias("payments"),
                    F.coalesce("buyers", F.lit(0)).alias("buyers")))


def approx_distinct_buyers_per_shop(spark: SparkSession, tables: str) -> DataFrame:
    """Per shop: exact payments and estimated distinct buyers."""
    return approx.distinct_buyers_per_shop(Inputs(spark, tables).pay)


def approx_user_pay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median, 90th and 99th percentile of payments per user."""
    return approx.per_user_count_quantiles(Inputs(spark, tables).pay)


def approx_top_shops(spark: SparkSession, tables: str) -> DataFrame:
    """Shops taking at least 1% of all payments, with their share."""
    return approx.heavy_hitters(Inputs(spark, tables).pay)


def approx_distinct_users_per_period(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct payers and viewers per month."""
    inp = Inputs(spark, tables)
    return approx.distinct_users_per_period(inp.periodic("user_pay"), inp.periodic("user_view"))


def shop_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many of each shop's new buyers of a month pay there in that month and in later ones."""
    return retention(Inputs(spark, tables).valid("user_pay"))


def category_month_report(spark: SparkSession, tables: str) -> DataFrame:
    """Payments, buyers and active shops per month down the three-level category path, with subtotals."""
    inp = Inputs(spark, tables)
    payments = inp.valid("user_pay").select("user_id", "shop_id", "event_time").distinct()
    return by_category(payments, distinct_shops(inp.shops), ["cate_1_name", "cate_2_name", "cate_3_name"])
