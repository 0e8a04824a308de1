"""Forecasting shops' daily payments, with a test on days already known."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators.forecast import daily_payments, forecast
from shoplytics.plans.common import Inputs, run_dir, written

DAYS_AHEAD = 14
#: The first day that no payments are known for yet.
NEXT_DAY = date(2016, 9, 1)


def shop_demand_forecast(spark: SparkSession, tables: str, out: str | None = None,
                         next_day: date = NEXT_DAY) -> DataFrame:
    """Forecasts for the last two known weeks beside what was paid; those for the next two are written too.

    The output folder holds `daily` (payments per shop and day), `ahead` (the next two weeks, learnt
    from everything) and `tested`, which is returned and learnt only from the days before it.
    """
    inp = Inputs(spark, tables)
    path = run_dir(spark, "shop_demand_forecast", out)
    shops = inp.shops.select("shop_id").distinct()
    daily = written(spark, daily_payments(inp.valid("user_pay").join(shops, "shop_id", "left_semi")), f"{path}/daily")
    written(spark, forecast(daily, shops, next_day, DAYS_AHEAD), f"{path}/ahead")
    tested = forecast(daily, shops, next_day - timedelta(days=DAYS_AHEAD), DAYS_AHEAD)
    return written(spark, tested.join(daily, ["shop_id", "day"], "left").select(
        "shop_id", "day", F.coalesce("n", F.lit(0)).cast("long").alias("actual"), "forecast"), f"{path}/tested")
