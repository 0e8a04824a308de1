"""Daily demand forecasts per shop from its recent level and the rhythm of the week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days looked back on, the days after which a day counts half, and the weight of the rhythm that all
#: shops share against a shop's own weekdays, in days.
HISTORY_DAYS = 70
HALF_LIFE_DAYS = 21
SHARED_RHYTHM_DAYS = 4.0


def daily_payments(payments: DataFrame) -> DataFrame:
    """(shop_id, day, n): payments per shop and day; repeats of a user, shop and time count once."""
    return (payments.select("user_id", "shop_id", "event_time").distinct()
            .groupBy("shop_id", F.to_date("event_time").alias("day")).agg(F.count("*").alias("n")))


def forecast(daily: DataFrame, shops: DataFrame, start: date, days: int) -> DataFrame:
    """(shop_id, day, forecast) for every row of `shops` and each of `days` days from `start` on.

    Only days before `start` are learnt from, later ones counting more. A weekday's forecast is the shop's
    mean on that weekday, drawn towards its overall mean times what the weekday is to all shops
    together, which steadies shops with few payments. Days without a row in `daily` had no payments.
    """
    spark = daily.sparkSession
    back = [start - timedelta(days=i) for i in range(1, HISTORY_DAYS + 1)]
    weights = {day: 0.5 ** ((start - day).days / HALF_LIFE_DAYS) for day in back}
    of_weekday = {w: sum(v for d, v in weights.items() if d.weekday() == w) for w in range(7)}
    total = sum(weights.values())
    week = spark.createDataFrame(list(of_weekday.items()), "weekday int, weight double")
    past = daily.where((F.col("day") < F.lit(start)) & (F.col("day") >= F.lit(back[-1])))
    weighed = past.select("shop_id", F.weekday("day").alias("weekday"), (
        F.col("n") * F.pow(F.lit(0.5), F.datediff(F.lit(start), "day") / HALF_LIFE_DAYS)).alias("n"))
    own = weighed.groupBy("shop_id", "weekday").agg(F.sum("n").alias("own"))
    level = own.groupBy("shop_id").agg((F.sum("own") / total).alias("level"))
    everyone = own.groupBy("weekday").agg(F.sum("own").alias("everyone"))
    # Seven rows.
    rhythm = week.join(everyone, "weekday", "left").select("weekday", "weight", F.coalesce(
        F.col("everyone") / F.col("weight") / (F.sum("everyone").over(Window.partitionBy()) / total), F.lit(0.0)).alias("rhythm"))
    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))).alias("day")
    wanted = shops.select("shop_id", ahead).withColumn("weekday", F.weekday("day"))
    expected = (F.coalesce("own", F.lit(0.0)) + SHARED_RHYTHM_DAYS * F.col("level") * F.col("rhythm")) / (
        F.col("weight") + SHARED_RHYTHM_DAYS)
    return (wanted.join(F.broadcast(rhythm), "weekday").join(level, "shop_id", "left")
            .join(own, ["shop_id", "weekday"], "left")
            .select("shop_id", "day", F.coalesce(expected, F.lit(0.0)).alias("forecast")))
