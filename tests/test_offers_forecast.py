"""Personal offers and demand forecasts: their laws, and that they beat simple guesses."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplytics.operators import taste
from shoplytics.operators.forecast import daily_payments, forecast
from shoplytics.plans.demand import shop_demand_forecast


def test_forecast_beats_repeating_the_last_week(spark, sf0001, tmp_path):
    rows = shop_demand_forecast(spark, sf0001, str(tmp_path / "f")).toPandas()
    shops = spark.read.parquet(f"{sf0001}/shop_info.parquet").select("shop_id").distinct().count()
    assert len(rows) == shops * 14 == len(rows.drop_duplicates(["shop_id", "day"]))
    assert (rows["forecast"] >= 0).all()
    daily = spark.read.parquet(str(tmp_path / "f" / "daily")).toPandas()
    known = {(s, d): n for s, d, n in daily[["shop_id", "day", "n"]].itertuples(index=False)}
    last_week = [known.get((s, d - timedelta(days=7 if d < date(2016, 8, 25) else 14)), 0)
                 for s, d in rows[["shop_id", "day"]].itertuples(index=False)]
    assert ((rows["forecast"] - rows["actual"]) ** 2).sum() <= 0.75 * ((last_week - rows["actual"]) ** 2).sum()
    ahead = spark.read.parquet(str(tmp_path / "f" / "ahead"))
    assert ahead.agg(F.min("day"), F.max("day")).first() == (date(2016, 9, 1), date(2016, 9, 14))


def test_forecast_follows_the_week_and_ignores_later_days(spark):
    start = date(2016, 8, 15)
    times = [datetime(2016, 8, 14) - timedelta(days=i) for i in range(70)]
    # Made-up payments: shop 1 sells on Saturdays only, the first of them twice over.
    rows = [(u, 1, t) for t in times if t.weekday() == 5 for u in range(20)]
    shops = spark.createDataFrame([(1,), (2,)], "shop_id long")
    schema = "user_id long, shop_id long, event_time timestamp_ntz"

    def predicted(some):
        found = forecast(daily_payments(spark.createDataFrame(some, schema)), shops, start, 7)
        return {(r.shop_id, r.day.weekday()): r.forecast for r in found.collect()}

    got = predicted(rows)
    assert len(got) == 14 and got[1, 5] == pytest.approx(20) and got[1, 2] == 0 and got[2, 5] == 0
    assert predicted(rows + rows[:20] + [(7, 2, datetime(2016, 8, 15, 9))]) == pytest.approx(got)
    assert set(predicted([]).values()) == {0.0}


def test_offers_without_payments(spark):
    counts = spark.createDataFrame([], "user_id long, shop_id long, n long")
    shops = spark.createDataFrame([(5, 0)], "shop_id long, slot int")
    assert taste.personal_offers(counts, shops).count() == 0


def test_best_slots_are_found_without_scoring_all():
    rng = np.random.default_rng(3)
    users = rng.normal(size=(50, 4)) + 1
    # Few shops are liked by many, most have short factors, and some are alike or were never paid at.
    factors = (rng.normal(size=(6000, 4)) + 1) / np.arange(1, 6001)[:, None]
    factors[10:20], factors[5000:] = factors[10], 0
    factors = factors[rng.permutation(6000)]
    rows, seen = np.repeat(np.arange(50), 40), np.argsort(-(users @ factors.T), axis=1)[:, :80:2].ravel()
    scores, slots, made = taste.best_new_slots(users, (rows, seen), factors, 10)
    every = users @ factors.T
    every[rows, seen] = -np.inf
    assert np.allclose(scores, -np.sort(-every, axis=1)[:, :10])
    assert np.allclose(np.take_along_axis(every, slots, axis=1), scores)
    assert made < every.size / 2
