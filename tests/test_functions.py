"""Hand-worked cases for the column functions and the labelling rules."""

import datetime as dt
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from shoplytics.functions.hashing import java_string_hash, location_key
from shoplytics.functions.times import noon_as_midnight, parse_event_time
from shoplytics.operators.attribution import label_examples
from shoplytics.operators.events import in_periods
from shoplytics.plans.features import profiles


def test_java_string_hash(spark):
    cases = {"上海": 647341, "哈尔滨": 21616668, "NATION_0": -1466853064, "": 0,
             "hello": 99162322, "Aa": 2112, "BB": 2112, "polygenelubricants": -2147483648,
             "\U0001F600": 1772899}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "c string")
    got = {r["c"]: r["h"] for r in df.select("c", java_string_hash("c").alias("h")).collect()}
    assert got == {**cases, None: None}


def test_location_key(spark):
    df = spark.createDataFrame([(-1466853064, 7), (21616668, 64), (5, None)], "c int, l int")
    got = [r[0] for r in df.select(location_key("c", "l")).collect()]
    assert got == [-14668530647, 2161666864, None]


def test_parse_event_time(spark):
    cases = [(" 2016-07-01 12:30:00", dt.datetime(2016, 7, 1, 12, 30)),
             ("2016-02-30 10:00:00", None), ("2016-07-01 24:00:00", None),
             ("2016/07/03 10:11:12", None), ("2016-07-03T10:11:12", None), ("NULL", None),
             ("", None), (None, None), ("2016-7-1 1:2:3", None)]
    df = spark.createDataFrame(cases, "s string, want timestamp_ntz")
    for r in df.select("want", parse_event_time("s").alias("got")).collect():
        assert r["got"] == r["want"]


# Events of the hand-worked labelling case: kind, user, shop, time.
EVENTS = [
    ("pay", 1, 10, "2016-07-02 10:00:00"), ("pay", 1, 10, "2016-07-02 10:00:00"),
    ("pay", 1, 10, "2016-07-02 11:00:00"), ("pay", 2, 10, "2016-07-10 09:00:00"),
    ("pay", 3, 20, "2016-07-05 09:00:00"), ("pay", 5, 20, "2016-07-06 12:30:00"),
    ("view", 1, 10, "2016-07-01 10:00:00"), ("view", 1, 10, "2016-07-01 10:00:01"),
    ("view", 1, 10, "2016-07-02 10:00:00"), ("view", 1, 10, "2016-07-02 10:00:00"),
    ("view", 2, 10, "2016-07-07 09:00:00"), ("view", 2, 10, "2016-07-10 09:00:01"),
    ("view", 4, 20, "2016-07-03 08:00:00"), ("view", 4, 20, "2016-07-03 09:00:00"),
    ("view", 5, 20, "2016-07-06 11:00:00"),
]


def _labelled(spark, lookback=timedelta(days=1), noon=False):
    df = spark.createDataFrame(EVENTS, "kind string, user_id long, shop_id long, time_stamp string")
    t = parse_event_time("time_stamp")
    if noon:
        t = noon_as_midnight(t)
    typed = df.withColumn("event_time", t)
    pay = in_periods(typed.where("kind = 'pay'"))
    view = in_periods(typed.where("kind = 'view'"))
    rows = label_examples(pay, view, lookback).collect()
    return Counter((r["label"], r["user_id"], r["shop_id"], r["view_times"]) for r in rows)


def test_label_examples_default(spark):
    assert _labelled(spark) == Counter([(0, 4, 20, 1), (0, 4, 20, 1), (1, 1, 10, 1),
                                        (1, 1, 10, 2), (1, 5, 20, 1)])


def test_label_examples_noon_as_midnight(spark):
    assert _labelled(spark, noon=True) == Counter([(0, 4, 20, 1), (0, 4, 20, 1), (1, 1, 10, 1),
                                                   (1, 1, 10, 2)])


def test_label_examples_week_lookback(spark):
    assert _labelled(spark, timedelta(days=7)) == Counter([
        (0, 4, 20, 1), (0, 4, 20, 1), (1, 1, 10, 3), (1, 1, 10, 3), (1, 2, 10, 1), (1, 5, 20, 1)])


def test_profiles_example(spark):
    pay = spark.createDataFrame([(1, 10), (1, 10), (1, 20), (5, 99)], "user_id long, shop_id long")
    shops = spark.createDataFrame([(10, 12.0), (20, 11.0), (20, 11.0)], "shop_id long, per_pay double")
    rows = profiles(pay, shops).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["user_id"], r["pay_times"]) == (1, 3)
    assert abs(r["avg_per_pay"] - 35.0 / 3) < 1e-9
