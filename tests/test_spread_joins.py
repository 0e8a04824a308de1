"""Joins of events use as many tasks as the session has shuffle partitions, however few bytes the events take."""

from pyspark.sql import functions as F

from shoplytics.operators.attribution import attribute_views, unconverted_views
from shoplytics.plans.features import feature_rows


def _tasks(df):
    return df.rdd.getNumPartitions()


def test_views_meet_payments_in_all_tasks(spark):
    rows = spark.range(0, 9, 1, 3).select(
        F.lit("train").alias("period"), F.col("id").alias("user_id"), (F.col("id") % 2).alias("shop_id"),
        F.expr("TIMESTAMP_NTZ'2016-07-01 10:00:00'").alias("event_time"))
    found = unconverted_views(rows.where("user_id < 4"), rows)
    assert _tasks(found) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(r.user_id for r in found.collect()) == [4, 5, 6, 7, 8]


def test_examples_meet_profiles_in_all_tasks(spark):
    examples = spark.range(0, 9, 1, 3).selectExpr(
        "'train' AS period", "1 AS label", "id AS user_id", "id % 2 AS shop_id", "1L AS view_times")
    shops = spark.range(2).selectExpr("id AS shop_id", "10 * id AS score")
    profiles = spark.range(3).selectExpr("id AS user_id", "id + 1 AS pay_times", "0.5D AS avg_per_pay")
    found = feature_rows(examples, shops, profiles)
    assert _tasks(found) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted((r.score, r.pay_times) for r in found.collect()) == [
        (0, 0), (0, 0), (0, 0), (0, 1), (0, 3), (10, 0), (10, 0), (10, 0), (10, 2)]


def test_views_meet_payments_without_tables_of_seen_rows(spark, capsys):
    rows = spark.range(0, 12, 1, 3).selectExpr("'train' AS period", "id % 3 AS user_id", "1L AS shop_id",
                                               "TIMESTAMP_NTZ'2016-07-01 10:00:00' AS event_time")
    found = attribute_views(rows, rows)
    found.explain()
    assert "HashAggregate" not in capsys.readouterr().out
    assert sorted(r.user_id for r in found.collect()) == [0, 1, 2]
