"""Category reports group users without carrying category names along."""

from datetime import datetime

from shoplytics.operators.interactions import by_category


def test_users_are_grouped_by_numbers_alone(spark):
    noon = datetime(2016, 7, 2, 12)
    events = spark.createDataFrame([(1, 5, noon), (1, 6, noon), (2, 7, noon), (2, 5, noon)],
                                   "user_id long, shop_id long, event_time timestamp_ntz")
    shops = spark.createDataFrame([(5, "food", None), (6, "food", "tea"), (7, None, "tea")],
                                  "shop_id long, first string, second string")
    got = by_category(events, shops, ["first", "second"])
    plan = got._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Aggregate" in line and "user_id" in line and "first#" in line]
    assert {tuple(r)[1:] for r in got.collect()} == {
        (0, None, None, 4, 2, 3), (1, "food", None, 3, 2, 2), (1, None, None, 1, 1, 1),
        (2, "food", None, 2, 2, 1), (2, "food", "tea", 1, 1, 1), (2, None, "tea", 1, 1, 1)}
