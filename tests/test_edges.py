"""Months without events, text at its edges, long feature lines, and jobs over view outcomes and files."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplytics.functions.lines import strip_carriage_return
from shoplytics.functions.times import parse_event_time
from shoplytics.operators.attribution import view_outcomes
from shoplytics.plans import features, labelling, prediction
from shoplytics.sources.feeds import feed_files, line_status, parse_shop_lines


@pytest.fixture
def quiet_months(sf0001, tmp_path):
    """The small tables with all events of June only."""
    for name in ("user_pay", "user_view"):
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        table = table.set_column(2, "time_stamp", pa.array(["2016-06-05 10:00:00"] * table.num_rows))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    pq.write_table(pq.read_table(f"{sf0001}/shop_info.parquet"), tmp_path / "shop_info.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [labelling.label_examples, labelling.label_examples_all,
                                 labelling.examples_text_export, features.feature_table])
def test_months_without_examples_give_no_rows(spark, quiet_months, job):
    assert job(spark, quiet_months).count() == 0


def test_line_ends_are_part_of_text(spark):
    df = spark.createDataFrame([("2016-07-01 10:00:00",), ("2016-07-01 10:00:00\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_event_time("t")).collect()] == [False, True]
    ends = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\r\n",)], "t string")
    assert [r[0] for r in ends.select(strip_carriage_return("t")).collect()] == ["a", "a\r", "a\r\n"]


def test_shop_ids_end_with_a_digit(spark):
    # Made-up lines: only one carriage return at the end is dropped.
    ends = {"": "ok", "\r": "ok", "\r\r": "bad_id", "\n": "bad_id", "\n\r": "bad_id", " ": "bad_id"}
    lines = spark.createDataFrame([("shop", "5,City,7" + e) for e in ends] + [("shop", "5\n,City,7"), ("shop", "5,City,7,1.5\n")],
                                  "feed string, line_text string")
    assert [r.status for r in line_status(lines).collect()] == [*ends.values(), "bad_id", "bad_number"]
    assert parse_shop_lines(lines).where("status = 'ok'").count() == 2
    files = spark.createDataFrame([("pay/1.csv",), ("pay/1.csv\n",)], "file_name string")
    assert feed_files(files, pattern="pay/*.csv").count() == 1


def test_view_outcomes(spark):
    def events(times):
        return spark.createDataFrame([("train", 1, s, t) for s, t in times], "period string, user_id int, shop_id int, t string"
                                     ).select("period", "user_id", "shop_id", F.col("t").cast("timestamp_ntz").alias("event_time"))
    pay = events([(1, "2016-07-02"), (1, "2016-07-02"), (1, "2016-07-05")])
    view = events([(1, "2016-07-01"), (1, "2016-07-02"), (1, "2016-07-02"), (1, "2016-07-03"), (1, "2016-07-06"), (2, "2016-07-01")])
    got = Counter((r.shop_id, r.view_time.day, r.matched, r.next_pay_time and r.next_pay_time.day)
                  for r in view_outcomes(pay, view).collect())
    assert got == Counter([(1, 1, True, 2), (1, 2, True, 2), (1, 2, True, 2), (1, 3, True, 5), (1, 6, True, None), (2, 1, False, None)])


def test_predictions_cover_the_test_month(spark, sf0001):
    rows = features.feature_table(spark, sf0001).where("period = 'test'").count()
    shops = spark.read.parquet(f"{sf0001}/shop_info.parquet")
    sampled = labelling.label_examples(spark, sf0001).where("period = 'test'").join(shops, "shop_id", "left_semi").count()
    assert prediction.purchase_prediction(spark, sf0001).count() == sampled
    assert prediction.purchase_model_score(spark, sf0001).count() == rows
    assert prediction.purchase_model_unscaled(spark, sf0001).count() > 0
    for job in (prediction.stage2_tree, prediction.tree_regression):
        assert 0 < job(spark, sf0001).count() < 0.5 * features.feature_table(spark, sf0001).count()
