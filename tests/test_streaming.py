"""Streaming jobs resume after a stop without loss or duplicates."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from shoplytics.operators.events import payment_dedup
from shoplytics.streaming.ingest import ingest_payment_batches
from shoplytics.streaming.common import not_in_table, read_stream, run_until_caught_up


def test_ingest_payments_resumes(spark, sf0001, tmp_path):
    land = tmp_path / "land"
    (land / "user_pay.parquet").mkdir(parents=True)
    table = pq.read_table(f"{sf0001}/user_pay.parquet").sort_by("landed_at")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), land / "user_pay.parquet" / "part-0.parquet")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    ingest_payment_batches(read_stream(spark, str(land), "user_pay"), out, cp)
    pq.write_table(table.slice(half), land / "user_pay.parquet" / "part-1.parquet")
    ingest_payment_batches(read_stream(spark, str(land), "user_pay"), out, cp)
    got = Counter(tuple(r) for r in spark.read.parquet(f"{out}/payments")
                  .select("user_id", "shop_id", "event_time", "first_landed_at").collect())
    want = Counter(tuple(r) for r in payment_dedup(spark.read.parquet(f"{sf0001}/user_pay.parquet"))
                   .select("user_id", "shop_id", "event_time", "first_landed_at").collect())
    assert got == want


@pytest.mark.parametrize("batch_bytes, sizes", [(None, [10]), (1, [2] * 5)])
def test_small_files_share_a_batch(spark, tmp_path, batch_bytes, sizes):
    for i in range(5):
        spark.range(2 * i, 2 * i + 2, 1, 1).write.mode("append").parquet(f"{tmp_path}/numbers.parquet")
    found = []
    numbers = read_stream(spark, str(tmp_path), "numbers", **({"batch_bytes": batch_bytes} if batch_bytes else {}))
    run_until_caught_up(numbers, lambda df, batch_id: found.append(df.count()), f"{tmp_path}/checkpoint")
    assert found == sizes


def test_keys_of_a_table_are_not_sent_through_the_driver(spark, tmp_path, capsys):
    # Made-up lines: a file name repeats in every row, so the table takes few bytes on disk.
    lines = spark.range(1000).selectExpr("'pay/2016-07/part.csv' AS file_name", "id AS line_no")
    lines.where("line_no < 990").write.parquet(f"{tmp_path}/pay")
    found = not_in_table(lines, spark.read.parquet(f"{tmp_path}/pay"), ["file_name", "line_no"])
    assert sorted(r.line_no for r in found.collect()) == list(range(990, 1000))
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
