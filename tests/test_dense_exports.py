"""Exports with a value for every known shop, and rows dealt over enough tasks."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplytics.operators.attribution import attribute_views
from shoplytics.plans import interactions


@pytest.mark.parametrize("export", [
    interactions.user_vector_export, interactions.user_vector_roundtrip, interactions.wide_user_export])
def test_dense_files_are_compressed_and_written_by_several_tasks(spark, sf0001, tmp_path, export):
    export(spark, sf0001, f"{tmp_path}/out")
    files = [p for p in Path(tmp_path, "out").iterdir() if p.name.startswith("part-")]
    assert len(files) > 1 and all(p.suffix == ".gz" for p in files)


def test_attribution_keeps_all_its_partitions(spark):
    rows = [("train", i, i, datetime(2016, 7, 2, 10)) for i in range(100)]
    made = spark.createDataFrame(rows, "period string, user_id long, shop_id long, event_time timestamp_ntz")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parts = [r[0] for r in attribute_views(made, made).select(F.spark_partition_id()).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(parts) == 100 and len(set(parts)) > 1
