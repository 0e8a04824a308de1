"""Dealing rows whose work is far larger than their bytes over enough tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """`df` dealt by `cols`, or evenly without any, over all shuffle partitions of the session.

    Without a stated number Spark merges partitions until each holds some 64 MB of compressed rows. Where
    these unfold into far more, as keys, sorts and dense lines do, one task would hold too much.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)
