"""Append-only tables with replaceable parts, without deleting files.

* Month tables: each load writes its months under `load=<id>/period=<p>`; readers keep the latest load
  of each month.
* Keyed tables: each merge writes a complete new snapshot under `version=<n>-<id>`; readers take
  the highest version.

Loads and versions are listed in a small table beside the data, so those without rows count too, and
one that broke off before it was complete does not.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _list(spark: SparkSession, table: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{table}.parts")


def _listed(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table}.parts")
    except AnalysisException:
        return None


def write_months(rows: DataFrame, table: str, periods: list[str]) -> str:
    """Appends a load that replaces the months `periods` by those of `rows`, in one pass."""
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
    rows = rows.where(F.col("period").isin(*periods))
    rows.write.mode("error").partitionBy("period").parquet(f"{table}/load={load}")
    _list(rows.sparkSession, table, [(p, load, rows.schema.json()) for p in periods],
          "period string, load string, fields string")
    return load


def read_months(spark: SparkSession, table: str, periods: list[str]) -> DataFrame | None:
    """The latest load of each requested month, with its `period` column; None before the first load."""
    parts = _listed(spark, table)
    if parts is None:
        return None
    latest = (parts.where(F.col("period").isin(*periods)).groupBy("period")
              .agg(F.max(F.struct("load", "fields")).alias("last")).select("period", "last.*").collect())
    wanted = F.lit(False)
    for r in latest:
        wanted = wanted | ((F.col("period") == r["period"]) & (F.col("load") == r["load"]))
    fields = parts.select(F.max_by("fields", "load")).first()[0]
    schema = StructType.fromJson(json.loads(fields)).add("load", "string")
    return spark.read.schema(schema).parquet(table).where(wanted).drop("load")


def latest_snapshot(spark: SparkSession, table: str) -> DataFrame | None:
    """The highest-version snapshot of a keyed table, or None before the first merge."""
    parts = _listed(spark, table)
    if parts is None:
        return None
    return spark.read.parquet(f"{table}/{parts.select(F.max_by('folder', 'version')).first()[0]}")


def write_snapshot(rows: DataFrame, table: str) -> int:
    """Writes the next version of a keyed table; the rows may come from the current one.

    Every version has a folder of its own, so nothing is replaced, not even one that broke off.
    """
    spark = rows.sparkSession
    parts = _listed(spark, table)
    version = 0 if parts is None else parts.select(F.max("version")).first()[0] + 1
    folder = f"version={version}-{uuid.uuid4().hex[:6]}"
    rows.write.mode("error").parquet(f"{table}/{folder}")
    _list(spark, table, [(version, folder)], "version long, folder string")
    return version
