"""Inputs shared by the jobs, read lazily from one folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.times import LABEL_PERIODS, PERIOD_MONTHS
from shoplytics.operators.events import in_periods, valid
from shoplytics.session import new_run_dir
from shoplytics.sources.tables import read_table


class Inputs:
    """The tables of one folder, with the typed views most jobs start from."""

    def __init__(self, spark: SparkSession, base: str, periods: dict[str, str] | None = None):
        self.spark = spark
        self.base = base
        self.periods = periods or PERIOD_MONTHS
        self.events: DataFrame | None = None

    def with_typed_events(self, path: str | None = None) -> Inputs:
        """The same inputs with the periods' valid events written once, by table and month.

        Jobs that use events several times then parse no text again and read only the months they need.
        """
        typed = Inputs(self.spark, self.base, self.periods)
        pay, view = (self.periodic(name).withColumn("source", F.lit(name)) for name in ("user_pay", "user_view"))
        typed.events = written(self.spark, pay.unionByName(view), path or new_run_dir(self.spark, "typed_events"),
                               partition_by=["source", "period"])
        return typed

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def shops(self) -> DataFrame:
        return self.table("shop_info")

    @cached_property
    def pay(self) -> DataFrame:
        return self.table("user_pay")

    @cached_property
    def view(self) -> DataFrame:
        return self.table("user_view")

    @cached_property
    def known_pay(self) -> DataFrame:
        """Payment rows (any time) at shops listed in shop_info."""
        return self.pay.join(self.shops.select("shop_id").distinct(), "shop_id", "left_semi")

    def valid(self, name: str) -> DataFrame:
        return valid(self.table(name))

    def periodic(self, name: str, names: tuple[str, ...] | None = None) -> DataFrame:
        """Valid rows of user_pay or user_view tagged with their period, other months left out."""
        if self.events is None:
            return in_periods(self.valid(name), periods=self.periods, names=names)
        chosen = (F.col("source") == name) & F.col("period").isin(*(names or self.periods))
        return self.events.where(chosen).drop("source")

    def label_pay(self) -> DataFrame:
        return self.periodic("user_pay", LABEL_PERIODS)

    def label_view(self) -> DataFrame:
        return self.periodic("user_view", LABEL_PERIODS)


def run_dir(spark: SparkSession, job: str, out: str | None) -> str:
    return out or new_run_dir(spark, job)


def written(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None,
            fmt: str = "parquet") -> DataFrame:
    """Writes `df` as a new table at `path` and returns the table read back."""
    writer = df.write.mode("error").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.format(fmt).schema(df.schema).load(path)
