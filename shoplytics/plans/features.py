"""User profiles and the zero-filled feature rows used for training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.operators.models import MODEL_FEATURES
from shoplytics.operators.sampling import hash_split
from shoplytics.operators.shops import distinct_shops, encode_shops, located_attributes, shop_attributes
from shoplytics.operators.spread import spread
from shoplytics.plans.common import Inputs, run_dir, written
from shoplytics.plans.labelling import all_examples
from shoplytics.sources.textio import read_labeled, write_csv

HOLDOUT_SEED = 20160801
HOLDOUT_FRACTION = 0.1

FEATURE_COLUMNS = ["period", "label", "view_times", "city_number", "location_number", "per_pay",
                   "score", "comment_cnt", "shop_level", "pay_times", "avg_per_pay"]


def profiles(history_pay: DataFrame, shops: DataFrame) -> DataFrame:
    """(user_id, pay_times, avg_per_pay) over payments at known shops; null per_pay counts as 0."""
    price = distinct_shops(shops).select("shop_id", F.coalesce("per_pay", F.lit(0.0)).alias("p"))
    return (history_pay.join(price, "shop_id")
            .groupBy("user_id")
            .agg(F.count("*").alias("pay_times"), F.avg("p").alias("avg_per_pay")))


def history_profiles(inp: Inputs) -> DataFrame:
    return profiles(inp.periodic("user_pay", ("history",)), inp.shops)


def user_profile(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Per user, history-month payments at known shops and their mean price level; written."""
    return written(spark, history_profiles(Inputs(spark, tables)), run_dir(spark, "user_profile", out))


def feature_rows(examples: DataFrame, attributes: DataFrame, user_profiles: DataFrame) -> DataFrame:
    """Examples at known shops with the shop's attributes and the user's profile, zero-filled."""
    # Dealt over all tasks, as the rows take far more room sorted than exchanged.
    joined = (examples.join(attributes, "shop_id").transform(spread, "user_id")
              .join(user_profiles, "user_id", "left"))
    return joined.select(
        "period", "label", "view_times", *[c for c in attributes.columns if c != "shop_id"],
        F.coalesce("pay_times", F.lit(0)).cast("long").alias("pay_times"),
        F.coalesce("avg_per_pay", F.lit(0.0)).alias("avg_per_pay"))


def all_feature_rows(inp: Inputs) -> DataFrame:
    return feature_rows(all_examples(inp), shop_attributes(encode_shops(inp.shops)), history_profiles(inp))


def location_feature_rows(inp: Inputs) -> DataFrame:
    """The feature rows with the shop's plain location_id in place of the city and location codes."""
    return feature_rows(all_examples(inp), located_attributes(inp.shops), history_profiles(inp))


def feature_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Feature rows of every example of the train and test months, written per period."""
    rows = all_feature_rows(Inputs(spark, tables).with_typed_events())
    return written(spark, rows, run_dir(spark, "feature_table", out),
                   partition_by=["period"]).select(*FEATURE_COLUMNS)


def label_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Feature rows per month and class."""
    return (all_feature_rows(Inputs(spark, tables))
            .groupBy("period", "label").agg(F.count("*").alias("n")))


def holdout(rows: DataFrame, fraction: float = HOLDOUT_FRACTION,
            seed: int = HOLDOUT_SEED) -> tuple[DataFrame, DataFrame]:
    """(kept, holdout): each row in the holdout with probability `fraction`, repeatably."""
    kept, held = hash_split(rows, [1.0 - fraction, fraction], seed)
    return kept, held


def holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    """The 10% holdout of the test month's feature rows."""
    rows = all_feature_rows(Inputs(spark, tables)).where(F.col("period") == "test")
    return holdout(rows)[1].select(*FEATURE_COLUMNS)


def _train_rows(spark, tables) -> DataFrame:
    return all_feature_rows(Inputs(spark, tables)).where(F.col("period") == "train")


def long_features(rows: DataFrame, cols: list[str] = MODEL_FEATURES) -> DataFrame:
    """(feature, value) for every row and model feature."""
    stack = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in cols)
    return rows.selectExpr(f"stack({len(cols)}, {stack}) AS (feature, value)")


def scaling_stats(rows: DataFrame, cols: list[str] = MODEL_FEATURES) -> DataFrame:
    """(feature, mean, stddev, rows): sample standard deviation, 0 for a constant feature."""
    return (long_features(rows, cols).groupBy("feature").agg(
        F.avg("value").alias("mean"),
        F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("stddev"),
        F.count("*").alias("rows")))


def feature_scaling_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Standardisation statistics of the seven model features over the training month."""
    return scaling_stats(_train_rows(spark, tables))


def categorical_values(rows: DataFrame, cols: list[str] = MODEL_FEATURES,
                       max_categories: int = 20) -> DataFrame:
    """(feature, value, index) for features with at most `max_categories` distinct values.

    Indices follow ascending value, except that 0.0 always takes index 0.
    """
    values = long_features(rows, cols).distinct()
    small = (values.groupBy("feature").agg(F.count("*").alias("m"))
             .where(F.col("m") <= max_categories).select("feature"))
    chosen = values.join(small, "feature", "left_semi")
    w = Window.partitionBy("feature").orderBy((F.col("value") != 0.0).asc(), F.col("value").asc())
    return chosen.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("index"))


def categorical_slots(spark: SparkSession, tables: str) -> DataFrame:
    """Index values of the model features that have at most 20 distinct values."""
    return categorical_values(_train_rows(spark, tables))


CSV_ORDER = ["label", "view_times", "city_number", "location_number", "per_pay", "score",
             "comment_cnt", "shop_level", "pay_times", "avg_per_pay"]


def features_csv_roundtrip(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Training feature rows written as headerless CSV, read back by position as labelled vectors."""
    path = write_csv(_train_rows(spark, tables).select(*CSV_ORDER),
                     run_dir(spark, "features_csv_roundtrip", out))
    return read_labeled(spark, path, label_pos=1, feature_pos=[2, 5, 6, 7, 8, 9, 10])
