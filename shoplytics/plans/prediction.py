"""Training and applying the purchase-prediction models.

Profiles come from the history month; the classifier is trained on the train month's feature
rows (every positive, a 14% sample of negatives) and applied to the test month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.times import LABEL_PERIODS
from shoplytics.operators import models
from shoplytics.operators.shops import encode_shops, shop_attributes
from shoplytics.operators.spread import spread
from shoplytics.plans.common import Inputs, run_dir, written
from shoplytics.plans.features import (FEATURE_COLUMNS, all_feature_rows, feature_rows, history_profiles,
                                       holdout, location_feature_rows)
from shoplytics.plans.labelling import sampled_examples
from shoplytics.session import stored

STAGE2_SEED = 20160802


def sampled_feature_rows(inp: Inputs) -> DataFrame:
    """Feature rows of every positive and the sampled negatives, train and test months."""
    return feature_rows(sampled_examples(inp), shop_attributes(encode_shops(inp.shops)), history_profiles(inp))


def train(spark: SparkSession, tables: str, out: str | None = None,
          cols: list[str] = models.MODEL_FEATURES, scale: bool = True) -> tuple[str, DataFrame]:
    """Writes the sampled training rows, fits and saves the model; returns (model path, summary)."""
    path = run_dir(spark, "purchase_model" if scale else "purchase_model_unscaled", out)
    rows = sampled_feature_rows(Inputs(spark, tables).with_typed_events()).where(F.col("period") == "train")
    train_rows = written(spark, rows.select(*FEATURE_COLUMNS), f"{path}/training_rows")
    model = models.fit_purchase_model(train_rows, cols, scale)
    models.save_model(model, f"{path}/model")
    summary = spark.createDataFrame(models.model_summary(model, cols),
                                    "feature string, weight double, mean double, stddev double")
    return f"{path}/model", summary


def purchase_model_train(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Per feature: fitted weight and the training mean and standard deviation used to scale it."""
    return train(spark, tables, out)[1]


def purchase_model_score(spark: SparkSession, tables: str, model_path: str | None = None,
                         out: str | None = None) -> DataFrame:
    """Loads the saved model and predicts every test-month feature row; writes the predictions."""
    path = run_dir(spark, "purchase_model_score", out)
    if model_path is None:
        model_path = train(spark, tables, f"{path}/trained")[0]
    model = models.load_model(model_path)
    rows = all_feature_rows(Inputs(spark, tables)).where(F.col("period") == "test")
    return written(spark, models.score(model, rows), f"{path}/predictions")


def purchase_prediction(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """End to end: June profiles, sampled July and August features, train July, score August."""
    path = run_dir(spark, "purchase_prediction", out)
    inp = Inputs(spark, tables).with_typed_events()
    rows = written(spark, sampled_feature_rows(inp), f"{path}/features", partition_by=["period"])
    model = models.fit_purchase_model(rows.where(F.col("period") == "train"))
    models.save_model(model, f"{path}/model")
    scored = models.score(models.load_model(f"{path}/model"), rows.where(F.col("period") == "test"))
    return written(spark, scored, f"{path}/predictions")


def purchase_model_unscaled(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Variant: logistic regression on all nine raw feature columns, no scaling."""
    return train(spark, tables, out, cols=models.ALL_FEATURES, scale=False)[1]


def _split_rows(spark: SparkSession, rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """`rows` computed once and written in a part to fit (90%) and one to score, both read back.

    Alike rows take next to no room in files but much in memory, so those to fit are dealt over more tasks.
    """
    fit_part, score_part = holdout(stored(rows, "tree-rows"), 0.1, STAGE2_SEED)
    parts = fit_part.withColumn("part", F.lit("fit")).unionByName(score_part.withColumn("part", F.lit("score")))
    table = written(spark, parts, f"{path}/rows", partition_by=["part"])
    return spread(table.where(F.col("part") == "fit")), table.where(F.col("part") == "score")


def stage2_tree(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Depth-3 Gini tree on (first-stage prediction, city code), trained on 90%, scored on 10%."""
    path = run_dir(spark, "stage2_tree", out)
    model_path, _ = train(spark, tables, f"{path}/stage1")
    stage1 = models.load_model(model_path)
    rows = all_feature_rows(Inputs(spark, tables).with_typed_events()).where(F.col("period") == "test")
    scored = stage1.transform(models.with_double_label(rows)).select(
        F.col("prediction").alias("predict"), "label", "city_number")
    fit_part, score_part = _split_rows(spark, scored, path)
    tree = models.fit_stage2_tree(fit_part, ["predict", "city_number"])
    models.save_model(tree, f"{path}/model")
    out_rows = tree.transform(models.with_double_label(score_part)).select(
        "predict", "city_number", F.col("label_d").alias("label"), "prediction")
    return written(spark, out_rows, f"{path}/predictions")


def tree_regression(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Indexes low-cardinality features, fits a regression tree on 90% of rows, scores the 10%."""
    path = run_dir(spark, "tree_regression", out)
    rows = all_feature_rows(Inputs(spark, tables).with_typed_events()).where(F.col("period") == "train")
    fit_part, score_part = _split_rows(spark, rows.select(*FEATURE_COLUMNS), path)
    model = models.fit_tree_regressor(fit_part, models.MODEL_FEATURES)
    models.save_model(model, f"{path}/model")
    return model.transform(models.with_double_label(score_part)).select(
        F.col("label_d").alias("label"), "prediction")


def purchase_model_comparison(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The classifier without and with the shop's location_id, both measured on the train and test months."""
    path = run_dir(spark, "purchase_model_comparison", out)
    rows = written(spark, location_feature_rows(Inputs(spark, tables).with_typed_events()),
                   f"{path}/features", partition_by=["period"])
    fitted, unseen = (rows.where(F.col("period") == name) for name in LABEL_PERIODS)
    found = []
    for name, extra in (("base", []), ("location", ["location_id"])):
        model = models.fit_purchase_model(fitted, models.MODEL_FEATURES + extra)
        models.save_model(model, f"{path}/{name}")
        train_rows, _, train_loss, _ = models.measured(model, fitted)
        test_rows, positives, test_loss, auc = models.measured(model, unseen)
        found.append((name, train_rows, test_rows, positives, train_loss, test_loss, auc))
    return spark.createDataFrame(found, "model string, train_rows long, test_rows long, test_positives long, "
                                        "train_loss double, test_loss double, auc double")
