"""Purchase-prediction models on feature rows, built from `pyspark.ml` stages.

The classifier standardises its features and fits unregularised logistic regression without
an intercept; the scaler and the classifier are saved together as one `PipelineModel`, so
scoring always sees features scaled exactly as in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The seven model features, in vector order; city and location codes are left out.
MODEL_FEATURES = ["view_times", "per_pay", "score", "comment_cnt", "shop_level", "pay_times",
                  "avg_per_pay"]

# Every numeric feature column, in feature-table order, for the unscaled variant.
ALL_FEATURES = ["view_times", "city_number", "location_number", "per_pay", "score",
                "comment_cnt", "shop_level", "pay_times", "avg_per_pay"]


def assemble(cols: list[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep")


def purchase_classifier(cols: list[str] = MODEL_FEATURES, scale: bool = True,
                        max_iter: int = 1000, tol: float = 1e-9) -> Pipeline:
    """Assembler, optional standard scaler, and logistic regression without intercept or penalty."""
    stages = [assemble(cols, "raw_features" if scale else "features")]
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features",
                                     withMean=True, withStd=True))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label_d",
                                     fitIntercept=False, regParam=0.0, elasticNetParam=0.0,
                                     standardization=False, maxIter=max_iter, tol=tol))
    return Pipeline(stages=stages)


def with_double_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label_d", F.col("label").cast("double"))


def fit_purchase_model(features: DataFrame, cols: list[str] = MODEL_FEATURES,
                       scale: bool = True) -> PipelineModel:
    return purchase_classifier(cols, scale).fit(with_double_label(features))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_summary(model: PipelineModel, cols: list[str] = MODEL_FEATURES) -> list[tuple]:
    """(feature, weight, mean, stddev) per feature; mean 0 and stddev 1 when nothing was scaled."""
    lr = model.stages[-1]
    weights = lr.coefficients.toArray()
    if len(model.stages) == 3:
        scaler = model.stages[1]
        means, stds = scaler.mean.toArray(), scaler.std.toArray()
    else:
        means, stds = [0.0] * len(cols), [1.0] * len(cols)
    return [(c, float(w), float(m), float(s)) for c, w, m, s in zip(cols, weights, means, stds)]


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """label (double), prediction (1.0 when P(purchase) > 0.5) and probability, one row per input row."""
    out = model.transform(with_double_label(features))
    p = vector_to_array("probability")[1]
    return out.select(F.col("label_d").alias("label"),
                      F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"),
                      p.alias("probability"))


def measured(model: PipelineModel, features: DataFrame) -> tuple[int, int, float | None, float | None]:
    """Rows, positives, mean log loss, and the chance that a random positive scores above a random negative.

    Equal scores count half. The loss of no rows and the chance with one class only are None.
    """
    scored = model.transform(with_double_label(features)).select("label_d", "rawPrediction")
    margin = vector_to_array("rawPrediction")[1] * F.when(F.col("label_d") > 0, 1.0).otherwise(-1.0)
    loss = F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    rows, positives, mean = scored.agg(F.count("*"), F.count_if(F.col("label_d") > 0), F.avg(loss)).first()
    if positives in (0, rows):
        return rows, positives, mean, None
    ranks = BinaryClassificationEvaluator(labelCol="label_d", metricName="areaUnderROC", numBins=0)
    return rows, positives, mean, ranks.evaluate(scored)


def fit_stage2_tree(rows: DataFrame, cols: list[str], max_depth: int = 3,
                    max_bins: int = 32) -> PipelineModel:
    """Gini decision tree on continuous features (e.g. first-stage prediction and city code)."""
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label_d", impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, seed=7)
    return Pipeline(stages=[assemble(cols), tree]).fit(with_double_label(rows))


def fit_tree_regressor(rows: DataFrame, cols: list[str], max_categories: int = 20,
                       max_depth: int = 5) -> PipelineModel:
    """Indexes low-cardinality slots, then fits a regression tree of the label."""
    stages = [assemble(cols, "raw_features"),
              VectorIndexer(inputCol="raw_features", outputCol="features",
                            maxCategories=max_categories, handleInvalid="keep"),
              DecisionTreeRegressor(featuresCol="features", labelCol="label_d",
                                    maxDepth=max_depth, seed=7)]
    return Pipeline(stages=stages).fit(with_double_label(rows))
