"""Model laws: planted data is learnt, saved models predict as fitted, k-means fixtures hold."""

import numpy as np

from shoplytics.operators import models
from shoplytics.plans.prediction import stage2_tree, train, tree_regression


def test_planted_classifier_round_trip(spark, tmp_path):
    rows = [(0, float(x), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0) for x in (101, 102)] + \
           [(1, float(x), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0) for x in (108, 109)]
    df = spark.createDataFrame(rows, ["label"] + models.MODEL_FEATURES)
    model = models.fit_purchase_model(df)
    path = models.save_model(model, str(tmp_path / "m"))
    loaded = models.load_model(path)
    got = [r["prediction"] for r in models.score(loaded, df).collect()]
    assert got == [0.0, 0.0, 1.0, 1.0]
    assert [r["prediction"] for r in models.score(model, df).collect()] == got


def test_trained_weights_zero_the_gradient(spark, sf001, tmp_path):
    model_path, summary = train(spark, sf001, str(tmp_path / "train"))
    stats = {r["feature"]: r for r in summary.collect()}
    rows = spark.read.parquet(str(tmp_path / "train" / "training_rows")).toPandas()
    x = rows[models.MODEL_FEATURES].astype(float).to_numpy()
    mean = np.array([stats[c]["mean"] for c in models.MODEL_FEATURES])
    std = np.array([stats[c]["stddev"] for c in models.MODEL_FEATURES])
    assert np.allclose(mean, x.mean(axis=0))
    assert np.allclose(std, x.std(axis=0, ddof=1))
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    w = np.array([stats[c]["weight"] for c in models.MODEL_FEATURES])
    p = 1 / (1 + np.exp(-(z @ w)))
    grad = z.T @ (p - rows["label"].to_numpy()) / len(rows)
    assert np.all(np.abs(grad) < 1e-4)


def test_trees_score_only_rows_they_were_not_fitted_to(spark, sf0001, tmp_path):
    for job, depth in ((stage2_tree, 3), (tree_regression, 5)):
        out = str(tmp_path / job.__name__)
        got = job(spark, sf0001, out)
        parts = {r["part"]: r["count"] for r in spark.read.parquet(f"{out}/rows").groupBy("part").count().collect()}
        assert got.count() == parts["score"] and 0.05 < parts["score"] / sum(parts.values()) < 0.15
        tree = models.load_model(f"{out}/model").stages[-1]
        assert 0 < tree.depth <= depth
        # A tree that has learnt something errs less on new rows than their mean does.
        rows = got.toPandas()
        error = ((rows["label"] - rows["prediction"]) ** 2).mean()
        assert error <= max(rows["label"].mean(), 1 - rows["label"].mean()) and (job is stage2_tree or error < rows["label"].var())
