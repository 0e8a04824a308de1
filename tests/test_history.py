"""Payments from all sources, typed events read by month, backtests and the comparison of models."""

from collections import Counter

import pytest
from shoplytics.plans import labelling, prediction
from shoplytics.plans.common import Inputs


def test_typed_events_are_read_by_month(spark, sf0001, tmp_path):
    raw = Inputs(spark, sf0001)
    typed = raw.with_typed_events(str(tmp_path / "events"))
    for name, months in (("user_pay", ("history",)), ("user_view", None)):
        want, got = raw.periodic(name, months), typed.periodic(name, months)
        assert Counter(got.select(*want.columns).collect()) == Counter(want.collect())
    # Plans show filters in full only if they may be long enough.
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = typed.periodic("user_pay", ("history",))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = plan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert "source" in filters and "history" in filters and "time_stamp" not in plan
    assert Counter(labelling.all_examples(typed).collect()) == Counter(labelling.all_examples(raw).collect())


def test_models_are_compared_on_the_same_rows(spark, sf0001, tmp_path):
    base, located = prediction.purchase_model_comparison(spark, sf0001, str(tmp_path / "out")).collect()
    assert (base.model, located.model) == ("base", "location") and base[1:4] == located[1:4]
    assert located.train_loss <= base.train_loss + 1e-9
    rows = spark.read.parquet(str(tmp_path / "out/features"))
    assert "location_id" in rows.columns and "city_number" not in rows.columns
    from shoplytics.operators import models
    scored = models.score(models.load_model(str(tmp_path / "out/base")), rows.where("period = 'test'")).toPandas()
    ranks = scored["probability"].rank()
    ones = scored["label"] == 1
    auc = (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())
    assert base.test_rows == len(scored) and base.test_positives == ones.sum() and base.auc == pytest.approx(auc, abs=1e-6)
