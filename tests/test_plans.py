"""Plan checks: no Cartesian products or Python evaluation in the core jobs."""

import pytest

from shoplytics.plans import features, interactions, labelling, prepare, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    prepare.payment_dedup, prepare.every_59th_payment, prepare.shop_attributes,
    labelling.views_before_payment, labelling.unconverted_views, labelling.shop_conversion,
    labelling.negative_sample, features.label_distribution, features.holdout_split,
    interactions.user_vectors, interactions.user_shop_map, interactions.top_user_shop_pairs,
    reports.data_quality_report, reports.approx_top_shops, reports.city_payment_summary,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_cartesian_product_or_python(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                   "ArrowEvalPython"):
        assert banned not in plan


def test_lookback_join_is_keyed_on_day_bucket(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(labelling.views_before_payment(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "bucket" in plan
