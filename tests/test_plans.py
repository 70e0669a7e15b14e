"""Plan shape: one scan per feature table, filters in the scan, no Python UDFs."""

from __future__ import annotations

import pytest

from redeemkit.operators import features, segments
from redeemkit.plans import feature_jobs, profiles, samples
from redeemkit.sources.tables import read_offline_records


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_tables_scan_the_log_once(spark, small):
    log = read_offline_records(spark, small)
    for table in (features.user_features(log), features.merchant_features(log)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1


def test_segment_filters_reach_the_scan(spark, small):
    plan = segments.coupon_receipts(read_offline_records(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(coupon_id), Not(EqualTo(coupon_id,null))]" in plan
    assert "ReadSchema: struct<user_id:string,merchant_id:string,coupon_id:string" in plan


def test_profile_reads_only_needed_columns(spark, small):
    plan = profiles.activity_profile_job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:string,merchant_id:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        feature_jobs.training_table_job,
        feature_jobs.scoring_table_job,
        samples.normalized_offline_records,
        profiles.offline_validation_report,
        profiles.activity_extremes,
    ],
)
def test_no_python_udf_in_plans(spark, small, job):
    plan = executed_plan(job(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in plan


def test_small_count_table_is_broadcast(spark, small):
    plan = executed_plan(feature_jobs.training_table_job(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
