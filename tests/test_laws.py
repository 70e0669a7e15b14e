"""Laws the jobs promise, checked on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from redeemkit.operators import segments
from redeemkit.plans import feature_jobs, ingest, profiles
from redeemkit.sources.tables import read_coupon_requests, read_offline_records, read_online_records


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def profile(spark, tables):
    return profiles.offline_profile_job(spark, tables).first().asDict()


def sums(df, *cols):
    return df.agg(*[F.sum(c).alias(c) for c in cols]).first().asDict()


def test_segments_add_up(profile):
    p = profile
    assert p["receipts"] + p["couponless"] == p["rows"]
    assert p["positives"] + p["negatives"] == p["receipts"]
    assert p["idle"] <= p["couponless"]


def test_user_counts_sum_to_the_log(spark, tables, profile):
    users = feature_jobs.user_feature_job(spark, tables)
    total = sums(users, "user_redemptions", "user_purchases")
    assert total == {"user_redemptions": profile["positives"], "user_purchases": profile["purchases"]}
    assert users.where(F.col("user_redemptions") > F.col("user_purchases")).count() == 0


def test_merchant_counts_are_consistent(spark, tables, profile):
    m = feature_jobs.merchant_feature_job(spark, tables)
    total = sums(m, "merchant_coupons", "merchant_redemptions", "merchant_purchases")
    assert total["merchant_coupons"] == profile["receipts"]
    assert total["merchant_redemptions"] == profile["positives"]
    bad = m.where(
        (F.col("merchant_redemptions") > F.col("merchant_coupons"))
        | (F.col("merchant_redemptions") > F.col("merchant_purchases"))
    )
    assert bad.count() == 0


def test_joins_keep_every_row(spark, tables, profile):
    training = feature_jobs.training_table_job(spark, tables)
    assert training.count() == profile["receipts"]
    assert training.where("label = 1").count() == profile["positives"]
    scoring = feature_jobs.scoring_table_job(spark, tables)
    assert scoring.count() == read_coupon_requests(spark, tables).count()


def test_activity_sums_to_each_table(spark, tables):
    act = profiles.activity_profile_job(spark, tables)
    rows = {"offline": read_offline_records(spark, tables).count(), "online": read_online_records(spark, tables).count()}
    for r in act.groupBy("source", "key_kind").agg(F.sum("row_count").alias("n")).collect():
        assert r["n"] == rows[r["source"]]


@pytest.mark.parametrize("job", ["merchant_redemption_rates", "discount_redemption_rates", "distance_redemption_rates"])
def test_rates_sum_and_stay_in_range(spark, tables, profile, job):
    df = getattr(profiles, job)(spark, tables)
    assert sums(df, "receipts", "redemptions") == {"receipts": profile["receipts"], "redemptions": profile["positives"]}
    assert df.where((F.col("redemption_rate") < 0) | (F.col("redemption_rate") > 1)).count() == 0


def test_file_audit_adds_up_and_copies_match(spark, tables):
    audit = ingest.landed_file_audit(spark, tables)
    assert audit.where(F.col("lines") != F.col("header_lines") + F.col("accepted_lines") + F.col("rejected_lines")).count() == 0
    copies = audit.where("copy_of_other").collect()
    assert copies, "the tables deliver at least one file twice"
    shapes = {(r["lines"], r["header_lines"], r["accepted_lines"], r["rejected_lines"]) for r in copies}
    assert len(shapes) <= len(copies) // 2


def test_duplicates_match_exact_deduplication(spark, tables):
    dup = profiles.duplicate_offline_rows(spark, tables)
    log = segments.normalized_log(read_offline_records(spark, tables))
    removed = log.count() - log.distinct().count()
    assert dup.agg(F.sum("copies")).first()[0] - dup.count() == removed


def test_channel_rows_are_never_empty(spark, tables):
    ch = profiles.user_channel_activity(spark, tables)
    assert ch.where((F.col("offline_rows") == 0) & (F.col("online_rows") == 0)).count() == 0
    assert ch.where(F.col("user_id").isNull()).count() == 0


def test_cold_start_counts_are_ordered(spark, tables):
    r = profiles.request_cold_start_summary(spark, tables).first()
    assert r["unseen_both"] <= min(r["unseen_user"], r["unseen_merchant"])
    assert max(r["unseen_user"], r["unseen_merchant"]) <= r["requests"]
