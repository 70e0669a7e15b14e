"""Profiling and audit jobs over the offline and online logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemkit.operators import features, profiling, segments, sketches
from redeemkit.sources.tables import (
    read_coupon_requests,
    read_offline_records,
    read_online_records,
)


def offline_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: shape, segment sizes and redemption rate of the offline log."""
    return segments.segment_counts(read_offline_records(spark, tables_dir))


def activity_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per merchant and per user, offline and online."""
    return profiling.activity_profile(
        read_offline_records(spark, tables_dir), read_online_records(spark, tables_dir)
    )


def activity_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most and five least active merchants and users, offline and online."""
    return profiling.activity_extremes(activity_profile_job(spark, tables_dir))


def offline_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten rows of the offline log under a fixed total order."""
    return profiling.offline_preview(read_offline_records(spark, tables_dir))


def redemptions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redeemed receipts divided by distinct known users."""
    return profiling.redemptions_per_user(read_offline_records(spark, tables_dir))


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describes the per-user purchase count (the missing-id group included)."""
    users = features.user_features(read_offline_records(spark, tables_dir))
    return profiling.feature_summary(users, "user_purchases")


def offline_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: missing tokens, NULLs, empties, near-miss nulls, padding, longest."""
    return profiling.validation_report(read_offline_records(spark, tables_dir))


def duplicate_offline_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once, with their number of copies."""
    return profiling.duplicate_rows(read_offline_records(spark, tables_dir))


def merchant_redemption_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, redemptions and redemption rate per merchant."""
    return profiling.redemption_rates_by(read_offline_records(spark, tables_dir), "merchant_id")


def discount_redemption_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, redemptions and redemption rate per discount text."""
    return profiling.redemption_rates_by(read_offline_records(spark, tables_dir), "discount_rate")


def distance_redemption_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, redemptions and redemption rate per distance text."""
    return profiling.redemption_rates_by(read_offline_records(spark, tables_dir), "distance")


def user_channel_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known shopper: offline rows beside online rows."""
    return profiling.channel_activity(
        read_offline_records(spark, tables_dir), read_online_records(spark, tables_dir)
    )


def request_cold_start_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests come from unseen users, for unseen merchants, or both."""
    return profiling.cold_start_summary(
        read_coupon_requests(spark, tables_dir), read_offline_records(spark, tables_dir)
    )


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct known users by a HyperLogLog sketch (about 1% off)."""
    return sketches.approx_distinct_users(read_offline_records(spark, tables_dir))


def approx_purchase_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of the per-user purchase count by a quantile sketch."""
    users = features.user_features(read_offline_records(spark, tables_dir))
    return sketches.approx_quartiles(users, "user_purchases")


def approx_heavy_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants holding at least 1% of the offline log's rows."""
    return sketches.heavy_merchants(read_offline_records(spark, tables_dir))


def redemption_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: redemptions by delay from receipt (before receipt, same
    day, within 15 days, later, undated) and the median delay in days."""
    return profiling.redemption_delays(read_offline_records(spark, tables_dir))


def discount_kind_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redemption rate by form of discount and distance band, junk texts apart."""
    return profiling.discount_kind_rates(read_offline_records(spark, tables_dir))


def coupon_sensitive_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers sorted by whether they buy with coupons, without, both ways or not at all."""
    return profiling.shopper_segments(read_offline_records(spark, tables_dir))


def online_offline_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline redemption rate of two-channel shoppers with and without online coupons."""
    return profiling.channel_overlap(
        read_offline_records(spark, tables_dir), read_online_records(spark, tables_dir)
    )
