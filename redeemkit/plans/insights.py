"""Jobs that explain how shoppers use coupons and stores: spells of shopping, how long
coupons stay open, what a coupon changes, and which stores share their shoppers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemkit.config import job_output_dir
from redeemkit.operators import affinity, network, profiling, shoppers
from redeemkit.schemas import ONLINE_COLUMNS
from redeemkit.sources.files import read_online_log, write_csv_lines
from redeemkit.sources.staging import materialize
from redeemkit.sources.tables import read_coupon_requests, read_offline_records, read_online_records

LOG_DAYS = ("20160101", "20160630")
# The month whose coupons are judged, and the one in which shoppers may buy more for it.
TREATMENT_DAYS, OUTCOME_DAYS = ("20160401", "20160430"), ("20160501", "20160531")


def shopping_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper's purchases in spells that a pause of over a week parts."""
    return shoppers.shopping_spells(read_offline_records(spark, tables_dir))


def redemption_survival_curves(spark: SparkSession, tables_dir: str, log_days: tuple[str, str] = LOG_DAYS) -> DataFrame:
    """The share of coupons still open after each day, by form of discount."""
    return shoppers.redemption_survival(read_offline_records(spark, tables_dir), *log_days)


def coupon_uplift(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None,
    treatment: tuple[str, str] = TREATMENT_DAYS, outcome: tuple[str, str] = OUTCOME_DAYS,
) -> DataFrame:
    """Whether a coupon makes shoppers buy more, among those equally likely to get one.

    How alike the compared shoppers are is written as the table ``likeness``.
    """
    out = output_dir or job_output_dir(spark, "coupon_uplift")
    uplift, likeness = shoppers.coupon_uplift(read_offline_records(spark, tables_dir), treatment, outcome)
    likeness.write.parquet(f"{out}/likeness.parquet")
    return uplift


def redemption_rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redemption rates by form of discount and distance, with 95% intervals."""
    return shoppers.redemption_rate_intervals(read_offline_records(spark, tables_dir))


def merchant_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores ranked by their place in the network of shoppers."""
    return network.merchant_importance(read_offline_records(spark, tables_dir))


def merchants_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules for joint coupons: who buys at these stores also buys at that one."""
    return network.bought_together(read_offline_records(spark, tables_dir))


def request_merchant_affinity(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """How well each requested coupon's store suits its shopper, by what similar ones buy.

    How well affinity ranks held-out purchases, beside the stores' popularity, is written
    as the table ``ranking``.
    """
    out = output_dir or job_output_dir(spark, "request_merchant_affinity")
    pairs = affinity.bought_pairs(read_offline_records(spark, tables_dir))
    affinity.ranking_quality(pairs).write.parquet(f"{out}/ranking.parquet")
    return affinity.request_affinity(read_coupon_requests(spark, tables_dir), pairs)


def online_csv_activity(spark: SparkSession, csv_path: str) -> DataFrame:
    """Rows per shop and per shopper of an online log in CSV files with header lines."""
    log = materialize(read_online_log(spark, csv_path).select("merchant_id", "user_id"), "online-log")
    return profiling.activity_counts(log, "online").drop("source")


def online_file_activity_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the online log as CSV files with headers, and profiles it from these alone."""
    out = output_dir or job_output_dir(spark, "online_files")
    log = read_online_records(spark, tables_dir)
    write_csv_lines(log, ONLINE_COLUMNS, f"{out}/online", header=True, quoted=True, single_file=False)
    return online_csv_activity(spark, f"{out}/online")
