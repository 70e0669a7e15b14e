"""Jobs that build, reload, merge and attach the history counts."""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.config import job_output_dir
from redeemkit.operators import features
from redeemkit.operators.forest import feature_array, with_holdout
from redeemkit.operators.segments import (
    labelled_receipts,
    labelled_samples,
    negative_samples,
    positive_samples,
)
from redeemkit.schemas import (
    COUNT_TABLE,
    FEATURE_COLUMNS,
    MERCHANT_COUNTS,
    MERCHANT_FILE_HEADER,
    OFFLINE_COLUMNS,
    RECEIPT_KEYS,
    USER_COUNTS,
    USER_FILE_HEADER,
)
from redeemkit.sources.files import (
    read_quoted_csv,
    write_merchant_table,
    write_samples,
    write_user_table,
)
from redeemkit.sources.landed import parse_offline_lines
from redeemkit.sources.staging import materialize, spread, stored_versions
from redeemkit.sources.tables import (
    read_coupon_requests,
    read_landed_lines,
    read_offline_records,
)


def user_feature_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Per user: redeemed receipts and all purchases, zero-filled.

    The table is computed once, kept as Parquet, and written as one
    headerless CSV file (``users``) from that copy.
    """
    out = output_dir or job_output_dir(spark, "user_features")
    users = materialize(features.user_features(read_offline_records(spark, tables_dir)), path=f"{out}/users.parquet")
    write_user_table(users, f"{out}/users")
    return users


def redeemer_feature_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The redeemers-only user table: both counts equal the user's redemptions."""
    out = output_dir or job_output_dir(spark, "redeemer_features")
    users = materialize(features.redeemer_features(read_offline_records(spark, tables_dir)), path=f"{out}/redeemers.parquet")
    write_user_table(users, f"{out}/redeemers")
    return users


def merchant_feature_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Per merchant: receipts, redemptions and purchases, zero-filled, written as CSV."""
    out = output_dir or job_output_dir(spark, "merchant_features")
    merchants = materialize(features.merchant_features(read_offline_records(spark, tables_dir)), path=f"{out}/merchants.parquet")
    write_merchant_table(merchants, f"{out}/merchants")
    return merchants


def training_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per receipt with its user's and merchant's counts and its label."""
    return features.training_table(read_offline_records(spark, tables_dir))


def scoring_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per scoring request with the five counts; unseen ids get zeros."""
    users, merchants = features.history_counts(read_offline_records(spark, tables_dir))
    return features.scoring_table(read_coupon_requests(spark, tables_dir), users, merchants)


def point_in_time_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with only what was known before each coupon was received."""
    return features.point_in_time_table(read_offline_records(spark, tables_dir))


def _stored_prior_counts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        materialize(features.prior_user_counts(lines), "prior-users"),
        materialize(features.prior_merchant_counts(lines), "prior-merchants"),
    )


def prior_count_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows whose counts come from an earlier period's count files."""
    lines = read_landed_lines(spark, tables_dir)
    return features.training_table(read_offline_records(spark, tables_dir), *_stored_prior_counts(lines))


def prior_count_scoring_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring rows with counts reloaded from the earlier period's count files."""
    lines = read_landed_lines(spark, tables_dir)
    return features.scoring_table(read_coupon_requests(spark, tables_dir), *_stored_prior_counts(lines))


def _upsert(spark, folder, first, batch, key, columns) -> DataFrame:
    """Merges ``batch`` into the latest version of the table in ``folder`` (into
    ``first`` if there is none yet) and stores the result as the next version."""
    latest, new = stored_versions(spark, folder)
    stored = spark.read.parquet(latest) if latest else first
    return materialize(features.merge_counts(stored, batch, key, columns), path=new)


def user_features_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Adds this period's per-user counts to the stored user table, inserting new users.

    The stored table in ``output_dir`` starts as the earlier period's count files
    (summed per id) and gains a version with every run.  Running the job twice with
    the same batch counts the batch twice.
    """
    out = output_dir or job_output_dir(spark, "user_upsert")
    lines = read_landed_lines(spark, tables_dir)
    batch = features.user_features(read_offline_records(spark, tables_dir))
    return _upsert(
        spark, f"{out}/users", features.prior_user_counts(lines), batch, "user_id", USER_COUNTS
    )


def merchant_features_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Adds this period's per-merchant counts to the stored merchant table."""
    out = output_dir or job_output_dir(spark, "merchant_upsert")
    lines = read_landed_lines(spark, tables_dir)
    batch = features.merchant_features(read_offline_records(spark, tables_dir))
    return _upsert(
        spark,
        f"{out}/merchants",
        features.prior_merchant_counts(lines),
        batch,
        "merchant_id",
        MERCHANT_COUNTS,
    )


def incremental_prior_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Adds the landed log to the stored counts month by month and writes each month's
    count files, ready as the prior counts of the next month.

    A month is a folder of the landed log.  It starts from the counts that the month
    before stored, so months run one after the other, in text order; the log itself is
    read and counted once for all of them.  Each month leaves ``users`` and
    ``merchants`` (one headerless CSV file each) in its own folder of ``output_dir``.
    """
    out = output_dir or job_output_dir(spark, "monthly_counts")
    lines = read_landed_lines(spark, tables_dir)
    logged = materialize(features.monthly_counts(parse_offline_lines(lines)), path=f"{out}/logged")
    months = sorted(row.month for row in logged.select("month").distinct().collect())
    stored = features.one_count_table(features.prior_user_counts(lines), features.prior_merchant_counts(lines))
    tables = [spark.createDataFrame([], f"month string, {COUNT_TABLE}")]
    for month in months:
        folder = f"{out}/month-{quote(month, safe='')}"
        counted = features.add_counts(stored, logged.where(F.col("month") == month))
        stored = materialize(counted, path=f"{folder}/counts")
        users, merchants = features.two_count_tables(stored)
        write_user_table(users, f"{folder}/users")
        write_merchant_table(merchants, f"{folder}/merchants")
        tables.append(stored.select(F.lit(month).alias("month"), *stored.columns))
    return reduce(DataFrame.unionByName, tables).withColumn(
        "line", F.concat_ws(",", "id", "coupons", "redemptions", "purchases")
    )


def headed_file_handoff(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Writes samples and count tables as CSV files with headers, and builds the training
    rows from these files alone.

    Values are quoted where they need it, so every receipt comes back unchanged.
    """
    out = output_dir or job_output_dir(spark, "headed_files")
    log = read_offline_records(spark, tables_dir)
    users, merchants = features.history_counts(log)
    write_samples(positive_samples(log), f"{out}/positives", header=True, quoted=True)
    write_samples(negative_samples(log), f"{out}/negatives", header=True, quoted=True)
    write_user_table(users, f"{out}/users", header=USER_FILE_HEADER, quoted=True)
    write_merchant_table(merchants, f"{out}/merchants", header=MERCHANT_FILE_HEADER, quoted=True)

    def counts(name, header, columns):
        table = read_quoted_csv(spark, f"{out}/{name}")
        named = [F.col(h).cast("bigint").alias(c) for h, c in zip(header[1:], columns)]
        return materialize(table.select(header[0], *named), f"headed-{name}")

    receipts = labelled_samples(read_quoted_csv(spark, f"{out}/positives"), read_quoted_csv(spark, f"{out}/negatives"))
    sides = features.history_sides(
        counts("users", USER_FILE_HEADER, USER_COUNTS), counts("merchants", MERCHANT_FILE_HEADER, MERCHANT_COUNTS)
    )
    return features.join_all_counts(spread(receipts), sides).select(*OFFLINE_COLUMNS, *FEATURE_COLUMNS, "label")


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training row's five counts as one ordered ``array<double>``."""
    rows = features.training_table(read_offline_records(spark, tables_dir))
    return rows.select(*RECEIPT_KEYS, "label", feature_array(FEATURE_COLUMNS).alias("features"))


def holdout_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training row with its seeded hash bucket and side."""
    rows = labelled_receipts(read_offline_records(spark, tables_dir))
    return with_holdout(rows).select(*RECEIPT_KEYS, "label", "bucket", "split")
