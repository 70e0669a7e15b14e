"""Jobs that turn landed CSV lines into typed tables and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.config import job_output_dir
from redeemkit.operators.deliveries import merge_deliveries
from redeemkit.schemas import (
    MERCHANT_COUNT_FILES,
    OFFLINE_COLUMNS,
    OFFLINE_FILES,
    REQUEST_FILES,
    USER_COUNT_FILES,
)
from redeemkit.sources import landed
from redeemkit.sources.staging import materialize
from redeemkit.sources.tables import read_landed_lines, read_receipt_deliveries


def ingest_kind(lines: DataFrame, kind, out: str, with_date: bool = False) -> DataFrame:
    """Writes one folder's accepted rows to ``{out}/records`` and its rejected
    lines to ``{out}/quarantine``; returns the written records."""
    records = landed.reload_counts(lines, kind) if kind.count_columns else landed.parse_records(lines, kind)
    if with_date:
        records = records.withColumn("date", F.lit(None).cast("string"))
    written = materialize(records, path=f"{out}/records")
    materialize(landed.rejected_lines(landed.lines_of(lines, kind), [kind]), path=f"{out}/quarantine")
    return written


def offline_log_ingest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parses landed offline-log lines into the typed 7-column table.

    Header lines are dropped; lines with another field count go to the
    quarantine with their file name, line number and field count.
    """
    out = output_dir or job_output_dir(spark, "offline_ingest")
    return ingest_kind(read_landed_lines(spark, tables_dir), OFFLINE_FILES, out)


def request_file_ingest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parses landed scoring-request lines into typed requests with ``date`` NULL."""
    out = output_dir or job_output_dir(spark, "request_ingest")
    return ingest_kind(read_landed_lines(spark, tables_dir), REQUEST_FILES, out, with_date=True)


def user_count_reload(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reloads per-user count files; an empty count is 0, a bad one fails the job.
    Lines with another field count go to the quarantine."""
    out = output_dir or job_output_dir(spark, "user_counts")
    return ingest_kind(read_landed_lines(spark, tables_dir), USER_COUNT_FILES, out)


def merchant_count_reload(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reloads per-merchant count files; ``m,5,,`` is kept as (5, 0, 0).
    Lines with another field count go to the quarantine."""
    out = output_dir or job_output_dir(spark, "merchant_counts")
    return ingest_kind(read_landed_lines(spark, tables_dir), MERCHANT_COUNT_FILES, out)


def rejected_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line its reader rejects, with field count and reason."""
    return landed.rejected_lines(read_landed_lines(spark, tables_dir))


def landed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines by outcome, and whether another file is an exact copy."""
    return landed.file_audit(read_landed_lines(spark, tables_dir))


def receipt_delivery_merge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merges delivered receipt revisions into a log that holds each receipt once.

    The log is written as the table ``offline_records`` of ``output_dir``, where the
    other jobs can read it.
    """
    out = output_dir or job_output_dir(spark, "receipt_merge")
    merged = materialize(merge_deliveries(read_receipt_deliveries(spark, tables_dir)), path=f"{out}/receipts.parquet")
    merged.select(*OFFLINE_COLUMNS).write.parquet(f"{out}/offline_records.parquet")
    return merged
