"""Jobs over the offline log's segments: sample files and segment extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.config import job_output_dir
from redeemkit.operators import segments
from redeemkit.schemas import OFFLINE_COLUMNS
from redeemkit.sources.files import read_sample_files, write_samples
from redeemkit.sources.staging import materialize
from redeemkit.sources.tables import read_offline_records


def _write_sample_sets(spark, tables_dir, out) -> DataFrame:
    """Labels every receipt in one scan, keeps the result, writes both sets from it."""
    labelled = materialize(
        segments.labelled_receipts(read_offline_records(spark, tables_dir)),
        path=f"{out}/receipts.parquet",
    )
    write_samples(labelled.where(F.col("label") == 1), f"{out}/positives")
    write_samples(labelled.where(F.col("label") == 0), f"{out}/negatives")
    return labelled


def sample_split_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Splits receipts into redeemed (label 1) and unredeemed (label 0) samples.

    Writes ``positives`` and ``negatives`` under ``output_dir``, each one
    headerless CSV file with missing values as ``null``; an existing target
    fails the job.  Returns every receipt with its label.
    """
    out = output_dir or job_output_dir(spark, "sample_split")
    return _write_sample_sets(spark, tables_dir, out)


def sample_round_trip(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Writes both sample sets and reads them back with the offline-log reader.

    A row comes back unchanged unless its text ends in an empty field or a
    value holds a comma or line break; such lines do not parse and are lost,
    as they would be for any consumer of these files.
    """
    out = output_dir or job_output_dir(spark, "sample_round_trip")
    _write_sample_sets(spark, tables_dir, out)
    back_pos = read_sample_files(spark, f"{out}/positives").withColumn("label", F.lit(1))
    back_neg = read_sample_files(spark, f"{out}/negatives").withColumn("label", F.lit(0))
    return back_pos.unionByName(back_neg).select(
        *OFFLINE_COLUMNS, F.col("label").cast("int").alias("label")
    )


def normalized_offline_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offline log with ``null`` turned into SQL NULL, all else byte for byte."""
    return segments.normalized_log(read_offline_records(spark, tables_dir))


def coupon_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the offline log that carry a coupon."""
    return segments.coupon_receipts(read_offline_records(spark, tables_dir))


def couponless_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without a coupon: plain purchases and idle rows."""
    return segments.couponless_rows(read_offline_records(spark, tables_dir))


def idle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with neither coupon nor purchase (expected to be absent)."""
    return segments.idle_rows(read_offline_records(spark, tables_dir))


def purchase_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a purchase, with or without a coupon."""
    return segments.purchase_rows(read_offline_records(spark, tables_dir))
