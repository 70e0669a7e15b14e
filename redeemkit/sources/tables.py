"""Readers for the Parquet tables the jobs receive.

A table lives at ``{tables_dir}/{name}.parquet``, a single file or a folder
of part files.  Schemas are explicit: every column is raw text, exactly as
delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemkit.schemas import (
    LANDED_SCHEMA,
    OFFLINE_COLUMNS,
    ONLINE_COLUMNS,
    REQUEST_COLUMNS,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_offline_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offline log: one coupon receipt, purchase, or both per row."""
    return read_table(spark, tables_dir, "offline_records").select(*OFFLINE_COLUMNS)


def read_online_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The online activity log: clicks, purchases and coupon receipts."""
    return read_table(spark, tables_dir, "online_records").select(*ONLINE_COLUMNS)


def read_coupon_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupons to score: the six first offline columns."""
    return read_table(spark, tables_dir, "coupon_requests").select(*REQUEST_COLUMNS)


def read_receipt_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered revisions of coupon receipts, each with its receipt's id."""
    return read_table(spark, tables_dir, "receipt_deliveries").select(
        "delivery_id", "receipt_id", "revision", *OFFLINE_COLUMNS
    )


def read_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV lines as delivered, one row per physical line."""
    return read_table(spark, tables_dir, "landed_lines").select(
        *[f.name for f in LANDED_SCHEMA.fields]
    )
