"""Segments of the offline log and the labelled samples drawn from it.

``coupon_id`` and ``date`` split the log into four segments: redeemed
receipts (coupon and purchase), unredeemed receipts (coupon, no purchase),
plain purchases and idle rows.  Every filter tests raw columns so it reaches
the Parquet scan; the surviving rows are then normalised (``null`` to NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.functions.missing import bought, has_coupon, normalized, redeemed
from redeemkit.schemas import OFFLINE_COLUMNS


def _normalized_rows(df: DataFrame) -> DataFrame:
    return df.select(*[normalized(c) for c in OFFLINE_COLUMNS])


def normalized_log(log: DataFrame) -> DataFrame:
    """Every row, with the missing token turned into NULL and nothing else changed."""
    return _normalized_rows(log)


def coupon_receipts(log: DataFrame) -> DataFrame:
    """Rows that carry a coupon."""
    return _normalized_rows(log.where(has_coupon()))


def couponless_rows(log: DataFrame) -> DataFrame:
    """Rows without a coupon: plain purchases and idle rows."""
    return _normalized_rows(log.where(~has_coupon()))


def idle_rows(log: DataFrame) -> DataFrame:
    """Rows with neither coupon nor purchase; an audit that should come back empty."""
    return _normalized_rows(log.where(~has_coupon() & ~bought()))


def negative_samples(log: DataFrame) -> DataFrame:
    """Receipts never redeemed."""
    return _normalized_rows(log.where(has_coupon() & ~bought()))


def positive_samples(log: DataFrame) -> DataFrame:
    """Receipts redeemed at any time; there is no deadline."""
    return _normalized_rows(log.where(redeemed()))


def purchase_rows(log: DataFrame) -> DataFrame:
    """Purchases, with or without a coupon."""
    return _normalized_rows(log.where(bought()))


def with_label(samples: DataFrame, value: int) -> DataFrame:
    return samples.withColumn("label", F.lit(value).cast("int"))


def labelled_samples(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """Bag union of stored positive and negative samples, labelled 1 and 0."""
    return with_label(positives, 1).unionByName(with_label(negatives, 0))


def labelled_receipts(log: DataFrame) -> DataFrame:
    """Every receipt with ``label`` 1 when redeemed, in one scan of the log."""
    return log.where(has_coupon()).select(
        *[normalized(c) for c in OFFLINE_COLUMNS], bought().cast("int").alias("label")
    )


def segment_counts(log: DataFrame) -> DataFrame:
    """One row: the log's shape, its segment sizes and its redemption rate.

    One scan and one global aggregate; each task pre-aggregates its rows.
    """
    receipts = F.count_if(has_coupon())
    positives = F.count_if(redeemed())
    return log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(OFFLINE_COLUMNS)).cast("int").alias("columns"),
        receipts.alias("receipts"),
        F.count_if(~has_coupon()).alias("couponless"),
        F.count_if(~has_coupon() & ~bought()).alias("idle"),
        F.count_if(has_coupon() & ~bought()).alias("negatives"),
        positives.alias("positives"),
        F.count_if(bought()).alias("purchases"),
        F.try_divide(positives.cast("double"), receipts).alias("redemption_rate"),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "columns", F.lit(len(df.columns)).cast("int")
    )


def redemption_rate(log: DataFrame) -> DataFrame:
    """One row: redeemed receipts / receipts (NULL without receipts)."""
    return log.agg(
        F.try_divide(F.count_if(redeemed()).cast("double"), F.count_if(has_coupon())).alias(
            "redemption_rate"
        )
    )
