"""Receipts that are delivered in revisions, and what became of requested coupons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.functions.missing import normalized
from redeemkit.schemas import OFFLINE_COLUMNS, RECEIPT_KEYS


def merge_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each receipt once, as its latest revision states it.

    Repeats of a revision go by the latest delivery.  All values of a row come from
    one delivery, so a purchase that the latest revision withdraws is gone.
    """
    latest = F.max_by(
        F.struct("revision", *[normalized(c) for c in OFFLINE_COLUMNS]), F.struct("revision", "delivery_id")
    )
    merged = deliveries.groupBy("receipt_id").agg(latest.alias("latest"), F.count(F.lit(1)).alias("deliveries"))
    return merged.select("receipt_id", "latest.*", "deliveries")


def with_outcome(requests: DataFrame, receipts: DataFrame) -> DataFrame:
    """Adds ``outcome``: 1 if a receipt with the request's shopper, store, coupon and
    day was redeemed, 0 if there are only others, NULL if there is none."""
    outcomes = receipts.dropna(subset=list(RECEIPT_KEYS)).groupBy(*RECEIPT_KEYS).agg(
        F.max(F.col("date").isNotNull().cast("int")).alias("outcome")
    )
    return requests.join(outcomes, list(RECEIPT_KEYS), "left")
