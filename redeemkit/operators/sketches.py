"""Bounded-memory estimates for logs too large for exact answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.functions.missing import is_present, normalized


def approx_distinct_users(log: DataFrame, bits: int = 14) -> DataFrame:
    """Distinct known users by a HyperLogLog sketch of ``2 ** bits`` registers (relative
    error about 1% at 14), in one pass."""
    return log.where(is_present("user_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).cast("double").alias("distinct_users")
    )


def approx_quartiles(values: DataFrame, column: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles by the Greenwald-Khanna sketch; rank error at most 1/accuracy.

    Each returned value is one of the inputs.
    """
    q = F.percentile_approx(F.col(column), [0.25, 0.5, 0.75], accuracy)
    return values.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("q1"),
        F.col("q")[1].cast("bigint").alias("median"),
        F.col("q")[2].cast("bigint").alias("q3"),
    )


def heavy_merchants(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of all rows, with their row counts.

    The per-merchant counts are an aggregate with per-task partial counts,
    so memory per task is bounded by the merchants it sees and a store with
    a third of the rows costs no more than any other.  The counts are exact,
    well inside any estimate's error bound.  The total is a footer-level
    ``count()`` of the log.
    """
    total = log.count()
    counts = (
        log.groupBy(normalized("merchant_id"))
        .agg(F.count(F.lit(1)).alias("est_rows"))
        .where(F.col("merchant_id").isNotNull())
    )
    return counts.where(F.col("est_rows") >= F.lit(share * total))
