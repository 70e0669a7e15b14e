"""How shoppers behave over time: spells of shopping, waits until a coupon is redeemed,
and what a coupon changes.

Each starts with an aggregate of the log per shopper and day, or per distinct history, so
busy shoppers and stores cost no more than others.  A day is text of the form yyyyMMdd.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.functions.missing import bought, has_coupon, is_present, normalized, redeemed
from redeemkit.operators.profiling import discount_kind, discount_kind_rates, distance_band
from redeemkit.sources.staging import materialize

HISTORY = ("receipts", "redemptions", "purchases")
STRATA = 10
# Resampled rates per interval; their 2.5% and 97.5% quantiles are its ends.
RESAMPLES = 500


def shopping_spells(log: DataFrame, longest_pause: int = 7) -> DataFrame:
    """Each known shopper's purchases in spells: purchase days belong together while none
    is more than ``longest_pause`` days after the one before.

    Purchases without a calendar day of 1900 to 2099 form spell 0 of their shopper.
    """
    day = F.when(F.col("date").rlike(r"\A(19|20)[0-9]{6}\z") & F.try_to_date("date", "yyyyMMdd").isNotNull(), F.col("date"))
    days = log.where(bought() & is_present("user_id")).groupBy("user_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.count_if(has_coupon()).alias("redemptions")
    )
    in_time = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("day"))
    as_date = F.to_date("day", "yyyyMMdd")
    paused = days.withColumn("pause", F.datediff(as_date, F.lag(as_date).over(in_time)))
    first = F.col("day").isNotNull() & (F.col("pause").isNull() | (F.col("pause") > longest_pause))
    return (
        paused.withColumn("first", first).withColumn("spell_no", F.count_if("first").over(in_time).cast("int"))
        .groupBy("user_id", "spell_no").agg(
            F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("day").alias("purchase_days"),
            F.sum("purchases").alias("purchases"), F.sum("redemptions").alias("redemptions"),
            F.max(F.when(F.col("first"), F.col("pause"))).alias("days_since_last"),
        )
    )


def redemption_survival(log: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """The share of coupons still open after each day since receipt, by form of discount
    (the Kaplan-Meier estimate over a log of ``first_day`` to ``last_day``).

    A coupon that was never redeemed counts as open until the log ends, and not at all
    after that.  Receipts whose days are no days of the log, or that were redeemed before
    they were received, are ``unusable``.
    """
    day = lambda c: F.when(
        F.col(c).rlike(r"\A[0-9]{8}\z") & F.col(c).between(first_day, last_day), F.try_to_date(c, "yyyyMMdd")
    )
    until = F.when(bought(), day("date")).otherwise(F.to_date(F.lit(last_day), "yyyyMMdd"))
    wait = F.datediff(until, day("date_received"))
    waits = log.where(has_coupon()).groupBy(discount_kind(), F.when(wait >= 0, wait).alias("wait")).agg(
        F.count(F.lit(1)).alias("receipts"), F.count_if(bought()).alias("redeemed")
    )
    usable = F.col("wait").isNotNull()
    # As many entries per kind as the log has days.
    kinds = waits.groupBy("discount_kind").agg(
        F.collect_list(F.when(usable, F.struct("wait", "receipts", "redeemed"))).alias("waits"),
        F.coalesce(F.max(F.when(F.col("redeemed") > 0, F.col("wait"))), F.lit(0)).alias("longest"),
        F.coalesce(F.sum(F.when(~usable, F.col("receipts"))), F.lit(0)).alias("unusable"),
    )
    total = lambda of, name: F.aggregate(F.filter("waits", of), F.lit(0).cast("long"), lambda a, w: a + w[name])
    days = kinds.withColumn("day", F.explode(F.sequence(F.lit(0), "longest"))).select(
        "discount_kind", "day", total(lambda w: w["wait"] >= F.col("day"), "receipts").alias("at_risk"),
        total(lambda w: w["wait"] == F.col("day"), "redeemed").alias("redeemed"), "unusable",
    )
    stayed = F.coalesce(1 - F.try_divide(F.col("redeemed").cast("double"), F.col("at_risk")), F.lit(1.0))
    so_far = Window.partitionBy("discount_kind").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("discount_kind", "day", "at_risk", "redeemed", F.product(stayed).over(so_far).alias("open_share"), "unusable")


def coupon_uplift(log: DataFrame, treatment: tuple[str, str], outcome: tuple[str, str]) -> tuple[DataFrame, DataFrame]:
    """Whether shoppers who received a coupon in the days of ``treatment`` bought more often
    in those of ``outcome`` than others who were as likely to receive one.

    The likelihood is a logistic regression on what each shopper had done before, and its
    tenths are the strata within which shoppers are compared; stratum 0 is the mean over all.
    The second table shows how alike the compared shoppers were: per stratum and kind of
    history, the mean logarithm of the counts of both groups.
    """
    start, end = treatment
    on = lambda column, when: F.col(column).rlike(r"\A[0-9]{8}\z") & when(F.col(column))
    before, during, later = (lambda d: d < start), (lambda d: d.between(start, end)), (lambda d: d.between(*outcome))
    shoppers = log.where(is_present("user_id")).groupBy("user_id").agg(
        F.count_if(has_coupon() & on("date_received", before)).alias("receipts"),
        F.count_if(redeemed() & on("date", before)).alias("redemptions"),
        F.count_if(bought() & on("date", before)).alias("purchases"),
        (F.count_if(has_coupon() & on("date_received", during)) > 0).alias("treated"),
        (F.count_if(bought() & on("date", later)) > 0).alias("buyer"),
    ).where("receipts + purchases > 0")
    # Shoppers with equal histories are one row from here on.
    histories = materialize(
        shoppers.groupBy(*HISTORY).agg(
            F.count(F.lit(1)).alias("shoppers"), F.count_if("treated").alias("treated"),
            F.count_if(F.col("treated") & F.col("buyer")).alias("treated_buyers"),
            F.count_if(~F.col("treated") & F.col("buyer")).alias("untreated_buyers"),
        ).withColumn("features", array_to_vector(F.array(*[F.log1p(F.col(c).cast("double")) for c in HISTORY]))),
        "histories",
    )
    counts = ("shoppers", "treated", "treated_buyers", "untreated_buyers")
    strata = histories.withColumn("stratum", F.lit(None).cast("int"))
    if not histories.isEmpty():
        outcomes = F.explode(F.array(*[
            F.struct(F.lit(label).alias("label"), weight.cast("double").alias("weight"))
            for label, weight in ((1.0, F.col("treated")), (0.0, F.col("shoppers") - F.col("treated")))
        ]))
        model = LogisticRegression(weightCol="weight", regParam=0.0, maxIter=200, tol=1e-12).fit(
            histories.select("features", outcomes.alias("of")).select("features", "of.*").where("weight > 0")
        )
        likelihood = vector_to_array("probability")[1]
        strata = model.transform(histories).withColumn("stratum", F.least(F.floor(likelihood * STRATA) + 1, F.lit(STRATA)).cast("int"))
    share = lambda buyers, of: F.try_divide(F.col(buyers).cast("double"), of)
    untreated = F.col("shoppers") - F.col("treated")
    compared = materialize(
        strata.groupBy("stratum").agg(*[F.sum(c).alias(c) for c in counts])
        .withColumn("uplift", share("treated_buyers", F.col("treated")) - share("untreated_buyers", untreated)),
        "strata",
    )
    weight = F.when(F.col("uplift").isNotNull(), F.col("shoppers"))
    overall = compared.agg(
        F.lit(0).alias("stratum"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        F.try_divide(F.sum(F.col("uplift") * weight), F.sum(weight)).alias("uplift"),
    )
    logs = vector_to_array("features")
    mean = lambda i, number: F.try_divide(F.sum(logs[i] * number), F.sum(number))
    likeness = strata.groupBy("stratum").agg(*[
        column for i, name in enumerate(HISTORY)
        for column in (mean(i, F.col("treated")).alias(f"treated_{name}"), mean(i, untreated).alias(f"untreated_{name}"))
    ])
    return overall.unionByName(compared), likeness


def redemption_rate_intervals(log: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """The redemption rates by form of discount and distance band, with 95% intervals.

    A few busy shoppers hold many coupons, so whole shoppers are resampled: in each of the
    resamples a shopper counts as often as a Poisson number says that a hash of the id
    seeds.  That needs no second pass over the log, and reruns agree.  Receipts without a
    known shopper count as one shopper's.
    """
    per_shopper = log.where(has_coupon()).groupBy(discount_kind(), distance_band(), normalized("user_id")).agg(
        F.count(F.lit(1)).alias("receipts"), F.count_if(redeemed()).alias("redemptions")
    ).withColumn("seed", F.xxhash64(F.coalesce("user_id", F.lit("null"))))
    keys = ["discount_kind", "distance_band"]

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (*keys, "receipts", "redemptions", "seed")]
            for kind, band, receipts, redemptions, seed in zip(*columns):
                times = np.random.default_rng(seed & (2**64 - 1)).poisson(1, resamples)
                own = sums.setdefault((kind, band), np.zeros((2, resamples), np.int64))
                own += np.array([[receipts], [redemptions]]) * times
        numbers = np.tile(np.arange(resamples), len(sums))
        totals = np.hstack([*sums.values(), np.zeros((2, 0), np.int64)])
        names = [[key[i] for key in sums for _ in range(resamples)] for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(n, pa.string()) for n in names), pa.array(numbers), pa.array(totals[0]), pa.array(totals[1])],
            names=[*keys, "number", "receipts", "redemptions"],
        )

    rates = (
        per_shopper.select(*keys, "receipts", "redemptions", "seed")
        .mapInArrow(resample, "discount_kind string, distance_band string, number long, receipts long, redemptions long")
        .groupBy(*keys, "number").agg(F.sum("receipts").alias("receipts"), F.sum("redemptions").alias("redemptions"))
        .withColumn("rate", F.try_divide(F.col("redemptions").cast("double"), F.col("receipts")))
    )
    ends = rates.groupBy(*keys).agg(F.percentile("rate", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    end = lambda i: F.coalesce(F.col("ends")[i], F.col("redemption_rate"))
    return discount_kind_rates(log).join(ends, keys, "left").withColumns({"low": end(0), "high": end(1)}).drop("ends")
