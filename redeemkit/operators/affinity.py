"""How well a store suits a shopper, learned from what similar shoppers buy.

Matrix factorisation gives every shopper and every store with purchases a short vector;
the product of two vectors is high where the shopper buys at the store, or shoppers like
them do.  The log is reduced to distinct pairs of shopper and store first.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.functions.missing import bought, is_present, normalized
from redeemkit.sources.staging import materialize

SETTINGS = {"rank": 8, "maxIter": 10, "regParam": 1.0, "alpha": 1.0, "implicitPrefs": True, "seed": 42}
PAIR = ("user_id", "merchant_id")
# One purchase pair in so many is held out to measure how well affinity ranks stores.
FOLDS = 5


def bought_pairs(log: DataFrame) -> DataFrame:
    """(user_id, merchant_id, purchases, user, merchant): where each shopper buys, with
    the numbers of both."""
    pairs = materialize(
        log.where(bought() & is_present("user_id") & is_present("merchant_id")).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("purchases")),
        "bought-pairs",
    )
    return materialize(
        pairs.join(numbered(pairs, "user_id", "user"), "user_id").join(numbered(pairs, "merchant_id", "merchant"), "merchant_id")
        .select(*PAIR, "purchases", "user", "merchant"),
        "numbered-pairs",
    )


def numbered(rows: DataFrame, column: str, number: str) -> DataFrame:
    """(column, number): the distinct values in order, numbered from 0 without gaps."""
    values = materialize(rows.select(column).distinct().orderBy(column).withColumn("at", F.monotonically_increasing_id()), "values")
    # The upper bits of ``at`` name the partition, the lower 33 the row in it.
    parted = values.withColumn("part", F.shiftright("at", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parted.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    in_part = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return parted.join(firsts, "part").select(column, (F.col("first") + in_part).cast("int").alias(number))


def with_affinity(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``rows`` (user, merchant, ...) with ``affinity``, learned from ``pairs``; null where
    these lack the shopper or the store."""
    model = ALS(userCol="user", itemCol="merchant", ratingCol="purchases", **SETTINGS).fit(
        pairs.select("user", "merchant", F.col("purchases").cast("float"))
    )
    vectors = lambda factors, name: factors.select(F.col("id").alias(name), F.col("features").alias(f"{name}_vector"))
    products = F.zip_with("user_vector", "merchant_vector", lambda a, b: a.cast("double") * b)
    return (
        rows.join(vectors(model.userFactors, "user"), "user", "left").join(vectors(model.itemFactors, "merchant"), "merchant", "left")
        .withColumn("affinity", F.aggregate(products, F.lit(0.0), lambda total, x: total + x)).drop("user_vector", "merchant_vector")
    )


def request_affinity(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """(user_id, merchant_id, coupon_id, date_received, bought_before, affinity): one row
    per request.  ``affinity`` is null where the shopper or the store has no purchase."""
    asked = requests.select(*[normalized(c) for c in (*PAIR, "coupon_id", "date_received")])
    if pairs.isEmpty():
        return asked.withColumns({"bought_before": F.lit(False), "affinity": F.lit(None).cast("double")})
    known = (
        asked.select(*PAIR).dropna().distinct()
        .join(pairs.select("user_id", "user").distinct(), "user_id").join(pairs.select("merchant_id", "merchant").distinct(), "merchant_id")
        .join(pairs.select(*PAIR, F.lit(True).alias("bought_before")), [*PAIR], "left")
    )
    scored = materialize(with_affinity(known, pairs).select(*PAIR, "bought_before", "affinity"), "affinity")
    return asked.join(scored, [*PAIR], "left").select(
        *asked.columns, F.coalesce("bought_before", F.lit(False)).alias("bought_before"), "affinity"
    )


def ranking_quality(pairs: DataFrame) -> DataFrame:
    """(held_out, by_affinity, by_popularity): of the purchase pairs held out from
    learning, the share whose store ranks above another one where the shopper never
    bought; equal ranks count half.

    The other store is drawn by a hash, each with the same chance.  Popularity is the
    number of a store's shoppers.  Pairs whose shopper or store is left without any other
    purchase can't be ranked and don't count.
    """
    shares = {
        f"by_{name}": F.avg(F.when(F.col(name) > F.col(f"other_{name}"), 1.0).when(F.col(name) == F.col(f"other_{name}"), 0.5).otherwise(0.0))
        for name in ("affinity", "popularity")
    }
    held_out = F.pmod(F.xxhash64(*PAIR), F.lit(FOLDS)) == 0
    learned, stores = pairs.where(~held_out), pairs.agg(F.max("merchant")).first()[0]
    if stores is None or learned.isEmpty():
        return pairs.sparkSession.createDataFrame([(0, None, None)], "held_out long, by_affinity double, by_popularity double")
    drawn = F.pmod(F.xxhash64("merchant_id", "user_id", F.lit("other")), F.lit(stores + 1)).cast("int")
    tests = pairs.where(held_out).select("user", "merchant", drawn.alias("other"))
    visited = pairs.select("user", F.col("merchant").alias("other"))
    tests = tests.join(visited, ["user", "other"], "left_anti").withColumn("test", F.struct("user", "merchant"))
    sides = tests.select("test", "user", F.explode(F.array("merchant", "other")).alias("merchant"))
    popularity = learned.groupBy("merchant").agg(F.count(F.lit(1)).alias("popularity"))
    ranked = with_affinity(sides, learned).join(popularity, "merchant", "left").dropna(subset=["affinity"])
    own = F.col("merchant") == F.col("test.merchant")
    both = ranked.groupBy("test").agg(*[
        F.max(F.when(side, F.col(name))).alias(prefix + name)
        for name in ("affinity", "popularity") for side, prefix in ((own, ""), (~own, "other_"))
    ]).dropna()
    return both.agg(F.count(F.lit(1)).alias("held_out"), *[share.alias(name) for name, share in shares.items()])
