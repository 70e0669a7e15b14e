"""Stores that share shoppers: how central each one is, and which go together.

Both work on baskets, the distinct stores where one shopper has purchases.  Many shoppers
have the same few stores, so equal baskets are counted once.  No pairs of stores are made.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.config import broadcast_bytes
from redeemkit.functions.missing import bought, is_present
from redeemkit.operators.affinity import numbered
from redeemkit.sources.staging import materialize

# Share of a store's importance that its shoppers' other stores decide.
DAMPING = 0.85
# What the equation of any importance may lack, relative to it, when the iteration ends.
TOLERANCE = 2e-5
STORE_BYTES = 16
MIN_SHOPPERS, SHOPPERS_PER_RULE = 20, 500


def baskets(log: DataFrame) -> DataFrame:
    """(stores, shoppers): each set of stores that is all the stores of some shoppers."""
    bought_at = log.where(bought() & is_present("user_id") & is_present("merchant_id"))
    per_shopper = bought_at.groupBy("user_id").agg(F.array_sort(F.collect_set("merchant_id")).alias("stores"))
    return per_shopper.groupBy("stores").agg(F.count(F.lit(1)).alias("shoppers"))


def merchant_importance(log: DataFrame) -> DataFrame:
    """(merchant_id, shoppers, importance): a store matters if its shoppers also buy at
    stores that matter.

    Importance flows from each store to its shoppers in equal parts, and from each shopper
    to their stores, until that agrees; a fixed part goes to all stores alike.
    """
    links = materialize(
        baskets(log).select(F.xxhash64("stores").alias("basket"), "shoppers", F.size("stores").alias("k"), F.explode("stores").alias("merchant_id")),
        "links",
    )
    stores = links.groupBy("merchant_id").agg(F.sum("shoppers").alias("shoppers"))
    stores = materialize(stores.join(numbered(links, "merchant_id", "store"), "merchant_id"), "stores")
    n, total = stores.agg(F.count(F.lit(1)), F.sum("shoppers")).first()
    if not n:
        return stores.select("merchant_id", "shoppers", F.lit(0.0).alias("importance"))
    rest = (1 - DAMPING) / n
    parts = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Baskets stay where they are; only sums per store move.
    held = (
        links.join(stores.select("merchant_id", "store"), "merchant_id")
        .select("basket", (F.col("shoppers") / F.col("k")).alias("weight"), "store").repartition(parts, "basket").persist(StorageLevel.DISK_ONLY)
    )
    small = F.broadcast if n * STORE_BYTES <= broadcast_bytes(log.sparkSession) else lambda rows: rows
    # Chebyshev iteration: ``missing`` is what the equation still lacks, ``step`` the next
    # change.  Without the fixed part, importance would be in proportion to the shoppers.
    middle, radius = 1 - DAMPING / 2, DAMPING / 2
    share = F.col("shoppers") / total
    current = stores.select("store", "shoppers", share.alias("importance"), (rest - (1 - DAMPING) * share).alias("missing"))
    current = current.withColumn("step", F.col("missing") / middle)
    ratio = radius / middle
    while True:
        given = small(current.select("store", (F.col("step") / F.col("shoppers")).alias("given")))
        passed = (
            held.join(given, "store").groupBy("basket", "weight").agg(F.sum("given").alias("given"), F.collect_list("store").alias("stores"))
            .select(F.explode("stores").alias("store"), (F.col("given") * F.col("weight")).alias("passed"))
            .groupBy("store").agg(F.sum("passed").alias("passed"))
        )
        following = 1 / (2 * middle / radius - ratio)
        current = materialize(
            current.join(passed, "store")
            .withColumns({"importance": F.col("importance") + F.col("step"), "missing": F.col("missing") - F.col("step") + DAMPING * F.col("passed")})
            .select("store", "shoppers", "importance", "missing", (following * ratio * F.col("step") + 2 * following / radius * F.col("missing")).alias("step")),
            "importance",
        )
        ratio = following
        # No store has less importance than the fixed part.
        if current.agg(F.max(F.abs("missing") / F.greatest("importance", F.lit(rest)))).first()[0] <= TOLERANCE:
            held.unpersist()
            return stores.select("merchant_id", "store").join(current, "store").select("merchant_id", "shoppers", "importance")


def bought_together(log: DataFrame) -> DataFrame:
    """(antecedent, consequent, support, confidence, lift): who buys at all stores of
    ``antecedent`` also buys at ``consequent``.

    A set of stores counts if at least 20 shoppers, and one in 500, buy at all of them.
    """
    per_shopper = materialize(baskets(log).select("stores", F.explode(F.expr("sequence(1L, shoppers)"))).select("stores"), "baskets")
    shoppers = per_shopper.count()
    least = max(MIN_SHOPPERS, -(-shoppers // SHOPPERS_PER_RULE))
    rules = "antecedent array<string>, consequent string, support long, confidence double, lift double"
    if shoppers < least:
        return log.sparkSession.createDataFrame([], rules)
    # Half a shopper less, so that rounding can't lose a set.
    found = FPGrowth(itemsCol="stores", minSupport=(least - 0.5) / shoppers).fit(per_shopper).freqItemsets
    sets = materialize(found.select(F.array_sort("items").alias("items"), "freq"), "store-sets")
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("buyers"))
    others = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("base"))
    return (
        sets.where(F.size("items") > 1).select("items", F.col("freq").alias("support"), F.explode("items").alias("consequent"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
        .join(others, "antecedent").join(alone, "consequent")
        .withColumn("confidence", F.col("support") / F.col("base"))
        .select("antecedent", "consequent", "support", "confidence", (F.col("confidence") * shoppers / F.col("buyers")).alias("lift"))
    )
