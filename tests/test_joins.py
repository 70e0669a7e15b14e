"""Count-table joins: the broadcast path and the skew-safe shuffle path agree,
whatever share of the rows one key or the missing key holds."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import as_bag, spark_rows
from redeemkit.operators import features


def skewed_rows(spark):
    # Made-up rows: a third belong to one shopper, a third have no shopper.
    rows = [("hot", i) for i in range(1000)]
    rows += [(None, i) for i in range(1000)]
    rows += [(f"u{i % 700}", i) for i in range(1000)]
    return spark.createDataFrame(rows, "user_id string, n int").repartition(6)


def count_table(spark):
    rows = [("hot", 7, 9)] + [(f"u{i}", i % 3, i % 5) for i in range(400)]
    return spark.createDataFrame(rows, "user_id string, user_redemptions bigint, user_purchases bigint")


def test_hot_key_is_found(spark):
    assert "hot" in features.hot_keys(skewed_rows(spark), ["user_id"])["user_id"]


def test_shuffle_path_equals_broadcast_path(spark):
    rows, counts = skewed_rows(spark), count_table(spark)
    cols = ["user_redemptions", "user_purchases"]
    small = features.attach_counts(rows, counts, "user_id", cols)
    big = features.attach_counts(rows, counts, "user_id", cols, max_broadcast_bytes=0)
    assert small.columns == big.columns == ["user_id", "n", *cols]
    assert as_bag(spark_rows(small)) == as_bag(spark_rows(big))
    assert big.count() == 3000
    by_user = {
        r["user_id"]: (r["user_redemptions"], r["user_purchases"])
        for r in big.where(F.col("user_id").isin("hot", "u1", "u600") | F.col("user_id").isNull()).collect()
    }
    assert by_user == {"hot": (7, 9), "u1": (1, 1), "u600": (0, 0), None: (0, 0)}


def test_shuffle_path_spreads_hot_and_missing_keys(spark):
    rows, counts = skewed_rows(spark), count_table(spark)
    prepared = features.prepare_counts(counts, "user_id", ["user_purchases"], max_broadcast_bytes=0)
    assert not prepared.broadcast
    joined = features.join_counts(rows, prepared)
    plan = joined._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "spark_partition_id" in plan


def test_hot_keys_of_all_columns_are_found_before_any_join(spark, monkeypatch):
    searched = []
    find = features.hot_keys
    monkeypatch.setattr(features, "hot_keys", lambda rows, keys: searched.append((rows, keys)) or find(rows, keys))
    rows = skewed_rows(spark).withColumn("merchant_id", F.concat(F.lit("m"), F.col("n") % 3))
    merchants = spark.createDataFrame([("m1", 5)], "merchant_id string, merchant_coupons bigint")
    sides = lambda limit: [
        features.prepare_counts(count_table(spark), "user_id", ["user_purchases"], limit),
        features.prepare_counts(merchants, "merchant_id", ["merchant_coupons"], limit),
    ]
    shuffled = features.join_all_counts(rows, sides(0))
    assert [keys for _, keys in searched] == [["user_id", "merchant_id"]]
    assert searched[0][0] is rows
    assert as_bag(spark_rows(shuffled)) == as_bag(spark_rows(features.join_all_counts(rows, sides(None))))
