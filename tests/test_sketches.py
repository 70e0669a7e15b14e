"""Estimates stay inside their stated error bounds against brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from redeemkit.operators import features, sketches
from redeemkit.sources.tables import read_offline_records


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return read_offline_records(spark, f"{data_dir}/sf0.01")


def test_distinct_users_within_five_percent(log):
    est = sketches.approx_distinct_users(log).first()["distinct_users"]
    exact = log.where(F.col("user_id").isNotNull() & (F.col("user_id") != "null")).select("user_id").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_purchase_quartiles_within_rank_error(log):
    values = sorted(r[0] for r in features.user_features(log).select("user_purchases").collect())
    n = len(values)
    row = sketches.approx_quartiles(features.user_features(log), "user_purchases").first()
    for p, v in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
        assert v in values
        below = sum(1 for x in values if x < v)
        at_most = sum(1 for x in values if x <= v)
        assert below <= p * n + 0.01 * n
        assert at_most >= p * n - 0.01 * n


def test_heavy_merchants_bounds(log):
    n = log.count()
    exact = {
        r["m"]: r["c"]
        for r in log.select(F.nullif("merchant_id", F.lit("null")).alias("m"))
        .where("m IS NOT NULL").groupBy("m").agg(F.count("*").alias("c")).collect()
    }
    got = {r["merchant_id"]: r["est_rows"] for r in sketches.heavy_merchants(log).collect()}
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= 0.001 * n
