"""Hand-made fixture with known answers: header, bad lines, duplicates,
late redemption, idle row, a merchant with coupons but no purchases.

All ids, dates and counts below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from redeemkit.operators import features, profiling, segments
from redeemkit.schemas import FEATURE_COLUMNS, MERCHANT_COUNT_FILES, OFFLINE_FILES
from redeemkit.sources import landed

OFFLINE_LINES = [
    "user_id,merchant_id,coupon_id,discount_rate,distance,date_received,date",
    "u1,m1,c1,0.9,1,20160101,20160105",
    "u1,m1,c1,0.9,1,20160101,20160105",
    "u1,m1,null,null,1,null,20160110",
    "u1,m2,c2,20:5,null,20160201,null",
    "u2,m1,c1,0.9,0,20160102,null",
    "u2,m3,null,null,3,null,20160301",
    "u3,m2,c2,20:5,,20160202,null",
    "u4,m4,c4,0.8,2,20160401,null",
    "u4,m4,null,null,2,null,20160402",
    "u5,m1,c1,0.9,4,20160103,20160601",
    "u6,m5,null,null,5,null,null",
    "u7,m1,c1",
    "u8,m1,c1,0.9,1,20160101,",
    "u9,m1,c1,0.9,1,20160101,20160105,extra",
]
REQUEST_LINES = [
    "user_id,merchant_id,coupon_id,discount_rate,distance,date_received",
    "u1,m1,c1,0.9,1,20160701",
    "u99,m2,c2,20:5,null,20160702",
    "u2,m99,c9,0.8,0,20160703",
]
MERCHANT_COUNT_LINES = ["m2,2,,", "m3,,,1", "m4,1,,1"]


def landed_frame(spark, folder, lines):
    rows = [(i + 1, f"{folder}part-0.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


@pytest.fixture(scope="module")
def log(spark):
    lines = landed_frame(spark, OFFLINE_FILES.prefix, OFFLINE_LINES)
    return landed.parse_offline_lines(lines).drop("file_name", "line_no").cache()


def as_dict(df, key, cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_reader_drops_header_and_malformed_lines(spark, log):
    assert log.count() == 11
    lines = landed_frame(spark, OFFLINE_FILES.prefix, OFFLINE_LINES)
    rejected = {r["line_no"]: r["field_count"] for r in landed.rejected_lines(lines).collect()}
    assert rejected == {13: 3, 14: 6, 15: 8}
    # The empty inner distance is a value, not a missing one.
    assert log.where(F.col("user_id") == "u3").first()["distance"] == ""


def test_segments(log):
    row = segments.segment_counts(log).first().asDict()
    assert (row["rows"], row["columns"]) == (11, 7)
    assert (row["receipts"], row["couponless"], row["idle"]) == (7, 4, 1)
    assert (row["negatives"], row["positives"], row["purchases"]) == (4, 3, 6)
    assert row["redemption_rate"] == pytest.approx(3 / 7)


def test_offline_activity(log):
    counts = profiling.activity_counts(log, "offline")
    merchants = as_dict(counts.where("key_kind = 'merchant'"), "key_value", ["row_count"])
    users = as_dict(counts.where("key_kind = 'user'"), "key_value", ["row_count"])
    assert merchants == {"m1": (5,), "m2": (2,), "m4": (2,), "m3": (1,), "m5": (1,)}
    assert users == {"u1": (4,), "u2": (2,), "u4": (2,), "u3": (1,), "u5": (1,), "u6": (1,)}


def test_users_and_redemptions_per_user(log):
    row = profiling.redemptions_per_user(log).first()
    assert (row["positives"], row["users"], row["redemptions_per_user"]) == (3, 6, 0.5)


def test_user_features(log):
    got = as_dict(features.user_features(log), "user_id", ["user_redemptions", "user_purchases"])
    assert got == {
        "u1": (2, 3), "u2": (0, 1), "u3": (0, 0), "u4": (0, 1), "u5": (1, 1), "u6": (0, 0),
    }


def test_redeemer_features(log):
    got = as_dict(features.redeemer_features(log), "user_id", ["user_redemptions", "user_purchases"])
    assert got == {"u1": (2, 2), "u5": (1, 1)}


def test_merchant_features_keep_merchants_without_purchases(log):
    cols = ["merchant_coupons", "merchant_redemptions", "merchant_purchases"]
    got = as_dict(features.merchant_features(log), "merchant_id", cols)
    assert got == {
        "m1": (4, 3, 4), "m2": (2, 0, 0), "m3": (0, 0, 1), "m4": (1, 0, 1), "m5": (0, 0, 0),
    }


def test_feature_summary_interpolates_quartiles(log):
    row = profiling.feature_summary(features.user_features(log), "user_purchases").first()
    assert row["count"] == 6 and row["mean"] == pytest.approx(1.0)
    assert row["stddev"] == pytest.approx(1.095445, abs=1e-6)
    assert (row["min"], row["q1"], row["median"], row["q3"], row["max"]) == (0, 0.25, 1, 1, 3)


def test_scoring_table_gives_zeros_to_unseen_ids(spark, log):
    requests = landed.parse_request_lines(landed_frame(spark, "landing/requests/", REQUEST_LINES))
    table = features.scoring_table(
        requests, features.user_features(log), features.merchant_features(log)
    )
    got = {r["user_id"]: tuple(r[c] for c in FEATURE_COLUMNS) for r in table.collect()}
    assert got == {
        "u1": (2, 3, 4, 3, 4),
        "u99": (0, 0, 2, 0, 0),
        "u2": (0, 1, 0, 0, 0),
    }


def test_training_table_same_with_shuffle_or_broadcast_join(log):
    receipts = segments.labelled_receipts(log).select("user_id", "merchant_id", "label")
    users = features.user_features(log)
    as_broadcast = features.attach_counts(receipts, users, "user_id", ["user_purchases"])
    as_shuffle = features.attach_counts(
        receipts, users, "user_id", ["user_purchases"], max_broadcast_bytes=0
    )
    assert sorted(as_broadcast.collect()) == sorted(as_shuffle.collect())
    assert as_broadcast.count() == 7


def test_merchant_count_reload_keeps_trailing_empty_fields(spark):
    lines = landed_frame(spark, MERCHANT_COUNT_FILES.prefix, MERCHANT_COUNT_LINES)
    got = as_dict(
        landed.reload_counts(lines, MERCHANT_COUNT_FILES),
        "merchant_id",
        ["merchant_coupons", "merchant_redemptions", "merchant_purchases"],
    )
    assert got == {"m2": (2, 0, 0), "m3": (0, 0, 1), "m4": (1, 0, 1)}


def test_bad_count_fails_the_reload(spark):
    lines = landed_frame(spark, MERCHANT_COUNT_FILES.prefix, ["m1,5,x,1"])
    with pytest.raises(Exception, match="not an integer"):
        landed.reload_counts(lines, MERCHANT_COUNT_FILES).collect()


def test_shape_rate_and_named_projections(spark, log):
    assert tuple(segments.table_shape(log).first()) == (11, 7)
    assert segments.redemption_rate(log).first()[0] == pytest.approx(3 / 7)
    assert as_dict(features.user_redemptions(log), "user_id", ["user_redemptions"])["u1"] == (2,)
    assert as_dict(features.merchant_purchases(log), "merchant_id", ["merchant_purchases"])["m2"] == (0,)
    first = profiling.preview(log, 2, [F.col("user_id"), F.col("merchant_id"), F.col("date").asc_nulls_first()]).collect()
    assert [(r["user_id"], r["date"]) for r in first] == [("u1", "20160105"), ("u1", "20160105")]


def test_with_user_features_keeps_rows_and_zero_fills(spark, log):
    rows = spark.createDataFrame([("u1",), ("nobody",), (None,)], "user_id string")
    got = features.with_user_features(rows, features.user_features(log)).collect()
    assert sorted((r["user_id"] or "", r["user_purchases"]) for r in got) == [
        ("", 0), ("nobody", 0), ("u1", 3),
    ]


def test_cast_features_fails_on_bad_text(spark):
    df = spark.createDataFrame([("1",), ("x",)], "user_purchases string")
    with pytest.raises(Exception):
        features.cast_features(df, ["user_purchases"], "bigint").collect()


def test_labelled_samples_union_stored_sets(log):
    both = segments.labelled_samples(segments.positive_samples(log), segments.negative_samples(log))
    labels = sorted(r["label"] for r in both.collect())
    assert labels == [0, 0, 0, 0, 1, 1, 1]
    assert both.columns[-1] == "label"
