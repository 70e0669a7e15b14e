"""Files passed between jobs, merged deliveries and outcomes, on made-up rows."""

from __future__ import annotations

import glob

import pytest

from helpers import as_bag, spark_rows
from redeemkit.operators import deliveries
from redeemkit.plans import feature_jobs, ingest, models
from redeemkit.schemas import OFFLINE_COLUMNS, OFFLINE_SCHEMA
from redeemkit.sources.files import read_quoted_csv, write_samples


def test_headed_files_keep_awkward_text(spark, scratch_dir):
    # Made-up receipts whose values hold what tears plain CSV lines apart.
    texts = ["", " ", "a,b", 'say "hi"', '"', "two\nlines", "cr\rhere", "end\r\n", "NULL", " null", "\\", "é", None]
    rows = [(f"u{i}", t, "c", t, t, "20160101", None if i % 2 else "20160102") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, OFFLINE_SCHEMA).write.parquet(f"{scratch_dir}/offline_records.parquet")
    back = feature_jobs.headed_file_handoff(spark, scratch_dir, f"{scratch_dir}/out")
    assert as_bag(spark_rows(back.select(*OFFLINE_COLUMNS))) == as_bag(rows)
    for name, first in (("users", "user_id,FUser1,FUser2"), ("positives", ",".join(OFFLINE_COLUMNS))):
        (path,) = glob.glob(f"{scratch_dir}/out/{name}/*.csv")
        assert open(path).readline().rstrip("\n") == first


def test_many_tasks_read_one_file_with_torn_lines(spark, scratch_dir):
    # Made-up values with quotes and line breaks, some longer than what one task reads.
    texts = ["a", 'b"\n"', "\n" * 90, "c,\r\n", "line\n" * 200, '"', None, "", "long " * 30, '"\n' * 50]
    rows = [(f"u{i}", texts[i % 10], "c", texts[i * 7 % 9], "1", "20160101", None) for i in range(30)]
    write_samples(spark.createDataFrame(rows, OFFLINE_SCHEMA), f"{scratch_dir}/one", header=True, quoted=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        back = as_bag(spark_rows(read_quoted_csv(spark, f"{scratch_dir}/one")))
        assert spark.read.text(f"{scratch_dir}/one").rdd.getNumPartitions() > 5
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert back == as_bag(rows)


def test_months_start_from_the_month_before(spark, scratch_dir):
    # Made-up landed lines: two months, a stored count and a shopper without id.
    lines = [
        ("landing/user_counts/a.csv", "u1,1,"),
        ("landing/offline/201601/a.csv", "u1,m1,c1,0.9,1,20160101,20160102"),
        ("landing/offline/201601/a.csv", "null,m1,null,null,1,null,20160102"),
        ("landing/offline/201602/a.csv", "u2,m1,c1,0.9,1,20160201,null"),
    ]
    rows = [(i, name, i, line) for i, (name, line) in enumerate(lines)]
    schema = "line_id bigint, file_name string, line_no int, line string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/landed_lines.parquet")
    counts = feature_jobs.incremental_prior_counts(spark, scratch_dir, f"{scratch_dir}/out")
    assert sorted(counts.select("month", "line").collect()) == [
        ("201601", "m1,1,1,2"), ("201601", "u1,2,1"),
        ("201602", "m1,2,1,2"), ("201602", "u1,2,1"), ("201602", "u2,0,0"),
    ]
    (path,) = glob.glob(f"{scratch_dir}/out/month-201602/users/*.csv")
    assert sorted(open(path).read().split()) == ["u1,2,1", "u2,0,0"]


def test_merged_log_is_a_table_for_other_jobs(spark, small, scratch_dir):
    merged = ingest.receipt_delivery_merge(spark, small, scratch_dir)
    assert feature_jobs.training_table_job(spark, scratch_dir).count() == merged.where("coupon_id IS NOT NULL").count()


def test_outcomes_match_by_all_keys(spark):
    keys = "user_id string, merchant_id string, coupon_id string, date_received string"
    requests = spark.createDataFrame([("u", "m", "c", "d"), ("u", "n", "c", "d"), (None, "m", "c", "d"), ("v", "m", "c", "d")], keys)
    receipts = spark.createDataFrame(
        [("u", "m", "c", "d", None), ("u", "m", "c", "d", "x"), (None, "m", "c", "d", "x"), ("v", "m", "c", "d", None)], f"{keys}, date string"
    )
    found = deliveries.with_outcome(requests, receipts).select("user_id", "merchant_id", "outcome")
    assert as_bag(spark_rows(found)) == as_bag([("u", "m", 1), ("u", "n", None), (None, "m", None), ("v", "m", 0)])


def test_every_model_is_compared_with_outcomes(spark, small):
    found = {r.model: r for r in models.submission_outcome_evaluation(spark, small).collect()}
    assert set(found) == set(models.SCORED_MODELS)
    assert len({(r.requests, r.matched, r.redeemed) for r in found.values()}) == 1
    assert 0 < found["regressor"].matched <= found["regressor"].requests
