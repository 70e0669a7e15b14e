"""Stored count tables over several runs, empty logs, bad counts, stable forests."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from redeemkit.plans import feature_jobs, ingest
from redeemkit.schemas import FEATURE_COLUMNS

LOG = "user_id string, merchant_id string, coupon_id string, discount_rate string, distance string, date_received string, date string"
LANDED = "line_id long, file_name string, line_no int, line string"


def tables(spark, folder, log=(), requests=(), lines=()):
    """Writes made-up tables."""
    spark.createDataFrame(list(log), LOG).write.parquet(f"{folder}/offline_records.parquet")
    spark.createDataFrame(list(requests), LOG.rpartition(",")[0]).write.parquet(f"{folder}/coupon_requests.parquet")
    landed = [(i, f, i, line) for i, (f, line) in enumerate(lines)]
    spark.createDataFrame(landed, LANDED).write.parquet(f"{folder}/landed_lines.parquet")
    return folder


def test_stored_counts_add_up_over_months(spark, scratch_dir):
    counts = [("landing/user_counts/a.csv", "u1,5,7"), ("landing/user_counts/a.csv", "u9,,1")]
    bought = ("u1", "m1", "c1", "0.9", "1", "20160101", "20160102")
    first = tables(spark, f"{scratch_dir}/june", [bought], lines=counts)
    second = tables(spark, f"{scratch_dir}/july", [bought, ("u2", "m1", "null", "null", "1", "null", "20160701")], lines=counts)
    feature_jobs.user_features_upsert(spark, first, f"{scratch_dir}/stored")
    # A version that a failed run left unfinished is never read.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/stored/users/version-2")
    found = feature_jobs.user_features_upsert(spark, second, f"{scratch_dir}/stored").collect()
    assert sorted(map(tuple, found)) == [("u1", 7, 9), ("u2", 0, 1), ("u9", 0, 1)]


def test_empty_log(spark, scratch_dir):
    folder = tables(spark, f"{scratch_dir}/t", requests=[("u1", "m1", "c1", "0.9", "1", "20160701")])
    (row,) = feature_jobs.scoring_table_job(spark, folder).collect()
    assert [row[c] for c in FEATURE_COLUMNS] == [0] * 5
    assert feature_jobs.training_table_job(spark, folder).count() == 0


def test_bad_count_fails_whatever_is_read(spark, scratch_dir):
    kind = "landing/user_counts/a.csv"
    folder = tables(spark, f"{scratch_dir}/bad", lines=[(kind, "u1,5,7"), (kind, "u2,x,7")])
    with pytest.raises(PySparkException):
        ingest.user_count_reload(spark, folder).count()
    folder = tables(spark, f"{scratch_dir}/short", lines=[(kind, "u1,5,7"), (kind, "u2,7")])
    assert ingest.user_count_reload(spark, folder, f"{scratch_dir}/out").select("user_id").collect() == [("u1",)]
    assert [r.line for r in spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()] == ["u2,7"]
