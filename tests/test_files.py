"""Delivered files: one headerless CSV per set, missing as null, no overwrite,
and the landed-line rules on awkward lines."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from helpers import as_bag, spark_rows
from redeemkit.plans import feature_jobs, samples
from redeemkit.schemas import OFFLINE_FILES, REQUEST_FILES, USER_COUNT_FILES
from redeemkit.sources import landed
from redeemkit.sources.files import read_sample_files, write_samples
from redeemkit.sources.tables import read_offline_records


def part_files(folder):
    return [p for p in glob.glob(f"{folder}/part-*") if not p.endswith(".crc")]


def test_sample_split_writes_one_headerless_file_per_set(spark, small, scratch_dir):
    out = f"{scratch_dir}/split"
    labelled = samples.sample_split_job(spark, small, out)
    for name, label in (("positives", 1), ("negatives", 0)):
        files = part_files(f"{out}/{name}")
        assert len(files) == 1
        lines = open(files[0], encoding="utf-8").read().split("\n")[:-1]
        assert not lines[0].startswith("user_id,")
        assert len(lines) == labelled.where(F.col("label") == label).count()
    text = open(part_files(f"{out}/negatives")[0], encoding="utf-8").read()
    assert ",null\n" in text


def test_writers_never_overwrite(spark, small, scratch_dir):
    log = read_offline_records(spark, small).limit(5)
    write_samples(log, f"{scratch_dir}/s")
    with pytest.raises(Exception):
        write_samples(log, f"{scratch_dir}/s")


def test_count_tables_have_no_empty_fields(spark, small, scratch_dir):
    out = f"{scratch_dir}/m"
    feature_jobs.merchant_feature_job(spark, small, out)
    for line in open(part_files(f"{out}/merchants")[0], encoding="utf-8"):
        fields = line.rstrip("\n").split(",")
        assert len(fields) == 4 and all(f != "" for f in fields[1:])


def test_round_trip_keeps_every_parseable_row(spark, scratch_dir):
    # Made-up rows: one plain, one with an empty inner field, one ending in an
    # empty field and one whose value holds a comma.
    rows = [
        ("u1", "m1", "c1", "0.9", "1", "20160101", None),
        ("u2", "m1", "c1", "", "1", "20160101", "20160102"),
        ("u3", "m1", "c1", "0.9", "1", "20160101", ""),
        ("u4", "m1", "c1", "20:5,x", "1", "20160101", None),
    ]
    df = spark.createDataFrame(rows, ",".join(f"{c} string" for c in OFFLINE_FILES.columns))
    write_samples(df, f"{scratch_dir}/rt")
    back = read_sample_files(spark, f"{scratch_dir}/rt")
    assert as_bag(spark_rows(back)) == as_bag(rows[:2])


def lines_frame(spark, folder, lines):
    rows = [(i, f"{folder}f.csv", i, line) for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_landed_line_rules(spark):
    # Made-up lines: a header behind a byte-order mark, a line ending in a
    # carriage return, a quoted comma, trailing commas, an empty line.
    lines = [
        "﻿user_id,merchant_id,coupon_id,discount_rate,distance,date_received",
        "u1,m1,c1,0.9,1,20160701\r",
        'u2,"m1,x",c1,0.9,1,20160701',
        "u3,m1,c1,0.9,1,20160701,,,",
        "",
        "u4,m1,NULL, null,,20160701",
    ]
    df = lines_frame(spark, REQUEST_FILES.prefix, lines)
    got = {r["line_no"]: r for r in landed.parse_request_lines(df).collect()}
    assert sorted(got) == [2, 4, 6]
    assert got[2]["date_received"] == "20160701"
    assert (got[6]["coupon_id"], got[6]["discount_rate"], got[6]["distance"]) == ("NULL", " null", "")
    assert got[6]["date"] is None
    reasons = {r["line_no"]: (r["reason"], r["field_count"]) for r in landed.rejected_lines(df).collect()}
    assert reasons == {3: ("field_count", 7), 5: ("field_count", 1)}


def test_count_lines_keep_trailing_empties_and_flag_bad_counts(spark):
    lines = ["u1,2,", "u2,,", "u3,1", "u4,x,1", "u5,1,2,"]
    df = lines_frame(spark, USER_COUNT_FILES.prefix, lines)
    reasons = {r["line_no"]: r["reason"] for r in landed.rejected_lines(df).collect()}
    assert reasons == {3: "field_count", 4: "bad_count", 5: "field_count"}


def test_unknown_folder_lines_are_rejected(spark):
    df = lines_frame(spark, "landing/other/", ["a,b"])
    (row,) = landed.rejected_lines(df).collect()
    assert row["reason"] == "unknown_file"


def test_csv_readers_round_trip(spark, small, scratch_dir):
    from redeemkit.operators import features
    from redeemkit.sources.files import (
        read_feature_table,
        read_offline_log,
        read_scoring_requests,
        write_merchant_table,
        write_user_table,
    )

    log = read_offline_records(spark, small)
    users = features.user_features(log)
    merchants = features.merchant_features(log)
    write_user_table(users, f"{scratch_dir}/users")
    write_merchant_table(merchants, f"{scratch_dir}/merchants")
    assert as_bag(spark_rows(read_feature_table(spark, f"{scratch_dir}/users", "user"))) == as_bag(
        spark_rows(users)
    )
    assert as_bag(
        spark_rows(read_feature_table(spark, f"{scratch_dir}/merchants", "merchant"))
    ) == as_bag(spark_rows(merchants))
    # Made-up CSV files with a header, a malformed line and a missing value.
    with open(f"{scratch_dir}/offline.csv", "w") as fh:
        fh.write("user_id,merchant_id,coupon_id,discount_rate,distance,date_received,date\n")
        fh.write("u1,m1,c1,0.9,1,20160101,null\nbad,line\n")
    rows = read_offline_log(spark, f"{scratch_dir}/offline.csv").collect()
    assert [tuple(r) for r in rows] == [("u1", "m1", "c1", "0.9", "1", "20160101", None)]
    with open(f"{scratch_dir}/requests.csv", "w") as fh:
        fh.write("u1,m1,c1,0.9,1,20160701\n")
    (req,) = read_scoring_requests(spark, f"{scratch_dir}/requests.csv").collect()
    assert req["date"] is None and req["date_received"] == "20160701"


def test_each_delivery_is_one_csv_file(spark, small, scratch_dir):
    log = read_offline_records(spark, small).repartition(4)
    write_samples(log, f"{scratch_dir}/one")
    write_samples(log, f"{scratch_dir}/parts", single_file=False)
    write_samples(log, f"{scratch_dir}/headed", header=True)
    for folder, files in (("one", 1), ("parts", 4), ("headed", 1)):
        assert len(glob.glob(f"{scratch_dir}/{folder}/*.csv")) == len(part_files(f"{scratch_dir}/{folder}")) == files
        assert read_sample_files(spark, f"{scratch_dir}/{folder}").count() == log.count()
    (headed,) = glob.glob(f"{scratch_dir}/headed/*.csv")
    with open(headed) as lines:
        assert next(lines) == "user_id,merchant_id,coupon_id,discount_rate,distance,date_received,date\n"


def test_no_task_handles_a_whole_delivery(spark, scratch_dir):
    rows = spark.range(4000, numPartitions=8).select(*[F.col("id").cast("string").alias(c) for c in OFFLINE_FILES.columns])
    spark.sparkContext.setJobGroup(scratch_dir, "delivery")
    write_samples(rows, f"{scratch_dir}/one", header=True)
    tracker = spark.sparkContext.statusTracker()
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup(scratch_dir)))
    assert tracker.getStageInfo(max(last.stageIds)).numTasks == 8
    (path,) = glob.glob(f"{scratch_dir}/one/*.csv")
    lines = open(path).read().split("\n")
    assert lines[0].startswith("user_id,") and lines[-1] == ""
    assert sorted(lines[1:-1]) == sorted(",".join([str(i)] * 7) for i in range(4000))


def test_count_file_with_header(spark, scratch_dir):
    from redeemkit.sources.files import read_feature_table, write_user_table

    users = spark.createDataFrame([("u1", 2, 3)], "user_id string, user_redemptions long, user_purchases long")
    write_user_table(users, f"{scratch_dir}/users", header=True)
    assert spark_rows(read_feature_table(spark, f"{scratch_dir}/users", "user", header=True)) == [("u1", 2, 3)]


def test_spread_only_repartitions_small_inputs(spark, small):
    from redeemkit.sources.staging import spread

    cores = spark.sparkContext.defaultParallelism
    one = read_offline_records(spark, small).coalesce(1)
    many = read_offline_records(spark, small).repartition(cores * 2)
    assert spread(one).rdd.getNumPartitions() == cores
    assert spread(many) is many


def test_online_log_reader(spark, scratch_dir):
    from redeemkit.sources.files import read_online_log

    # Made-up online log: header, a click, a fixed-price purchase, a short line.
    with open(f"{scratch_dir}/online.csv", "w") as fh:
        fh.write("user_id,merchant_id,action,coupon_id,discount_rate,date_received,date\n")
        fh.write("u1,s1,0,null,null,null,null\n")
        fh.write("u2,s1,1,fixed,fixed,20160301,20160301\n")
        fh.write("u3,s2\n")
    rows = sorted(tuple(r) for r in read_online_log(spark, f"{scratch_dir}/online.csv").collect())
    assert rows == [
        ("u1", "s1", "0", None, None, None, None),
        ("u2", "s1", "1", "fixed", "fixed", "20160301", "20160301"),
    ]
