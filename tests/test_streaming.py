"""Streams stopped and restarted while files land end where one batch run ends."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from helpers import as_bag, spark_rows
from redeemkit import cli
from redeemkit.operators import features, segments
from redeemkit.operators.deliveries import merge_deliveries
from redeemkit.schemas import DELIVERY_SCHEMA, REQUEST_SCHEMA
from redeemkit.sources import landed
from redeemkit.sources.staging import complete_versions, version_path
from redeemkit.sources.tables import read_landed_lines, read_offline_records, read_online_records, read_receipt_deliveries
from redeemkit.streaming import jobs, receipts


def land_in_parts(spark, source_dir, name, df, order, parts):
    """Splits a table into ``parts`` files under ``{source_dir}/{name}.parquet/``,
    returning a function that lands the next k of them."""
    staged = f"{source_dir}/_staged_{name}"
    numbered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    numbered.repartition(parts, "_part").write.partitionBy("_part").parquet(staged)
    target = f"{source_dir}/{name}.parquet"
    os.makedirs(target, exist_ok=True)
    pending = sorted(
        os.path.join(staged, d, f)
        for d in os.listdir(staged) if d.startswith("_part=")
        for f in os.listdir(os.path.join(staged, d)) if f.endswith(".parquet")
    )

    def land(k):
        for _ in range(k):
            src = pending.pop(0)
            os.link(src, f"{target}/{os.path.basename(os.path.dirname(src))}.parquet")

    return land


@pytest.fixture()
def offline_source(spark, small, scratch_dir):
    log = read_offline_records(spark, small)
    land = land_in_parts(spark, scratch_dir, "offline_records", log, F.lit(1), 4)
    return scratch_dir, land


def test_user_counts_survive_restarts(spark, small, offline_source):
    source, land = offline_source
    out = f"{source}/out"
    land(1)
    jobs.streaming_user_features(spark, source, out, max_files_per_trigger=1)
    land(2)
    jobs.streaming_user_features(spark, source, out, max_files_per_trigger=1)
    land(1)
    final = jobs.streaming_user_features(spark, source, out, max_files_per_trigger=1)
    want = features.user_features(read_offline_records(spark, small))
    assert as_bag(spark_rows(final)) == as_bag(spark_rows(want))


def test_segment_counts_survive_restarts(spark, small, offline_source):
    source, land = offline_source
    out = f"{source}/out"
    land(3)
    jobs.streaming_segment_counts(spark, source, out, max_files_per_trigger=2)
    land(1)
    final = jobs.streaming_segment_counts(spark, source, out).first().asDict()
    want = segments.segment_counts(read_offline_records(spark, small)).first().asDict()
    for k, v in final.items():
        assert v == pytest.approx(want[k])


def test_merchant_counts_restart_with_nothing_new_changes_nothing(spark, small, offline_source):
    source, land = offline_source
    out = f"{source}/out"
    land(4)
    first = jobs.streaming_merchant_features(spark, source, out)
    again = jobs.streaming_merchant_features(spark, source, out)
    assert as_bag(spark_rows(first)) == as_bag(spark_rows(again))
    want = features.merchant_features(read_offline_records(spark, small))
    assert as_bag(spark_rows(again)) == as_bag(spark_rows(want))


def test_offline_ingest_stream_loses_and_repeats_no_line(spark, small, scratch_dir):
    lines = read_landed_lines(spark, small)
    land = land_in_parts(spark, scratch_dir, "landed_lines", lines, F.col("line_id"), 5)
    out = f"{scratch_dir}/out"
    land(2)
    jobs.offline_stream_ingest(spark, scratch_dir, out, max_files_per_trigger=1)
    land(3)
    final = jobs.offline_stream_ingest(spark, scratch_dir, out, max_files_per_trigger=2)
    want = landed.parse_offline_lines(lines)
    assert as_bag(spark_rows(final)) == as_bag(spark_rows(want))


def test_stored_table_has_one_row_per_key_after_every_batch(spark, small, offline_source):
    source, land = offline_source
    out = f"{source}/out"
    land(4)
    jobs.streaming_user_features(spark, source, out, max_files_per_trigger=1)
    assert sorted(complete_versions(spark, f"{out}/users")) == [2, 3]
    for version in (2, 3):
        stored = spark.read.parquet(version_path(f"{out}/users", version))
        assert stored.count() == stored.select("user_id").distinct().count()


def test_command_line_resumes_a_stream(spark, small, scratch_dir, capsys):
    log = read_online_records(spark, small)
    land = land_in_parts(spark, scratch_dir, "online_records", log, F.lit(1), 2)
    for run in ("first", "second"):
        land(1)
        arguments = ["online_stream_activity", scratch_dir, "--job-folder", f"{scratch_dir}/kept", "--output", f"{scratch_dir}/{run}"]
        assert cli.main(arguments) == 0
    assert sorted(complete_versions(spark, f"{scratch_dir}/kept/shops")) == [0, 1]
    rows = spark.read.parquet(f"{scratch_dir}/second").agg(F.sum("row_count")).first()[0]
    assert rows == log.count()


def test_receipts_merge_alike_in_any_batches(spark, small, scratch_dir):
    deliveries = read_receipt_deliveries(spark, small)
    land = land_in_parts(spark, scratch_dir, "receipt_deliveries", deliveries, F.xxhash64("delivery_id"), 4)
    out = f"{scratch_dir}/out"
    for files in (1, 2, 1):
        land(files)
        final = receipts.receipt_merge_stream(spark, scratch_dir, out, max_files_per_trigger=1)
    merged = merge_deliveries(deliveries)
    assert as_bag(spark_rows(final)) == as_bag(spark_rows(merged))
    # The published changes lead from no purchase to the last known purchase day.
    moves = spark.read.parquet(f"{out}/purchase_days").orderBy("receipt_id", "batch_id").collect()
    days = {}
    for move in moves:
        assert days.get(move.receipt_id) == move.old_date != move.new_date
        days[move.receipt_id] = move.new_date
    assert {k: v for k, v in days.items() if v} == {r.receipt_id: r.date for r in merged.where("date is not null").collect()}


def test_requests_settle_once(spark, scratch_dir):
    """Made-up requests and purchases, months apart, in batches of one file each."""
    requests = [("u", "m", "c", "0.9", "1", day) for day in ("20160701", "20160701", "20160820", "20161101", "null")]
    bought = [(1, "20160701", "20160720"), (2, "20160701", "20160716"), (3, "20160701", "20160703"), (4, "20160820", "null"), (5, "20161101", "20161102"), (6, "20161220", "20161221")]
    delivered = [(i, i, 1, "u", "m", "c", "0.9", "1", received, date) for i, received, date in bought]
    land_requests = land_in_parts(spark, scratch_dir, "coupon_requests", spark.createDataFrame(requests, REQUEST_SCHEMA), F.col("date_received"), 5)
    land_deliveries = land_in_parts(spark, scratch_dir, "receipt_deliveries", spark.createDataFrame(delivered, DELIVERY_SCHEMA), F.col("delivery_id"), 6)
    out = f"{scratch_dir}/out"
    for r, d in ((1, 2), (1, 1), (3, 3)):
        land_requests(r)
        land_deliveries(d)
        final = receipts.request_redemption_stream(spark, scratch_dir, out, max_files_per_trigger=1)
    found = sorted(((r.date_received or "", r.first_purchase) for r in final.collect()), key=str)
    assert found == sorted([("20160701", "20160703")] * 2 + [("20160820", None), ("20161101", "20161102"), ("", None)], key=str)
    settled = sorted(r.date_received or "" for r in spark.read.parquet(f"{out}/settled").collect())
    assert settled == ["", "20160701", "20160701", "20160820"]
