"""The command line lists every job and runs one into Parquet."""

from __future__ import annotations

from redeemkit import cli


def test_every_job_is_listed():
    names = cli.jobs()
    assert len(names) == 80
    assert "training_table_job" in names and "streaming_user_features" in names


def test_runs_a_job_into_parquet(spark, small, scratch_dir):
    assert cli.main(["offline_profile_job", small, "--output", f"{scratch_dir}/profile"]) == 0
    (row,) = spark.read.parquet(f"{scratch_dir}/profile").collect()
    assert row["columns"] == 7 and row["rows"] > 0
