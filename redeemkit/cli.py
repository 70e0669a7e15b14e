"""Run one job from the command line and keep its result as Parquet."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from redeemkit.streaming import jobs as streaming_jobs
from redeemkit.streaming import receipts
from redeemkit.plans import feature_jobs, ingest, insights, models, profiles, samples, scores

JOB_MODULES = (samples, feature_jobs, ingest, profiles, insights, models, scores, streaming_jobs, receipts)
# What a job may read: a folder of tables, or CSV files.
INPUTS = ("tables_dir", "csv_path")


def jobs() -> dict:
    """Every job: a public function of ``(spark, tables_dir, ...)``, or of a path of CSV
    files, returning a DataFrame, in the job modules."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            is_job = (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and list(sig.parameters)[:2] in [["spark", name] for name in INPUTS]
                and sig.return_annotation in ("DataFrame", DataFrame)
            )
            if is_job:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="redeemkit", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding {table}.parquet, or the CSV files of a job that reads these")
    parser.add_argument("--output", help="write the job's result here as Parquet")
    parser.add_argument("--job-folder", help="folder for the files, tables and checkpoints that the job itself "
                        "keeps; give the same one again to resume a stream or add to a stored table")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir: {args.job}")
    kept = {"output_dir": args.job_folder} if args.job_folder else {}
    if kept and "output_dir" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} keeps no files of its own")
    spark = SparkSession.builder.appName(f"redeemkit {args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir, **kept)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0
