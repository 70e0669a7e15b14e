"""Intermediate tables written to the cluster's shared folder.

Writing an intermediate result once and reading it back cuts its lineage
(an executor lost later never forces the upstream work to re-run), gives
the optimizer real file sizes, and makes its row count a metadata lookup.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from redeemkit.config import shared_dir


def staging_path(spark, name: str) -> str:
    return f"{shared_dir(spark)}/redeemkit/staging/{name}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, name: str = "table", path: str | None = None, partition_by=None
) -> DataFrame:
    """Writes ``df`` as Parquet (to ``path`` or a fresh staging folder) and reads it back.

    ``partition_by`` names columns to split the files by, so readers that
    filter on them open only the matching folders.  The table keeps the schema
    of ``df``, also when it has no rows and so no files.
    """
    spark = df.sparkSession
    target = path or staging_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


def version_path(folder: str, version: int) -> str:
    return f"{folder}/version-{version}"


def _versions(spark, folder: str) -> dict[int, bool]:
    """The versions of a stored table, and whether each is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/version-*")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f.getPath() for f in files.globStatus(path) or []]
    return {
        int(p.getName().split("-")[1]): files.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))
        for p in found
    }


def complete_versions(spark, folder: str) -> list[int]:
    """Numbers of a stored table's complete versions.

    Spark marks a version complete at the end of its write, so a write that fails
    leaves the earlier versions in force.
    """
    return [n for n, done in _versions(spark, folder).items() if done]


def stored_versions(spark, folder: str) -> tuple[str | None, str]:
    """Paths of a stored table's latest complete version, if any, and of the next one."""
    found = _versions(spark, folder)
    done = [n for n, complete in found.items() if complete]
    return version_path(folder, max(done)) if done else None, version_path(folder, max(found, default=0) + 1)


def remove_own(spark, path: str) -> None:
    """Removes a folder that the calling job wrote itself in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def spread(df: DataFrame) -> DataFrame:
    """Spreads a small or unsplittable input over every core.

    Only when ``df`` has fewer partitions than the cluster has cores is it
    repartitioned (round-robin); a large input keeps its layout and is never
    shuffled for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
