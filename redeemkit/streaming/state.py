"""Running counts kept current by Structured Streaming, with exactly-once output.

A streaming aggregation holds the running counts in Spark's state store, which the
checkpoint folder makes durable.  In ``update`` mode each micro-batch emits only the
keys it changed, with their new totals.  Batch N merges them into the stored table as
its version N, which has one row per key; a batch that is replayed after a failure
starts from the same earlier version and writes the same one again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from redeemkit.sources.staging import complete_versions, materialize, remove_own, staging_path, version_path

KEPT_VERSIONS = 2


def upsert_changes(
    counts: DataFrame, table_path: str, checkpoint: str, keys: Sequence[str], available_now: bool = True, publish=None
):
    """Starts the stream that keeps the table in ``table_path`` current.

    Without ``keys`` the table is one running row.  The last two versions are kept;
    older ones are removed by the run that wrote them.  ``publish(changed, stored, batch_id)``
    sees each batch's changed rows beside the table before it; a replayed batch calls it
    again with the same.
    """
    written = []
    values = [c for c in counts.columns if c not in keys]

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [n for n in complete_versions(spark, table_path) if n < batch_id]
        stored = spark.createDataFrame([], counts.schema)
        if earlier:
            stored = spark.read.schema(counts.schema).parquet(version_path(table_path, max(earlier)))
        if publish:
            held = staging_path(spark, "changed")
            batch = materialize(batch, path=held)
            publish(batch, stored, batch_id)
        changed = batch.select("*", F.lit(True).alias("_changed"))
        if earlier:
            changed = changed.unionByName(stored.select("*", F.lit(False).alias("_changed")))
        latest = changed.groupBy(*keys).agg(F.max_by(F.struct(*values), "_changed").alias("latest"))
        target = version_path(table_path, batch_id)
        latest.select(*keys, "latest.*").write.mode("overwrite").parquet(target)
        if publish:
            remove_own(spark, held)
        written.append(target)
        if len(written) > KEPT_VERSIONS:
            remove_own(spark, written.pop(0))

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_state(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The latest complete version of the table; empty before the first batch."""
    done = complete_versions(spark, table_path)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table_path, max(done)))


def batch_table(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """All rows appended by the batches of a stateless stream."""
    try:
        return spark.read.parquet(table_path).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)
