"""Streaming jobs: the batch jobs' results kept current as files land.

Each job runs its stream until every file that has landed is processed
(``availableNow``), then returns the resulting table.  Called again with
the same ``output_dir`` it resumes from the checkpoint kept there and
processes only files that landed since; the final table is the same as one
run over everything, however often the job was stopped.
"""

from __future__ import annotations

import uuid

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from redeemkit.config import job_output_dir
from redeemkit.functions.missing import bought, has_coupon, normalized, redeemed
from redeemkit.operators import features, forest
from redeemkit.schemas import (
    LANDED_SCHEMA,
    MERCHANT_COUNTS,
    OFFLINE_COLUMNS,
    OFFLINE_FILES,
    OFFLINE_SCHEMA,
    ONLINE_SCHEMA,
    REQUEST_FILES,
    USER_COUNTS,
)
from redeemkit.sources import landed
from redeemkit.sources.staging import materialize
from redeemkit.sources.tables import read_offline_records
from redeemkit.streaming.sources import table_stream
from redeemkit.streaming.state import batch_table, current_state, upsert_changes

_COUNT = T.LongType()
USER_TABLE = T.StructType(
    [T.StructField("user_id", T.StringType())] + [T.StructField(c, _COUNT) for c in USER_COUNTS]
)
MERCHANT_TABLE = T.StructType(
    [T.StructField("merchant_id", T.StringType())]
    + [T.StructField(c, _COUNT) for c in MERCHANT_COUNTS]
)
SEGMENT_COLUMNS = ("rows", "receipts", "couponless", "idle", "negatives", "positives", "purchases")
SEGMENT_TABLE = T.StructType([T.StructField(c, _COUNT) for c in SEGMENT_COLUMNS])
ONLINE_ACTIVITY = T.StructType(
    [T.StructField("merchant_id", T.StringType()), T.StructField("row_count", _COUNT)]
)
OFFLINE_RECORDS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in OFFLINE_COLUMNS]
)
SCORED_REQUESTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("coupon_id", T.StringType()),
        T.StructField("date_received", T.StringType()),
        T.StructField("prob", T.DoubleType()),
    ]
)


def _run(query) -> None:
    query.awaitTermination()


def streaming_user_features(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-user redemption and purchase counts, kept current as offline rows stream in."""
    out = output_dir or job_output_dir(spark, "streaming_user_features")
    rows = table_stream(spark, tables_dir, "offline_records", OFFLINE_SCHEMA, max_files_per_trigger)
    _run(upsert_changes(features.user_features(rows), f"{out}/users", f"{out}/_checkpoint", ["user_id"]))
    return current_state(spark, f"{out}/users", USER_TABLE)


def streaming_merchant_features(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-merchant coupon, redemption and purchase counts, kept current."""
    out = output_dir or job_output_dir(spark, "streaming_merchant_features")
    rows = table_stream(spark, tables_dir, "offline_records", OFFLINE_SCHEMA, max_files_per_trigger)
    _run(upsert_changes(features.merchant_features(rows), f"{out}/merchants", f"{out}/_checkpoint", ["merchant_id"]))
    return current_state(spark, f"{out}/merchants", MERCHANT_TABLE)


def streaming_segment_counts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running segment sizes and redemption rate of the offline log."""
    out = output_dir or job_output_dir(spark, "streaming_segment_counts")
    rows = table_stream(spark, tables_dir, "offline_records", OFFLINE_SCHEMA, max_files_per_trigger)
    counts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_coupon()).alias("receipts"),
        F.count_if(~has_coupon()).alias("couponless"),
        F.count_if(~has_coupon() & ~bought()).alias("idle"),
        F.count_if(has_coupon() & ~bought()).alias("negatives"),
        F.count_if(redeemed()).alias("positives"),
        F.count_if(bought()).alias("purchases"),
    )
    _run(upsert_changes(counts, f"{out}/segments", f"{out}/_checkpoint", []))
    state = current_state(spark, f"{out}/segments", SEGMENT_TABLE)
    return state.withColumn(
        "redemption_rate", F.try_divide(F.col("positives").cast("double"), F.col("receipts"))
    )


def online_stream_activity(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running row counts per online shop."""
    out = output_dir or job_output_dir(spark, "online_stream_activity")
    rows = table_stream(spark, tables_dir, "online_records", ONLINE_SCHEMA, max_files_per_trigger)
    counts = rows.groupBy(normalized("merchant_id")).agg(F.count(F.lit(1)).alias("row_count"))
    _run(upsert_changes(counts, f"{out}/shops", f"{out}/_checkpoint", ["merchant_id"]))
    return current_state(spark, f"{out}/shops", ONLINE_ACTIVITY)


def _append_batches(lines_stream: DataFrame, out: str, handle) -> None:
    """Runs ``handle(batch, batch_id)`` per micro-batch of landed lines."""
    query = (
        lines_stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def offline_stream_ingest(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Offline-log lines parsed as they land: records and quarantine appended per batch."""
    out = output_dir or job_output_dir(spark, "offline_stream_ingest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        mine = landed.lines_of(batch, OFFLINE_FILES)
        records = landed.parse_records(mine, OFFLINE_FILES)
        records.write.mode("overwrite").parquet(f"{out}/records/batch_id={batch_id}")
        rejected = landed.rejected_lines(mine, [OFFLINE_FILES])
        rejected.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    stream = table_stream(spark, tables_dir, "landed_lines", LANDED_SCHEMA, max_files_per_trigger)
    _append_batches(stream, out, handle)
    return batch_table(spark, f"{out}/records", OFFLINE_RECORDS)


def _scoring_setup(spark: SparkSession, tables_dir: str, out: str):
    """The model and count tables a scoring stream keeps for its whole life.

    Built once: count tables and the fitted regressor are written to a fresh
    attempt folder, then a one-row pointer table names that folder.  A
    restart finds the pointer and loads the same model and counts instead
    of refitting, so every batch is scored alike.  A setup interrupted
    before its pointer was written is simply built again in a new folder.
    """
    pointer = f"{out}/setup"
    try:
        folder = spark.read.parquet(pointer).first()["folder"]
    except AnalysisException:
        folder = f"{out}/setup-{uuid.uuid4().hex}"
        log = read_offline_records(spark, tables_dir)
        users, merchants = features.history_counts(log)
        users = materialize(users, path=f"{folder}/users")
        merchants = materialize(merchants, path=f"{folder}/merchants")
        rows = materialize(features.training_table(log, users, merchants), "training-rows")
        forest.train_regressor(rows).write().save(f"{folder}/model")
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.parquet(pointer)
    return (
        RandomForestRegressionModel.load(f"{folder}/model"),
        spark.read.parquet(f"{folder}/users"),
        spark.read.parquet(f"{folder}/merchants"),
    )


def request_stream_scoring(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Request lines scored as they land by a regressor trained beforehand.

    The model and the count tables are built once from the offline log and
    kept with the stream (see ``_scoring_setup``); the count tables are
    prepared (size-checked) before the stream starts, so every batch only
    parses, joins and scores its own lines.
    """
    out = output_dir or job_output_dir(spark, "request_stream_scoring")
    model, users, merchants = _scoring_setup(spark, tables_dir, out)
    sides = features.history_sides(users, merchants)

    def handle(batch: DataFrame, batch_id: int) -> None:
        mine = landed.lines_of(batch, REQUEST_FILES)
        requests = landed.parse_records(mine, REQUEST_FILES)
        keyed = features.join_all_counts(requests, sides)
        scored = forest.propensity(model, keyed, out="prob").select(
            *[f.name for f in SCORED_REQUESTS.fields]
        )
        scored.write.mode("overwrite").parquet(f"{out}/scored/batch_id={batch_id}")
        rejected = landed.rejected_lines(mine, [REQUEST_FILES])
        rejected.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")

    stream = table_stream(spark, tables_dir, "landed_lines", LANDED_SCHEMA, max_files_per_trigger)
    _append_batches(stream, out, handle)
    return batch_table(spark, f"{out}/scored", SCORED_REQUESTS)
