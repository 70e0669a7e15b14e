"""July receipts and requests, kept current as deliveries stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemkit.config import job_output_dir
from redeemkit.functions.missing import is_present, normalized
from redeemkit.operators.deliveries import merge_deliveries
from redeemkit.schemas import DELIVERY_SCHEMA, OFFLINE_COLUMNS, RECEIPT_KEYS, REQUEST_SCHEMA
from redeemkit.sources.staging import complete_versions, version_path
from redeemkit.streaming.sources import table_stream
from redeemkit.streaming.state import batch_table, current_state, upsert_changes

MERGED_RECEIPTS = f"receipt_id long, revision int, {', '.join(f'{c} string' for c in OFFLINE_COLUMNS)}, deliveries long"
# Days after a request in which a purchase counts, and by which either stream may be late.
REDEMPTION_DAYS, LATE_DAYS = 15, 30
OUTCOME = f"{', '.join(f'{c} string' for c in RECEIPT_KEYS)}, first_purchase string"
_WAITING = f"{', '.join(f'{c} string' for c in RECEIPT_KEYS)}, requests long, first_purchase string, last_purchase string"


def receipt_merge_stream(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each July receipt in its latest revision, corrected as soon as revisions arrive.

    However late a revision comes, it counts.  Each batch also writes the receipts whose
    purchase day it changed to ``purchase_days``, with the old and the new day.
    """
    out = output_dir or job_output_dir(spark, "receipt_merge_stream")

    def publish(changed: DataFrame, stored: DataFrame, batch_id: int) -> None:
        moved = changed.select("receipt_id", "revision", F.col("date").alias("new_date")).join(
            stored.select("receipt_id", F.col("date").alias("old_date")), "receipt_id", "left"
        ).where(~F.col("old_date").eqNullSafe(F.col("new_date")))
        moved.select("receipt_id", "revision", "old_date", "new_date").write.mode("overwrite").parquet(f"{out}/purchase_days/batch_id={batch_id}")

    deliveries = table_stream(spark, tables_dir, "receipt_deliveries", DELIVERY_SCHEMA, max_files_per_trigger)
    upsert_changes(
        merge_deliveries(deliveries), f"{out}/receipts", f"{out}/_checkpoint", ["receipt_id"], publish=publish
    ).awaitTermination()
    return current_state(spark, f"{out}/receipts", MERGED_RECEIPTS)


def request_redemption_stream(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each July request with the first purchase in the 15 days after it, as both stream in.

    Requests and purchases wait in a stored table, one row per shopper, store, coupon and
    day, until both streams are so far on that nothing can match any more.  Then the
    requests are written to ``settled``, once, and the row is forgotten.  Each batch starts
    from the table that the batch before left, so a restart loses and repeats nothing.
    Returns the settled requests and, as far as it is known, the outcome of the others.
    """
    out = output_dir or job_output_dir(spark, "request_redemption_stream")
    waiting = f"{out}/waiting"
    to_day = lambda c: F.when(F.col(c).rlike(r"\A[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))
    keys = [normalized(c) for c in RECEIPT_KEYS]
    missing = F.lit(None).cast("string")
    requests = table_stream(spark, tables_dir, "coupon_requests", REQUEST_SCHEMA, max_files_per_trigger).select(
        *keys, F.lit(1).cast("long").alias("requests"), missing.alias("first_purchase"), missing.alias("last_purchase")
    )
    known = F.lit(True)
    for c in RECEIPT_KEYS:
        known &= is_present(c)
    purchases = (
        table_stream(spark, tables_dir, "receipt_deliveries", DELIVERY_SCHEMA, max_files_per_trigger)
        .where(known & F.datediff(to_day("date"), to_day("date_received")).between(0, REDEMPTION_DAYS))
        .select(*keys, F.lit(0).cast("long").alias("requests"), F.col("date").alias("first_purchase"), F.col("date").alias("last_purchase"))
    )

    def settle(batch: DataFrame, batch_id: int) -> None:
        earlier = [n for n in complete_versions(spark, waiting) if n < batch_id]
        rows = batch
        if earlier:
            rows = rows.unionByName(batch.sparkSession.read.schema(_WAITING).parquet(version_path(waiting, max(earlier))))
        merged = rows.groupBy(*RECEIPT_KEYS).agg(
            F.sum("requests").alias("requests"), F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase")
        ).persist()
        day = to_day("date_received")
        latest = merged.agg(F.max(F.when(F.col("requests") > 0, day)), F.max(to_day("last_purchase"))).first()
        over = F.least(
            F.date_sub(F.lit(latest[0]).cast("date"), LATE_DAYS), F.date_sub(F.lit(latest[1]).cast("date"), LATE_DAYS + REDEMPTION_DAYS)
        ) if None not in latest else missing.cast("date")
        # A request without a calendar day can't match anything.
        done = day.isNull() | F.coalesce(day < over, F.lit(False))
        _each_request(merged.where(done)).write.mode("overwrite").parquet(f"{out}/settled/batch_id={batch_id}")
        merged.where(~done).write.mode("overwrite").parquet(version_path(waiting, batch_id))
        merged.unpersist()

    query = requests.unionByName(purchases).writeStream.foreachBatch(settle).option("checkpointLocation", f"{out}/_checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return batch_table(spark, f"{out}/settled", OUTCOME).unionByName(_each_request(current_state(spark, waiting, _WAITING)))


def _each_request(merged: DataFrame) -> DataFrame:
    """One row for each of the equal requests that a row stands for."""
    return merged.where("requests > 0").select(
        *RECEIPT_KEYS, "first_purchase", F.explode(F.expr("sequence(1L, requests)"))
    ).drop("col")
