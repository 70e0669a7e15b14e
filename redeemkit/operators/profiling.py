"""Profiles of the logs: activity, previews, summaries and data-quality audits.

All are aggregates that pre-aggregate inside each task before shuffling, or
top-k selections that keep only k rows per task; none gathers a log on one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from redeemkit.functions.missing import MISSING_TOKEN, bought, has_coupon, is_present, normalized, redeemed
from redeemkit.operators.features import history_counts, join_all_counts, prepare_counts
from redeemkit.schemas import OFFLINE_COLUMNS
from redeemkit.sources.staging import materialize, spread

# Unicode White_Space code points, as one Java regex class.
WHITE_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x20\\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# The online log's action code for a coupon receipt.
ONLINE_RECEIPT = "2"


def activity_counts(log: DataFrame, source: str) -> DataFrame:
    """Rows per merchant and per user of one log, in one scan.

    Grouping sets expand each row into a merchant and a user grouping before
    the partial aggregate, so both counts share one scan and one shuffle.
    """
    keyed = log.select(normalized("merchant_id"), normalized("user_id"))
    grouped = keyed.groupingSets(
        [["merchant_id"], ["user_id"]], "merchant_id", "user_id"
    ).agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.grouping("user_id") == 1).alias("by_merchant"),
    )
    by_merchant = F.col("by_merchant")
    return grouped.select(
        F.lit(source).alias("source"),
        F.when(by_merchant, F.lit("merchant")).otherwise(F.lit("user")).alias("key_kind"),
        F.when(by_merchant, F.col("merchant_id")).otherwise(F.col("user_id")).alias("key_value"),
        "row_count",
    )


def activity_profile(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Rows per (source, key kind, id) for the offline and online logs."""
    return activity_counts(offline, "offline").unionByName(activity_counts(online, "online"))


def activity_extremes(profile: DataFrame, k: int = 5) -> DataFrame:
    """The k most and k least active ids per (source, key kind); missing ids left out.

    Ties go to the smaller id.  The profile is written once and both ends
    rank that copy, so the logs are scanned once; ``row_number() <= k`` lets
    Spark keep only k rows per group inside each task before the shuffle.
    """
    known = materialize(profile.where(F.col("key_value").isNotNull()), "activity-profile")
    group = ["source", "key_kind"]
    ends = []
    for end, order in (("most", F.desc("row_count")), ("least", F.asc("row_count"))):
        w = Window.partitionBy(*group).orderBy(order, F.asc("key_value"))
        ends.append(
            known.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(
                *group,
                F.lit(end).alias("end"),
                F.col("rank").cast("int").alias("rank"),
                "key_value",
                "row_count",
            )
        )
    return ends[0].unionByName(ends[1])


def preview(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """The first n rows under ``order_by`` (default: every column, NULL first),
    planned as a per-task top-n and a final merge."""
    order = order_by or [F.col(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*order).limit(n)


def offline_preview(log: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows under a total order of all 7 columns, NULL first.

    ``orderBy().limit(n)`` plans as a per-task top-n and a final merge.
    """
    order = [F.col(c).asc_nulls_first() for c in OFFLINE_COLUMNS]
    head = log.select(*[normalized(c) for c in OFFLINE_COLUMNS]).orderBy(*order).limit(n)
    # The ranking window sees only the n rows left after the top-n.
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *OFFLINE_COLUMNS)


def redemptions_per_user(log: DataFrame) -> DataFrame:
    """Redeemed receipts divided by distinct known users; a mean that can exceed 1."""
    positives = F.count_if(redeemed())
    users = F.count_distinct(normalized("user_id"))
    return log.agg(positives.alias("positives"), users.alias("users")).select(
        "positives",
        "users",
        F.try_divide(F.col("positives").cast("double"), F.col("users")).alias(
            "redemptions_per_user"
        ),
    )


def feature_summary(values: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles, max.

    ``percentile`` interpolates between order statistics at p*(n-1).  It keeps
    a map of distinct values per task, which suits count columns with few
    distinct values; see ``sketches.approx_quartiles`` for wide columns.
    """
    v = F.col(column).cast("double")
    return values.agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.percentile(v, 0.25).alias("q1"),
        F.percentile(v, 0.5).alias("median"),
        F.percentile(v, 0.75).alias("q3"),
        F.max(v).alias("max"),
    )


def validation_report(log: DataFrame, columns=OFFLINE_COLUMNS) -> DataFrame:
    """Per column: missing tokens, SQL NULLs, empties, near-miss nulls, padding, longest.

    One scan computes all columns' counters; ``stack`` turns them into one
    row per column.
    """
    null_variant = f"(?i)\\A{WHITE_SPACE}*null{WHITE_SPACE}*\\z"
    padded = f"\\A{WHITE_SPACE}|{WHITE_SPACE}\\z"
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [
            F.count_if(v == F.lit(MISSING_TOKEN)).alias(f"a{i}"),
            F.count_if(v.isNull()).alias(f"b{i}"),
            F.count_if(v == F.lit("")).alias(f"c{i}"),
            F.count_if(v.rlike(null_variant) & (v != F.lit(MISSING_TOKEN))).alias(f"d{i}"),
            F.count_if((v != F.lit("")) & v.rlike(padded)).alias(f"e{i}"),
            F.coalesce(F.max(F.length(v)), F.lit(0)).cast("int").alias(f"f{i}"),
        ]
    # Regular expressions on every value make this scan CPU-bound; an input
    # with fewer partitions than cores is spread first.
    wide = spread(log).agg(*aggs)
    rows = ", ".join(
        f"'{c}', a{i}, b{i}, c{i}, d{i}, e{i}, f{i}" for i, c in enumerate(columns)
    )
    return wide.selectExpr(
        f"stack({len(columns)}, {rows}) as "
        "(column_name, null_token, sql_null, empty, null_variant, padded, max_length)"
    )


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Groups of identical rows (after normalising) with at least 2 copies."""
    return (
        log.groupBy(*[normalized(c) for c in OFFLINE_COLUMNS])
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def redemption_rates_by(log: DataFrame, key: str) -> DataFrame:
    """Receipts, redemptions and redemption rate per value of ``key``."""
    receipts = log.where(has_coupon())
    return (
        receipts.groupBy(normalized(key))
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.count_if(redeemed()).alias("redemptions"),
        )
        .withColumn(
            "redemption_rate",
            F.try_divide(F.col("redemptions").cast("double"), F.col("receipts")),
        )
    )


DISTANCE_BANDS = [str(band) for band in range(11)]


def discount_kind() -> Column:
    """The form of a discount: a ``rate`` (0.9: pay this share), ``spend_save`` (20:5: 5
    off a spend of 20), ``missing``, or ``junk`` for any other text.  Nothing is trimmed."""
    discount = F.col("discount_rate")
    return (
        F.when(~is_present("discount_rate"), F.lit("missing"))
        .when(discount.rlike("\\A0\\.[0-9]+\\z"), F.lit("rate"))
        .when(discount.rlike("\\A[0-9]+:[0-9]+\\z"), F.lit("spend_save"))
        .otherwise(F.lit("junk"))
        .alias("discount_kind")
    )


def distance_band() -> Column:
    """A distance band, 0 to 10, ``missing``, or ``junk`` for any other text."""
    distance = F.col("distance")
    return (
        F.when(~is_present("distance"), F.lit("missing"))
        .when(distance.isin(DISTANCE_BANDS), distance)
        .otherwise(F.lit("junk"))
        .alias("distance_band")
    )


def discount_kind_rates(log: DataFrame) -> DataFrame:
    """Redemption rate by form of discount and distance band."""
    receipts = log.where(has_coupon())
    return receipts.groupBy(discount_kind(), distance_band()).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(redeemed()).alias("redemptions"),
        (F.count_if(redeemed()).cast("double") / F.count(F.lit(1))).alias("redemption_rate"),
    )


def shopper_segments(log: DataFrame) -> DataFrame:
    """Per known shopper: receipts, redemptions, purchases without a coupon, and
    whether they buy with coupons only, at full price only, both ways or not at all."""
    shoppers = log.where(is_present("user_id")).groupBy("user_id").agg(
        F.count_if(has_coupon()).alias("receipts"),
        F.count_if(redeemed()).alias("redemptions"),
        F.count_if(bought() & ~has_coupon()).alias("plain_purchases"),
    )
    with_coupon, without = F.col("redemptions") > 0, F.col("plain_purchases") > 0
    return shoppers.withColumn(
        "segment",
        F.when(with_coupon & without, F.lit("both"))
        .when(with_coupon, F.lit("coupon_only"))
        .when(without, F.lit("full_price"))
        .otherwise(F.lit("no_purchase")),
    )


def channel_overlap(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Offline redemption rates of the shoppers active in both channels, for those
    with and those without an online coupon receipt; always these two rows.

    Both logs shrink to one row per shopper before they meet.
    """
    offline_side = offline.where(is_present("user_id")).groupBy("user_id").agg(
        F.count_if(has_coupon()).alias("receipts"), F.count_if(redeemed()).alias("redemptions")
    )
    online_side = online.where(is_present("user_id")).groupBy("user_id").agg(
        (F.count_if(F.col("action") == ONLINE_RECEIPT) > 0).alias("online_receipt")
    )
    groups = online.sparkSession.range(2).select((F.col("id") == 1).alias("online_receipt"))
    totals = offline_side.join(online_side, "user_id").groupBy("online_receipt").agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.sum("receipts").alias("receipts"),
        F.sum("redemptions").alias("redemptions"),
    )
    return (
        groups.join(totals, "online_receipt", "left")
        .fillna(0, subset=["shoppers", "receipts", "redemptions"])
        .withColumn("redemption_rate", F.try_divide(F.col("redemptions").cast("double"), F.col("receipts")))
    )


def channel_activity(offline: DataFrame, online: DataFrame) -> DataFrame:
    """Per known shopper: rows offline beside rows online, 0 where absent."""

    def per_user(df, name):
        return (
            df.select(normalized("user_id"))
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias(name))
        )

    joined = per_user(offline, "offline_rows").join(
        per_user(online, "online_rows"), "user_id", "full_outer"
    )
    return joined.fillna(0, subset=["offline_rows", "online_rows"])


def cold_start_summary(requests: DataFrame, log: DataFrame) -> DataFrame:
    """How many requests come from unseen users, for unseen merchants, or both.

    The seen ids are the keys of the history count tables (one scan of the
    log); each is joined like any count table - broadcast within the checked
    row bound, sort-merge beyond it.
    """
    users, merchants = history_counts(log)
    seen_users = prepare_counts(
        users.select("user_id", F.lit(1).alias("user_seen")), "user_id", ["user_seen"]
    )
    seen_merchants = prepare_counts(
        merchants.select("merchant_id", F.lit(1).alias("merchant_seen")),
        "merchant_id",
        ["merchant_seen"],
    )
    keyed = requests.select(normalized("user_id"), normalized("merchant_id"))
    flagged = join_all_counts(keyed, [seen_users, seen_merchants])
    unseen_user = F.col("user_seen") == 0
    unseen_merchant = F.col("merchant_seen") == 0
    return flagged.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(unseen_user).alias("unseen_user"),
        F.count_if(unseen_merchant).alias("unseen_merchant"),
        F.count_if(unseen_user & unseen_merchant).alias("unseen_both"),
    )


# Day strings are yyyyMMdd: eight digits that form a real calendar day.
_DAY_DIGITS = "\\A[0-9]{8}\\z"
# The usual redemption window in this domain, in days after receipt.
REDEMPTION_WINDOW_DAYS = 15


def _day(c: str):
    text = F.col(c)
    return F.when(text.rlike(_DAY_DIGITS), F.try_to_date(text, "yyyyMMdd"))


def redemption_delays(log: DataFrame, window_days: int = REDEMPTION_WINDOW_DAYS) -> DataFrame:
    """Per merchant: how long redeemed receipts took to be redeemed.

    Over redeemed receipts (repeats counted): redemptions; undated (either
    day missing its yyyyMMdd form or not a calendar day); before_receipt
    (purchase day before the receipt day); same_day; within_window (1 to
    ``window_days`` days); later (more than ``window_days``); and the exact
    median delay in days of the dated ones.  The median keeps one map of
    distinct delays per merchant, bounded by the number of possible days.
    """
    delays = log.where(redeemed()).select(
        normalized("merchant_id"),
        F.datediff(_day("date"), _day("date_received")).alias("delay"),
    )
    d = F.col("delay")
    return delays.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.count_if(d.isNull()).alias("undated"),
        F.count_if(d < 0).alias("before_receipt"),
        F.count_if(d == 0).alias("same_day"),
        F.count_if((d >= 1) & (d <= window_days)).alias("within_window"),
        F.count_if(d > window_days).alias("later"),
        F.percentile(d.cast("double"), 0.5).alias("median_delay_days"),
    )
