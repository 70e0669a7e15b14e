"""Per-user and per-merchant history counts, and the rows they are attached to.

The five model features, in vector order:

=====  ======================  ========================================
slot   column                  counts offline rows where
=====  ======================  ========================================
0      user_redemptions        coupon and purchase date are present
1      user_purchases          the purchase date is present
2      merchant_coupons        a coupon is present
3      merchant_redemptions    coupon and purchase date are present
4      merchant_purchases      the purchase date is present
=====  ======================  ========================================

Each table is one ``groupBy`` with ``count_if`` aggregates: one scan, and a
shuffle of per-task partial counts, so a store or shopper holding a third of
all rows costs no more than any other key.  Ids are exact text; a missing id
is one group of its own and never matches in a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.config import broadcast_bytes
from redeemkit.functions.missing import bought, has_coupon, is_present, normalized, redeemed
from redeemkit.schemas import (
    FEATURE_COLUMNS,
    MERCHANT_COUNT_FILES,
    MERCHANT_COUNTS,
    OFFLINE_FILES,
    RECEIPT_KEYS,
    USER_COUNT_FILES,
    USER_COUNTS,
)
from redeemkit.operators.segments import labelled_receipts
from redeemkit.sources.landed import reload_counts
from redeemkit.sources.staging import materialize


def user_features(log: DataFrame) -> DataFrame:
    """Every user of the log with redeemed receipts and purchases; zero when none."""
    return log.groupBy(normalized("user_id")).agg(
        F.count_if(redeemed()).alias("user_redemptions"),
        F.count_if(bought()).alias("user_purchases"),
    )


def redeemer_features(log: DataFrame) -> DataFrame:
    """Counts over redeemed receipts only: just redeemers, both counts equal."""
    counted = log.where(redeemed()).groupBy(normalized("user_id")).agg(
        F.count(F.lit(1)).alias("user_redemptions")
    )
    return counted.withColumn("user_purchases", F.col("user_redemptions"))


def merchant_features(log: DataFrame) -> DataFrame:
    """Every merchant with receipts, redemptions and purchases; zero when none."""
    return log.groupBy(normalized("merchant_id")).agg(
        F.count_if(has_coupon()).alias("merchant_coupons"),
        F.count_if(redeemed()).alias("merchant_redemptions"),
        F.count_if(bought()).alias("merchant_purchases"),
    )


def distinct_users(log: DataFrame) -> DataFrame:
    return log.select(normalized("user_id")).distinct()


def distinct_merchants(log: DataFrame) -> DataFrame:
    return log.select(normalized("merchant_id")).distinct()


def history_counts(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both count tables from one scan and one shuffle of the log.

    Grouping sets expand each row into its user and its merchant grouping
    before the partial aggregate; the result is written once to the shared
    folder, partitioned by kind, and read back as the user table and the
    merchant table, each already materialised (see ``prepare_counts``).
    """
    keyed = log.select(
        normalized("user_id"),
        normalized("merchant_id"),
        has_coupon().alias("_coupon"),
        bought().alias("_bought"),
    )
    grouped = keyed.groupingSets([["user_id"], ["merchant_id"]], "user_id", "merchant_id").agg(
        F.when(F.grouping("merchant_id") == 1, F.lit("user")).otherwise(F.lit("merchant")).alias("kind"),
        F.count_if(F.col("_coupon")).alias("coupons"),
        F.count_if(F.col("_coupon") & F.col("_bought")).alias("redemptions"),
        F.count_if(F.col("_bought")).alias("purchases"),
    )
    # Split by kind on disk, so each table's reads and row count touch only its files.
    both = materialize(grouped, "history-counts", partition_by=["kind"])
    users = both.where(F.col("kind") == "user").select(
        "user_id",
        F.col("redemptions").alias("user_redemptions"),
        F.col("purchases").alias("user_purchases"),
    )
    merchants = both.where(F.col("kind") == "merchant").select(
        "merchant_id",
        F.col("coupons").alias("merchant_coupons"),
        F.col("redemptions").alias("merchant_redemptions"),
        F.col("purchases").alias("merchant_purchases"),
    )
    return users, merchants


# A key holding at least this share of the large side's rows is hot: its
# counts are broadcast and its rows spread over the shuffle instead of
# landing on one reducer.  At most 1 / HOT_KEY_SHARE keys can be hot.
HOT_KEY_SHARE = 0.01
# Share of the large side's key column sampled to find hot keys.
HOT_KEY_SAMPLE = 0.01


@dataclass(frozen=True)
class PreparedCounts:
    """A per-key count table ready to join: materialised, its size checked."""

    table: DataFrame
    key: str
    columns: tuple
    broadcast: bool


def prepare_counts(
    counts: DataFrame,
    key: str,
    columns: Sequence[str],
    max_broadcast_bytes: int | None = None,
) -> PreparedCounts:
    """Gets a stored per-key count table ready to be joined onto large tables.

    Missing keys are dropped: they match nothing.  The table is read once for its
    size.  Within ``max_broadcast_bytes`` it is broadcast, so the large side is never
    shuffled; beyond it ``join_counts`` uses a shuffle join that splits hot keys.
    Store a computed table first (see ``materialize``), or it is computed twice.
    """
    limit = broadcast_bytes(counts.sparkSession) if max_broadcast_bytes is None else max_broadcast_bytes
    right = counts.where(F.col(key).isNotNull()).select(key, *columns)
    per_row = F.octet_length(key) + F.lit(8 * (len(columns) + 2))
    size = right.agg(F.coalesce(F.sum(per_row), F.lit(0))).first()[0]
    return PreparedCounts(right, key, tuple(columns), size <= limit)


def hot_keys(rows: DataFrame, keys: Sequence[str], share: float = HOT_KEY_SHARE) -> dict[str, list]:
    """Per column of ``keys``, the values that may hold at least ``share`` of ``rows``.

    They come from Spark's sketch of the most frequent values over a sample of these
    columns (one pass for all of them, bounded memory).  Values with half the share in the
    sample count too, as samples vary; never more than 1 / share of them."""
    sampled = rows.select(*keys).sample(fraction=HOT_KEY_SAMPLE, seed=42)
    top = [F.expr(f"approx_top_k({key}, {int(1 / share)})") for key in keys]
    n, *found = sampled.agg(F.count(F.lit(1)), *top).first()
    return {key: sorted(v.item for v in values or [] if v.item is not None and v["count"] >= n * share / 2) for key, values in zip(keys, found)}


def join_all_counts(rows: DataFrame, sides: Sequence[PreparedCounts]) -> DataFrame:
    """Joins several count tables.  Hot keys are looked for once, before any join."""
    shuffled = [side.key for side in sides if not side.broadcast]
    hot = hot_keys(rows, shuffled) if shuffled else {}
    for side in sides:
        rows = join_counts(rows, side, hot.get(side.key))
    return rows


def join_counts(rows: DataFrame, prepared: PreparedCounts, hot: list | None = None) -> DataFrame:
    """Left join keeping every row; a missing or absent key gets 0 counts.

    A broadcast table joins map-side.  Otherwise the hot keys' counts are
    broadcast and joined map-side, and the shuffle join sees hot and missing
    keys under a salted key that matches nothing, so such rows spread over
    all reducers by their input partition instead of piling onto one.  ``hot``
    names the hot keys; by default they are looked for in ``rows``.
    """
    key, columns, table = prepared.key, list(prepared.columns), prepared.table
    if prepared.broadcast:
        return rows.join(F.broadcast(table), key, "left").fillna(0, subset=columns).select(*rows.columns, *columns)
    hot = hot_keys(rows, [key])[key] if hot is None else hot
    hot_table = table.where(F.col(key).isin(hot)).select(
        key, *[F.col(c).alias(f"_hot_{c}") for c in columns]
    )
    with_hot = rows.join(F.broadcast(hot_table), key, "left")
    spread_out = F.col(key).isNull() | F.col(key).isin(hot)
    join_key = F.when(
        spread_out,
        F.struct(F.lit(True).alias("salted"), F.spark_partition_id().cast("string").alias("k")),
    ).otherwise(F.struct(F.lit(False).alias("salted"), F.col(key).alias("k")))
    cold_table = table.select(
        F.struct(F.lit(False).alias("salted"), F.col(key).alias("k")).alias("_join_key"),
        *[F.col(c).alias(f"_cold_{c}") for c in columns],
    )
    joined = with_hot.withColumn("_join_key", join_key).join(cold_table, "_join_key", "left")
    filled = [
        F.coalesce(F.col(f"_hot_{c}"), F.col(f"_cold_{c}"), F.lit(0)).cast("bigint").alias(c)
        for c in columns
    ]
    return joined.select(*[F.col(c) for c in rows.columns], *filled)


def attach_counts(
    rows: DataFrame,
    counts: DataFrame,
    key: str,
    columns: Sequence[str],
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Left-joins a stored per-key count table (one row per key) onto ``rows``."""
    return join_counts(rows, prepare_counts(counts, key, columns, max_broadcast_bytes))


def with_user_features(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Adds the 2 user counts; an unseen or missing user gets zeros."""
    return attach_counts(rows, users, "user_id", USER_COUNTS)


def with_merchant_features(rows: DataFrame, merchants: DataFrame) -> DataFrame:
    """Adds the 3 merchant counts; an unseen or missing merchant gets zeros."""
    return attach_counts(rows, merchants, "merchant_id", MERCHANT_COUNTS)


def history_sides(users: DataFrame, merchants: DataFrame) -> list[PreparedCounts]:
    """Both stored count tables, ready to be joined."""
    return [prepare_counts(users, "user_id", USER_COUNTS), prepare_counts(merchants, "merchant_id", MERCHANT_COUNTS)]


def user_redemptions(log: DataFrame) -> DataFrame:
    return user_features(log).select("user_id", "user_redemptions")


def user_purchases(log: DataFrame) -> DataFrame:
    return user_features(log).select("user_id", "user_purchases")


def merchant_coupons(log: DataFrame) -> DataFrame:
    return merchant_features(log).select("merchant_id", "merchant_coupons")


def merchant_redemptions(log: DataFrame) -> DataFrame:
    return merchant_features(log).select("merchant_id", "merchant_redemptions")


def merchant_purchases(log: DataFrame) -> DataFrame:
    return merchant_features(log).select("merchant_id", "merchant_purchases")


def cast_features(df: DataFrame, columns: Sequence[str], to: str) -> DataFrame:
    """Casts count columns (text to integer, integer to double); under ANSI
    mode a value that does not convert fails the job instead of becoming NULL."""
    targets = set(columns)
    return df.select(*[F.col(c).cast(to).alias(c) if c in targets else F.col(c) for c in df.columns])


def training_table(
    log: DataFrame, users: DataFrame | None = None, merchants: DataFrame | None = None
) -> DataFrame:
    """One row per receipt, repeats kept: its keys, the 5 counts and the label.

    By default the counts come from the same log, which includes the
    labelled row itself (label leakage: metrics are optimistic).  Pass
    ``users`` and ``merchants`` from an earlier period to avoid it.
    """
    if users is None or merchants is None:
        from_log = history_counts(log)
        users = from_log[0] if users is None else users
        merchants = from_log[1] if merchants is None else merchants
    receipts = labelled_receipts(log).select(*RECEIPT_KEYS, "label")
    out = join_all_counts(receipts, history_sides(users, merchants))
    return out.select(*RECEIPT_KEYS, *FEATURE_COLUMNS, "label")


def scoring_table(
    requests: DataFrame, users: DataFrame, merchants: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per request, repeats kept: keys and the 5 counts (0 when unseen).

    ``keep`` names extra request columns to carry along (such as the landed
    file name and line number).
    """
    keyed = requests.select(*keep, *[normalized(c) for c in RECEIPT_KEYS])
    out = join_all_counts(keyed, history_sides(users, merchants))
    return out.select(*keep, *RECEIPT_KEYS, *FEATURE_COLUMNS)


# A day is exactly eight digits; days compare as text.
_DAY = "\\A[0-9]{8}\\z"


def _day(column: str):
    return F.when(F.col(column).rlike(_DAY), F.col(column))


def _day_number(column: str):
    """The same days as integers in the same order, without a pattern search per row: the
    leading 1 keeps zeros, and anything but eight digits gives less than nine."""
    number = F.concat(F.lit("1"), F.col(column)).try_cast("int")
    return F.when((F.octet_length(column) == 8) & (number >= 100_000_000), number)


def _sale_day(day=_day):
    """The day from which a purchase is known: its own, or its receipt's if that is later."""
    sold_on = day("date")
    return F.when(sold_on.isNotNull(), F.greatest(sold_on, day("date_received")))


def counts_before_each_day(log: DataFrame, key: str, columns: Sequence[str], asked: DataFrame | None = None) -> DataFrame:
    """What was known of each ``key`` before each day on which it received a coupon, or
    before the days of ``asked`` (key, day) instead.

    A receipt is known from the day it was received; a purchase from its own day, or
    from the receipt's if that is later.  Events are added up per key and day first, so
    a busy key's running totals are over days, not rows.  The key of the result,
    ``known``, is the day and the id.
    """
    receipts = log.where(has_coupon() & is_present(key)).select(
        key, _day("date_received").alias("day"), F.lit(1).alias("coupons"), F.lit(0).alias("redemptions"), F.lit(0).alias("purchases"),
        F.lit(int(asked is None)).alias("asked"),
    )
    sales = log.where(bought() & is_present(key)).select(
        key, _sale_day().alias("day"),
        F.lit(0).alias("coupons"), has_coupon().cast("int").alias("redemptions"), F.lit(1).alias("purchases"), F.lit(0).alias("asked"),
    )
    events = receipts.unionByName(sales)
    if asked is not None:
        nothing = {c: F.lit(0) for c in ("coupons", "redemptions", "purchases")}
        events = events.unionByName(asked.distinct().select(key, "day").withColumns({**nothing, "asked": F.lit(1)}))
    per_day = events.where(F.col("day").isNotNull()).groupBy(key, "day").agg(
        *[F.sum(c).alias(c) for c in ("coupons", "redemptions", "purchases", "asked")]
    )
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = [F.coalesce(F.sum(c.split("_")[1]).over(earlier), F.lit(0)).alias(c) for c in columns]
    return per_day.select(F.concat("day", key).alias("known"), "asked", *known).where("asked > 0").drop("asked")


def _count_earlier(rows: DataFrame, events: DataFrame, key: str, columns: Sequence[str], hot: list) -> DataFrame:
    """Adds running totals of ``key`` over the days before each row's ``day``, from
    ``events`` and from what the rows themselves count.

    Rows and events of a key meet in one shuffle.  Rows of hot keys, or without a key or a
    day, would pile up there: they stay spread out and get 0.
    """
    alone = F.col(key).isNull() | F.col("day").isNull() | F.col(key).isin(hot)
    events = events.where(F.col(key).isNotNull() & F.col("day").isNotNull() & ~F.col(key).isin(hot))
    both = rows.withColumns({"alone": F.when(alone, F.spark_partition_id()), "is_event": F.lit(False)}).unionByName(
        events.withColumn("is_event", F.lit(True)), allowMissingColumns=True
    )
    earlier = Window.partitionBy(key, "alone").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    totals = {c: F.sum(c.split("_")[1]).over(earlier) for c in columns}
    counted = both.select("*", *[total.alias(c) for c, total in totals.items()]).where(~F.col("is_event"))
    return counted.withColumns({c: F.when(F.col("alone").isNull(), F.coalesce(c, F.lit(0))).otherwise(0) for c in columns}).drop("alone", "is_event")


def _with_known_counts(rows: DataFrame, log: DataFrame, asked: bool = False) -> DataFrame:
    """Adds the counts known before each row's ``date_received``; 0 if that is no day.
    ``asked`` tells that the rows aren't the receipts of ``log``."""
    sides = {"user_id": USER_COUNTS, "merchant_id": MERCHANT_COUNTS}
    ids = log.select(*[normalized(key) for key in sides])
    hot = hot_keys(ids.unionAll(rows.select(*sides)) if asked else ids, list(sides))
    count = lambda flag: flag.cast("bigint")
    sales = log.where(bought()).select(
        *[normalized(key) for key in sides], _sale_day(_day_number).alias("day"), count(F.lit(0)).alias("coupons"),
        count(has_coupon()).alias("redemptions"), count(F.lit(1)).alias("purchases"),
    )
    nothing = {"redemptions": count(F.lit(0)), "purchases": count(F.lit(0))}
    receipts = log.where(has_coupon()).select(
        normalized("merchant_id"), _day_number("date_received").alias("day"), count(F.lit(1)).alias("coupons")
    ).withColumns(nothing)
    at_stores = sales.drop("user_id")
    # A receipt of the log is asked about and counts as a coupon: one row does for both.
    at_stores = at_stores.unionByName(receipts) if asked else at_stores
    # Stores have many events a day, shoppers few.
    at_stores = at_stores.groupBy("merchant_id", "day").agg(*[F.sum(c).alias(c) for c in ("coupons", *nothing)])
    events = {"user_id": sales.drop("merchant_id"), "merchant_id": at_stores}
    found = rows.withColumns({"day": _day_number("date_received"), "coupons": count(F.lit(int(not asked))), **nothing})
    for key, columns in sides.items():
        found = _count_earlier(found, events[key], key, columns, hot[key])
    found = found.drop("day", "coupons", "redemptions", "purchases")
    for key, columns in sides.items():
        if hot[key]:
            is_hot = F.col(key).isin(hot[key])
            days = rows.where(is_hot).select(key, _day("date_received").alias("day")).dropna() if asked else None
            known = materialize(counts_before_each_day(log.where(is_hot), key, columns, days), "known-counts")
            known = known.withColumnsRenamed({c: f"hot_{c}" for c in columns})
            keyed = found.withColumn("known", F.when(is_hot, F.concat(_day("date_received"), key)))
            found = attach_counts(keyed, known, "known", [f"hot_{c}" for c in columns]).withColumns(
                {c: F.col(c) + F.col(f"hot_{c}") for c in columns}
            ).drop("known", *[f"hot_{c}" for c in columns])
    return found


def point_in_time_table(log: DataFrame) -> DataFrame:
    """Training rows whose counts hold what was known on the days before the receipt's
    own, so no label is among its own features; 0 where the receipt has no valid day."""
    rows = labelled_receipts(log).select(*RECEIPT_KEYS, "label")
    return _with_known_counts(rows, log).select(*RECEIPT_KEYS, *FEATURE_COLUMNS, "label")


def point_in_time_scoring(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Scoring rows by the same rule: what ``log`` made known before each request's day."""
    rows = requests.select(*[normalized(c) for c in RECEIPT_KEYS])
    return _with_known_counts(rows, log, asked=True).select(*RECEIPT_KEYS, *FEATURE_COLUMNS)


def prior_user_counts(lines: DataFrame) -> DataFrame:
    """Per-user counts of an earlier period from landed count files, summed per id."""
    return (
        reload_counts(lines, USER_COUNT_FILES)
        .groupBy("user_id")
        .agg(*[F.sum(c).alias(c) for c in USER_COUNTS])
    )


def prior_merchant_counts(lines: DataFrame) -> DataFrame:
    """Per-merchant counts of an earlier period from landed count files, summed per id."""
    return (
        reload_counts(lines, MERCHANT_COUNT_FILES)
        .groupBy("merchant_id")
        .agg(*[F.sum(c).alias(c) for c in MERCHANT_COUNTS])
    )


def merge_counts(
    stored: DataFrame, batch: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Adds this period's counts to the stored ones; new keys are inserted.

    One row per non-missing key of either side: stored plus new, with 0 for
    the side where the key is absent.  A full outer join on the key.
    """
    s = stored.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.sum(c).alias(f"s_{c}") for c in columns]
    )
    b = batch.where(F.col(key).isNotNull()).select(
        key, *[F.col(c).alias(f"b_{c}") for c in columns]
    )
    merged = s.join(b, key, "full_outer")
    return merged.select(
        key,
        *[
            (F.coalesce(F.col(f"s_{c}"), F.lit(0)) + F.coalesce(F.col(f"b_{c}"), F.lit(0)))
            .cast("bigint")
            .alias(c)
            for c in columns
        ],
    )


def monthly_counts(rows: DataFrame) -> DataFrame:
    """Counts per month, kind and known id of parsed offline lines; a row's month is the
    folder that its file landed in.  A month without known ids keeps a row without id."""
    month = F.regexp_extract("file_name", f"\\A{OFFLINE_FILES.prefix}([^/]*)/", 1)
    ids = F.explode(
        F.array(
            F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id")),
            F.struct(F.lit("merchant").alias("kind"), F.col("merchant_id").alias("id")),
        )
    )
    keyed = rows.select(month.alias("month"), "coupon_id", "date", ids.alias("of"))
    return keyed.groupBy("month", "of").agg(
        F.when(F.col("of.kind") == "merchant", F.count_if(has_coupon())).alias("coupons"),
        F.count_if(redeemed()).alias("redemptions"),
        F.count_if(bought()).alias("purchases"),
    ).select("month", "of.*", "coupons", "redemptions", "purchases")


def one_count_table(users: DataFrame, merchants: DataFrame) -> DataFrame:
    """Both count tables as one, by kind and id."""
    of_users = users.selectExpr(
        "'user' AS kind", "user_id AS id", "CAST(NULL AS bigint) AS coupons",
        "user_redemptions AS redemptions", "user_purchases AS purchases",
    )
    return of_users.unionByName(merchants.selectExpr(
        "'merchant' AS kind", "merchant_id AS id", "merchant_coupons AS coupons",
        "merchant_redemptions AS redemptions", "merchant_purchases AS purchases",
    ))


def two_count_tables(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The reverse of :func:`one_count_table`."""
    of = lambda kind, names: counts.where(F.col("kind") == kind).selectExpr(
        f"id AS {kind}_id", *[f"{c.split('_')[1]} AS {c}" for c in names]
    )
    return of("user", USER_COUNTS), of("merchant", MERCHANT_COUNTS)


def add_counts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The sums of two tables of :func:`one_count_table`; missing ids are left out."""
    columns = ("coupons", "redemptions", "purchases")
    both = stored.select("kind", "id", *columns).unionAll(batch.select("kind", "id", *columns))
    return both.where(F.col("id").isNotNull()).groupBy("kind", "id").agg(*[F.sum(c).alias(c) for c in columns])
