"""Column names, header lines and schemas of the coupon tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The offline log, in file order.
OFFLINE_COLUMNS = (
    "user_id",
    "merchant_id",
    "coupon_id",
    "discount_rate",
    "distance",
    "date_received",
    "date",
)
# A scoring request is the first six offline columns.
REQUEST_COLUMNS = OFFLINE_COLUMNS[:6]
ONLINE_COLUMNS = (
    "user_id",
    "merchant_id",
    "action",
    "coupon_id",
    "discount_rate",
    "date_received",
    "date",
)

USER_COUNTS = ("user_redemptions", "user_purchases")
MERCHANT_COUNTS = ("merchant_coupons", "merchant_redemptions", "merchant_purchases")
# Model input order: slot 0 to slot 4 of every feature vector.
FEATURE_COLUMNS = USER_COUNTS + MERCHANT_COUNTS

# Column names in count files with a header line, in the order of the counts above.
USER_FILE_HEADER = ("user_id", "FUser1", "FUser2")
MERCHANT_FILE_HEADER = ("merchant_id", "FMer1", "FMer2", "FMer3")
# Users' and merchants' counts in one table; users have no coupons count.
COUNT_TABLE = "kind string, id string, coupons bigint, redemptions bigint, purchases bigint"

# Keys carried by training and scoring rows.
RECEIPT_KEYS = ("user_id", "merchant_id", "coupon_id", "date_received")
SUBMISSION_COLUMNS = ("user_id", "coupon_id", "date_received", "prob")

OFFLINE_HEADER = ",".join(OFFLINE_COLUMNS)
REQUEST_HEADER = ",".join(REQUEST_COLUMNS)


def string_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


OFFLINE_SCHEMA = string_schema(OFFLINE_COLUMNS)
REQUEST_SCHEMA = string_schema(REQUEST_COLUMNS)
ONLINE_SCHEMA = string_schema(ONLINE_COLUMNS)
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("receipt_id", T.LongType(), True),
        T.StructField("revision", T.IntegerType(), True),
        *OFFLINE_SCHEMA.fields,
    ]
)
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class LandedKind:
    """How the files of one landing folder are read.

    ``columns`` names the fields of an accepted line.  Data files drop their
    header line and strip trailing commas before splitting; count files have
    no header, keep trailing empty fields and hold integer counts after the
    id.
    """

    name: str
    prefix: str
    columns: tuple
    header: str | None
    strips_trailing_commas: bool
    count_columns: tuple = ()

    @property
    def field_count(self) -> int:
        return len(self.columns)


OFFLINE_FILES = LandedKind(
    "offline", "landing/offline/", OFFLINE_COLUMNS, OFFLINE_HEADER, True
)
REQUEST_FILES = LandedKind(
    "requests", "landing/requests/", REQUEST_COLUMNS, REQUEST_HEADER, True
)
USER_COUNT_FILES = LandedKind(
    "user_counts",
    "landing/user_counts/",
    ("user_id",) + USER_COUNTS,
    None,
    False,
    USER_COUNTS,
)
MERCHANT_COUNT_FILES = LandedKind(
    "merchant_counts",
    "landing/merchant_counts/",
    ("merchant_id",) + MERCHANT_COUNTS,
    None,
    False,
    MERCHANT_COUNTS,
)
LANDED_KINDS = (OFFLINE_FILES, REQUEST_FILES, USER_COUNT_FILES, MERCHANT_COUNT_FILES)
