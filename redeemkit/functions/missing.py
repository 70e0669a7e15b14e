"""Missing values and the segment predicates of the offline log.

The logs mark a missing value with the exact lower-case text ``null``; a
SQL NULL means the same.  Every other text - ``''``, ``'NULL'``, ``' null'``
- is a value and is kept byte for byte.

The predicates test raw columns (``c IS NOT NULL AND c <> 'null'``) rather
than normalised ones, so Catalyst pushes them into the Parquet scan.  They
give the same answer on normalised columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The text that stands for a missing value in every delivered file.
MISSING_TOKEN = "null"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c) -> Column:
    """True when ``c`` holds a value: neither SQL NULL nor the missing token."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(MISSING_TOKEN))


def normalized(name: str, token: str = MISSING_TOKEN) -> Column:
    """Column ``name`` with the missing token turned into SQL NULL."""
    return F.nullif(F.col(name), F.lit(token)).alias(name)


def normalize_missing(
    df: DataFrame, columns: Iterable[str] | None = None, token: str = MISSING_TOKEN
) -> DataFrame:
    """Turns the missing token into SQL NULL in ``columns`` (default: all)."""
    targets = set(df.columns if columns is None else columns)
    return df.select(
        *[normalized(c, token) if c in targets else F.col(c) for c in df.columns]
    )


def has_coupon() -> Column:
    """The row is a coupon receipt."""
    return is_present("coupon_id")


def bought() -> Column:
    """The row records a purchase, with or without a coupon."""
    return is_present("date")


def redeemed() -> Column:
    """A receipt that was redeemed, whenever that happened."""
    return has_coupon() & bought()


def zero_fill(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turns missing counts into 0."""
    return df.fillna(0, subset=list(columns))
