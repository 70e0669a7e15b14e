"""Helpers: find a job by name, run a job's SQL in DuckDB, compare results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from redeemkit.cli import jobs

TABLES = ("offline_records", "online_records", "coupon_requests", "landed_lines", "receipt_deliveries")


def job(name: str):
    return jobs()[name]


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def as_bag(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
