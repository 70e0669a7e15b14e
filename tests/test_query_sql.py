"""Every job that has an SQL statement returns exactly the SQL's rows."""

from __future__ import annotations

import pytest

from helpers import as_bag, duckdb_rows, job, spark_rows
from redeemkit.plans.statements import query_sql, query_sql_names

NAMES = query_sql_names()


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_query_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    df = job(name)(spark, tables_dir)
    names, expected = duckdb_rows(query_sql(name), tables_dir)
    assert df.columns == names
    got = as_bag(spark_rows(df))
    want = as_bag(expected)
    assert got == want, (
        f"{name}: {sum(got.values())} rows vs {sum(want.values())}; "
        f"only in job: {list((got - want).items())[:3]}; "
        f"only in SQL: {list((want - got).items())[:3]}"
    )
