"""A small-table helper for the corpus operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture()
def table(spark):
    """Builds a table from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
