"""Parsing landed CSV lines into typed tables, with a quarantine.

Each landing folder holds one kind of file (see ``redeemkit.schemas``).
Every line is classified in one projection - no per-row Python - into:

* ``header``       a data file's header line, dropped;
* ``accepted``     the right number of fields (and valid counts);
* ``field_count``  the wrong number of fields;
* ``bad_count``    a count file line whose count field is not an integer;
* ``unknown_file`` a line of a file outside the known folders.

Parsing is line-local, so it works the same on a whole table, on any slice
of it and on a stream of micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from redeemkit.config import broadcast_bytes
from redeemkit.functions.lines import DIGITS, clean_line, split_fields
from redeemkit.functions.missing import normalized
from redeemkit.schemas import LANDED_KINDS, OFFLINE_FILES, REQUEST_FILES, LandedKind
from redeemkit.sources.staging import materialize

ACCEPTED = "accepted"
HEADER = "header"
WRONG_FIELD_COUNT = "field_count"
BAD_COUNT = "bad_count"
UNKNOWN_FILE = "unknown_file"


def _case(kinds, value_of, default=None) -> Column:
    expr = None
    for k in kinds:
        cond = F.col("kind") == F.lit(k.name)
        expr = F.when(cond, value_of(k)) if expr is None else expr.when(cond, value_of(k))
    return expr.otherwise(default) if default is not None else expr


def _bad_count_field(kind: LandedKind) -> Column:
    counts = F.slice(F.col("fields"), 2, len(kind.count_columns))
    return F.exists(counts, lambda f: (f != F.lit("")) & ~f.rlike(DIGITS))


def classify_lines(lines: DataFrame, kinds=LANDED_KINDS) -> DataFrame:
    """Adds ``kind``, ``fields``, ``field_count`` and ``outcome`` to landed lines."""
    kind = None
    for k in kinds:
        cond = F.col("file_name").startswith(k.prefix)
        kind = F.when(cond, F.lit(k.name)) if kind is None else kind.when(cond, F.lit(k.name))
    staged = lines.select("*", kind.alias("kind"), clean_line("line").alias("text"))
    fields = _case(
        kinds,
        lambda k: split_fields(F.col("text"), k.strips_trailing_commas),
        F.split(F.col("text"), ",", -1),
    )
    staged = staged.withColumn("fields", fields).withColumn(
        "field_count", F.size("fields").cast("int")
    )
    header = _case(kinds, lambda k: F.lit(k.header).cast("string"))
    expected = _case(kinds, lambda k: F.lit(k.field_count))
    bad_count = _case(
        kinds,
        lambda k: _bad_count_field(k) if k.count_columns else F.lit(False),
        F.lit(False),
    )
    outcome = (
        F.when(F.col("kind").isNull(), F.lit(UNKNOWN_FILE))
        .when(header.isNotNull() & (F.col("text") == header), F.lit(HEADER))
        .when(F.col("field_count") != expected, F.lit(WRONG_FIELD_COUNT))
        .when(bad_count, F.lit(BAD_COUNT))
        .otherwise(F.lit(ACCEPTED))
    )
    return staged.withColumn("outcome", outcome)


def lines_of(lines: DataFrame, kind: LandedKind) -> DataFrame:
    """The lines of one folder; the prefix test reaches the Parquet scan."""
    return lines.where(F.col("file_name").startswith(kind.prefix))


def parse_records(lines: DataFrame, kind: LandedKind) -> DataFrame:
    """Accepted lines of a data file kind as typed rows.

    One row per accepted line: ``file_name``, ``line_no`` and the kind's
    columns; a field equal to ``null`` becomes SQL NULL, all other text is
    kept exactly.
    """
    c = classify_lines(lines_of(lines, kind), [kind]).where(F.col("outcome") == ACCEPTED)
    fields = [F.col("fields")[i].alias(name) for i, name in enumerate(kind.columns)]
    typed = c.select("file_name", "line_no", *fields)
    return typed.select("file_name", "line_no", *[normalized(n) for n in kind.columns])


def parse_offline_lines(lines: DataFrame) -> DataFrame:
    """Accepted offline-log lines as the typed 7-column table."""
    return parse_records(lines, OFFLINE_FILES)


def parse_request_lines(lines: DataFrame) -> DataFrame:
    """Accepted scoring-request lines, with ``date`` added as NULL."""
    return parse_records(lines, REQUEST_FILES).withColumn(
        "date", F.lit(None).cast("string")
    )


def reload_counts(lines: DataFrame, kind: LandedKind) -> DataFrame:
    """Count file lines with the right field count, as integers.

    An empty count is 0.  A count that is not a base-10 non-negative integer
    fails the whole job, so no partial table is written.  The check is part of
    the row filter, so it holds whichever columns are read.
    """
    bad = F.concat(
        F.lit("a count is not an integer in "), F.col("file_name"), F.lit(": "), F.col("line")
    )
    c = classify_lines(lines_of(lines, kind), [kind]).where(
        F.when(F.col("outcome") == BAD_COUNT, F.raise_error(bad).cast("boolean")).otherwise(
            F.col("outcome") == ACCEPTED
        )
    )
    key = kind.columns[0]
    counts = [
        F.when(F.col("fields")[i] == "", F.lit(0)).otherwise(F.col("fields")[i]).cast("bigint").alias(name)
        for i, name in enumerate(kind.count_columns, start=1)
    ]
    typed = c.select("file_name", "line_no", F.col("fields")[0].alias(key), *counts)
    return typed.select("file_name", "line_no", normalized(key), *kind.count_columns)


def rejected_lines(lines: DataFrame, kinds=LANDED_KINDS) -> DataFrame:
    """The quarantine: every line that is neither a header nor accepted."""
    c = classify_lines(lines, kinds)
    return c.where(~F.col("outcome").isin(ACCEPTED, HEADER)).select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        "field_count",
        F.col("outcome").alias("reason"),
    )


def file_audit(lines: DataFrame, kinds=LANDED_KINDS) -> DataFrame:
    """Per landed file: line counts by outcome and whether it copies another file.

    Copies are found without comparing file pairs: each file gets a
    fingerprint (line count and two sums of 64-bit hashes of ``(line_no, line)``,
    which count a repeated row as often as it occurs); files sharing a fingerprint
    are then checked line by line against the group's first file, so a hash
    collision cannot make a false copy.
    """
    c = classify_lines(lines, kinds)
    per_file = materialize(c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outcome") == HEADER).alias("header_lines"),
        F.count_if(F.col("outcome") == ACCEPTED).alias("accepted_lines"),
        F.count_if(~F.col("outcome").isin(ACCEPTED, HEADER)).alias("rejected_lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(20)")).alias("fp1"),
        F.sum(F.xxhash64(F.lit("copy"), "line", "line_no").cast("decimal(20)")).alias("fp2"),
    ), "landed-files")
    group = Window.partitionBy("lines", "fp1", "fp2")
    candidates = materialize(
        per_file.withColumn("group_size", F.count(F.lit(1)).over(group))
        .withColumn("representative", F.min("file_name").over(group))
        .where(F.col("group_size") > 1)
        .select("file_name", "representative"),
        "copy-candidates",
    )
    # One row per file; joined map-side within the broadcast bound, so a file
    # holding a large share of all lines never sits on one reducer.
    names = F.octet_length("file_name") + F.octet_length("representative")
    if (candidates.agg(F.sum(names)).first()[0] or 0) <= broadcast_bytes(lines.sparkSession):
        candidates = F.broadcast(candidates)
    # Line-by-line check of each candidate against its representative: the same text must
    # occur as often at the same place.
    counted = lines.join(candidates, "file_name").groupBy("representative", "file_name", "line_no", "line").agg(
        F.count(F.lit(1)).alias("copies")
    )
    alike = Window.partitionBy("representative", "line_no", "line", "copies")
    also_there = F.max(F.col("file_name") == F.col("representative")).over(alike)
    verified = (
        counted.withColumn("also_there", also_there)
        .groupBy("file_name", "representative").agg(F.every("also_there").alias("same"))
        .where(F.col("same") & (F.col("file_name") != F.col("representative")))
    )
    copies = verified.select("file_name").union(
        verified.select(F.col("representative").alias("file_name"))
    ).distinct().withColumn("copy_of_other", F.lit(True))
    return (
        per_file.join(copies, "file_name", "left")
        .select(
            "file_name",
            "lines",
            "header_lines",
            "accepted_lines",
            "rejected_lines",
            F.coalesce(F.col("copy_of_other"), F.lit(False)).alias("copy_of_other"),
        )
    )
