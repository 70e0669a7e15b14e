"""Headerless CSV outputs and their readers.

Files are written as text lines built inside the JVM (``concat_ws``), so the
format is exactly "fields joined by commas, missing as ``null``" with no
quoting - the format the downstream readers parse.

Consumers want one ``.csv`` file per output.  Tasks write its parts side by side and then
copy each part to its place in the one file, so no task handles all rows.  That takes a
folder of a mounted file system; in other storage, one task writes the file.
``single_file=False`` leaves the part files as they are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemkit.functions.lines import csv_line
from redeemkit.functions.missing import MISSING_TOKEN
from redeemkit.sources.landed import parse_records, reload_counts
from redeemkit.sources.staging import materialize, remove_own, staging_path
from redeemkit.schemas import (
    MERCHANT_COUNT_FILES,
    MERCHANT_COUNTS,
    OFFLINE_COLUMNS,
    OFFLINE_FILES,
    REQUEST_FILES,
    SUBMISSION_COLUMNS,
    USER_COUNT_FILES,
    USER_COUNTS,
    LandedKind,
)


# Bytes that a task copies at a time.
COPIED_BYTES = 8 << 20


def _write_one_file(lines: DataFrame, header: list[str], path: str, mode: str) -> None:
    """Writes the text ``lines``, after those of ``header``, as one file in the folder ``path``."""
    spark = lines.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    storage = lambda folder: hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    names = spark.createDataFrame([(line,) for line in header], "value string").coalesce(1)
    staged, files = staging_path(spark, "lines"), storage(path)
    if {files.getUri().getScheme(), storage(staged).getUri().getScheme()} != {"file"}:
        names.union(lines.repartition(1)).coalesce(1).write.mode(mode).option("compression", "none").text(path)
        return
    names.write.mode(mode).option("compression", "none").text(path)
    (first,) = files.globStatus(hadoop_path(path, "part-*.txt"))
    target, start = first.getPath().toUri().getPath(), first.getLen()
    # The checksum beside the file holds for its first lines only.
    files.delete(hadoop_path(path, f".{first.getPath().getName()}.crc"), False)
    lines.write.option("compression", "none").text(staged)
    parts = []
    for part in files.globStatus(hadoop_path(staged, "part-*")):
        parts.append((part.getPath().toUri().getPath(), start))
        start += part.getLen()

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                # Each part has its own place, so a repeated task writes the same again.
                with open(row["source"], "rb") as source, open(target, "r+b") as there:
                    there.seek(row["start"])
                    while some := source.read(COPIED_BYTES):
                        there.write(some)
            yield batch

    listed = spark.createDataFrame(parts, "source string, start long").repartition(max(1, len(parts)), "start")
    listed.mapInArrow(copy, listed.schema).write.format("noop").mode("overwrite").save()
    remove_own(spark, staged)


def write_csv_lines(
    df: DataFrame,
    columns: Sequence[str],
    path: str,
    *,
    single_file: bool = True,
    mode: str = "errorifexists",
    missing: str = MISSING_TOKEN,
    header: bool | Sequence[str] = False,
    quoted: bool = False,
) -> None:
    """Writes ``columns`` of ``df`` as comma-separated lines in ``.csv`` files.

    ``header`` puts the column names, or the given ones, first in each file.  ``quoted``
    puts values that a comma or line break would tear into quotes.
    """
    spark = df.sparkSession
    out = df.select(csv_line(columns, missing, quoted).alias("value"))
    if header:
        first = ",".join(columns if header is True else header)
    if single_file:
        _write_one_file(out, [first] if header else [], path, mode)
    elif header and not df.isEmpty():
        # Numbers of rows start anew in each partition, and so in each file.
        starts = F.monotonically_increasing_id() % (1 << 33) == 0
        out = out.select(F.when(starts, F.concat(F.lit(first + "\n"), "value")).otherwise(F.col("value")).alias("value"))
    elif header:
        out = spark.createDataFrame([(first,)], "value string").coalesce(1)
    if not single_file:
        out.write.mode(mode).option("compression", "none").text(path)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    files = hadoop_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for part in files.globStatus(hadoop_path(path, "part-*.txt")):
        name = part.getPath().getName().removesuffix(".txt")
        files.rename(part.getPath(), hadoop_path(path, f"{name}.csv"))


def write_samples(df: DataFrame, path: str, **kwargs) -> None:
    """Positive or negative samples: the 7 offline columns, missing as ``null``."""
    write_csv_lines(df, OFFLINE_COLUMNS, path, **kwargs)


def write_user_table(df: DataFrame, path: str, **kwargs) -> None:
    """``user_id,user_redemptions,user_purchases`` with zeros, never empty fields."""
    write_csv_lines(df.fillna(0, subset=list(USER_COUNTS)), ("user_id",) + USER_COUNTS, path, **kwargs)


def write_merchant_table(df: DataFrame, path: str, **kwargs) -> None:
    """``merchant_id,coupons,redemptions,purchases`` with zeros, never empty fields."""
    write_csv_lines(
        df.fillna(0, subset=list(MERCHANT_COUNTS)),
        ("merchant_id",) + MERCHANT_COUNTS,
        path,
        **kwargs,
    )


def write_submission(df: DataFrame, path: str, **kwargs) -> None:
    """``user_id,coupon_id,date_received,prob`` without header."""
    write_csv_lines(df, SUBMISSION_COLUMNS, path, **kwargs)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` in the landed-line layout.

    ``file_name`` is the file the line came from; positions inside a file
    are not tracked (``line_no`` NULL), since no rule depends on them.
    """
    return spark.read.text(path).select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.input_file_name().alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_csv_records(spark: SparkSession, path: str, kind: LandedKind) -> DataFrame:
    """Records of ``kind`` from CSV text files under ``path``.

    Lines break at any line break; the kind's rules decide headers, field
    counts and counts (see ``redeemkit.sources.landed``).  Lines that do not
    parse are left out; ``rejected_lines`` over ``text_lines`` lists them.
    """
    lines = text_lines(spark, path)
    anywhere = replace(kind, prefix="")
    if kind.count_columns:
        return reload_counts(lines, anywhere).drop("file_name", "line_no")
    return parse_records(lines, anywhere).drop("file_name", "line_no")


def read_offline_log(spark: SparkSession, path: str) -> DataFrame:
    """The 7-column offline log from CSV files; the header line is dropped."""
    return read_csv_records(spark, path, OFFLINE_FILES)


def read_online_log(spark: SparkSession, path: str) -> DataFrame:
    """The online activity log from CSV files, with the columns that their headers name.

    Fails if there is no ``user_id`` or ``merchant_id`` among them.  Lines with another
    number of fields than the header are left out.
    """
    log = read_headed_csv(spark, path, mode="DROPMALFORMED", columnPruning=False)
    absent = [c for c in ("user_id", "merchant_id") if c not in log.columns]
    if absent:
        raise ValueError(f"the header of {path} names no {' and no '.join(absent)}, only {', '.join(log.columns) or 'nothing'}")
    return log


def read_scoring_requests(spark: SparkSession, path: str) -> DataFrame:
    """6-column scoring requests from CSV files, with ``date`` added as NULL."""
    return read_csv_records(spark, path, REQUEST_FILES).withColumn(
        "date", F.lit(None).cast("string")
    )


def read_sample_files(spark: SparkSession, path: str) -> DataFrame:
    """Positive or negative samples (headerless, 7 columns) read back."""
    return read_csv_records(spark, path, OFFLINE_FILES).select(*OFFLINE_COLUMNS)


def read_headed_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV files with a header line and quoted values, as text columns by name; an
    unquoted or quoted ``null`` is missing.  Quoted line breaks keep a file in one task."""
    return spark.read.options(**options).csv(
        path, header=True, multiLine=True, lineSep="\n", quote='"', escape='"',
        nullValue=MISSING_TOKEN, emptyValue="", enforceSchema=False,
    )


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of :func:`read_headed_csv`, for files that ``write_csv_lines`` wrote with a
    header and ``quoted``; many tasks read one file.

    In such files, a line break belongs to a value exactly where an odd number of quotes
    stands before it.  The quotes of each stretch of a file are counted first, which tells
    how the next one begins.  Records that cross the end of a stretch are put together last.
    """
    columns = read_headed_csv(spark, path).columns
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        (quotes % 2 == 1).alias("odd"), F.col("value").cast("binary").alias("line"),
    )
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stretches = lines.groupBy("file", "start").agg(F.count_if("odd").alias("odd")).withColumn("before", F.sum("odd").over(before))
    inside = {(row.file, row.start) for row in stretches.where("before % 2 = 1").collect()}
    pieces = materialize(
        lines.mapInArrow(lambda batches: _records(batches, inside), "file string, start long, opens boolean, text binary"), "csv-records"
    ).withColumn("text", F.col("text").cast("string"))
    so_far = Window.partitionBy("file").orderBy("start", "opens")
    torn = pieces.where("opens is not null").withColumn("record", F.count_if("opens").over(so_far))
    joined = torn.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("start", "opens", "text"))).alias("parts"))
    records = pieces.where("opens is null").select("text").unionByName(joined.select(F.array_join("parts.text", "\n").alias("text")))
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    options = {"quote": '"', "escape": '"', "nullValue": MISSING_TOKEN, "emptyValue": "", "lineSep": "\n", "multiLine": "true"}
    return records.select(F.from_csv("text", schema, options).alias("row")).select("row.*")


def _records(batches: Iterator[pa.RecordBatch], inside: set[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Records of whole stretches without the header, each from one line or several.

    ``inside`` names the stretches that begin within a value.  Of a record that crosses the
    end of a stretch there is a piece for each one; ``opens`` marks the first and is null for
    whole records.
    """
    stretch, held, quoted, opens = None, [], False, True

    def rows(texts: list[bytes], opens: bool | None) -> pa.RecordBatch:
        columns = [[stretch[0]] * len(texts), [stretch[1]] * len(texts), [opens] * len(texts), texts]
        kinds = [pa.string(), pa.int64(), pa.bool_(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["file", "start", "opens", "text"])

    for batch in batches:
        whole = []
        for file, start, odd, line in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, start) != stretch:
                if whole:
                    yield rows(whole, None)
                    whole = []
                if held:
                    yield rows([b"\n".join(held)], opens)
                stretch, held = (file, start), []
                quoted = stretch in inside
                opens = not quoted
                if start == 0:
                    continue
            quoted ^= odd
            if quoted or held or not opens:
                held.append(line)
                if quoted:
                    continue
                if not opens:
                    yield rows([b"\n".join(held)], False)
                    held, opens = [], True
                    continue
                line, held = b"\n".join(held), []
            whole.append(line)
        if whole:
            yield rows(whole, None)
    if held:
        yield rows([b"\n".join(held)], opens)


def read_feature_table(spark: SparkSession, path: str, entity: str, header: bool = False) -> DataFrame:
    """A user or merchant count table written by ``write_user_table`` or
    ``write_merchant_table`` (or delivered in that form): an empty count is 0
    and a row with trailing empty fields is kept; a count that is not an
    integer fails the job.  ``header`` skips a line with the column names."""
    kind = {"user": USER_COUNT_FILES, "merchant": MERCHANT_COUNT_FILES}[entity]
    if header:
        kind = replace(kind, header=",".join(kind.columns))
    return read_csv_records(spark, path, kind)
