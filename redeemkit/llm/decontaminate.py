"""Benchmark decontamination by question templates.

Numbers, units and names in a text become typed placeholders, so that a question that
was rewritten with other values keeps its template.  Windows of five words of the
benchmark are hash-joined with those of the documents, both as templates and as plain
lower-case words: a copy in capitals or title case shows no names, but has the same
words.  Where a question occurs with other names, each name must have been replaced by
the same new name throughout; in an occurrence that mixes them, only the windows that
match word for word count.  Numbers and units may each change on their own, since equal
ones can mean different things.

A template needs at least three plain words in a window to tell questions apart; windows
with more values match word for word only.  A document contains an item if it has at
least half of the windows with usable templates, or at least half of all windows word for
word.  An item of fewer than five words is one window of its own length.

Everything runs as DataFrame expressions.  A name is a capitalised word inside a
sentence, so a question with other names is found only where names alone have capitals.
Otherwise punctuation and case don't matter.  Null texts count as empty; items
without words are never found.  Repeated rows count once for an item and once for each document id.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemkit.sources.staging import materialize

WINDOW = 5
PLAIN_WORDS = 3
LEAST_COVERAGE = 0.5
# Largest tables that joins may broadcast, in rows of a few numbers each.
BROADCAST_ROWS = 1_000_000

NAME, NUMBER, UNIT = "", "", ""
_PLACEHOLDER = f"[{NAME}{NUMBER}{UNIT}]"
UNITS = (
    "km|m|cm|mm|miles?|feet|foot|inch(?:es)?|yards?|kg|g|mg|tons?|pounds?|lbs?|ounces?|oz|l|ml|lit(?:er|re)s?|gallons?|"
    "seconds?|minutes?|hours?|days?|weeks?|months?|years?|percent|degrees?|dollars?|cents?|euros?|met(?:er|re)s?|grams?"
)


def plain_words(text: Column) -> Column:
    """The lower-case words of a text, without punctuation."""
    return _split(F.coalesce(text.cast("string"), F.lit("")))


def template_words(text: Column) -> Column:
    """As :func:`plain_words`, word for word, with placeholders for values."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;]\s)\p{Lu}\p{L}+", NAME)
    text = F.regexp_replace(text, r"\p{N}+(?:[.,:/]\p{N}+)*", NUMBER)
    return _split(F.regexp_replace(text, rf"(?i)(?<={NUMBER}\s?)(?:{UNITS})(?!\p{{L}})", UNIT))


def _split(text: Column) -> Column:
    bare = F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}\s{NAME}{NUMBER}{UNIT}]+", "")
    return F.split(F.lower(F.regexp_replace(bare, r"^\s+|\s+$", "")), r"\s+")


def text_windows(texts: DataFrame, id_column: str) -> DataFrame:
    """(id, place, window, literal): a hash of the plain words of each window of the
    texts (``literal``), and one of its template where that differs."""
    hashes = lambda words: F.transform(words, lambda w: F.xxhash64(w))
    hashed = texts.select(
        id_column, hashes(plain_words(F.col("text"))).alias("plain"), hashes(template_words(F.col("text"))).alias("template")
    )
    windows = hashed.select(id_column, _windows("plain").alias("plain"), _windows("template").alias("template"))
    differing = F.zip_with("template", "plain", lambda t, p: F.when(t != p, t))
    n = F.size("plain")
    return (
        windows.select(id_column, n.alias("n"), F.posexplode(F.concat("plain", differing)).alias("at", "window"))
        .filter("window is not null")
        .select(id_column, (F.col("at") % F.col("n")).alias("place"), "window", (F.col("at") < F.col("n")).alias("literal"))
    )


def _windows(words: str, length: int = WINDOW) -> Column:
    last = F.size(words) - length
    window = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)])
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window))


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE
) -> DataFrame:
    """(doc_id, item_id, windows, item_windows, coverage) for each item of ``benchmark``
    (item_id, text) that a document of ``docs`` (doc_id, text) contains."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    items = benchmark.select("item_id", "text").filter("item_id is not null")
    templates = items.select("item_id", F.posexplode(template_words(F.col("text"))).alias("at", "word"))
    values = materialize(
        templates.filter(F.col("word").rlike(_PLACEHOLDER))
        .join(items.select("item_id", F.posexplode(plain_words(F.col("text"))).alias("at", "value")), ["item_id", "at"])
        .select("item_id", "at", "word", "value").distinct(),
        "values",
    )
    windows = text_windows(items, "item_id").withColumnRenamed("place", "item_place")
    inside = (F.col("at") >= F.col("item_place")) & (F.col("at") < F.col("item_place") + WINDOW)
    crowded = (
        windows.select("item_id", "item_place").distinct().join(values.select("item_id", "at").distinct(), "item_id").filter(inside)
        .groupBy("item_id", "item_place").count().filter(F.col("count") > WINDOW - PLAIN_WORDS)
    )
    windows = materialize(
        windows.join(crowded.withColumn("crowded", F.lit(True)).drop("count"), ["item_id", "item_place"], "left")
        .withColumn("crowded", F.col("crowded").isNotNull()).filter("literal or not crowded").distinct(),
        "item-windows",
    )
    places = lambda found, *keys: (
        found.groupBy(*keys, "item_place", "crowded").agg(F.max("literal").alias("literal"))
        .groupBy(*keys).agg(F.count_if(~F.col("crowded")).alias("usable"), F.count_if("literal").alias("same"))
    )
    total = places(windows, "item_id").withColumnsRenamed({"usable": "all_usable", "same": "all"})
    part = lambda n, of: F.struct(F.try_divide(n, of).alias("coverage"), F.col(n).alias("windows"), F.col(of).alias("item_windows"))
    by_template, by_words = part("usable", "all_usable"), part("same", "all")
    enough = lambda found: (
        places(found, "doc_id", "item_id").join(total, "item_id")
        .withColumn("best", F.when(by_words["coverage"] > F.coalesce(by_template["coverage"], F.lit(0.0)), by_words).otherwise(by_template))
        .select("doc_id", "item_id", "best.windows", "best.item_windows", "best.coverage").filter(F.col("coverage") >= least_coverage)
    )
    met = materialize(text_windows(docs, "doc_id").drop("literal").join(small(windows), "window"), "matches").withColumn(
        "shift", F.col("place") - F.col("item_place")
    )
    likely = materialize(enough(met), "likely")
    asked = materialize(
        met.join(likely.select("doc_id", "item_id"), ["doc_id", "item_id"], "left_semi")
        .join(values.filter(F.col("word").contains(NAME)), "item_id").filter(inside)
        .select("doc_id", "item_id", "shift", "value", (F.col("at") + F.col("shift")).alias("at")).distinct(),
        "slots",
    )
    brief = _brief_items(docs, items)
    if asked.isEmpty():
        return likely.unionByName(brief)
    replaced = (
        docs.join(small(asked.select("doc_id").distinct()), "doc_id")
        .select("doc_id", F.posexplode(plain_words(F.col("text"))).alias("at", "new_value"))
        .join(asked, ["doc_id", "at"])
    )
    mixed = (
        replaced.groupBy("doc_id", "item_id", "shift", "value").agg(F.countDistinct("new_value").alias("n")).filter("n > 1")
        .select("doc_id", "item_id", "shift").distinct()
    )
    return enough(
        met.join(likely.select("doc_id", "item_id"), ["doc_id", "item_id"], "left_semi")
        .join(mixed.withColumn("literal", F.lit(False)), ["doc_id", "item_id", "shift", "literal"], "left_anti")
    ).unionByName(brief)


def _brief_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """As :func:`find_benchmark_items`, for the items that are shorter than a window."""
    brief = materialize(
        items.select("item_id", plain_words(F.col("text")).alias("words"))
        .filter((F.size("words") < WINDOW) & (F.col("words")[0] != "")).distinct(),
        "brief-items",
    )
    lengths = [r.n for r in brief.select(F.size("words").alias("n")).distinct().collect()]
    hashed = docs.select("doc_id", F.transform(plain_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    found = [
        hashed.select("doc_id", F.explode(F.array_distinct(_windows("words", n))).alias("window")).join(
            small(brief.filter(F.size("words") == n).select("item_id", F.xxhash64(*[F.xxhash64(F.col("words")[k]) for k in range(n)]).alias("window"))),
            "window",
        )
        for n in lengths
    ]
    pairs = functools.reduce(DataFrame.unionByName, found) if found else docs.join(items, F.lit(False))
    one = F.lit(1).cast("long")
    return pairs.select("doc_id", "item_id").distinct().select(
        "doc_id", "item_id", one.alias("windows"), one.alias("item_windows"), F.lit(1.0).alias("coverage")
    )


def small(table: DataFrame) -> DataFrame:
    """``table`` with a broadcast hint if it is small enough; Spark shuffles it if not."""
    table = materialize(table, "small")
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
