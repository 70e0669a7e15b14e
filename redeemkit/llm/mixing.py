"""Mixing sources to target weights, in fixed-length blocks.

Each source's documents, in a fixed pseudorandom order, are one stream of words that
is cut into blocks of equal length.  The output is a row of slots, one block each,
in shards.  Every shard draws from a multinomial how many of its slots each source
fills, within what the source has left to give.  A source's slots then go through a
pseudorandom permutation of its block numbers, one for each pass over the source,
and slots and blocks are joined by number.  So no block is taken twice as often as
another, and the work is spread evenly however large one source is.

A null source is a source of its own.  Documents without words take no space and are
not taken.  An empty table gives an empty result.  Other columns don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.llm.words import WORD
from redeemkit.sources.staging import materialize

BLOCK_WORDS = 128
SHARD_WORDS = 1 << 26
MOST_PASSES = 2
# Documents of one source that get their places in a task together.
BUCKET_DOCS = 20_000


def source_targets(sizes: dict, weights: dict, share: float, most: float = MOST_PASSES) -> dict:
    """Words to take from each source: ``share`` times all words, divided by weight;
    what a source would get above ``most`` times its size is divided again."""
    left = share * sum(sizes.values())
    targets, open_sources = {}, set(sizes)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > most * sizes[s]}
        for s in full or open_sources:
            targets[s] = most * sizes[s] if full else unit * weights[s]
            left -= targets[s]
        open_sources -= full or open_sources
    return targets


def whole_slots(exact: np.ndarray) -> np.ndarray:
    """Each source's slots, rounded up or down so that the sums over the sources in order
    stay right: many sources of less than half a slot each still get their share."""
    exact = np.round(exact, 6)
    whole = np.floor(exact)
    carried = np.floor(np.cumsum(exact - whole) + 0.5)
    return (whole + np.diff(carried, prepend=0)).astype(np.int64)


def draw_slots(slots: np.ndarray, per_shard: int, seed: int) -> np.ndarray:
    """Slots of each source (column) in each shard (row): multinomial draws that
    add up to ``slots``."""
    random = np.random.default_rng(seed)
    left, rows = slots.astype(np.int64), []
    while left.sum() > per_shard:
        drawn = np.minimum(random.multinomial(per_shard, left / left.sum()), left)
        rows.append(drawn)
        left = left - drawn
    return np.array([*rows, left])


def permuted(number: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..count-1, another one for each key: a
    Feistel cipher, applied again until the result is in range."""
    half = np.maximum(1, np.ceil(np.log2(np.maximum(count, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = number.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + np.uint64(turn + 1) * key[todo]) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= count[todo].astype(np.uint64)]
    return out.astype(np.int64)


def mixture(docs: DataFrame, weigh, share: float = 1.5, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Plans a mixture of ``docs`` (doc_id, source, text).

    ``weigh`` gets the list of sources and returns their weights in that order; the
    sources, one row each, are all that goes through the driver.  Returns documents
    (doc_id, source, size, source_size, target, place) and the parts taken (source,
    place, first, last, shard, slot, pass): words first to last - 1 of the document
    at that place.
    """
    spark = docs.sparkSession
    sized = materialize(
        docs.select(
            F.col("doc_id").cast("long"), F.col("source").cast("string"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    totals = {r.source: (r.size, r.docs) for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = {s: totals[s][0] for s in names}
    targets = source_targets(sizes, dict(zip(names, weigh(names))), share)
    blocks = {s: -(-sizes[s] // BLOCK_WORDS) for s in names}
    slots = whole_slots(np.array([targets[s] * blocks[s] / sizes[s] if sizes[s] else 0.0 for s in names]))
    drawn = draw_slots(slots, SHARD_WORDS // BLOCK_WORDS, seed)
    before = np.cumsum(drawn, axis=0) - drawn
    sources = spark.createDataFrame(
        [(i, s, sizes[s], float(targets[s]), blocks[s], -(-totals[s][1] // BUCKET_DOCS)) for i, s in enumerate(names)],
        "number int, source string, source_size long, target double, blocks long, buckets long",
    )
    shards = spark.createDataFrame(
        [(h, s, int(before[h, s]), int(n)) for h, row in enumerate(drawn) for s, n in enumerate(row) if n],
        "shard int, number int, before long, n long",
    )

    # A document's place is the number of words before it in its source.
    bucketed = (
        sized.join(F.broadcast(sources), sized.source.eqNullSafe(sources.source)).drop(sources.source)
        .withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "buckets"))
    )
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    bucket_places = bucketed.groupBy("number", "bucket").agg(F.sum("size").alias("words")).select(
        "number", "bucket", F.coalesce(F.sum("words").over(earlier("number").orderBy("bucket")), F.lit(0)).alias("base")
    )
    inside = F.coalesce(F.sum("size").over(earlier("number", "bucket").orderBy("doc_id", "size")), F.lit(0))
    placed = materialize(
        bucketed.withColumn("inside", inside).join(bucket_places, ["number", "bucket"])
        .withColumn("place", F.col("base") + F.col("inside"))
        .select("doc_id", "source", "size", "source_size", "target", "number", "place"),
        "places",
    )

    number_of_block = F.pandas_udf(_block_number, "long")
    per_row = 4096
    taken = (
        shards.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / per_row))))
        .repartition("shard", "number", "chunk")
        .withColumn("slot", F.explode(F.sequence(F.col("chunk") * per_row, F.least(F.col("n"), (F.col("chunk") + 1) * per_row) - 1)))
        .join(F.broadcast(sources.select("number", "blocks")), "number")
        .withColumn("at", F.col("before") + F.col("slot"))
        .withColumn("pass", F.floor(F.col("at") / F.col("blocks")))
        .select("number", "shard", "slot", "pass", number_of_block("at", "blocks", "number", F.lit(seed)).alias("block"))
    )
    cut = placed.filter("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("place") / BLOCK_WORDS), F.floor((F.col("place") + F.col("size") - 1) / BLOCK_WORDS)))
    )
    start = F.col("block") * BLOCK_WORDS - F.col("place")
    parts = cut.join(taken, ["number", "block"]).select(
        "doc_id", "source", "place", "size",
        F.greatest(F.lit(0), start).alias("first"), F.least("size", start + BLOCK_WORDS).alias("last"), "shard", "slot", "pass",
    )
    return placed.drop("number"), parts


def _block_number(at: pd.Series, blocks: pd.Series, source: pd.Series, seed: pd.Series) -> pd.Series:
    turn, number = at // blocks, at % blocks
    key = (source.to_numpy() * 1_000_003 + turn.to_numpy() * 7_919 + seed.to_numpy()).astype(np.uint64)
    return pd.Series(permuted(number.to_numpy(), blocks.to_numpy(), key * np.uint64(2) + np.uint64(1)))


def taken_words(docs: DataFrame, weigh, share: float = 1.5) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``."""
    placed, parts = mixture(docs, weigh, share)
    sums = parts.groupBy("source", "place").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    of_doc = (F.col("size") > 0) & placed.source.eqNullSafe(sums.source) & (placed.place == sums.place)
    return placed.join(sums, of_doc, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(docs: DataFrame, weigh, share: float = 1.5) -> DataFrame:
    """The mixture itself, with the columns of ``docs``: one row for each pass that
    takes words of a document, holding those words in their order.  A document that
    a pass takes whole keeps its text as it is.  Rows that repeat a document id must
    be equal; each gets the same parts."""
    _, parts = mixture(docs, weigh, share)
    rows = parts.groupBy("doc_id", "place", "pass", "size").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("parts")
    ).dropDuplicates(["doc_id", "pass"]).select(F.col("doc_id").alias("taken_id"), "size", "parts")
    schema = docs.schema
    joined = docs.join(rows, docs.doc_id.cast("long").eqNullSafe(rows.taken_id)).select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), rows["size"], rows["parts"]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(schema.names, batch.column("doc").flatten()))
            texts = [
                cut_words(text, size, [(p["first"], p["last"]) for p in own])
                for text, size, own in zip(columns["text"].to_pylist(), *(batch.column(c).to_pylist() for c in ("size", "parts")))
            ]
            columns["text"] = pa.array(texts, pa.string())
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([len(t) for t in texts], pa.int64()).cast(columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return joined.mapInArrow(cut, schema)


def cut_words(text: str, size: int, parts: list[tuple[int, int]]) -> str:
    """The words of ``parts`` with the white space between them."""
    runs: list[list[int]] = []
    for first, last in parts:
        if runs and runs[-1][1] == first:
            runs[-1][1] = last
        else:
            runs.append([first, last])
    if runs == [[0, size]]:
        return text
    spans = [m.span() for m in re.finditer(WORD, text)]
    return "\n".join(text[spans[a][0]: spans[b - 1][1]] for a, b in runs)
