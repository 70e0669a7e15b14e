"""Chat formatting: reply trees become conversations in a training template.

Messages form trees: each names the message it answers.  Iterative self-joins, whose
steps double in length, add up the scores from every last message up to its root.  The
paths of a tree are ranked by these sums.  Only the chosen paths are then listed, by the
same steps, and written as one text each::

    ### user: How are you? </turn>
    ### assistant: Fine. </turn>

``###``, ``</turn>`` and backslashes inside texts get a backslash, so that a text can
never pass for markup and every turn can be read back exactly.  The loss mask covers
the assistants' texts alone.

Null roles, texts and scores count as empty or 0.  A message whose parent is missing is
a root; messages in a circle lead nowhere and are left out.  Repeated turns of a
conversation all stay, in a fixed order.  Messages that share an id are one, with all
their texts.  An empty table gives no texts.  Turns without a conversation or tree id form
one together.  Equal scores prefer the smaller last id.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.sources.staging import materialize

LEARNED_ROLE = "assistant"
_CONTROL = re.compile(r"\\|###|</turn>")
_ESCAPED = re.compile(r"\\(\\|###|</turn>)")
_TURN = re.compile(r"### ([^:]*): ((?:[^\\<]|<(?!/turn>)|\\(?:\\|###|</turn>))*) </turn>\n")


def threaded(conversations: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) as messages: each answers the one before.
    Turns without a number come first; equal numbers go by role, then by text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text"
    ).withColumns({"parent_id": F.when(F.col("message_id") > 1, F.col("message_id") - 1), "score": F.lit(0.0)})


def reply_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """(tree_id, path_rank, path): message ids from the root to a last message, for the
    ``keep`` best paths of each tree.  ``messages`` is (tree_id, message_id, parent_id,
    score)."""
    in_order = F.sort_array(F.collect_list(F.struct("place", "message_id")))
    return (
        _path_messages(messages, keep).groupBy("tree", "path_rank").agg(in_order.alias("path"))
        .select("tree.tree_id", "path_rank", F.col("path.message_id").alias("path"))
    )


def _path_messages(messages: DataFrame, keep: int) -> DataFrame:
    """(tree, path_rank, place, message_id): one row for each message of a chosen path.
    The last one has place 0, those above it -1, -2 and so on."""
    # Joins match structs that hold a null, but not nulls.
    nodes = messages.groupBy(F.struct("tree_id").alias("tree"), "message_id").agg(
        F.min("parent_id").alias("parent_id"), F.coalesce(F.max("score"), F.lit(0.0)).alias("score")
    )
    known = nodes.select("tree", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    # A step leads from a message to an ancestor, 1, 2, 4 ... messages above, and adds up
    # the scores on the way.  One that has passed the root leads nowhere.
    step = materialize(
        nodes.join(known, ["tree", "parent_id"], "left").select(
            "tree", F.col("message_id").alias("at"), F.when(F.col("known"), F.col("parent_id")).alias("above"), "score"
        ),
        "steps",
    )
    steps, most = [step], step.count()
    while 1 << len(steps) <= 2 * most and not step.filter("above is not null").isEmpty():
        upper = step.select("tree", F.col("at").alias("above"), F.col("above").alias("top"), F.col("score").alias("plus"))
        longer = step.filter("above is not null").join(upper, ["tree", "above"]).select(
            "tree", "at", F.col("top").alias("above"), (F.col("score") + F.col("plus")).alias("score")
        )
        step = materialize(longer.unionByName(step.filter("above is null")), "steps")
        steps.append(step)

    answered = steps[0].select("tree", F.col("above").alias("at")).dropna(subset=["at"]).distinct()
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "at")
    found = (
        step.filter("above is null").join(answered, ["tree", "at"], "left_anti")
        .withColumn("path_rank", F.row_number().over(best)).filter(F.col("path_rank") <= keep)
        .select("tree", "path_rank", "at", F.lit(0).cast("long").alias("place"))
    )
    # Each distance is a sum of steps of falling length, so every message is met once.
    for k in reversed(range(len(steps) - 1)):
        further = steps[k].filter("above is not null").select("tree", "at", "above")
        both = F.array(
            F.struct("at", "place"), F.struct(F.col("above").alias("at"), (F.col("place") - (1 << k)).alias("place"))
        )
        found = found.join(further, ["tree", "at"], "left").select(
            "tree", "path_rank", F.inline(F.filter(both, lambda m: m["at"].isNotNull()))
        )
    return found.withColumnRenamed("at", "message_id")


def format_conversations(messages: DataFrame, keep: int = 1) -> DataFrame:
    """(tree_id, path_rank, formatted, loss_spans): one text for each chosen path.
    ``loss_spans`` are the (start, end) of the texts to learn, in code points."""
    messages = materialize(messages, "messages")
    turns = (
        _path_messages(messages, keep)
        .join(messages.select(F.struct("tree_id").alias("tree"), "message_id", "role", "text"), ["tree", "message_id"])
        .groupBy("tree", "path_rank").agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
        .select("tree.tree_id", "path_rank", "turns")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for turns in batch.column("turns").to_pylist():
                text, own = format_turns([(t["role"] or "", t["text"] or "") for t in turns])
                texts.append(text)
                spans.append([{"start": a, "end": b} for a, b in own])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree_id"), batch.column("path_rank"), pa.array(texts, pa.string()), pa.array(spans, kind)],
                names=["tree_id", "path_rank", "formatted", "loss_spans"],
            )

    return turns.mapInArrow(
        write, "tree_id long, path_rank int, formatted string, loss_spans array<struct<start: long, end: long>>"
    )


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The template's text for (role, text) turns, and where the texts to learn lie."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"### {quote(role, safe=' ')}: ", _CONTROL.sub(lambda m: "\\" + m[0], text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces.append(f"{head}{body} </turn>\n")
        at += len(pieces[-1])
    return "".join(pieces), spans


def plain(body: str) -> str:
    """A text without the template's backslashes."""
    return _ESCAPED.sub(lambda m: m[1], body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        turns.append((unquote(turn[1]), plain(turn[2])))
        at = turn.end()
    return turns


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted texts hold, read back from them: (tree_id, n_turns, turns_sha256,
    loss_chars, loss_sha256, formatted_chars)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = parse_turns(text)
                learned = "".join(plain(text[s["start"]: s["end"]]) for s in spans)
                said = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), digest(said), len(learned), digest(learned), len(text)))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["tree_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    return formatted.select("tree_id", "formatted", "loss_spans").mapInArrow(
        read, "tree_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
