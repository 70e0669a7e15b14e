"""Groups the spelling variants of words: rare forms that differ from a common one by a
single inserted, deleted or replaced character.

The vocabulary is cut into blocks by word length and by how many letters of a few groups a
word has.  One edit changes these counts by one, so near words lie in the same or in
adjacent blocks.  A block's words are rows of letter counts; the product of two blocks gives
the squared distances of all their words at once.  One edit leaves a distance of two at
most, and the few pairs within it are compared letter by letter.  Large blocks are split,
and every pair of parts is a row of its own, so no task holds a whole block.

Null texts hold no words, and repeated rows count as often as they occur.  An empty table,
or one without frequent words, gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.llm.words import text_chunks
from redeemkit.sources.staging import materialize

LETTERS = "a-zÀ-ÿ"
# Letters that are counted together to cut the vocabulary; all others form the last group.
LETTER_GROUPS = ("aeio", "nrst", "dhlu")
# About as many letters as the words of one part of a block hold.
PART_LETTERS = 1 << 15
# Different words that a task counts before it passes them on.
HELD_WORDS = 200_000
# Rows and pairs that are compared in one array operation.
ROWS_AT_ONCE, PAIRS_AT_ONCE = 1024, 1 << 18
_FOLDED = 32


def lower_ascii(text: str) -> str:
    """``text`` with A-Z, and nothing else, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n): runs of letters in ``docs`` (text), without regard to the case of A-Z."""
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for part in text_chunks(batch):
                seen.update(word.findall(lower_ascii("\n".join(t or "" for t in part.column(0).to_pylist()))))
                if len(seen) > HELD_WORDS:
                    yield flush()
                    seen.clear()
        yield flush()

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _letter_rows(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' characters as numbers, ending in 0, and how often each letter occurs."""
    codes = np.ascontiguousarray(words).view(np.uint32).reshape(len(words), -1)
    counts = np.zeros((len(words), _FOLDED), np.float32 if codes.shape[1] < 4096 else np.float64)
    for column in codes.T:
        counts[np.arange(len(words)), column % _FOLDED] += column > 0
    return codes, counts


def near_pairs(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs of ``left`` and ``right`` words that are one edit apart.  The
    words of each side have one length, and the right ones aren't the shorter."""
    width = max(map(len, right)) + 1
    (a, x), (b, y) = (_letter_rows(np.array(words, f"U{width}")) for words in (left, right))
    # One product gives minus half the squared distance.
    half = lambda counts: np.einsum("ij,ij->i", counts, counts)[:, None] / 2
    x, y = np.hstack([x, half(x), np.ones_like(half(x))]), np.hstack([y, -np.ones_like(half(y)), -half(y)])
    found = []
    for at in range(0, len(left), ROWS_AT_ONCE):
        close = np.flatnonzero(x[at: at + ROWS_AT_ONCE] @ y.T >= -1)
        for start in range(0, len(close), PAIRS_AT_ONCE):
            i, j = np.divmod(close[start: start + PAIRS_AT_ONCE], len(right))
            short, long = a[i + at], b[j]
            differs = short != long
            if len(left[0]) == len(right[0]):
                near = np.count_nonzero(differs, axis=1) == 1
            else:  # what follows the first difference is the same, one place further on
                first = differs.argmax(axis=1)
                moved = short[:, :-1] != long[:, 1:]
                near = ~np.any(moved & (np.arange(width - 1) >= first[:, None]), axis=1)
            found.append(np.stack([i[near] + at, j[near]]))
    return tuple(np.hstack(found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for each word of the stored table ``vocabulary`` (word,
    n) with near words: how many there are, and the most frequent one (the first by code
    points among equals)."""
    groups = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in LETTER_GROUPS]
    rest = F.length("word") - sum(groups[1:], groups[0])
    blocked = vocabulary.withColumn("block", F.array(*groups, rest))
    length = F.aggregate("block", F.lit(0), lambda a, b: a + b)
    sizes = materialize(
        blocked.groupBy("block").agg(F.count(F.lit(1)).alias("n")).select("block", F.ceil(F.col("n") * length / PART_LETTERS).alias("parts")), "blocks"
    )
    chosen = F.pmod(F.xxhash64("word"), F.col("parts")).alias("part")
    parts = materialize(
        blocked.join(sizes, "block").select("block", chosen, "word", "n")
        .groupBy("block", "part").agg(F.collect_list(F.struct("word", "n")).alias("words")),
        "block-parts",
    )
    # A letter more in one group, or one in place of another group's; each pair of blocks once.
    kinds = range(len(LETTER_GROUPS) + 1)
    steps = [{}, *({i: 1} for i in kinds), *({i: 1, j: -1} for i, j in combinations(kinds, 2))]
    adjacent = F.array(*[F.array(*[F.col("block")[i] + step.get(i, 0) for i in kinds]) for step in steps])
    pairs = (
        sizes.select("block", "parts", F.explode(adjacent).alias("other"))
        .join(sizes.select(F.col("block").alias("other"), F.col("parts").alias("other_parts")), "other")
        .select("block", "other", "other_parts", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
        .select("block", "other", "part", F.explode(F.expr("sequence(0L, other_parts - 1)")).alias("other_part"))
        .filter((F.col("block") != F.col("other")) | (F.col("part") <= F.col("other_part")))
    )
    others = parts.select(F.col("block").alias("other"), F.col("part").alias("other_part"), F.col("words").alias("other_words"))
    tasks = 4 * int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work = (
        pairs.join(parts, ["block", "part"]).join(others, ["other", "other_part"])
        .repartition(tasks, "block", "part", "other", "other_part")
        .select("words", "other_words", F.expr("block = other AND part = other_part").alias("same"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                one, other = (row.column(c).flatten() for c in ("words", "other_words"))
                words = [c.field("word").to_pylist() for c in (one, other)]
                i, j = near_pairs(*words)
                if row.column("same")[0].as_py():
                    i, j = i[i < j], j[i < j]
                names = np.array(words[0] + words[1], object)
                n = np.concatenate([c.field("n").to_numpy(zero_copy_only=False) for c in (one, other)])
                j = j + len(words[0])
                order = np.lexsort((names.astype("U"), -n))
                place = np.empty(len(n), np.int64)
                place[order] = np.arange(len(n))
                best = np.full(len(n), len(n))
                np.minimum.at(best, i, place[j])
                np.minimum.at(best, j, place[i])
                near = np.bincount(np.concatenate([i, j]), minlength=len(n))
                own = np.flatnonzero(near)
                form = order[best[own]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[own], pa.string()), pa.array(near[own]), pa.array(-n[form]), pa.array(names[form], pa.string())],
                    names=["word", "n_near", "rank", "form"],
                )

    found = work.mapInArrow(compare, "word string, n_near long, rank long, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "form")).alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n")
    )


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``docs`` (text) with at least
    ``min_length`` characters and ``min_count`` occurrences.

    ``form`` is the near word that occurs most, if that is at least ``ratio`` times as often
    as the word itself; ``root`` is where the forms lead to in the end.
    """
    vocabulary = materialize(word_counts(docs, min_length, min_count), "vocabulary")
    known = F.col("form_n") >= ratio * F.col("n")
    words = materialize(
        vocabulary.join(near_words(vocabulary), "word", "left").select(
            "word", F.when(known, F.col("form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("form_n")).alias("form_n"),
        ),
        "near-words",
    )
    # Counts grow by the ratio with every form, which bounds the way to the root; each turn
    # doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = words.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log(most, ratio) + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
