"""Language identification with hyperdimensional n-gram profiles.

Every letter has a fixed random vector of +1 and -1.  A letter trigram is the
product of its letters' vectors, each rotated by its place, and a text is the sum
of its trigrams' vectors.  A language's profile is the sum of its texts' vectors,
each at unit length; a text gets the language whose profile has the largest
cosine with it.

Case is ignored, and a run of other characters counts as one gap between words.
A null text, or one without letters, gets the language ``und`` and score 0, and so
does every text when there is nothing to learn from.  Rows without a language are
not learned from.  Equal cosines go to the first language by name.  Repeated rows
count as often as they occur; other columns are ignored or passed through.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redeemkit.llm.words import text_chunks

DIMENSIONS = 1024
# Texts, and different trigrams, whose counts are held as one matrix.
TEXTS_AT_ONCE, TRIGRAMS_AT_ONCE = 512, 8192
UNDETERMINED = "und"


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@functools.lru_cache(maxsize=20_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


def _trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    bound = np.ones((len(trigrams), DIMENSIONS), np.int8)
    for place, shift in enumerate((42, 21, 0)):
        letters, which = np.unique((trigrams >> shift) & 0x1FFFFF, return_inverse=True)
        bound *= np.roll(np.stack([_letter_vector(int(c)) for c in letters]), place, axis=1)[which]
    return bound.astype(np.float32)


def text_vectors(texts: pa.Array) -> np.ndarray:
    """One unit vector per text; zeros for a text without letters."""
    groups = [_summed_vectors(texts.slice(i, TEXTS_AT_ONCE)) for i in range(0, len(texts), TEXTS_AT_ONCE)]
    vectors = np.concatenate([np.zeros((0, DIMENSIONS), np.float32), *groups])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _summed_vectors(texts: pa.Array) -> np.ndarray:
    """The sum of each text's trigram vectors, added up in slices of the trigrams, so that
    memory doesn't grow with how many different ones there are."""
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    lengths = pc.utf8_length(lowered).to_numpy(zero_copy_only=False) + 1
    joined = "\n" + "\n".join(lowered.to_pylist()) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    owners = np.r_[0, np.repeat(np.arange(len(lengths)), lengths)]
    letter = _is_letter()[codes]
    codes[~letter] = 0
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1]
    codes, owners = codes[keep], owners[keep]
    middle = np.flatnonzero(codes[1:-1]) + 1
    trigrams, distinct = pd.factorize((codes[middle - 1] << 42) | (codes[middle] << 21) | codes[middle + 1])
    order = np.argsort(trigrams.astype(np.uint16) if len(distinct) <= 1 << 16 else trigrams, kind="stable")
    trigrams, owners = trigrams[order], owners[middle][order]
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first in range(0, len(distinct), TRIGRAMS_AT_ONCE):
        bound = _trigram_vectors(distinct[first: first + TRIGRAMS_AT_ONCE])
        a, b = np.searchsorted(trigrams, (first, first + len(bound)))
        counts = np.bincount(owners[a:b] * len(bound) + trigrams[a:b] - first, minlength=len(texts) * len(bound))
        vectors += counts.reshape(len(texts), -1).astype(np.float32) @ bound
    return vectors


def language_profiles(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> dict[str, np.ndarray]:
    """A unit vector per language value of ``docs`` (as many as there are languages)."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_chunks(batch):
                vectors = text_vectors(part.column("text"))
                languages, names = pd.factorize(np.array(part.column("lang").to_pylist(), object))
                for i, name in enumerate(names):
                    sums[name] = sums.get(name, 0) + vectors[languages == i].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))], names=["lang", "total"]
        )

    labelled = docs.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    sums = (
        labelled.mapInArrow(bundle, "lang string, total array<double>")
        .select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias("total"))
    )
    profiles = {row.lang: np.array(row.total) for row in sums.orderBy("lang").collect()}
    return {name: (v / np.linalg.norm(v)).astype(np.float32) for name, v in profiles.items() if np.any(v)}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` (string) and ``score`` (cosine, 0 to 1)."""
    names = np.array([*profiles, UNDETERMINED], object)
    matrix = np.stack([*profiles.values(), np.zeros(DIMENSIONS, np.float32)]).T

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, text_column):
                vectors = text_vectors(part.column(text_column))
                cosines = vectors @ matrix
                cosines[:, -1] = -2
                best = np.where(np.any(vectors, axis=1), cosines.argmax(axis=1), len(profiles))
                score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[best].tolist(), pa.string()), pa.array(score)],
                    names=[*part.schema.names, "lang_pred", "score"],
                )

    docs = docs.drop("lang_pred", "score")
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(predict, T.StructType([*docs.schema.fields, *added]))
