"""Document fingerprints whose likeness behaves like a comparison by compression.

A text is parsed into phrases as a Lempel-Ziv compressor does: each phrase is the shortest
stretch that isn't in the dictionary yet, and joins it.  Texts that would help to compress
one another share many phrases.  The phrases' hashes are dealt over 128 bins, and the
smallest of each bin leaves one byte in the fingerprint; the share of equal bytes estimates
the share of common phrases.

Equal texts have equal fingerprints.  A null or empty text has no phrases; it is like
another such text (1) and unlike any other (0).  Repeated rows and other columns stay; a
column that has a new fingerprint's name is replaced.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redeemkit.llm.words import text_chunks

BINS = 128


def phrases(text: str) -> set[str]:
    """The dictionary after parsing ``text``."""
    known: set[str] = set()
    phrase = ""
    for char in text:
        phrase += char
        if phrase not in known:
            known.add(phrase)
            phrase = ""
    return known


def fingerprint(text: str | None) -> str:
    """256 hex digits, two for each bin; 00 for an empty one."""
    smallest = np.full(BINS, np.iinfo(np.uint64).max)
    if text:
        found = phrases(text)
        hashes = pd.util.hash_array(np.fromiter(found, object, len(found)), categorize=False)
        np.minimum.at(smallest, hashes % BINS, hashes // BINS)
    marks = np.where(smallest == np.iinfo(np.uint64).max, 0, smallest % 255 + 1)
    return marks.astype(np.uint8).tobytes().hex()


def add_fingerprints(docs: DataFrame, columns: Mapping[str, str] | None = None) -> DataFrame:
    """``docs`` with a fingerprint in place of each text column; ``columns`` names both
    (default: ``text`` becomes ``fingerprint``)."""
    columns = columns or {"text": "fingerprint"}
    names = list(columns.values())
    kept = [c for c in docs.columns if c not in columns and c not in names]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, next(iter(columns))):
                found = [pa.array([fingerprint(t.as_py()) for t in part.column(c)], pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *found], names=[*kept, *names])

    schema = T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(n, T.StringType()) for n in names)])
    return docs.select(*kept, *columns).mapInArrow(parse, schema)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many phrases two fingerprints have in common, from 0 to 1."""
    marks = lambda prints: np.frombuffer(bytes.fromhex("".join(prints)), np.uint8).reshape(-1, BINS)
    one, other = marks(a), marks(b)
    used = np.count_nonzero(one | other, axis=1)
    same = np.count_nonzero((one == other) & (one > 0), axis=1)
    return pd.Series(np.where(used, same / np.maximum(used, 1), 1.0))
