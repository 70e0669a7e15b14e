"""Words and 5-word shingles as 64-bit hashes, computed on whole Arrow batches.

A word is a run of characters other than ASCII white space; A-Z count as a-z.
The hashing reads the bytes of the Arrow column directly, so no Python object
is made per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_RADIX_INVERSE = np.uint64(pow(int(_RADIX), -1, 1 << 64))


@functools.cache
def _byte_values() -> np.ndarray:
    """A fixed random 64-bit value per byte: 0 for white space, a-z for A-Z."""
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[[0x20, *range(0x09, 0x0E)]] = 0
    values[ord("A"): ord("Z") + 1] = values[ord("a"): ord("z") + 1]
    return values


@functools.lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base):
        out = np.full(length, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return table(_RADIX), table(_RADIX_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bound_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Lets the session pass rows to Python in batches of at most ``size`` bytes (or one
    row).  Spark counts 10,000 rows otherwise, which for long texts is too much memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows so that each piece holds about 1 MB of text
    (one text, if that is longer)."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(lengths) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts``, in order, and the offsets at which
    each text's words begin (one more than there are texts).  Null: no words."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    if high == low:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    values = _byte_values()[np.frombuffer(data, np.uint8)[low:high]]
    offsets = offsets - low
    after_gap = np.empty(len(values), bool)
    after_gap[0] = True
    np.equal(values[:-1], 0, out=after_gap[1:])
    after_gap[offsets[:-1][offsets[:-1] < len(values)]] = True
    starts = np.flatnonzero(after_gap & (values != 0))
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    powers, inverse = _powers(max(CHUNK_BYTES * 2, 1 << (len(values) - 1).bit_length()))
    hashes = np.add.reduceat(values * powers[: len(values)], starts) * inverse[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its 5-word shingles.  A shorter
    text is one shingle; a text without words has none."""
    words, offsets = word_hashes(texts)
    factors = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    full = max(0, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(full, np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles += words[k: k + full] * factors[k]
    shingles = mix(shingles)
    out = []
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(shingles[a: b - SHINGLE_WORDS + 1])
            out.append(own[np.r_[True, own[1:] != own[:-1]]])
        elif b > a:
            short = (words[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([short], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
