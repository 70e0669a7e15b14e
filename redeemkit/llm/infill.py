"""Fill-in-the-middle samples: models learn to write a text's middle from both its ends.

Every text is cut into prefix, middle and suffix, between units (a run of the letters A
to Z, or any other single character).  The cuts and the form are drawn from a hash of the
document's id, so a rerun gives the same samples::

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle
    plain  the text as it is; also where it is empty or holds one of these marks

Texts travel as pieces of bounded length, each with its place in the output.  One shuffle
by document, sorted within its partitions by place, puts the pieces in order, so that a
reader streams even the longest document.  To restore the texts, the same partitions are
sorted again by the pieces' places in the original.

Null texts count as empty and a null id as an empty one.  Documents that share an id stay
apart; rows that repeat both id and text give equal rows.  Other columns are ignored, and
an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.llm.words import text_chunks

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
ORIGINAL_ORDER = (PREFIX, MIDDLE, SUFFIX)
OUTPUT_ORDER = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PIECE_UNITS = 1 << 16

_DOCUMENT = ["doc_id", "text_hash"]
_SAMPLE = ["n", "form", "prefix_chars", "middle_chars"]
_SAMPLE_TYPES = "n long, form string, prefix_chars long, middle_chars long"
_KINDS = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, _KINDS[kind]) for c, (_, kind) in zip(columns, fields)], names=[f[0] for f in fields])


def _is_start(text: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 begin a character."""
    return (text & 0xC0) != 0x80


def unit_starts(text: bytes) -> np.ndarray:
    """Where each unit of a UTF-8 text begins, in bytes."""
    codes = np.frombuffer(text, np.uint8)
    letter = (codes | 32) - np.uint8(ord("a")) < 26
    starts = _is_start(codes)
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def sample(text: bytes, doc_id: int | None, seed: int, plain_percent: int, suffix_first_percent: int) -> tuple[tuple, list[bytes]]:
    """What :func:`fill_in_middle` says of one text, and the pieces of its output."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, form, order = (int(digest[i: i + 8], 16) for i in (0, 8, 16, 24))
    starts = unit_starts(text)
    n = len(starts)
    at = lambda unit: int(starts[unit]) if unit < n else len(text)
    pieces = lambda a, b: [text[at(i): at(min(i + PIECE_UNITS, b))] for i in range(a, max(b, a + 1), PIECE_UNITS)]
    if not text or any(mark in text for mark in ORIGINAL_ORDER) or form % 100 >= 100 - plain_percent:
        return (n, "plain", None, None), pieces(0, n)
    name = "spm" if order % 100 < suffix_first_percent else "psm"
    low, high = sorted((first % (n + 1), second % (n + 1)))
    parts = {PREFIX: (0, low), MIDDLE: (low, high), SUFFIX: (high, n)}
    chars = lambda a, b: int(np.count_nonzero(_is_start(np.frombuffer(text, np.uint8)[at(a): at(b)])))
    out = []
    for mark in OUTPUT_ORDER[name]:
        own = pieces(*parts[mark])
        out += [mark + own[0], *own[1:]]
    return (n, name, chars(*parts[PREFIX]), chars(*parts[MIDDLE])), out


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """The samples of ``docs`` (doc_id, text) in pieces: doc_id, text_hash, n (units of the
    text), form, prefix_chars, middle_chars, place, piece (UTF-8).

    A document's pieces lie together in one partition, in order; joined, they are its
    sample.  ``plain_percent`` of the texts stay as they are, and ``suffix_first_percent``
    of the others begin with the suffix.
    """
    schema = f"doc_id long, text_hash long, {_SAMPLE_TYPES}, place long, piece binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                rows = []
                for doc_id, text_hash, text in zip(*(c.to_pylist() for c in part.columns)):
                    facts, pieces = sample(text or b"", doc_id, seed, plain_percent, suffix_first_percent)
                    rows += [(doc_id, text_hash, *facts, place, piece) for place, piece in enumerate(pieces)]
                yield _batch(rows, schema)

    given = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
    return given.mapInArrow(cut, schema).repartition(*_DOCUMENT).sortWithinPartitions(*_DOCUMENT, "place")


def sample_digests(samples: DataFrame) -> DataFrame:
    """Reads the pieces of :func:`fill_in_middle` in order and restores each text from its
    sample: doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256."""
    read_schema = f"doc_id long, text_hash long, {_SAMPLE_TYPES}, output_sha256 string, copies long, place long, piece binary"
    schema = f"doc_id long, {_SAMPLE_TYPES}, output_sha256 string, restored_sha256 string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pieces without marks, at their places in the text; place -1: the sample."""
        document, facts, digest, copies, last, section = None, None, None, 0, -1, 0
        for batch in batches:
            for part in text_chunks(batch, "piece"):
                rows = []
                for doc_id, text_hash, *now, place, piece in zip(*(c.to_pylist() for c in part.columns)):
                    if (doc_id, text_hash) != document:
                        if document:
                            rows.append((*document, *facts, digest.hexdigest(), copies, -1, None))
                        document, facts, digest, copies, last, section = (doc_id, text_hash), now, hashlib.sha256(), 0, -1, 0
                    copies += place == 0
                    if place == last:  # of a repeated row
                        continue
                    last = place
                    digest.update(piece)
                    if facts[1] != "plain" and piece[:3] in ORIGINAL_ORDER:
                        section, piece = ORIGINAL_ORDER.index(piece[:3]), piece[3:]
                    rows.append((*document, *[None] * 6, section << 48 | place, piece))
                yield _batch(rows, read_schema)
        if document:
            yield _batch([(*document, *facts, digest.hexdigest(), copies, -1, None)], read_schema)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, copies, digest = None, 0, None
        for batch in batches:
            for part in text_chunks(batch, "piece"):
                rows = []
                for doc_id, _, *facts, number, place, piece in zip(*(c.to_pylist() for c in part.columns)):
                    if place == -1:
                        rows += [(*known, digest.hexdigest())] * copies if known else []
                        known, copies, digest = (doc_id, *facts), number, hashlib.sha256()
                    else:
                        digest.update(piece)
                yield _batch(rows, schema)
        if known:
            yield _batch([(*known, digest.hexdigest())] * copies, schema)

    return samples.mapInArrow(read, read_schema).sortWithinPartitions(*_DOCUMENT, "place").mapInArrow(restore, schema)
