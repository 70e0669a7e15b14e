"""Token ids in compressed binary shards, for training jobs that read them back.

One canonical Huffman code of limited length, made from the counts of all ids, is
written at the head of every shard.  A shard holds blocks; each can be read alone
with one range read.  A block is::

    int64  documents, tokens, 32-bit words of code
    int64  id of each document      (-1 - 2**62: null)
    int64  tokens of each document
    int64  bit offset of every 256th token
    uint32 code words, most significant bit first

The bit offsets let a table-driven decoder read all stretches of 256 tokens of a
block side by side, one array operation for each step.

Documents are in ascending id order over all shards (nulls first; rows that repeat
an id by token count, then by their ids).  Null texts count as empty.  A document
is never split, however long.  An empty table gives an empty manifest.
"""

from __future__ import annotations

import functools
import heapq
import os
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.llm.files import new_file, read_range
from redeemkit.llm.words import text_chunks
from redeemkit.sources.staging import materialize, staging_path

MAX_CODE_BITS = 20
STRETCH = 256
BLOCK_TOKENS = 1 << 18
NULL_ID = -1 - (1 << 62)
# Words whose token ids a Python process remembers before it starts afresh.  A dictionary
# of 700,000 would take twice the room.
REMEMBERED_WORDS = 640_000
# Control characters that may stand between words in one call of the tokenizer.
MARKS = "\x01\x02\x03\x04"


# --- Tokens -------------------------------------------------------------------


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@functools.lru_cache(maxsize=2)
def _remembered(path: str) -> dict[str, bytes]:
    """Token ids by stretch of text; lives as long as the Python process of a task, or
    until :func:`_forget`."""
    return {}


def _forget() -> None:
    """Gives back the memory that encoding held: Spark uses the same Python processes for
    the tasks that follow."""
    _remembered.cache_clear()
    _tokenizer.cache_clear()
    pa.default_memory_pool().release_unused()


def encode_texts(docs: DataFrame, tokenizer_path: str, end_id: int, by_word: bool = True, remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """(doc_id, n_tokens, ids): the ids of each text and then ``end_id``, packed as
    unsigned integers of 16 bits, or of 32 if the vocabulary needs them.

    ``by_word`` encodes each distinct word once and reuses it.  That is only right for
    tokenizers that ignore case and white space and part words from punctuation.  A Python
    process keeps about ``remembered_words`` of them; fewer take less memory and more time.
    """
    kind = np.dtype("<u2" if _tokenizer(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _tokenizer(tokenizer_path), _remembered(tokenizer_path)

        end = np.array(end_id, kind).tobytes()
        for batch in batches:
            for part in text_chunks(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                if by_word:
                    words = [t.replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
                    if len(known) > remembered_words:
                        known.clear()
                    _learn(set().union(*words).difference(known), known, tokenizer_path, kind)
                    packed = [b"".join(map(known.__getitem__, own)) + end for own in words]
                else:
                    packed = [ids + end for ids in _pack(texts, tokenizer, kind)]
                sizes = [len(p) // kind.itemsize for p in packed]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                    names=["doc_id", "n_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary"
    )


def _pack(texts: list[str], tokenizer, kind: np.dtype) -> list[bytes]:
    return [np.array(e.ids, kind).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _pack_words(words: list[str], tokenizer, kind: np.dtype) -> list[bytes]:
    """The ids of each word, from one call for all of them: a mark that no word holds
    stands between them, and its id shows where each one ends."""
    mark = next((m for m in MARKS if len(_pack([m], tokenizer, kind)[0]) == kind.itemsize and not any(m in w for w in words)), None)
    if mark is None:
        return _pack(words, tokenizer, kind)
    (ids,) = _pack([f" {mark} ".join([*words, ""])], tokenizer, kind)
    ends = np.flatnonzero(np.frombuffer(ids, kind) == np.frombuffer(_pack([mark], tokenizer, kind)[0], kind)) * kind.itemsize
    return [ids[a:b] for a, b in zip([0, *(ends + kind.itemsize).tolist()], ends.tolist())]


def _pack_letters(words: list[str], tokenizer, kind: np.dtype) -> list[bytes]:
    """The ids of words of a-z alone.  A tokenizer that takes such a word as it stands hands
    it to its model, so the model is asked at once."""
    steps = tokenizer.pre_tokenizer
    as_it_stands = steps is None or steps.pre_tokenize_str(ascii_lowercase) == [(ascii_lowercase, (0, len(ascii_lowercase)))]
    if not as_it_stands or any(t.content.isalpha() for t in tokenizer.get_added_tokens_decoder().values()):
        return _pack_words(words, tokenizer, kind)
    ids = [[token.id for token in tokens] for tokens in map(tokenizer.model.tokenize, words)]
    packed = np.fromiter(chain.from_iterable(ids), kind).tobytes()
    ends = [kind.itemsize * end for end in accumulate(map(len, ids))]
    return [packed[a:b] for a, b in zip([0, *ends], ends)]


def _learn(words: set[str], known: dict[str, bytes], tokenizer_path: str, kind: np.dtype) -> None:
    """Adds ``words`` to ``known``.  Those that differ in case or in the punctuation after
    them are encoded once."""
    parted, simple, other = {}, set(), set()
    for word in words:
        stem = word.rstrip(punctuation)
        if not stem.isalpha():
            other.add(word)
            continue
        tail = word[len(stem):]
        if tail:
            other.add(tail)
        if stem.isascii():
            stem = stem.lower()
            simple.add(stem)
        else:
            other.add(stem)
        parted[word] = stem, tail
    tokenizer = _tokenizer(tokenizer_path)
    simple, other = list(simple.difference(known)), list(other.difference(known))
    known.update(zip(simple, _pack_letters(simple, tokenizer, kind)))
    known.update(zip(other, _pack_words(other, tokenizer, kind)))
    for word, (stem, tail) in parted.items():
        if word not in known:
            known[word] = known[stem] + known[tail] if tail else known[stem]


def unpacked(ids: bytes, n_tokens: int) -> np.ndarray:
    """Packed ids as integers, whatever their width."""
    return np.frombuffer(ids, f"<u{memoryview(ids).nbytes // n_tokens}")


# --- The code -----------------------------------------------------------------


def code_lengths(counts: np.ndarray, limit: int = MAX_CODE_BITS) -> np.ndarray:
    """Huffman code length per id (0: unused).  Counts are flattened until no
    code is longer than ``limit`` bits."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    weights = counts[used].astype(np.int64)
    while True:
        heap = [(w, i) for i, w in enumerate(weights.tolist())]
        heapq.heapify(heap)
        above = [0] * (2 * len(used) - 1)
        for node in range(len(used), 2 * len(used) - 1):
            (a, i), (b, j) = heapq.heappop(heap), heapq.heappop(heap)
            above[i] = above[j] = node
            heapq.heappush(heap, (a + b, node))
        depth = [0] * len(above)
        for node in range(len(above) - 2, -1, -1):
            depth[node] = depth[above[node]] + 1
        if max(depth) <= limit:
            lengths[used] = depth[: len(used)]
            return lengths
        weights = weights // 2 + 1


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The canonical code of each id: by length, then by id, counting up."""
    codes = np.zeros(len(lengths), np.uint64)
    code, last = 0, 0
    for i in np.lexsort((np.arange(len(lengths)), lengths)).tolist():
        if lengths[i]:
            code <<= int(lengths[i]) - last
            codes[i], last = code, int(lengths[i])
            code += 1
    return codes


def pack_codes(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids' codes as one run of 32-bit words, and the bit offset of each
    stretch."""
    widths = lengths[ids].astype(np.int64)
    starts = np.cumsum(widths) - widths
    word, offset = starts >> 5, (starts & 31).astype(np.uint64)
    window = codes[ids] << (np.uint64(64) - offset - widths.astype(np.uint64))
    n_words = (int(starts[-1] + widths[-1]) + 31) // 32 + 2 if len(ids) else 2
    # No two codes share a bit, so sums put them together (exactly, below 2**53).
    high = np.bincount(word, (window >> np.uint64(32)).astype(np.float64), n_words)
    low = np.bincount(word + 1, (window & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words)
    return (high + low).astype(np.uint32), starts[::STRETCH]


@functools.lru_cache(maxsize=4)
def _decoding_table(lengths: bytes) -> tuple[np.ndarray, np.ndarray]:
    """By the next ``MAX_CODE_BITS`` bits: the id, and how many bits it takes."""
    lengths = np.frombuffer(lengths, np.uint8)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (MAX_CODE_BITS - lengths[order].astype(np.int64))
    ids, widths = np.repeat(order, spans).astype(np.uint32), np.repeat(lengths[order], spans).astype(np.int64)
    spare = (1 << MAX_CODE_BITS) - len(ids)  # only where a single id is in use
    return np.pad(ids, (0, spare)), np.pad(widths, (0, spare), constant_values=1)


def unpack_codes(words: np.ndarray, offsets: np.ndarray, n_tokens: int, lengths: bytes) -> np.ndarray:
    ids, widths = _decoding_table(lengths)
    pairs = (words[:-1].astype(np.uint64) << np.uint64(32)) | words[1:]
    out = np.zeros((STRETCH, len(offsets)), np.uint32)
    at = offsets.copy()
    shift, mask = 64 - MAX_CODE_BITS, np.uint64((1 << MAX_CODE_BITS) - 1)
    for step in range(min(STRETCH, n_tokens)):
        if step == n_tokens - STRETCH * (len(offsets) - 1):  # the last stretch ends here
            at = at[:-1]
        key = (pairs[at >> 5] >> (shift - (at & 31)).astype(np.uint64)) & mask
        out[step, : len(at)] = ids[key]
        at = at + widths[key]
    return out.T.ravel()[:n_tokens]


# --- Shards -------------------------------------------------------------------


def write_token_files(tokens: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes the rows of :func:`encode_texts` as shards into ``folder`` (a new one
    by default) and returns the manifest, one row per block in reading order:
    shard, file, code_bytes (length of the code at the file's head), offset,
    length, n_docs, n_tokens, start (tokens in all blocks before)."""
    spark = tokens.sparkSession
    folder = folder or staging_path(spark, "token-files")
    tokens = materialize(tokens, "tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget()
        total = np.zeros(0, np.int64)
        for batch in batches:
            packed = [unpacked(p, n) for p, n in zip(batch.column("ids").to_pylist(), batch.column("n_tokens").to_pylist())]
            own = np.bincount(np.concatenate(packed)) if packed else total[:0]
            if len(own) > len(total):
                total = np.pad(total, (0, len(own) - len(total)))
            total[: len(own)] += own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counted = tokens.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 0, np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget()
        shard = TaskContext.get().partitionId()
        path, stream, rows = None, None, []
        docs, sizes, held, waiting = [], [], [], 0

        def block() -> None:
            ids = np.concatenate([unpacked(h, n) for h, n in zip(held, sizes)])
            words, offsets = pack_codes(ids, codes, lengths)
            start = stream.tell()
            for part in ([len(docs), len(ids), len(words)], docs, sizes, offsets):
                stream.write(np.array(part, np.int64).tobytes())
            stream.write(words.tobytes())
            rows.append((shard, path, len(lengths), start, stream.tell() - start, len(docs), len(ids)))
            for x in (docs, sizes, held):
                x.clear()

        for batch in batches:
            if stream is None and batch.num_rows:
                path, stream = new_file(folder, f"tokens-{shard:06d}", ".bin")
                stream.write(lengths.tobytes())
            for doc, size, packed in zip(*(c.to_pylist() for c in batch.columns)):
                docs.append(NULL_ID if doc is None else doc)
                sizes.append(size)
                held.append(packed)
                waiting += size
                if waiting >= BLOCK_TOKENS:
                    block()
                    waiting = 0
        if docs:
            block()
        if stream is not None:
            stream.close()
        columns = list(zip(*rows)) or [[]] * 7
        kinds = [pa.int64(), pa.string(), *[pa.int64()] * 5]
        names = ["shard", "file", "code_bytes", "offset", "length", "n_docs", "n_tokens"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    manifest = materialize(
        tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "ids").mapInArrow(
            write, "shard long, file string, code_bytes long, offset long, length long, n_docs long, n_tokens long"
        ),
        "token-manifest",
    )
    # Offsets of the shards first (few rows), then of the blocks within each.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("shard").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    return manifest.join(shards, "shard").select(
        *manifest.columns, (F.col("first") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start")
    )


def read_block(file: str, code_bytes: int, offset: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, tokens of each, all token ids) of one block."""
    data = read_range(file, offset, length)
    n_docs, n_tokens, n_words = np.frombuffer(data, np.int64, 3).tolist()
    n_offsets = -(-n_tokens // STRETCH)
    docs, sizes, offsets = np.split(np.frombuffer(data, np.int64, 2 * n_docs + n_offsets, 24), [n_docs, 2 * n_docs])
    words = np.frombuffer(data, np.uint32, n_words, 24 + 8 * (2 * n_docs + n_offsets))
    return docs, sizes, unpack_codes(words, offsets, n_tokens, read_range(file, 0, code_bytes))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, decoded from the
    shards; ``ids_crc32`` is over its ids as little-endian 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs, sizes, ids = read_block(row["file"], row["code_bytes"], row["offset"], row["length"])
                ends = np.cumsum(sizes)
                packed = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(packed[4 * (b - n): 4 * b]) for b, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs, mask=docs == NULL_ID), pa.array(row["start"] + ends - sizes),
                        pa.array(sizes), pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(parts).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
