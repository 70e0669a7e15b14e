"""WARC archives of web pages, with a two-level capture index.

Every page becomes one gzip member of an archive.  Of pages with equal payloads the
one with the smallest id is a ``response``; the others are ``revisit`` records that
name it and hold no payload.  Small payloads are always written in full.

The index sorts the captures by reversed host and path.  Sorted entries are packed
into compressed blocks; a sparse directory keeps the first key of each block.  A
look-up finds the file among the files' first keys and the block in that file's
directory, both by binary search, and reads only that block.

Null payloads count as empty, null URLs as the empty text.  Repeated rows with the
smallest id are all responses.  An empty table gives an empty index.  Pages are read
and written one at a time, so long ones need no special care.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.llm.files import new_file, read_range
from redeemkit.llm.words import text_chunks
from redeemkit.sources.staging import materialize, staging_path

LEAST_REVISITED_BYTES = 100
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 64 << 20
BLOCK_ENTRIES = 256
_INDEX = "url_key string, page_id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """``https://www.example.org/a?b`` -> ``org,example)/a?b``: neighbours in the
    index are neighbours on the web."""
    text = (url or "").strip()
    try:
        parts = urlsplit(text if "//" in text else f"//{text}")
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:  # not a URL: kept as it is
        return text
    end = f":{port}" if port and port not in (80, 443) else ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{end}){parts.path or '/'}{query}"


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as ``.warc.gz`` files into ``folder``
    (a new one by default) and returns (url_key, page_id, file, offset, length)."""
    folder = folder or staging_path(pages.sparkSession, "warc")
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html"))
    digest = F.sha2(F.col("html").cast("binary"), 256).alias("digest")
    digests = materialize(
        pages.filter(F.octet_length("html") >= LEAST_REVISITED_BYTES).select("page_id", digest), "digests"
    )
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    revisits = materialize(
        digests.join(first.filter("last > refers_to").drop("last"), "digest").filter("page_id > refers_to").distinct(), "revisits"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream = None, None
        for batch in (part for whole in batches for part in text_chunks(whole, "html")):
            rows = []
            for row in batch.to_pylist():
                if stream is None or stream.tell() >= ARCHIVE_BYTES:
                    if stream is not None:
                        stream.close()
                    path, stream = new_file(folder, "pages", ".warc.gz")
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                data = packer.compress(_record(row)) + packer.flush()
                rows.append((url_key(row["url"]), row["page_id"], path, stream.tell(), len(data)))
                stream.write(data)
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["url_key", "page_id", "file", "offset", "length"]
            )
        if stream is not None:
            stream.close()

    known = pages.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left")
    return materialize(known.mapInArrow(write, _INDEX), "captures")


def _record(row: dict) -> bytes:
    """One WARC record.  A revisit keeps the length of the payload it leaves out."""
    payload = row["html"].encode("utf-8", "surrogatepass")
    again = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if again else "response",
        "WARC-Record-ID": f"<urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((row["url"] or "").split()),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
    }
    if again:
        fields |= {
            "WARC-Refers-To": f"<urn:page:{row['refers_to']}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "Payload-Length": len(payload),
        }
    content = b"" if again else payload
    fields |= {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(content)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + content + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the content of one compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


# --- The index ----------------------------------------------------------------


def write_index(captures: DataFrame, folder: str | None = None) -> DataFrame:
    """Sorts ``captures`` into index files; returns one row per file: (first_key,
    first_page, file, directory_offset, directory_length).  The files follow each
    other in key order."""
    folder = folder or staging_path(captures.sparkSession, "capture-index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream, directory, waiting = None, None, [], []

        def block() -> None:
            data = zlib.compress(json.dumps(waiting).encode())
            directory.append((*waiting[0][:2], stream.tell(), len(data)))
            stream.write(data)
            waiting.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None:
                    path, stream = new_file(folder, "captures", ".idx")
                waiting.append(row)
                if len(waiting) == BLOCK_ENTRIES:
                    block()
        if stream is None:
            return
        if waiting:
            block()
        at, data = stream.tell(), zlib.compress(json.dumps(directory).encode())
        stream.write(data)
        stream.close()
        yield pa.RecordBatch.from_pylist([
            {"first_key": directory[0][0], "first_page": directory[0][1], "file": path, "offset": at, "length": len(data)}
        ])

    rows = captures.withColumn("page_id", F.coalesce("page_id", F.lit(-1))).select(
        "url_key", "page_id", "file", "offset", "length"
    )
    return materialize(
        rows.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id", "file", "offset")
        .mapInArrow(write, "first_key string, first_page long, file string, offset long, length long"),
        "index-files",
    )


class _Captures:
    """Entries of the index from a given (key, page) on."""

    def __init__(self, files: list[tuple]) -> None:
        self.files = files
        self.firsts = [f[:2] for f in files]
        self.directory_at = self.block_at = None

    def _load(self, file: int) -> None:
        if self.directory_at != file:
            _, _, path, offset, length = self.files[file]
            self.directory = json.loads(zlib.decompress(read_range(path, offset, length)))
            self.blocks = [tuple(b[:2]) for b in self.directory]
            self.directory_at = file

    def since(self, target: tuple) -> Iterator[list]:
        # The entry may repeat, so start before the first block that is not smaller.
        file = max(0, bisect.bisect_left(self.firsts, target) - 1)
        self._load(file)
        block = max(0, bisect.bisect_left(self.blocks, target) - 1)
        while True:
            if self.block_at != (file, block):
                offset, length = self.directory[block][2:]
                self.entries = json.loads(zlib.decompress(read_range(self.files[file][2], offset, length)))
                self.keys = [tuple(e[:2]) for e in self.entries]
                self.block_at = (file, block)
            entries = self.entries
            yield from entries[bisect.bisect_left(self.keys, target):]
            block += 1
            if block == len(self.directory):
                file, block = file + 1, 0
                if file == len(self.files):
                    return
                self._load(file)


def find_captures(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Looks up each distinct (url, page_id) of ``requests``; returns (url_key,
    page_id, file, offset, length).  Only the list of index files, one row per task
    that wrote the index, goes through the driver."""
    files = sorted(tuple(r) for r in index.collect())

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array([url_key(u) for u in batch.column("url").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([keys, batch.column("page_id")], names=["url_key", "page_id"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = _Captures(files)
        for batch in batches:
            rows = []
            for target in zip(*(c.to_pylist() for c in batch.columns)) if files else ():
                for entry in captures.since(target):
                    if tuple(entry[:2]) != target:
                        break
                    rows.append(entry)
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["url_key", "page_id", "file", "offset", "length"]
            )

    # Sorted requests read each block once.
    requests = requests.select(
        F.col("url").cast("string"), F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).alias("page_id")
    )
    wanted = materialize(requests.mapInArrow(keyed, "url_key string, page_id long").distinct(), "requests")
    return wanted.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id").mapInArrow(find, _INDEX)


def read_captures(captures: DataFrame) -> DataFrame:
    """Reads the archived records: (page_id, payload_bytes, payload_digest,
    record_type, refers_to).  A response's length and digest come from its payload.
    Each task reads about ``READ_BYTES`` of neighbouring records, or less where that
    would leave cores idle."""
    number = lambda urn: int(urn[len("<urn:page:"):-1]) if len(urn) > len("<urn:page:>") else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                fields, content = parse_record(read_range(file, offset, length))
                page, kind = number(fields["WARC-Record-ID"]), fields["WARC-Type"]
                if kind == "revisit":
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    rows.append((page, int(fields["Payload-Length"]), digest, kind, number(fields["WARC-Refers-To"])))
                else:
                    rows.append((page, len(content), hashlib.sha256(content).hexdigest(), kind, None))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    located = materialize(captures.select("file", "offset", "length"), "located")
    total = located.agg(F.sum("length")).first()[0] or 0
    parts = max(located.sparkSession.sparkContext.defaultParallelism, -(-total // READ_BYTES))
    return located.repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
