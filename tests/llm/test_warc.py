import gzip
import hashlib

from pyspark.sql import functions as F

from redeemkit.llm import warc

LONG = "<p>é日</p>" * 30


def pages(table):
    rows = [
        (4, "https://www.example.org/a?b=1", LONG, 1), (2, "http://example.org:8080/a", LONG, 2), (9, None, LONG, None),
        (5, "http://[bad", "<p>short</p>", 5), (6, "", "<p>short</p>", 6), (7, "x\r\ny", None, 7), (8, "http://example.org/", "", 8),
        (2, "http://example.org:8080/a", LONG, 2), (10, "http://b.example.org/z", "a\r\n\r\nWARC/1.1\r\n" * 20_000, 1),
    ]
    return rows, table(rows, "page_id long, url string, html string, digest int")


def test_archives_hold_every_page(table, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_ENTRIES", 2)
    rows, source = pages(table)
    index = warc.write_index(warc.write_archives(source))
    found = warc.read_captures(warc.find_captures(source.select("url", "page_id"), index)).collect()
    expected = []
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        again = html == LONG and page_id > 2
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", 2 if again else None))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_files_are_plain_gzip(table):
    captures = warc.write_archives(pages(table)[1])
    path = captures.select("file").first()[0]
    records = gzip.open(path.removeprefix("file://")).read()
    assert records.startswith(b"WARC/1.1\r\n") and records.endswith(b"\r\n\r\n")


def test_missing_page_and_empty_table(table):
    source = pages(table)[1]
    index = warc.write_index(warc.write_archives(source))
    missing = table([("http://zzz.example", 1), ("http://example.org/", 9)], "url string, page_id long")
    assert warc.find_captures(missing, index).count() == 0
    empty = source.filter(F.lit(False))
    assert warc.find_captures(missing, warc.write_index(warc.write_archives(empty))).count() == 0


def test_keys_sort_by_host():
    assert warc.url_key("https://www.Example.org/a?b#c") == "org,example)/a?b"
    assert warc.url_key("http://a.example.org:81") == "org,example,a:81)/"
