"""Web archives written and read back, on pages made up for the tests."""

import gzip
import hashlib
import io

import pytest

from tapline.llm.warc import read_archives, read_records, write_archives
from tapline.sources.sinks import shared_dir

SCHEMA = "page_id long, url string, html string, id string, digest string, payload int"
BIG = "<p>é</p>" * 300_000
PAGES = [(5, "http://a.example/x", "s" * 100), (3, "http://a.example/\r\nWARC-Type: x", "s" * 100), (4, None, "s" * 99),
         (6, "", "s" * 99), (7, "u", None), (8, "u", ""), (9, "http://b.example/", BIG), (10, "http://b.example/", BIG),
         (None, "v", "s" * 100), (11, "w", "\r\n\r\nWARC/1.1\r\n\r\n" * 20), (12, "w", "a\x00b"), (7, "u", None)]
PAGES += [(i, "http://c.example/", "t" * 200) for i in range(100, 400)]


def table(spark, pages):
    return spark.createDataFrame([(i, u, h, "i", "d", 1) for i, u, h in pages], SCHEMA)


def archives(spark, pages, tmp_path, **options):
    return write_archives(table(spark, pages).repartition(4), f"{shared_dir(spark)}/{tmp_path.name}", **options)


def test_pages_come_back_whole(spark, tmp_path):
    written = archives(spark, PAGES, tmp_path, archive_bytes=4096)
    found = read_archives(written, keep=True).collect()
    first = {}
    for page, _, html in PAGES:
        if page is not None and len((html or "").encode()) >= 100:
            first[html] = min(page, first.get(html, page))
    want = []
    for page, _, html in PAGES:
        data, of = (html or "").encode(), first.get(html)
        revisit = page is not None and of is not None and page > of
        want.append((None if page is None else str(page), len(data), hashlib.sha256(data).hexdigest(),
                     "revisit" if revisit else "response", str(of) if revisit else None, b"" if revisit else data))
    got = [(r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload)) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str) and all(r.intact for r in found)
    assert written.count() > 4 and sum(r.records for r in written.collect()) == len(PAGES)


def test_no_pages_make_no_archives(spark, tmp_path):
    assert read_archives(archives(spark, [], tmp_path)).count() == 0


def test_damage_is_noticed(spark, tmp_path):
    path = archives(spark, PAGES[:1], tmp_path).first().archive.removeprefix("file:")
    data = open(path, "rb").read()
    assert [r["intact"] for r in read_records(io.BytesIO(data + data))] == [True, True]
    plain = gzip.decompress(data)
    forged = gzip.compress(plain.replace(b"sss", b"sts", 1))
    assert [r["intact"] for r in read_records(io.BytesIO(forged))] == [False]
    for broken in (data[:-12], gzip.compress(plain[:-3]), gzip.compress(plain + b"x"), gzip.compress(b"HTTP/1.1 200\r\n\r\n")):
        with pytest.raises((ValueError, KeyError)):
            list(read_records(io.BytesIO(broken)))
