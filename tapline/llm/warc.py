"""Web archives (WARC 1.1): pages written as gzip-compressed records, and archives read back record by record.

Each record is a gzip member of its own, so a reader can start at any of them and never holds more than a piece of one.
A payload that an earlier record holds isn't written again: a revisit record refers to that one.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.storage import stored
from tapline.operators.skew import spread_join
from tapline.sources.sinks import shared_dir

CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 30
GZIP = 31  # zlib's window setting for gzip members
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop path and the path within it."""
    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def _record(kind: str, name: str | None, url: str | None, refers_to: str | None, payload, size: int, digest: str,
            date: str) -> bytes:
    """One record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = hashlib.sha256(http)
    block.update(payload)
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{ID_PREFIX}{quote(name, safe='')}>" if name is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m.group()), url) if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{block.hexdigest()}",
        "WARC-Profile": PROFILE if refers_to is not None else None,
        "WARC-Refers-To": f"<{ID_PREFIX}{quote(refers_to, safe='')}>" if refers_to is not None else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(http) + len(payload)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    deflate = zlib.compressobj(wbits=GZIP)
    return b"".join([deflate.compress(head.encode()), deflate.compress(http), deflate.compress(payload),
                     deflate.compress(b"\r\n\r\n"), deflate.flush()])


def _write(folder: str, date: str, archive_bytes: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = _file_system(folder)
        system.create_dir(place)
        out, name, records, size = None, "", 0, 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([records]), pa.array([size])],
                                              ["archive", "records", "bytes"])

        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            for row in range(batch.num_rows):
                if out is None:
                    name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{place}/{name}", compression=None)
                page, url, first, digest = (columns[c][row].as_py() for c in ("id", "url", "refers_to", "digest"))
                payload = columns["payload"][row].as_buffer() or b""
                member = _record("response" if first is None else "revisit", page, url, first,
                                 payload if first is None else b"", len(payload), digest, date)
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= archive_bytes:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()
    return work


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_bytes: int = 100, date: dt.datetime | None = None,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per page to new archives in ``folder``; returns ``archive, records, bytes`` of each.

    Of pages with equal payloads of ``least_bytes`` or more, those with the smallest id are responses and the others
    revisits of it. Null payloads are empty. Pages without an id are responses under a random one. Every run writes
    new files and lists only complete ones, so what a lost task leaves behind is never read. No pages, no archives.
    """
    written = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.encode(payload, "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (rows.where((F.octet_length("payload") >= least_bytes) & F.col("id").isNotNull()).groupBy("digest")
             .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("digest", "first"))
    # only ids and digests take part in the search for the first record; payloads move once, by id
    later = (spread_join(rows.select("id", "digest"), first, "digest").where("id > first")
             .select("id", "digest", "first").distinct())
    planned = rows.join(later, ["id", "digest"], "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload", "digest", F.col("first").cast("string").alias("refers_to"))
    return stored(planned.mapInArrow(_write(folder, written, archive_bytes), "archive string, records long, bytes long"),
                  "archive-lists")


class Record:
    """A record as its bytes come in: header fields, then HTTP header and payload, framed by Content-Length."""

    def __init__(self, keep: bool):
        self.fields: dict[str, str] = {}
        self.size, self.http = 0, None
        self._left, self._waiting, self._parts = -1, b"", [] if keep else None
        self._payload, self._block = hashlib.sha256(), hashlib.sha256()

    def feed(self, data: bytes) -> None:
        if self._left < 0:
            self._waiting += data
            head, found, data = self._waiting.partition(b"\r\n\r\n")
            if not found:
                return
            version, *lines = head.decode("utf-8", "replace").split("\r\n")
            if not version.startswith("WARC/"):
                raise ValueError(f"no WARC record begins with {version[:40]!r}")
            self.fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
            self._left, self._waiting = int(self.fields["content-length"]), b""
        block, rest = data[:self._left], data[self._left:]
        self._left -= len(block)
        self._block.update(block)
        if self.http is None and self.fields.get("content-type", "").startswith("application/http"):
            self._waiting += block
            head, found, block = self._waiting.partition(b"\r\n\r\n")
            if found or not self._left:
                self.http, self._waiting = head.decode("latin-1"), b""
        self.size += len(block)
        self._payload.update(block)
        if self._parts is not None:
            self._parts.append(block)
        if not self._left:
            self._waiting += rest

    def close(self) -> None:
        if self._left or self._waiting != b"\r\n\r\n":
            raise ValueError(f"record {self.fields.get('warc-record-id')} doesn't end where its Content-Length says")

    def _named(self, field: str) -> str | None:
        text = self.fields.get(field, "").strip("<>")
        return unquote(text.removeprefix(ID_PREFIX)) if text.startswith(ID_PREFIX) else None

    @staticmethod
    def _matches(stated: str | None, found) -> bool:
        """Whether a digest is the stated one, in hex or Base32; other algorithms can't be judged and pass."""
        kind, _, value = (stated or "").partition(":")
        return kind != "sha256" or value.lower() == found.hexdigest() or value == base64.b32encode(found.digest()).decode()

    def row(self) -> dict:
        kind = self.fields.get("warc-type")
        digest, size = self._payload.hexdigest(), self.size
        intact = self._matches(self.fields.get("warc-block-digest"), self._block)
        if kind == "revisit":  # the payload lies elsewhere; the record states its digest and size
            digest = self.fields.get("warc-payload-digest", "").partition(":")[2].lower() or None
            stated = re.search(r"(?im)^content-length:\s*(\d+)", self.http or "")
            size = int(stated[1]) if stated else None
        else:
            intact = intact and self._matches(self.fields.get("warc-payload-digest"), self._payload)
        return {"id": self._named("warc-record-id"), "url": self.fields.get("warc-target-uri"), "record_type": kind,
                "refers_to": self._named("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
                "intact": intact, "payload": b"".join(self._parts) if self._parts is not None else None}


def read_records(stream, keep: bool = False) -> Iterator[dict]:
    """The records of one archive in order. ``stream`` has ``read(size)``; ``keep`` adds the payloads themselves."""
    data = stream.read(CHUNK)
    while data:
        inflate, record = zlib.decompressobj(wbits=GZIP), Record(keep)
        while not inflate.eof:
            piece = inflate.decompress(data, CHUNK)
            record.feed(piece)
            data = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
            if not data and not (piece and len(piece) == CHUNK and not inflate.eof):
                data = stream.read(CHUNK)
                if not data and not inflate.eof:
                    raise ValueError("the archive ends within a record")
        record.close()
        yield record.row()


RECORDS = pa.schema([("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()),
                     ("payload", pa.binary())])


def _read(keep: bool):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                system, place = _file_system(archive)
                rows, size = [], 0
                with system.open_input_stream(place, compression=None) as stream:
                    for row in read_records(stream, keep):
                        rows.append(row)
                        size += len(row["payload"] or b"") + 256
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)
    return work


def read_archives(archives: DataFrame, keep: bool = False) -> DataFrame:
    """A row per record of the archives listed in column ``archive``: id, url, type, payload size and SHA-256.

    ``intact`` tells whether the digests that the record states are those of its bytes. A revisit's size and digest
    are those that it states. ``keep`` adds the payloads. Damaged framing or compression stops the job.
    """
    listed = archives.select("archive")
    tasks = max(1, min(listed.count(), 100_000))
    return listed.repartition(tasks).mapInArrow(
        _read(keep), "id string, url string, record_type string, refers_to string, payload_bytes long, "
                     "payload_digest string, intact boolean, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to archives in the shared folder and read back what each page's record says."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = write_archives(pages, f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}")
    kind = pages.schema["page_id"].dataType
    return read_archives(archives).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "intact")
