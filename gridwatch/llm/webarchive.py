"""Web archives (WARC) with a two-level capture index.

Every record is a gzip member of its own, so it can be read alone. The index
lists captures by URL key (host reversed: org,example)/path), sorted, in
compressed blocks. The first key of each block forms a sparse directory at the
end of the file. A lookup searches the directory, then one block, then reads
the record's bytes.
"""

from __future__ import annotations

import base64
import bisect
import datetime as dt
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm import files
from gridwatch.llm.storage import Scratch

LINES = 1000
_CAPTURES = "key string, page_id long, path string, at long, size long"


def url_key(url: str | None) -> str:
    """The sort key of a URL: lower-case host with its parts reversed, then path and query. No URL: empty."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").lower()
    except ValueError:  # malformed brackets
        return url
    if host.startswith("www."):
        host = host[4:]
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str, *more: str) -> str:
    """An id that a revisit can work out for its response, as both have the same payload."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(10).join((str(page_id), digest, *more)))}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record. With ``refers_to`` it is a revisit, which keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    body = http if revisit else http + payload
    digest = _digest(payload)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page_id, digest, *(['revisit', url or ''] if revisit else []))}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *(["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        *([f"WARC-Refers-To: {_record_id(refers_to, digest)}", f"WARC-Refers-To-Page-ID: {refers_to}"] if revisit else []),
        *([f"WARC-Page-ID: {page_id}"] if page_id is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes, int]:
    """(headers, payload, payload length by the HTTP header) of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return headers, payload, length


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, path, at = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None:
                    path, stream = files.create(folder, "part", ".warc.gz")
                data = gzip.compress(record(page_id, url, (html or "").encode(), refers_to, date), 6, mtime=0)
                stream.write(data)
                rows.append((url_key(url), page_id, path, at, len(data)))
                at += len(data)
            if rows:
                yield _batch(rows, ["key", "page_id", "path", "at", "size"], [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()])
        if stream is not None:
            stream.close()

    return run


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def write_archive(pages: DataFrame, date: str | None = None) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html); returns the captures: key, page_id, path, at, size.

    Of pages with equal payloads the one with the largest page_id is the
    response and the others are revisits of it. A null html is an empty
    payload. A page without a page_id revisits an equal page that has one and
    else is a response. Other columns are ignored.
    """
    scratch = Scratch(pages.sparkSession, "archive")
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
    ).withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256))
    last = rows.where("page_id is not null").groupBy("digest").agg(F.max("page_id").alias("last"))
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("last")), F.lit(None).cast("long")).otherwise(F.col("last"))
    rows = rows.join(last, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    return scratch.keep(rows.mapInArrow(_write(scratch.path("warc"), date), _CAPTURES), "captures")


def _index(folder: str, lines: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, held, directory, at = None, [], [], 0

        def flush() -> None:
            nonlocal at, held
            data = zlib.compress("\n".join(json.dumps(x) for x in held).encode())
            stream.write(data)
            directory.append((held[0][0], at, len(data)))
            at, held = at + len(data), []

        path = ""
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None:
                    path, stream = files.create(folder, "part", ".index")
                held.append(row)
                if len(held) == lines:
                    flush()
        if held:
            flush()
        if stream is not None:
            data = zlib.compress(json.dumps(directory).encode())
            stream.write(data + struct.pack("<Q", len(data)))
            stream.close()
            yield _batch([(directory[0][0], path)], ["first", "path"], [pa.string(), pa.string()])

    return run


def build_index(captures: DataFrame, lines: int = LINES) -> DataFrame:
    """Write the index of ``captures``; returns one row per index file: its first key and path."""
    scratch = Scratch(captures.sparkSession, "capture-index")
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return scratch.keep(ordered.mapInArrow(_index(scratch.path("index"), lines), "first string, path string"), "index-files")


class IndexFile:
    """One index file: finds the captures of a key with one or a few block reads."""

    def __init__(self, path: str):
        self._file = files.open_file(path)
        end = self._file.size() - 8
        size = struct.unpack("<Q", self._file.read_at(8, end))[0]
        self._directory = json.loads(zlib.decompress(self._file.read_at(size, end - size)))
        self._firsts = [x[0] for x in self._directory]
        self._block: tuple[int, list[list]] = (-1, [])

    def _lines(self, i: int) -> list[list]:
        if self._block[0] != i:
            _, at, size = self._directory[i]
            self._block = i, [json.loads(x) for x in zlib.decompress(self._file.read_at(size, at)).split(b"\n")]
        return self._block[1]

    def find(self, key: str) -> Iterator[list]:
        # The key can begin in the block before the first one that starts with it.
        for i in range(max(0, bisect.bisect_left(self._firsts, key) - 1), len(self._firsts)):
            if self._firsts[i] > key:
                return
            lines = self._lines(i)
            for line in lines[bisect.bisect_left(lines, key, key=lambda x: x[0]) :]:
                if line[0] != key:
                    return
                yield line


def lookup(keys: DataFrame, index: DataFrame) -> DataFrame:
    """The captures of every key in ``keys`` (one string column), found through the index files.

    Only the first key and path of each index file go to the driver, one row
    per partition of the index.
    """
    listed = sorted(map(tuple, index.select("first", "path").collect()))
    firsts, paths = [x[0] for x in listed], [x[1] for x in listed]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                # A key's captures can go on through several files.
                for i in range(max(0, bisect.bisect_left(firsts, key) - 1), bisect.bisect_right(firsts, key)):
                    found.append((paths[i], key))
            if found:
                yield _batch(found, ["file", "key"], [pa.string(), pa.string()])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            found = []
            for path, key in zip(*(c.to_pylist() for c in batch.columns)):
                if path != name:
                    name, file = path, IndexFile(path)
                found += map(tuple, file.find(key))
            if found:
                yield _batch(found, ["key", "page_id", "path", "at", "size"], [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()])

    routed = keys.where(F.col(keys.columns[0]).isNotNull()).distinct().mapInArrow(route, "file string, key string")
    return routed.repartition("file").sortWithinPartitions("file", "key").mapInArrow(search, _CAPTURES)


def read_records(captures: DataFrame) -> DataFrame:
    """Read the records of ``captures`` by byte range.

    Returns page_id, url, payload_bytes, payload_digest, record_type,
    refers_to and payload (null for a revisit). The digest of a response is
    computed from what was read and must equal the recorded one.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows = []
            for path, at, size in zip(*(batch.column(c).to_pylist() for c in ("path", "at", "size"))):
                if path != name:
                    name, file = path, files.open_file(path)
                headers, payload, length = parse(gzip.decompress(file.read_at(size, at)))
                digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                if kind == "response" and (digest != _digest(payload) or len(payload) != length):
                    raise ValueError(f"damaged record at {at} of {path}")
                page, refers = headers.get("WARC-Page-ID"), headers.get("WARC-Refers-To-Page-ID")
                rows.append(
                    (
                        int(page) if page else None,
                        headers.get("WARC-Target-URI"),
                        length,
                        digest,
                        kind,
                        int(refers) if refers else None,
                        payload if kind == "response" else None,
                    )
                )
            if rows:
                yield _batch(rows, names, types)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return captures.repartition("path").sortWithinPartitions("path", "at").mapInArrow(run, schema)
