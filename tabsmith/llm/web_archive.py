"""Web archives (WARC) of pages and a two-level capture index over them.

Pages are written as gzip-compressed WARC records, one member each; a page whose payload was
already captured becomes a revisit record. The captures are sorted by reversed-host URL key
into compressed index blocks, and a sparse directory keeps the first key and place of every
block. A lookup searches the directory, then one block, and reads just the byte range of the
record. Archives and blocks go through Arrow file systems, so any shared store works.

Every task attempt writes files of its own, and only files that the stored tables name
belong to an archive: a retried or lost task leaves no trace in the result.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.operators.lookups import checked_broadcast
from tabsmith.session import fresh_path, materialize

_URL = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::(\d+))?([^#]*)", re.I)
CAPTURES = ("url_key string, page_id string, record_type string, file string, offset long, length long")
DIRECTORY = "first_key string, last_key string, captures int, file string, offset long, length long"
RECORDS = ("url string, page_id string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to string, payload binary")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top down, then path and query."""
    found = _URL.match(url or "")
    if not found:
        return (url or "").lower()
    host = ",".join(reversed(found[1].lower().removeprefix("www.").split(".")))
    port = f":{found[2]}" if found[2] and found[2] not in ("80", "443") else ""
    return f"{host}{port}){found[3] or '/'}"


def _compress(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def warc_record(page_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record; a revisit (``refers_to`` given) keeps the HTTP headers and leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to is not None else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {re.sub(r'[\s]', '%20', url)}"] if url is not None else []),
        f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is None:
        body += payload
    else:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of ``RECORDS`` from one uncompressed record; a damaged payload is an error."""
    head, _, block = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = headers["WARC-Type"]
    if kind == "response" and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
    name = lambda key: headers[key].removeprefix("<urn:page:").removesuffix(">") if key in headers else None
    return {"url": headers.get("WARC-Target-URI"), "page_id": name("WARC-Record-ID"), "payload_bytes": size,
            "payload_digest": digest, "record_type": kind, "refers_to": name("WARC-Refers-To"),
            "payload": payload if kind == "response" else None}


class _Writer:
    """A new file in ``folder`` that takes compressed members and tells where each one lies."""

    def __init__(self, folder: str, suffix: str):
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}{suffix}"
        self._out, self._at = store.open_output_stream(f"{path}/{self.name}", compression=None), 0

    def add(self, data: bytes) -> tuple[str, int, int]:
        member = _compress(data)
        self._out.write(member)
        self._at += len(member)
        return self.name, self._at - len(member), len(member)

    def close(self) -> None:
        self._out.close()


class _Reader:
    """Range reads from the files of ``folder``; the last file stays open."""

    def __init__(self, folder: str):
        self._store, self._path = fs.FileSystem.from_uri(folder)
        self._name, self._file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self._name:
            self.close()
            self._name, self._file = name, self._store.open_input_file(f"{self._path}/{name}")
        return zlib.decompress(self._file.read_at(length, offset), 31)

    def close(self) -> None:
        if self._file:
            self._file.close()


def _batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    if rows and isinstance(rows[0], dict):
        return pa.RecordBatch.from_pylist(rows, schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page under ``folder`` and return the stored table of ``CAPTURES``.

    Among pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one with the
    smallest id is the response and the others revisit it. A null page is an empty payload; rows
    that repeat the response's id are responses too, as are rows without an id.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"))
    known = pages.filter((F.octet_length("payload") >= least_revisit_bytes) & F.col("id").isNotNull()).select(
        "id", F.sha1("payload").alias("digest"))
    first = known.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = materialize(known.join(first, "digest").filter("id > refers_to").select("id", "digest", "refers_to")
                           .distinct(), "revisits")
    rows = pages.withColumn("digest", F.sha1("payload")).join(
        checked_broadcast(revisits), ["id", "digest"], "left").select(F.col("id").cast("string"), "url", "payload",
                                                                      F.col("refers_to").cast("string"))
    date, schema = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), _arrow_schema(CAPTURES)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, found = None, []
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.columns, strict=True):
                page_id, url, refers_to = page_id.as_py() or "", url.as_py(), refers_to.as_py()
                writer = writer or _Writer(folder, ".warc.gz")
                place = writer.add(warc_record(page_id, url, payload.as_py(), refers_to, date))
                found.append((url_key(url), page_id, "response" if refers_to is None else "revisit", *place))
        if writer:
            writer.close()  # complete before any of its captures is reported
        yield _batch(found, schema)

    return materialize(rows.mapInArrow(write, CAPTURES), "captures")


def build_index(captures: DataFrame, folder: str, block_captures: int = 1000) -> DataFrame:
    """Sort ``captures`` by URL key into compressed blocks; returns the stored ``DIRECTORY`` of the blocks."""
    schema = _arrow_schema(DIRECTORY)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, found, waiting = None, [], []

        def flush() -> None:
            nonlocal writer
            writer = writer or _Writer(folder, ".idx.gz")
            lines = "\n".join(json.dumps(list(x.values())) for x in waiting)
            found.append((waiting[0]["url_key"], waiting[-1]["url_key"], len(waiting), *writer.add(lines.encode())))
            waiting.clear()

        for batch in batches:
            for row in batch.to_pylist():
                waiting.append(row)
                if len(waiting) == block_captures:
                    flush()
        if waiting:
            flush()
        if writer:
            writer.close()
        yield _batch(found, schema)

    keys = ("url_key", "page_id", "file", "offset")  # a host or URL with very many captures spans several ranges
    ordered = captures.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return materialize(ordered.mapInArrow(write, DIRECTORY), "capture-directory")


def read_captures(directory: DataFrame, folder: str, urls: Sequence[str] | None = None) -> DataFrame:
    """``RECORDS`` of all captures, or of those of ``urls``, by range reads.

    For given URLs only the blocks whose key range may hold one of them are read, and in a
    block only the matching captures.
    """
    wanted = None if urls is None else sorted({url_key(u) for u in urls})
    if wanted is not None:
        keys = F.array(*map(F.lit, wanted)) if wanted else F.array().cast("array<string>")
        directory = directory.filter(F.exists(keys, lambda k: (k >= F.col("first_key")) & (k <= F.col("last_key"))))
    schema = _arrow_schema(RECORDS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, archives = _Reader(folder), _Reader(folder)
        for batch in batches:
            for block in batch.to_pylist():
                lines = blocks.read(block["file"], block["offset"], block["length"]).decode().split("\n")
                captures = [json.loads(line) for line in lines]
                if wanted is not None:
                    keys = [c[0] for c in captures]
                    captures = [c for k in wanted for c in captures[bisect_left(keys, k):bisect_left(keys, k + "\0")]]
                captures.sort(key=lambda c: c[3:5])
                for at in range(0, len(captures), 200):
                    yield _batch([parse_record(archives.read(*c[3:6])) for c in captures[at:at + 200]], schema)
        blocks.close()
        archives.close()

    spread = F.xxhash64("file", "offset")
    return directory.repartition(directory.sparkSession.sparkContext.defaultParallelism * 4, spread).mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, **options) -> tuple[DataFrame, str]:
    """Write and index ``pages`` in a new shared folder; returns the directory and the folder."""
    folder = fresh_path(pages.sparkSession, "archives", "pages")
    return build_index(write_archives(pages, folder, **options), folder), folder
