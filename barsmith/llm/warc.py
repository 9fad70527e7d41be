"""Web archives (WARC 1.1) compressed record by record with a shared dictionary.

Files follow the ``.warc.zst`` convention: a leading skippable frame carries
the Zstandard dictionary, trained on records of the archive, and every record
is a frame of its own.  Pages with a payload that another page already has
become revisit records, which keep the headers and leave the payload out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from barsmith.llm.files import dictionary_of, file_system, new_file, read_each, rows_batch, sampled, trained_dictionary

SKIPPABLE = 0x184D2A5D
READ_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to=None, revisit: bool = False, date: str = "1970-01-01T00:00:00Z", copy: int = 0) -> bytes:
    """One record.  ``copy`` tells rows with the same page id apart."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}{f':copy-{copy}' if revisit else ''}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url)}"] if url else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}>"] if revisit else []),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def with_first_copies(pages: DataFrame, key: str, url: str, html: str, least_bytes: int) -> DataFrame:
    """Pages with the page that first has their payload.

    Digests are grouped before the join, so a payload that many pages share
    sends one row per task; the join splits its pages over tasks.
    """
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"), F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("digest", F.sha1("html"))
    shared = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
    first = shared.agg(F.min(F.struct(F.col("page").isNull(), "page", "row")).alias("first"), F.count("*").alias("pages")).where("pages > 1")
    joined = rows.join(first.select(F.col("digest").alias("shared"), "first"), F.col("digest") == F.col("shared"), "left")
    return joined.select("page", "url", "html", "row", F.col("first.page").alias("refers_to"), F.expr("first IS NOT NULL AND first.row != row").alias("revisit"))


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
    least_bytes: int = 0, dictionary_records: int = 500, dictionary_bytes: int = 112_640,
) -> list[str]:
    """Write a record per page and return the archives' paths.

    Of pages with equal payloads of at least ``least_bytes``, that with the
    smallest key is a response and the others revisit it.  NULL html is an
    empty payload, a NULL url leaves the target out, and repeated rows are
    copies of each other.  The dictionary is trained on a bounded number of
    records, picked by a hash of their key; without enough of them, records
    are compressed without one.  An empty table gives no archive.
    """
    small = sampled(pages.select(key, url, html), key, html, dictionary_records)
    samples = [record(p, u, h.encode("utf-8", "surrogatepass"), "") for p, u, h in small.collect()]
    dictionary = trained_dictionary(samples, dictionary_bytes)

    def write(batches):
        from pyspark import TaskContext

        first = next(batches, None)
        if first is None:
            return
        pack = zstandard.ZstdCompressor(3, dict_data=dictionary_of(dictionary), write_checksum=True).compress
        with new_file(folder, TaskContext.get().partitionId(), ".warc.zst") as (path, out):
            if dictionary:
                out.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary)
            out.write(pack(b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:archive>\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nContent-Length: 0\r\n\r\n\r\n\r\n"))
            batch = first
            while batch is not None:
                for page, target, payload, row, refers_to, revisit in zip(*(c.to_pylist() for c in batch.columns)):
                    payload = payload.encode("utf-8", "surrogatepass")
                    out.write(pack(record(page, target, payload, payload_digest(payload), refers_to, revisit, copy=row)))
                batch = next(batches, None)
        yield pa.record_batch([[path]], names=["path"])

    return sorted(r.path for r in with_first_copies(pages, key, url, html, least_bytes).mapInArrow(write, "path string").collect())


def records(path: str):
    """``(headers, block)`` of each record of an archive, reading a little at a time."""
    system, inner = file_system(path)
    with system.open_input_stream(inner) as file:
        data, dictionary = file.read(READ_BYTES), b""
        if data[:4] == struct.pack("<I", SKIPPABLE):
            length = struct.unpack("<I", data[4:8])[0]
            while len(data) < 8 + length:
                data += file.read(8 + length - len(data))
            dictionary, data = data[8 : 8 + length], data[8 + length :]
        unpack = zstandard.ZstdDecompressor(dict_data=dictionary_of(dictionary))
        while data or (data := file.read(READ_BYTES)):
            frame, parts = unpack.decompressobj(), []
            while True:
                parts.append(frame.decompress(data))
                if frame.eof:
                    data = frame.unused_data
                    break
                if not (data := file.read(READ_BYTES)):
                    raise ValueError(f"{path} ends within a record")
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[: int(headers["Content-Length"])]


def read_archives(spark: SparkSession, paths: list[str], key: str, key_type, payloads: bool = True) -> DataFrame:
    """A row per page record: ``key, payload_bytes, payload_digest, record_type, refers_to, url``.

    A response's size and digest are worked out from its payload, which is
    checked against the stored digest; a revisit's come from its headers.
    ``payload`` follows if wanted; revisits have none.
    """
    arrow = to_arrow_type(key_type)

    def page(urn: str | None):
        value = re.match(r"<urn:page:(.*?)(:copy-\d+)?>$", urn, re.S)[1] if urn else ""
        return pa.scalar(value).cast(arrow).as_py() if value else None

    def read(path):
        rows = []
        for headers, block in records(path):
            if headers["WARC-Type"] == "warcinfo":
                continue
            http, _, payload = block.partition(b"\r\n\r\n")
            digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(re.search(rb"Content-Length: (\d+)", http)[1])
            kind = headers["WARC-Type"]
            if kind == "response" and (payload_digest(payload) != digest or len(payload) != size):
                raise ValueError(f"a payload in {path} is damaged")
            rows.append((page(headers["WARC-Record-ID"]), size, digest, kind, page(headers.get("WARC-Refers-To")), headers.get("WARC-Target-URI"), *([payload if kind == "response" else None] if payloads else [])))
            if len(rows) == 500:
                yield rows_batch(rows, names, types)
                rows = []
        yield rows_batch(rows, names, types)

    names = [key, "payload_bytes", "payload_digest", "record_type", "refers_to", "url", *["payload"] * payloads]
    types = [arrow, pa.int64(), pa.string(), pa.string(), arrow, pa.string(), *[pa.binary()] * payloads]
    kind = key_type.simpleString()
    schema = f"`{key}` {kind}, payload_bytes long, payload_digest string, record_type string, refers_to {kind}, url string" + ", payload binary" * payloads
    return read_each(spark, paths, read, schema)
