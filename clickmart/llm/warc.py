"""WARC archives of web pages, compressed with Zstandard.

An archive starts with its compression dictionary in a skippable frame, followed by one
frame per record, so any record can be read on its own. Pages with equal payloads are
stored once: the one with the smallest page_id as a response, the others as revisits that
refer to it.

Writing and reading are Spark jobs over many archives. A task writes under names no other
attempt uses and reports them in its rows, so archives of failed attempts are never read.
Archives go to a folder that all executors share.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.session import work_dir
from clickmart.sources.tables import stage

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
SAMPLE_BYTES = 2 * 1024 * 1024  # of first pages, to learn an archive's dictionary from
ARCHIVE_BYTES = 256 * 1024 * 1024
LEVEL = 3
_CHUNK = 1024 * 1024


def _open(location: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location as Spark spells it."""
    scheme, colon, rest = location.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if colon else location).lstrip("/")
    return fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + ":" + rest)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                  written: str) -> bytes:
    """One WARC record. A revisit keeps the response's HTTP headers but not the payload."""
    name = f"urn:x-page:{'' if page_id is None else page_id}"
    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or name)
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>",
               "WARC-Date": written, "WARC-Target-URI": target,
               "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": f"<urn:x-page:{refers_to}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(data: bytes, first_line: str, what: str) -> tuple[dict[str, str], bytes]:
    head, gap, body = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8").split("\r\n")
    if not gap or not first.startswith(first_line):
        raise ValueError(f"{what}: no {first_line} header")
    found = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"{what}: header line without a colon")
        found[name.lower()] = value.strip()
    return found, body


def parse_record(data: bytes, what: str = "record") -> dict:
    """Read one record back; raises ValueError where headers, lengths or digest do not hold."""
    headers, body = _headers(data, "WARC/1.", what)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"{what}: lacks {', '.join(sorted(missing))}")
    if len(body) != int(headers["content-length"]) + 4 or body[-4:] != b"\r\n\r\n":
        raise ValueError(f"{what}: its block is not as long as its header says")
    http, payload = _headers(body[:-4], "HTTP/", what)
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    length, kind = int(http["content-length"]), headers["warc-type"]
    if kind == "response" and (length != len(payload) or payload_digest(payload) != digest):
        raise ValueError(f"{what}: its payload is not the one its headers describe")
    number = lambda name: int(x) if (x := headers.get(name, "").strip("<>").removeprefix("urn:x-page:")) else None
    return {"page_id": number("warc-record-id"), "url": headers["warc-target-uri"], "record_type": kind,
            "payload_bytes": length, "payload_digest": digest, "refers_to": number("warc-refers-to"),
            "payload": payload if kind == "response" else None}


def _learn_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from the first records, or nothing where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(records: Iterator[bytes], path: str) -> Iterator[tuple[str, int]]:
    """Write records to archives named after ``path``; yields each one's location and record count."""
    system, base = _open(path)
    records, held, number = iter(records), None, 0
    while True:
        samples, size = ([held] if held else []), len(held or b"")
        for record in records:
            samples.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not samples:
            return
        dictionary, held, count = _learn_dictionary(samples), None, 0
        name = f"{base}-{number}.warc.zst"
        with system.open_output_stream(name, compression=None) as out:
            packed = zstandard.ZstdCompressor(level=19).compress(dictionary) if dictionary else b""
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
            learned = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
            press = zstandard.ZstdCompressor(level=LEVEL, dict_data=learned, write_checksum=True)
            for source in (samples, records):
                for record in source:
                    if source is records and out.tell() >= ARCHIVE_BYTES:
                        held = record
                        break
                    out.write(press.compress(record))
                    count += 1
        yield f"{path}-{number}.warc.zst", count
        number += 1
        if held is None:
            return


def read_archive(path: str) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    system, name = _open(path)
    with system.open_input_stream(name, compression=None) as source:
        head = source.read(8)
        magic, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path}: does not start with a dictionary frame")
        dictionary = source.read(size)
        if len(dictionary) != size:
            raise ValueError(f"{path}: ends within its dictionary")
        if dictionary[:4] == zstandard.FRAME_HEADER:
            dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
        learned = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        opener = zstandard.ZstdDecompressor(dict_data=learned)
        rest = source.read(_CHUNK)
        while rest:
            frame, parts = opener.decompressobj(), []
            while True:
                parts.append(frame.decompress(rest))
                if frame.eof:
                    rest = frame.unused_data or source.read(_CHUNK)
                    break
                rest = source.read(_CHUNK)
                if not rest:
                    raise ValueError(f"{path}: ends within a record")
            yield b"".join(parts)


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive (page_id, url, html) under ``folder``; returns (path, records) of the archives.

    NULL html is an empty payload. Rows that share both page_id and payload are all
    responses; a page without an id refers to the smallest id of its payload, if there is one.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    first = (pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
                  .where("pages > 1").select("digest", "first"))
    # Stored, so that the join can split a payload that a third of all pages share.
    known = pages.join(stage(first, "shared-payloads"), "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*batch.columns):
                    yield format_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(),
                                        refers_to.as_py(), written)
        for path, count in write_archive(records(), f"{folder}/pages-{uuid.uuid4().hex}"):
            yield pa.record_batch([pa.array([path]), pa.array([count], pa.int64())], names=["path", "records"])

    _open(folder)[0].create_dir(_open(folder)[1], recursive=True)
    return stage(known.mapInArrow(write, "path string, records long"), "archives")


def read_pages(archives: DataFrame) -> DataFrame:
    """Every record of the archives in column ``path``, checked while reading."""
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                for number, record in enumerate(read_archive(path)):
                    rows.append(parse_record(record, f"{path}, record {number}"))
                    size += len(record)
                    if size >= 4 * _CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return archives.select("path").repartition("path").mapInArrow(
        read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to long, payload binary")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to fresh archives in the session's shared folder, and read them back."""
    return read_pages(write_pages(pages, work_dir(pages.sparkSession, "warc")))
