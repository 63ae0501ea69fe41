"""Archives: exact round trip, revisits, and damaged files that must not pass."""

from __future__ import annotations

import hashlib
import base64
import struct

import pytest
import zstandard

from clickmart.llm import warc


def test_round_trip_with_revisits(spark, scratch):
    html = ["<p>café</p>", None, "", "x" * 300_000, "<p>café</p>", "a\r\n\r\nb"] + [f"<h1>{k}</h1>" * 40 for k in range(300)]
    pages = [(k, None if k % 7 == 0 else f"http://h/{k} ü\n", h, "extra") for k, h in enumerate(html)]
    pages += [(None, "http://none", "x" * 300_000, "extra"), (5, "http://again", "a\r\n\r\nb", "extra")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, digest string").repartition(3)
    archives = warc.write_pages(rows, scratch + "/out")
    got = warc.read_pages(archives).collect()
    assert archives.groupBy().sum("records").first()[0] == len(pages) == len(got)
    first = {}
    for page_id, _, h, _ in pages:
        if page_id is not None:
            first[h or ""] = min(page_id, first.get(h or "", page_id))
    for r in got:
        h = next(h or "" for i, _, h, _ in pages if i == r.page_id)
        assert r.payload_bytes == len(h.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(h.encode()).digest()).decode()
        if r.page_id == first[h]:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, h.encode())
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", first[h], None)
    assert warc.read_pages(warc.write_pages(rows.limit(0), scratch + "/none")).count() == 0


def test_large_input_goes_to_several_archives(scratch, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    monkeypatch.setattr(warc, "SAMPLE_BYTES", 10_000)
    records = [warc.format_record(k, None, hashlib.sha512(bytes([k])).hexdigest().encode() * 9, None, "now") for k in range(200)]
    written = list(warc.write_archive(iter(records), scratch + "/a"))
    assert len(written) > 1 and sum(n for _, n in written) == 200
    assert [r for path, _ in written for r in warc.read_archive(path)] == records


def test_damage_is_reported(scratch):
    record = warc.format_record(1, "http://h", b"payload", None, "now")
    for bad in (record.replace(b"payload", b"paxload"), record[:-1], record.replace(b"WARC/1.1", b"WORK/1.1"),
                record.replace(b"WARC-Date", b"WARC-Dates")):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    frame = zstandard.compress(record)
    for name, data in (("short", struct.pack("<II", warc.DICTIONARY_FRAME, 0) + frame[:-5]), ("bare", frame)):
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(data)
        with pytest.raises(ValueError):
            list(warc.read_archive(f"{scratch}/{name}"))
