"""Parsing raw export lines: quoting, NULLs, quarantine reasons and strict mode."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from clickmart.sources.exports import parse_export_lines, parse_export_lines_strict
from clickmart.sources.schemas import EXPORT_HEADER


def _line(**overrides) -> str:
    # A made-up hit for the test: every field valid, then selected ones replaced.
    fields = ["0042", "Referral", "0", "Veloria", "Emberfield", "", "", "12", "2", "",
              "20170105", "1483600000", "PAGE", "", "1", "5580000", "", "SKAB0123456",
              "Acme Mug", "Home/Drinkware/", "(not set)", "USD", "", "", "", "", "Shop", "",
              "/home", "0", "1", ""]
    names = EXPORT_HEADER.split(",")
    for k, v in overrides.items():
        fields[names.index(k)] = v
    return ",".join(fields)


def _lines(spark, texts):
    rows = [("f.csv", 1, EXPORT_HEADER)] + [("f.csv", i + 2, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_good_lines_are_typed_and_text_is_kept(spark):
    texts = [
        _line(),
        _line(pageTitle='"Sale, ""new"" items"'),
        _line(fullVisitorId="7.12345678901E+18", city=""),
    ]
    parsed = parse_export_lines(_lines(spark, texts))
    rows = {r.line_no: r for r in parsed.rows.collect()}
    assert sorted(rows) == [2, 3, 4]
    assert rows[2].fullvisitorid == "0042" and rows[2].time == 0 and rows[2].visitid == 1483600000
    assert str(rows[2].date) == "2017-01-05" and int(rows[2].productprice) == 5580000
    assert rows[2].totaltransactionrevenue is None
    assert rows[3].pagetitle == 'Sale, "new" items'
    assert rows[4].fullvisitorid == "7.12345678901E+18" and rows[4].city is None
    assert parsed.quarantine.count() == 0


def test_bad_lines_are_quarantined_with_reasons(spark):
    texts = [
        "",
        _line() + ",extra",
        ",".join(_line().split(",")[:20]),
        _line(time="1200ms"),
        _line(date="2017-01-05"),
        _line(date="20171301"),
        _line(pageTitle='"unterminated'),
        _line(),
        _line(),
    ]
    parsed = parse_export_lines(_lines(spark, texts))
    reasons = {r.line_no: r.reason for r in parsed.quarantine.collect()}
    assert sorted(reasons) == [2, 3, 4, 5, 6, 7, 8]
    assert reasons[2] == "blank line"
    assert "found 33" in reasons[3] and "found 20" in reasons[4]
    assert reasons[5].startswith("time ") and reasons[6].startswith("date ")
    assert reasons[7].startswith("date ")
    # Equal good lines at different places give separate rows.
    assert sorted(r.line_no for r in parsed.rows.collect()) == [9, 10]


def test_strict_mode_fails_on_a_bad_line(spark):
    lines = _lines(spark, [_line(), _line(pageviews="many")])
    with pytest.raises(PySparkException, match="bad export line f.csv:3"):
        parse_export_lines_strict(lines).collect()
    assert parse_export_lines_strict(_lines(spark, [_line()])).count() == 1


def _csv_field(value) -> str:
    if value is None:
        return ""
    if hasattr(value, "strftime"):
        return value.strftime("%Y%m%d")
    text = str(value)
    if "," in text or '"' in text:
        return '"' + text.replace('"', '""') + '"'
    return text


def test_exact_round_trip_of_the_hit_table(spark, small_dir):
    """Every hit written as an export line parses back to the same row."""
    import decimal

    hits = spark.read.parquet(f"{small_dir}/all_sessions.parquet")
    rows = hits.collect()
    texts = []
    for r in rows:
        values = [int(v) if isinstance(v, decimal.Decimal) else v for v in r]
        texts.append(",".join(_csv_field(v) for v in values))
    # Rows whose text fields are empty strings cannot survive: empty means NULL.
    parsed = parse_export_lines(_lines(spark, texts))
    assert parsed.quarantine.count() == 0
    back = parsed.rows.drop("file_name", "line_no").collect()
    norm = lambda r: tuple(None if v == "" else v for v in r)
    assert sorted(map(norm, back), key=str) == sorted(map(norm, rows), key=str)


def test_csv_export_files_load_with_schema_and_fail_fast(spark, scratch):
    from clickmart.sources.exports import read_csv_export

    good = os.path.join(scratch, "good")
    bad = os.path.join(scratch, "bad")
    os.makedirs(good)
    os.makedirs(bad)
    with open(os.path.join(good, "hits.csv"), "w", encoding="utf-8") as f:
        f.write(EXPORT_HEADER + "\n")
        f.write(_line(pageTitle='"Sale, ""new"" items"') + "\n")
        f.write(_line(fullVisitorId="0000123", city="") + "\n")
    with open(os.path.join(bad, "hits.csv"), "w", encoding="utf-8") as f:
        f.write(EXPORT_HEADER + "\n")
        f.write(_line(time="1200ms") + "\n")
    rows = read_csv_export(spark, good).collect()
    assert [r.pagetitle for r in rows] == ['Sale, "new" items', "Shop"]
    assert rows[1].fullvisitorid == "0000123" and rows[1].city is None
    assert str(rows[0].date) == "2017-01-05" and rows[0].time == 0
    with pytest.raises(Exception):
        read_csv_export(spark, bad).collect()
    assert read_csv_export(spark, bad, strict=False).first().time is None
