"""Archives written and read back, against a plain statement of which record holds a payload."""

from __future__ import annotations

import hashlib

import pytest

from bidscope.llm.archives import parse_record, plan_records, read_archives, write_archives
from corpus_fixtures import rng


@pytest.fixture
def pages(spark, rng):
    bodies = [None, "", "x" * 999, "é" * 500, "<p>same</p>" * 100, "a\r\n\r\nb" * 400, "WARC/1.1\n" * 5000]
    rows = [(i, f"http://h/{i} ü\n", rng.choice(bodies)) for i in range(60)]
    rows += [(100 + i, None, f"<html>{rng.random()} {'words ' * (i % 50)}</html>") for i in range(300)] + [(-7, "u", bodies[4])]
    return rows


def test_round_trip(spark, pages, tmp_path):
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS n")
    write_archives(plan_records(frame.repartition(3)), str(tmp_path / "out"))
    got = {r.page_id: r for r in read_archives(spark, str(tmp_path / "out")).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        body = (html or "").encode()
        holder = max(p for p, _, h in pages if (h or "").encode() == body) if len(body) >= 1000 else page_id
        row = got[page_id]
        assert row.problem is None
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if holder == page_id else ("revisit", holder))
        assert row.payload is None if holder != page_id else bytes(row.payload) == body


def test_damaged_records_and_files(spark, pages, tmp_path):
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    write_archives(plan_records(frame).coalesce(1), str(tmp_path / "whole"))
    data = next((tmp_path / "whole").glob("part-*")).read_bytes()
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "a.warc.zst").write_bytes(data[:len(data) - 30])
    (tmp_path / "cut" / "empty.warc.zst").write_bytes(b"")
    rows = read_archives(spark, str(tmp_path / "cut")).collect()
    assert [r.problem is None for r in rows].count(False) == 1 and len(rows) > 300
    good = b"WARC/1.1\r\nWARC-Type: metadata\r\nWARC-Record-ID: <x>\r\nWARC-Date: d\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    assert parse_record(good)["problem"] is None
    for bad in (good[1:], good.replace(b"2", b"3"), good.replace(b"Content-Length", b"Length"), good[:-1],
                good.replace(b"WARC-Type", b"Type"), b""):
        assert parse_record(bad)["problem"]


def test_empty_table(spark, tmp_path):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(plan_records(frame), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
