"""Streams over a message table of several part files, and parser rules at the edges."""

from __future__ import annotations

import os

import pytest

from bidscope.functions.text import split_drop_trailing
from bidscope.plans import streams
from bidscope.sources.geo_responses import geo_response_scan, poi_explode
from conftest import rows_of

JOBS = ["stream_values", "stream_ingest", "stream_region_funnel", "stream_offset_ledger", "stream_resume"]


@pytest.fixture(scope="module")
def parted(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("parted")
    spark.read.parquet(f"{sf0001}/ad_messages.parquet").repartition(3).write.parquet(str(folder / "ad_messages.parquet"))
    os.symlink(f"{sf0001}/offset_ledger.parquet", folder / "offset_ledger.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS)
def test_part_files_give_the_same_rows(spark, sf0001, parted, job):
    run = getattr(streams, job)
    want = rows_of(run(spark, sf0001))
    assert want and rows_of(run(spark, parted)) == want


def test_line_end_after_the_last_separator_is_a_field(spark):
    row = spark.createDataFrame([("a\tb\t\r\n",), ("a\t\t",)], "v string").select(split_drop_trailing("v", "\t")).collect()
    assert [r[0] for r in row] == [["a", "b", "\r\n"], ["a"]]


def test_geocode_answers_with_odd_json(spark):
    # Made-up answers: single quotes, and a type written as a list.
    body = '{"status":"1","regeocode":{"pois":[{"id":"p","type":[],"businessarea":[]}]}}'
    frame = spark.createDataFrame([("g1", body), ("g2", body.replace('"', "'"))], "geohash string, body string")
    assert [r.geohash for r in geo_response_scan(frame).collect()] == ["g1"]
    assert [tuple(r) for r in poi_explode(frame).collect()] == [("g1", "p", None, None)]
