"""The command-line jobs, started as a user would and repeated over the same paths."""

from __future__ import annotations

import pytest

from bidscope.plans import jobs
from bidscope.plans import ingest, places, profiling, reports
from bidscope.sources.geo_responses import business_areas_extract
from conftest import rows_of
from helpers import log_rows

DAY = "2026-03-03"


@pytest.fixture
def run(spark, monkeypatch):
    """Runs a command in the tests' session."""
    monkeypatch.setattr(jobs, "build_session", lambda name: spark)
    return lambda *args: jobs.main([str(a) for a in args])


def test_ingest_writes_the_log_and_the_rejects(spark, run, sf0001, tmp_path):
    run("ingest", sf0001, tmp_path / "log")
    assert rows_of(spark.read.parquet(str(tmp_path / "log"))) == rows_of(ingest.log_typed(spark, sf0001))
    assert rows_of(spark.read.parquet(str(tmp_path / "log_rejects"))) == rows_of(ingest.log_rejects(spark, sf0001))
    with pytest.raises(Exception, match="already exists"):
        run("ingest", sf0001, tmp_path / "log")


def test_report_replaces_its_output(spark, run, sf0001, tmp_path):
    for _ in range(2):
        run("report", sf0001, tmp_path / "report", "region_funnel")
    assert rows_of(spark.read.parquet(str(tmp_path / "report"))) == rows_of(reports.region_funnel(spark, sf0001))


def test_profiles_of_a_day_are_stored_once(spark, run, sf0001, tmp_path):
    for _ in range(2):
        run("profiles", sf0001, tmp_path / "store", DAY)
    stored = spark.read.parquet(str(tmp_path / "store"))
    assert stored.count() == profiling.session_profiles(spark, sf0001).select("key").distinct().count()


def test_identity_stores_profiles_and_shows_some(spark, run, sf0001, tmp_path, capsys):
    for day in (DAY, "2026-03-04", DAY):
        run("identity", sf0001, tmp_path / "users", day)
    counts = {str(r.day): r["count"] for r in spark.read.parquet(str(tmp_path / "users")).groupBy("day").count().collect()}
    assert len(counts) == 2 and len(set(counts.values())) == 1
    assert "user" in capsys.readouterr().out


def test_geocache_resolves_each_cell_once(spark, run, tmp_path, capsys):
    data, cache = tmp_path / "data", tmp_path / "cache"
    answer = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"N"}]}}}'
    log_rows(spark, [{"requestdate": f"{DAY} 10:00:00", "long": "116.310003", "lat": "39.991957"},
                     {"requestdate": f"{DAY} 11:00:00", "long": "73", "lat": "3"}]).write.parquet(f"{data}/bid_log.parquet")
    spark.createDataFrame([("z1850n2hb", None)], "geohash string, areas array<string>").write.parquet(f"{data}/geo_cache.parquet")
    answers = spark.createDataFrame([("wx4ew8q65", answer)], "geohash string, body string")
    answers.write.parquet(f"{data}/geo_responses.parquet")
    report = lambda: [c.strip() for c in capsys.readouterr().out.splitlines()[3].strip("|").split("|")]
    run("geocache", data, cache, DAY)
    assert report() == [DAY, "2", "0", "1", "1"]
    run("geocache", data, cache, DAY)
    assert report() == [DAY, "2", "1", "0", "1"]
    # The open cell is asked again once it has an answer.
    late = spark.createDataFrame([("t8ecj4hur", answer)], "geohash string, body string")
    log = spark.read.parquet(f"{data}/bid_log.parquet")
    assert places.run_days(spark, log, str(cache), business_areas_extract(late)).first()[1:] == (2, 1, 1, 0)
    assert spark.read.parquet(str(cache)).count() == 2
