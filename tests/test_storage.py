"""Profile store upserts, report sinks and their round trips."""

from __future__ import annotations

import types

import pytest
from pyspark.sql import functions as F

from bidscope.session import ensure_checkpoint_dir, fresh_path
from bidscope.sinks import files as S
from bidscope.sinks.profile_store import ensure_store, read_store, upsert_day
from conftest import rows_of


def _batch(spark, rows):
    return spark.createDataFrame(rows, "key string, tag string, weight long")


def test_upsert_keeps_other_keys_and_days(spark):
    store = fresh_path(spark, "test-store")
    ensure_store(spark, store)
    assert read_store(spark, store).count() == 0
    upsert_day(spark, store, _batch(spark, [("a", "t1", 1), ("b", "t2", 2)]), "d1")
    upsert_day(spark, store, _batch(spark, [("a", "t3", 5)]), "d1")
    upsert_day(spark, store, _batch(spark, [("a", "t1", 1)]), "d2")
    got = {(r.key, r.day): r.tags for r in read_store(spark, store).collect()}
    assert got == {("a", "d1"): {"t3": 5}, ("b", "d1"): {"t2": 2}, ("a", "d2"): {"t1": 1}}
    before = rows_of(read_store(spark, store))
    upsert_day(spark, store, _batch(spark, [("a", "t1", 1)]), "d2")
    assert rows_of(read_store(spark, store)) == before


def _report(spark):
    rows = [("P1", "C1", 1, 1, 1, 1, 1, 1, 1, 2.5, 1.0), ("", "C2", 3, 2, 1, 0, 0, 0, 0, 0.0, 0.0),
            ("P 3 ", "", 10, 0, 0, 0, 0, 0, 0, 1e7, 0.001)]
    cols = ("provincename string, cityname string, raw_requests long, valid_requests long, ad_requests long, "
            "bids long, wins long, impressions long, clicks long, spend double, cost double")
    return spark.createDataFrame(rows, cols)


def test_text_sink_round_trip(spark):
    path = fresh_path(spark, "test-text")
    report = _report(spark)
    S.report_text_sink(report, path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert "((P1,C1),List(1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 2.5, 1.0))" in lines
    back = {(r.provincename, r.cityname): r.values for r in S.read_report_text(spark, path).collect()}
    assert back[("P 3 ", "")] == [10.0, 0, 0, 0, 0, 0, 0, 1e7, 0.001]
    assert len(back) == 3


def test_json_sink_round_trip(spark):
    path = fresh_path(spark, "test-json")
    report = _report(spark)
    S.report_json_sink(report, path)
    back = {(r.provincename, r.cityname): r for r in S.read_report_json(spark, path, report.schema).collect()}
    assert set(back) == {("P1", "C1"), (None, "C2"), ("P 3 ", None)}
    assert back[("P 3 ", None)].spend == 1e7


def test_parquet_sink_refuses_existing_path(spark):
    import pytest

    path = fresh_path(spark, "test-parquet")
    df = spark.range(3)
    S.parquet_sink(df, path)
    with pytest.raises(Exception):
        S.parquet_sink(df, path)
    assert spark.read.parquet(path).count() == 3


def test_versioned_snapshots(spark):
    path = fresh_path(spark, "test-versions")
    schema = "k string, v long"
    S.write_version(spark.createDataFrame([("a", 1)], schema), path, 0)
    S.write_version(spark.createDataFrame([("a", 2), ("b", 1)], schema), path, 1)
    S.write_version(spark.createDataFrame([("a", 2), ("b", 1)], schema), path, 1)
    from pyspark.sql import types as T

    st = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    assert sorted(tuple(r) for r in S.read_latest(spark, path, st).collect()) == [("a", 2), ("b", 1)]


def test_report_sinks_round_trip_on_the_log(spark, sf001):
    from bidscope.plans import outputs, reports

    funnel = reports.region_funnel(spark, sf001)
    blank_as_null = funnel.select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in ("provincename", "cityname")],
        *funnel.columns[2:])
    assert rows_of(outputs.report_json_sink_job(spark, sf001)) == rows_of(blank_as_null)
    core = reports.region_funnel_core(spark, sf001)
    as_lists = core.select("provincename", "cityname", F.array(*[F.col(c).cast("double") for c in core.columns[2:]]))
    assert rows_of(outputs.report_text_sink_job(spark, sf001)) == rows_of(as_lists)


def test_cluster_session_needs_a_shared_checkpoint_folder():
    # A stand-in for a cluster session's context that has no checkpoint folder configured.
    conf = types.SimpleNamespace(get=lambda key, default=None: default)
    sc = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, getConf=lambda: conf,
                               setCheckpointDir=lambda path: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(types.SimpleNamespace(sparkContext=sc))
