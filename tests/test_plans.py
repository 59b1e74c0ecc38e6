"""Plan shape: pruned scans, pushed filters, no Python evaluation, one shuffle per funnel."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from bidscope.functions.ids import has_device_id, id_columns
from bidscope.plans import common, identity, profiling, reports


def _explain(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_funnel_is_one_pruned_scan_and_one_shuffle(spark, sf001):
    plan = _explain(reports.region_funnel(spark, sf001))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert len(schemas) == 1
    read = schemas[0]
    assert "requestmode" in read and "winprice" in read
    assert "sessionid" not in read and "keywords" not in read and read.count(":") == 9


def test_no_python_evaluation(spark, sf001):
    for df in [profiling.tag_all(spark, sf001), profiling.session_profiles(spark, sf001),
               identity.identity_edges(spark, sf001), reports.media_funnel_core(spark, sf001)]:
        plan = _explain(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_id_filter_is_pushed_to_the_scan(spark, sf001):
    df = common.log(spark, sf001, ["sessionid", *id_columns()]).where(has_device_id())
    assert re.search(r"PushedFilters: \[Or\(", _explain(df))


def test_media_report_joins_after_aggregating(spark, sf001):
    plan = _explain(reports.media_funnel(spark, sf001))
    # The dictionary meets per-app totals; the join sits above the log's aggregate.
    assert plan.index("Join") < plan.rindex("HashAggregate")


def test_components_read_the_log_once(spark, sf001):
    # The rounds start from a checkpoint of the distinct edges; the labelled vertices
    # come from that checkpoint too, so the final plan reads no Parquet at all.
    plan = _explain(identity.connected_components(spark, sf001))
    assert "Scan parquet" not in plan
    assert "ExistingRDD" in plan


def test_all_tags_come_from_one_log_scan(spark, sf001):
    custom = lambda log: F.array(F.struct(F.lit("own").alias("tag"), F.lit(2).alias("weight")))
    for df in [profiling.tag_all(spark, sf001), profiling.session_profiles(spark, sf001),
               profiling.session_profiles(spark, sf001, custom=[custom])]:
        assert len(re.findall(r"Location: \w+ ?\[[^\]]*bid_log\.parquet", _explain(df))) == 1


def test_unified_profiles_scan_the_log_once_more_than_the_components(spark, sf001):
    assert len(re.findall(r"Location: \w+ ?\[[^\]]*bid_log\.parquet", _explain(identity.unified_profiles(spark, sf001)))) == 1
