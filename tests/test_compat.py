"""The compat switches reproduce the legacy values on hand-made rows."""

from __future__ import annotations

from bidscope.functions.ids import has_device_id, primary_user_id
from bidscope.operators import reports as R
from bidscope.operators.tags import Lookups, tag_stream
from bidscope.sources.geo_responses import poi_explode
from bidscope.sources.log_text import log_scan
from helpers import log_rows


def _lookups(spark):
    return Lookups(app_dict=spark.createDataFrame([("a1", "Reader")], "appid string, appname string"),
                   stop_words=spark.createDataFrame([("free",)], "word string"))


def _tags(spark, row, family):
    df = log_rows(spark, [{"sessionid": "s", **row}])
    return sorted(r.tag for r in tag_stream(df, _lookups(spark), families=[family], compat=True).collect())


def test_tag_compat(spark):
    assert _tags(spark, {"appid": "a1", "appname": ""}, "app") == ["APP"]
    assert _tags(spark, {"adplatformproviderid": 7}, "channel") == ["CN7", "CN7"]
    assert _tags(spark, {"keywords": "news|sport|tv"}, "keywords") == ["news"]
    assert _tags(spark, {"keywords": "abc|def"}, "keywords") == ["abc", "abc|def"]
    assert _tags(spark, {"keywords": "free|movies"}, "keywords") == []
    assert _tags(spark, {"keywords": "电视剧"}, "keywords") == ["电视剧"]
    assert _tags(spark, {"rtbprovince": "P", "rtbcity": "C"}, "region") == ["ZCP", "ZPP"]
    assert _tags(spark, {"rtbprovince": "", "rtbcity": "C"}, "region") == []


def test_id_compat(spark):
    rows = [{"sessionid": "a", "mac": "m1"}, {"sessionid": "b", "idfa": "f1"}, {"sessionid": "c", "imei": " "}]
    df = log_rows(spark, rows).select("sessionid", primary_user_id(compat=True).alias("u"),
                                      has_device_id(compat=True).alias("h"))
    got = {r.sessionid: (r.u, r.h) for r in df.collect()}
    assert got == {"a": ("IM:", True), "b": ("IM:f1", True), "c": (None, True)}


def test_raw_line_compat(spark):
    lines = spark.createDataFrame([("," * 84,), ("x" + "," * 84,)], "value string")
    assert log_scan(lines).count() == 2
    assert log_scan(lines, compat=True).count() == 1


def test_report_compat(spark):
    rows = [{"client": c, "devicetype": c, "requestmode": 1, "processnode": 1} for c in (1, 2, 3, 4, 5)]
    log = log_rows(spark, rows)
    os_rows = sorted((r.os, r.raw_requests) for r in R.os_funnel(log, compat=True).collect())
    assert os_rows == [("android", 1), ("ios", 1), ("wp", 1), ("wp", 1), ("wp", 1)]
    dev_rows = sorted((r.device_type, r.raw_requests) for r in R.device_type_funnel(log, compat=True).collect())
    assert dev_rows == [("其他", 1), ("其他", 1), ("其他", 1), ("平板", 1), ("手机", 1)]
    assert sorted((r.os, r.raw_requests) for r in R.os_funnel(log).collect()) == \
        [("android", 1), ("ios", 1), ("wp", 1), ("其他", 2)]


def test_poi_compat(spark):
    # Made-up answer with an empty-list business area.
    body = '{"status":"1","regeocode":{"pois":[{"id":"p2","businessarea":[],"type":"food"}]}}'
    df = spark.createDataFrame([("c", body)], "geohash string, body string")
    assert [r.businessarea for r in poi_explode(df, compat=True).collect()] == ["[]"]
    assert [r.businessarea for r in poi_explode(df).collect()] == [None]


def test_media_compat_repeats_listed_ids(spark):
    log = log_rows(spark, [{"appid": "a1", "requestmode": 1, "processnode": 1}])
    lines = spark.createDataFrame([("a1", "Reader"), ("a1", "Reader Pro")], "appid string, appname string")
    out = sorted((r.appname, r.raw_requests) for r in R.media_funnel(log, lines).collect())
    assert out == [("Reader", 1), ("Reader Pro", 1)]
