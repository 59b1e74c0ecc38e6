"""Tag families on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidscope.operators.profiles import session_profiles
from bidscope.operators.tags import Lookups, app_name_backfill, keyword_tokens, stopword_filter, tag_stream
from helpers import log_rows


def _lookups(spark):
    return Lookups(
        app_dict=spark.createDataFrame([("a1", "Reader")], "appid string, appname string"),
        stop_words=spark.createDataFrame([("free",)], "word string"),
        geo_cache=spark.createDataFrame([("wx4ew8q65", ["North", "Lake"])], "geohash string, areas array<string>"),
    )


def _tags(spark, row, family):
    df = log_rows(spark, [{"sessionid": "s", **row}])
    return sorted(r.tag for r in tag_stream(df, _lookups(spark), families=[family]).collect())


def test_slot(spark):
    assert _tags(spark, {"adspacetype": 3, "adspacetypename": "banner"}, "slot") == ["LC03", "LNbanner"]
    assert _tags(spark, {"adspacetype": 123, "adspacetypename": " "}, "slot") == ["LC123"]
    assert _tags(spark, {"adspacetype": 0, "adspacetypename": "banner"}, "slot") == ["LNbanner"]


def test_app_fallback(spark):
    assert _tags(spark, {"appid": "a1", "appname": ""}, "app") == ["APPReader"]
    assert _tags(spark, {"appid": "a1", "appname": "Own"}, "app") == ["APPOwn"]
    assert _tags(spark, {"appid": "zz", "appname": "　"}, "app") == []


def test_channel_and_device(spark):
    assert _tags(spark, {"adplatformproviderid": 7}, "channel") == ["CN7"]
    assert _tags(spark, {"client": 1, "networkmannerid": 9, "ispid": 9}, "device") == sorted(
        ["Andiord D00010001", "其他 D00020005", "其他"])


def test_keywords(spark):
    assert _tags(spark, {"keywords": "news|sport|tv"}, "keywords") == ["news", "sport"]
    assert _tags(spark, {"keywords": "abc|def"}, "keywords") == ["abc", "def"]
    assert _tags(spark, {"keywords": "free|movies"}, "keywords") == ["movies"]
    assert _tags(spark, {"keywords": "电视剧|abc|abc|"}, "keywords") == ["abc", "abc", "电视剧"]


def test_region(spark):
    assert _tags(spark, {"rtbprovince": "P", "rtbcity": "C"}, "region") == ["ZCC", "ZPP"]
    assert _tags(spark, {"rtbprovince": " ", "rtbcity": "C"}, "region") == ["ZCC"]


def test_business_area(spark):
    row = {"long": "116.310003", "lat": "39.991957"}
    assert _tags(spark, row, "business_area") == ["Lake", "North"]
    assert _tags(spark, {"long": "abc", "lat": "39.99"}, "business_area") == []


def test_session_profiles_need_an_id(spark):
    rows = [{"sessionid": "s", "imei": "i1", "adplatformproviderid": 7},
            {"sessionid": "s", "imei": "i1", "adplatformproviderid": 7},
            {"sessionid": "t", "imei": " ", "adplatformproviderid": 7}]
    prof = session_profiles(log_rows(spark, rows), _lookups(spark))
    got = {(r.key, r.tag): r.weight for r in prof.collect()}
    assert got[("s", "CN7")] == 2
    assert not any(k == "t" for k, _ in got)


def test_custom_family(spark):
    from pyspark.sql import functions as F

    def family(log):
        return F.array(F.struct(F.concat(F.lit("X"), F.col("device")).alias("tag"), F.lit(3).cast("long").alias("weight")))

    rows = [{"sessionid": "s", "imei": "i1", "device": "d1"}]
    prof = session_profiles(log_rows(spark, rows), _lookups(spark), custom=[family])
    got = {r.tag: r.weight for r in prof.collect()}
    assert got["Xd1"] == 3


def test_backfill(spark):
    rows = [{"sessionid": "s", "appid": "a1", "appname": ""}, {"sessionid": "t", "appid": "b", "appname": " "},
            {"sessionid": "u", "appid": "a1", "appname": " Own "}]
    out = {r.sessionid: r.appname for r in app_name_backfill(log_rows(spark, rows), _lookups(spark).app_dict).collect()}
    assert out == {"s": "Reader", "t": "", "u": " Own "}


def test_stopword_filter_exact_match(spark):
    log = log_rows(spark, [{"sessionid": "s1", "keywords": "free|Free| free|a||music|free|"},
                           {"sessionid": "s2", "keywords": ""}, {"sessionid": "s3", "keywords": "|||"}])
    tokens = log.select("sessionid", F.explode(keyword_tokens()).alias("keyword"))
    stops = spark.createDataFrame([("free",), ("free",), ("a",)], "word string")
    got = stopword_filter(tokens, stops, "keyword")
    assert got.columns == ["sessionid", "keyword"]
    # Only exact matches go: case and leading spaces keep a token; empty tokens never appear.
    assert sorted(tuple(r) for r in got.collect()) == [("s1", " free"), ("s1", "Free"), ("s1", "music")]
