"""Raw lines, lenient number parsing, blank tests, dictionary and stop-word parsing."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from bidscope.functions.text import not_blank, parse_double, parse_int, split_drop_trailing
from bidscope.schema import LOG_FIELDS
from bidscope.sources.log_text import ingest_audit, lines_to_log, log_rejects, log_scan
from bidscope.sources.lookups import app_dict_scan, app_dict_unique, stopwords_scan


def test_int_parsing(spark):
    cases = {"+5": 5, "007": 7, " 1": 0, "1.0": 0, "2147483648": 0, "abc": 0, "": 0, "-12": -12, "1e3": 0,
             "1\r": 0, "1\n": 0}
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_int("s").alias("v"))
    assert {r.s: r.v for r in df.collect()} == cases


def test_double_parsing(spark):
    cases = {"1e3": 1000.0, "1d": 1.0, "abc": 0.0, "inf": 0.0, " 2.5 ": 2.5, ".5": 0.5, "1.": 1.0,
             "+1.5f": 1.5, "Infinity": math.inf, "-Infinity": -math.inf, "": 0.0, "true": 0.0, "nan": 0.0,
             "2.5\r": 2.5}
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_double("s").alias("v"))
    got = {r.s: r.v for r in df.collect()}
    assert got == cases
    nan = spark.createDataFrame([("NaN",)], "s string").select(parse_double("s").alias("v")).first().v
    assert math.isnan(nan)


def test_blank(spark):
    # Made-up values covering the kinds of white space.
    cases = {"": False, " ": False, "　": False, "\t 　": False, "a": True, " a ": True,
             " ": False, "x　": True}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string").select("s", not_blank("s").alias("v"))
    got = {r.s: r.v for r in df.collect()}
    assert got.pop(None) is False
    assert got == cases


def test_split_drop_trailing(spark):
    cases = {"a;b": ["a", "b"], "a;;b": ["a", "", "b"], "a;": ["a"], ";;": [], "": [], "shop;": ["shop"]}
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", split_drop_trailing("s", ";").alias("v"))
    assert {r.s: r.v for r in df.collect()} == cases


def test_raw_lines(spark):
    fields = [""] * 85
    fields[0], fields[8], fields[41], fields[24] = "s1", "2", "1e3", "P"
    good = ",".join(fields)
    lines = [good, good + ",extra", "a,b", "", "," * 84, "," * 83, good.replace("P", '"P,Q"')]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    scanned = log_scan(df)
    assert sorted(r.n_fields for r in scanned.collect()) == [85, 85, 86, 86]
    rejected = sorted((r.value, r.n_fields) for r in log_rejects(df).collect())
    assert rejected == sorted([("a,b", 2), ("", 1), ("," * 83, 84)])
    typed = lines_to_log(df).where(F.col("sessionid") == "s1").collect()
    assert len(typed) == 3
    assert {r.requestmode for r in typed} == {2}
    # Quotes are not special: the comma inside "P,Q" shifts every later field by one.
    shifted = [r for r in typed if r.provincename == '"P']
    assert len(shifted) == 1 and shifted[0].cityname == 'Q"' and shifted[0].winprice == 0.0
    assert sorted(r.winprice for r in typed if r.provincename == "P") == [1000.0, 1000.0]


def test_app_dictionary(spark):
    t = "\t"
    lines = [
        (1, t.join(["1", "Reader", "x", "u", "a1"])),
        (2, t.join(["2", "Four", "x", "u"])),
        (3, t.join(["3", "EmptyId", "x", "u", ""])),
        (4, t.join(["4", "Later", "x", "u", "a1", "extra"])),
        (5, t.join(["5", "Reader", "x", "u", "a2"])),
        (6, ""),
    ]
    df = spark.createDataFrame(lines, "line_no long, value string")
    scanned = sorted(tuple(r) for r in app_dict_scan(df).collect())
    assert scanned == [(1, "a1", "Reader"), (4, "a1", "Later"), (5, "a2", "Reader")]
    unique = sorted(tuple(r) for r in app_dict_unique(df).collect())
    assert unique == [("a1", "Later"), ("a2", "Reader")]
    assert app_dict_scan(df, min_fields=6).count() == 1


def test_stop_words_verbatim(spark):
    df = spark.createDataFrame([("free",), ("Free",), ("free ",), ("free",), ("",)], "word string")
    assert sorted(r.word for r in stopwords_scan(df).collect()) == ["", "Free", "free", "free "]


def test_audit_counts_what_typing_turns_into_zero(spark):
    place = {name: i for i, (name, _) in enumerate(LOG_FIELDS)}
    row = lambda **values: ",".join(str({place[k]: v for k, v in values.items()}.get(i, "0")) for i in range(85))
    lines = [row(adspacetype=" 1", winprice=" 1", sessionid="　"), row(adspacetype="", winprice="inf", sessionid="x"),
             row(adspacetype="1.0", winprice="-0.0"), row(adspacetype="1.0", winprice="1d") + ",more", "too,short"]
    audit = lambda values: {r.column_name: tuple(r)[2:] for r in ingest_audit(
        spark.createDataFrame([(v,) for v in values], "value string")).orderBy("position").collect()}
    got = audit(lines)
    assert list(got) == [name for name, _ in LOG_FIELDS]
    assert got["adspacetype"] == (4, 1, 3) and got["winprice"] == (4, 0, 1) and got["sessionid"] == (4, 1, 0)
    assert set(audit(["too,short"]).values()) == {(0, 0, 0)} and len(audit([])) == 85
