"""Geohash cells, geocode answers, points of interest and the cache refresh."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bidscope.functions.geohash import GEOHASH_ALPHABET, geohash
from bidscope.operators import geo as G
from bidscope.operators import poi as P
from bidscope.sources import geo_responses as GR
from helpers import log_rows


def bisect_geohash(lon: float, lat: float, precision: int = 9) -> str:
    """Textbook geohash by interval halving, longitude first."""
    lo = [-180.0, 180.0]
    la = [-90.0, 90.0]
    bits, even, out, ch = 0, True, [], 0
    while len(out) < precision:
        rng, v = (lo, lon) if even else (la, lat)
        mid = (rng[0] + rng[1]) / 2
        ch <<= 1
        if v >= mid:
            ch |= 1
            rng[0] = mid
        else:
            rng[1] = mid
        even = not even
        bits += 1
        if bits == 5:
            out.append(GEOHASH_ALPHABET[ch])
            bits, ch = 0, 0
    return "".join(out)


def test_known_cells(spark):
    pts = [(116.310003, 39.991957, "wx4ew8q65"), (73.0, 3.0, "t8ecj4hur"), (135.0, 54.0, "z1850n2hb")]
    df = spark.createDataFrame([(a, b) for a, b, _ in pts], "lon double, lat double")
    got = [r.g for r in df.select(geohash(F.col("lon"), F.col("lat")).alias("g")).collect()]
    assert got == [c for _, _, c in pts]


def test_geohash_matches_bisection(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(73, 135), rnd.uniform(3, 54)) for _ in range(3000)]
    pts += [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(1000)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    for precision in (9, 6, 5, 12):
        got = df.select("lon", "lat", geohash(F.col("lon"), F.col("lat"), precision).alias("g")).collect()
        bad = [(r.lon, r.lat) for r in got if r.g != bisect_geohash(r.lon, r.lat, precision)]
        assert not bad, (precision, bad[:3])


def test_located_rows(spark):
    rows = [{"sessionid": "a", "long": "116.310003", "lat": "39.991957"},
            {"sessionid": "b", "long": " 116.310003", "lat": "39.9919570"},
            {"sessionid": "c", "long": "", "lat": "39"},
            {"sessionid": "d", "long": "200", "lat": "39"},
            {"sessionid": "e", "long": "73", "lat": "3"}]
    cells = {r.sessionid: r.geohash for r in G.geo_cells(log_rows(spark, rows), keep=["sessionid"]).collect()}
    assert cells == {"a": "wx4ew8q65", "b": "wx4ew8q65", "e": "t8ecj4hur"}


# Made-up reverse-geocode answers covering the shapes the parser must accept or skip.
ANSWERS = [
    ("c1", '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"North"},{"name":"Lake"}]},'
           '"pois":[{"id":"p1","businessarea":"North","type":"food;cafe"},{"id":"p2","businessarea":[],"type":"food;food"}]}}'),
    ("c2", '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[[]]},'
           '"pois":[{"id":"p1","businessarea":"North","type":"shop;"}]}}'),
    ("c3", '{"status":"0"}'),
    ("c4", '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A,B"}, [], {"x":1}]}'),
    ("c5", '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A,B"}, [], {"x":1}]}}}'),
]


def _answers(spark):
    return spark.createDataFrame(ANSWERS, "geohash string, body string")


def test_business_areas(spark):
    got = sorted((r.geohash, r.areas) for r in GR.business_areas_extract(_answers(spark)).collect())
    assert got == [("c1", ["North", "Lake"]), ("c2", []), ("c5", ["A,B"])]


def test_text_after_the_answer_and_values_of_other_types(spark):
    # Made-up answers: whole ones followed by more text, and names, types and areas that are no texts.
    good = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":5},{"name":[]},{"name":{"a":1}},{"name":"5"}]},' \
           '"pois":[{"id":"p","type":5,"businessarea":{"a":1}},{"id":"q","type":{"a":1},"businessarea":"5"},{"id":"r","type":null}]}}'
    bodies = [good, good + " \n", good + " xyz", good + good, good + "," + good, good + "]", "[" + good + "]", good + ",0", "", None]
    answers = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "geohash string, body string")
    assert sorted(r.geohash for r in GR.geo_response_scan(answers).collect()) == ["0", "1"]
    assert [r.areas for r in GR.business_areas_extract(answers).collect()] == [["5"]] * 2
    pois = GR.poi_explode(answers.where("geohash = '0'")).collect()
    assert [(r.id, r.type, r.businessarea) for r in pois] == [("p", None, None), ("q", None, "5"), ("r", None, None)]


def test_response_scan(spark):
    assert sorted(r.geohash for r in GR.geo_response_scan(_answers(spark)).collect()) == ["c1", "c2", "c5"]


def test_pois(spark):
    pois = GR.poi_explode(_answers(spark))
    assert sorted((r.id, r.businessarea) for r in pois.collect()) == [("p1", "North"), ("p1", "North"), ("p2", None)]
    by_id = {r.id: r.areas for r in P.poi_by_id(pois).collect()}
    assert by_id == {"p1": ["North", "North"], "p2": [None]}
    areas = {r.businessarea: r.ct for r in P.poi_area_counts(pois).collect()}
    assert areas == {"North": 2, None: 1}
    types = {r.type: r.ct for r in P.poi_type_counts(pois).collect()}
    assert types == {"food": 3, "cafe": 1, "shop": 1}


def test_cache_refresh_is_stable(spark):
    rows = [{"long": "116.310003", "lat": "39.991957"}, {"long": "73", "lat": "3"}, {"long": "135", "lat": "54"}]
    log = log_rows(spark, rows)
    cache = spark.createDataFrame([("z1850n2hb", None), ("other", ["X"])], "geohash string, areas array<string>")
    answers = spark.createDataFrame(
        [("wx4ew8q65", '{"status":"0"}'),
         ("wx4ew8q65", '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"N"}]}}}'),
         ("z1850n2hb", '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[]}}}')],
        "geohash string, body string")
    areas = GR.business_areas_extract(answers)
    first = G.geo_cache_refresh(log, cache, areas)
    got = {r.geohash: r.areas for r in first.collect()}
    # t8ecj4hur has no answer, so it stays missing and is retried next time.
    assert got == {"wx4ew8q65": ["N"], "z1850n2hb": [], "other": ["X"]}
    again = {r.geohash: r.areas for r in G.geo_cache_refresh(log, first, areas).collect()}
    assert again == got
