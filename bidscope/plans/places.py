"""Geo and point-of-interest jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import geo as G
from bidscope.operators import poi as P
from bidscope.plans import common
from bidscope.plans.sql_parts import IN_BOX_SQL, LAT_SQL, LON_SQL, cells_sql
from bidscope.schema import GEO_CACHE_SCHEMA
from bidscope.session import fresh_path
from bidscope.sinks.files import path_exists, read_latest, staged, write_version
from bidscope.sources import geo_responses as GR
from bidscope.sources.tables import read_table


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_responses", ["geohash", "body"])


def _located_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.log(spark, data_dir, ["sessionid", "uuid", "long", "lat"])


def geo_bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.geo_bbox_filter(_located_log(spark, data_dir))


def geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.geo_cells(_located_log(spark, data_dir))


def geo_cache_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.geo_cache_lookup(_located_log(spark, data_dir), common.geo_cache(spark, data_dir))


def geo_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.geo_response_scan(_responses(spark, data_dir))


def business_areas_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.business_areas_extract(_responses(spark, data_dir))


def refresh_cache(spark: SparkSession, log: DataFrame, cache: DataFrame, responses: DataFrame,
                  cache_path: str, version: int) -> DataFrame:
    """Resolve the log's missing cells and store the refreshed cache as a new version."""
    refreshed = G.geo_cache_refresh(log, cache, GR.business_areas_extract(responses))
    write_version(refreshed, cache_path, version)
    return read_latest(spark, cache_path, GEO_CACHE_SCHEMA)


def geo_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's cache refreshed from its stored answers, written as version 1 of a new cache table."""
    path = fresh_path(spark, "geo-cache")
    return refresh_cache(spark, common.log(spark, data_dir, ["long", "lat"]), common.geo_cache(spark, data_dir),
                         _responses(spark, data_dir), path, 1)


def start_cache(spark: SparkSession, cache: DataFrame, cache_path: str) -> None:
    """Make a lasting cache of the usable rows of ``cache``, unless there is one already."""
    if not path_exists(spark, cache_path):
        cache.where("areas IS NOT NULL").select("geohash", "areas").write.parquet(cache_path)


def run_geo_cache(spark: SparkSession, cells: DataFrame, cache_path: str, areas_by_answer: DataFrame) -> tuple[int, int, int]:
    """One run over the distinct ``cells``: how many were cached, resolved now, and left open.

    Resolved cells are added to the lasting cache, so a repeated or resumed run
    finds them there and resolves only what is still missing.
    """
    cache = spark.read.schema(GEO_CACHE_SCHEMA).parquet(cache_path)
    looked_up = staged(G.resolve_cells(cells, cache, areas_by_answer), "looked-up-cells")
    resolved = looked_up.where("areas IS NOT NULL").select("geohash", "areas")
    resolved.write.mode("append").parquet(cache_path)
    return tuple(looked_up.select(F.count_if("cached"), F.count("areas"), F.count_if(~F.col("cached") & F.col("areas").isNull())).first())


def run_days(spark: SparkSession, log: DataFrame, cache_path: str, areas_by_answer: DataFrame) -> DataFrame:
    """A run for each day of the log, in order: (day, cells, cached, resolved, unresolved).

    The log is read once, for the distinct cells of every day.
    """
    dated = G.with_coordinates(log.select("requestdate", "long", "lat"))
    cells = staged(dated.select(F.substring("requestdate", 1, 10).alias("day"), G.cell().alias("geohash")).distinct(), "day-cells")
    reports = []
    for (day,) in cells.select("day").distinct().orderBy("day").collect():
        of_day = cells.where((F.col("day") == day) & F.col("geohash").isNotNull()).select("geohash")
        counts = run_geo_cache(spark, of_day, cache_path, areas_by_answer)
        reports.append((day, sum(counts), *counts))
    return spark.createDataFrame(reports, "day string, cells long, cached long, resolved long, unresolved long")


def geo_cache_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily geo-cache job over every day of the log, from the folder's cache on."""
    path = fresh_path(spark, "lasting-geo-cache")
    start_cache(spark, common.geo_cache(spark, data_dir), path)
    answers = staged(GR.business_areas_extract(_responses(spark, data_dir)), "areas")
    return run_days(spark, common.log(spark, data_dir, ["requestdate", "long", "lat"]), path, answers)


def poi_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.poi_explode(_responses(spark, data_dir))


def poi_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.poi_by_id(poi_explode(spark, data_dir))


def poi_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.poi_area_counts(poi_explode(spark, data_dir))


def poi_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.poi_type_counts(poi_explode(spark, data_dir))


GEO_BBOX_FILTER_SQL = (
    f"SELECT sessionid, uuid, long, lat, {LON_SQL} AS lon_value, {LAT_SQL} AS lat_value FROM bid_log WHERE {IN_BOX_SQL}"
)

GEO_CELLS_SQL = cells_sql("bid_log", "sessionid, uuid, long, lat")

GEO_CACHE_LOOKUP_SQL = (
    f"SELECT c.sessionid, c.uuid, c.geohash, g.areas FROM ({GEO_CELLS_SQL}) c LEFT JOIN geo_cache g ON c.geohash = g.geohash"
)


# Usable answers: a JSON object with status 1 (number or text) and an object result.
_PARSES_SQL = "json_valid(body) AND json_type(body) = 'OBJECT'"
_USABLE_SQL = (
    f"{_PARSES_SQL} AND json_extract_string(body, '$.status') = '1' "
    "AND json_type(body, '$.regeocode') = 'OBJECT'"
)

GEO_RESPONSE_SCAN_SQL = f"SELECT geohash, body FROM geo_responses WHERE {_USABLE_SQL}"

BUSINESS_AREAS_EXTRACT_SQL = (
    "SELECT geohash, list_filter(list_transform(items, lambda x: CASE WHEN json_type(x) = 'OBJECT' "
    "THEN json_extract_string(x, '$.name') END), lambda n: n IS NOT NULL) AS areas FROM ("
    "  SELECT geohash, json_extract(body, '$.regeocode.addressComponent.businessAreas[*]') AS items"
    f"  FROM geo_responses WHERE {_PARSES_SQL} AND json_extract_string(body, '$.status') <> '0'"
    "  AND json_type(body, '$.regeocode.addressComponent.businessAreas') = 'ARRAY')"
)

POI_EXPLODE_SQL = (
    "SELECT geohash, json_extract_string(poi, '$.id') AS id, "
    "CASE WHEN json_type(poi, '$.businessarea') = 'ARRAY' THEN NULL "
    "ELSE json_extract_string(poi, '$.businessarea') END AS businessarea, "
    "json_extract_string(poi, '$.type') AS type FROM ("
    f"  SELECT geohash, unnest(json_extract(body, '$.regeocode.pois[*]')) AS poi FROM geo_responses WHERE {_USABLE_SQL})"
)

POI_AREA_COUNTS_SQL = f"SELECT businessarea, COUNT(*) AS ct FROM ({POI_EXPLODE_SQL}) GROUP BY businessarea"

POI_TYPE_COUNTS_SQL = (
    "SELECT type, COUNT(*) AS ct FROM ("
    f"  SELECT unnest(string_split(regexp_replace(type, ';+$', ''), ';')) AS type FROM ({POI_EXPLODE_SQL})"
    "  WHERE type IS NOT NULL AND regexp_replace(type, ';+$', '') <> '') GROUP BY type"
)

POI_BY_ID_SQL = f"SELECT id, list_sort(list(businessarea), 'ASC', 'NULLS FIRST') AS areas FROM ({POI_EXPLODE_SQL}) GROUP BY id"

GEO_CACHE_REFRESH_SQL = (
    f"WITH needed AS (SELECT DISTINCT geohash FROM ({cells_sql('bid_log', 'sessionid')})), "
    "missing AS (SELECT geohash FROM needed WHERE geohash NOT IN "
    "  (SELECT geohash FROM geo_cache WHERE areas IS NOT NULL)), "
    f"answers AS (SELECT geohash, min(areas) AS areas FROM ({BUSINESS_AREAS_EXTRACT_SQL}) GROUP BY geohash), "
    "resolved AS (SELECT m.geohash, a.areas FROM missing m JOIN answers a ON m.geohash = a.geohash) "
    "SELECT geohash, areas FROM geo_cache WHERE geohash NOT IN (SELECT geohash FROM resolved) "
    "UNION ALL SELECT geohash, areas FROM resolved"
)

# A cell with an answer is resolved on the first day that asks for it and cached from then on.
GEO_CACHE_RUNS_SQL = (
    "WITH days AS (SELECT DISTINCT substr(requestdate, 1, 10) AS day FROM bid_log),"
    f" asked AS (SELECT DISTINCT substr(requestdate, 1, 10) AS day, geohash FROM ({cells_sql('bid_log', 'requestdate')})),"
    f" answered AS (SELECT DISTINCT geohash FROM ({BUSINESS_AREAS_EXTRACT_SQL})),"
    " known AS (SELECT DISTINCT geohash FROM geo_cache WHERE areas IS NOT NULL),"
    " judged AS (SELECT day, geohash, geohash IN (SELECT geohash FROM known) AS stored,"
    "  geohash IN (SELECT geohash FROM answered) AS usable, min(day) OVER (PARTITION BY geohash) AS first_day FROM asked)"
    " SELECT d.day, count(geohash) AS cells, count(*) FILTER (stored OR usable AND first_day < d.day) AS cached,"
    " count(*) FILTER (NOT stored AND usable AND first_day = d.day) AS resolved,"
    " count(*) FILTER (NOT stored AND NOT usable) AS unresolved FROM days d LEFT JOIN judged j ON d.day = j.day GROUP BY d.day"
)
