"""Locating log rows: parse coordinates, keep the country box, assign geohash cells, look up areas.

The cache of business areas per cell grows with the data, so its joins carry
no broadcast hint: the planner broadcasts it only while its size estimate is
under the broadcast threshold (and adaptive execution re-checks the real size
at run time), and falls back to a shuffle join beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.geohash import geohash
from bidscope.functions.text import parse_double
from bidscope.schema import CHINA_BOX

GEOHASH_PRECISION = 9


def located(log: DataFrame, box: tuple[float, float, float, float] = CHINA_BOX) -> DataFrame:
    """Rows whose coordinates parse inside the box, with ``lon_value`` and ``lat_value`` added."""
    lon_min, lon_max, lat_min, lat_max = box
    point = F.struct(parse_double("long").alias("lon"), parse_double("lat").alias("lat"))
    # The test runs inside a lambda over the parsed point, so each coordinate is
    # parsed once for the filter instead of once per bound.
    in_box = F.exists(F.array(point), lambda p: p.getField("lon").between(lon_min, lon_max)
                      & p.getField("lat").between(lat_min, lat_max))
    return (
        log.where(in_box)
        .withColumn("lon_value", parse_double("long"))
        .withColumn("lat_value", parse_double("lat"))
    )


def with_coordinates(log: DataFrame) -> DataFrame:
    """All rows with ``lon_value`` and ``lat_value``, 0 where the text is no number."""
    return log.withColumns({"lon_value": parse_double("long"), "lat_value": parse_double("lat")})


def cell(box: tuple[float, float, float, float] = CHINA_BOX, precision: int = GEOHASH_PRECISION) -> Column:
    """The geohash cell of a row's parsed coordinates, or NULL outside the box."""
    lon_min, lon_max, lat_min, lat_max = box
    lon, lat = F.col("lon_value"), F.col("lat_value")
    return F.when(lon.between(lon_min, lon_max) & lat.between(lat_min, lat_max), geohash(lon, lat, precision))


def geo_bbox_filter(log: DataFrame, keep: Sequence[str] = ("sessionid", "uuid")) -> DataFrame:
    return located(log.select(*keep, "long", "lat")).select(*keep, "long", "lat", "lon_value", "lat_value")


def with_cells(log: DataFrame, precision: int = GEOHASH_PRECISION) -> DataFrame:
    """Located rows with their ``geohash`` cell; the parsed coordinates are dropped."""
    return located(log).withColumn("geohash", geohash(F.col("lon_value"), F.col("lat_value"), precision)) \
        .drop("lon_value", "lat_value")


def geo_cells(log: DataFrame, keep: Sequence[str] = ("sessionid", "uuid")) -> DataFrame:
    return with_cells(log.select(*keep, "long", "lat")).select(*keep, "long", "lat", "geohash")


def geo_cache_lookup(log: DataFrame, geo_cache: DataFrame, keep: Sequence[str] = ("sessionid", "uuid")) -> DataFrame:
    """Each located row with the cached areas of its cell (NULL when the cell is not cached)."""
    cells = with_cells(log.select(*keep, "long", "lat")).select(*keep, "geohash")
    return cells.join(geo_cache.select("geohash", "areas"), "geohash", "left").select(*keep, "geohash", "areas")


def needed_cells(log: DataFrame, precision: int = GEOHASH_PRECISION) -> DataFrame:
    """The distinct cells of the located rows."""
    return with_cells(log.select("long", "lat"), precision).select("geohash").distinct()


def geo_cache_refresh(log: DataFrame, geo_cache: DataFrame, areas_by_answer: DataFrame) -> DataFrame:
    """The cache after resolving the log's missing cells from stored answers.

    A needed cell is missing when it is not cached or its cached areas are
    NULL. Each distinct missing cell is resolved once, from one of its usable
    answers (``areas_by_answer`` is ``business_areas_extract`` output; the
    smallest area list wins, so reruns pick the same one). Cells without a
    usable answer stay missing and are retried next time. Cached rows are
    kept unchanged otherwise.
    """
    known = geo_cache.where(F.col("areas").isNotNull()).select("geohash")
    missing = needed_cells(log).join(known, "geohash", "left_anti")
    answers = areas_by_answer.groupBy("geohash").agg(F.min("areas").alias("areas"))
    resolved = missing.join(answers, "geohash", "inner")
    kept = geo_cache.select("geohash", "areas").join(resolved.select("geohash"), "geohash", "left_anti")
    return kept.unionByName(resolved.select("geohash", "areas"))


def resolve_cells(cells: DataFrame, cache: DataFrame, areas_by_answer: DataFrame) -> DataFrame:
    """(geohash, cached, areas) for each of the distinct ``cells``.

    ``areas`` is filled for cells that are not cached but have a usable answer
    (the smallest area list, if several have one). A cached NULL counts as not cached.
    """
    known = cache.where("areas IS NOT NULL").select("geohash", F.lit(True).alias("known"))
    answers = areas_by_answer.groupBy("geohash").agg(F.min("areas").alias("answer"))
    return cells.join(known, "geohash", "left").join(answers, "geohash", "left").select(
        "geohash", F.col("known").isNotNull().alias("cached"), F.when(F.col("known").isNull(), F.col("answer")).alias("areas"))
