"""Points of interest from reverse-geocode answers: grouped by id, counted per area and per type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import split_drop_trailing


def poi_by_id(pois: DataFrame) -> DataFrame:
    """One row per POI id: the business area of every sighting, repeats and NULLs kept, sorted (NULLs first)."""
    gathered = pois.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("businessarea"))).alias("_a"))
    return gathered.select("id", F.transform("_a", lambda s: s.getField("businessarea")).alias("areas"))


def poi_area_counts(pois: DataFrame) -> DataFrame:
    """Sightings per business area (not distinct ids); NULL and '' are groups of their own."""
    return pois.groupBy("businessarea").agg(F.count(F.lit(1)).alias("ct"))


def poi_type_counts(pois: DataFrame) -> DataFrame:
    """Occurrences of each ';'-separated type token; trailing empty pieces dropped, inner ones count as ''."""
    tokens = pois.where(F.col("type").isNotNull()).select(F.explode(split_drop_trailing("type", ";")).alias("type"))
    return tokens.groupBy("type").agg(F.count(F.lit(1)).alias("ct"))
