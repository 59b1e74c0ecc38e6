"""Tag profiles: per-session sums, stored daily profiles and their sums over a range of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.ids import has_device_id
from bidscope.operators.tags import CustomFamily, Lookups, tag_stream


def session_profiles(log: DataFrame, lookups: Lookups, key: str = "sessionid",
                     custom: Sequence[CustomFamily] = (), compat: bool = False) -> DataFrame:
    """(key, tag, weight): tag occurrences summed per key over rows that carry a device id.

    The sum is partially aggregated in every branch of the tag stream, so a
    hot session costs one row per tag per task in the shuffle. ``compat``
    uses the legacy id test and tag values (see ``tag_stream``).
    """
    rows = log.where(has_device_id(compat))
    tags = tag_stream(rows, lookups, keys=[key], custom=custom, compat=compat)
    return tags.groupBy(F.col(key).alias("key"), "tag").agg(F.sum("weight").cast("long").alias("weight"))


def to_tag_maps(profiles: DataFrame, day: str) -> DataFrame:
    """Long (key, tag, weight) rows as one (key, tags map, day) row per key, tags sorted."""
    return profiles.groupBy("key").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("tag", F.col("weight").cast("long"))))).alias("tags")
    ).withColumn("day", F.lit(day))


def explode_tags(store: DataFrame) -> DataFrame:
    """Stored (key, tags map, day) rows as long (key, tag, weight, day) rows."""
    return store.select("key", "day", F.explode("tags").alias("tag", "weight"))


def profile_window_sum(store: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """(key, tag, weight): stored weights summed over days first..last (inclusive, as text)."""
    window = store.where((F.col("day") >= first_day) & (F.col("day") <= last_day))
    return explode_tags(window).groupBy("key", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def profile_text(store: DataFrame) -> DataFrame:
    """The store with tags as sorted ``tag,weight,tag,weight...`` text, the cell form of a day."""
    pairs = F.transform(
        F.array_sort(F.map_entries("tags")), lambda e: F.concat_ws(",", e.getField("key"), e.getField("value").cast("string"))
    )
    return store.select("key", "day", F.array_join(pairs, ",").alias("tags"))
