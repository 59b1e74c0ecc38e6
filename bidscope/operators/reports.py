"""Ad-funnel reports: the nine measures grouped by region, carrier, network, device, OS or app.

Every report is one ``funnel(log, dims, rules)`` call: a single projection of
per-row flags and one hash aggregation (partial aggregation before the
shuffle, so the shuffle carries one row per group per task, however skewed the
keys). Reports that need the app dictionary aggregate first and join the small
aggregate afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.funnel import FUNNEL_INPUT_COLUMNS, aggregate_measures, merge_measures, row_measures
from bidscope.functions.text import not_blank
from bidscope.schema import (
    DEVICE_TYPE_LABELS, DEVICE_TYPE_OTHER, FUNNEL_MEASURES, OS_LABELS, OS_OTHER,
)

REGION_DIMS = ["provincename", "cityname"]


def label(code: Column | str, labels: dict[int, str], other: str) -> Column:
    """Map an int code to its label; any other code (or NULL) gets ``other``."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for k, v in labels.items():
        expr = (F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v)))
    return expr.otherwise(F.lit(other))


def funnel(log: DataFrame, dims: Sequence[Column | str], rules: str = "standard") -> DataFrame:
    """The nine-measure funnel per distinct value of ``dims``."""
    dim_cols = [F.col(d) if isinstance(d, str) else d for d in dims]
    return log.groupBy(*dim_cols).agg(*aggregate_measures(rules))


def funnel_flags(log: DataFrame, rules: str = "standard",
                 keep: Sequence[str] = ("sessionid", "uuid", "provincename", "cityname")) -> DataFrame:
    """The nine measures per row (prices not yet divided), with ``keep`` columns."""
    m = row_measures(rules, divide=False)
    return log.select(*keep, *[m[n].alias(n) for n in FUNNEL_MEASURES])


def request_flags(log: DataFrame, keep: Sequence[str] = ("sessionid", "uuid")) -> DataFrame:
    m = row_measures("core")
    return log.select(*keep, *[m[n].alias(n) for n in ("raw_requests", "valid_requests", "ad_requests")])


def exposure_flags(log: DataFrame, keep: Sequence[str] = ("sessionid", "uuid")) -> DataFrame:
    m = row_measures("core")
    return log.select(*keep, m["impressions"].alias("impressions"), m["clicks"].alias("clicks"))


def bid_measures(log: DataFrame, keep: Sequence[str] = ("sessionid", "uuid")) -> DataFrame:
    m = row_measures("core")
    return log.select(*keep, *[m[n].alias(n) for n in ("bids", "wins", "spend", "cost")])


def row_counts(log: DataFrame, dims: Sequence[Column | str]) -> DataFrame:
    """Rows per exact value of ``dims``, as ``ct`` (partial counts per task, then one shuffle)."""
    return log.groupBy(*dims).agg(F.count(F.lit(1)).alias("ct"))


def region_counts(log: DataFrame) -> DataFrame:
    """Rows per exact (provincename, cityname)."""
    return row_counts(log, REGION_DIMS)


def region_funnel(log: DataFrame) -> DataFrame:
    return funnel(log, REGION_DIMS, "region")


def region_funnel_core(log: DataFrame) -> DataFrame:
    return funnel(log, REGION_DIMS, "core")


def daily_region_funnel(log: DataFrame) -> DataFrame:
    """Region-rules funnel per request day (first 10 characters, '' when blank), province and city."""
    day = F.when(not_blank("requestdate"), F.substring("requestdate", 1, 10)).otherwise(F.lit(""))
    return funnel(log, [day.alias("day"), *REGION_DIMS], "region")


def carrier_funnel(log: DataFrame) -> DataFrame:
    return funnel(log, ["ispid"], "standard")


def network_funnel(log: DataFrame) -> DataFrame:
    return funnel(log, ["networkmannername"], "standard")


def device_type_funnel(log: DataFrame, compat: bool = False) -> DataFrame:
    """Funnel per device-type label; ``compat`` groups by the raw code first, so labels can repeat."""
    if compat:
        per_code = funnel(log, ["devicetype"], "standard")
        return per_code.select(label("devicetype", DEVICE_TYPE_LABELS, DEVICE_TYPE_OTHER).alias("device_type"),
                               *FUNNEL_MEASURES)
    dev = label("devicetype", DEVICE_TYPE_LABELS, DEVICE_TYPE_OTHER).alias("device_type")
    return funnel(log, [dev], "standard")


def os_funnel(log: DataFrame, compat: bool = False) -> DataFrame:
    """Funnel per OS label; ``compat`` groups by the raw code and labels every code but 1 and 2 'wp'."""
    if compat:
        per_code = funnel(log, ["client"], "standard")
        return per_code.select(label("client", {1: OS_LABELS[1], 2: OS_LABELS[2]}, OS_LABELS[3]).alias("os"),
                               *FUNNEL_MEASURES)
    os_label = label("client", OS_LABELS, OS_OTHER).alias("os")
    return funnel(log, [os_label], "standard")


def media_funnel(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Funnel per app id with its dictionary name; ids missing from the dictionary are dropped.

    ``app_dict`` should hold one row per appid (``app_dict_unique``); given
    every dictionary line instead (``app_dict_scan``), an id listed twice gets
    its totals twice, as the legacy report does. The log is aggregated per
    appid first, so only one row per app meets the dictionary in the join.
    """
    totals = funnel(log, ["appid"], "standard")
    return app_dict_join(totals, app_dict).select("appid", "appname", *FUNNEL_MEASURES)


def app_dict_join(totals: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Per-app ``totals`` with the dictionary name of each app id; ids missing from the dictionary drop out.

    Both sides hold one row per app id, so the inner join meets at most one
    dictionary row per total. No broadcast hint: adaptive execution broadcasts
    the dictionary while it is small and keeps a shuffle join beyond that.
    """
    return totals.join(app_dict.select("appid", "appname"), "appid", "inner") \
        .select("appid", "appname", *[c for c in totals.columns if c != "appid"])


def media_funnel_core(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Core-rules funnel per app name, blank names filled from the dictionary.

    Rows are first aggregated per (given name, appid-if-name-is-blank); only
    those few groups are joined with the dictionary, then merged per final name.
    """
    blank = ~not_blank("appname")
    keyed = log.select(
        F.when(blank, F.lit(None).cast("string")).otherwise(F.col("appname")).alias("_given"),
        F.when(blank, F.col("appid")).alias("_lookup"),
        *FUNNEL_INPUT_COLUMNS,
    )
    partial = keyed.groupBy("_given", "_lookup").agg(*aggregate_measures("core"))
    dict_names = app_dict.select(F.col("appid").alias("_lookup"), F.col("appname").alias("_dict"))
    named = partial.join(dict_names, "_lookup", "left").select(
        F.coalesce(F.col("_given"), F.when(not_blank("_dict"), F.col("_dict")), F.lit("")).alias("appname"),
        *FUNNEL_MEASURES,
    )
    return named.groupBy("appname").agg(*merge_measures())


def business_area_funnel(cells: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """Standard-rules funnel per business area of the rows' cached cells.

    ``cells`` is the located log with a ``geohash`` column. Measures are summed
    per cell first (the join then sees one row per cell, not per log row), the
    cell totals meet the cache, and each cell counts once in each distinct area.
    """
    # Cell totals stay in thousandths so each area's totals are divided once.
    per_cell = cells.groupBy("geohash").agg(*aggregate_measures("standard", divide=False))
    areas = geo_cache.select("geohash", F.array_distinct(F.filter("areas", lambda a: a.isNotNull())).alias("_areas"))
    joined = per_cell.join(areas, "geohash", "inner").select(F.explode("_areas").alias("area"), *FUNNEL_MEASURES)
    return joined.groupBy("area").agg(*merge_measures(divide=True))
