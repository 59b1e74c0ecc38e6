"""Tag families and the tag stream of the profile jobs.

Each family maps a log row to tags of weight 1:

* slot - ``LC`` + ad-slot type zero-padded to two digits (none when <= 0),
  ``LN`` + slot name when not blank;
* app - ``APP`` + app name, or the dictionary name of the app id when the
  row's name is blank (no tag when both are blank);
* channel - ``CN`` + ad-platform provider id, once per row;
* device - one label each for the OS, network and carrier codes;
* keywords - each ``|``-separated keyword of 3 to 8 characters that is not a
  stop word;
* region - ``ZP`` + bidding province and ``ZC`` + bidding city when not blank;
* business area - one unprefixed tag per cached area of the row's cell.

``tag_stream`` produces the bag union as long rows ``(keys..., tag, weight)``
from one pass over the log. Each row is exploded once into pieces: finished
tags, keyword pieces that may be stop words, app ids without a name, and
geohash cells. One join with all lookup tables together then drops the stop
words and turns ids and cells into their tags.

With ``compat=True`` it gives the legacy values instead: a bare
``APP`` + name tag with no dictionary fallback, the channel tag twice, only
the first keyword piece and the whole keyword text tested (lengths in UTF-16
units), and the city tag built from the province.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import not_blank, split_drop_trailing
from bidscope.operators.geo import cell, with_coordinates
from bidscope.operators.reports import label
from bidscope.schema import (
    CARRIER_LABELS, CARRIER_OTHER, CLIENT_LABELS, CLIENT_OTHER, NETWORK_LABELS, NETWORK_OTHER,
)

FAMILIES = ("slot", "app", "channel", "device", "keywords", "region", "business_area")


@dataclass
class Lookups:
    """The lookup tables of the tag families.

    ``app_dict`` has one name per appid; ``stop_words`` one row per word;
    ``geo_cache`` one row per cell.
    """

    app_dict: DataFrame | None = None
    stop_words: DataFrame | None = None
    geo_cache: DataFrame | None = None


# A caller-supplied family: a function of the log giving, per row, a column of
# array<struct<tag string, weight bigint>>.
CustomFamily = Callable[[DataFrame], Column]


def slot_tags() -> list[Column]:
    lc = F.when(F.col("adspacetype") > 0, F.format_string("LC%02d", F.col("adspacetype")))
    ln = F.when(not_blank("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename")))
    return [lc, ln]


def app_tag_given() -> Column:
    """``APP`` + the row's own app name when it is not blank."""
    return F.when(not_blank("appname"), F.concat(F.lit("APP"), F.col("appname")))


def channel_tag() -> Column:
    return F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string"))


def device_tags() -> list[Column]:
    return [
        label("client", CLIENT_LABELS, CLIENT_OTHER),
        label("networkmannerid", NETWORK_LABELS, NETWORK_OTHER),
        label("ispid", CARRIER_LABELS, CARRIER_OTHER),
    ]


def region_tags(compat: bool = False) -> list[Column]:
    zp = F.when(not_blank("rtbprovince"), F.concat(F.lit("ZP"), F.col("rtbprovince")))
    city = "rtbprovince" if compat else "rtbcity"
    zc = F.when(not_blank(city), F.concat(F.lit("ZC"), F.col(city)))
    return [zp, zc]


def keyword_pieces(keywords: Column | str = "keywords") -> Column:
    """Keyword pieces of 3 to 8 characters (code points), in order, repeats kept."""
    kw = F.col(keywords) if isinstance(keywords, str) else keywords
    return F.filter(F.split(kw, r"\|", -1), lambda p: F.length(p).between(3, 8))


def keyword_tokens(keywords: Column | str = "keywords") -> Column:
    """Every non-empty ``|``-separated keyword token, in order, repeats kept."""
    kw = F.col(keywords) if isinstance(keywords, str) else keywords
    return F.filter(F.split(kw, r"\|", -1), lambda p: p != F.lit(""))


def stopword_filter(tokens: DataFrame, stop_words: DataFrame, token_col: str = "keyword") -> DataFrame:
    """``tokens`` without the rows whose ``token_col`` is exactly a stop word (case and spaces count).

    A left anti join on the token: the stop-word list is broadcast by the
    planner while it is small, else both sides are shuffled on the token.
    """
    stops = stop_words.select(F.col("word").alias(token_col))
    return tokens.join(stops, token_col, "left_anti").select(*tokens.columns)


def _utf16_length(c: Column) -> Column:
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def keyword_pieces_compat(keywords: Column | str = "keywords") -> Column:
    """The legacy keyword test: the first piece (when there is a '|') and the whole text."""
    kw = F.col(keywords) if isinstance(keywords, str) else keywords
    parts = split_drop_trailing(kw, "|")
    first = F.when(kw.contains("|") & (F.size(parts) > 0), parts.getItem(0))
    return F.filter(F.array(first, kw), lambda p: p.isNotNull() & _utf16_length(p).between(3, 8))


def _local_tags(families: Sequence[str], compat: bool = False) -> list[Column]:
    cols: list[Column] = []
    if "slot" in families:
        cols += slot_tags()
    if "app" in families:
        cols.append(F.concat(F.lit("APP"), F.col("appname")) if compat else app_tag_given())
    if "channel" in families:
        cols += [channel_tag(), channel_tag()] if compat else [channel_tag()]
    if "device" in families:
        cols += device_tags()
    if "region" in families:
        cols += region_tags(compat)
    return cols


# What a piece of a row is: a finished tag, a keyword, the id of an app without a name, or a geohash cell.
TAG, KEYWORD, APP_ID, CELL = range(4)


def _piece(kind: int, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), value.alias("value"))


def _resolved(kind: int, lookup: DataFrame, value: str, tags: Column) -> DataFrame:
    """A lookup table as the tags that each piece of one kind stands for."""
    return lookup.select(F.lit(kind).alias("_of"), F.col(value).alias("_value"), tags.alias("_tags"))


def tag_stream(log: DataFrame, lookups: Lookups, keys: Sequence[str] = ("sessionid",),
               families: Sequence[str] = FAMILIES, custom: Sequence[CustomFamily] = (),
               compat: bool = False) -> DataFrame:
    """All tags of every row of ``log`` as ``(keys..., tag, weight)``, one row per tag occurrence."""
    keys = list(keys)
    unknown = set(families) - set(FAMILIES)
    if unknown:
        raise ValueError(f"unknown tag families: {sorted(unknown)}")
    rows = log
    pieces = [F.array(*(_piece(TAG, t) for t in _local_tags(families, compat)))]
    known: list[DataFrame] = []

    if "app" in families and lookups.app_dict is not None and not compat:
        pieces.append(F.array(_piece(APP_ID, F.when(~not_blank("appname"), F.col("appid")))))
        known.append(_resolved(APP_ID, lookups.app_dict.where(not_blank("appname")), "appid",
                               F.array(F.concat(F.lit("APP"), F.col("appname")))))

    if "keywords" in families:
        candidates = keyword_pieces_compat() if compat else keyword_pieces()
        pieces.append(F.transform(candidates, lambda word: _piece(KEYWORD, word)))
        if lookups.stop_words is not None:
            known.append(_resolved(KEYWORD, lookups.stop_words.select("word").distinct(), "word", F.array().cast("array<string>")))

    if "business_area" in families and lookups.geo_cache is not None:
        # The coordinates are parsed first, as the cell's expression uses them many times.
        rows = with_coordinates(log)
        pieces.append(F.array(_piece(CELL, cell())))
        known.append(_resolved(CELL, lookups.geo_cache, "geohash", F.col("areas")))

    weight = F.lit(1).cast("long")
    if custom:
        one = lambda p: F.struct(p["kind"].alias("kind"), p["value"].alias("value"), F.lit(1).cast("long").alias("weight"))
        own = lambda t: F.struct(F.lit(TAG).alias("kind"), t["tag"].alias("value"), t["weight"].cast("long").alias("weight"))
        pieces = [F.transform(F.concat(*pieces), one), *(F.transform(family(log), own) for family in custom)]
        weight = F.col("_piece.weight")
    piece, value = F.col("_piece.kind"), F.col("_piece.value")
    exploded = rows.select(*keys, F.explode(F.concat(*pieces)).alias("_piece")).where(value.isNotNull())
    if not known:
        return exploded.select(*keys, value.alias("tag"), weight.alias("weight"))
    as_it_is = F.when(piece.isin(TAG, KEYWORD), F.array(value))
    return exploded.join(reduce(DataFrame.unionByName, known), (piece == F.col("_of")) & (value == F.col("_value")), "left") \
        .select(*keys, F.explode(F.coalesce("_tags", as_it_is)).alias("tag"), weight.alias("weight")).where("tag IS NOT NULL")


def family_tags(log: DataFrame, family: str, lookups: Lookups | None = None,
                keys: Sequence[str] = ("sessionid",), compat: bool = False) -> DataFrame:
    """Tags of one family: ``(keys..., tag, weight)``."""
    return tag_stream(log, lookups or Lookups(), keys, families=[family], compat=compat)


def app_name_backfill(log: DataFrame, app_dict: DataFrame,
                      keep: Sequence[str] = ("sessionid", "uuid", "appid")) -> DataFrame:
    """The log with blank app names filled from the dictionary (else ''); other columns kept.

    Only rows with a blank name meet the dictionary; the rest pass through
    without a shuffle.
    """
    keep = list(keep)
    cols = keep + ([] if "appid" in keep else ["appid"])
    given = log.where(not_blank("appname")).select(*keep, "appname")
    blank = log.where(~not_blank("appname")).select(*cols)
    names = app_dict.select("appid", F.col("appname").alias("_dict_name"))
    filled = blank.join(names, "appid", "left").select(
        *keep, F.when(not_blank("_dict_name"), F.col("_dict_name")).otherwise(F.lit("")).alias("appname")
    )
    return given.unionByName(filled)
