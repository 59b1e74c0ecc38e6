"""Reverse-geocode answers: parse the JSON bodies, pick the usable ones, flatten them.

Bodies are parsed as variants, which keep the JSON type of every value:
answers write status both as 1 and "1", list items are sometimes lists instead
of objects, and a name counts only if it is a text. Cut-off or otherwise
unparsable bodies, and those with anything after the object, are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The parser stops at the end of the first value. As the first item of a list
# that must end with a 0, a body is read to its end.
_BODY = "$[0]"


def _json_type(value: Column, path: str) -> Column:
    """The type of the value at ``path``, such as ``STRING`` or ``OBJECT<...>``; NULL if there is none."""
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))


def _text(value: Column, path: str) -> Column:
    """The value at ``path`` if it is a text, else NULL."""
    return F.when(_json_type(value, path) == "STRING", F.try_variant_get(value, path, "string"))


def _is_object(value: Column, path: str) -> Column:
    return F.coalesce(_json_type(value, path).startswith("OBJECT"), F.lit(False))


def _parsed(responses: DataFrame) -> DataFrame:
    """Answers that are one JSON object, with the parsed ``answer`` and its ``status`` as text."""
    answer = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(",0]")))
    df = responses.select("geohash", "body", answer.alias("answer"))
    alone = (F.try_variant_get("answer", "$[1]", "int") == 0) & F.try_variant_get("answer", "$[2]", "variant").isNull()
    return df.where(alone & _is_object(F.col("answer"), _BODY)).withColumn(
        "status", F.try_variant_get("answer", f"{_BODY}.status", "string"))


def successful(responses: DataFrame) -> DataFrame:
    """Answers with status 1 (number or text) and a result object: (geohash, body, answer)."""
    ok = (F.col("status") == "1") & _is_object(F.col("answer"), f"{_BODY}.regeocode")
    return _parsed(responses).where(ok).drop("status")


def geo_response_scan(responses: DataFrame) -> DataFrame:
    """Usable answers verbatim: (geohash, body)."""
    return successful(responses).select("geohash", "body")


def business_areas_extract(responses: DataFrame) -> DataFrame:
    """Business-area names of each answer whose status is not 0 and whose area list is a list.

    Items that are not objects with a text name are skipped, so ``[[]]`` gives
    an empty list. A name containing a comma stays one name.
    """
    items = F.try_variant_get("answer", f"{_BODY}.regeocode.addressComponent.businessAreas", "array<variant>")
    names = F.filter(F.transform("items", lambda item: _text(item, "$.name")), lambda name: name.isNotNull())
    return _parsed(responses).where("status != '0'").select("geohash", items.alias("items")) \
        .where("items IS NOT NULL").select("geohash", names.alias("areas"))


def poi_explode(responses: DataFrame, compat: bool = False) -> DataFrame:
    """One row per point of interest of each usable answer: (geohash, id, businessarea, type).

    A ``businessarea`` or ``type`` that is missing or no text, such as ``[]``, is NULL; ``""`` stays ``""``.
    ``compat`` keeps ``[]`` as the text "[]" (the legacy value).
    """
    items = F.try_variant_get("answer", f"{_BODY}.regeocode.pois", "array<variant>")
    pois = successful(responses).select("geohash", F.explode(items).alias("poi"))
    value = lambda name: F.try_variant_get("poi", f"$.{name}", "string")
    text = (lambda name: value(name)) if compat else (lambda name: _text(F.col("poi"), f"$.{name}"))
    return pois.select("geohash", value("id").alias("id"), text("businessarea").alias("businessarea"), text("type").alias("type"))
