"""The small lookup inputs: the app dictionary and the stop-word list.

The dictionary file is tab-separated; zero-based field 1 is the app name and
field 4 the app id, other fields are ignored. Trailing empty fields are
dropped before counting, so a line ending in an empty fifth field has four.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import split_drop_trailing


def app_dict_scan(lines: DataFrame, min_fields: int = 5) -> DataFrame:
    """Every dictionary line with at least ``min_fields`` fields: (line_no, appid, appname), verbatim."""
    parts = split_drop_trailing("value", "\t")
    return (
        lines.select("line_no", parts.alias("parts"))
        .where(F.size("parts") >= min_fields)
        .select(
            F.col("line_no").cast("long").alias("line_no"),
            F.col("parts").getItem(4).alias("appid"),
            F.col("parts").getItem(1).alias("appname"),
        )
    )


def app_dict_unique(lines: DataFrame, min_fields: int = 5) -> DataFrame:
    """One name per app id: the listing with the highest line number wins."""
    return (
        app_dict_scan(lines, min_fields)
        .groupBy("appid")
        .agg(F.max_by("appname", "line_no").alias("appname"))
    )


def stopwords_scan(words: DataFrame, word_col: str = "word") -> DataFrame:
    """The distinct stop words, compared exactly (no trimming or case folding)."""
    return words.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()
