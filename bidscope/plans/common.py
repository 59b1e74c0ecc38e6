"""Shared loading for the jobs: the typed log and the lookup tables of a data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators.tags import Lookups
from bidscope.sources.lookups import app_dict_unique, stopwords_scan
from bidscope.sources.tables import read_log, read_table


def log(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    return read_log(spark, data_dir, columns)


def app_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id from the dictionary lines (last listing wins)."""
    return app_dict_unique(read_table(spark, data_dir, "app_dict_lines", ["line_no", "value"]))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return stopwords_scan(read_table(spark, data_dir, "stop_words", ["word"]))


def geo_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_cache", ["geohash", "areas"])


def lookups(spark: SparkSession, data_dir: str) -> Lookups:
    return Lookups(app_dict=app_dict(spark, data_dir), stop_words=stop_words(spark, data_dir),
                   geo_cache=geo_cache(spark, data_dir))
