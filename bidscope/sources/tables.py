"""Readers for the platform's stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data folder.
Readers select only the columns a job needs, so the scan's ReadSchema is
pruned and filters on plain columns reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from bidscope.schema import LOG_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    cols = list(columns) if columns is not None else None
    return df.select(*cols) if cols else df


def read_log(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The typed ad log (85 columns), optionally pruned to ``columns``."""
    df = spark.read.schema(LOG_SCHEMA).parquet(table_path(data_dir, "bid_log"))
    cols = list(columns) if columns is not None else None
    return df.select(*cols) if cols else df


def parquet_scan(spark: SparkSession, path: str, columns: Iterable[str], view: str | None = None) -> DataFrame:
    """Read a Parquet log keeping only ``columns``; optionally register it as a SQL view."""
    df = spark.read.parquet(path).select(*list(columns))
    if view:
        df.createOrReplaceTempView(view)
    return df
