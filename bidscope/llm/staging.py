"""Written tables between the steps of a job, and joins that broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.session import fresh_path

BROADCAST_ROWS = 2_000_000


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back: later uses neither repeat nor lose its work."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A staged table of a few narrow columns, marked for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df
