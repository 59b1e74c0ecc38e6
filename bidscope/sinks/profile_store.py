"""The daily profile store: one row (key, tags map, day) per profile key and day.

The store is Parquet partitioned by ``day``. An upsert rewrites only the
partition of its day: old rows of that day whose key has no new profile are
kept, keys with a new profile are replaced, other days are not touched. The
merged day is staged in a folder of its own before it replaces the partition
being read, so a failed write never leaves the day half-replaced, and
repeating an upsert gives the same store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators.profiles import to_tag_maps
from bidscope.schema import PROFILE_SCHEMA
from bidscope.sinks.files import path_exists, remove_own_folder


def ensure_store(spark: SparkSession, path: str) -> None:
    """Create an empty store at ``path`` if there is none."""
    if not path_exists(spark, path):
        spark.createDataFrame([], PROFILE_SCHEMA).write.partitionBy("day").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROFILE_SCHEMA).parquet(path).select("key", "tags", "day")


def import_profiles(spark: SparkSession, profiles: DataFrame, path: str) -> None:
    """Create a store at ``path`` holding existing (key, tags, day) profile rows."""
    # Sorting by day within each task keeps one open file per task and day,
    # without funnelling a whole day into a single task.
    profiles.select("key", "tags", "day").sortWithinPartitions("day") \
        .write.mode("errorifexists").partitionBy("day").parquet(path)


def upsert_day(spark: SparkSession, path: str, profiles: DataFrame, day: str) -> None:
    """Upsert long (key, tag, weight) profiles as the rows of ``day``."""
    ensure_store(spark, path)
    staging = f"{path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    try:
        # The new rows are used twice; written first, the profiles are evaluated once.
        to_tag_maps(profiles, day).select("key", "tags", "day").write.parquet(f"{staging}/new")
        new_rows = spark.read.schema(PROFILE_SCHEMA).parquet(f"{staging}/new")
        old_day = read_store(spark, path).where(F.col("day") == day)
        merged = old_day.join(new_rows.select("key"), "key", "left_anti").unionByName(new_rows)
        merged.select("key", "tags", "day").write.partitionBy("day").parquet(f"{staging}/merged")
        staged = spark.read.schema(PROFILE_SCHEMA).parquet(f"{staging}/merged")
        if staged.isEmpty():
            return
        staged.select("key", "tags", "day").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    finally:
        remove_own_folder(spark, staging)
