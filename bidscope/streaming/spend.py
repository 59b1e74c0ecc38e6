"""Hourly impressions, clicks and spend of every advertiser, kept up to date from the message stream.

A producer that gets no answer sends a record again, at a later offset of the
same partition. Records of one topic and partition with equal bytes are one
event; the stream's state remembers a digest of each event, so a repeated one
is dropped whenever it comes, also after a restart. Events count in the
hour of their own request time, however late they arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidscope.operators.audience import CLICK, HOUR_CHARS, IMPRESSION, effective
from bidscope.sinks.files import read_latest, versions, write_version
from bidscope.streaming.messages import typed_records

SPEND_KEYS = ("advertisersid", "hour")
SPEND_SCHEMA = T.StructType([
    T.StructField("advertisersid", T.IntegerType()), T.StructField("hour", T.StringType()),
    T.StructField("impressions", T.LongType()), T.StructField("clicks", T.LongType()), T.StructField("spend", T.DoubleType()),
])
FOLD_EVERY = 100


def distinct_events(stream: DataFrame, resent_within: str | None = None) -> DataFrame:
    """The first record of each event.

    By default every event is remembered for good, as a 32-byte digest. With
    ``resent_within`` (such as "7 days", compared with the broker's append time) it
    may be forgotten after that long, which bounds the state if producers never
    send a record again later than that.
    """
    keyed = stream.withColumn("event", F.unhex(F.sha2("value", 256)))
    key = ["topic", "partition", "event"]
    if resent_within:
        return keyed.withWatermark("timestamp", resent_within).dropDuplicatesWithinWatermark(key).drop("event")
    return keyed.dropDuplicates(key).drop("event")


def advertiser_spend(events: DataFrame) -> DataFrame:
    """(advertisersid, hour, impressions, clicks, spend) of message records; those with fewer than 85 fields are skipped."""
    won = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)
    return typed_records(events).groupBy("advertisersid", F.substring("requestdate", 1, HOUR_CHARS).alias("hour")).agg(
        F.count_if(effective(IMPRESSION)).alias("impressions"), F.count_if(effective(CLICK)).alias("clicks"),
        (F.sum(F.when(won, F.col("winprice")).otherwise(0.0)) / 1000).alias("spend"))


class ChangingTable:
    """A keyed table that a stream in update mode keeps current; also the body of its ``foreachBatch``.

    Each batch adds the rows it changed as one version, and every
    ``fold_every`` batches the whole table is written, so that a reader needs
    no more than that many versions. A repeated batch rewrites its own
    version, which changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], fold_every: int = FOLD_EVERY):
        self.spark, self.schema, self.keys, self.fold_every = spark, schema, list(keys), fold_every
        self.changes, self.whole = f"{path.rstrip('/')}/changes", f"{path.rstrip('/')}/whole"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_version(batch, self.changes, batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            write_version(self.read(), self.whole, batch_id)

    def read(self) -> DataFrame:
        """The newest row of every key."""
        folded = max(versions(self.spark, self.whole), default=-1)
        rows = read_latest(self.spark, self.whole, self.schema).withColumn("version", F.lit(folded))
        newer = [f"{self.changes}/version={v}" for v in versions(self.spark, self.changes) if v > folded]
        if newer:
            dated = T.StructType([*self.schema.fields, T.StructField("version", T.IntegerType())])
            rows = rows.unionByName(self.spark.read.schema(dated).option("basePath", self.changes).parquet(*newer))
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.schema.names), "version").alias("row"))
        return newest.select("row.*")
