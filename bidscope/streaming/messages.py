"""The ad-log message stream: subscribe, decode, record progress, resume, and keep a live funnel.

Records have the message-broker columns (key, value, topic, partition,
offset, timestamp); (topic, partition, offset) identifies a record. The
source is Kafka when a broker list is given, or a replay of stored records in
a Parquet folder with the same columns. Progress lives in the query's
checkpoint folder, which gives exactly-once output across restarts; the offset
ledger is a queryable copy of it, written after each batch's output.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bidscope.functions.funnel import aggregate_measures
from bidscope.operators.reports import REGION_DIMS
from bidscope.schema import LEDGER_SCHEMA, MESSAGE_SCHEMA
from bidscope.sinks.files import path_exists, read_latest, write_version
from bidscope.sources.log_text import lines_to_log

TOPICS = ("ad-log", "ad-log.retry")
BATCH_INTERVAL = "3 seconds"
RECORDS_PER_SECOND_PER_PARTITION = 100
BYTES_PER_BATCH = 256 << 20
EARLIEST = -2  # Kafka's number for a partition's first offset

# Ledger snapshots also record which rows this consumer has advanced itself.
_TRACKED_LEDGER = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("consumed", T.BooleanType())])


@dataclass
class MessageSource:
    """Where records come from.

    ``brokers`` selects Kafka (``maxOffsetsPerTrigger`` is the per-batch total:
    rate x interval x partitions), read from ``starting`` on unless the query
    has a checkpoint: "earliest", or offsets from ``starting_offsets``. Otherwise
    ``folder`` is read as a Parquet replay, optionally narrowed by a file-name
    ``glob``. A micro-batch takes files up to ``bytes_per_batch`` together, so that
    many small ones don't each pay for a batch of their own, or ``files_per_batch``
    files if that is given.
    """

    brokers: str | None = None
    folder: str | None = None
    glob: str | None = None
    topics: Sequence[str] = TOPICS
    partitions: int = 1
    files_per_batch: int | None = None
    bytes_per_batch: int = BYTES_PER_BATCH
    starting: str = "earliest"


def message_stream(spark: SparkSession, source: MessageSource) -> DataFrame:
    """Subscribe from the source's starting offsets, rate-limited; only the subscribed topics."""
    if source.brokers:
        per_batch = RECORDS_PER_SECOND_PER_PARTITION * 3 * max(1, source.partitions)
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.brokers)
            .option("subscribe", ",".join(source.topics))
            .option("startingOffsets", source.starting)
            .option("maxOffsetsPerTrigger", per_batch)
            .load()
            .select(*[f.name for f in MESSAGE_SCHEMA.fields])
        )
    if not source.folder:
        raise ValueError("a message source needs brokers or a folder")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if source.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", source.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", source.bytes_per_batch)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return reader.parquet(source.folder).where(F.col("topic").isin(*source.topics))


def starting_offsets(ledger: DataFrame, group_id: str, partitions: int, topics: Sequence[str] = TOPICS) -> str:
    """The group's stored offsets as Kafka's ``startingOffsets``, so that a restart reads no record before them.

    Kafka wants an offset for each of a topic's ``partitions``; those without a
    stored one start at the beginning. Partitions added while the query runs
    do so on their own. The ledger has one row per group, topic and partition.
    """
    offsets = {t: {str(p): EARLIEST for p in range(partitions)} for t in topics}
    stored = ledger.where((F.col("group_id") == group_id) & F.col("topic").isin(*topics))
    for row in stored.select("topic", "partition", "until_offset").toLocalIterator():
        offsets[row.topic][str(row.partition)] = row.until_offset
    return json.dumps(offsets)


def decoded_values(stream: DataFrame) -> DataFrame:
    """(topic, partition, offset, value as UTF-8 text), verbatim."""
    return stream.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))


def ingest_columns(stream: DataFrame) -> DataFrame:
    return stream.select("key", "value", "topic", "partition", "offset", "timestamp")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in no more partitions than there are cores.

    Every batch writes files for each partition of the state, however few rows
    it holds, so a state of few groups is best kept in few. A query takes the
    number when it first starts and its checkpoint keeps it.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def start(df: DataFrame, checkpoint: str, *, sink_path: str | None = None, fmt: str = "parquet",
          output_mode: str = "append", foreach_batch=None, available_now: bool = True) -> StreamingQuery:
    """Start a query with a checkpoint, in 3-second batches or draining what is available."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=BATCH_INTERVAL)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    return writer.format(fmt).start(sink_path)


def ledger_update(batch: DataFrame, group_id: str) -> DataFrame:
    """Next offset to read per (topic, partition) of a batch: largest offset + 1."""
    return batch.groupBy("topic", "partition").agg((F.max("offset") + 1).cast("long").alias("until_offset")) \
        .select(F.lit(group_id).alias("group_id"), "topic", "partition", "until_offset")


def merge_ledger(previous: DataFrame, update: DataFrame) -> DataFrame:
    """Apply a batch's next offsets to the ledger.

    ``previous`` carries a ``consumed`` flag: True for rows this consumer has
    already advanced. Such rows only move forward (a later batch may hold
    smaller offsets of a partition, as file replays can), while rows carried
    over from the stored ledger are replaced by what was actually consumed.
    """
    keys = ["group_id", "topic", "partition"]
    prev = previous.select(*keys, F.col("until_offset").alias("_prev"), F.col("consumed").alias("_seen"))
    advanced = update.join(prev, keys, "left").select(
        *keys,
        F.when(F.coalesce(F.col("_seen"), F.lit(False)), F.greatest("until_offset", "_prev"))
        .otherwise(F.col("until_offset")).alias("until_offset"),
        F.lit(True).alias("consumed"),
    )
    return previous.join(update.select(*keys), keys, "left_anti").unionByName(advanced)


class LedgeredWriter:
    """``foreachBatch`` body: write the batch's output, then a new ledger snapshot.

    Snapshots are versioned by batch id, and a replayed batch rewrites its own
    output folder and version with the same values, so replays are harmless.
    """

    def __init__(self, spark: SparkSession, output_path: str, ledger_path: str, group_id: str,
                 initial_ledger: DataFrame | None, transform=None):
        self.spark = spark
        self.output_path = output_path.rstrip("/")
        self.ledger_path = ledger_path.rstrip("/")
        self.group_id = group_id
        self.initial_ledger = initial_ledger
        self.transform = transform or decoded_values

    def current_ledger(self, batch_id: int) -> DataFrame:
        """The snapshot before ``batch_id`` with its ``consumed`` flags, or the stored ledger before any batch.

        Batch ids follow each other, so the previous snapshot is read directly
        by its version; the folder is listed only after a gap (a restart from
        an older checkpoint), never once per batch.
        """
        previous = f"{self.ledger_path}/version={batch_id - 1}"
        if batch_id > 0 and path_exists(self.spark, previous):
            return self.spark.read.schema(_TRACKED_LEDGER).parquet(previous)
        if path_exists(self.spark, self.ledger_path):
            earlier = read_latest(self.spark, self.ledger_path, _TRACKED_LEDGER, before=batch_id)
            # A run started without its checkpoint begins at batch 0 again; it
            # then starts from the ledger it was given.
            if not earlier.isEmpty():
                return earlier
        names = [f.name for f in LEDGER_SCHEMA.fields]
        initial = self.initial_ledger.select(*names) if self.initial_ledger is not None \
            else self.spark.createDataFrame([], LEDGER_SCHEMA)
        return initial.withColumn("consumed", F.lit(False))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.transform(batch).write.mode("overwrite").parquet(f"{self.output_path}/batch={batch_id}")
        # The ledger is tiny (one row per group, topic and partition), so a
        # full snapshot per batch is cheap and keeps every version readable.
        ledger = merge_ledger(self.current_ledger(batch_id), ledger_update(batch, self.group_id))
        write_version(ledger.coalesce(1), self.ledger_path, batch_id)


def resume_filter(stream: DataFrame, ledger: DataFrame, group_id: str) -> DataFrame:
    """Keep records at or after the group's stored offset; partitions without one start from 0."""
    stored = ledger.where(F.col("group_id") == group_id).select("topic", "partition", "until_offset")
    joined = stream.join(stored, ["topic", "partition"], "left")
    return joined.where(F.col("offset") >= F.coalesce(F.col("until_offset"), F.lit(0))).drop("until_offset")


def typed_records(stream: DataFrame) -> DataFrame:
    """Record values as typed log rows; records with fewer than 85 fields are skipped."""
    return lines_to_log(stream.select(F.col("value").cast("string").alias("value")))


def stream_region_funnel(stream: DataFrame) -> DataFrame:
    """Region-rules funnel per (provincename, cityname) over the stream (complete output mode)."""
    return typed_records(stream).groupBy(*REGION_DIMS).agg(*aggregate_measures("region"))


class SnapshotWriter:
    """``foreachBatch`` body for complete-mode results: one full snapshot per batch id."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_version(batch, self.path, batch_id)
