"""Streaming jobs over the stored message records of a data folder.

Each job replays the folder's ``ad_messages`` records as a stream (Kafka
columns, subscribed topics only), drains what is available in rate-limited
micro-batches with a checkpoint, and returns what its sink holds afterwards.
With ``spark.bidscope.stream.brokers`` set, the same jobs read Kafka instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bidscope.plans.reports import REGION_MEASURES_SQL
from bidscope.plans.sql_parts import typed_log_sql
from bidscope.schema import LEDGER_SCHEMA, LOG_SCHEMA
from bidscope.session import fresh_path, param
from bidscope.sinks.files import read_latest
from bidscope.sources.tables import read_table, table_path
from bidscope.streaming import messages as M
from bidscope.streaming import spend as S

DEFAULT_GROUP = "log-ingest"


def _source(spark: SparkSession, data_dir: str, ledger: DataFrame | None = None) -> M.MessageSource:
    """Kafka if brokers are set, from the group's offsets in ``ledger`` on; else the stored records."""
    brokers = param(spark, "stream.brokers", "")
    if brokers:
        # The setting is the number of partitions of each topic.
        each = int(param(spark, "stream.partitions", "1"))
        starting = M.starting_offsets(ledger, _group(spark), each) if ledger is not None else "earliest"
        return M.MessageSource(brokers=brokers, partitions=each * len(M.TOPICS), starting=starting)
    # A pattern, as a plain path may only name a folder while the table may be one file or a folder of parts.
    return M.MessageSource(folder=table_path(data_dir, "ad_message[s]"))


def _group(spark: SparkSession) -> str:
    return param(spark, "stream.group", DEFAULT_GROUP)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record once, as consumed: (key, value, topic, partition, offset, timestamp)."""
    out, ckpt = fresh_path(spark, "ingest"), fresh_path(spark, "ingest-ckpt")
    stream = M.ingest_columns(M.message_stream(spark, _source(spark, data_dir)))
    M.run_to_end(M.start(stream, ckpt, sink_path=out))
    return spark.read.schema(stream.schema).parquet(out)


def stream_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's value as UTF-8 text: (topic, partition, offset, value)."""
    out, ckpt = fresh_path(spark, "values"), fresh_path(spark, "values-ckpt")
    stream = M.decoded_values(M.message_stream(spark, _source(spark, data_dir)))
    M.run_to_end(M.start(stream, ckpt, sink_path=out))
    return spark.read.schema(stream.schema).parquet(out)


def _ledgered_run(spark: SparkSession, data_dir: str, resume: bool) -> tuple[str, str]:
    ledger_in = read_table(spark, data_dir, "offset_ledger", [f.name for f in LEDGER_SCHEMA.fields])
    out, ledger_path, ckpt = fresh_path(spark, "values"), fresh_path(spark, "ledger"), fresh_path(spark, "ckpt")
    stream = M.message_stream(spark, _source(spark, data_dir, ledger_in if resume else None))
    if resume:
        stream = M.resume_filter(stream, ledger_in, _group(spark))
    writer = M.LedgeredWriter(spark, out, ledger_path, _group(spark), ledger_in)
    M.run_to_end(M.start(stream, ckpt, foreach_batch=writer))
    return out, ledger_path


def stream_offset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after consuming everything from the earliest offset."""
    _, ledger_path = _ledgered_run(spark, data_dir, resume=False)
    return read_latest(spark, ledger_path, LEDGER_SCHEMA)


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records from the group's stored offsets on (start of partition where none is stored)."""
    out, _ = _ledgered_run(spark, data_dir, resume=True)
    return spark.read.parquet(out).select("topic", "partition", "offset", "value")


def consume(spark: SparkSession, data_dir: str, output_path: str, available_now: bool = False) -> StreamingQuery:
    """Start the lasting consumer: records, offset ledger and checkpoint under ``output_path``.

    The first start goes on from the group's offsets in the ``offset_ledger``
    table, later ones from the checkpoint, so no record is lost or written
    twice. Batches are 3 seconds apart; with ``available_now`` the query
    ends once it has read what there is.
    """
    root = output_path.rstrip("/")
    ledger = read_table(spark, data_dir, "offset_ledger", [f.name for f in LEDGER_SCHEMA.fields])
    stream = M.resume_filter(M.message_stream(spark, _source(spark, data_dir, ledger)), ledger, _group(spark))
    writer = M.LedgeredWriter(spark, f"{root}/records", f"{root}/ledger", _group(spark), ledger, M.ingest_columns)
    return M.start(stream, f"{root}/checkpoint", foreach_batch=writer, available_now=available_now)


def track_spend(spark: SparkSession, data_dir: str, output_path: str, available_now: bool = False) -> StreamingQuery:
    """Start the lasting spend table: table and checkpoint under ``output_path``; ``spend_table`` reads it."""
    root = output_path.rstrip("/")
    events = S.distinct_events(M.message_stream(spark, _source(spark, data_dir)), param(spark, "stream.resent_within", "") or None)
    return M.start(S.advertiser_spend(events), f"{root}/checkpoint", output_mode="update",
                   foreach_batch=spend_table(spark, root), available_now=available_now)


def spend_table(spark: SparkSession, output_path: str) -> S.ChangingTable:
    return S.ChangingTable(spark, f"{output_path.rstrip('/')}/spend", S.SPEND_SCHEMA, S.SPEND_KEYS)


def stream_advertiser_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every advertiser's impressions, clicks and spend per hour after the whole stream, re-sent messages counted once."""
    out = fresh_path(spark, "advertiser-spend")
    M.run_to_end(track_spend(spark, data_dir, out, available_now=True))
    return spend_table(spark, out).read()


def stream_region_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region funnel over the whole stream: the last complete-mode snapshot."""
    out, ckpt = fresh_path(spark, "stream-funnel"), fresh_path(spark, "stream-funnel-ckpt")
    report = M.stream_region_funnel(M.message_stream(spark, _source(spark, data_dir)))
    with M.small_state(spark):  # one row for each region
        query = M.start(report, ckpt, output_mode="complete", foreach_batch=M.SnapshotWriter(out))
    M.run_to_end(query)
    return read_latest(spark, out, report.schema)


def stream_log_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record values typed into the 85-column log and appended to Parquet."""
    out, ckpt = fresh_path(spark, "stream-log"), fresh_path(spark, "stream-log-ckpt")
    typed = M.typed_records(M.message_stream(spark, _source(spark, data_dir)))
    M.run_to_end(M.start(typed, ckpt, sink_path=out))
    return spark.read.schema(LOG_SCHEMA).parquet(out)


_SUBSCRIBED_SQL = "SELECT * FROM ad_messages WHERE topic IN ('ad-log', 'ad-log.retry')"

STREAM_INGEST_SQL = f'SELECT key, value, topic, "partition", "offset", "timestamp" FROM ({_SUBSCRIBED_SQL})'

STREAM_VALUES_SQL = f'SELECT topic, "partition", "offset", decode(value) AS value FROM ({_SUBSCRIBED_SQL})'

STREAM_RESUME_SQL = (
    f'SELECT m.topic, m."partition", m."offset", decode(m.value) AS value FROM ({_SUBSCRIBED_SQL}) m '
    f"LEFT JOIN (SELECT * FROM offset_ledger WHERE group_id = '{DEFAULT_GROUP}') l "
    'ON m.topic = l.topic AND m."partition" = l."partition" '
    'WHERE m."offset" >= coalesce(l.until_offset, 0)'
)

STREAM_OFFSET_LEDGER_SQL = (
    f"WITH consumed AS (SELECT '{DEFAULT_GROUP}' AS group_id, topic, \"partition\", "
    f'CAST(max("offset") + 1 AS BIGINT) AS until_offset FROM ({_SUBSCRIBED_SQL}) GROUP BY topic, "partition") '
    "SELECT * FROM consumed UNION ALL SELECT l.* FROM offset_ledger l WHERE NOT EXISTS ("
    'SELECT 1 FROM consumed c WHERE c.group_id = l.group_id AND c.topic = l.topic AND c."partition" = l."partition")'
)

STREAM_LOG_TO_PARQUET_SQL = typed_log_sql(f"SELECT decode(value) AS value FROM ({_SUBSCRIBED_SQL})")

STREAM_REGION_FUNNEL_SQL = (
    f"SELECT provincename, cityname, {REGION_MEASURES_SQL} FROM ({STREAM_LOG_TO_PARQUET_SQL}) "
    "GROUP BY provincename, cityname"
)

STREAM_ADVERTISER_SPEND_SQL = (
    "SELECT advertisersid, substr(requestdate, 1, 13) AS hour, count(*) FILTER (iseffective = 1 AND requestmode = 2) AS impressions,"
    " count(*) FILTER (iseffective = 1 AND requestmode = 3) AS clicks,"
    " sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice ELSE 0 END) / 1000 AS spend FROM ("
    + typed_log_sql(f'SELECT decode(value) AS value FROM (SELECT DISTINCT topic, "partition", value FROM ({_SUBSCRIBED_SQL}))')
    + ") GROUP BY advertisersid, hour"
)
