"""Ingest jobs over a data folder: raw lines to typed Parquet, lookups, id columns.

Jobs that write (quarantine, Parquet sink, published dictionary) write under
a fresh folder of the session's scratch root and return what they read back,
so the written table is what the caller sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.functions.ids import all_user_ids as all_ids_col
from bidscope.functions.ids import has_device_id as has_id_col
from bidscope.functions.ids import id_columns
from bidscope.functions.ids import primary_user_id as primary_id_col
from bidscope.operators.tags import app_name_backfill as backfill
from bidscope.plans import common
from bidscope.plans.sql_parts import APP_DICT_SQL, HAS_ID_SQL, USER_IDS_SQL, not_blank_sql, typed_log_sql, unread_sql
from bidscope.schema import LOG_FIELDS, LOG_SCHEMA
from bidscope.session import fresh_path
from bidscope.sinks.files import lookup_publish, parquet_sink as write_parquet, quarantine_sink
from bidscope.sources import log_text
from bidscope.sources.lookups import app_dict_scan as scan_dict
from bidscope.sources.tables import read_table

LOG_SCAN_SQL = (
    "SELECT string_split(value, ',') AS fields, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields "
    "FROM bid_log_lines WHERE len(string_split(value, ',')) >= 85"
)

LOG_REJECTS_SQL = (
    "SELECT value, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields "
    "FROM bid_log_lines WHERE len(string_split(value, ',')) < 85"
)

APP_DICT_SCAN_SQL = r"""
  WITH parts AS (
    SELECT line_no, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS p FROM app_dict_lines
  )
  SELECT CAST(line_no AS BIGINT) AS line_no, p[5] AS appid, p[2] AS appname FROM parts WHERE len(p) >= 5"""

APP_DICT_PUBLISH_SQL = r"""
  WITH parts AS (
    SELECT line_no, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS p FROM app_dict_lines
  )
  SELECT p[5] AS appid, arg_max(p[2], line_no) AS appname FROM parts WHERE len(p) >= 5 GROUP BY p[5]"""

STOPWORDS_SCAN_SQL = "SELECT DISTINCT word FROM stop_words"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bid_log_lines", ["value"])


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_text.log_scan(_lines(spark, data_dir))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank and unreadable values of every log column in the raw lines."""
    return log_text.ingest_audit(_lines(spark, data_dir))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines, written to a quarantine folder and read back from it."""
    path = fresh_path(spark, "quarantine")
    quarantine_sink(log_text.log_rejects(_lines(spark, data_dir)), path)
    return spark.read.schema("value string, n_fields int").parquet(path)


def log_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines as the typed 85-column log."""
    return log_text.lines_to_log(_lines(spark, data_dir))


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed log from raw lines, written as Snappy Parquet and read back."""
    path = fresh_path(spark, "typed-log")
    write_parquet(log_text.lines_to_log(_lines(spark, data_dir)), path)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def app_dict_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_dict(read_table(spark, data_dir, "app_dict_lines", ["line_no", "value"]))


def app_dict_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id, published (overwritten) as a lookup table and read back."""
    path = fresh_path(spark, "app-dict")
    lookup_publish(common.app_dict(spark, data_dir), path)
    return spark.read.schema("appid string, appname string").parquet(path)


def stopwords_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.stop_words(spark, data_dir)


def app_name_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    log = common.log(spark, data_dir, ["sessionid", "uuid", "appid", "appname"])
    return backfill(log, common.app_dict(spark, data_dir))


def has_device_id(spark: SparkSession, data_dir: str) -> DataFrame:
    log = common.log(spark, data_dir, ["sessionid", "uuid", *id_columns()])
    return log.where(has_id_col()).select("sessionid", "uuid")


def primary_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    log = common.log(spark, data_dir, ["sessionid", "uuid", *id_columns()])
    return log.select("sessionid", "uuid", primary_id_col().alias("user_id"))


def all_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    log = common.log(spark, data_dir, ["sessionid", "uuid", *id_columns()])
    return log.select("sessionid", "uuid", all_ids_col().alias("user_ids"))


HAS_DEVICE_ID_SQL = f"SELECT sessionid, uuid FROM bid_log WHERE {HAS_ID_SQL}"

PRIMARY_USER_ID_SQL = f"SELECT sessionid, uuid, {USER_IDS_SQL}[1] AS user_id FROM bid_log"

ALL_USER_IDS_SQL = f"SELECT sessionid, uuid, {USER_IDS_SQL} AS user_ids FROM bid_log"

APP_NAME_BACKFILL_SQL = (
    f"SELECT l.sessionid, l.uuid, l.appid, CASE WHEN {not_blank_sql('l.appname')} THEN l.appname "
    f"WHEN {not_blank_sql('d.appname')} THEN d.appname ELSE '' END AS appname "
    f"FROM bid_log l LEFT JOIN ({APP_DICT_SQL}) d ON l.appid = d.appid"
)


LOG_TYPED_SQL = typed_log_sql("SELECT value FROM bid_log_lines")

PARQUET_SINK_SQL = LOG_TYPED_SQL

INGEST_AUDIT_SQL = (
    "WITH kept AS (SELECT string_split(value, ',') AS f FROM bid_log_lines WHERE len(string_split(value, ',')) >= 85) "
    + " UNION ALL ".join(
        f"SELECT CAST({pos} AS INTEGER) AS position, '{name}' AS column_name, count(*) AS lines, "
        f"count(*) FILTER (NOT {not_blank_sql(f'f[{pos}]')}) AS blank, "
        f"count(*) FILTER ({not_blank_sql(f'f[{pos}]')} AND {unread_sql(f'f[{pos}]', kind)}) AS zeroed FROM kept"
        for pos, (name, kind) in enumerate(LOG_FIELDS, start=1))
)
