"""Report jobs over a data folder: funnels per region, carrier, network, device, OS, app and area.

Each job reads only the log columns its report needs (the Parquet scan is
pruned to them) and returns the report. ``publish`` appends a report to its
own JDBC table when ``spark.bidscope.jdbc.url`` is configured.

The ``*_SQL`` constants state the same reports in plain SQL over tables
named like the inputs; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.functions.funnel import FUNNEL_INPUT_COLUMNS
from bidscope.operators import reports as R
from bidscope.operators.geo import with_cells
from bidscope.plans import common
from bidscope.plans.sql_parts import APP_DICT_SQL, cells_sql, not_blank_sql
from bidscope.session import param
from bidscope.sinks.files import jdbc_settings, report_jdbc_sink
from bidscope.sources.tables import parquet_scan as scan_columns
from bidscope.sources.tables import table_path

_WIN = "iseffective = 1 AND isbilling = 1 AND iswin = 1"

# Standard-rules measures in SQL; the region rules differ only in ad requests.
STANDARD_MEASURES_SQL = f"""
  CAST(SUM(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
  CAST(SUM(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
  CAST(SUM(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
  CAST(SUM(CASE WHEN iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
  CAST(SUM(CASE WHEN {_WIN} THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  CAST(SUM(CASE WHEN iseffective = 1 AND requestmode = 2 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
  CAST(SUM(CASE WHEN iseffective = 1 AND requestmode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
  SUM(CASE WHEN {_WIN} THEN winprice ELSE 0 END) / 1000.0 AS spend,
  SUM(CASE WHEN {_WIN} THEN adpayment ELSE 0 END) / 1000.0 AS cost"""

REGION_MEASURES_SQL = STANDARD_MEASURES_SQL.replace(
    "processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests",
    "processnode >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests",
)

CORE_MEASURES_SQL = f"""
  CAST(SUM(CASE WHEN requestmode = 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
  CAST(SUM(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
  CAST(SUM(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
  CAST(SUM(CASE WHEN iseffective = 1 AND isbilling = 1 THEN 1 ELSE 0 END
         + CASE WHEN iseffective = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
  CAST(SUM(CASE WHEN {_WIN} THEN 1 ELSE 0 END) AS BIGINT) AS wins,
  CAST(SUM(CASE WHEN iseffective = 1 AND requestmode = 2 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
  CAST(SUM(CASE WHEN iseffective = 1 AND requestmode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
  SUM(CASE WHEN {_WIN} THEN winprice / 1000.0 ELSE 0 END) AS spend,
  SUM(CASE WHEN {_WIN} THEN adpayment / 1000.0 ELSE 0 END) AS cost"""

REGION_COUNTS_SQL = "SELECT provincename, cityname, COUNT(*) AS ct FROM bid_log GROUP BY provincename, cityname"

REGION_FUNNEL_SQL = f"SELECT provincename, cityname, {REGION_MEASURES_SQL} FROM bid_log GROUP BY provincename, cityname"

REGION_FUNNEL_CORE_SQL = f"SELECT provincename, cityname, {CORE_MEASURES_SQL} FROM bid_log GROUP BY provincename, cityname"

DAILY_REGION_FUNNEL_SQL = (
    f"SELECT CASE WHEN {not_blank_sql('requestdate')} THEN substr(requestdate, 1, 10) ELSE '' END AS day, "
    f"provincename, cityname, {REGION_MEASURES_SQL} FROM bid_log GROUP BY ALL"
)

CARRIER_FUNNEL_SQL = f"SELECT ispid, {STANDARD_MEASURES_SQL} FROM bid_log GROUP BY ispid"

NETWORK_FUNNEL_SQL = f"SELECT networkmannername, {STANDARD_MEASURES_SQL} FROM bid_log GROUP BY networkmannername"

DEVICE_TYPE_FUNNEL_SQL = (
    "SELECT CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS device_type, "
    f"{STANDARD_MEASURES_SQL} FROM bid_log GROUP BY 1"
)

OS_FUNNEL_SQL = (
    "SELECT CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'wp' ELSE '其他' END AS os, "
    f"{STANDARD_MEASURES_SQL} FROM bid_log GROUP BY 1"
)

MEDIA_FUNNEL_SQL = (
    f"WITH d AS ({APP_DICT_SQL}), t AS (SELECT appid, {STANDARD_MEASURES_SQL} FROM bid_log GROUP BY appid) "
    "SELECT t.appid, d.appname, raw_requests, valid_requests, ad_requests, bids, wins, impressions, clicks, "
    "spend, cost FROM t JOIN d ON t.appid = d.appid"
)

APP_DICT_JOIN_SQL = (
    f"WITH d AS ({APP_DICT_SQL}), t AS (SELECT appid, COUNT(*) AS ct FROM bid_log GROUP BY appid) "
    "SELECT t.appid, d.appname, t.ct FROM t JOIN d ON t.appid = d.appid"
)

MEDIA_FUNNEL_CORE_SQL = (
    f"WITH d AS ({APP_DICT_SQL}), named AS ("
    f"  SELECT l.*, CASE WHEN {not_blank_sql('l.appname')} THEN l.appname "
    f"    WHEN {not_blank_sql('d.appname')} THEN d.appname ELSE '' END AS final_name "
    "  FROM bid_log l LEFT JOIN d ON l.appid = d.appid) "
    f"SELECT final_name AS appname, {CORE_MEASURES_SQL} FROM named GROUP BY final_name"
)

REPORT_COLUMNS = ["provincename", "cityname", *FUNNEL_INPUT_COLUMNS]


def publish(spark: SparkSession, report: DataFrame, table: str) -> bool:
    """Append ``report`` to JDBC table ``table`` if a JDBC url is configured; True when written."""
    settings = jdbc_settings(spark)
    if settings is None:
        return False
    url, props = settings
    report_jdbc_sink(report, url, table, props)
    return True


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of the region reports, registered as the SQL view ``report_log``."""
    return scan_columns(spark, table_path(data_dir, "bid_log"), REPORT_COLUMNS, view="report_log")


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.region_counts(common.log(spark, data_dir, ["provincename", "cityname"]))


def region_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report: region-rules funnel per province and city."""
    return R.region_funnel(common.log(spark, data_dir, REPORT_COLUMNS))


def region_funnel_core(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.region_funnel_core(common.log(spark, data_dir, REPORT_COLUMNS))


def daily_region_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_region_funnel(common.log(spark, data_dir, ["requestdate", *REPORT_COLUMNS]))


def carrier_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.carrier_funnel(common.log(spark, data_dir, ["ispid", *FUNNEL_INPUT_COLUMNS]))


def network_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.network_funnel(common.log(spark, data_dir, ["networkmannername", *FUNNEL_INPUT_COLUMNS]))


def device_type_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.device_type_funnel(common.log(spark, data_dir, ["devicetype", *FUNNEL_INPUT_COLUMNS]))


def os_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.os_funnel(common.log(spark, data_dir, ["client", *FUNNEL_INPUT_COLUMNS]))


def media_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    log = common.log(spark, data_dir, ["appid", *FUNNEL_INPUT_COLUMNS])
    return R.media_funnel(log, common.app_dict(spark, data_dir))


def app_dict_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per app id, named by the dictionary: ``(appid, appname, ct)``.

    The counts are aggregated per app before the join, so the dictionary
    meets one row per app however many rows an app has.
    """
    totals = R.row_counts(common.log(spark, data_dir, ["appid"]), ["appid"])
    return R.app_dict_join(totals, common.app_dict(spark, data_dir))


def media_funnel_core(spark: SparkSession, data_dir: str) -> DataFrame:
    log = common.log(spark, data_dir, ["appid", "appname", *FUNNEL_INPUT_COLUMNS])
    return R.media_funnel_core(log, common.app_dict(spark, data_dir))


def business_area_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = with_cells(common.log(spark, data_dir, ["long", "lat", *FUNNEL_INPUT_COLUMNS]))
    return R.business_area_funnel(cells, common.geo_cache(spark, data_dir))


def funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row standard-rules measures (``spark.bidscope.funnel.rules`` may pick ``region``)."""
    rules = param(spark, "funnel.rules", "standard")
    return R.funnel_flags(common.log(spark, data_dir, ["sessionid", "uuid", *REPORT_COLUMNS]), rules)


def request_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.request_flags(common.log(spark, data_dir, ["sessionid", "uuid", *FUNNEL_INPUT_COLUMNS]))


def exposure_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.exposure_flags(common.log(spark, data_dir, ["sessionid", "uuid", *FUNNEL_INPUT_COLUMNS]))


def bid_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bid_measures(common.log(spark, data_dir, ["sessionid", "uuid", *FUNNEL_INPUT_COLUMNS]))


_WIN_FLAG = f"CASE WHEN {_WIN} THEN 1 ELSE 0 END"

REQUEST_FLAGS_SQL = (
    "SELECT sessionid, uuid, CASE WHEN requestmode = 1 THEN 1 ELSE 0 END AS raw_requests, "
    "CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END AS valid_requests, "
    "CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END AS ad_requests FROM bid_log"
)

EXPOSURE_FLAGS_SQL = (
    "SELECT sessionid, uuid, CASE WHEN iseffective = 1 AND requestmode = 2 THEN 1 ELSE 0 END AS impressions, "
    "CASE WHEN iseffective = 1 AND requestmode = 3 THEN 1 ELSE 0 END AS clicks FROM bid_log"
)

BID_MEASURES_SQL = (
    "SELECT sessionid, uuid, CASE WHEN iseffective = 1 AND isbilling = 1 THEN 1 ELSE 0 END "
    "+ CASE WHEN iseffective = 1 AND isbid = 1 THEN 1 ELSE 0 END AS bids, "
    f"{_WIN_FLAG} AS wins, CASE WHEN {_WIN} THEN winprice / 1000.0 ELSE 0 END AS spend, "
    f"CASE WHEN {_WIN} THEN adpayment / 1000.0 ELSE 0 END AS cost FROM bid_log"
)

FUNNEL_FLAGS_SQL = (
    "SELECT sessionid, uuid, provincename, cityname, "
    "CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END AS raw_requests, "
    "CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END AS valid_requests, "
    "CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END AS ad_requests, "
    "CASE WHEN iseffective = 1 THEN 1 ELSE 0 END AS bids, "
    f"{_WIN_FLAG} AS wins, "
    "CASE WHEN iseffective = 1 AND requestmode = 2 THEN 1 ELSE 0 END AS impressions, "
    "CASE WHEN iseffective = 1 AND requestmode = 3 THEN 1 ELSE 0 END AS clicks, "
    f"CASE WHEN {_WIN} THEN winprice ELSE 0 END AS spend, CASE WHEN {_WIN} THEN adpayment ELSE 0 END AS cost "
    "FROM bid_log"
)


BUSINESS_AREA_FUNNEL_SQL = (
    f"SELECT area, {STANDARD_MEASURES_SQL} FROM ("
    "  SELECT c.*, unnest(list_distinct(g.areas)) AS area"
    f"  FROM ({cells_sql('bid_log', '*')}) c JOIN geo_cache g ON c.geohash = g.geohash"
    ") WHERE area IS NOT NULL GROUP BY area"
)


PARQUET_SCAN_SQL = (
    "SELECT provincename, cityname, requestmode, processnode, iseffective, isbilling, isbid, iswin, winprice, "
    "adpayment FROM bid_log"
)
