"""Estimate and ranking jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.functions.ids import id_columns
from bidscope.operators import estimates as E
from bidscope.plans import common
from bidscope.plans.sql_parts import USER_IDS_SQL


def approx_distinct_devices_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_distinct_devices_by_app(common.log(spark, data_dir, ["appid", *id_columns()]))


def approx_winprice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["provincename", "iseffective", "isbilling", "iswin", "winprice"]
    return E.approx_winprice_quantiles(common.log(spark, data_dir, cols))


APPROX_DISTINCT_DEVICES_BY_APP_SQL = (
    "SELECT appid, CAST(COUNT(DISTINCT uid) AS DOUBLE) AS devices FROM "
    f"(SELECT appid, {USER_IDS_SQL}[1] AS uid FROM bid_log) WHERE uid IS NOT NULL GROUP BY appid"
)
