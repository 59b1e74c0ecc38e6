"""Report-writing jobs: text lines, partitioned JSON, and JDBC tables.

Each job writes a report under a fresh folder of the scratch root and returns
what it reads back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.plans import reports as reports_plan
from bidscope.plans.reports import REGION_FUNNEL_CORE_SQL, REGION_FUNNEL_SQL
from bidscope.session import fresh_path
from bidscope.sinks.files import read_report_json, read_report_text, report_json_sink, report_text_sink


def report_text_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core-rules region funnel as one text line per group, parsed back."""
    path = fresh_path(spark, "region-funnel-text")
    report_text_sink(reports_plan.region_funnel_core(spark, data_dir), path)
    return read_report_text(spark, path)


def report_json_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region funnel as JSON partitioned by province and city, read back."""
    report = reports_plan.region_funnel(spark, data_dir)
    path = fresh_path(spark, "region-funnel-json")
    report_json_sink(report, path)
    return read_report_json(spark, path, report.schema).select(*report.columns)


REPORT_JSON_SINK_SQL = (
    "SELECT nullif(provincename, '') AS provincename, nullif(cityname, '') AS cityname, raw_requests, "
    f"valid_requests, ad_requests, bids, wins, impressions, clicks, spend, cost FROM ({REGION_FUNNEL_SQL})"
)

REPORT_TEXT_SINK_SQL = (
    "SELECT provincename, cityname, [CAST(raw_requests AS DOUBLE), valid_requests, ad_requests, bids, wins, "
    f"impressions, clicks, spend, cost] AS \"values\" FROM ({REGION_FUNNEL_CORE_SQL})"
)
