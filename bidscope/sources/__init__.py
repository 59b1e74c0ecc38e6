"""Readers and parsers for the platform's inputs: typed log, raw lines, lookups, geocode answers."""

from bidscope.sources.geo_responses import business_areas_extract, geo_response_scan, poi_explode
from bidscope.sources.log_text import lines_to_log, log_rejects, log_scan, log_typed
from bidscope.sources.lookups import app_dict_scan, app_dict_unique, stopwords_scan
from bidscope.sources.tables import parquet_scan, read_log, read_table, table_path

__all__ = [
    "business_areas_extract", "geo_response_scan", "poi_explode", "lines_to_log", "log_rejects", "log_scan",
    "log_typed", "app_dict_scan", "app_dict_unique", "stopwords_scan", "parquet_scan", "read_log",
    "read_table", "table_path",
]
