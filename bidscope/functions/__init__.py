"""Column expressions shared by the operators: text, ids, geohash and funnel measures."""

from bidscope.functions.funnel import aggregate_measures, row_measures
from bidscope.functions.geohash import geohash
from bidscope.functions.ids import all_user_ids, has_device_id, primary_user_id
from bidscope.functions.text import is_blank, not_blank, parse_double, parse_int

__all__ = [
    "aggregate_measures", "row_measures", "geohash", "all_user_ids", "has_device_id", "primary_user_id",
    "is_blank", "not_blank", "parse_double", "parse_int",
]
