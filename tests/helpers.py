"""Builders of small hand-made log rows for unit tests."""

from __future__ import annotations

from bidscope.schema import LOG_FIELDS, LOG_SCHEMA

_DEFAULTS = {"s": "", "i": 0, "d": 0.0}


def log_rows(spark, rows: list[dict]):
    """A typed log DataFrame: every column defaults to '' or 0 unless given."""
    full = [tuple(r.get(name, _DEFAULTS[kind]) for name, kind in LOG_FIELDS) for r in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)
