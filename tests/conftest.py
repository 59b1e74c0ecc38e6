"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 data folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from bidscope.session import build_session

TABLES = [
    "bid_log", "bid_log_lines", "ad_messages", "offset_ledger", "profile_history", "app_dict_lines",
    "stop_words", "geo_responses", "geo_cache",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "bidscope-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
              "spark.sql.adaptive.coalescePartitions.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def _views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return _views(sf001)


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    return _views(odd_dir)


def _norm(v):
    if isinstance(v, datetime.datetime):
        # Spark returns naive local times, DuckDB aware ones: compare both in UTC.
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        # Nested structs compare as (field, value) pairs, as DuckDB returns them.
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str) -> None:
    got, want = rows_of(df), duck_rows(con, sql)
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set][:3]
    extra = [r for r in got if r not in want_set][:3]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}; missing {missing} extra {extra}"
    assert got == want, f"missing {missing} extra {extra}"
