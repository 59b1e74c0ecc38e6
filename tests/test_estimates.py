"""Estimates against exact answers, and reruns of the daily profile job."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from bidscope.functions.ids import id_columns, primary_user_id
from bidscope.plans import common, estimates, profiling
from bidscope.session import fresh_path
from bidscope.sinks.profile_store import import_profiles, read_store
from bidscope.sources.tables import read_table
from conftest import data_root, rows_of


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_distinct_devices_within_five_percent(spark, sf):
    d = os.path.join(data_root(), sf)
    got = {r.appid: r.devices for r in estimates.approx_distinct_devices_by_app(spark, d).collect()}
    exact = common.log(spark, d, ["appid", *id_columns()]).select("appid", primary_user_id().alias("u")) \
        .where(F.col("u").isNotNull()).groupBy("appid").agg(F.countDistinct("u").alias("n"))
    want = {r.appid: r.n for r in exact.collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def _exact_quantile(values, q):
    values = sorted(values)
    need = math.ceil(q * len(values))
    return values[max(need, 1) - 1]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_winprice_quantiles_within_five_percent(spark, sf):
    d = os.path.join(data_root(), sf)
    got = {r.provincename: r for r in estimates.approx_winprice_quantiles(spark, d).collect()}
    wins = common.log(spark, d, ["provincename", "iseffective", "isbilling", "iswin", "winprice"]) \
        .where("iseffective = 1 AND isbilling = 1 AND iswin = 1") \
        .groupBy("provincename").agg(F.collect_list(F.col("winprice") / 1000).alias("v")).collect()
    assert set(got) == {r.provincename for r in wins}
    for r in wins:
        est = got[r.provincename]
        assert est.n == len(r.v)
        for q, value in ((0.5, est.p50), (0.9, est.p90)):
            exact = _exact_quantile(r.v, q)
            assert abs(value - exact) <= 0.05 * abs(exact)


def test_daily_job_rerun_changes_nothing(spark, sf001):
    store = fresh_path(spark, "test-daily-store")
    import_profiles(spark, read_table(spark, sf001, "profile_history", ["key", "tags", "day"]), store)
    first = rows_of(profiling.daily_profiles_job(spark, sf001, store, "2026-03-07"))
    second = rows_of(profiling.daily_profiles_job(spark, sf001, store, "2026-03-07"))
    assert first == second
    history = read_table(spark, sf001, "profile_history", ["key", "tags", "day"])
    kept = history.where(F.col("day") != "2026-03-07")
    assert read_store(spark, store).where(F.col("day") != "2026-03-07").count() == kept.count()
    sessions = profiling.session_profiles(spark, sf001).select("key").distinct().count()
    new_day = read_store(spark, store).where(F.col("day") == "2026-03-07")
    old_day_keys = history.where(F.col("day") == "2026-03-07").select("key")
    untouched = old_day_keys.join(profiling.session_profiles(spark, sf001).select("key").distinct(), "key", "left_anti")
    assert new_day.count() == sessions + untouched.count()
