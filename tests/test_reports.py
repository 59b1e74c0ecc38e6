"""Funnel reports: DuckDB oracles over the test tables and the hand-worked rule cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidscope.operators import reports as R
from bidscope.plans import reports as P
from bidscope.schema import LOG_SCHEMA
from conftest import assert_same, rows_of

REPORTS = [
    "region_counts", "region_funnel", "region_funnel_core", "daily_region_funnel", "carrier_funnel",
    "network_funnel", "device_type_funnel", "os_funnel", "media_funnel", "media_funnel_core",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, duck, name):
    assert_same(getattr(P, name)(spark, sf001), duck, getattr(P, name.upper() + "_SQL"))


def _rule_rows(spark):
    # The eight rule cases: (requestmode, processnode, iseffective, isbilling, isbid, iswin),
    # each with winprice 2000 and adpayment 1000.
    cases = [(1, 0, 0, 0, 0, 0), (1, 1, 1, 0, 0, 0), (1, 2, 1, 1, 1, 0), (1, 3, 1, 1, 1, 1),
             (1, 4, 0, 1, 1, 1), (2, 3, 1, 1, 0, 1), (2, 3, 1, 1, 1, 1), (3, 3, 1, 0, 1, 1)]
    names = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin"]
    df = spark.createDataFrame(cases, ", ".join(f"{n} int" for n in names))
    return df.select(*names, F.lit(2000.0).alias("winprice"), F.lit(1000.0).alias("adpayment"),
                     F.lit("P").alias("provincename"), F.lit("C").alias("cityname"))


@pytest.mark.parametrize("rules,expected", [
    ("standard", (4, 3, 1, 6, 3, 2, 1, 6.0, 3.0)),
    ("region", (4, 3, 2, 6, 3, 2, 1, 6.0, 3.0)),
    ("core", (5, 2, 1, 8, 3, 2, 1, 6.0, 3.0)),
])
def test_rule_sets(spark, rules, expected):
    out = R.funnel(_rule_rows(spark), ["provincename"], rules).collect()
    assert len(out) == 1
    assert tuple(out[0])[1:] == expected


def test_totals_agree_across_dimensions(spark, sf001):
    totals = []
    for name in ["carrier_funnel", "network_funnel", "device_type_funnel", "os_funnel", "region_funnel"]:
        df = getattr(P, name)(spark, sf001)
        totals.append(df.agg(*[F.sum(c) for c in ["raw_requests", "bids", "wins", "impressions", "clicks"]]).first())
    # Raw requests, bids, wins, impressions and clicks follow the same rules in
    # the standard and region rule sets, so every grouping has the same totals.
    assert len({tuple(t) for t in totals}) == 1


def test_region_counts_sum_to_log(spark, sf001):
    total = P.region_counts(spark, sf001).agg(F.sum("ct")).first()[0]
    assert total == spark.read.schema(LOG_SCHEMA).parquet(f"{sf001}/bid_log.parquet").count()


def test_business_area_funnel_matches_row_level(spark, sf001):
    """Pre-aggregating per cell gives what a per-row explode of the cached areas gives."""
    from bidscope.operators.geo import with_cells
    from bidscope.plans import common

    cells = with_cells(common.log(spark, sf001))
    cache = common.geo_cache(spark, sf001)
    brute = cells.join(cache, "geohash").select("*", F.explode(F.array_distinct("areas")).alias("area")) \
        .where(F.col("area").isNotNull())
    want = R.funnel(brute, ["area"], "standard")
    assert rows_of(P.business_area_funnel(spark, sf001)) == rows_of(want)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from bidscope.plans import common

    log = common.log(spark, sf001, P.REPORT_COLUMNS)
    one = rows_of(R.region_funnel(log.repartition(1)))
    many = rows_of(R.region_funnel(log.repartition(13, "winprice")))
    assert one == many == rows_of(P.region_funnel(spark, sf001))


def test_app_dict_join_drops_unknown_ids_and_keeps_totals(spark):
    totals = spark.createDataFrame([("a1", 3, 1.5), ("a2", 1, 0.0), ("", 4, 2.0)],
                                   "appid string, ct bigint, spend double")
    names = spark.createDataFrame([("a1", "Reader"), ("a3", "Other")], "appid string, appname string")
    got = R.app_dict_join(totals, names)
    assert got.columns == ["appid", "appname", "ct", "spend"]
    assert rows_of(got) == [("a1", "Reader", 3, 1.5)]
