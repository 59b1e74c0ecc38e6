"""Audience jobs over a data folder: what merged users saw and clicked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.functions.ids import id_columns
from bidscope.operators import audience as A
from bidscope.operators.identity import unified_profiles
from bidscope.plans import common
from bidscope.plans.identity import CONNECTED_COMPONENTS_SQL, UNIFIED_PROFILES_SQL, connected_components, ignored_ids
from bidscope.plans.profiling import TAG_COLUMNS
from bidscope.plans.sql_parts import USER_IDS_SQL, not_blank_sql
from bidscope.sinks.files import staged


def _event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.log(spark, data_dir, [*A.EVENT_COLUMNS, *id_columns()])


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad click credited to the last impression of its advertiser that the same user saw before it."""
    return A.click_attribution(_event_log(spark, data_dir), connected_components(spark, data_dir), ignored_ids(spark))


def reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each advertiser, how many users saw its ads once, twice and so on, and how many of them clicked."""
    return A.reach_frequency(A.ad_contacts(_event_log(spark, data_dir), connected_components(spark, data_dir), ignored_ids(spark)))


def _profiles_and_contacts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Unified profiles and every user's contacts with each advertiser."""
    components, ignore = connected_components(spark, data_dir), ignored_ids(spark)
    log = common.log(spark, data_dir, [*TAG_COLUMNS, *id_columns()])
    profiles = unified_profiles(log, common.lookups(spark, data_dir), components, ignore)
    return profiles, A.ad_contacts(_event_log(spark, data_dir), components, ignore)


def audience_click_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every profile tag, how many users carry it and how much likelier than average they are to click."""
    profiles, contacts = _profiles_and_contacts(spark, data_dir)
    return A.audience_click_index(staged(profiles, "profiles"), contacts)


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each advertiser, the users who never clicked its ads but resemble those who did."""
    return A.lookalike_audience(*_profiles_and_contacts(spark, data_dir))


# Impressions and clicks with the merged user of their row (null without a device id).
_EVENTS_SQL = (
    "SELECT l.*, c.component AS user FROM (SELECT *, row_number() OVER () AS rid, "
    f"{USER_IDS_SQL}[1] AS first_id FROM bid_log WHERE iseffective = 1 AND requestmode IN (2, 3)) l "
    f"LEFT JOIN ({CONNECTED_COMPONENTS_SQL}) c ON l.first_id = c.id"
)

CLICK_ATTRIBUTION_SQL = (
    f"WITH events AS MATERIALIZED ({_EVENTS_SQL}), best AS ("
    "  SELECT c.rid, max(struct_pack(at := i.requestdate, uuid := i.uuid)) AS seen FROM events c JOIN events i"
    "  ON c.user = i.user AND c.advertisersid = i.advertisersid AND i.requestdate <= c.requestdate"
    f"  WHERE c.requestmode = 3 AND i.requestmode = 2 AND {not_blank_sql('i.requestdate')} AND {not_blank_sql('c.requestdate')}"
    "  GROUP BY c.rid)"
    " SELECT e.sessionid, e.uuid, e.advertisersid, e.requestdate AS clicked_at, b.seen.at AS impression_at,"
    " b.seen.uuid AS impression_uuid FROM events e LEFT JOIN best b ON e.rid = b.rid WHERE e.requestmode = 3"
)

REACH_FREQUENCY_SQL = (
    f"WITH contacts AS (SELECT user, advertisersid, count(*) FILTER (requestmode = 2) AS impressions,"
    f"  count(*) FILTER (requestmode = 3) AS clicks FROM ({_EVENTS_SQL}) WHERE user IS NOT NULL GROUP BY user, advertisersid)"
    " SELECT advertisersid, impressions, count(*) AS users, count(*) FILTER (clicks > 0) AS clickers"
    " FROM contacts WHERE impressions > 0 GROUP BY advertisersid, impressions"
)

AUDIENCE_CLICK_INDEX_SQL = (
    f"WITH profiles AS MATERIALIZED ({UNIFIED_PROFILES_SQL}), clickers AS MATERIALIZED ("
    f"  SELECT DISTINCT user FROM ({_EVENTS_SQL}) WHERE requestmode = 3 AND user IS NOT NULL),"
    " average AS (SELECT (SELECT count(*) FROM clickers) / count(DISTINCT user) AS share FROM profiles)"
    " SELECT tag, count(*) AS users, count(c.user) AS clickers,"
    "  CASE WHEN any_value(share) > 0 THEN 100 * (count(c.user) / count(*)) / any_value(share) END AS click_index"
    " FROM profiles p LEFT JOIN clickers c ON p.user = c.user, average WHERE weight > 0 GROUP BY tag"
)
