"""Tagging and profile jobs over a data folder.

``tag_*`` jobs give one family's tags per log row occurrence; ``tag_all`` the
bag union of all families; ``session_profiles`` the per-session sums over
rows that carry a device id; ``daily_session_profiles`` upserts a day's
session profiles into the profile store; ``profile_window_sum`` sums stored
days. Day parameters come from ``spark.bidscope.profiles.*`` settings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.functions.ids import id_columns
from bidscope.operators import estimates as E
from bidscope.operators import profiles as Pr
from bidscope.operators import tags as T
from bidscope.operators.tags import CustomFamily, Lookups, tag_stream
from bidscope.plans import common
from bidscope.plans.sql_parts import APP_DICT_SQL, HAS_ID_SQL, cells_sql, not_blank_sql, tag_rows_sql
from bidscope.session import fresh_path, param
from bidscope.sinks.profile_store import import_profiles, read_store, upsert_day
from bidscope.sources.tables import read_table

TAG_COLUMNS = [
    "sessionid", "adspacetype", "adspacetypename", "appid", "appname", "adplatformproviderid", "client",
    "networkmannerid", "ispid", "keywords", "rtbprovince", "rtbcity", "long", "lat",
]

DEFAULT_PROFILE_DAY = "2026-03-07"
DEFAULT_WINDOW = ("2026-02-25", "2026-03-03")

PROFILE_WINDOW_SUM_SQL = (
    "SELECT key, tag, CAST(SUM(weight) AS BIGINT) AS weight FROM ("
    "  SELECT key, unnest(map_keys(tags)) AS tag, unnest(map_values(tags)) AS weight FROM profile_history"
    "  WHERE day >= '{first}' AND day <= '{last}') GROUP BY key, tag"
).format(first=DEFAULT_WINDOW[0], last=DEFAULT_WINDOW[1])

TOP_KEYWORDS_SQL = r"""
  WITH pieces AS (
    SELECT unnest(string_split(keywords, '|')) AS keyword FROM bid_log
  ), counted AS (
    SELECT keyword, COUNT(*) AS ct FROM pieces
    WHERE length(keyword) BETWEEN 3 AND 8 AND keyword NOT IN (SELECT word FROM stop_words)
    GROUP BY keyword
  )
  SELECT keyword, ct, CAST(row_number() OVER (ORDER BY ct DESC, keyword) AS INTEGER) AS rank
  FROM counted ORDER BY ct DESC, keyword LIMIT 100"""


TAG_ALL_SQL = f"SELECT sessionid, tag, CAST(1 AS BIGINT) AS weight FROM ({tag_rows_sql('bid_log', 'sessionid')})"

SESSION_PROFILES_SQL = (
    "SELECT sessionid AS key, tag, CAST(COUNT(*) AS BIGINT) AS weight FROM ("
    f"{tag_rows_sql(f'(SELECT * FROM bid_log WHERE {HAS_ID_SQL})', 'sessionid')}) GROUP BY sessionid, tag"
)


def _family_sql(tags: str, source: str = "bid_log") -> str:
    return f"SELECT sessionid, tag, CAST(1 AS BIGINT) AS weight FROM (SELECT sessionid, unnest({tags}) AS tag FROM {source})"


_NB = not_blank_sql

TAG_AD_SLOT_SQL = _family_sql(
    "list_filter([CASE WHEN adspacetype > 0 THEN 'LC' || CASE WHEN adspacetype < 10 THEN '0' ELSE '' END "
    f"|| adspacetype END, CASE WHEN {_NB('adspacetypename')} THEN 'LN' || adspacetypename END], lambda x: x IS NOT NULL)"
)

TAG_CHANNEL_SQL = _family_sql("['CN' || adplatformproviderid]")

TAG_DEVICE_SQL = _family_sql(
    "[CASE client WHEN 1 THEN 'Andiord D00010001' WHEN 2 THEN 'Ios D00010002' WHEN 3 THEN 'wp D00010003' "
    "ELSE '其他 D00010004' END, "
    "CASE networkmannerid WHEN 1 THEN 'WIFI D00020001' WHEN 2 THEN '4G D00020002' WHEN 3 THEN '3G D00020003' "
    "WHEN 4 THEN '2G D00020004' ELSE '其他 D00020005' END, "
    "CASE ispid WHEN 1 THEN '移动 D00030001' WHEN 2 THEN '联通 D00030002' WHEN 3 THEN '电信 D00030003' "
    "ELSE '其他' END]"
)

TAG_REGION_SQL = _family_sql(
    f"list_filter([CASE WHEN {_NB('rtbprovince')} THEN 'ZP' || rtbprovince END, "
    f"CASE WHEN {_NB('rtbcity')} THEN 'ZC' || rtbcity END], lambda x: x IS NOT NULL)"
)

TAG_APP_SQL = (
    f"SELECT l.sessionid, 'APP' || CASE WHEN {_NB('l.appname')} THEN l.appname ELSE d.appname END AS tag, "
    f"CAST(1 AS BIGINT) AS weight FROM bid_log l LEFT JOIN ({APP_DICT_SQL}) d ON l.appid = d.appid "
    f"WHERE {_NB('l.appname')} OR {_NB('d.appname')}"
)

TAG_KEYWORDS_SQL = (
    "SELECT sessionid, kw AS tag, CAST(1 AS BIGINT) AS weight FROM "
    "(SELECT sessionid, unnest(string_split(keywords, '|')) AS kw FROM bid_log) "
    "WHERE length(kw) BETWEEN 3 AND 8 AND kw NOT IN (SELECT word FROM stop_words)"
)

STOPWORD_FILTER_SQL = (
    "SELECT sessionid, keyword FROM "
    "(SELECT sessionid, unnest(string_split(keywords, '|')) AS keyword FROM bid_log) "
    "WHERE keyword <> '' AND keyword NOT IN (SELECT word FROM stop_words)"
)

TAG_BUSINESS_AREA_SQL = (
    "SELECT sessionid, area AS tag, CAST(1 AS BIGINT) AS weight FROM ("
    f"  SELECT c.sessionid, unnest(g.areas) AS area FROM ({cells_sql('bid_log', 'sessionid')}) c "
    "  JOIN geo_cache g ON c.geohash = g.geohash) WHERE area IS NOT NULL"
)

DAILY_SESSION_PROFILES_SQL = (
    f"WITH new AS (SELECT key, map_from_entries(list(struct_pack(k := tag, v := weight))) AS tags, "
    f"'{DEFAULT_PROFILE_DAY}' AS day FROM ({SESSION_PROFILES_SQL}) GROUP BY key) "
    "SELECT key, tags, day FROM new UNION ALL SELECT h.key, h.tags, h.day FROM profile_history h "
    f"WHERE h.day <> '{DEFAULT_PROFILE_DAY}' OR h.key NOT IN (SELECT key FROM new)"
)


def _tag_log(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    return common.log(spark, data_dir, [*TAG_COLUMNS, *extra])


def _family(spark: SparkSession, data_dir: str, family: str, lookups: Lookups | None = None) -> DataFrame:
    return tag_stream(_tag_log(spark, data_dir), lookups or Lookups(), keys=["sessionid"], families=[family])


def tag_ad_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "slot")


def tag_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "app", Lookups(app_dict=common.app_dict(spark, data_dir)))


def tag_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "channel")


def tag_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "device")


def tag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "keywords", Lookups(stop_words=common.stop_words(spark, data_dir)))


def tag_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "region")


def tag_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return _family(spark, data_dir, "business_area", Lookups(geo_cache=common.geo_cache(spark, data_dir)))


def tag_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_stream(_tag_log(spark, data_dir), common.lookups(spark, data_dir), keys=["sessionid"])


def session_profiles(spark: SparkSession, data_dir: str, custom: Sequence[CustomFamily] = ()) -> DataFrame:
    log = _tag_log(spark, data_dir, id_columns())
    return Pr.session_profiles(log, common.lookups(spark, data_dir), custom=custom)


def daily_profiles_job(spark: SparkSession, data_dir: str, store_path: str, day: str,
                       custom: Sequence[CustomFamily] = ()) -> DataFrame:
    """The daily profile job: tag the log, sum per session, upsert as ``day`` into the store."""
    profiles = session_profiles(spark, data_dir, custom)
    upsert_day(spark, store_path, profiles, day)
    return read_store(spark, store_path)


def daily_session_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job run against a store seeded with the folder's stored profiles."""
    day = param(spark, "profiles.day", DEFAULT_PROFILE_DAY)
    store = fresh_path(spark, "profile-store")
    import_profiles(spark, read_table(spark, data_dir, "profile_history", ["key", "tags", "day"]), store)
    return daily_profiles_job(spark, data_dir, store, day)


def profile_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    first = param(spark, "profiles.first_day", DEFAULT_WINDOW[0])
    last = param(spark, "profiles.last_day", DEFAULT_WINDOW[1])
    return Pr.profile_window_sum(read_table(spark, data_dir, "profile_history", ["key", "tags", "day"]), first, last)


def stopword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty keyword token of every log row that is not a stop word: ``(sessionid, keyword)``.

    Unlike the keyword tags, tokens of any length are kept; only exact stop
    words are removed.
    """
    tokens = common.log(spark, data_dir, ["sessionid", "keywords"]) \
        .select("sessionid", F.explode(T.keyword_tokens()).alias("keyword"))
    return T.stopword_filter(tokens, common.stop_words(spark, data_dir), "keyword")


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.top_keywords(common.log(spark, data_dir, ["keywords"]), common.stop_words(spark, data_dir))


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored profiles in their text cell form: ``tag,weight,...`` sorted by tag, per key and day."""
    return Pr.profile_text(read_table(spark, data_dir, "profile_history", ["key", "tags", "day"]))


PROFILE_TEXT_SQL = (
    "SELECT key, day, string_agg(tag || ',' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS tags FROM ("
    "  SELECT key, day, unnest(map_keys(tags)) AS tag, unnest(map_values(tags)) AS weight FROM profile_history"
    ") GROUP BY key, day"
)
