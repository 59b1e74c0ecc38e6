"""Identity jobs over a data folder: edges, components, vertex payloads, unified profiles.

Ids to leave out of the graph (placeholders) come from the comma-separated
``spark.bidscope.identity.ignore`` setting; by default none are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.functions.ids import id_columns
from bidscope.operators import identity as I
from bidscope.plans import common
from bidscope.plans.profiling import TAG_COLUMNS
from bidscope.plans.sql_parts import USER_IDS_SQL, tag_rows_sql
from bidscope.session import param


def ignored_ids(spark: SparkSession) -> list[str]:
    raw = param(spark, "identity.ignore", "")
    return [x for x in raw.split(",") if x]


def _id_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.log(spark, data_dir, id_columns())


def _tag_id_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.log(spark, data_dir, [*TAG_COLUMNS, *id_columns()])


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.identity_edges(_id_log(spark, data_dir), ignored_ids(spark))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.id_components(_id_log(spark, data_dir), ignored_ids(spark))


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.component_members(connected_components(spark, data_dir))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member count of every identity component (the scalable summary of ``component_members``)."""
    return I.component_sizes(connected_components(spark, data_dir))


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.identity_vertices(_tag_id_log(spark, data_dir), common.lookups(spark, data_dir), ignored_ids(spark))


def component_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.component_join(identity_vertices(spark, data_dir), connected_components(spark, data_dir))


def unified_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The identity job: components of the id graph, and every user's summed tags."""
    ignore = ignored_ids(spark)
    components = I.id_components(_id_log(spark, data_dir), ignore)
    return I.unified_profiles(_tag_id_log(spark, data_dir), common.lookups(spark, data_dir), components, ignore)


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole unified profiles of the first users by name.

    Every component holds some row's first id, so the users are exactly the
    component ids; they are taken from the checkpointed component table.
    """
    n = int(param(spark, "identity.preview", "20"))
    ignore = ignored_ids(spark)
    components = I.id_components(_id_log(spark, data_dir), ignore)
    profiles = I.unified_profiles(_tag_id_log(spark, data_dir), common.lookups(spark, data_dir), components, ignore)
    return I.profile_preview(profiles, n, users=components.select(F.col("component").alias("user")))


IDENTITY_EDGES_SQL = (
    f"SELECT DISTINCT src, dst FROM (SELECT ids[1] AS src, unnest(ids) AS dst FROM "
    f"(SELECT {USER_IDS_SQL} AS ids FROM bid_log) WHERE len(ids) > 0)"
)


_ROWS_SQL = f"SELECT * FROM (SELECT *, {USER_IDS_SQL} AS ids FROM bid_log) WHERE len(ids) > 0"

# Components as a reachability closure: every id takes the smallest id it can
# reach. Quadratic in component size, which suits checking, not production.
CONNECTED_COMPONENTS_SQL = (
    "WITH RECURSIVE e AS ("
    f"  SELECT DISTINCT ids[1] AS a, unnest(ids) AS b FROM ({_ROWS_SQL})),"
    " u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),"
    " reach(id, c) AS (SELECT DISTINCT a, a FROM u UNION SELECT u.b, reach.c FROM reach JOIN u ON reach.id = u.a)"
    " SELECT id, min(c) AS component FROM reach GROUP BY id"
)

COMPONENT_MEMBERS_SQL = (
    f"SELECT component, list_sort(list(id)) AS members, COUNT(*) AS size FROM ({CONNECTED_COMPONENTS_SQL}) "
    "GROUP BY component"
)

COMPONENT_SIZES_SQL = f"SELECT component, COUNT(*) AS size FROM ({CONNECTED_COMPONENTS_SQL}) GROUP BY component"

UNIFIED_PROFILES_SQL = (
    f"WITH comp AS ({CONNECTED_COMPONENTS_SQL}), rows AS ({_ROWS_SQL}), contrib AS ("
    "  SELECT first_id, tag, 1 AS w FROM ("
    f"    {tag_rows_sql('(SELECT *, ids[1] AS first_id FROM rows)', 'first_id')})"
    "  UNION ALL SELECT ids[1], unnest(ids), 0 FROM rows)"
    " SELECT comp.component AS user, contrib.tag, CAST(SUM(w) AS BIGINT) AS weight FROM contrib "
    " JOIN comp ON contrib.first_id = comp.id GROUP BY comp.component, contrib.tag"
)

PROFILE_PREVIEW_SQL = (
    f"WITH p AS ({UNIFIED_PROFILES_SQL}) SELECT * FROM p WHERE user IN "
    "(SELECT DISTINCT user FROM p ORDER BY user LIMIT 20)"
)

IDENTITY_VERTICES_SQL = (
    f"WITH rows AS (SELECT row_number() OVER () AS rid, * FROM ({_ROWS_SQL})), tags AS ("
    f"  SELECT rid, tag, CAST(1 AS BIGINT) AS weight FROM ({tag_rows_sql('rows', 'rid')})"
    "  UNION ALL SELECT rid, unnest(ids), CAST(0 AS BIGINT) FROM rows),"
    " per_row AS (SELECT rid, list_sort(list(struct_pack(tag := tag, weight := weight))) AS tags FROM tags GROUP BY rid)"
    " SELECT r.ids[1] AS id, p.tags FROM rows r JOIN per_row p ON r.rid = p.rid"
    " UNION ALL SELECT id, [] FROM (SELECT unnest(ids[2:]) AS id FROM rows)"
)

COMPONENT_JOIN_SQL = (
    f"SELECT v.id, c.component, v.tags FROM ({IDENTITY_VERTICES_SQL}) v JOIN ({CONNECTED_COMPONENTS_SQL}) c "
    "ON v.id = c.id"
)
