"""Identity resolution: merge device ids seen in one log row into users.

The graph has a vertex per prefixed device id and an edge from each row's
first id to each of its ids. Users are the connected components, each named
by its smallest id (binary string order, which is code-point order).

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a few grouped aggregations and joins over the edge list, the
number of rounds grows with the logarithm of the component size rather than
its diameter. Ids with a single link left drop out after each round and later
take the component of the id they point to, and every round's edges are checkpointed to the shared
checkpoint folder, which cuts the lineage and survives lost executors. Hub
ids (placeholders shared by many devices) make one key large in joins. Adaptive
execution splits such a key only where both sides of the join are plain
shuffles, so every table aggregated by the join key is checkpointed first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.ids import all_user_ids, id_columns
from bidscope.operators.tags import Lookups, tag_stream
from bidscope.session import ensure_checkpoint_dir, fresh_path

MAX_ROUNDS = 64


def row_ids(ignore: Sequence[str] = ()) -> Column:
    """A row's ids in priority order, without those in ``ignore`` (placeholders such as an all-zero IMEI)."""
    ids = all_user_ids()
    if ignore:
        banned = F.array(*[F.lit(i) for i in ignore])
        ids = F.filter(ids, lambda x: ~F.array_contains(banned, x))
    return ids


def rows_with_ids(log: DataFrame, keep: Sequence[str] = (), ignore: Sequence[str] = ()) -> DataFrame:
    """Rows having at least one id, with ``ids`` (priority order) and ``first_id``.

    Ids listed in ``ignore`` are removed first, so they cannot merge strangers.
    """
    return (
        log.select(*keep, row_ids(ignore).alias("ids"))
        .where(F.size("ids") > 0)
        .withColumn("first_id", F.col("ids").getItem(0))
    )


def identity_edges(log: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Distinct (src, dst): a row's first id to each of its ids, itself included."""
    rows = rows_with_ids(log.select(*id_columns()), ignore=ignore)
    return rows.select(F.col("first_id").alias("src"), F.explode("ids").alias("dst")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest id of the node's neighbourhood."""
    both = _both_ways(edges)
    mins = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m")).checkpoint()
    # Repeated edges are removed by the small-star step that always follows.
    return both.where(F.col("dst") > F.col("src")).join(mins, "src") \
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = _both_ways(edges).where(F.col("dst") < F.col("src"))
    mins = down.groupBy("src").agg(F.min("dst").alias("m")).checkpoint()
    to_min = down.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    self_to_min = mins.select("src", F.col("m").alias("dst"))
    return to_min.unionByName(self_to_min).where(F.col("src") != F.col("dst")).distinct()


def _without_leaves(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Small-star output (every edge points to a smaller id) as (leaves, rest).

    A leaf has one edge out and none in, so it is in the component of the id
    it points to, whatever becomes of that. Both results have the edges' columns.
    """
    ends = edges.select(F.col("src").alias("node"), F.col("dst").alias("to"), F.lit(0).alias("inn")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(None).alias("to"), F.lit(1).alias("inn")))
    nodes = ends.groupBy("node").agg(F.count("to").alias("out"), F.max("inn").alias("inn"), F.min("to").alias("to")).checkpoint()
    leaf = (F.col("out") == 1) & (F.col("inn") == 0)
    inner = nodes.where((F.col("out") > 0) & ~leaf).select(F.col("node").alias("src"))
    return nodes.where(leaf).select(F.col("node").alias("src"), F.col("to").alias("dst")), edges.join(inner, "src").checkpoint()


def connected_components(vertices: DataFrame | None, edges: DataFrame, max_rounds: int = MAX_ROUNDS,
                         edges_distinct: bool = False) -> DataFrame:
    """(id, component) for every vertex; component = smallest id of its undirected component.

    ``vertices`` has an ``id`` column, ``edges`` ``src`` and ``dst`` columns
    of the same type; with ``vertices=None`` the ends of the edges are the
    vertices. Isolated vertices and self-loops are their own component.
    ``edges_distinct`` says the edges hold no repeats, which saves a shuffle.
    Raises if the rounds do not converge within ``max_rounds``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    start = edges.select("src", "dst")
    # Self-loops stay in the first checkpoint, where they can name vertices;
    # the rounds read it without them.
    start = (start if edges_distinct else start.distinct()).checkpoint()
    if vertices is None:
        vertices = start.select(F.col("src").alias("id")).unionByName(start.select(F.col("dst").alias("id")))
    current, followers = start.where(F.col("src") != F.col("dst")), []
    for _ in range(max_rounds):
        leaves, current = _without_leaves(_small_star(_large_star(current).checkpoint()).checkpoint())
        followers.append(leaves)
        if current.isEmpty():
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # The last leaves point to the smallest ids of their components, earlier ones to such an id or a later leaf.
    labels = followers.pop().select(F.col("src").alias("id"), F.col("dst").alias("component"))
    for leaves in reversed(followers):
        found = leaves.join(labels.withColumnRenamed("id", "dst"), "dst", "left") \
            .select(F.col("src").alias("id"), F.coalesce("component", "dst").alias("component"))
        labels = labels.unionByName(found).checkpoint()
    return vertices.select("id").distinct().join(labels, "id", "left") \
        .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component"))


def id_components(log: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Components of the identity graph of ``log``: one row per distinct id.

    The log is scanned once: every id of a row is the end of an edge from the
    row's first id (itself included), so the distinct edge list, written once
    to the checkpoint folder, also names every vertex. Most ids are only ever
    seen with one first id and follow it wherever it goes; only first ids that
    share an id, each linked to the smallest of them, take part in the rounds.
    The result is checkpointed too: joins on its ids can then split a hub id.
    """
    ensure_checkpoint_dir(log.sparkSession)
    edges = identity_edges(log, ignore).checkpoint()
    owned = edges.groupBy(F.col("dst").alias("id")).agg(
        F.min("src").alias("owner"), (F.min("src") != F.max("src")).alias("shared")).checkpoint()
    shared = owned.where("shared").select(F.col("id").alias("dst"), "owner")
    links = edges.join(shared, "dst").where("src != owner").select("src", F.col("owner").alias("dst"))
    merged = connected_components(None, links).select(F.col("id").alias("owner"), F.col("component").alias("root")).checkpoint()
    rooted = owned.join(merged, "owner", "left").select("id", F.coalesce("root", "owner").alias("root")).checkpoint()
    names = rooted.groupBy("root").agg(F.min("id").alias("component")).checkpoint()
    return rooted.join(names, "root").select("id", "component").checkpoint()


def component_members(components: DataFrame) -> DataFrame:
    """One row per component: its distinct member ids, sorted, and their count."""
    return components.groupBy("component").agg(
        F.sort_array(F.collect_set("id")).alias("members"),
        F.count(F.lit(1)).alias("size"),
    )


def component_sizes(components: DataFrame) -> DataFrame:
    """One row per component: its id and member count, without gathering the members.

    A partially aggregated count, so a hub component of any size is one
    counter per task rather than one large row.
    """
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def unified_profiles(log: DataFrame, lookups: Lookups, components: DataFrame,
                     ignore: Sequence[str] = ()) -> DataFrame:
    """(user, tag, weight): every row's tags summed over its identity component, and the user's ids at weight 0.

    ``components`` are those of the same log. Rows meet them before they are
    taken apart into tags, so a row moves once for the join and not once for
    each of its tags; the ids come from the table itself.
    """
    rows = rows_with_ids(log, keep=log.columns, ignore=ignore).join(components.withColumnRenamed("id", "first_id"), "first_id")
    tags = tag_stream(rows, lookups, keys=["component"])
    ids = components.select("component", F.col("id").alias("tag"), F.lit(0).cast("long").alias("weight"))
    return tags.unionByName(ids).groupBy(F.col("component").alias("user"), "tag").agg(F.sum("weight").cast("long").alias("weight"))


def identity_vertices(log: DataFrame, lookups: Lookups, ignore: Sequence[str] = ()) -> DataFrame:
    """(id, tags) per (row, id): the row's first id carries its sorted tags plus its ids at weight 0.

    Rows are numbered so each row's tags can be gathered, and written once with
    their numbers: every tag branch sees the same ones, whatever ``log`` is
    made of, and the log is read once. Tags are keyed by (row number, first id): every row has its ids as weight-0
    tags, so the per-row groups already name each row's first id and no join
    back to the rows is needed.
    """
    numbered = log.withColumn("_rid", F.monotonically_increasing_id())
    rows = rows_with_ids(numbered, keep=numbered.columns, ignore=ignore).drop(*id_columns())
    path = fresh_path(log.sparkSession, "numbered-rows")
    rows.write.parquet(path)
    rows = log.sparkSession.read.schema(rows.schema).parquet(path)
    keys = ["_rid", "first_id"]
    tags = tag_stream(rows, lookups, keys=keys).unionByName(
        rows.select(*keys, F.explode("ids").alias("tag"), F.lit(0).cast("long").alias("weight"))
    )
    first = tags.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("tag", "weight"))).alias("tags")) \
        .select(F.col("first_id").alias("id"), "tags")
    others = rows.select(F.posexplode("ids").alias("_pos", "id")).where(F.col("_pos") > 0).select(
        "id", F.array().cast("array<struct<tag:string,weight:bigint>>").alias("tags")
    )
    return first.unionByName(others)


def component_join(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """Each vertex payload with its component: (id, component, tags)."""
    return vertices.join(components.select("id", "component"), "id", "inner").select("id", "component", "tags")


def profile_preview(profiles: DataFrame, n: int = 20, user_col: str = "user",
                    users: DataFrame | None = None) -> DataFrame:
    """Every row of the ``n`` users with the smallest names: whole profiles, not ``n`` rows.

    ``users`` may name the profiles' users (column ``user_col``) from a cheaper
    source, such as the component table, so the profiles are evaluated once.
    """
    first_users = (profiles if users is None else users).select(user_col).distinct().orderBy(user_col).limit(n)
    return profiles.join(F.broadcast(first_users), user_col, "left_semi")
