"""Connected components against union-find, and the identity profile jobs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from bidscope.operators import identity as I
from bidscope.operators.profiles import session_profiles
from bidscope.plans import common
from bidscope.plans import identity as plan
from bidscope.plans.profiling import TAG_COLUMNS
from bidscope.functions.ids import id_columns
from helpers import log_rows


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def _components(spark, vertices, edges):
    vdf = spark.createDataFrame([(v,) for v in vertices], "id string")
    edf = spark.createDataFrame(edges or [("", "")], "src string, dst string")
    if not edges:
        edf = edf.limit(0)
    return {r.id: r.component for r in I.connected_components(vdf, edf).collect()}


def test_two_component_graph(spark):
    ids = [1, 2, 6, 9, 133, 138, 16, 44, 21, 5, 7, 158, 999]
    edges = [(1, 133), (2, 133), (6, 133), (9, 133), (6, 138), (16, 138), (44, 138), (21, 138), (5, 158), (7, 158),
             (999, 999), (5, 158)]
    name = lambda i: f"v{i:04d}"
    got = _components(spark, [name(i) for i in ids], [(name(a), name(b)) for a, b in edges])
    assert {k for k, v in got.items() if v == name(1)} == {name(i) for i in [1, 2, 6, 9, 16, 21, 44, 133, 138]}
    assert {k for k, v in got.items() if v == name(5)} == {name(i) for i in [5, 7, 158]}
    assert got[name(999)] == name(999)


def test_hash_collision_ids_stay_apart(spark):
    got = _components(spark, ["IM: Aa", "IM: BB"], [("IM: Aa", "IM: Aa")])
    assert got == {"IM: Aa": "IM: Aa", "IM: BB": "IM: BB"}


def test_long_chain(spark):
    vs = [f"n{i:05d}" for i in range(1000)]
    rnd = random.Random(3)
    order = vs[:]
    rnd.shuffle(order)
    edges = list(zip(order, order[1:]))
    got = _components(spark, vs, edges)
    assert set(got.values()) == {"n00000"}


def test_random_graphs(spark):
    rnd = random.Random(11)
    for n, m in [(200, 150), (300, 400), (50, 10)]:
        vs = [f"x{i}" for i in range(n)]
        edges = [(rnd.choice(vs), rnd.choice(vs)) for _ in range(m)]
        assert _components(spark, vs, edges) == union_find(vs, edges)


def test_ids_with_one_link_left_drop_out_of_the_rounds(spark, monkeypatch):
    vs = [f"n{i:03d}" for i in range(400)]
    # A hub with 300 ids, and a chain that takes several rounds.
    edges = [(vs[0], v) for v in vs[1:301]] + [(vs[300 + (7 * i) % 97], vs[300 + (7 * i + 7) % 97]) for i in range(96)]
    large_star, sizes = I._large_star, []
    monkeypatch.setattr(I, "_large_star", lambda current: (sizes.append(current.count()), large_star(current))[1])
    assert _components(spark, vs, edges) == union_find(vs, edges)
    assert sizes[0] == 396 and len(sizes) > 1 and max(sizes[1:]) < 100


def test_log_rows_meet_their_users_before_they_become_tags(spark, sf0001):
    profiles = plan.unified_profiles(spark, sf0001)
    assert not re.search(r"hashpartitioning\(first_id#\d+, tag#", str(profiles._jdf.queryExecution()))


def test_log_components_match_union_find(spark, sf001):
    log = common.log(spark, sf001, id_columns())
    rows = I.rows_with_ids(log).select("ids").collect()
    vs = {i for r in rows for i in r.ids}
    edges = [(r.ids[0], i) for r in rows for i in r.ids]
    want = union_find(vs, edges)
    got = {r.id: r.component for r in plan.connected_components(spark, sf001).collect()}
    assert got == want


def test_ignored_ids_do_not_merge(spark):
    rows = [{"imei": "000000000000000", "mac": "m1"}, {"imei": "000000000000000", "mac": "m2"}]
    log = log_rows(spark, rows)
    comps = {r.id: r.component for r in I.id_components(log).collect()}
    assert comps["MC: m1"] == comps["MC: m2"]
    comps = {r.id: r.component for r in I.id_components(log, ignore=["IM: 000000000000000"]).collect()}
    assert comps == {"MC: m1": "MC: m1", "MC: m2": "MC: m2"}


def test_unified_weight_equals_session_weight(spark, sf001):
    """Every row with an id contributes the same tags to its session and to its user."""
    lookups = common.lookups(spark, sf001)
    log = common.log(spark, sf001, [*TAG_COLUMNS, *id_columns()])
    users = plan.unified_profiles(spark, sf001).agg(F.sum("weight")).first()[0]
    sessions = session_profiles(log, lookups).agg(F.sum("weight")).first()[0]
    assert users == sessions


def test_vertices_carry_tags_once(spark):
    rows = [{"sessionid": "s", "imei": "i1", "idfa": "f1", "adplatformproviderid": 7}]
    from bidscope.operators.tags import Lookups

    verts = {r.id: r.tags for r in I.identity_vertices(log_rows(spark, rows), Lookups()).collect()}
    assert verts["ID: f1"] == []
    tags = [(t.tag, t.weight) for t in verts["IM: i1"]]
    assert ("CN7", 1) in tags and ("IM: i1", 0) in tags and ("ID: f1", 0) in tags
    assert tags == sorted(tags)


def test_preview_takes_whole_profiles(spark):
    prof = spark.createDataFrame([(f"u{i % 30:02d}", f"t{i}", 1) for i in range(90)], "user string, tag string, weight long")
    out = I.profile_preview(prof, 20).collect()
    assert {r.user for r in out} == {f"u{i:02d}" for i in range(20)}
    assert len(out) == 60


def test_hub_id_on_a_third_of_the_rows(spark):
    # Made-up rows: one IMEI shared by a third of the rows (a hub), the rest in pairs by MAC.
    rows = [{"imei": "hub", "mac": f"m{i}"} for i in range(100)]
    rows += [{"imei": f"i{i}", "mac": f"n{i // 2}"} for i in range(200)]
    log = log_rows(spark, rows)
    ids = [[f"IM: {r['imei']}", f"MC: {r['mac']}"] for r in rows]
    vs = {i for r in ids for i in r}
    want = union_find(vs, [(r[0], i) for r in ids for i in r])
    comps = I.id_components(log)
    assert {r.id: r.component for r in comps.collect()} == want
    sizes = sorted((r.size for r in I.component_sizes(comps).collect()), reverse=True)
    assert sizes[0] == 101 and sizes[1:] == [3] * 100


def test_hub_joins_are_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    I.ensure_checkpoint_dir(spark)
    hub = spark.range(1, 200_001, numPartitions=8)
    below = hub.select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    above = hub.select(F.lit(300_000).cast("long").alias("src"), F.col("id").alias("dst"))
    components = hub.select("id", F.lit(0).cast("long").alias("component")).unionByName(
        spark.range(1).select("id", F.col("id").alias("component"))).checkpoint()
    vertices = hub.select((F.col("id") > 200_000).cast("long").alias("id"), F.array("id").alias("tags"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = [I._large_star(below), I._small_star(above), I.component_join(vertices, components)]
        for df in joined:
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_identity_vertices_of_a_repartitioned_log(spark, sf0001):
    log, lookups = plan._tag_id_log(spark, sf0001), common.lookups(spark, sf0001)
    rows = lambda df: sorted(str(r) for r in df.collect())
    assert rows(I.identity_vertices(log.repartition(7), lookups)) == rows(I.identity_vertices(log, lookups))


def test_only_first_ids_that_share_an_id_take_part_in_the_rounds(spark, monkeypatch):
    pick = random.Random(5)
    rows = [{"imei": f"i{n}", "mac": f"m{n}", "idfa": f"a{n}"} for n in range(40)]
    rows += [{"imei": pick.choice(["", f"i{pick.randrange(40)}"]), "mac": f"m{pick.randrange(40)}", "openudid": f"{pick.randrange(60)}"}
             for _ in range(12)]
    log, seen, rounds = log_rows(spark, rows), [], I.connected_components

    def watched(vertices, edges, **options):
        seen.extend(tuple(e) for e in edges.distinct().collect())
        return rounds(vertices, edges, **options)

    monkeypatch.setattr(I, "connected_components", watched)
    got = {r.id: r.component for r in I.id_components(log).collect()}
    edges = [tuple(e) for e in I.identity_edges(log).collect()]
    want = {r.id: r.component for r in rounds(None, spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == want
    firsts = {}
    for src, dst in edges:
        firsts.setdefault(dst, set()).add(src)
    assert set(seen) == {(src, min(group)) for group in firsts.values() for src in group if src != min(group)}
