"""Audience jobs: against plain SQL, and against brute force on made-up logs with a hub user."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from bidscope.operators import audience as A
from bidscope.operators import identity as I
from bidscope.plans import audience as plan
from conftest import assert_same
from helpers import log_rows

JOBS = [
    (plan.click_attribution, plan.CLICK_ATTRIBUTION_SQL),
    (plan.reach_frequency, plan.REACH_FREQUENCY_SQL),
    (plan.audience_click_index, plan.AUDIENCE_CLICK_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, sf001, duck, job, sql):
    assert_same(job(spark, sf001), duck, sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, job, sql):
    assert_same(job(spark, odd_dir), odd_duck, sql)


def made_up_rows(seed: int, n: int = 600) -> list[dict]:
    """A third of the rows share one IMEI (a hub user); times tie, are blank, and span several hours."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        device = {"imei": "hub"} if i % 3 == 0 else {} if i % 11 == 0 else {"mac": f"m{pick.randrange(40)}"}
        at = pick.choice(["", " "]) if i % 17 == 0 else f"2026-03-0{pick.randrange(1, 4)} 1{pick.randrange(4)}:0{pick.randrange(3)}:00"
        rows.append({**device, "sessionid": f"s{i}", "uuid": f"u{pick.randrange(n)}", "advertisersid": pick.randrange(3),
                     "requestdate": at, "requestmode": pick.choice([1, 2, 2, 3]), "iseffective": pick.choice([0, 1, 1, 1])})
    return rows + rows[:40]


def user_of(row: dict) -> str | None:
    return row.get("imei") or row.get("mac")


def test_attribution_against_brute_force(spark):
    rows = made_up_rows(1)
    log = log_rows(spark, rows)
    want = []
    for c in (r for r in rows if r["iseffective"] == 1 and r["requestmode"] == 3):
        before = [(r["requestdate"], r["uuid"]) for r in rows if r["iseffective"] == 1 and r["requestmode"] == 2
                  and user_of(r) and user_of(r) == user_of(c) and r["advertisersid"] == c["advertisersid"]
                  and r["requestdate"].strip() and c["requestdate"].strip() and r["requestdate"] <= c["requestdate"]]
        want.append((c["sessionid"], c["uuid"], c["advertisersid"], c["requestdate"], *(max(before) if before else (None, None))))
    got = A.click_attribution(log, I.id_components(log)).collect()
    assert Counter(map(tuple, got)) == Counter(want)
    assert any(w[4] is None for w in want) and any(w[4] == w[3] for w in want) and any(w[4] and w[4][:13] < w[3][:13] for w in want)


def test_attribution_leaves_out_ignored_ids(spark):
    rows = [{"imei": "000", "mac": m, "uuid": m, "requestdate": f"2026-03-01 10:00:0{i}", "requestmode": k, "iseffective": 1}
            for i, (m, k) in enumerate([("a", 2), ("b", 3), ("a", 3)])]
    log, ignore = log_rows(spark, rows), ["IM: 000"]
    got = {r.uuid: r.impression_uuid for r in A.click_attribution(log, I.id_components(log, ignore), ignore).collect()}
    assert got == {"a": "a", "b": None}


def test_reach_sums_to_the_impressions(spark):
    rows = made_up_rows(2)
    log = log_rows(spark, rows)
    got = A.reach_frequency(A.ad_contacts(log, I.id_components(log))).collect()
    seen = Counter((r["advertisersid"], user_of(r)) for r in rows if r["iseffective"] == 1 and r["requestmode"] == 2 and user_of(r))
    clicked = {(r["advertisersid"], user_of(r)) for r in rows if r["iseffective"] == 1 and r["requestmode"] == 3}
    want = Counter((a, n) for (a, _), n in seen.items())
    assert {(r.advertisersid, r.impressions): r.users for r in got} == want
    assert sum(r.clickers for r in got) == len(clicked & seen.keys())
    for a in range(3):
        assert sum(r.impressions * r.users for r in got if r.advertisersid == a) == sum(n for (b, _), n in seen.items() if b == a)


PROFILES, CONTACTS = "user string, tag string, weight long", "user string, advertisersid int, impressions long, clicks long"


def test_click_index_of_tags(spark):
    profiles = spark.createDataFrame([("a", "x", 3), ("b", "x", 1), ("b", "y", 1), ("c", "id", 0), ("d", "y", 1), ("a", "id", 0)], PROFILES)
    contacts = [("a", 1, 1, 2), ("a", 2, 0, 1), ("b", 1, 5, 0)]
    index = lambda rows: {r.tag: (r.users, r.clickers, r.click_index) for r in
                          A.audience_click_index(profiles, spark.createDataFrame(rows, CONTACTS)).collect()}
    assert index(contacts) == {"x": (2, 1, 200.0), "y": (2, 0, 0.0)}
    assert index(contacts[2:]) == {"x": (2, 0, None), "y": (2, 0, None)}


def made_up_audience() -> tuple[list[tuple], list[tuple]]:
    """Users with random tags; those who carry "golf" click advertiser 1, but every fourth of them has not yet."""
    pick = random.Random(6)
    profiles, contacts = [], []
    for i in range(200):
        user, golfer = f"u{i:03d}", i % 5 == 0
        tags = {f"t{pick.randrange(12)}" for _ in range(6)} | {"everyone"} | ({"golf", "clubs"} if golfer else set())
        profiles += [(user, t, pick.randrange(1, 5)) for t in sorted(tags)] + [(user, f"IM: {i}", 0)]
        contacts.append((user, 1, 2, int(golfer and i % 20 > 0)))
        contacts.append((user, 2, 1, int(i % 9 == 0)))
    return profiles, contacts


def likeness(profiles: list[tuple], contacts: list[tuple], profile_tags: int, prior: float) -> dict:
    """Scores of all users and advertisers, user by user."""
    own: dict = {}
    for user, tag, weight in profiles:
        if weight:
            own.setdefault(user, {})[tag] = math.log1p(weight)
    usual = Counter(t for tags in own.values() for t in tags)
    scores = {}
    for a in {c[1] for c in contacts}:
        clickers = {c[0] for c in contacts if c[1] == a and c[3]}
        having = Counter(t for u in clickers for t in own[u])
        share = {t: usual[t] / len(own) for t in usual}
        lift = {t: math.log((n + prior * share[t]) / ((len(clickers) + prior) * share[t])) for t, n in having.items()}
        lift = dict(sorted(((t, x) for t, x in lift.items() if x > 0), key=lambda p: (-p[1], p[0]))[:profile_tags])
        norm = math.hypot(*lift.values())
        for user, tags in own.items():
            if user not in clickers and tags.keys() & lift.keys():
                product = sum(x * lift.get(t, 0) for t, x in tags.items())
                scores[a, user] = product / norm / math.hypot(*tags.values())
    return scores


@pytest.mark.parametrize("profile_tags", [3, 200])
def test_lookalikes_against_brute_force_and_a_planted_audience(spark, profile_tags):
    profiles, contacts = made_up_audience()
    got = A.lookalike_audience(spark.createDataFrame(profiles, PROFILES), spark.createDataFrame(contacts, CONTACTS),
                               best=15, profile_tags=profile_tags).collect()
    want = likeness(profiles, contacts, profile_tags, 10.0)
    for a in (1, 2):
        found = [(r.user, r.score) for r in sorted(got, key=lambda r: r.rank) if r.advertisersid == a]
        best = sorted(((u, round(s, 12)) for (b, u), s in want.items() if b == a), key=lambda p: (-p[1], p[0]))[:15]
        assert [s for _, s in found] == pytest.approx([s for _, s in best]) and len(found) == len(best) == 15
    # The golfers who have not clicked yet come first.
    assert {r.user for r in got if r.advertisersid == 1 and r.rank <= 10} == {f"u{i:03d}" for i in range(0, 200, 20)}


def test_lookalikes_without_clickers_or_profiles(spark):
    profiles, contacts = made_up_audience()
    none = A.lookalike_audience(spark.createDataFrame(profiles, PROFILES), spark.createDataFrame(contacts, CONTACTS).where("clicks < 0"))
    assert none.collect() == []
    assert A.lookalike_audience(spark.createDataFrame([], PROFILES), spark.createDataFrame(contacts, CONTACTS)).collect() == []


def test_lookalike_profiles_are_not_written_as_a_whole(spark, sf0001, monkeypatch):
    staged, written = plan.staged, []
    monkeypatch.setattr(plan, "staged", lambda df, name: (written.append(name), staged(df, name))[1])
    plan.lookalike_audience(spark, sf0001)
    assert written == []
