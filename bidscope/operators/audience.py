"""What merged users saw and clicked: attribution of clicks, reach, what clickers have in common, and users like them.

Users are the components of the device-id graph (``operators.identity``); a log
row belongs to the user of its first device id. An impression is an effective
row of request mode 2, a click one of mode 3. One placeholder id can put a
third of all rows under one user, so nothing here gathers or sorts a user's
rows in one task: counts are summed per id before they meet the users, and
times are compared hour by hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidscope.functions.text import not_blank
from bidscope.operators.identity import row_ids
from bidscope.sinks.files import staged

IMPRESSION, CLICK = 2, 3
HOUR_CHARS = 13  # of "yyyy-MM-dd HH:mm:ss"
EVENT_COLUMNS = ["sessionid", "uuid", "advertisersid", "requestdate", "requestmode", "iseffective"]


def effective(mode: int) -> Column:
    return (F.col("iseffective") == 1) & (F.col("requestmode") == mode)


def _first_id(ignore: Sequence[str]) -> Column:
    return F.get(row_ids(ignore), F.lit(0))


def _users(components: DataFrame) -> DataFrame:
    return components.select(F.col("id").alias("first_id"), F.col("component").alias("user"))


def click_attribution(log: DataFrame, components: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Every click with the last impression of the same user and advertiser at or before it.

    Returns (sessionid, uuid, advertisersid, clicked_at, impression_at,
    impression_uuid), one row per click row, repeated ones too. Times are
    compared as text and an equal time counts; of impressions at the same
    time the greatest uuid is named. Both impression columns are null if there is
    none, if the click has no device id, or if its time is blank; impressions
    with a blank time are ignored.

    A user's events with an advertiser are looked at one hour at a time. Each
    hour starts from the last impression of the hours before it, which is put
    among its events, so the longest sort is one hour of one user and advertiser.
    """
    clicks = log.where(effective(CLICK))
    usable = not_blank("requestdate") & F.col("first_id").isNotNull()
    seen = F.struct(F.col("requestdate").alias("at"), F.col("uuid").alias("uuid"))
    rows = log.where(effective(IMPRESSION) | effective(CLICK)).withColumn("first_id", _first_id(ignore)).where(usable)
    events = staged(rows.select(
        "first_id", "sessionid", "uuid", "advertisersid", F.col("requestdate").alias("at"),
        F.substring("requestdate", 1, HOUR_CHARS).alias("hour"), F.when(effective(IMPRESSION), seen).alias("seen"),
    ).join(_users(components), "first_id").drop("first_id"), "ad-events")

    key = ["user", "advertisersid"]
    before = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*key, "hour").agg(F.max("seen").alias("last")).select(
        *key, "hour", F.max("last").over(before).alias("seen")).where("seen IS NOT NULL")
    # The default frame of an ordered window ends with the rows of the same time.
    so_far = Window.partitionBy(*key, "hour").orderBy("at")
    matched = events.withColumn("click", F.col("seen").isNull()).unionByName(
        carried.withColumns({"at": F.col("seen")["at"], "click": F.lit(False)}), allowMissingColumns=True
    ).withColumn("last", F.max("seen").over(so_far)).where("click")
    found = matched.select("sessionid", "uuid", "advertisersid", F.col("at").alias("clicked_at"),
                           F.col("last")["at"].alias("impression_at"), F.col("last")["uuid"].alias("impression_uuid"))
    none = F.lit(None).cast("string")
    unusable = clicks.withColumn("first_id", _first_id(ignore)).where(~usable).select(
        "sessionid", "uuid", "advertisersid", F.col("requestdate").alias("clicked_at"),
        none.alias("impression_at"), none.alias("impression_uuid"))
    return found.unionByName(unusable)


def ad_contacts(log: DataFrame, components: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """(user, advertisersid, impressions, clicks) of every user and advertiser with either; rows without ids are left out."""
    counted = log.where(effective(IMPRESSION) | effective(CLICK)).select(
        _first_id(ignore).alias("first_id"), "advertisersid", "requestmode").where("first_id IS NOT NULL")
    per_id = counted.groupBy("first_id", "advertisersid").agg(
        F.count_if(F.col("requestmode") == IMPRESSION).alias("impressions"),
        F.count_if(F.col("requestmode") == CLICK).alias("clicks"))
    return per_id.join(_users(components), "first_id").groupBy("user", "advertisersid").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))


def reach_frequency(contacts: DataFrame) -> DataFrame:
    """(advertisersid, impressions, users, clickers): how many users had each number of impressions, from ``ad_contacts``."""
    return contacts.where("impressions > 0").groupBy("advertisersid", "impressions").agg(
        F.count("*").alias("users"), F.count_if(F.col("clicks") > 0).alias("clickers"))


def carried_tags(profiles: DataFrame) -> DataFrame:
    """(user, tag, weight) without the device ids, which unified profiles list at weight 0."""
    return profiles.where("weight > 0").select("user", "tag", "weight")


def clicking_users(contacts: DataFrame) -> DataFrame:
    """(advertisersid, user) of every user who clicked an ad of that advertiser, from ``ad_contacts``."""
    return contacts.where("clicks > 0").select("advertisersid", "user")


def audience_click_index(profiles: DataFrame, contacts: DataFrame) -> DataFrame:
    """(tag, users, clickers, click_index): how much likelier than average a tag's carriers are to click.

    100 is the share of clickers among all users of ``profiles`` (from
    ``unified_profiles``); without any clicker the index is null. A tag's
    weight doesn't matter, so repeated log rows change nothing.
    """
    clickers = clicking_users(contacts).select("user").distinct().withColumn("clicked", F.lit(1))
    # One row per user and tag, and the row of each user as a whole under the null tag.
    rows = carried_tags(profiles).select("user", "tag").unionByName(
        profiles.select("user", F.lit(None).cast("string").alias("tag")).distinct())
    counted = staged(rows.join(clickers, "user", "left").groupBy("tag").agg(
        F.count("*").alias("users"), F.count("clicked").alias("clickers")), "tag-clicks")
    whole = counted.where("tag IS NULL").select(F.try_divide("clickers", "users").alias("average"))
    return counted.where("tag IS NOT NULL").join(F.broadcast(whole)).select(
        "tag", "users", "clickers",
        F.when(F.col("average") > 0, 100 * (F.col("clickers") / F.col("users")) / F.col("average")).alias("click_index"))


def lookalike_audience(profiles: DataFrame, contacts: DataFrame, best: int = 100, profile_tags: int = 200,
                       prior: float = 10.0) -> DataFrame:
    """(advertisersid, rank, user, score, clickers): the ``best`` users who never clicked, by likeness to those who did.

    An advertiser's profile holds the ``profile_tags`` tags that its clickers
    carry most disproportionately: a tag weighs the logarithm of how much more
    common it is among them than among all users, pulled towards 0 as if
    ``prior`` average users had clicked too. The score is the cosine, from 0 to
    1, of this profile and the user's own tags, which weigh log(1 + count).
    Ties go to the smaller user. Advertisers without clickers, and users who
    share no tag with a profile, have no rows.

    Users are never compared with each other: each tag of a user meets only
    the advertisers whose profile has it.
    """
    carried = staged(carried_tags(profiles).withColumn("weight", F.log1p("weight")), "carried-tags")
    clicked = staged(clicking_users(contacts), "clicked")
    sizes = clicked.groupBy("advertisersid").agg(F.count("*").alias("clickers"))
    lengths = carried.groupBy("user").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    everyone = lengths.count()

    usual = carried.groupBy("tag").agg((F.count("*") / F.lit(max(everyone, 1))).alias("usual"))
    lift = F.log((F.col("having") + prior * F.col("usual")) / ((F.col("clickers") + prior) * F.col("usual")))
    per_advertiser = Window.partitionBy("advertisersid")
    traits = staged(
        carried.join(clicked, "user").groupBy("advertisersid", "tag").agg(F.count("*").alias("having"))
        .join(usual, "tag").join(sizes, "advertisersid").withColumn("lift", lift).where("lift > 0")
        .withColumn("place", F.row_number().over(per_advertiser.orderBy(F.desc("lift"), "tag"))).where(F.col("place") <= profile_tags)
        .select("advertisersid", "tag", "clickers", (F.col("lift") / F.sqrt(F.sum(F.col("lift") * F.col("lift")).over(per_advertiser))).alias("lift")),
        "advertiser-profiles")

    likeness = carried.join(traits, "tag").groupBy("user", "advertisersid", "clickers").agg(
        F.sum(F.col("weight") * F.col("lift")).alias("product"))
    scored = likeness.join(clicked, ["user", "advertisersid"], "left_anti").join(lengths, "user") \
        .withColumn("score", F.round(F.col("product") / F.col("length"), 12))
    ranked = scored.withColumn("rank", F.row_number().over(per_advertiser.orderBy(F.desc("score"), "user")))
    return ranked.where(F.col("rank") <= best).select("advertisersid", "rank", "user", "score", "clickers")
