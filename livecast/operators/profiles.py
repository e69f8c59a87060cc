"""Broadcaster profiles from user and channel lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livecast.config import TAG_WORD
from livecast.functions.tags import has_tag_word, mentions_word

PROFILE_COLUMNS = ["id", "login", "display_name", "broadcaster_type", "description", "_channel_tags"]


def project_channels(channels: DataFrame) -> DataFrame:
    """Channel lookups under the user table's key names, tags as ``_channel_tags``."""
    return channels.select(
        F.col("broadcaster_id").alias("id"),
        F.col("broadcaster_login").alias("login"),
        F.col("tags").alias("_channel_tags"),
    )


def build_profiles(users: DataFrame, channels: DataFrame) -> DataFrame:
    """Full outer join of users and channels on both id and login, compared exactly.

    Every matching pair gives one row; unmatched rows of either side appear
    once. A user whose login differs from the channel's gives two rows.
    Null keys match each other, as in a plain table merge.
    """
    u = users.select("id", "login", "display_name", "broadcaster_type", "description").alias("u")
    c = project_channels(channels).alias("c")
    cond = F.col("u.id").eqNullSafe(F.col("c.id")) & F.col("u.login").eqNullSafe(F.col("c.login"))
    return u.join(c, cond, "full").select(
        F.coalesce("u.id", "c.id").alias("id"),
        F.coalesce("u.login", "c.login").alias("login"),
        "u.display_name",
        "u.broadcaster_type",
        "u.description",
        "c._channel_tags",
    )


def tag_shares(profiles: DataFrame, word: str = TAG_WORD) -> DataFrame:
    """Share of all profiles whose channel tags carry the word as a whole tag,
    and share whose description mentions it. Non-matching nulls stay in the
    denominator; no profiles give null shares."""
    n = F.count("*")
    return profiles.agg(
        n.alias("profiles"),
        F.try_divide(F.count_if(has_tag_word("_channel_tags", word)).cast("double"), n.cast("double"))
        .alias("channel_tag_share"),
        F.try_divide(F.count_if(mentions_word("description", word)).cast("double"), n.cast("double"))
        .alias("description_share"),
    )
