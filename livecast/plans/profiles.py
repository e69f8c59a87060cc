"""Jobs over the user and channel lookups of known broadcasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livecast.functions.tags import has_tag_word, mentions_word
from livecast.operators import profiles
from livecast.plans import duckdb_sql as q
from livecast.session import output_dir
from livecast.sources import table_log, tables


def profiles_of(spark: SparkSession, root: str) -> DataFrame:
    """Broadcaster profiles: users and channels joined on id and login."""
    return profiles.build_profiles(tables.users(spark, root), tables.channels(spark, root))


def build_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Write the curated profiles table and return it as written."""
    return table_log.save(profiles_of(spark, root), output_dir(spark, "profiles", root)).select(*profiles.PROFILE_COLUMNS)


def profile_tag_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of profiles with the tag word among channel tags, and in descriptions."""
    return profiles.tag_shares(profiles_of(spark, root))


def description_keyword_profiles(spark: SparkSession, root: str) -> DataFrame:
    """User rows whose description mentions the tag word, in any case."""
    return tables.users(spark, root).where(mentions_word("description")).select("id", "login", "description")


def channel_tag_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Channels whose tag list holds the tag word as a whole element."""
    return tables.channels(spark, root).where(has_tag_word("tags")).select(
        "broadcaster_id", "broadcaster_login", "tags"
    )


# Reference SQL (DuckDB) for the jobs above, over the stored tables.

PROFILES_SQL = """
SELECT coalesce(u.id, c.broadcaster_id) AS id, coalesce(u.login, c.broadcaster_login) AS login,
       u.display_name, u.broadcaster_type, u.description, c.tags AS _channel_tags
FROM broadcaster_users u FULL OUTER JOIN broadcaster_channels c
  ON u.id IS NOT DISTINCT FROM c.broadcaster_id AND u.login IS NOT DISTINCT FROM c.broadcaster_login"""

PROFILE_TAG_SHARES_SQL = f"""
WITH p AS ({PROFILES_SQL})
SELECT count(*) AS profiles,
       CAST(count(*) FILTER (WHERE {q.has_word('_channel_tags')}) AS DOUBLE) / NULLIF(count(*), 0) AS channel_tag_share,
       CAST(count(*) FILTER (WHERE coalesce(contains(upper(description), 'VTUBER'), false)) AS DOUBLE)
         / NULLIF(count(*), 0) AS description_share
FROM p"""

DESCRIPTION_KEYWORD_PROFILES_SQL = """
SELECT id, login, description FROM broadcaster_users WHERE coalesce(contains(upper(description), 'VTUBER'), false)"""

CHANNEL_TAG_PROFILES_SQL = f"""
SELECT broadcaster_id, broadcaster_login, tags FROM broadcaster_channels WHERE {q.has_word('tags')}"""
