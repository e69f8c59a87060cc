"""Reports on broadcasters and on the tag rules, drawn from several stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livecast.config import COHORT_NEW, MIN_ARCHIVE_S, TAG_WORD
from livecast.functions.tags import has_tag_word, is_tagged, mentions_word
from livecast.functions.times import seconds_between, utc_date
from livecast.operators import curate, metrics
from livecast.plans import duckdb_sql as q
from livecast.plans.videos import curated_videos
from livecast.sources import tables

COUNTED = ["broadcasts", "live_seconds", "total_views", "long_archives", "tagged_archives"]
FLAGS = ["known", "channel_tag", "description_word"]


def near_miss_tags(spark: SparkSession, root: str, word: str = TAG_WORD) -> DataFrame:
    """Tag spellings that contain the tag word but fail the whole-word rule, and who is missed through them.

    ``never_tagged`` broadcasters have no tagged sighting at all.
    """
    snaps = tables.snapshots(spark, root)
    near = F.array_distinct(F.filter("tags", lambda t: mentions_word(t, word)))
    missed = (
        snaps.where(~is_tagged(word=word)).select("id", "user_id", F.explode(near).alias("tag"))
        .groupBy("tag", "id", "user_id").agg(F.count("*").alias("sightings"))
    )
    tagged = snaps.where(is_tagged(word=word)).select("user_id").distinct().withColumn("tagged", F.lit(True))
    return missed.join(tagged, "user_id", "left").groupBy("tag").agg(
        F.sum("sightings").alias("sightings"),
        F.count_distinct("id").alias("broadcasts"),
        F.count_distinct("user_id").alias("broadcasters"),
        F.count_distinct(F.when(F.col("tagged").isNull(), F.col("user_id"))).alias("never_tagged"),
    )


def _facts(df: DataFrame, **measures: Column) -> DataFrame:
    """``user_id`` and all measures of the report; those not given are null."""
    counts = [measures.get(c, F.lit(None)).cast("long").alias(c) for c in COUNTED]
    return df.select("user_id", *counts, *(measures.get(c, F.lit(None)).cast("boolean").alias(c) for c in FLAGS))


def broadcaster_report(spark: SparkSession, root: str, word: str = TAG_WORD) -> DataFrame:
    """One line per broadcaster with stored stream ends: broadcasts, live time, views, tag coverage, and tag word.

    Every source adds its facts about a broadcaster, and one aggregation
    brings them together.
    """
    raw = tables.stream_ends(spark, root)
    typed = curate.typed_stream_ends(raw.where(F.col("cohort") == COHORT_NEW)).select("id", "user_id", "started_at", "ended_at")
    ended = F.col("ended_at")
    order = [ended.isNotNull(), F.coalesce(-F.unix_micros(ended), F.lit(0)), F.col("started_at").isNull(), F.col("started_at")]
    recorded = curate.pick_one(typed.where("id is not null"), ["id"], order)
    length = seconds_between("started_at", "ended_at")
    window = metrics.observation_window(recorded.withColumn("cohort", F.lit(COHORT_NEW)))
    videos = curated_videos(spark, root)
    archives = metrics.long_enough(metrics.archives_in_window(videos, window), MIN_ARCHIVE_S)
    matched = metrics.match_tagged(archives, recorded.withColumn("cohort", F.lit(COHORT_NEW)))
    one = F.lit(1)
    facts = [
        _facts(raw.select("user_id").distinct(), known=F.lit(True)),
        _facts(recorded, broadcasts=one, live_seconds=F.when(length >= 0, length)),
        _facts(videos, total_views=F.col("view_count")),
        _facts(matched, long_archives=one, tagged_archives=F.col("tagged").cast("int")),
        _facts(tables.channels(spark, root).withColumnRenamed("broadcaster_id", "user_id"), channel_tag=has_tag_word("tags", word)),
        _facts(tables.users(spark, root).withColumnRenamed("id", "user_id"), description_word=mentions_word("description", word)),
    ]
    rows = facts[0]
    for more in facts[1:]:
        rows = rows.unionByName(more)
    total = rows.groupBy("user_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTED), *(F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in FLAGS)
    )
    return total.where("known").select(
        "user_id", "broadcasts", "live_seconds", "total_views", "long_archives",
        F.try_divide(F.col("tagged_archives").cast("double"), F.col("long_archives")).alias("tag_share"),
        "channel_tag", "description_word",
    )


def hours_watched(spark: SparkSession, root: str, word: str = TAG_WORD) -> DataFrame:
    """Per broadcaster and UTC day: time live with the tag, time watched by all viewers, average and peak audience.

    A poll stands for the time until the next one. A broadcast listed twice in
    a poll counts once, with its larger audience.
    """
    times = tables.polls(spark, root).groupBy("poll_seq").agg(F.min("polled_at").alias("polled_at"))
    following = F.lead("polled_at").over(Window.orderBy("poll_seq"))  # the poll log is small: one row a poll
    polls = times.withColumn("seconds", F.coalesce(seconds_between("polled_at", following), F.lit(0)))
    listed = tables.snapshots(spark, root).where(is_tagged(word=word)).groupBy("user_id", "poll_seq", "id").agg(
        F.coalesce(F.max("viewer_count"), F.lit(0)).alias("viewers")
    )
    watched = listed.groupBy("user_id", "poll_seq").agg(F.sum("viewers").alias("audience")).join(polls, "poll_seq")
    return watched.groupBy("user_id", utc_date("polled_at").alias("day")).agg(
        F.sum("seconds").alias("live_seconds"), F.sum(F.col("audience") * F.col("seconds")).alias("viewer_seconds"),
        F.max("audience").alias("peak_viewers"),
    ).select(
        "user_id", "day", "live_seconds", "viewer_seconds",
        F.try_divide(F.col("viewer_seconds").cast("double"), F.col("live_seconds")).alias("average_viewers"), "peak_viewers",
    )


# Reference SQL (DuckDB) for the jobs above, over the stored tables.

NEAR_MISS_TAGS_SQL = f"""
WITH missed AS (
  SELECT id, user_id, unnest(list_distinct(list_filter(tags, lambda t: contains(upper(t), '{TAG_WORD.upper()}')))) AS tag
  FROM live_snapshots WHERE NOT {q.tagged()}),
tagged AS (SELECT DISTINCT user_id FROM live_snapshots WHERE {q.tagged()})
SELECT tag, count(*) AS sightings, count(DISTINCT id) AS broadcasts, count(DISTINCT user_id) AS broadcasters,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT user_id FROM tagged WHERE user_id IS NOT NULL)) AS never_tagged
FROM missed GROUP BY tag"""

BROADCASTER_REPORT_SQL = f"""WITH {q.TYPED_STREAMS}, {q.CURATED_VIDEOS},
recorded AS (
  SELECT id, user_id, started_at, ended_at FROM typed WHERE cohort = '{COHORT_NEW}' AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ended_at DESC NULLS FIRST, started_at NULLS LAST, user_id NULLS FIRST) = 1),
long_archives AS (
  SELECT user_id, stream_id IN (SELECT id FROM recorded) AS tagged FROM cv
  WHERE type = 'archive' AND duration_s > {MIN_ARCHIVE_S}
    AND created_at BETWEEN (SELECT min(started_at) FROM recorded) AND (SELECT max(started_at) FROM recorded)),
r AS (SELECT user_id, count(*) AS n, sum(greatest(date_diff('second', started_at, ended_at), 0)) AS s FROM recorded GROUP BY user_id),
v AS (SELECT user_id, sum(view_count) AS views FROM cv GROUP BY user_id),
a AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE tagged) AS tagged FROM long_archives GROUP BY user_id)
SELECT k.user_id, coalesce(r.n, 0) AS broadcasts, CAST(coalesce(r.s, 0) AS BIGINT) AS live_seconds,
       CAST(coalesce(v.views, 0) AS BIGINT) AS total_views, coalesce(a.n, 0) AS long_archives,
       CAST(a.tagged AS DOUBLE) / a.n AS tag_share,
       EXISTS (SELECT 1 FROM broadcaster_channels c WHERE c.broadcaster_id = k.user_id AND {q.has_word('c.tags')}) AS channel_tag,
       EXISTS (SELECT 1 FROM broadcaster_users u
               WHERE u.id = k.user_id AND contains(upper(u.description), '{TAG_WORD.upper()}')) AS description_word
FROM (SELECT DISTINCT user_id FROM stream_ends) k
LEFT JOIN r USING (user_id) LEFT JOIN v USING (user_id) LEFT JOIN a USING (user_id)"""

HOURS_WATCHED_SQL = f"""
WITH polls AS (
  SELECT poll_seq, {q.utc('min(polled_at)')} AS polled FROM poll_log GROUP BY poll_seq),
timed AS (
  SELECT p.*, coalesce(epoch(date_trunc('second', (SELECT min_by(n.polled, n.poll_seq) FROM polls n WHERE n.poll_seq > p.poll_seq)))
                       - epoch(date_trunc('second', p.polled)), 0) AS s FROM polls p),
audience AS (
  SELECT user_id, poll_seq, sum(v) AS v
  FROM (SELECT user_id, poll_seq, id, coalesce(max(viewer_count), 0) AS v FROM live_snapshots WHERE {q.tagged()} GROUP BY ALL) GROUP BY ALL)
SELECT user_id, CAST(polled AS DATE) AS day, CAST(sum(s) AS BIGINT) AS live_seconds, CAST(sum(v * s) AS BIGINT) AS viewer_seconds,
       CAST(sum(v * s) AS DOUBLE) / nullif(sum(s), 0) AS average_viewers, CAST(max(v) AS BIGINT) AS peak_viewers
FROM audience JOIN timed USING (poll_seq) GROUP BY user_id, CAST(polled AS DATE)"""
