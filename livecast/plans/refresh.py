"""The collector's two regular refreshes, each as one job over its stored inputs.

Both keep their tables in the output folder (``livecast.output.dir``), where
the next run finds them. A second run on the same input changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livecast.config import COHORT_NEW
from livecast.functions.times import utc_date
from livecast.operators import curate, fetches
from livecast.plans import duckdb_sql as q
from livecast.plans.snapshots import store_ended
from livecast.plans.videos import merged_videos
from livecast.session import checkpoint_dir, output_dir
from livecast.sources import table_log, tables

log = logging.getLogger(__name__)

BROADCAST_COLUMNS = ["user_id", "title", "viewer_count", "started_at", "ended_at"]


def refresh_broadcasts(spark: SparkSession, root: str) -> DataFrame:
    """Turn the poll snapshots into ended sessions, store them by end day, and rebuild the curated broadcasts.

    The newer collector's stored ends and the new ones together give one row
    per broadcast: the latest end, a missing one beating every time.
    """
    new = store_ended(spark, root, output_dir(spark, "newer_ends", root)).withColumnRenamed("_custom_ended_at", "ended_at")
    stored = curate.typed_stream_ends(tables.read_streams(spark, root, COHORT_NEW))
    rows = stored.select("id", *BROADCAST_COLUMNS).unionByName(new.select("id", *BROADCAST_COLUMNS))
    rest = [c for name in ("started_at", "user_id") for c in (F.col(name).isNull(), F.col(name))]
    best = curate.pick_one(rows.where("id is not null"), ["id"], [*curate.stream_order(), *rest])
    return table_log.save(best.select("id", *BROADCAST_COLUMNS), output_dir(spark, "refreshed_broadcasts", root), source=root)


def new_listing(parsed: DataFrame, status: DataFrame) -> DataFrame:
    """The day's video listing from parsed responses: each user's first complete attempt, in the columns of a listing.

    All rows carry the day of the earliest response.
    """
    day = F.broadcast(parsed.agg(F.min(utc_date("fetched_at")).alias("listing_day")))  # one row
    chosen = fetches.first_complete_attempts(status)
    videos = fetches.flatten(parsed).join(chosen, ["user_id", "attempt"]).join(day)
    names = [F.lit(None).cast("string").alias(c) for c in ("user_login", "user_name", "title")]
    return videos.select(
        "id", "stream_id", "user_id", *names, "created_at", "view_count", "type", "duration", "listing_day"
    )


def refresh_videos(spark: SparkSession, root: str) -> DataFrame:
    """Turn a day's stored responses into its video listing, written once, and merge it into the curated videos.

    Does not add a day that the stored listings already hold. Logs how many
    users lack a complete attempt; ``pending_video_users`` lists them.
    """
    checkpoint_dir(spark)
    listings = tables.video_listings(spark, root)
    parsed = fetches.parse_bodies(tables.video_fetches(spark, root))
    status = fetches.attempt_status(parsed).checkpoint()
    held = F.broadcast(listings.select("listing_day").distinct())  # one row per day
    new = new_listing(parsed, status).join(held, "listing_day", "left_anti").checkpoint()
    added = table_log.add_days(new, output_dir(spark, "daily_listings", root), "listing_day", source=root)
    unfinished = status.groupBy("user_id").agg(F.bool_or("complete").alias("done")).where("not done").count()
    log.info("video refresh: %d users without a complete attempt", unfinished)
    stored = curate.typed_videos(listings).where("id is not null").select(*curate.CURATED_VIDEO_COLUMNS)
    videos = table_log.save(merged_videos(stored, added), output_dir(spark, "refreshed_videos", root), source=root)
    return videos.select("id", "stream_id", "user_id", "type", "view_count", "created_at", "duration_s", "listing_day")


# Reference SQL (DuckDB) for the jobs above, over the stored tables.

REFRESHED_BROADCASTS_SQL = f"""WITH {q.TYPED_STREAMS}, {q.ENDED},
both_sources AS (
  SELECT id, user_id, title, viewer_count, started_at, ended_at FROM typed WHERE cohort = '{COHORT_NEW}' AND id IS NOT NULL
  UNION ALL
  SELECT id, user_id, title, viewer_count, {q.ts('started_at')}, _custom_ended_at FROM ended)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY ended_at DESC NULLS FIRST, viewer_count DESC NULLS LAST, title NULLS LAST,
                             started_at NULLS LAST, user_id NULLS LAST) AS rn
  FROM both_sources)
WHERE rn = 1"""

REFRESHED_VIDEOS_SQL = f"""WITH {q.FETCHED_PAGES}, {q.FETCHED_VIDEOS},
chosen AS (SELECT user_id, min(attempt) AS attempt FROM attempts WHERE complete GROUP BY user_id),
day AS (SELECT CAST({q.utc('min(fetched_at)')} AS DATE) AS listing_day FROM video_fetches),
listed AS (
  SELECT id, stream_id, user_id, type, view_count, {q.ts('created_at')} AS created_at,
         {q.duration_s('duration')} AS duration_s, listing_day
  FROM video_listings
  UNION ALL
  SELECT v.id, v.stream_id, v.user_id, v.type, v.view_count, v.created_at, {q.duration_s('v.duration')}, day.listing_day
  FROM videos v JOIN chosen USING (user_id, attempt), day
  WHERE day.listing_day NOT IN (SELECT listing_day FROM video_listings WHERE listing_day IS NOT NULL))
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY view_count DESC NULLS LAST, listing_day DESC NULLS LAST, stream_id NULLS LAST) AS rn
  FROM listed WHERE id IS NOT NULL)
WHERE rn = 1"""
