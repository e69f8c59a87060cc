"""Jobs over stored video-fetch responses: flattening, completeness, retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livecast.functions.times import utc_date
from livecast.operators import fetches
from livecast.plans import duckdb_sql as q
from livecast.session import checkpoint_dir, output_dir
from livecast.sources import table_log, tables

VIDEO_COLUMNS = ["user_id", "attempt", "id", "stream_id", "created_at", "view_count", "type", "duration"]


def flatten_video_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every stored response, one row per listed video, in page and item order."""
    return fetches.flatten(fetches.parse_bodies(tables.video_fetches(spark, root)))


def complete_videos(pages: DataFrame) -> DataFrame:
    """Videos of each user's lowest complete attempt, with the ``day`` (UTC)
    on which that attempt started."""
    parsed = fetches.parse_bodies(pages)
    days = parsed.groupBy("user_id", "attempt").agg(F.min(utc_date("fetched_at")).alias("day"))
    chosen = fetches.first_complete_attempts(fetches.attempt_status(parsed)).join(days, ["user_id", "attempt"])
    return fetches.flatten(parsed).join(chosen, ["user_id", "attempt"]).select(*VIDEO_COLUMNS, "day")


def complete_user_videos(spark: SparkSession, root: str) -> DataFrame:
    """Keep each user's videos from a fully successful attempt, and write each
    fetch day's listing once into its own day folder (a rerun leaves a day
    that is complete untouched). Videos of attempts without a fetch time belong
    to no day; they are returned but not written."""
    # Parse the stored responses once; the day list and the write read the checkpointed videos.
    checkpoint_dir(spark)
    videos = complete_videos(tables.video_fetches(spark, root)).checkpoint()
    table_log.add_days(videos, output_dir(spark, "video_listings", root), source=root)
    return videos.drop("day")


def pending_video_users(spark: SparkSession, root: str) -> DataFrame:
    """Known broadcasters without a complete video listing, to fetch again."""
    pages = tables.video_fetches(spark, root)
    known = tables.stream_ends(spark, root).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    status = fetches.attempt_status(fetches.parse_bodies(pages))
    done = status.where("complete").select("user_id")
    attempts = pages.groupBy("user_id").agg(F.count_distinct("attempt").alias("attempts"))
    return (
        known.join(done, "user_id", "left_anti")
        .join(attempts, "user_id", "left")
        .select("user_id", F.coalesce("attempts", F.lit(0)).alias("attempts"))
    )


def response_fields(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the stored video responses by fetch day, to notice when the source adds, drops or changes one."""
    checkpoint_dir(spark)
    return fetches.response_fields(tables.video_fetches(spark, root))


# Reference SQL (DuckDB) for the jobs above, over the stored tables.

FLATTENED_VIDEO_PAGES_SQL = f"""WITH {q.FETCHED_PAGES}, {q.FETCHED_VIDEOS}
SELECT * FROM videos"""

COMPLETE_USER_VIDEOS_SQL = f"""WITH {q.FETCHED_PAGES}, {q.FETCHED_VIDEOS},
chosen AS (
  SELECT user_id, min(attempt) AS attempt FROM attempts WHERE complete GROUP BY user_id)
SELECT v.user_id, v.attempt, v.id, v.stream_id, v.created_at, v.view_count, v.type, v.duration
FROM videos v JOIN chosen USING (user_id, attempt)"""

PENDING_VIDEO_USERS_SQL = f"""WITH {q.FETCHED_PAGES},
known AS (SELECT DISTINCT user_id FROM stream_ends WHERE user_id IS NOT NULL)
SELECT k.user_id, (SELECT count(DISTINCT attempt) FROM video_fetches f WHERE f.user_id = k.user_id) AS attempts
FROM known k
WHERE NOT EXISTS (SELECT 1 FROM attempts a WHERE a.user_id = k.user_id AND a.complete)"""

RESPONSE_FIELDS_SQL = """
WITH page AS (
  SELECT row_number() OVER () AS page, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, TRY_CAST(body AS JSON) AS body FROM video_fetches),
video AS (
  SELECT page, day, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS v FROM page WHERE json_type(body, '$.data') = 'ARRAY'),
item AS (SELECT page, day, v, row_number() OVER () AS n FROM video WHERE json_type(v) = 'OBJECT'),
entry AS (SELECT page, day, n, unnest(json_keys(v)) AS field, v FROM item),
typed AS (SELECT page, day, field, json_type(json_extract(v, '$."' || field || '"')) AS t FROM entry),
total AS (SELECT day, count(*) AS videos, count(DISTINCT page) AS pages FROM item GROUP BY day),
counted AS (
  SELECT day, field, count(*) AS present, count(*) FILTER (WHERE t = 'NULL') AS nulls, count(*) FILTER (WHERE t = 'VARCHAR') AS strings,
         count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) AS numbers, count(*) FILTER (WHERE t = 'BOOLEAN') AS booleans,
         count(*) FILTER (WHERE t IN ('OBJECT', 'ARRAY')) AS nested, count(DISTINCT page) AS pages_with
  FROM typed GROUP BY day, field)
SELECT total.day, f.field, coalesce(present, 0) AS present, videos - coalesce(present, 0) AS absent, coalesce(nulls, 0) AS nulls,
       coalesce(strings, 0) AS strings, coalesce(numbers, 0) AS numbers, coalesce(booleans, 0) AS booleans, coalesce(nested, 0) AS nested,
       pages - coalesce(pages_with, 0) AS pages_without
FROM total CROSS JOIN (SELECT DISTINCT field FROM typed) f
LEFT JOIN counted c ON c.day IS NOT DISTINCT FROM total.day AND c.field = f.field"""
