"""Builders of small stored-layout tables for tests. Every name and value
here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from livecast.config import TARGET_TAG_ID

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("poll_seq", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_login", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("viewer_count", T.LongType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("thumbnail_url", T.StringType()),
    T.StructField("tag_ids", T.ArrayType(T.StringType())),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("is_mature", T.BooleanType()),
])

POLL_SCHEMA = T.StructType([
    T.StructField("poll_seq", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
])

STREAM_END_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_login", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("game_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("viewer_count", T.LongType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("thumbnail_url", T.StringType()),
    T.StructField("tag_ids", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("is_mature", T.BooleanType()),
    T.StructField("_custom_ended_at", T.StringType()),
    T.StructField("cohort", T.StringType()),
    T.StructField("file_day", T.DateType()),
])

VIDEO_SCHEMA = T.StructType([
    T.StructField("listing_day", T.DateType()),
    T.StructField("id", T.LongType()),
    T.StructField("stream_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_login", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("thumbnail_url", T.StringType()),
    T.StructField("viewable", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("duration", T.StringType()),
])

BASE_TIME = dt.datetime(2025, 3, 3, 0, 0, 0)


def sighting(poll, bid, page=0, pos=0, user=None, viewers=1, tagged=True, title="t"):
    tags = ["Vtuber"] if tagged else ["Chill"]
    return (
        poll, page, pos, bid, user if user is not None else bid * 10, f"u{bid}", f"U{bid}", "1", "g",
        "live", title, viewers, "2025-03-03T00:00:00Z", "fr", "x", [], tags, False,
    )


def polls(spark, n):
    return spark.createDataFrame(
        [(p, BASE_TIME + dt.timedelta(minutes=2 * p)) for p in range(n)], POLL_SCHEMA
    )


def stream_end(bid, ended, cohort="tagIds_tags", viewers=1, title="t", started="2025-02-10T10:00:00Z",
               user=1, tags="['Vtuber']", tag_ids="[]", game_id="5.0"):
    return (
        bid, user, f"u{user}", f"U{user}", game_id, "g", "live", title, viewers, started, "fr", "x",
        tag_ids, tags, None, ended, cohort, dt.date(2025, 2, 10),
    )


def video(vid, created, duration, stream_id=None, kind="archive", views=1, user=1, day=dt.date(2025, 3, 1)):
    return (
        day, vid, stream_id, user, f"u{user}", f"U{user}", "v", "", created, created, "x", "x",
        "public", views, "fr", kind, duration,
    )


TAG = TARGET_TAG_ID
