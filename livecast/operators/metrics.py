"""Tag coverage of archived broadcasts and related video metrics.

The newer collector recorded tagged broadcasts over a known window. Every
archive a known broadcaster published inside that window, and long enough
for the collector to have seen it, is matched against the recorded
broadcasts: the matched share is the broadcaster's tag coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from livecast.config import COHORT_NEW, MIN_ARCHIVE_S


def observation_window(curated: DataFrame, cohort: str = COHORT_NEW) -> DataFrame:
    """One row: earliest and latest start among the cohort's broadcasts."""
    return curated.where(F.col("cohort") == cohort).agg(
        F.min("started_at").alias("window_start"),
        F.max("started_at").alias("window_end"),
        F.count("*").alias("broadcasts"),
    )


def archives_in_window(videos: DataFrame, window: DataFrame) -> DataFrame:
    """Archives created inside the window, both ends included.

    The window is one row, so joining it by broadcast is free.
    """
    w = F.broadcast(window.select("window_start", "window_end"))
    return (
        videos.where(F.col("type") == "archive")
        .join(w, F.col("created_at").between(F.col("window_start"), F.col("window_end")))
        .drop("window_start", "window_end")
    )


def long_enough(videos: DataFrame, min_s: int = MIN_ARCHIVE_S) -> DataFrame:
    """Videos strictly longer than ``min_s`` seconds; null durations drop."""
    return videos.where(F.col("duration_s") > min_s)


def match_tagged(videos: DataFrame, curated: DataFrame, cohort: str = COHORT_NEW) -> DataFrame:
    """Flag each video whose stream_id is a recorded broadcast of ``cohort``.

    A left join to the distinct broadcast ids; each id joins at most once,
    so the videos are never multiplied. A null stream_id is unmatched.
    """
    ids = curated.where(F.col("cohort") == cohort).select(F.col("id").alias("_sid")).distinct() \
        .withColumn("_hit", F.lit(True))
    # Videos without a stream_id (all highlights and uploads) cannot match;
    # kept out of the join, they never pile up in the null key's partition.
    keyed = videos.where(F.col("stream_id").isNotNull())
    unkeyed = videos.where(F.col("stream_id").isNull()).withColumn("tagged", F.lit(False))
    matched = (
        keyed.join(ids, keyed["stream_id"] == ids["_sid"], "left")
        .withColumn("tagged", F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_sid", "_hit")
    )
    return matched.unionByName(unkeyed)


def nearest_start(archives: DataFrame, starts: DataFrame, tolerance_s: int) -> DataFrame:
    """The recorded start nearest to each archive's creation, by the same broadcaster and within ``tolerance_s`` seconds.

    ``archives`` has ``id``, ``user_id`` and ``created_at``; ``starts`` has
    ``user_id``, ``matched_id`` and ``started_at``. Time is cut into slots as
    long as the tolerance, so an archive only meets starts of its own slot and
    those beside it. Ties go to the earlier start, then to the smaller id.
    """
    slot = lambda c: F.floor(F.unix_seconds(c) / tolerance_s)
    offset = F.unix_seconds("created_at") - F.unix_seconds("started_at")
    slots = F.explode(F.sequence(slot("created_at") - 1, slot("created_at") + 1)).alias("slot")
    near = (
        archives.select("id", "user_id", "created_at", slots)
        .join(starts.select("user_id", "matched_id", "started_at", slot("started_at").alias("slot")), ["user_id", "slot"])
        .withColumn("offset_s", offset).where(F.abs("offset_s") <= tolerance_s)
        .groupBy("id").agg(F.min(F.struct(F.abs("offset_s").alias("distance"), "started_at", "matched_id", "offset_s")).alias("best"))
    )
    return archives.join(near, "id", "left").select(
        "id", "user_id", "created_at", F.col("best.matched_id").alias("matched_id"), F.col("best.offset_s").alias("offset_s")
    )


def tag_coverage(matched: DataFrame) -> DataFrame:
    """Per broadcaster: matched share of long archives and their number.

    Names come from the earliest archive (created_at, then id).
    """
    first = F.min(F.struct("created_at", "id", "user_login", "user_name"))
    return matched.groupBy("user_id").agg(
        F.count("*").alias("stream_number"),
        F.count_if("tagged").alias("_tagged"),
        first.alias("_first"),
    ).select(
        "user_id",
        F.col("_first.user_login").alias("user_login"),
        F.col("_first.user_name").alias("user_name"),
        (F.col("_tagged") / F.col("stream_number")).alias("vtuber_tag_percentage"),
        "stream_number",
    )


def cutoff_loss(archives: DataFrame, min_s: int = MIN_ARCHIVE_S) -> DataFrame:
    """How many in-window archives the length cut-off keeps and drops."""
    return archives.agg(
        F.count("*").alias("archives"),
        F.count_if(F.col("duration_s") > min_s).alias("kept"),
    ).select(
        "archives",
        "kept",
        (F.col("archives") - F.col("kept")).alias("dropped"),
        F.try_divide((F.col("archives") - F.col("kept")).cast("double"), F.col("archives").cast("double"))
        .alias("dropped_share"),
    )


def top_by_views(videos: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` user names with the largest total views, rank 1 largest.

    Groups by name as written; null names are dropped. The final ordering
    touches only the per-name totals, and keeps only ``k`` rows per task.
    """
    totals = videos.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(
        F.coalesce(F.sum("view_count"), F.lit(0)).cast("long").alias("total_views")
    )
    top = totals.orderBy(F.col("total_views").desc(), F.col("user_name").asc()).limit(k)
    rank = Window.orderBy(F.col("total_views").desc(), F.col("user_name").asc())
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "user_name", "total_views")
