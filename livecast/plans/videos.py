"""Jobs over the daily video listings: curation, durations and tag coverage.

Each job is a function of ``(spark, root)``, where ``root`` holds the
stored tables, and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livecast.config import COHORT_NEW
from livecast.functions.parse import duration_seconds, utc_timestamp
from livecast.functions.times import utc_date
from livecast.operators import curate, metrics, series
from livecast.plans import duckdb_sql as q
from livecast.plans.streams import curated
from livecast.session import output_dir
from livecast.sources import table_log, tables

log = logging.getLogger(__name__)


def curated_videos(spark: SparkSession, root: str) -> DataFrame:
    """One row per video: its highest view count, duration in seconds."""
    return curate.latest_videos(tables.video_listings(spark, root))


def video_duplicate_counts(spark: SparkSession, root: str) -> DataFrame:
    """How much daily relisting and repeated rows inflate the listings.

    One shuffle: rows are grouped on every column but the listing day, so
    the distinct whole rows of a group are its distinct days.
    """
    listings = tables.video_listings(spark, root)
    rest = [c for c in listings.columns if c != "listing_day"]
    groups = listings.groupBy(*rest).agg(
        F.count("*").alias("n"),
        F.count_distinct("listing_day").alias("days"),
        F.max(F.col("listing_day").isNull().cast("int")).alias("null_day"),
    )
    return groups.agg(
        F.sum("n").alias("listing_rows"),
        F.sum(F.col("days") + F.col("null_day")).alias("distinct_rows"),
        F.count("*").alias("relisted"),
        F.count_distinct("id").alias("videos"),
    ).select(
        F.coalesce(F.col("listing_rows"), F.lit(0)).cast("long").alias("listing_rows"),
        F.coalesce(F.col("listing_rows") - F.col("distinct_rows"), F.lit(0)).cast("long").alias("exact_surplus"),
        (F.col("relisted") - F.col("videos")).alias("relist_surplus"),
        "videos",
    )


def curate_videos(spark: SparkSession, root: str) -> DataFrame:
    """Write the curated videos table and log surplus rows before and after."""
    table = curated_videos(spark, root)
    written = table_log.save(table, output_dir(spark, "curated_videos", root))
    before = curate.surplus(tables.video_listings(spark, root), "id").select(F.col("surplus").alias("before"))
    after = curate.surplus(written, "id").select(F.col("surplus").alias("after"))
    report = before.crossJoin(after).first()  # two one-row counts
    log.info("videos: %d surplus rows before compaction, %d after", report["before"], report["after"])
    return written


def video_summary(spark: SparkSession, root: str) -> DataFrame:
    """Curated videos per type: count, broadcasters, first and last creation."""
    return curated_videos(spark, root).groupBy("type").agg(
        F.count("*").alias("videos"),
        F.count_distinct("user_id").alias("broadcasters"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.count_if(F.col("stream_id").isNull()).alias("without_stream"),
    )


def video_durations(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct duration text with its length in seconds, and whether it parsed."""
    texts = tables.video_listings(spark, root).select("duration").where(F.col("duration").isNotNull()).distinct()
    return texts.select(
        "duration",
        duration_seconds("duration").alias("duration_s"),
        duration_seconds("duration").isNotNull().alias("ok"),
    )


def top_broadcasters_by_views(spark: SparkSession, root: str) -> DataFrame:
    """The five broadcast names with the largest total views of curated videos."""
    return metrics.top_by_views(curated_videos(spark, root), 5)


def _archives(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    streams = curated(spark, root, "started_at", "ended_at")
    window = metrics.observation_window(streams)
    return metrics.archives_in_window(curated_videos(spark, root), window), streams


def observation_window(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest start among the newer collector's broadcasts."""
    return metrics.observation_window(curated(spark, root, "started_at"))


def archives_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Archives created inside the newer collector's recording window."""
    archives, _ = _archives(spark, root)
    return archives.select("id", "user_id", "stream_id", "created_at", "duration_s", "view_count")


def long_archives(spark: SparkSession, root: str) -> DataFrame:
    """In-window archives strictly longer than fifteen minutes."""
    archives, _ = _archives(spark, root)
    return metrics.long_enough(archives).select("id", "user_id", "stream_id", "created_at", "duration_s")


def _matched(spark: SparkSession, root: str) -> DataFrame:
    archives, streams = _archives(spark, root)
    return metrics.match_tagged(metrics.long_enough(archives), streams)


def video_stream_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each long in-window archive, flagged when it archives a recorded tagged broadcast."""
    return _matched(spark, root).select("id", "user_id", "stream_id", "tagged")


def recover_archive_streams(spark: SparkSession, root: str, tolerance_s: int = 120) -> DataFrame:
    """Match archives that lost their broadcast id to recorded broadcasts, by broadcaster and start time.

    Without an id they count as unmatched and lower the tag coverage.
    """
    lost = curated_videos(spark, root).where("type = 'archive' and stream_id is null")
    recorded = tables.read_streams(spark, root, COHORT_NEW).select("user_id", "id", utc_timestamp("started_at").alias("started_at"))
    starts = recorded.groupBy("user_id", F.col("id").alias("matched_id")).agg(F.min("started_at").alias("started_at"))
    return metrics.nearest_start(lost.select("id", "user_id", "created_at"), starts, tolerance_s)


def coverage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of creation: long in-window archives and the share matched
    to recorded tagged broadcasts. Low shares show when the collector was blind."""
    return _matched(spark, root).groupBy(utc_date("created_at").alias("day")).agg(
        F.count("*").alias("archives"),
        F.count_if("tagged").alias("matched"),
        (F.count_if("tagged") / F.count("*")).alias("matched_share"),
    )


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per broadcaster: tag coverage of long in-window archives and their number."""
    return metrics.tag_coverage(_matched(spark, root))


def tag_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the per-broadcaster coverage statistics table."""
    columns = ["user_id", "user_login", "user_name", "vtuber_tag_percentage", "stream_number"]
    return table_log.save(coverage(spark, root), output_dir(spark, "user_stats", root)).select(*columns)


def archive_end_lag(spark: SparkSession, root: str) -> DataFrame:
    """For each long in-window archive of a recorded tagged broadcast: seconds
    from the broadcast's recorded end (its last sighting) to the archive's
    end (creation plus length). The collector stamps an end up to a poll
    after the true end, so lags should sit within a few minutes."""
    archives, streams = _archives(spark, root)
    recorded = streams.where(F.col("cohort") == COHORT_NEW).select(
        F.col("id").alias("stream_id"), "started_at", "ended_at"
    )
    archive_end = F.unix_seconds("created_at") + F.col("duration_s")
    return metrics.long_enough(archives).join(recorded, "stream_id").select(
        "id", "stream_id", "user_id", "created_at", "duration_s", "started_at", "ended_at",
        (archive_end - F.unix_seconds("ended_at")).alias("end_lag_s"),
    )


def duration_cdf_hours(spark: SparkSession, root: str) -> DataFrame:
    """Share of in-window archives lasting at most 0, 5, ... 720 minutes."""
    archives, _ = _archives(spark, root)
    cdf = series.grid_cdf(archives, "duration_s", 0, 12 * 3600, 300)
    return cdf.select("point_s", (F.col("point_s") / 3600.0).alias("hours"), "share")


def duration_cdf_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Share of in-window archives lasting at most 0, 30, ... 1800 seconds."""
    archives, _ = _archives(spark, root)
    cdf = series.grid_cdf(archives, "duration_s", 0, 1800, 30)
    return cdf.select("point_s", (F.col("point_s") / 60.0).alias("minutes"), "share")


def duration_cutoff_loss(spark: SparkSession, root: str) -> DataFrame:
    """How many in-window archives the fifteen-minute cut-off drops."""
    archives, _ = _archives(spark, root)
    return metrics.cutoff_loss(archives)


def coverage_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative distribution of per-broadcaster tag coverage, 100 bins."""
    return series.cumulative_histogram(coverage(spark, root), "vtuber_tag_percentage", 100)


def stream_number_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative distribution of long archives per broadcaster, 100 bins."""
    return series.cumulative_histogram(coverage(spark, root), "stream_number", 100)


def day_marks(listings: DataFrame) -> dict[str, str]:
    """Per listing day, a mark that changes when rows are added, dropped or recounted. One row a day."""
    row = F.pmod(F.xxhash64("id", "stream_id", "view_count"), F.lit(1 << 31))
    days = listings.groupBy("listing_day").agg(F.count("*").alias("rows"), F.sum(row).alias("sum")).collect()
    return {str(r["listing_day"]): f"{r['rows']}-{r['sum']}" for r in days}


def merged_videos(current: DataFrame | None, listings: DataFrame) -> DataFrame:
    """Curated videos with further listings merged in: the best row per video wins, so order and repeats don't matter."""
    rows = curate.typed_videos(listings).where(F.col("id").isNotNull()).select(*curate.CURATED_VIDEO_COLUMNS)
    if current is not None:
        rows = current.unionByName(rows)
    return curate.pick_one(rows, ["id"], curate.video_order()).select(*curate.CURATED_VIDEO_COLUMNS)


def curate_videos_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Merge the listing days that are new, or have changed since, into the stored curated videos table.

    The table notes a mark of every day it has merged, so rows that arrive
    late for a day bring the day back in, and a run without changes writes nothing.
    """
    listings = tables.video_listings(spark, root)
    path = output_dir(spark, "curated_videos_incremental", root)
    before = table_log.latest_version(spark, path)
    merged, marks = before.notes if before else {}, day_marks(listings)
    changed = [day for day, mark in marks.items() if merged.get(day) != mark]
    if before is None or changed:
        day = F.coalesce(F.col("listing_day").cast("string"), F.lit("None"))
        new = merged_videos(table_log.latest(spark, path), listings.where(day.isin(changed)))
        current = table_log.save(new, path, source=root, notes=merged | marks)
    else:
        current = table_log.latest(spark, path, source=root)
    return current.select("id", "stream_id", "user_id", "view_count", "type", "created_at", "duration_s", "listing_day")


# Reference SQL (DuckDB) for the jobs above, over the stored tables.

CURATED_VIDEOS_SQL = f"""WITH {q.CURATED_VIDEOS}
SELECT id, stream_id, user_id, user_login, user_name, title, created_at, view_count, type, duration,
       duration_s, listing_day
FROM cv"""

CURATED_VIDEOS_INCREMENTAL_SQL = f"""WITH {q.CURATED_VIDEOS}
SELECT id, stream_id, user_id, view_count, type, created_at, duration_s, listing_day FROM cv"""

VIDEO_DUPLICATE_COUNTS_SQL = f"""
SELECT count(*) AS listing_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM video_listings)) AS exact_surplus,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (listing_day) FROM video_listings))
         - count(DISTINCT id) AS relist_surplus,
       count(DISTINCT id) AS videos
FROM video_listings"""

VIDEO_SUMMARY_SQL = f"""WITH {q.CURATED_VIDEOS}
SELECT type, count(*) AS videos, count(DISTINCT user_id) AS broadcasters, min(created_at) AS first_created,
       max(created_at) AS last_created, count(*) FILTER (WHERE stream_id IS NULL) AS without_stream
FROM cv GROUP BY type"""

VIDEO_DURATIONS_SQL = f"""
SELECT duration, {q.duration_s('duration')} AS duration_s, {q.duration_s('duration')} IS NOT NULL AS ok
FROM (SELECT DISTINCT duration FROM video_listings WHERE duration IS NOT NULL)"""

TOP_BROADCASTERS_BY_VIEWS_SQL = f"""WITH {q.CURATED_VIDEOS},
totals AS (SELECT user_name, CAST(coalesce(sum(view_count), 0) AS BIGINT) AS total_views
           FROM cv WHERE user_name IS NOT NULL GROUP BY user_name)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, user_name ASC) AS INTEGER) AS rank, user_name, total_views
FROM totals ORDER BY total_views DESC, user_name ASC LIMIT 5"""

OBSERVATION_WINDOW_SQL = f"""WITH {q.CURATED_STREAMS}
SELECT min(started_at) AS window_start, max(started_at) AS window_end, count(*) AS broadcasts
FROM curated WHERE cohort = 'tagIds_tags'"""

ARCHIVES_IN_WINDOW_SQL = f"""WITH {q.ARCHIVES}
SELECT id, user_id, stream_id, created_at, duration_s, view_count FROM archives"""

LONG_ARCHIVES_SQL = f"""WITH {q.ARCHIVES}
SELECT id, user_id, stream_id, created_at, duration_s FROM archives WHERE duration_s > 900"""

VIDEO_STREAM_MATCHES_SQL = f"""WITH {q.ARCHIVES}
SELECT id, user_id, stream_id, tagged FROM matched"""

TAG_COVERAGE_SQL = f"""WITH {q.ARCHIVES}
SELECT user_id, user_login, user_name, vtuber_tag_percentage, stream_number FROM coverage"""

DURATION_CDF_HOURS_SQL = f"""WITH {q.ARCHIVES},
g AS (SELECT range AS point_s FROM range(0, 43201, 300))
SELECT point_s, CAST(point_s AS DOUBLE) / 3600.0 AS hours,
       CAST((SELECT count(*) FROM archives a WHERE a.duration_s <= g.point_s) AS DOUBLE)
         / NULLIF((SELECT count(*) FROM archives), 0) AS share
FROM g"""

DURATION_CDF_MINUTES_SQL = f"""WITH {q.ARCHIVES},
g AS (SELECT range AS point_s FROM range(0, 1801, 30))
SELECT point_s, CAST(point_s AS DOUBLE) / 60.0 AS minutes,
       CAST((SELECT count(*) FROM archives a WHERE a.duration_s <= g.point_s) AS DOUBLE)
         / NULLIF((SELECT count(*) FROM archives), 0) AS share
FROM g"""

DURATION_CUTOFF_LOSS_SQL = f"""WITH {q.ARCHIVES}
SELECT count(*) AS archives, count(*) FILTER (WHERE duration_s > 900) AS kept,
       count(*) - count(*) FILTER (WHERE duration_s > 900) AS dropped,
       CAST(count(*) - count(*) FILTER (WHERE duration_s > 900) AS DOUBLE) / NULLIF(count(*), 0) AS dropped_share
FROM archives"""

COVERAGE_HISTOGRAM_SQL = q.cumulative_histogram(q.ARCHIVES, "vtuber_tag_percentage")

STREAM_NUMBER_HISTOGRAM_SQL = q.cumulative_histogram(q.ARCHIVES, "stream_number")

ARCHIVE_END_LAG_SQL = f"""WITH {q.ARCHIVES}
SELECT a.id, a.stream_id, a.user_id, a.created_at, a.duration_s, c.started_at, c.ended_at,
       date_diff('second', c.ended_at, a.created_at) + a.duration_s AS end_lag_s
FROM archives a JOIN curated c ON c.cohort = 'tagIds_tags' AND c.id = a.stream_id
WHERE a.duration_s > 900"""

RECOVERED_ARCHIVES_SQL = f"""WITH {q.CURATED_VIDEOS},
lost AS (SELECT id, user_id, created_at FROM cv WHERE type = 'archive' AND stream_id IS NULL),
starts AS (
  SELECT user_id, id, min({q.ts('started_at')}) AS started_at FROM stream_ends WHERE cohort = 'tagIds_tags' GROUP BY user_id, id)
SELECT l.id, l.user_id, l.created_at, s.id AS matched_id, date_diff('second', s.started_at, l.created_at) AS offset_s
FROM lost l LEFT JOIN starts s
  ON s.user_id = l.user_id AND abs(date_diff('second', s.started_at, l.created_at)) <= 120
QUALIFY row_number() OVER (
  PARTITION BY l.id ORDER BY abs(date_diff('second', s.started_at, l.created_at)) NULLS LAST, s.started_at, s.id) = 1"""
