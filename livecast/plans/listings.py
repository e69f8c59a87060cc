"""Jobs over the daily video listings as a whole: what is added, vanishes and comes back.

Both jobs rest on one table of changes per broadcaster and listing day, for
which every video is looked at once, with all the days it was listed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livecast.sources import tables

COUNTS = ["listed", "total_views", "added", "gained", "kept", "vanished", "returning", "missing"]


def daily_changes(listings: DataFrame) -> DataFrame:
    """What changed in each broadcaster's videos on each listing day, against the listing day before.

    ``listings`` has ``listing_day``, ``user_id``, ``id`` and ``view_count``.
    A video listed twice in a day counts once, with its highest view count.
    ``kept`` videos are listed on both days, ``gained`` are their new views;
    ``returning`` ones have vanished but are listed again later, and
    ``missing`` ones lie between two days that list them.
    """
    # One row per listing day, numbered in order, so that days without any listing don't count.
    days = listings.select("listing_day").where("listing_day is not null").distinct() \
        .withColumn("day_no", F.row_number().over(Window.orderBy("listing_day")))
    days = F.broadcast(days)
    last = F.broadcast(days.agg(F.max("day_no").alias("last_no")))
    numbered = listings.join(days, "listing_day").groupBy("user_id", "id", "day_no").agg(F.max("view_count").alias("views"))
    # A video has at most one entry a day here, however long it is listed.
    videos = numbered.groupBy("user_id", "id").agg(
        F.map_from_entries(F.collect_list(F.struct("day_no", "views"))).alias("seen"),
        F.min("day_no").alias("first"), F.max("day_no").alias("final"),
    ).join(last)
    spread = videos.select(
        "user_id", "seen", "final", F.explode(F.sequence("first", F.least(F.col("final") + 1, "last_no"))).alias("day_no")
    )
    here, before = (F.map_contains_key("seen", F.col("day_no") - k) for k in (0, 1))
    views, earlier = (F.coalesce(F.try_element_at("seen", F.col("day_no") - k), F.lit(0)) for k in (0, 1))
    later = F.col("day_no") < F.col("final")
    counted = {
        "listed": here, "added": here & ~before, "kept": here & before, "vanished": before & ~here,
        "returning": before & ~here & later, "missing": ~here & later,
    }
    sums = {name: F.count_if(flag) for name, flag in counted.items()} | {
        "total_views": F.sum(views), "gained": F.coalesce(F.sum(F.when(here & before, views - earlier)), F.lit(0)),
    }
    changes = spread.groupBy("user_id", "day_no").agg(*(sums[name].alias(name) for name in COUNTS))
    return changes.join(days, "day_no").select("user_id", "listing_day", "day_no", *COUNTS)


def channel_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per broadcaster and listing day: videos listed, added and removed, and views gained, to follow popularity."""
    listings = tables.video_listings(spark, root).select("listing_day", "user_id", "id", "view_count")
    later = lambda name: F.when(F.col("day_no") > 1, F.col(name))
    return daily_changes(listings).where("listed > 0 or vanished > 0").select(
        "user_id", "listing_day", F.col("listed").alias("videos"), "total_views",
        later("added").alias("added"), later("vanished").alias("removed"), later("gained").alias("views_gained"),
    )


def listing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per listing day, videos that vanish and come back later, to tell deletions from incomplete fetches.

    ``unfetched`` counts missing videos of broadcasters without any video that day.
    """
    columns = ["listing_day", "user_id", "id", "view_count"]
    both = tables.video_listings(spark, root).select(columns).union(tables.earlier_listings(spark, root).select(columns))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return daily_changes(both).groupBy("listing_day").agg(
        total("listed").alias("listed"), total("vanished").alias("vanished"), total("returning").alias("returning"),
        total(F.col("vanished") - F.col("returning")).alias("gone"), total("missing").alias("missing"),
        total(F.when(F.col("listed") == 0, F.col("missing"))).alias("unfetched"),
    )


# Reference SQL (DuckDB) for the jobs above, over the stored tables.

CHANNEL_GROWTH_SQL = """
WITH days AS (
  SELECT listing_day, lag(listing_day) OVER (ORDER BY listing_day) AS before, lead(listing_day) OVER (ORDER BY listing_day) AS after
  FROM (SELECT DISTINCT listing_day FROM video_listings WHERE listing_day IS NOT NULL)),
v AS (
  SELECT listing_day, user_id, id, max(view_count) AS views FROM video_listings WHERE listing_day IS NOT NULL GROUP BY ALL),
moves AS (
  SELECT d.listing_day, d.before, v.user_id, v.views, p.views AS old, true AS here, p.id IS NOT NULL AS there
  FROM v JOIN days d USING (listing_day)
  LEFT JOIN v p ON p.listing_day = d.before AND p.user_id IS NOT DISTINCT FROM v.user_id AND p.id = v.id
  UNION ALL
  SELECT d.after, d.listing_day, v.user_id, NULL, v.views, false, true
  FROM v JOIN days d USING (listing_day)
  WHERE d.after IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM v n WHERE n.listing_day = d.after AND n.user_id IS NOT DISTINCT FROM v.user_id AND n.id = v.id))
SELECT user_id, listing_day, count(*) FILTER (WHERE here) AS videos, CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views,
       CASE WHEN before IS NOT NULL THEN count(*) FILTER (WHERE here AND NOT there) END AS added,
       CASE WHEN before IS NOT NULL THEN count(*) FILTER (WHERE NOT here) END AS removed,
       CASE WHEN before IS NOT NULL THEN CAST(coalesce(sum(views - old) FILTER (WHERE here AND there), 0) AS BIGINT) END AS views_gained
FROM moves GROUP BY user_id, listing_day, before"""

LISTING_GAPS_SQL = """
WITH v AS (
  SELECT DISTINCT listing_day, user_id, id FROM (
    SELECT listing_day, user_id, id FROM video_listings UNION ALL SELECT listing_day, user_id, id FROM earlier_listings)
  WHERE listing_day IS NOT NULL),
days AS (SELECT listing_day, lag(listing_day) OVER (ORDER BY listing_day) AS before FROM (SELECT DISTINCT listing_day FROM v)),
spans AS (SELECT user_id, id, min(listing_day) AS first, max(listing_day) AS final FROM v GROUP BY ALL),
absent AS (
  SELECT d.listing_day, s.user_id, s.final > d.listing_day AS later,
         EXISTS (SELECT 1 FROM v p WHERE p.listing_day = d.before AND p.user_id = s.user_id AND p.id = s.id) AS vanished
  FROM days d JOIN spans s ON s.first < d.listing_day
  WHERE NOT EXISTS (SELECT 1 FROM v n WHERE n.listing_day = d.listing_day AND n.user_id = s.user_id AND n.id = s.id))
SELECT d.listing_day, (SELECT count(*) FROM v WHERE v.listing_day = d.listing_day) AS listed,
       count(*) FILTER (WHERE vanished) AS vanished, count(*) FILTER (WHERE vanished AND later) AS returning,
       count(*) FILTER (WHERE vanished AND NOT later) AS gone, count(*) FILTER (WHERE later) AS missing,
       count(*) FILTER (WHERE later AND NOT EXISTS (
         SELECT 1 FROM v WHERE v.listing_day = d.listing_day AND v.user_id = a.user_id)) AS unfetched
FROM days d LEFT JOIN absent a USING (listing_day) GROUP BY d.listing_day"""
