"""Jobs over the poll snapshots: ended sessions, poll status and audience.

Each job is a function of ``(spark, root)``, where ``root`` holds the
stored tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livecast.config import GRID_STEP_S, MISSED_POLLS
from livecast.functions.parse import utc_timestamp
from livecast.functions.tags import is_tagged
from livecast.functions.times import utc_date
from livecast.operators import sessions
from livecast.plans import duckdb_sql as q
from livecast.session import checkpoint_dir, output_dir
from livecast.sources import table_log, tables

ENDED_COLUMNS = [
    "id", "last_poll_seq", "user_id", "user_login", "user_name", "game_id", "game_name", "title",
    "viewer_count", "started_at", "tag_ids", "tags", "is_mature", "_custom_ended_at",
]


def ended_sessions(spark: SparkSession, root: str, misses: int = MISSED_POLLS) -> DataFrame:
    """Ended sessions, each the last tagged sighting stamped with its poll time.

    The tag filter runs first, so a broadcast that drops the tag looks
    ended. Sessions still open at the last poll are not emitted.
    """
    snaps = tables.snapshots(spark, root)
    polls = tables.polls(spark, root)
    per_poll = sessions.last_listing(sessions.tagged(snaps))
    ended = sessions.ended_sightings(per_poll, polls, misses)
    return ended.join(polls.select("poll_seq", F.col("polled_at").alias("_custom_ended_at")), "poll_seq", "left") \
        .select(
            "id",
            F.col("poll_seq").alias("last_poll_seq"),
            "user_id", "user_login", "user_name", "game_id", "game_name", "title", "viewer_count",
            utc_timestamp("started_at").alias("started_at"),
            "tag_ids", "tags", "is_mature", "_custom_ended_at",
        )


def store_ended(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Ended sessions, stored by UTC end day in the table at ``path``; the whole table is returned.

    The poll log tells which days a run covers. Their earlier rows are replaced,
    so a later run neither repeats a session nor keeps one that late rows have moved to another day.
    """
    day = utc_date("polled_at")
    days = tables.polls(spark, root).agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    covered = None if days["first"] is None else (days["first"], days["last"])
    return table_log.replace_days(ended_sessions(spark, root), path, "_custom_ended_at", covered, source=root)


def ended_broadcasts(spark: SparkSession, root: str) -> DataFrame:
    """Ended sessions, added to a table partitioned by UTC end date. Returns the table as stored."""
    return store_ended(spark, root, output_dir(spark, "ended_broadcasts", root)).select(*ENDED_COLUMNS)


def daily_end_files(spark: SparkSession, root: str) -> DataFrame:
    """Write ended sessions into one folder per UTC end day and report each day."""
    written = store_ended(spark, root, output_dir(spark, "daily_end_files", root))
    return written.groupBy("day").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_id").alias("broadcasters"),
    )


def poll_metrics(spark: SparkSession, root: str, misses: int = MISSED_POLLS) -> DataFrame:
    """Per poll: rows listed, tagged rows, tagged broadcasts and sessions ended there.

    A session's end is detected at poll last + misses.
    """
    snaps = tables.snapshots(spark, root)
    polls = tables.polls(spark, root)
    # One narrow table of broadcasts per poll feeds every count, so the snapshots are scanned once.
    checkpoint_dir(spark)
    listed = snaps.groupBy("poll_seq", "id").agg(
        F.count("*").alias("rows"), F.count_if(is_tagged()).alias("tagged")
    ).checkpoint()
    counts = listed.groupBy("poll_seq").agg(
        F.sum("rows").alias("listed_rows"),
        F.sum("tagged").alias("tagged_rows"),
        F.count_if(F.col("tagged") > 0).alias("tagged_broadcasts"),
    )
    per_poll = listed.where("tagged > 0").select("id", "poll_seq")
    ends = sessions.ended_sightings(per_poll, polls, misses) \
        .groupBy((F.col("poll_seq") + misses).alias("poll_seq")).agg(F.count("*").alias("ended"))
    return polls.join(counts, "poll_seq", "left").join(ends, "poll_seq", "left").select(
        "poll_seq",
        "polled_at",
        F.coalesce("listed_rows", F.lit(0)).alias("listed_rows"),
        F.coalesce("tagged_rows", F.lit(0)).alias("tagged_rows"),
        F.coalesce("tagged_broadcasts", F.lit(0)).alias("tagged_broadcasts"),
        F.coalesce("ended", F.lit(0)).alias("ended"),
    )


def vanished_broadcasts_strict(spark: SparkSession, root: str, misses: int = MISSED_POLLS) -> DataFrame:
    """The collector's exact per-poll end rule, including its self-cancelling
    of broadcasts listed twice in the judged snapshot."""
    snaps = tables.snapshots(spark, root)
    polls = tables.polls(spark, root)
    return sessions.strict_vanished(sessions.tagged(snaps), polls, misses)


def broadcast_sessions(spark: SparkSession, root: str, misses: int = MISSED_POLLS) -> DataFrame:
    """Each ended tagged session: first and last poll, polls seen, peak viewers,
    and the poll times it was first and last seen."""
    snaps = tables.snapshots(spark, root)
    polls = tables.polls(spark, root)
    rows = sessions.tagged(snaps).select("id", "poll_seq", "page_no", "pos", "user_id", "viewer_count")
    per_poll = rows.groupBy("id", "poll_seq").agg(
        F.max(F.struct("page_no", "pos", "user_id")).alias("_last"),
        F.max("viewer_count").alias("_peak"),
    )
    # Every session step reads this (id, poll) table; materialising it once
    # in the shared checkpoint folder keeps the snapshot scan to one pass.
    checkpoint_dir(spark)
    per_poll = per_poll.checkpoint()
    assigned = sessions.assign_sessions(per_poll, misses)
    grouped = assigned.groupBy("id", "session_start").agg(
        F.max(F.struct("poll_seq", "_last")).alias("_final"),
        F.count("*").alias("sighting_polls"),
        F.max("_peak").alias("peak_viewers"),
    )
    last = F.broadcast(sessions.max_poll(polls))
    times = polls.select("poll_seq", "polled_at")
    ended = grouped.join(last, F.col("_final.poll_seq") + misses <= F.col("max_poll"))
    return (
        ended.select(
            "id",
            F.col("_final.poll_seq").alias("last_poll"),
            F.col("session_start").alias("first_poll"),
            F.col("_final._last.user_id").alias("user_id"),
            "sighting_polls",
            "peak_viewers",
        )
        .join(times.withColumnRenamed("poll_seq", "first_poll").withColumnRenamed("polled_at", "first_seen_at"),
              "first_poll", "left")
        .join(times.withColumnRenamed("poll_seq", "last_poll").withColumnRenamed("polled_at", "last_seen_at"),
              "last_poll", "left")
        .select("id", "last_poll", "first_poll", "user_id", "sighting_polls", "peak_viewers",
                "first_seen_at", "last_seen_at")
    )


def session_end_causes(spark: SparkSession, root: str, misses: int = MISSED_POLLS) -> DataFrame:
    """Per ended session: whether the broadcast went offline or stayed live
    without the tag, and in how many of the following polls it was listed
    untagged. Dropping the tag looks like an end to the collector."""
    snaps = tables.snapshots(spark, root)
    polls = tables.polls(spark, root)
    per_poll = sessions.tagged(snaps).select("id", "poll_seq", "user_id").groupBy("id", "poll_seq") \
        .agg(F.max("user_id").alias("user_id"))
    ended = sessions.ended_sightings(per_poll, polls, misses)
    return sessions.end_causes(snaps, ended, is_tagged(), misses).select(
        "id", F.col("poll_seq").alias("last_poll_seq"), "user_id", "cause", "untagged_polls"
    )


def tag_dropout_share(spark: SparkSession, root: str, misses: int = MISSED_POLLS) -> DataFrame:
    """Per broadcaster and UTC end day: ended sessions, how many ended by
    dropping the tag while still live, and that share. High shares mean
    tag-based session ends are unreliable for that broadcaster."""
    polls = tables.polls(spark, root)
    causes = session_end_causes(spark, root, misses)
    stamped = sessions.stamp_polls(causes.withColumnRenamed("last_poll_seq", "poll_seq"), polls, "ended_at")
    return stamped.groupBy("user_id", utc_date("ended_at").alias("day")).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("cause") == "tag_dropped").alias("tag_dropped"),
    ).withColumn("dropped_share", F.col("tag_dropped") / F.col("sessions"))


def recently_live(spark: SparkSession, root: str, misses: int = MISSED_POLLS) -> DataFrame:
    """For every poll, the tagged broadcasts seen in it or the polls just before
    it (``misses`` polls in all), with their earliest sighting in that span."""
    snaps = tables.snapshots(spark, root)
    polls = tables.polls(spark, root)
    return sessions.recent_sightings(sessions.tagged(snaps), polls, misses)


def tagged_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Tagged snapshot rows stamped with their poll time; repeats kept."""
    snaps = tables.snapshots(spark, root)
    polls = tables.polls(spark, root)
    return sessions.stamp_polls(sessions.tagged(snaps), polls).select(
        "poll_seq", "page_no", "pos", "id", "user_id", "viewer_count", "tag_ids", "tags", "polled_at"
    )


def tagged_audience_per_poll(spark: SparkSession, root: str) -> DataFrame:
    """Per poll: tagged broadcasters live and their audience.

    A broadcast listed twice in a poll counts once, at its largest count.
    """
    snaps = tables.snapshots(spark, root)
    polls = tables.polls(spark, root)
    rows = sessions.tagged(snaps)
    broadcasters = rows.groupBy("poll_seq").agg(F.count_distinct("user_id").alias("broadcasters"))
    viewers = rows.groupBy("poll_seq", "id").agg(F.max("viewer_count").alias("v")) \
        .groupBy("poll_seq").agg(F.sum("v").alias("viewers"))
    return polls.join(broadcasters, "poll_seq", "left").join(viewers, "poll_seq", "left").select(
        "poll_seq",
        "polled_at",
        F.coalesce("broadcasters", F.lit(0)).alias("broadcasters"),
        F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers"),
    )


def repeated_in_poll(spark: SparkSession, root: str) -> DataFrame:
    """Broadcasts listed more than once in one poll, and their viewer spread."""
    return (
        tables.snapshots(spark, root)
        .groupBy("poll_seq", "id")
        .agg(
            F.count("*").alias("times"),
            (F.max("viewer_count") - F.min("viewer_count")).alias("viewer_spread"),
        )
        .where(F.col("times") >= 2)
    )


def audience_curve(spark: SparkSession, root: str, step_s: int = GRID_STEP_S) -> DataFrame:
    """Tagged broadcasts and their total viewers in each time bucket since the first poll.

    A broadcast counts once a bucket, with its largest audience there, however
    many polls listed it. Buckets without tagged broadcasts have zeros.
    """
    polls = tables.polls(spark, root)
    start = F.broadcast(polls.agg(F.min("polled_at").alias("t0")))  # one row
    bucket = F.floor((F.unix_micros("polled_at") - F.unix_micros("t0")) / (step_s * 1_000_000))
    placed = polls.join(start).withColumn("i", bucket)
    rows = sessions.tagged(tables.snapshots(spark, root)).select("poll_seq", "id", "viewer_count")
    audience = (
        rows.join(placed.select("poll_seq", "i"), "poll_seq")
        .groupBy("i", "id").agg(F.max("viewer_count").alias("viewers"))
        .groupBy("i").agg(F.count("*").alias("live"), F.sum("viewers").alias("viewers"))
    )
    ends = placed.groupBy("t0").agg(F.max("i").alias("n"))
    axis = ends.select("t0", F.explode(F.sequence(F.lit(0).cast("long"), "n")).alias("i"))
    point = F.timestamp_micros(F.unix_micros("t0") + F.col("i") * step_s * 1_000_000)
    return (
        axis.join(placed.groupBy("i").agg(F.count("*").alias("polls")), "i", "left")
        .join(audience, "i", "left")
        .select("i", point.alias("point"), "polls", "live", "viewers")
        .fillna(0, ["polls", "live", "viewers"])
    )


def session_length_by_game(spark: SparkSession, root: str, misses: int = MISSED_POLLS) -> DataFrame:
    """Per category of the last sighting: ended tagged sessions, and the exact median
    and 90th percentile of their length in polls and in seconds."""
    polls = tables.polls(spark, root)
    rows = sessions.tagged(tables.snapshots(spark, root))
    per_poll = rows.groupBy("id", "poll_seq").agg(F.max(F.struct("page_no", "pos", "game_id"))["game_id"].alias("game_id"))
    checkpoint_dir(spark)
    found = (
        sessions.assign_sessions(per_poll.checkpoint(), misses)
        .groupBy("id", F.col("session_start").alias("first")).agg(F.max(F.struct("poll_seq", "game_id")).alias("last"))
        .join(F.broadcast(sessions.max_poll(polls)), F.col("last.poll_seq") + misses <= F.col("max_poll"))
    )
    times = polls.select("poll_seq", F.unix_seconds("polled_at").alias("at"))
    timed = (
        found.join(times.select(F.col("poll_seq").alias("first"), F.col("at").alias("from")), "first", "left")
        .join(times.select(F.col("poll_seq").alias("_last"), F.col("at").alias("to")), F.col("last.poll_seq") == F.col("_last"), "left")
        .select("last.game_id", (F.col("last.poll_seq") - F.col("first") + 1).alias("polls"), (F.col("to") - F.col("from")).alias("seconds"))
    )
    exact = [
        F.expr(f"percentile_disc({p}) within group (order by {c})").cast("long").alias(f"p{round(100 * p)}_{c}")
        for c in ("polls", "seconds") for p in (0.5, 0.9)
    ]
    return timed.groupBy("game_id").agg(F.count("*").alias("sessions"), *exact)


def game_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Categories of tagged sightings: sightings, broadcasts, broadcasters, audience.

    One category holds a large share of the rows; the aggregate combines
    map-side, so that category never reaches one task whole.
    """
    rows = sessions.tagged(tables.snapshots(spark, root))
    return rows.groupBy("game_id").agg(
        F.min("game_name").alias("game_name"),
        F.count("*").alias("sightings"),
        F.count_distinct("id").alias("broadcasts"),
        F.count_distinct("user_id").alias("broadcasters"),
        F.sum("viewer_count").cast("long").alias("viewer_sightings"),
    )


def game_switches(spark: SparkSession, root: str) -> DataFrame:
    """Tagged broadcasts seen under two or more categories: how many, and the
    first and last one (by poll, page and place). Category breakdowns count
    such a broadcast once per category.

    One aggregate per broadcast; map-side combining keeps a broadcast that
    is live all week from reaching one task whole.
    """
    rows = sessions.tagged(tables.snapshots(spark, root))
    order = ["poll_seq", "page_no", "pos"]
    return rows.groupBy("id").agg(
        F.max("user_id").alias("user_id"),
        F.count("*").alias("sightings"),
        F.count_distinct("game_id").alias("games"),
        F.min(F.struct(*order, "game_id")).game_id.alias("first_game_id"),
        F.max(F.struct(*order, "game_id")).game_id.alias("last_game_id"),
    ).where(F.col("games") >= 2)


def approx_viewer_quantiles_by_game(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p90 audience of tagged sightings per category.

    ``percentile_approx`` merges per-partition sketches, so the skewed
    category is summarised in parallel.
    """
    rows = sessions.tagged(tables.snapshots(spark, root))
    q = F.percentile_approx("viewer_count", [0.5, 0.9], accuracy)
    return rows.groupBy("game_id").agg(F.count("*").alias("sightings"), q.alias("q")).select(
        "game_id", "sightings", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90")
    )


def approx_daily_broadcasters(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tagged broadcasters per UTC poll day (HyperLogLog++),
    with the exact number of tagged sightings."""
    snaps = tables.snapshots(spark, root)
    polls = tables.polls(spark, root)
    rows = sessions.tagged(snaps).select("poll_seq", "user_id").join(polls, "poll_seq")
    return rows.groupBy(utc_date("polled_at").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("broadcasters"),
        F.count("*").alias("sightings"),
    )


# Reference SQL (DuckDB) for the jobs above, over the stored tables.

ENDED_SESSIONS_SQL = f"""WITH {q.ENDED}
SELECT id, poll_seq AS last_poll_seq, user_id, user_login, user_name, game_id, game_name, title, viewer_count,
       {q.ts('started_at')} AS started_at, tag_ids, tags, is_mature, _custom_ended_at
FROM ended"""

DAILY_END_FILES_SQL = f"""WITH {q.ENDED}
SELECT CAST(_custom_ended_at AS DATE) AS day, count(*) AS sessions, count(DISTINCT user_id) AS broadcasters
FROM ended GROUP BY CAST(_custom_ended_at AS DATE)"""

POLL_METRICS_SQL = f"""WITH {q.ENDED},
counts AS (
  SELECT poll_seq, count(*) AS listed_rows, count(*) FILTER (WHERE {q.tagged()}) AS tagged_rows,
         count(DISTINCT CASE WHEN {q.tagged()} THEN id END) AS tagged_broadcasts
  FROM live_snapshots GROUP BY poll_seq),
ends AS (SELECT poll_seq + 5 AS poll_seq, count(*) AS ended FROM ended GROUP BY poll_seq + 5)
SELECT p.poll_seq, {q.utc('p.polled_at')} AS polled_at, coalesce(listed_rows, 0) AS listed_rows,
       coalesce(tagged_rows, 0) AS tagged_rows, coalesce(tagged_broadcasts, 0) AS tagged_broadcasts,
       coalesce(ended, 0) AS ended
FROM poll_log p LEFT JOIN counts USING (poll_seq) LEFT JOIN ends USING (poll_seq)"""

POLL_METRICS_STREAM_SQL = f"""
WITH counts AS (
  SELECT poll_seq, count(*) AS listed_rows, count(*) FILTER (WHERE {q.tagged()}) AS tagged_rows,
         count(DISTINCT CASE WHEN {q.tagged()} THEN id END) AS tagged_broadcasts
  FROM live_snapshots GROUP BY poll_seq)
SELECT p.poll_seq, {q.utc('p.polled_at')} AS polled_at, coalesce(listed_rows, 0) AS listed_rows,
       coalesce(tagged_rows, 0) AS tagged_rows, coalesce(tagged_broadcasts, 0) AS tagged_broadcasts
FROM poll_log p LEFT JOIN counts USING (poll_seq)"""

VANISHED_BROADCASTS_STRICT_SQL = f"""
WITH t AS (SELECT * FROM live_snapshots WHERE {q.tagged()}),
judged AS (
  SELECT p.poll_seq AS judge, r.* FROM poll_log p JOIN t r ON r.poll_seq = p.poll_seq - 5 WHERE p.poll_seq >= 5),
multiset AS (
  SELECT j.judge, j.id,
         (SELECT count(*) FROM t r2 WHERE r2.poll_seq = j.judge - 5 AND r2.id = j.id)
         + (SELECT count(DISTINCT r3.poll_seq) > 0 FROM t r3
            WHERE r3.id = j.id AND r3.poll_seq BETWEEN j.judge - 4 AND j.judge)::INTEGER AS occurrences
  FROM (SELECT DISTINCT judge, id FROM judged) j)
SELECT j.judge AS emitted_at_poll, j.poll_seq AS last_poll_seq, j.id, j.user_id, j.viewer_count, j.title
FROM judged j JOIN multiset m USING (judge, id) WHERE m.occurrences = 1"""

BROADCAST_SESSIONS_SQL = f"""
WITH t AS (SELECT * FROM live_snapshots WHERE {q.tagged()}),
pp AS (
  SELECT id, poll_seq, max(viewer_count) AS peak, first(user_id ORDER BY page_no DESC, pos DESC) AS user_id
  FROM t GROUP BY id, poll_seq),
marked AS (
  SELECT *, CASE WHEN poll_seq - lag(poll_seq) OVER (PARTITION BY id ORDER BY poll_seq) <= 5 THEN 0 ELSE 1 END AS new_s
  FROM pp),
numbered AS (SELECT *, sum(new_s) OVER (PARTITION BY id ORDER BY poll_seq) AS s FROM marked),
sess AS (
  SELECT id, s, min(poll_seq) AS first_poll, max(poll_seq) AS last_poll, count(*) AS sighting_polls,
         max(peak) AS peak_viewers, first(user_id ORDER BY poll_seq DESC) AS user_id
  FROM numbered GROUP BY id, s)
SELECT id, last_poll, first_poll, user_id, sighting_polls, peak_viewers,
       {q.utc('f.polled_at')} AS first_seen_at, {q.utc('l.polled_at')} AS last_seen_at
FROM sess LEFT JOIN poll_log f ON f.poll_seq = sess.first_poll LEFT JOIN poll_log l ON l.poll_seq = sess.last_poll
WHERE last_poll + 5 <= (SELECT max(poll_seq) FROM poll_log)"""

RECENTLY_LIVE_SQL = f"""
WITH t AS (SELECT * FROM live_snapshots WHERE {q.tagged()}),
spans AS (
  SELECT p.poll_seq AS as_of_poll, t.id, t.poll_seq, t.page_no, t.pos, t.user_id, t.viewer_count
  FROM poll_log p JOIN t ON t.poll_seq BETWEEN p.poll_seq - 4 AND p.poll_seq)
SELECT as_of_poll, id, first(poll_seq ORDER BY poll_seq, page_no, pos) AS first_poll,
       first(user_id ORDER BY poll_seq, page_no, pos) AS user_id,
       first(viewer_count ORDER BY poll_seq, page_no, pos) AS viewer_count
FROM spans GROUP BY as_of_poll, id"""

TAGGED_SNAPSHOTS_SQL = f"""
SELECT s.poll_seq, s.page_no, s.pos, s.id, s.user_id, s.viewer_count, s.tag_ids, s.tags,
       {q.utc('p.polled_at')} AS polled_at
FROM live_snapshots s LEFT JOIN poll_log p USING (poll_seq) WHERE {q.tagged('s.tag_ids', 's.tags')}"""

TAGGED_AUDIENCE_PER_POLL_SQL = f"""
WITH t AS (SELECT * FROM live_snapshots WHERE {q.tagged()}),
b AS (SELECT poll_seq, count(DISTINCT user_id) AS broadcasters FROM t GROUP BY poll_seq),
v AS (SELECT poll_seq, sum(m) AS viewers FROM (SELECT poll_seq, id, max(viewer_count) AS m FROM t GROUP BY ALL)
      GROUP BY poll_seq)
SELECT p.poll_seq, {q.utc('p.polled_at')} AS polled_at, coalesce(broadcasters, 0) AS broadcasters,
       CAST(coalesce(viewers, 0) AS BIGINT) AS viewers
FROM poll_log p LEFT JOIN b USING (poll_seq) LEFT JOIN v USING (poll_seq)"""

REPEATED_IN_POLL_SQL = """
SELECT poll_seq, id, count(*) AS times, max(viewer_count) - min(viewer_count) AS viewer_spread
FROM live_snapshots GROUP BY poll_seq, id HAVING count(*) >= 2"""

SESSION_END_CAUSES_SQL = f"""WITH {q.ENDED},
u AS (SELECT DISTINCT id, poll_seq FROM live_snapshots WHERE NOT {q.tagged()}),
c AS (
  SELECT e.id, e.poll_seq, max(e2.user_id) AS user_id,
         (SELECT count(*) FROM u WHERE u.id = e.id AND u.poll_seq BETWEEN e.poll_seq + 1 AND e.poll_seq + 5) AS n
  FROM ended e JOIN t e2 ON e2.id = e.id AND e2.poll_seq = e.poll_seq
  GROUP BY e.id, e.poll_seq)
SELECT id, poll_seq AS last_poll_seq, user_id, CASE WHEN n > 0 THEN 'tag_dropped' ELSE 'offline' END AS cause,
       n AS untagged_polls
FROM c"""

TAG_DROPOUT_SHARE_SQL = f"""WITH causes AS ({SESSION_END_CAUSES_SQL})
SELECT c.user_id, CAST({q.utc('p.polled_at')} AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE cause = 'tag_dropped') AS tag_dropped,
       CAST(count(*) FILTER (WHERE cause = 'tag_dropped') AS DOUBLE) / count(*) AS dropped_share
FROM causes c LEFT JOIN poll_log p ON p.poll_seq = c.last_poll_seq
GROUP BY c.user_id, CAST({q.utc('p.polled_at')} AS DATE)"""

GAME_BREAKDOWN_SQL = f"""
SELECT game_id, min(game_name) AS game_name, count(*) AS sightings, count(DISTINCT id) AS broadcasts,
       count(DISTINCT user_id) AS broadcasters, CAST(sum(viewer_count) AS BIGINT) AS viewer_sightings
FROM live_snapshots WHERE {q.tagged()} GROUP BY game_id"""

GAME_SWITCHES_SQL = f"""
SELECT id, max(user_id) AS user_id, count(*) AS sightings, count(DISTINCT game_id) AS games,
       first(game_id ORDER BY poll_seq, page_no, pos) AS first_game_id,
       first(game_id ORDER BY poll_seq DESC, page_no DESC, pos DESC) AS last_game_id
FROM live_snapshots WHERE {q.tagged()}
GROUP BY id HAVING count(DISTINCT game_id) >= 2"""
