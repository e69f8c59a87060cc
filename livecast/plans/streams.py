"""Jobs over the stored stream ends: curation, summaries and time series.

Each job is a function of ``(spark, root)``, where ``root`` holds the
stored tables, and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livecast.config import COHORT_NEW, COHORT_OLD, GRID_STEP_S
from livecast.functions.parse import string_list, utc_timestamp
from livecast.functions.tags import has_tag_id, has_tag_word
from livecast.functions.times import seconds_between, utc_wall_clock
from livecast.operators import curate, series, sessions
from livecast.plans import duckdb_sql as q
from livecast.session import output_dir
from livecast.sources import table_log, tables
from livecast.sources.csv_files import new_export, read_daily_csv, write_csv

log = logging.getLogger(__name__)


def curated(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Curated broadcasts: one canonical typed row per (cohort, id)."""
    return curate.curated_streams(tables.stream_ends(spark, root), list(columns) or None)


def typed_stream_ends(spark: SparkSession, root: str) -> DataFrame:
    """Every stored stream-end row, typed; repeats kept.

    Logs, per parsed column, how many stored values failed to parse (one
    aggregation; ``stream_parse_failures`` returns the same counts as a table).
    """
    raw = tables.stream_ends(spark, root)
    for row in curate.parse_failures(raw).collect():
        if row["failed"]:
            log.warning("stream ends: %d of %d %s values did not parse", row["failed"], row["values"], row["column"])
    return curate.typed_stream_ends(raw).select(*curate.STREAM_COLUMNS)


def stream_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per parsed column of the stored stream ends: values present and failed."""
    return curate.parse_failures(tables.stream_ends(spark, root))


def load_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the collectors' daily CSV files into one typed table; report what each file held.

    ``path`` holds a folder ``cohort=<name>/file_day=<date>`` for each file.
    Columns are matched by name, so both header layouts fit. Files without a
    ``user_id`` column are skipped.
    """
    raw = read_daily_csv(spark, path, required=("id", "user_id"), header_col="header")
    if raw is None:
        raise FileNotFoundError(f"no daily CSV file with a user_id column under {path}")
    named = F.array_contains(F.split("header", ","), "is_mature")
    typed = curate.typed_stream_ends(raw.withColumn("has_is_mature", named), ["has_is_mature"])
    loaded = table_log.save(typed, output_dir(spark, "loaded_stream_ends", path))
    return loaded.groupBy("cohort", "file_day", "has_is_mature").agg(
        F.count("*").alias("rows"),
        F.count_distinct("id").alias("broadcasts"),
        F.count("ended_at").alias("ended"),
        F.max("ended_at").alias("last_end"),
        F.count_if("is_mature").alias("mature"),
    )


def stream_duplicate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows per cohort before and after compaction."""
    raw = tables.stream_ends(spark, root)
    before = raw.groupBy("cohort").agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("id").alias("distinct_ids"),
    )
    whole_rows = raw.distinct().groupBy("cohort").agg(F.count("*").alias("distinct_rows"))
    after = curate.surplus(curate.curated_streams(raw), "id", ["cohort"]) \
        .select("cohort", F.col("surplus").alias("surplus_after"))
    return (
        before.join(whole_rows, "cohort", "left")
        .join(after, "cohort", "left")
        .select(
            "cohort",
            "raw_rows",
            "distinct_ids",
            (F.col("raw_rows") - F.col("distinct_ids")).alias("surplus_before"),
            (F.col("raw_rows") - F.col("distinct_rows")).alias("exact_repeats"),
            F.coalesce(F.col("surplus_after"), F.lit(0)).cast("long").alias("surplus_after"),
        )
    )


def curate_streams(spark: SparkSession, root: str) -> DataFrame:
    """Write the curated broadcasts table (partitioned by cohort) and a CSV copy.

    Logs surplus rows per cohort before and after compaction, and returns
    the table as written.
    """
    table = curated(spark, root)
    written = table_log.save(table, output_dir(spark, "curated_streams", root), ["cohort"])
    write_csv(written, new_export(output_dir(spark, "curated_streams_csv", root)))
    before = curate.surplus(tables.stream_ends(spark, root), "id", ["cohort"]).select(
        "cohort", F.col("surplus").alias("before")
    )
    after = curate.surplus(written, "id", ["cohort"]).select("cohort", F.col("surplus").alias("after"))
    for row in before.join(after, "cohort", "left").collect():
        log.info("cohort %s: %d surplus rows before compaction, %s after", row["cohort"], row["before"], row["after"])
    return written


def stream_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort: raw rows, broadcasts, broadcasters, first and last start, open ends."""
    raw = tables.stream_ends(spark, root)
    counts = raw.groupBy("cohort").agg(F.count("*").alias("raw_rows"))
    summary = curate.curated_streams(raw).groupBy("cohort").agg(
        F.count("*").alias("broadcasts"),
        F.count_distinct("user_id").alias("broadcasters"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        F.count_if(F.col("ended_at").isNull()).alias("open_ends"),
    )
    return counts.join(summary, "cohort", "left").select(
        "cohort", "raw_rows",
        F.coalesce("broadcasts", F.lit(0)).alias("broadcasts"),
        F.coalesce("broadcasters", F.lit(0)).alias("broadcasters"),
        "first_start", "last_start",
        F.coalesce("open_ends", F.lit(0)).alias("open_ends"),
    )


def chronological_streams(spark: SparkSession, root: str) -> DataFrame:
    """Curated broadcasts numbered from 1 per cohort by start (nulls last), then id."""
    rows = curated(spark, root, "started_at")
    return series.ordered_positions(rows, ["cohort"], F.unix_micros("started_at"), ["id"]) \
        .select("cohort", "id", "started_at", "position")


def distinct_broadcasters(spark: SparkSession, root: str) -> DataFrame:
    """Every broadcaster of either cohort, with the number of cohorts they appear in."""
    return (
        tables.stream_ends(spark, root)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("cohort").alias("cohorts"))
    )


def broadcaster_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Each (user_id, login, display name) used, with rows and start span.

    ``names_for_user`` above 1 marks a renamed broadcaster.
    """
    raw = tables.stream_ends(spark, root)
    names = raw.groupBy("user_id", "user_login", "user_name").agg(
        F.count("*").alias("rows"),
        F.min(utc_timestamp("started_at")).alias("first_start"),
        F.max(utc_timestamp("started_at")).alias("last_start"),
    )
    per_user = Window.partitionBy("user_id")
    return names.withColumn("names_for_user", F.count("*").over(per_user)).select(
        "user_id", "user_login", "user_name", "rows", "first_start", "last_start", "names_for_user"
    )


def rename_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each broadcaster's (login, display name) pairs across stored stream ends
    and live snapshots, in the order they first appeared.

    Stream ends date a name by the broadcast start, snapshots by the poll
    time. ``name_order`` numbers a broadcaster's names from 1 by first
    appearance (then login, then name); the window holds one broadcaster's
    few names, never their sightings.
    """
    ends = tables.stream_ends(spark, root).select(
        "user_id", "user_login", "user_name", utc_timestamp("started_at").alias("seen_at"),
        F.lit(0).alias("from_snapshots"),
    )
    snaps = tables.snapshots(spark, root).select("poll_seq", "user_id", "user_login", "user_name")
    seen = sessions.stamp_polls(snaps, tables.polls(spark, root), "seen_at").select(
        "user_id", "user_login", "user_name", "seen_at", F.lit(1).alias("from_snapshots"),
    )
    names = ends.unionByName(seen).groupBy("user_id", "user_login", "user_name").agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count_if(F.col("from_snapshots") == 0).alias("stream_end_rows"),
        F.count_if(F.col("from_snapshots") == 1).alias("snapshot_rows"),
    )
    order = Window.partitionBy("user_id").orderBy(
        F.col("first_seen").asc_nulls_last(), "user_login", "user_name"
    )
    return names.withColumn("name_order", F.row_number().over(order).cast("long"))


def tag_rule_matches(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows per cohort by the tag rule they satisfy."""
    raw = tables.stream_ends(spark, root)
    by_id = has_tag_id(string_list("tag_ids"))
    by_word = has_tag_word(string_list("tags"))
    return raw.select("cohort", by_id.alias("i"), by_word.alias("w")).groupBy("cohort").agg(
        F.count_if(F.col("i") & ~F.col("w")).alias("id_only"),
        F.count_if(~F.col("i") & F.col("w")).alias("word_only"),
        F.count_if(F.col("i") & F.col("w")).alias("both"),
        F.count_if(~F.col("i") & ~F.col("w")).alias("neither"),
    )


def split_broadcasts(spark: SparkSession, root: str) -> DataFrame:
    """Broadcasts stored with two or more distinct ends within a cohort."""
    raw = tables.stream_ends(spark, root)
    ends = raw.select("cohort", "id", "_custom_ended_at").distinct()
    return (
        ends.groupBy("cohort", "id")
        .agg(
            F.count("*").alias("ends"),
            F.min(utc_timestamp("_custom_ended_at")).alias("first_end"),
            F.max(utc_timestamp("_custom_ended_at")).alias("last_end"),
        )
        .where(F.col("ends") >= 2)
    )


def cohort_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Broadcasts stored by both collectors while they ran side by side."""
    raw = tables.stream_ends(spark, root)
    return (
        raw.where(F.col("cohort").isin(COHORT_OLD, COHORT_NEW))
        .groupBy("id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.count_if(F.col("cohort") == COHORT_OLD).alias("rows_old"),
            F.count_if(F.col("cohort") == COHORT_NEW).alias("rows_new"),
        )
        .where((F.col("rows_old") > 0) & (F.col("rows_new") > 0))
    )


def time_grid(spark: SparkSession, root: str) -> DataFrame:
    """The five-minute axis of each cohort, starting at its first broadcast."""
    return series.time_grid(curated(spark, root, "started_at", "ended_at"), GRID_STEP_S).select("cohort", "i", "point")


def concurrency_curve(spark: SparkSession, root: str) -> DataFrame:
    """Broadcasts overlapping each five-minute bucket, per cohort; written as a series table."""
    curve = series.concurrency(curated(spark, root, "started_at", "ended_at"), GRID_STEP_S)
    return table_log.save(curve, output_dir(spark, "concurrency_curve", root), ["cohort"])


def concurrency_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean and peak concurrency per cohort and UTC hour of day, over the
    five-minute buckets starting in that hour: when tagged broadcasters are live."""
    curve = series.concurrency(curated(spark, root, "started_at", "ended_at"), GRID_STEP_S)
    return curve.groupBy("cohort", F.hour(utc_wall_clock("point")).alias("hour")).agg(
        F.count("*").alias("buckets"),
        F.avg("live").alias("mean_live"),
        F.max("live").alias("peak_live"),
    )


def concurrency_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Mean and peak concurrency per cohort, UTC weekday (1 = Sunday ... 7 =
    Saturday) and hour, over the five-minute buckets starting then: the
    weekly pattern of tagged broadcasting."""
    curve = series.concurrency(curated(spark, root, "started_at", "ended_at"), GRID_STEP_S)
    wall = utc_wall_clock("point")
    return curve.groupBy("cohort", F.dayofweek(wall).alias("weekday"), F.hour(wall).alias("hour")).agg(
        F.count("*").alias("buckets"),
        F.avg("live").alias("mean_live"),
        F.max("live").alias("peak_live"),
    )


def peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Peak of each cohort's curve, first bucket reaching it, and totals."""
    return series.peak_of(series.concurrency(curated(spark, root, "started_at", "ended_at"), GRID_STEP_S))


def first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Each broadcaster's earliest start per cohort."""
    return series.first_seen(curated(spark, root, "user_id", "started_at"))


def discovery_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Broadcasters numbered from 1 in order of their first broadcast."""
    return series.discovery_by_time(curated(spark, root, "user_id", "started_at"))


def discovery_by_broadcast(spark: SparkSession, root: str) -> DataFrame:
    """Position of each broadcaster's first broadcast, and their discovery rank."""
    return series.discovery_by_broadcast(curated(spark, root, "user_id", "started_at"))


def streams_started_between(
    spark: SparkSession,
    root: str,
    lo: str = "2025-02-10T00:00:00Z",
    hi: str = "2025-02-17T00:00:00Z",
) -> DataFrame:
    """Curated broadcasts started strictly between ``lo`` and ``hi`` (UTC text)."""
    lo_ts, hi_ts = utc_timestamp(F.lit(lo)), utc_timestamp(F.lit(hi))
    return curate.started_between(curated(spark, root), lo_ts, hi_ts).select(
        "cohort", "id", "user_id", "started_at", "ended_at"
    )


def _live_seconds():
    ok = F.col("ended_at").isNotNull() & F.col("started_at").isNotNull() & (F.col("ended_at") >= F.col("started_at"))
    return F.when(ok, seconds_between("started_at", "ended_at"))


def daily_broadcast_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort and UTC start day: broadcasts, broadcasters and hours live."""
    from livecast.functions.times import utc_date

    rows = curated(spark, root).where(F.col("started_at").isNotNull())
    return rows.groupBy("cohort", utc_date("started_at").alias("day")).agg(
        F.count("*").alias("broadcasts"),
        F.count_distinct("user_id").alias("broadcasters"),
        F.coalesce(F.sum(_live_seconds()) / 3600.0, F.lit(0.0)).alias("hours"),
    )


def broadcaster_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per broadcaster and cohort: broadcasts, live seconds, first and last start."""
    return curated(spark, root).groupBy("cohort", "user_id").agg(
        F.count("*").alias("broadcasts"),
        F.coalesce(F.sum(_live_seconds()), F.lit(0)).cast("long").alias("live_seconds"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
    )


def approx_session_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of broadcast length per cohort.

    ``percentile_approx`` keeps a mergeable sketch per partition, so no
    cohort is ever sorted in one task; its rank error is about 1/accuracy.
    """
    lengths = curated(spark, root, "started_at", "ended_at").select("cohort", _live_seconds().alias("len")).where(F.col("len").isNotNull())
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("cohort").agg(F.count("*").alias("n"), q.alias("q")).select(
        "cohort", "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


# Reference SQL (DuckDB) for the jobs above, over the stored tables.

TYPED_STREAM_ENDS_SQL = f"""
SELECT id, user_id, user_login, user_name, {q.int_id('game_id')} AS game_id, game_name, title, viewer_count,
       {q.ts('started_at')} AS started_at, {q.ts('_custom_ended_at')} AS ended_at,
       {q.str_list('tag_ids')} AS tag_ids, {q.str_list('tags')} AS tags, is_mature, cohort, file_day,
       CAST({q.ts('_custom_ended_at')} AS DATE) AS end_day
FROM stream_ends"""

CURATED_STREAMS_SQL = f"""WITH {q.CURATED_STREAMS}
SELECT cohort, id, user_id, user_login, user_name, game_id, game_name, title, viewer_count,
       started_at, ended_at, tag_ids, tags, is_mature
FROM curated"""

STREAM_DUPLICATE_COUNTS_SQL = f"""WITH {q.CURATED_STREAMS},
raw AS (SELECT cohort, count(*) AS raw_rows, count(DISTINCT id) AS distinct_ids FROM stream_ends GROUP BY cohort),
whole AS (SELECT cohort, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM stream_ends) GROUP BY cohort),
after AS (SELECT cohort, count(*) - count(DISTINCT id) AS surplus_after FROM curated GROUP BY cohort)
SELECT raw.cohort, raw_rows, distinct_ids, raw_rows - distinct_ids AS surplus_before,
       raw_rows - distinct_rows AS exact_repeats, CAST(coalesce(surplus_after, 0) AS BIGINT) AS surplus_after
FROM raw JOIN whole USING (cohort) LEFT JOIN after USING (cohort)"""

STREAM_SUMMARY_SQL = f"""WITH {q.CURATED_STREAMS},
raw AS (SELECT cohort, count(*) AS raw_rows FROM stream_ends GROUP BY cohort)
SELECT raw.cohort, raw_rows, count(c.id) AS broadcasts, count(DISTINCT c.user_id) AS broadcasters,
       min(c.started_at) AS first_start, max(c.started_at) AS last_start,
       count(c.id) FILTER (WHERE c.ended_at IS NULL) AS open_ends
FROM raw LEFT JOIN curated c USING (cohort)
GROUP BY raw.cohort, raw_rows"""

CHRONOLOGICAL_STREAMS_SQL = f"""WITH {q.CURATED_STREAMS}
SELECT cohort, id, started_at,
       row_number() OVER (PARTITION BY cohort ORDER BY started_at ASC NULLS LAST, id) AS position
FROM curated"""

DISTINCT_BROADCASTERS_SQL = """
SELECT user_id, count(DISTINCT cohort) AS cohorts FROM stream_ends WHERE user_id IS NOT NULL GROUP BY user_id"""

BROADCASTER_NAME_HISTORY_SQL = f"""
SELECT user_id, user_login, user_name, count(*) AS rows,
       min({q.ts('started_at')}) AS first_start, max({q.ts('started_at')}) AS last_start,
       count(*) OVER (PARTITION BY user_id) AS names_for_user
FROM stream_ends GROUP BY user_id, user_login, user_name"""

TAG_RULE_MATCHES_SQL = f"""
WITH r AS (
  SELECT cohort, {q.has_id(q.str_list('tag_ids'))} AS i, {q.has_word(q.str_list('tags'))} AS w FROM stream_ends)
SELECT cohort, count(*) FILTER (WHERE i AND NOT w) AS id_only, count(*) FILTER (WHERE w AND NOT i) AS word_only,
       count(*) FILTER (WHERE i AND w) AS both, count(*) FILTER (WHERE NOT i AND NOT w) AS neither
FROM r GROUP BY cohort"""

SPLIT_BROADCASTS_SQL = f"""
SELECT cohort, id,
       count(DISTINCT _custom_ended_at) + max(CASE WHEN _custom_ended_at IS NULL THEN 1 ELSE 0 END) AS ends,
       min({q.ts('_custom_ended_at')}) AS first_end, max({q.ts('_custom_ended_at')}) AS last_end
FROM stream_ends GROUP BY cohort, id
HAVING count(DISTINCT _custom_ended_at) + max(CASE WHEN _custom_ended_at IS NULL THEN 1 ELSE 0 END) >= 2"""

COHORT_OVERLAP_SQL = """
SELECT id, min(user_id) AS user_id,
       count(*) FILTER (WHERE cohort = 'tagIds') AS rows_old,
       count(*) FILTER (WHERE cohort = 'tagIds_tags') AS rows_new
FROM stream_ends GROUP BY id
HAVING count(*) FILTER (WHERE cohort = 'tagIds') > 0 AND count(*) FILTER (WHERE cohort = 'tagIds_tags') > 0"""

_GRID = q.CURATED_STREAMS + """,
bounds AS (
  SELECT cohort, min(started_at) AS t0,
         CAST(floor(date_diff('second', min(started_at), max(ended_at)) / 300) AS BIGINT) + 1 AS n
  FROM curated GROUP BY cohort
  HAVING min(started_at) IS NOT NULL AND max(ended_at) IS NOT NULL
),
grid AS (
  SELECT cohort, t0, CAST(i AS BIGINT) AS i, t0 + to_seconds(i * 300) AS point
  FROM (SELECT cohort, t0, unnest(generate_series(0, n)) AS i FROM bounds WHERE n >= 0)
),
spans AS (
  SELECT c.cohort,
         CAST(floor(date_diff('second', b.t0, c.started_at) / 300) AS BIGINT) AS a,
         CAST(ceil(date_diff('second', b.t0, c.ended_at) / 300) AS BIGINT) AS b
  FROM curated c JOIN bounds b USING (cohort)
  WHERE c.started_at IS NOT NULL AND c.ended_at IS NOT NULL AND c.ended_at >= c.started_at
),
curve AS (
  SELECT g.cohort, g.i, g.point, count(s.a) AS live
  FROM grid g LEFT JOIN spans s ON s.cohort = g.cohort AND s.a <= g.i AND g.i < s.b
  GROUP BY g.cohort, g.i, g.point
)"""

TIME_GRID_SQL = f"""WITH {_GRID}
SELECT cohort, i, point FROM grid"""

CONCURRENCY_CURVE_SQL = f"""WITH {_GRID}
SELECT cohort, i, point, live FROM curve"""

PEAK_CONCURRENCY_SQL = f"""WITH {_GRID},
peaks AS (SELECT cohort, max(live) AS peak FROM curve GROUP BY cohort)
SELECT c.cohort, p.peak, min(c.i) FILTER (WHERE c.live = p.peak) AS peak_i, CAST(sum(c.live) AS BIGINT) AS total,
       count(*) FILTER (WHERE c.live = 0) AS empty_buckets, count(*) AS buckets
FROM curve c JOIN peaks p USING (cohort) GROUP BY c.cohort, p.peak"""

FIRST_SEEN_SQL = f"""WITH {q.CURATED_STREAMS}
SELECT cohort, user_id, min(started_at) AS first_started FROM curated GROUP BY cohort, user_id"""

DISCOVERY_BY_TIME_SQL = f"""WITH {q.CURATED_STREAMS},
f AS (SELECT cohort, user_id, min(started_at) AS first_started FROM curated GROUP BY cohort, user_id)
SELECT cohort, user_id, first_started,
       row_number() OVER (PARTITION BY cohort ORDER BY first_started, user_id) AS discovered
FROM f WHERE first_started IS NOT NULL"""

DISCOVERY_BY_BROADCAST_SQL = f"""WITH {q.CURATED_STREAMS},
p AS (
  SELECT cohort, user_id, row_number() OVER (PARTITION BY cohort ORDER BY started_at, id) - 1 AS position
  FROM curated WHERE started_at IS NOT NULL),
f AS (SELECT cohort, user_id, min(position) AS first_position FROM p GROUP BY cohort, user_id)
SELECT cohort, user_id, first_position,
       row_number() OVER (PARTITION BY cohort ORDER BY first_position, user_id) - 1 AS discovery_rank
FROM f"""

STREAMS_STARTED_BETWEEN_SQL = f"""WITH {q.CURATED_STREAMS}
SELECT cohort, id, user_id, started_at, ended_at FROM curated
WHERE started_at > TIMESTAMP '2025-02-10 00:00:00' AND started_at < TIMESTAMP '2025-02-17 00:00:00'"""

DAILY_BROADCAST_COUNTS_SQL = f"""WITH {q.CURATED_STREAMS}
SELECT cohort, CAST(started_at AS DATE) AS day, count(*) AS broadcasts, count(DISTINCT user_id) AS broadcasters,
       coalesce(CAST(sum(CASE WHEN ended_at >= started_at THEN date_diff('second', started_at, ended_at) END)
                AS DOUBLE) / 3600.0, 0.0) AS hours
FROM curated WHERE started_at IS NOT NULL GROUP BY cohort, CAST(started_at AS DATE)"""

BROADCASTER_ACTIVITY_SQL = f"""WITH {q.CURATED_STREAMS}
SELECT cohort, user_id, count(*) AS broadcasts,
       CAST(coalesce(sum(CASE WHEN ended_at >= started_at THEN date_diff('second', started_at, ended_at) END), 0)
            AS BIGINT) AS live_seconds,
       min(started_at) AS first_start, max(started_at) AS last_start
FROM curated GROUP BY cohort, user_id"""

STREAM_PARSE_FAILURES_SQL = f"""
SELECT * FROM (
  SELECT 'game_id' AS "column", count(game_id) AS "values",
         count(*) FILTER (WHERE game_id IS NOT NULL AND {q.int_id('game_id')} IS NULL) AS failed FROM stream_ends
  UNION ALL
  SELECT 'started_at', count(started_at),
         count(*) FILTER (WHERE started_at IS NOT NULL AND {q.ts('started_at')} IS NULL) FROM stream_ends
  UNION ALL
  SELECT '_custom_ended_at', count(_custom_ended_at),
         count(*) FILTER (WHERE _custom_ended_at IS NOT NULL AND {q.ts('_custom_ended_at')} IS NULL) FROM stream_ends
  UNION ALL
  SELECT 'tag_ids', count(tag_ids),
         count(*) FILTER (WHERE tag_ids IS NOT NULL AND {q.str_list('tag_ids')} IS NULL) FROM stream_ends
  UNION ALL
  SELECT 'tags', count(tags), count(*) FILTER (WHERE tags IS NOT NULL AND {q.str_list('tags')} IS NULL) FROM stream_ends
)"""

CURATED_STREAM_CORE_SQL = f"""WITH {q.CURATED_STREAMS}
SELECT cohort, id, user_id, game_id, title, viewer_count, started_at, ended_at, tags FROM curated"""

CONCURRENCY_BY_HOUR_SQL = f"""WITH {_GRID}
SELECT cohort, CAST(hour(point) AS INTEGER) AS hour, count(*) AS buckets, avg(live) AS mean_live,
       max(live) AS peak_live
FROM curve GROUP BY cohort, hour(point)"""

RENAME_TIMELINE_SQL = f"""
WITH seen AS (
  SELECT user_id, user_login, user_name, {q.ts('started_at')} AS seen_at, 0 AS from_snapshots FROM stream_ends
  UNION ALL
  SELECT s.user_id, s.user_login, s.user_name, {q.utc('p.polled_at')}, 1
  FROM live_snapshots s LEFT JOIN poll_log p USING (poll_seq)),
names AS (
  SELECT user_id, user_login, user_name, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
         count(*) FILTER (WHERE from_snapshots = 0) AS stream_end_rows,
         count(*) FILTER (WHERE from_snapshots = 1) AS snapshot_rows
  FROM seen GROUP BY user_id, user_login, user_name)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_seen ASC NULLS LAST, user_login, user_name)
         AS name_order
FROM names"""

CONCURRENCY_BY_WEEKDAY_SQL = f"""WITH {_GRID}
SELECT cohort, CAST(dayofweek(point) + 1 AS INTEGER) AS weekday, CAST(hour(point) AS INTEGER) AS hour,
       count(*) AS buckets, avg(live) AS mean_live, max(live) AS peak_live
FROM curve GROUP BY cohort, dayofweek(point), hour(point)"""
