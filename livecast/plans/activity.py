"""Activity over any period, from one stored summary per cohort and day.

A summary holds counts and sketches: of the broadcasters, so that periods and
cohorts can be combined without counting anyone twice, and of the lengths of
broadcasts, for quantiles. Periods are answered from summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livecast.functions.times import seconds_between, utc_date
from livecast.plans import duckdb_sql as q
from livecast.plans.streams import curated
from livecast.session import output_dir
from livecast.sources import table_log

PERIODS = (1, 7, 28)
BROADCASTER_BITS = 14  # sketches are exact to 2**14 broadcasters, then within about 2%
LENGTH_DETAIL = 800  # rank error of quantiles stays well below 1%


def daily_summaries(broadcasts: DataFrame) -> DataFrame:
    """Per cohort and UTC day of start: broadcasts, and sketches of broadcasters and of lengths in seconds."""
    length = seconds_between("started_at", "ended_at")
    return broadcasts.where("started_at is not null").groupBy("cohort", utc_date("started_at").alias("day")).agg(
        F.count("*").alias("broadcasts"),
        F.theta_sketch_agg("user_id", BROADCASTER_BITS).alias("broadcasters"),
        F.kll_sketch_agg_bigint(F.when(length >= 0, length), LENGTH_DETAIL).alias("lengths"),
    )


def active_in_periods(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Activity in the last ``periods`` days at every day from a cohort's first to its last."""
    days = F.explode(F.array(*map(F.lit, periods))).alias("days")
    spread = summaries.select("*", days).withColumn(
        "end", F.explode(F.sequence(F.col("day"), F.date_add("day", F.col("days") - 1)))
    )
    merged = spread.groupBy("cohort", F.col("end").alias("day"), "days").agg(
        F.sum("broadcasts").alias("broadcasts"),
        F.theta_union_agg("broadcasters", BROADCASTER_BITS).alias("broadcasters"),
        F.kll_merge_agg_bigint("lengths", LENGTH_DETAIL).alias("lengths"),
    )
    # A table of days and not of broadcasts from here on.
    span = summaries.groupBy("cohort").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    wanted = span.select("cohort", F.explode(F.sequence("first", "last")).alias("day")).select("*", days)
    others = merged.select(F.col("cohort").alias("other"), "day", "days", F.col("broadcasters").alias("theirs"))
    both = merged.join(others, ["day", "days"]).where("cohort <> other").groupBy("cohort", "day", "days").agg(
        F.theta_union_agg(F.theta_intersection("broadcasters", "theirs"), BROADCASTER_BITS).alias("shared")
    )
    quantile = lambda p: F.when(
        F.kll_sketch_get_n_bigint("lengths") > 0, F.kll_sketch_get_quantile_bigint("lengths", F.lit(p))
    )
    known = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return wanted.join(merged, ["cohort", "day", "days"], "left").join(both, ["cohort", "day", "days"], "left").select(
        "cohort", "day", "days", known(F.col("broadcasts")).alias("broadcasts"),
        known(F.theta_sketch_estimate("broadcasters")).alias("broadcasters"),
        known(F.theta_sketch_estimate("shared")).alias("shared"),
        quantile(0.5).alias("p50_seconds"), quantile(0.9).alias("p90_seconds"),
    )


def rolling_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active broadcasters and broadcast lengths over the last 1, 7 and 28 days at every day, per cohort.

    ``shared`` broadcasters were active in the other cohort too.
    """
    summaries = daily_summaries(curated(spark, root, "user_id", "started_at", "ended_at"))
    return active_in_periods(table_log.save(summaries, output_dir(spark, "daily_activity", root)))


# Reference SQL (DuckDB) with exact values, over the stored tables.

EXACT_ROLLING_ACTIVITY_SQL = f"""WITH {q.CURATED_STREAMS},
b AS (SELECT cohort, user_id, CAST(started_at AS DATE) AS day, date_diff('second', started_at, ended_at) AS s
      FROM curated WHERE started_at IS NOT NULL),
w AS (SELECT cohort, CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM b GROUP BY cohort)
SELECT w.cohort, w.day, p.days, count(b.day) AS broadcasts, count(DISTINCT b.user_id) AS broadcasters,
       count(DISTINCT b.user_id) FILTER (WHERE EXISTS (
         SELECT 1 FROM b o WHERE o.cohort <> w.cohort AND o.user_id = b.user_id AND o.day BETWEEN w.day - (p.days - 1) AND w.day)) AS shared,
       quantile_disc(CASE WHEN s >= 0 THEN s END, 0.5) AS p50_seconds, quantile_disc(CASE WHEN s >= 0 THEN s END, 0.9) AS p90_seconds
FROM w CROSS JOIN (VALUES (1), (7), (28)) p(days)
LEFT JOIN b ON b.cohort = w.cohort AND b.day BETWEEN w.day - (p.days - 1) AND w.day
GROUP BY ALL"""
