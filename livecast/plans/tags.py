"""What tags tell: misspelt ones, and what the tag-word rule lets in beyond the tag-ID rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livecast.config import COHORT_NEW, COHORT_OLD, TAG_WORD, TARGET_TAG_ID
from livecast.functions.parse import string_list
from livecast.functions.tags import has_tag_id
from livecast.functions.times import seconds_between
from livecast.operators import curate
from livecast.operators.spellings import near_pairs
from livecast.plans import duckdb_sql as q
from livecast.session import checkpoint_dir
from livecast.sources import tables

SHORTEST = 5  # characters; shorter tags are too often near others by chance
SUPPORT_PERCENT = 1


def _spellings(tags: Column | str) -> Column:
    """Tags without outer spaces and in lower case, each once."""
    return F.array_distinct(F.transform(F.filter(tags, lambda t: t.isNotNull()), lambda t: F.lower(F.trim(t))))


def suggest_spellings(counted: DataFrame) -> DataFrame:
    """For each ``tag``, the nearest one within two edits that more ``broadcasts`` carry.

    Of equally near ones the most common counts, then the smallest. Tags
    without such a neighbour are absent.
    """
    other = counted.select(F.col("tag").alias("right"), F.col("broadcasts").alias("suggested_broadcasts"))
    better = (
        near_pairs(counted, "tag").join(counted.withColumnRenamed("tag", "left"), "left").join(other, "right")
        .where("suggested_broadcasts > broadcasts")
    )
    nearest = F.min(F.struct("distance", (-F.col("suggested_broadcasts")).alias("fewer"), "right")).alias("best")
    return better.groupBy(F.col("left").alias("tag"), "broadcasts").agg(nearest).select(
        "tag", F.col("best.right").alias("suggested"), "best.distance", "broadcasts", (-F.col("best.fewer")).alias("suggested_broadcasts")
    )


def tag_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Rare tag spellings, such as 'V-Tubeur', and the more common tag that each probably means."""
    carried = tables.snapshots(spark, root).select("id", F.explode(_spellings("tags")).alias("tag"))
    long_enough = carried.where((F.length("tag") >= SHORTEST) & F.col("id").isNotNull()).distinct()
    checkpoint_dir(spark)
    counted = long_enough.groupBy("tag").agg(F.count("*").alias("broadcasts")).checkpoint()  # read four times
    return suggest_spellings(counted)


def frequent_tag_sets(broadcasts: DataFrame, percent: int = SUPPORT_PERCENT) -> DataFrame:
    """Sets of up to three tags that at least ``percent`` of either group's broadcasts carry in full.

    ``broadcasts`` has one row per broadcast: its distinct ``tags``, and whether
    it is ``by_id``. A set can't be more common than each of its tags, so only
    tags that are common enough themselves are combined; of those there are
    at most 200 / ``percent`` times as many as an average broadcast has.
    """
    def count(by_id: bool) -> Column:
        return F.count_if(F.col("by_id") == by_id)

    totals = F.broadcast(broadcasts.agg(count(False).alias("all_word"), count(True).alias("all_id")))  # one row
    common = " OR ".join(f"({n} > 0 AND {n} * 100 >= {total} * {percent})" for n, total in (("word_only", "all_word"), ("tag_id", "all_id")))

    def counted(rows: DataFrame, key: str) -> DataFrame:
        sums = rows.groupBy(key).agg(count(False).alias("word_only"), count(True).alias("tag_id"))
        return sums.join(totals).where(common)

    single = counted(broadcasts.select("by_id", F.explode("tags").alias("tag")), "tag")
    kept = F.broadcast(single.agg(F.collect_list("tag").alias("common")))  # one row
    rows = broadcasts.join(kept).select("by_id", F.array_sort(F.array_intersect("tags", "common")).alias("rest"), F.array().cast("array<string>").alias("tags"))
    # Each step adds one later tag or none, row by row, so no list of all sets is held.
    for _ in range(3):
        none = F.struct(F.lit(None).cast("string").alias("tag"), F.array().cast("array<string>").alias("rest"))
        later = F.transform("rest", lambda t, i: F.struct(t.alias("tag"), F.slice("rest", i + 2, F.size("rest")).alias("rest")))
        rows = rows.select("by_id", "tags", F.explode(F.concat(F.array(none), later)).alias("next")).select(
            "by_id", F.col("next.rest").alias("rest"),
            F.when(F.col("next.tag").isNull(), F.col("tags")).otherwise(F.array_append("tags", F.col("next.tag"))).alias("tags"),
        )
    shares = {n: F.try_divide(F.col(n).cast("double"), F.col(total)) for n, total in (("word_only", "all_word"), ("tag_id", "all_id"))}
    return counted(rows.where(F.size("tags") > 0), "tags").select(
        "tags", "word_only", "tag_id", shares["word_only"].alias("word_only_share"), shares["tag_id"].alias("tag_id_share"),
        F.try_divide(shares["word_only"], shares["tag_id"]).alias("lift"),
    )


def _by_id() -> Column:
    return F.bool_or(has_tag_id(string_list("tag_ids"))).alias("by_id")


def contrasting_tag_sets(spark: SparkSession, root: str) -> DataFrame:
    """Tag combinations of broadcasts that only the tag word lets in, against those carrying the tag ID."""
    ends = tables.stream_ends(spark, root).where((F.col("cohort") == COHORT_NEW) & F.col("id").isNotNull())
    tags = F.array_distinct(F.flatten(F.collect_set(_spellings(string_list("tags")))))
    broadcasts = ends.groupBy("id").agg(_by_id(), tags.alias("tags"))
    checkpoint_dir(spark)
    return frequent_tag_sets(broadcasts.select("by_id", F.array_except("tags", F.array(F.lit(TAG_WORD), F.lit("")))
                                               .alias("tags")).checkpoint())


def tag_rule_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Broadcasts that only the tag word lets in against those the tag-ID rule keeps: who, how long, how many viewers."""
    ends = tables.stream_ends(spark, root)
    new = ends.where((F.col("cohort") == COHORT_NEW) & F.col("id").isNotNull())
    rule = F.when(F.col("by_id"), "tag_id").otherwise("word_only").alias("rule")
    checkpoint_dir(spark)
    broadcasts = new.groupBy("id").agg(_by_id()).select("id", rule).checkpoint()

    length = seconds_between("started_at", "ended_at")
    last = curate.pick_one(
        curate.typed_stream_ends(new).select("id", "viewer_count", "started_at", "ended_at"), ["id"], curate.stream_order()[:4]
    ).withColumn("seconds", F.when(length >= 0, length))

    def median(column: str) -> Column:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})").cast("long")

    numbers = broadcasts.join(last, "id").groupBy("rule").agg(
        F.count("*").alias("broadcasts"), median("viewer_count").alias("median_viewers"), median("seconds").alias("median_seconds")
    )
    seen = new.select("id", "user_id").distinct().join(broadcasts, "id").select("user_id", "rule")
    old = ends.where(F.col("cohort") == COHORT_OLD).select("user_id", F.lit(None).cast("string").alias("rule"))
    people = seen.union(old).where("user_id is not null").groupBy("user_id").agg(
        F.collect_set("rule").alias("rules"), F.bool_or(F.col("rule").isNull()).alias("known")
    )
    groups = people.select(F.explode("rules").alias("rule"), (F.size("rules") == 1).alias("alone"), "known").groupBy("rule").agg(
        F.count("*").alias("broadcasters"), F.count_if("alone").alias("exclusive"), F.count_if("known").alias("known")
    )
    zero = {name: F.coalesce(name, F.lit(0)).alias(name) for name in ("broadcasters", "exclusive", "known")}
    return numbers.join(groups, "rule", "left").select("rule", "broadcasts", *zero.values(), "median_viewers", "median_seconds")


# Reference SQL (DuckDB) for the jobs above, over the stored tables.

_RULES = f"""
raw AS (SELECT *, {q.str_list('tag_ids')} AS tag_list, {q.str_list('tags')} AS word_list FROM stream_ends
        WHERE cohort = '{COHORT_NEW}' AND id IS NOT NULL),
ruled AS (SELECT id, bool_or({q.has_id('tag_list')}) AS by_id FROM raw GROUP BY id)"""

CONTRASTING_TAG_SETS_SQL = f"""WITH {_RULES},
one AS (
  SELECT DISTINCT id, by_id, lower(trim(t, ' ')) AS tag
  FROM (SELECT id, unnest(word_list) AS t FROM raw) JOIN ruled USING (id) WHERE lower(trim(t, ' ')) NOT IN ('{TAG_WORD}', '')),
sets AS (
  SELECT by_id, [tag] AS tags FROM one
  UNION ALL SELECT a.by_id, [a.tag, b.tag] FROM one a JOIN one b ON a.id = b.id AND a.tag < b.tag
  UNION ALL SELECT a.by_id, [a.tag, b.tag, c.tag] FROM one a JOIN one b ON a.id = b.id AND a.tag < b.tag JOIN one c ON a.id = c.id AND b.tag < c.tag),
n AS (SELECT count(*) FILTER (WHERE NOT by_id) AS w, count(*) FILTER (WHERE by_id) AS i FROM ruled),
counted AS (SELECT tags, count(*) FILTER (WHERE NOT by_id) AS word_only, count(*) FILTER (WHERE by_id) AS tag_id FROM sets GROUP BY tags)
SELECT tags, word_only, tag_id, CAST(word_only AS DOUBLE) / nullif(w, 0) AS word_only_share, CAST(tag_id AS DOUBLE) / nullif(i, 0) AS tag_id_share,
       (CAST(word_only AS DOUBLE) / nullif(w, 0)) / nullif(CAST(tag_id AS DOUBLE) / nullif(i, 0), 0) AS lift
FROM counted, n
WHERE (w > 0 AND word_only * 100 >= w * {SUPPORT_PERCENT}) OR (i > 0 AND tag_id * 100 >= i * {SUPPORT_PERCENT})"""

TAG_RULE_CONTRAST_SQL = f"""WITH {_RULES}, {q.TYPED_STREAMS},
b AS (SELECT id, CASE WHEN by_id THEN 'tag_id' ELSE 'word_only' END AS rule FROM ruled),
last AS (
  SELECT id, viewer_count, date_diff('second', started_at, ended_at) AS s FROM typed WHERE cohort = '{COHORT_NEW}' AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ended_at DESC NULLS FIRST, viewer_count DESC NULLS LAST, started_at NULLS FIRST) = 1),
people AS (SELECT DISTINCT rule, user_id FROM raw JOIN b USING (id) WHERE user_id IS NOT NULL)
SELECT rule, count(*) AS broadcasts,
       (SELECT count(*) FROM people p WHERE p.rule = b.rule) AS broadcasters,
       (SELECT count(*) FROM people p WHERE p.rule = b.rule
          AND NOT EXISTS (SELECT 1 FROM people o WHERE o.user_id = p.user_id AND o.rule <> p.rule)) AS exclusive,
       (SELECT count(*) FROM people p WHERE p.rule = b.rule
          AND EXISTS (SELECT 1 FROM stream_ends e WHERE e.cohort = '{COHORT_OLD}' AND e.user_id = p.user_id)) AS known,
       quantile_disc(viewer_count, 0.5) AS median_viewers, quantile_disc(s, 0.5) FILTER (WHERE s >= 0) AS median_seconds
FROM b JOIN last USING (id) GROUP BY rule"""
