"""Broadcast sessions from poll snapshots.

A poll lists every live broadcast. A broadcast has ended once ``misses``
further polls have not listed it with the tag. Gaps count polls, not time:
seen at polls 0 and 5 is one session, at 0 and 6 two sessions.

Every step keys on (id, poll_seq) rather than on id alone. "Seen again in
the next five polls" is an anti-join of each sighting against the polls
that later sightings cover, so a broadcaster who is live all week is spread
over many tasks instead of one sorted window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from livecast.config import MISSED_POLLS, TAG_WORD, TARGET_TAG_ID
from livecast.functions.tags import is_tagged_in

SNAPSHOT_ROW = [
    "poll_seq", "page_no", "pos", "id", "user_id", "user_login", "user_name", "game_id",
    "game_name", "type", "title", "viewer_count", "started_at", "language", "thumbnail_url",
    "tag_ids", "tags", "is_mature",
]


def tagged(snapshots: DataFrame, tag_id: str = TARGET_TAG_ID, word: str = TAG_WORD) -> DataFrame:
    """Snapshot rows carrying the tag ID or the tag word; repeats kept. A list
    column the input lacks counts as no match."""
    return snapshots.where(is_tagged_in(snapshots, tag_id, word))


def last_listing(rows: DataFrame) -> DataFrame:
    """One row per (id, poll_seq): the listing with the greatest (page_no, pos).

    Pages can shift during a crawl, listing a broadcast twice in one poll;
    the later listing is the final state of that poll.
    """
    rest = [c for c in rows.columns if c not in ("id", "poll_seq", "page_no", "pos")]
    pick = F.max(F.struct("page_no", "pos", *rest)).alias("_last")
    return rows.groupBy("id", "poll_seq").agg(pick).select(
        "id", "poll_seq", "_last.page_no", "_last.pos", *[F.col(f"_last.{c}").alias(c) for c in rest]
    )


def seen_again_within(sightings: DataFrame, misses: int) -> DataFrame:
    """(id, poll_seq) pairs that some sighting of the id follows within
    ``misses`` polls: a sighting at q marks polls q-misses .. q-1."""
    return sightings.select(
        "id", F.explode(F.sequence(F.col("poll_seq") - misses, F.col("poll_seq") - 1)).alias("poll_seq")
    )


def seen_before_within(sightings: DataFrame, misses: int) -> DataFrame:
    """(id, poll_seq) pairs that some sighting of the id precedes within
    ``misses`` polls: a sighting at q marks polls q+1 .. q+misses."""
    return sightings.select(
        "id", F.explode(F.sequence(F.col("poll_seq") + 1, F.col("poll_seq") + misses)).alias("poll_seq")
    )


def max_poll(polls: DataFrame) -> DataFrame:
    """One row: the largest poll number of the poll log."""
    return polls.agg(F.max("poll_seq").alias("max_poll"))


def ended_sightings(per_poll: DataFrame, polls: DataFrame, misses: int = MISSED_POLLS) -> DataFrame:
    """Sightings with no sighting of the same id in the next ``misses`` polls,
    whose end has been confirmed: poll_seq + misses <= the last poll.

    Input is one row per (id, poll_seq); so is the output.
    """
    seen_again = seen_again_within(per_poll, misses)
    last = F.broadcast(max_poll(polls))
    return (
        per_poll.join(seen_again, ["id", "poll_seq"], "left_anti")
        .join(last, F.col("poll_seq") + misses <= F.col("max_poll"))
        .drop("max_poll")
    )


def session_starts(per_poll: DataFrame, misses: int = MISSED_POLLS) -> DataFrame:
    """Sightings with no sighting of the same id in the previous ``misses`` polls."""
    seen_before = seen_before_within(per_poll, misses)
    return per_poll.join(seen_before, ["id", "poll_seq"], "left_anti").select("id", "poll_seq")


def assign_sessions(per_poll: DataFrame, misses: int = MISSED_POLLS, chunk_polls: int = 1024) -> DataFrame:
    """Add ``session_start``: the first poll of the session each sighting is in.

    The start of a sighting's session is the latest session start at or
    before it. Polls are cut into chunks of ``chunk_polls``: within an
    (id, chunk) a running max finds starts in the chunk, and a per-id
    running max over chunk summaries (one row per chunk) carries the last
    start in from earlier chunks. No window ever holds more than one chunk
    of one broadcast, or one row per chunk.
    """
    starts = session_starts(per_poll, misses).withColumn("_is_start", F.lit(True))
    flagged = (
        per_poll.join(starts, ["id", "poll_seq"], "left")
        .withColumn("_chunk", F.floor(F.col("poll_seq") / chunk_polls))
    )
    within = Window.partitionBy("id", "_chunk").orderBy("poll_seq").rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn(
        "_local_start", F.max(F.when(F.col("_is_start"), F.col("poll_seq"))).over(within)
    )
    earlier = Window.partitionBy("id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        flagged.groupBy("id", "_chunk")
        .agg(F.max(F.when(F.col("_is_start"), F.col("poll_seq"))).alias("_chunk_last_start"))
        .withColumn("_carry", F.max("_chunk_last_start").over(earlier))
        .select("id", "_chunk", "_carry")
    )
    return (
        flagged.join(carry, ["id", "_chunk"])
        .withColumn("session_start", F.coalesce("_local_start", "_carry"))
        .drop("_is_start", "_chunk", "_local_start", "_carry")
    )


def strict_vanished(tagged_rows: DataFrame, polls: DataFrame, misses: int = MISSED_POLLS) -> DataFrame:
    """The collector's literal end rule, one judged snapshot per poll.

    Poll p judges snapshot p - misses against the distinct ids of the next
    ``misses`` snapshots plus every row of the judged one: a row is emitted
    only if its id occurs exactly once in that multiset. An id seen again
    within ``misses`` polls, or listed twice in the judged snapshot, is
    never emitted.
    """
    listed = tagged_rows.groupBy("id", "poll_seq").agg(
        F.count("*").alias("_times"),
        F.first(F.struct("user_id", "viewer_count", "title")).alias("_row"),
    )
    once = listed.where(F.col("_times") == 1)
    seen_again = seen_again_within(listed, misses)
    judges = polls.select((F.col("poll_seq") - misses).alias("poll_seq")).where(F.col("poll_seq") >= 0)
    return (
        once.join(seen_again, ["id", "poll_seq"], "left_anti")
        .join(judges, "poll_seq", "left_semi")
        .select(
            (F.col("poll_seq") + misses).alias("emitted_at_poll"),
            F.col("poll_seq").alias("last_poll_seq"),
            "id",
            "_row.user_id",
            "_row.viewer_count",
            "_row.title",
        )
    )


def end_causes(snapshots: DataFrame, ended: DataFrame, tagged_rule, misses: int = MISSED_POLLS) -> DataFrame:
    """Why each ended session ended: ``tag_dropped`` when the broadcast was
    still listed without the tag in the next ``misses`` polls, else ``offline``.

    ``ended`` has one row per (id, poll_seq). Each ended sighting is spread
    to the polls that follow it and left-joined to the distinct untagged
    (id, poll) pairs, which keep the partitioning their deduplication left;
    the many untagged rows are never multiplied, ``ended`` is read once, and
    nothing is keyed on id alone.
    """
    untagged = snapshots.where(~tagged_rule).select(F.col("id"), F.col("poll_seq").alias("_probe")) \
        .distinct().withColumn("_hit", F.lit(1))
    probes = ended.select(
        *ended.columns,
        F.explode(F.sequence(F.col("poll_seq") + 1, F.col("poll_seq") + max(misses, 1))).alias("_probe"),
    )
    counted = probes.join(untagged, ["id", "_probe"], "left").groupBy(*ended.columns) \
        .agg(F.count("_hit").alias("untagged_polls"))
    return counted.withColumn("cause", F.when(F.col("untagged_polls") > 0, "tag_dropped").otherwise("offline"))


def stamp_polls(rows: DataFrame, polls: DataFrame, name: str = "polled_at") -> DataFrame:
    """Give every row its poll's time (taken after the crawl), null when the
    poll is not logged. The poll log is one row per poll; Spark decides
    from its size whether to broadcast it."""
    return rows.join(polls.select("poll_seq", F.col("polled_at").alias(name)), "poll_seq", "left")


def recent_sightings(tagged_rows: DataFrame, polls: DataFrame, span: int = MISSED_POLLS) -> DataFrame:
    """For every logged poll p, one row per id tagged in polls p-span+1..p,
    from its earliest sighting there (poll, then page, then place).

    Each (id, poll) is reduced to its first listing, then spread to the
    ``span`` polls it counts for, and the earliest kept per (poll, id).
    """
    first_in_poll = tagged_rows.groupBy("id", "poll_seq").agg(
        F.min(F.struct("page_no", "pos", "user_id", "viewer_count")).alias("_first")
    )
    spread = first_in_poll.select(
        "id",
        F.explode(F.sequence(F.col("poll_seq"), F.col("poll_seq") + (span - 1))).alias("as_of_poll"),
        F.struct("poll_seq", "_first").alias("_s"),
    )
    earliest = spread.groupBy("as_of_poll", "id").agg(F.min("_s").alias("_e"))
    return earliest.join(
        polls.select(F.col("poll_seq").alias("as_of_poll")), "as_of_poll", "left_semi"
    ).select(
        "as_of_poll",
        "id",
        F.col("_e.poll_seq").alias("first_poll"),
        F.col("_e._first.user_id").alias("user_id"),
        F.col("_e._first.viewer_count").alias("viewer_count"),
    )
