"""Ended sessions and per-poll status from a stream of poll snapshots.

Absence cannot trigger anything in a stream, so the poll number is the
clock: one second per poll, from a fixed origin. The poll log streams
alongside the snapshots, one heartbeat per successful poll, so polls with
no tagged rows still advance the clock. Snapshot rows may land after rows
of up to ``lateness`` later polls; the watermark waits that long (plus the
miss count) before a session is final. Rows later than that no longer change
sessions; the batch job over the stored snapshots counts them.

When the collector stops, it writes a closing record for its last poll.
That record moves the clock just past the last poll, so sessions whose end
was confirmed by the last poll are emitted and sessions still open are
kept in state, exactly like the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from livecast.config import MISSED_POLLS, TAG_WORD, TARGET_TAG_ID
from livecast.functions.parse import utc_timestamp
from livecast.functions.tags import is_tagged
from livecast.functions.times import utc_date
from livecast.streaming import common

# Reserved broadcast id of poll heartbeats.
HEARTBEAT_ID = -1

# Poll p sits at this many seconds after the epoch plus p on the poll clock,
# keeping the first polls clear of the watermark's initial value.
CLOCK_ORIGIN_S = 1_000_000_000


def clock_of(poll_seq) -> F.Column:
    """Poll number -> event time on the poll clock (one second per poll)."""
    c = F.col(poll_seq) if isinstance(poll_seq, str) else poll_seq
    return F.timestamp_seconds(c + F.lit(CLOCK_ORIGIN_S))

SESSION_ROW = [
    "user_id", "user_login", "user_name", "game_id", "game_name", "title", "viewer_count",
    "started_at", "tag_ids", "tags", "is_mature",
]

ENDED_COLUMNS = [
    "id", "last_poll_seq", "user_id", "user_login", "user_name", "game_id", "game_name", "title",
    "viewer_count", "started_at", "tag_ids", "tags", "is_mature", "_custom_ended_at",
]


def poll_clock(polls: DataFrame, closing_shift: int) -> DataFrame:
    """Heartbeat clock values of the poll log.

    A row with ``closing`` true marks the collector's last poll; its clock
    is moved ``closing_shift`` polls ahead, the watermark delay, so that
    everything the last poll confirmed becomes final.
    """
    closing = F.coalesce(F.col("closing"), F.lit(False)) if "closing" in polls.columns else F.lit(False)
    shift = F.when(closing, F.lit(closing_shift)).otherwise(F.lit(0))
    return polls.select(
        "poll_seq",
        "polled_at",
        clock_of(F.col("poll_seq") + shift).alias("clock"),
        closing.cast("int").alias("closing"),
    )


def ended_sessions_stream(
    snapshots: DataFrame,
    polls: DataFrame,
    lateness: int = 40,
    misses: int = MISSED_POLLS,
    tag_id: str = TARGET_TAG_ID,
    word: str = TAG_WORD,
) -> DataFrame:
    """Streaming ended sessions (without the poll time stamp).

    Groups tagged sightings of each id into session windows with a gap of
    ``misses`` polls on the poll clock; a gap of exactly ``misses`` polls
    joins, one more splits. The last sighting (greatest poll, page, place)
    is the emitted row. The tag filter runs before heartbeats are added, and
    heartbeat sessions are dropped on an aggregated flag, so no filter is
    pushed below the watermark.
    """
    sightings = snapshots.where(is_tagged("tag_ids", "tags", tag_id, word)).select(
        "id",
        clock_of("poll_seq").alias("clock"),
        F.struct("poll_seq", "page_no", "pos", *SESSION_ROW).alias("last"),
        F.lit(False).alias("heartbeat"),
    )
    delay = lateness + misses + 1
    heartbeats = poll_clock(polls, delay).select(
        F.lit(HEARTBEAT_ID).cast("long").alias("id"),
        "clock",
        F.lit(None).cast(sightings.schema["last"].dataType).alias("last"),
        F.lit(True).alias("heartbeat"),
    )
    clocked = sightings.unionByName(heartbeats).withWatermark("clock", f"{delay} seconds")
    sessions = clocked.groupBy("id", F.session_window("clock", f"{misses} seconds").alias("session")).agg(
        F.max("last").alias("last"),
        F.max("heartbeat").alias("heartbeat"),
    )
    return sessions.where(~F.col("heartbeat")).select(
        "id",
        F.col("last.poll_seq").alias("last_poll_seq"),
        *[F.col(f"last.{c}").alias(c) for c in SESSION_ROW],
    )


def stamp_and_write(batch: DataFrame, batch_id: int, poll_log: DataFrame, path: str) -> None:
    """Stamp a micro-batch of ended sessions with their poll time and write it.

    Rows go under one folder per UTC end day and per batch; a replayed
    batch rewrites its own folders (dynamic partition overwrite), so a
    restart never writes a session twice.
    """
    stamped = batch.join(
        poll_log.select(F.col("poll_seq").alias("last_poll_seq"), F.col("polled_at").alias("_custom_ended_at")),
        "last_poll_seq",
        "left",
    ).select(
        *[c for c in ENDED_COLUMNS if c != "started_at" and c != "_custom_ended_at"],
        utc_timestamp("started_at").alias("started_at"),
        "_custom_ended_at",
    ).select(*ENDED_COLUMNS)
    (
        stamped.withColumn("day", utc_date("_custom_ended_at"))
        .withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch")
        .parquet(path)
    )


def start_ended_sessions(
    spark: SparkSession,
    snapshots: DataFrame,
    polls: DataFrame,
    poll_log_path: str,
    out: str,
    checkpoint: str,
    lateness: int = 40,
    misses: int = MISSED_POLLS,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    state_store: str | None = None,
) -> StreamingQuery:
    """Run :func:`ended_sessions_stream` into ``out`` with a checkpoint.

    Each micro-batch reads the poll log at ``poll_log_path`` afresh to stamp
    end times, so polls logged after the query started are seen.
    """
    stream = ended_sessions_stream(snapshots, polls, lateness, misses)

    def write(batch: DataFrame, batch_id: int) -> None:
        # One action only: each computes the micro-batch anew. Without ended sessions it writes no files.
        stamp_and_write(batch, batch_id, spark.read.parquet(poll_log_path), out)

    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        writer = writer.trigger(**trigger)
    return common.start(spark, writer, state_partitions, state_store)


def read_ended(spark: SparkSession, out: str) -> DataFrame:
    """The ended sessions written so far."""
    return spark.read.parquet(out).select(*ENDED_COLUMNS)


def write_poll_counts(batch: DataFrame, batch_id: int, path: str, tag_id: str, word: str) -> None:
    """Store a micro-batch's listed and tagged rows per poll and tagged broadcast under its batch id.

    Rows without the tag are only counted, so they share one row per poll, without an id.
    A replayed batch rewrites its own folder.
    """
    rows = batch.select("poll_seq", "id", is_tagged("tag_ids", "tags", tag_id, word).alias("is_tagged"))
    counts = rows.groupBy("poll_seq", F.when(F.col("is_tagged"), F.col("id")).alias("id")).agg(
        F.count("*").alias("listed"), F.count_if("is_tagged").alias("tagged")
    )
    (
        counts.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def start_poll_metrics(
    snapshots: DataFrame,
    out: str,
    checkpoint: str,
    tag_id: str = TARGET_TAG_ID,
    word: str = TAG_WORD,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the counts behind the per-poll status at ``out`` while snapshots arrive.

    Nothing waits and nothing is discarded: however late a row comes, reading
    with :func:`read_poll_metrics` adds it to its poll.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_poll_counts(batch, batch_id, out, tag_id, word)

    writer = snapshots.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        writer = writer.trigger(**trigger)
    return common.start(snapshots.sparkSession, writer)


def read_poll_metrics(spark: SparkSession, out: str, polls: DataFrame) -> DataFrame:
    """Per poll of the log: rows listed, tagged rows and tagged broadcasts so far."""
    schema = "poll_seq long, id long, listed long, tagged long, batch long"
    per_id = spark.read.schema(schema).parquet(out).groupBy("poll_seq", "id").agg(
        F.sum("listed").alias("listed"), F.sum("tagged").alias("tagged")
    )
    counts = per_id.groupBy("poll_seq").agg(
        F.sum("listed").alias("listed_rows"),
        F.sum("tagged").alias("tagged_rows"),
        F.count_if(F.col("tagged") > 0).alias("tagged_broadcasts"),
    )
    return polls.select("poll_seq", "polled_at").join(counts, "poll_seq", "left").fillna(
        0, ["listed_rows", "tagged_rows", "tagged_broadcasts"]
    )
