"""Announce tagged broadcasts as they start, and take back what late rows disprove.

A session starts at a poll that lists the broadcast with the tag when none of
the polls just before it did. Rows can arrive late, so each broadcast keeps
the polls that listed it lately in state: a late one may move a start, remove it, or
change what was listed there. Every change is written out, and the newest word
on each start counts. Polls are forgotten once no row can change them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from livecast.config import MISSED_POLLS, TAG_WORD, TARGET_TAG_ID
from livecast.functions.parse import utc_timestamp
from livecast.functions.tags import is_tagged
from livecast.plans import duckdb_sql as q
from livecast.streaming import common
from livecast.streaming.sessions import CLOCK_ORIGIN_S, clock_of

LATENESS = 40

_LISTING = "page_no int, pos int, user_id long, title string, viewer_count long, started_at string"
# Polls that listed the broadcast, and where it was listed first in those that stand as starts.
_SEEN = "polls array<long>, starts array<struct<poll: long, page_no: int, pos: int>>"
_CHANGE = f"id long, first_poll long, {_LISTING}, stands boolean"
_LISTED = ("page_no", "pos", "user_id", "title", "viewer_count", "started_at")
_changed = Row("id", "first_poll", *_LISTED, "stands")


class StartedSessions(StatefulProcessor):
    """State of one broadcast: the polls that listed it lately, and which of them were announced as starts.

    Late rows only add polls, so a poll that is no start never becomes one, and
    its listing needn't be kept.
    """

    def __init__(self, lateness: int, misses: int):
        self.lateness, self.misses = lateness, misses

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("recent", _SEEN)

    def _settled(self, timers: Any) -> int:
        """The first poll that may still get rows."""
        return timers.getCurrentWatermarkInMs() // 1000 - CLOCK_ORIGIN_S

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        first = self._settled(timerValues)
        known, announced = self.seen.get() or ((), ())
        polls = set(known)
        starts = {poll: (page_no, pos) for poll, page_no, pos in announced}
        listed = {}
        for row in rows:
            poll = row.poll_seq
            if poll < first or (poll in polls and poll not in starts):
                continue
            listing = json.loads(row.listing)
            place = (listing["page_no"], listing["pos"])
            old = listed[poll][0] if poll in listed else starts.get(poll)
            if old is None or place < old:
                listed[poll] = (place, listing)
        polls.update(listed)
        for poll in sorted({*starts, *listed}):
            if poll < first:
                continue
            if any(earlier in polls for earlier in range(poll - self.misses, poll)):
                if starts.pop(poll, None):
                    yield _changed(key[0], poll, *[None] * len(_LISTED), False)
            elif poll in listed:
                starts[poll], listing = listed[poll]
                yield _changed(key[0], poll, *[listing[name] for name in _LISTED], True)
        kept = sorted(poll for poll in polls if poll >= first - self.misses)
        if kept:
            self.seen.update((kept, [(poll, *place) for poll, place in starts.items() if poll >= first]))
            forget = kept[-1] + self.lateness + self.misses + 1
            self.handle.registerTimer((forget + CLOCK_ORIGIN_S) * 1000)
        else:
            self.seen.clear()

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        seen = self.seen.get()
        if seen and seen[0][-1] < self._settled(timerValues) - self.misses:
            self.seen.clear()
        return iter([])

    def close(self) -> None:
        pass


def start_started_sessions(
    spark: SparkSession,
    snapshots: DataFrame,
    out: str,
    checkpoint: str,
    lateness: int = LATENESS,
    misses: int = MISSED_POLLS,
    tag_id: str = TARGET_TAG_ID,
    word: str = TAG_WORD,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write announced, corrected and withdrawn starts to ``out`` while ``snapshots`` arrive.

    Rows of a poll count if they come before rows of more than ``lateness``
    later polls. Each micro-batch has its own folder, which a replay rewrites,
    so a restart from the checkpoint neither loses nor repeats a start.
    """
    # One text for each listing: each further column would cost Python more time than reading the text.
    listing = F.to_json(F.struct(*_LISTED), {"ignoreNullFields": "false"}).alias("listing")
    sightings = snapshots.where(is_tagged("tag_ids", "tags", tag_id, word)).select(
        "id", "poll_seq", listing, clock_of("poll_seq").alias("clock")
    )
    # The state needs the watermark, not the column behind it.
    changes = sightings.withWatermark("clock", f"{lateness} seconds").drop("clock").groupBy("id").transformWithState(
        StartedSessions(lateness, misses), _CHANGE, "Update", "EventTime"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        writer = writer.trigger(**trigger)
    return common.start(spark, writer, state_partitions, "rocksdb")


def read_started(spark: SparkSession, out: str, polls: DataFrame) -> DataFrame:
    """The starts that stand, stamped with the time of their poll."""
    changes = spark.read.schema(f"{_CHANGE}, batch long").parquet(out)
    listing = ["user_id", "title", "viewer_count", "started_at", "stands"]
    newest = changes.groupBy("id", "first_poll").agg(F.max_by(F.struct(*listing), "batch").alias("last"))
    times = polls.select(F.col("poll_seq").alias("first_poll"), F.col("polled_at").alias("first_seen_at"))
    return newest.where("last.stands").join(times, "first_poll", "left").select(
        "id", "first_poll", "last.user_id", "last.title", "last.viewer_count",
        utc_timestamp("last.started_at").alias("started_at"), "first_seen_at",
    )


# Reference SQL (DuckDB) for the starts found in the end, over the stored tables.
STARTED_SESSIONS_SQL = f"""
WITH t AS (SELECT * FROM live_snapshots WHERE {q.tagged()}),
first_listing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, poll_seq ORDER BY page_no, pos) AS rn FROM t)
  WHERE rn = 1)
SELECT s.id, s.poll_seq AS first_poll, s.user_id, s.title, s.viewer_count, {q.ts('s.started_at')} AS started_at,
       {q.utc('p.polled_at')} AS first_seen_at
FROM first_listing s LEFT JOIN poll_log p USING (poll_seq)
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.id = s.id AND t.poll_seq BETWEEN s.poll_seq - {MISSED_POLLS} AND s.poll_seq - 1)"""
