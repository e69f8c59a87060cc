"""Announced starts against a plain rule, with late rows and a restart in between, on made-up sightings."""

import json
import os
import random

import rows as R
from pyspark.sql import Row

from livecast.streaming.sessions import CLOCK_ORIGIN_S
from livecast.streaming.starts import StartedSessions, read_started, start_started_sessions


def expected(sightings, misses=5):
    listed = {}
    for s in sorted(sightings, key=lambda s: (s["page"], s["pos"])):
        listed.setdefault((s["bid"], s["poll"]), s["title"])
    return {
        (bid, poll, title) for (bid, poll), title in listed.items()
        if not any((bid, poll - k) in listed for k in range(1, misses + 1))
    }


def test_late_rows_correct_starts_across_a_restart(spark, scratch):
    rng = random.Random(4)
    sightings = [
        {"poll": poll, "bid": bid, "page": rng.randrange(3), "pos": pos, "title": f"t{rng.randrange(99)}"}
        for bid in range(12) for poll in range(130) for pos in range(rng.choice([0, 0, 0, 0, 0, 0, 1, 1, 2]))
    ]
    # Rows arrive up to 40 polls late; some of them move, remove or change a start announced before.
    arrivals = sorted(sightings, key=lambda s: s["poll"] + rng.choice([0, 0, 0, 20, 39]))
    size = len(arrivals) // 6 + 1
    source, out, checkpoint = (os.path.join(scratch, name) for name in ("in", "out", "checkpoint"))
    spark.createDataFrame([], R.SNAPSHOT_SCHEMA).write.parquet(f"{source}/init")

    def start():
        snapshots = spark.readStream.schema(R.SNAPSHOT_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
        return start_started_sessions(spark, snapshots, out, checkpoint, state_partitions=2)

    def found():
        return {(r.id, r.first_poll, r.title) for r in read_started(spark, out, R.polls(spark, 200)).collect()}

    query = start()
    for k in range(6):
        rows = [R.sighting(s["poll"], s["bid"], page=s["page"], pos=s["pos"], title=s["title"]) for s in arrivals[k * size : (k + 1) * size]]
        # One file, so that a micro-batch takes all rows of an arrival.
        spark.createDataFrame(rows, R.SNAPSHOT_SCHEMA).coalesce(1).write.parquet(f"{source}/f{k}")
        query.processAllAvailable()
        assert found() == expected(arrivals[: (k + 1) * size])
        if k == 2:
            query.stop()
            query = start()
    query.stop()


class _State:
    """Stands in for the stored state of one broadcast."""

    value = None

    def getValueState(self, name, schema):
        return self

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def registerTimer(self, at):
        pass


class _Watermark:
    def getCurrentWatermarkInMs(self):
        return CLOCK_ORIGIN_S * 1000


def test_state_keeps_listings_of_starts_only():
    state, processor = _State(), StartedSessions(40, 5)
    processor.init(state)
    sighting = Row("poll_seq", "listing")

    def listing(poll, pos):
        return sighting(poll, json.dumps({"page_no": 0, "pos": pos, "user_id": 7, "title": "t", "viewer_count": 1, "started_at": None}))

    rows = [listing(poll, 3) for poll in [*range(2, 30), *range(40, 60)]]
    changes = list(processor.handleInputRows((1,), iter(rows), _Watermark()))
    assert [(c.first_poll, c.stands) for c in changes] == [(2, True), (40, True)]
    assert state.value == ([*range(2, 30), *range(40, 60)], [(2, 0, 3), (40, 0, 3)])
    changes = list(processor.handleInputRows((1,), iter([listing(36, 0)]), _Watermark()))
    assert [(c.first_poll, c.stands) for c in changes] == [(36, True), (40, False)]
