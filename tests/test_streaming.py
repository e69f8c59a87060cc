"""Streaming jobs end equal to their batch definitions, across a restart."""

import os

import rows as R
from pyspark.sql import functions as F
from livecast.operators import curate, sessions
from livecast.streaming import curate as curate_stream
from livecast.streaming import sessions as session_stream

POLL_FILE_SCHEMA = "poll_seq long, polled_at timestamp, closing boolean"


def _snapshot_files(spark):
    # Made-up sightings over polls 0..12; the last file also carries a row of
    # poll 3 that arrives after rows of poll 8.
    files = [
        [R.sighting(0, 1), R.sighting(1, 1), R.sighting(2, 1), R.sighting(0, 2), R.sighting(0, 3),
         R.sighting(1, 4, pos=1), R.sighting(1, 4, pos=2, viewers=5), R.sighting(3, 8, tagged=False)],
        [R.sighting(5, 2), R.sighting(6, 3), R.sighting(7, 5), R.sighting(8, 6), R.sighting(8, 9)],
        [R.sighting(3, 9)],
    ]
    poll_ranges = [range(0, 5), range(5, 9), range(9, 13)]
    return files, poll_ranges


def _run(spark, scratch, start, land, n):
    query = start()
    for k in range(n):
        land(k)
        query.processAllAvailable()
        if k == 0:
            query.stop()
            query = start()
    query.stop()


def test_ended_sessions_and_poll_metrics_stream_equal_batch(spark, scratch):
    files, poll_ranges = _snapshot_files(spark)
    polls_all = R.polls(spark, 13)
    times = {r["poll_seq"]: r["polled_at"] for r in polls_all.collect()}
    snap_in, poll_in = os.path.join(scratch, "snaps"), os.path.join(scratch, "polls")
    poll_log = os.path.join(scratch, "poll_log")
    polls_all.write.parquet(poll_log)
    spark.createDataFrame([], R.SNAPSHOT_SCHEMA).write.parquet(f"{snap_in}/init")
    spark.createDataFrame([], POLL_FILE_SCHEMA).write.parquet(f"{poll_in}/init")

    def land(k):
        spark.createDataFrame(files[k], R.SNAPSHOT_SCHEMA).write.parquet(f"{snap_in}/f{k}")
        beats = [(p, times[p], False) for p in poll_ranges[k]]
        if k == len(files) - 1:
            beats.append((12, times[12], True))
        spark.createDataFrame(beats, POLL_FILE_SCHEMA).write.parquet(f"{poll_in}/f{k}")

    def streams():
        return (
            spark.readStream.schema(R.SNAPSHOT_SCHEMA).option("recursiveFileLookup", "true").parquet(snap_in),
            spark.readStream.schema(POLL_FILE_SCHEMA).option("recursiveFileLookup", "true").parquet(poll_in),
        )

    out, ckpt = os.path.join(scratch, "ended"), os.path.join(scratch, "ckpt-ended")
    m_out, m_ckpt = os.path.join(scratch, "metrics"), os.path.join(scratch, "ckpt-metrics")

    def start_both():
        s, p = streams()
        q1 = session_stream.start_ended_sessions(spark, s, p, poll_log, out, ckpt, lateness=6)
        q2 = session_stream.start_poll_metrics(streams()[0], m_out, m_ckpt)
        return _Both(q1, q2)

    _run(spark, scratch, start_both, land, len(files))

    snaps = spark.createDataFrame([r for f in files for r in f], R.SNAPSHOT_SCHEMA)
    batch = sessions.ended_sightings(sessions.last_listing(sessions.tagged(snaps)), polls_all)
    expected = {(r["id"], r["poll_seq"], r["viewer_count"]) for r in batch.collect()}
    got = session_stream.read_ended(spark, out).collect()
    assert sorted((r["id"], r["last_poll_seq"], r["viewer_count"]) for r in got) == sorted(expected)
    assert all(r["_custom_ended_at"] == times[r["last_poll_seq"]] for r in got)

    metrics = {r["poll_seq"]: (r["listed_rows"], r["tagged_rows"], r["tagged_broadcasts"])
               for r in session_stream.read_poll_metrics(spark, m_out, polls_all).collect()}
    assert set(metrics) == set(range(13))
    assert metrics[3] == (2, 1, 1) and metrics[1] == (3, 3, 2) and metrics[12] == (0, 0, 0)


class _Both:
    def __init__(self, *queries):
        self.queries = queries

    def processAllAvailable(self):
        for q in self.queries:
            q.processAllAvailable()

    def stop(self):
        for q in self.queries:
            q.stop()


def test_curated_stream_equals_batch(spark, scratch):
    files = [
        [R.stream_end(1, "2025-02-10T10:00:00Z"), R.stream_end(2, "2025-02-10T10:00:00Z", viewers=3)],
        [R.stream_end(1, "2025-02-10T12:00:00Z", viewers=2), R.stream_end(2, None, viewers=1)],
        [R.stream_end(2, "2025-02-11T10:00:00Z", viewers=9), R.stream_end(1, "2025-02-10T12:00:00Z", viewers=2),
         R.stream_end(3, "bad time", cohort="tagIds")],
    ]
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    spark.createDataFrame([], R.STREAM_END_SCHEMA).write.parquet(f"{src}/init")

    def start():
        stream = spark.readStream.schema(R.STREAM_END_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        return curate_stream.start_curated_streams(stream, out, ckpt)

    def land(k):
        spark.createDataFrame(files[k], R.STREAM_END_SCHEMA).write.parquet(f"{src}/f{k}")

    _run(spark, scratch, start, land, len(files))
    everything = spark.createDataFrame([r for f in files for r in f], R.STREAM_END_SCHEMA)
    batch = curate.curated_streams(everything).select(*curate_stream.CURATED_COLUMNS)
    got = curate_stream.read_curated(spark, out).select(*curate_stream.CURATED_COLUMNS)
    assert batch.exceptAll(got).count() == 0 and got.exceptAll(batch).count() == 0
    row2 = got.where("id = 2").first()
    assert row2["ended_at"] is None


def test_curated_stream_with_rocksdb_state(spark, scratch):
    src, out, ckpt = os.path.join(scratch, "in"), os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    rows = [R.stream_end(1, "2025-02-10T10:00:00Z"), R.stream_end(1, None, viewers=4)]
    spark.createDataFrame(rows, R.STREAM_END_SCHEMA).write.parquet(f"{src}/f0")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    stream = spark.readStream.schema(R.STREAM_END_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    query = curate_stream.start_curated_streams(stream, out, ckpt, state_partitions=2, state_store="rocksdb")
    query.processAllAvailable()
    query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == before
    got = curate_stream.read_curated(spark, out).collect()
    assert len(got) == 1 and got[0]["ended_at"] is None and got[0]["viewer_count"] == 4


def test_compacted_change_log_reads_the_same(spark, scratch):
    src, out, ckpt = os.path.join(scratch, "in"), os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    base = os.path.join(scratch, "base")
    spark.createDataFrame([], R.STREAM_END_SCHEMA).write.parquet(f"{src}/init")

    def start():
        stream = spark.readStream.schema(R.STREAM_END_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        return curate_stream.start_curated_streams(stream, out, ckpt, state_partitions=2)

    query = start()
    spark.createDataFrame([R.stream_end(1, "2025-02-10T10:00:00Z"), R.stream_end(2, "2025-02-10T10:00:00Z")],
                          R.STREAM_END_SCHEMA).write.parquet(f"{src}/f0")
    query.processAllAvailable()
    curate_stream.compact_changes(spark, out, base)
    spark.createDataFrame([R.stream_end(1, "2025-02-10T12:00:00Z", viewers=8)], R.STREAM_END_SCHEMA) \
        .write.parquet(f"{src}/f1")
    query.processAllAvailable()
    query.stop()
    full = curate_stream.read_curated(spark, out)
    on_base = curate_stream.read_curated(spark, out, base=base)
    assert full.exceptAll(on_base).count() == 0 and on_base.exceptAll(full).count() == 0
    assert {r["id"]: r["viewer_count"] for r in on_base.collect()} == {1: 8, 2: 1}


def test_rows_a_hundred_polls_late_still_count(spark, scratch):
    landing, out = os.path.join(scratch, "late"), os.path.join(scratch, "late-counts")

    def land(name, polls):
        spark.createDataFrame([R.sighting(p, 7) for p in polls], R.SNAPSHOT_SCHEMA).write.parquet(f"{landing}/{name}")

    land("first", range(100, 110))
    stream = spark.readStream.schema(R.SNAPSHOT_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
    query = session_stream.start_poll_metrics(stream, out, os.path.join(scratch, "late-checkpoint"))
    query.processAllAvailable()
    land("late", [3, 100])
    query.processAllAvailable()
    query.stop()
    found = {r.poll_seq: (r.listed_rows, r.tagged_broadcasts)
             for r in session_stream.read_poll_metrics(spark, out, R.polls(spark, 110)).collect()}
    assert found[3] == (1, 1) and found[100] == (2, 1) and found[101] == (1, 1) and found[4] == (0, 0)


def test_untagged_rows_share_one_stored_count_per_poll(spark, scratch):
    rows = [R.sighting(p, b, pos=b, tagged=b < 2) for p in range(3) for b in range(50)]
    batch, out = spark.createDataFrame(rows, R.SNAPSHOT_SCHEMA), os.path.join(scratch, "counts")
    session_stream.write_poll_counts(batch, 0, out, R.TAG, "vtuber")
    assert spark.read.parquet(out).count() == 3 * (2 + 1)
    found = session_stream.read_poll_metrics(spark, out, R.polls(spark, 4)).orderBy("poll_seq").collect()
    assert [tuple(r)[2:] for r in found] == [(50, 2, 2)] * 3 + [(0, 0, 0)]


def test_ended_sessions_compute_each_micro_batch_once(spark, scratch):
    src, polls_in, poll_log = (os.path.join(scratch, name) for name in ("snaps", "polls", "poll_log"))
    polls = R.polls(spark, 100)
    polls.write.parquet(poll_log)
    polls.withColumn("closing", F.col("poll_seq") == 99).write.parquet(polls_in)
    rows = [R.sighting(p, 1) for p in range(20)]
    spark.createDataFrame(rows, R.SNAPSHOT_SCHEMA).write.parquet(src)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(title):
        read.add(1)
        return title

    snapshots = spark.readStream.schema(R.SNAPSHOT_SCHEMA).parquet(src).withColumn("title", counted("title"))
    beats = spark.readStream.schema(POLL_FILE_SCHEMA).parquet(polls_in)
    query = session_stream.start_ended_sessions(
        spark, snapshots, beats, poll_log, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), state_partitions=2
    )
    query.processAllAvailable()
    query.stop()
    assert [r.last_poll_seq for r in session_stream.read_ended(spark, os.path.join(scratch, "out")).collect()] == [19]
    assert read.value == len(rows)
