"""Jobs on a few made-up rows, with results worked out by hand."""

import datetime as dt
import os

import pytest

import rows as R
from livecast.plans import snapshots, streams


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Broadcast 1 runs from poll 0 to 6 and misses polls 3 and 4; broadcast 2 shows up twice in poll 1."""
    folder = str(tmp_path_factory.mktemp("tables"))
    seen = [R.sighting(p, 1, viewers=10 + p) for p in (0, 1, 2, 5, 6)]
    seen += [R.sighting(1, 2, viewers=5), R.sighting(1, 2, pos=3, viewers=8), R.sighting(14, 2, viewers=3)]
    seen += [R.sighting(2, 3, viewers=999, tagged=False)]
    spark.createDataFrame(seen, R.SNAPSHOT_SCHEMA).write.parquet(os.path.join(folder, "live_snapshots.parquet"))
    R.polls(spark, 15).write.parquet(os.path.join(folder, "poll_log.parquet"))
    ends = [
        R.stream_end(1, "2025-02-10T12:00:00Z", started="2025-02-10T10:00:00Z"),
        R.stream_end(1, "2025-02-10T11:00:00Z", started="2025-02-10T10:00:00Z"),
        R.stream_end(2, None, started="2025-02-11T10:00:00Z"),
        R.stream_end(1, "2025-02-10T12:00:00Z", cohort="tagIds"),
    ]
    spark.createDataFrame(ends, R.STREAM_END_SCHEMA).write.parquet(os.path.join(folder, "stream_ends.parquet"))
    return folder


def test_audience_counts_each_broadcast_once_a_bucket(spark, root):
    # Polls are two minutes apart, so buckets hold polls 0-2, 3-4, 5-7, 8-9, 10-12 and 13-14.
    found = sorted((r.i, r.polls, r.live, r.viewers) for r in snapshots.audience_curve(spark, root).collect())
    assert found == [(0, 3, 2, 20), (1, 2, 0, 0), (2, 3, 1, 16), (3, 2, 0, 0), (4, 3, 0, 0), (5, 2, 1, 3)]


def test_session_lengths(spark, root):
    # Broadcast 1: polls 0-6. Broadcast 2: poll 1 alone; its second session is still open.
    found = snapshots.session_length_by_game(spark, root).collect()
    assert [(r.sessions, r.p50_polls, r.p90_polls, r.p50_seconds, r.p90_seconds) for r in found] == [(2, 1, 7, 0, 720)]


def test_stream_summary_and_split_broadcasts(spark, root):
    summary = {r.cohort: r for r in streams.stream_summary(spark, root).collect()}
    assert summary.keys() == {"tagIds", "tagIds_tags"}
    assert dt.datetime(2025, 2, 11, 10) in tuple(summary["tagIds_tags"])
    assert [(r.cohort, r.id) for r in streams.split_broadcasts(spark, root).collect()] == [("tagIds_tags", 1)]


def test_curated_columns_that_jobs_do_not_need_are_not_read(spark, root):
    for job in (streams.first_seen, streams.time_grid):
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        scans = plan[plan.index("ReadSchema") :]
        assert "tag_ids" not in scans and "tags" not in scans.replace("tagIds_tags", "")
