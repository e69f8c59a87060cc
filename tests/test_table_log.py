"""Stored tables across reruns, late rows and writes that died, on made-up rows."""

import datetime as dt
import os

import pytest

import rows as R
from livecast.plans import fetches, refresh, snapshots, videos
from livecast.sources import table_log

DAY = dt.datetime(2025, 3, 3, 1)
NEXT = DAY + dt.timedelta(days=1)


def at(spark, *rows):
    return spark.createDataFrame(list(rows), "id long, t timestamp")


def ids(df):
    return sorted(r["id"] for r in df.collect())


@pytest.fixture
def tables(spark, scratch):
    """Jobs keep their tables in one folder, as a scheduled run would; yields the folder of the inputs."""
    spark.conf.set("livecast.output.dir", os.path.join(scratch, "tables"))
    yield os.path.join(scratch, "inputs")
    spark.conf.unset("livecast.output.dir")


def put(df, root, name, mode="append"):
    df.write.mode(mode).parquet(os.path.join(root, f"{name}.parquet"))


def test_days_are_replaced_added_once_and_emptied(spark, scratch):
    days = os.path.join(scratch, "replaced")
    table_log.replace_days(at(spark, (1, DAY), (2, NEXT)), days, "t")
    assert ids(table_log.replace_days(at(spark, (3, DAY)), days, "t")) == [2, 3]
    # A run that speaks for both days finds nothing on the second.
    assert ids(table_log.replace_days(at(spark, (3, DAY)), days, "t", (DAY.date(), NEXT.date()))) == [3]
    assert ids(table_log.replace_days(at(spark, (4, None)), days, "t")) == [3, 4]
    assert ids(table_log.replace_days(at(spark, (5, None)), days, "t")) == [3, 5]

    once = os.path.join(scratch, "once")
    listing = at(spark, (1, DAY), (2, None)).selectExpr("id", "date(t) as day")
    assert ids(table_log.add_days(listing, once)) == [1]
    assert ids(table_log.add_days(listing.union(at(spark, (7, DAY), (8, NEXT)).selectExpr("id", "date(t)")), once)) == [1, 8]


def test_a_write_that_died_leaves_the_last_version(spark, scratch):
    path = os.path.join(scratch, "table")
    table_log.save(at(spark, (1, DAY)), path)
    table_log._write(at(spark, (2, DAY)), path, [])  # rows are written, but the manifest never comes
    with open(os.path.join(path, "_versions", ".000000001.json.half"), "w") as half:
        half.write("{")
    assert ids(table_log.latest(spark, path)) == [1]
    assert ids(table_log.save(at(spark, (3, DAY)), path)) == [3]


def test_two_writers_cannot_both_add_a_version(spark, scratch):
    path = os.path.join(scratch, "table")
    files = table_log.Files(spark, path)
    table_log.save(at(spark, (1, DAY)), path)
    with pytest.raises(Exception, match="FileAlreadyExists|already exists"):
        files.create(f"{path}/_versions/000000000.json", "{}")
    assert ids(table_log.latest(spark, path)) == [1]


def test_old_versions_expire_but_folders_of_other_processes_stay(spark, scratch):
    path = os.path.join(scratch, "table")
    table_log.save(at(spark, (0, DAY)), path)
    table_log._written_here.clear()  # as if another process had written the first version
    for i in range(1, 7):
        table_log.save(at(spark, (i, DAY)), path)
    folders = [name for name in os.listdir(path) if name.startswith("table_write")]
    assert len(folders) == table_log.KEPT_VERSIONS + 1 and len(table_log.unused_folders(spark, path)) == 1
    assert ids(table_log.latest(spark, path)) == [6]


def test_late_rows_bring_a_merged_day_back_in(spark, tables):
    def listing(video, views, day):
        return spark.createDataFrame([R.video(video, "2025-02-01T00:00:00Z", "1h", views=views, day=dt.date(2025, 3, day))], R.VIDEO_SCHEMA)

    def merged():
        return {r.id: r.view_count for r in videos.curate_videos_incremental(spark, tables).collect()}

    put(listing(1, 5, 1), tables, "video_listings")
    assert merged() == {1: 5}
    put(listing(1, 900, 1), tables, "video_listings")  # late, for the day merged already
    put(listing(1, 7, 2), tables, "video_listings")
    put(listing(2, 3, 1), tables, "video_listings")
    assert merged() == {1: 900, 2: 3}
    path = spark.conf.get("livecast.output.dir") + "/curated_videos_incremental"
    number = table_log.latest_version(spark, path).number
    assert merged() == {1: 900, 2: 3} and table_log.latest_version(spark, path).number == number


def test_a_second_input_is_refused(spark, tables):
    listing = spark.createDataFrame([R.video(1, "2025-02-01T00:00:00Z", "1h")], R.VIDEO_SCHEMA)
    for root in (tables, f"{tables}-2"):
        put(listing, root, "video_listings")
    videos.curate_videos_incremental(spark, tables)
    with pytest.raises(ValueError, match="another output folder"):
        videos.curate_videos_incremental(spark, f"{tables}-2")


def polls(spark, n):
    """Polls twelve hours apart, so that ends fall on different days."""
    return spark.createDataFrame([(i, dt.datetime(2025, 3, 1) + i * dt.timedelta(hours=12)) for i in range(n)], R.POLL_SCHEMA)


def test_an_end_that_moves_to_another_day_is_stored_once(spark, tables):
    put(polls(spark, 20), tables, "poll_log")
    seen = lambda poll: spark.createDataFrame([R.sighting(poll, 7)], R.SNAPSHOT_SCHEMA)
    put(seen(3), tables, "live_snapshots")
    assert [r.last_poll_seq for r in snapshots.ended_broadcasts(spark, tables).collect()] == [3]
    put(seen(6), tables, "live_snapshots")  # late: the broadcast went on for three polls
    assert [r.last_poll_seq for r in snapshots.ended_broadcasts(spark, tables).collect()] == [6]
    assert [r.sessions for r in snapshots.daily_end_files(spark, tables).collect()] == [1]


def test_refreshes_find_their_tables_again(spark, tables, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (refresh.refresh_broadcasts, refresh.refresh_videos, fetches.complete_user_videos):
        first = job(spark, root)
        rows = first.count()
        table_log._written_here.clear()  # a new process
        again = job(spark, root)
        assert again.count() == rows > 0
        assert again.exceptAll(first).count() == first.exceptAll(again).count() == 0
