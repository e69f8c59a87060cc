"""Stored responses, daily CSV files and exports, on made-up rows."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

import rows as R
from livecast.operators import curate, fetches
from livecast.plans import fetches as fetch_jobs
from livecast.plans import snapshots as snapshot_jobs
from livecast.plans import streams as stream_jobs
from livecast.plans import videos as video_jobs
from livecast.sources import tables
from livecast.sources.csv_files import read_csv, read_daily_csv, write_csv


def _video(vid, stream_id="absent"):
    # A made-up video record of a stored fetch response.
    item = {"id": str(vid), "user_id": "1", "created_at": "2025-03-01T00:00:00Z", "view_count": 3,
            "type": "archive", "duration": "1h"}
    if stream_id != "absent":
        item["stream_id"] = stream_id
    return item


def _page(items, last):
    return json.dumps({"data": items, "pagination": {} if last else {"cursor": "abc"}})


def test_page_chains(spark):
    fetched = dt.datetime(2025, 3, 3, 5, 0, 0)
    pages = spark.createDataFrame([
        (1, 1, 0, fetched, _page([_video(10, "100")], False)),
        (1, 1, 1, fetched, _page([_video(11, "101")], True)),
        (2, 1, 0, fetched, _page([_video(20, "200")], False)),
        (2, 1, 1, fetched, None),
        (3, 1, 0, fetched, _page([], True)),
        (4, 1, 0, fetched, _page([_video(40)], True)),
        (5, 1, 0, fetched, _page([_video(50, None)], True)),
        (6, 1, 0, fetched, None),
        (6, 2, 0, fetched, _page([_video(60, "600")], True)),
        (7, 1, 1, fetched, _page([_video(70, "700")], True)),
    ], "user_id long, attempt int, page_no int, fetched_at timestamp, body string")
    parsed = fetches.parse_bodies(pages)
    status = {(r["user_id"], r["attempt"]): r["complete"] for r in fetches.attempt_status(parsed).collect()}
    assert status == {(1, 1): True, (2, 1): False, (3, 1): True, (4, 1): False, (5, 1): True,
                      (6, 1): False, (6, 2): True, (7, 1): False}
    flat = fetches.flatten(parsed)
    keyed = {r["id"]: r for r in flat.collect()}
    assert keyed[50]["has_stream_id_key"] and keyed[50]["stream_id"] is None
    assert not keyed[40]["has_stream_id_key"]
    assert keyed[11]["page_no"] == 1 and keyed[11]["item_pos"] == 0


def test_mixed_header_daily_files(spark, scratch):
    old = "id,user_id,user_login,title,_custom_ended_at\n1,5,a,\"say \"\"hi\"\"\",2025-01-01T00:00:00Z\n"
    new = "id,user_id,user_login,title,is_mature,_custom_ended_at\n2,6,b,plain,True,2025-01-02T00:00:00Z\n"
    with open(os.path.join(scratch, "day-1.csv"), "w") as f:
        f.write(old)
    with open(os.path.join(scratch, "day-2.csv"), "w") as f:
        f.write(new)
    with open(os.path.join(scratch, "day-3.csv"), "w") as f:
        f.write("id\n")
    with open(os.path.join(scratch, "notes.txt"), "w") as f:
        f.write("id,user_id\n9,9\n")
    df = read_daily_csv(spark, scratch, required=("id", "user_id"))
    got = {r["id"]: r.asDict() for r in df.collect()}
    assert set(got) == {"1", "2"}
    assert got["1"]["_custom_ended_at"] == "2025-01-01T00:00:00Z" and got["1"]["is_mature"] is None
    assert got["1"]["title"] == 'say "hi"'
    assert got["2"]["is_mature"] == "True" and got["2"]["_custom_ended_at"] == "2025-01-02T00:00:00Z"


def test_csv_export_round_trip(spark, scratch):
    raw = spark.createDataFrame([
        R.stream_end(1, "2025-02-10T10:00:00Z", title='quote " and, comma \\ back'),
        R.stream_end(2, None, title="  spaced  ", tags="[]"),
        R.stream_end(3, "2025-02-10T12:00:00Z", title="", tags=None, game_id=None),
    ], R.STREAM_END_SCHEMA)
    table = curate.curated_streams(raw)
    path = os.path.join(scratch, "export")
    write_csv(table, path)
    back = read_csv(spark, path, table.schema)
    assert table.exceptAll(back).count() == 0 and back.exceptAll(table).count() == 0


def test_daily_csv_layouts_read_by_name(spark, data_dir, scratch):
    stored = tables.stream_ends(spark, os.path.join(data_dir, "sf0.001"))
    folder = os.path.join(scratch, "daily")
    # Older files lack is_mature, which sits before the last column in newer ones.
    old = stored.where(F.col("file_day") < "2025-01-20").drop("is_mature")
    new = stored.where(F.col("file_day") >= "2025-01-20")
    write_csv(old, os.path.join(folder, "old"))
    write_csv(new, os.path.join(folder, "new"))
    raw = read_daily_csv(spark, folder, required=("id", "user_id"))
    assert "is_mature" in raw.columns
    typed_csv = curate.typed_stream_ends(raw).select(*curate.STREAM_COLUMNS)
    typed_parquet = curate.typed_stream_ends(stored).select(*curate.STREAM_COLUMNS)
    assert typed_csv.exceptAll(typed_parquet).count() == 0
    assert typed_parquet.exceptAll(typed_csv).count() == 0


def test_one_attempt_per_user_written_once(spark, scratch):
    day1, day2 = dt.datetime(2025, 3, 3, 5, 0, 0), dt.datetime(2025, 3, 4, 5, 0, 0)
    pages = spark.createDataFrame([
        (1, 1, 0, day1, _page([_video(10, "100")], True)),
        (1, 2, 0, day2, _page([_video(10, "100"), _video(11, "101")], True)),
        (2, 1, 0, day2, None),
    ], "user_id long, attempt int, page_no int, fetched_at timestamp, body string")
    root = os.path.join(scratch, "tables")
    pages.write.parquet(os.path.join(root, "video_fetches.parquet"))
    first = fetch_jobs.complete_user_videos(spark, root)
    again = fetch_jobs.complete_user_videos(spark, root)
    assert sorted((r["attempt"], r["id"]) for r in first.collect()) == [(1, 10)]
    assert again.count() == first.count() == 1


def _stored_tables(spark, folder, **frames):
    for name, df in frames.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_jobs_over_empty_tables_give_empty_results(spark, scratch):
    root = _stored_tables(
        spark, scratch, live_snapshots=spark.createDataFrame([], R.SNAPSHOT_SCHEMA),
        poll_log=spark.createDataFrame([], R.POLL_SCHEMA), stream_ends=spark.createDataFrame([], R.STREAM_END_SCHEMA),
    )
    for job in (snapshot_jobs.ended_broadcasts, snapshot_jobs.daily_end_files, stream_jobs.curate_streams, stream_jobs.concurrency_curve):
        assert job(spark, root).count() == 0
