"""Listing changes, recovered archives and activity, worked out by hand on made-up rows."""

import datetime as dt
import os

from compare import duck
from livecast.operators.metrics import nearest_start
from livecast.plans import activity
from livecast.plans.listings import daily_changes


def test_changes_of_a_video_that_comes_back(spark):
    day = lambda n: dt.date(2025, 3, n)
    # Listing days are 1, 2, 4 and 5. Video 10 is missing on day 2 and gone on day 5; video 11 appears twice on day 2.
    rows = [(day(1), 1, 10, 5), (day(4), 1, 10, 9), (day(2), 1, 11, 3), (day(2), 1, 11, 4), (day(4), 1, 11, 3), (day(5), 2, 12, 0)]
    found = daily_changes(spark.createDataFrame(rows, "listing_day date, user_id long, id long, view_count long"))
    names = ["listed", "total_views", "added", "gained", "kept", "vanished", "returning", "missing"]
    got = {(r.user_id, r.listing_day.day): tuple(r[n] for n in names) for r in found.collect()}
    assert got == {
        (1, 1): (1, 5, 1, 0, 0, 0, 0, 0), (1, 2): (1, 4, 1, 0, 0, 1, 1, 1), (1, 4): (2, 12, 1, -1, 1, 0, 0, 0),
        (1, 5): (0, 0, 0, 0, 0, 2, 0, 0), (2, 5): (1, 0, 1, 0, 0, 0, 0, 0),
    }


def test_nearest_start_within_the_tolerance(spark):
    at = lambda s: dt.datetime(2025, 3, 1) + dt.timedelta(seconds=s)
    archives = spark.createDataFrame(
        [(1, 7, at(1000)), (2, 7, at(1241)), (3, 8, at(1000)), (4, 7, None), (5, 7, at(1060))], "id long, user_id long, created_at timestamp"
    )
    starts = spark.createDataFrame([(7, 100, at(880)), (7, 101, at(1120)), (7, 102, at(1120)), (8, 103, None)], "user_id long, matched_id long, started_at timestamp")
    got = {r.id: (r.matched_id, r.offset_s) for r in nearest_start(archives, starts, 120).collect()}
    assert got == {1: (100, 120), 2: (None, None), 3: (None, None), 4: (None, None), 5: (101, -60)}


def test_activity_from_summaries_is_near_exact_values(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    exact = {r[:3]: r[3:] for r in duck(root).sql(activity.EXACT_ROLLING_ACTIVITY_SQL).fetchall()}
    found = {tuple(r[:3]): tuple(r[3:]) for r in activity.rolling_activity(spark, root).collect()}
    assert found == exact  # sketches of so few rows lose nothing
