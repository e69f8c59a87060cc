"""Boundary cases of each rule, on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

import rows as R
from livecast.functions import duration_seconds, has_tag_word, integer_id, mentions_word, string_list, utc_timestamp
from livecast.operators import curate, metrics, profiles, series, sessions


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parsers(spark):
    df = _one_col(spark, ["771203.0", "771203", "", "12.5", "abc", None, "7.00"])
    assert [r[0] for r in df.select(integer_id("v")).collect()] == [771203, 771203, None, None, None, None, 7]

    df = _one_col(spark, ["2025-01-06T10:00:00Z", "2025-01-06 10:00:00", "2025-02-30T00:00:00Z", None])
    got = [r[0] for r in df.select(utc_timestamp("v")).collect()]
    assert got == [dt.datetime(2025, 1, 6, 10, 0, 0), None, None, None]

    df = _one_col(spark, ["['a', \"b\"]", "[]", "['a'", "None", "['it\\'s']", None, "[ 'x' ,'y' ]"])
    got = [r[0] for r in df.select(string_list("v")).collect()]
    assert got == [["a", "b"], [], None, None, ["it's"], None, ["x", "y"]]

    df = _one_col(spark, ["['\\x41b']", "['a\\\\x41']", "['tab\\there']", "['\\u00e9t\\xe9']"])
    got = [r[0] for r in df.select(string_list("v")).collect()]
    assert got == [["Ab"], ["a\\x41"], ["tab\there"], ["\u00e9t\u00e9"]]

    df = _one_col(spark, ["3h8m33s", "58s", "2h0m0s", "", "1h2x", "45m2s", "7h", "1m1h", None])
    got = [r[0] for r in df.select(duration_seconds("v")).collect()]
    assert got == [11313, 58, 7200, None, None, 2702, 25200, None, None]


def test_tag_word_and_keyword(spark):
    df = spark.createDataFrame(
        [(["vTuBeR"],), (["VtuberFR"],), ([],), (None,), (["Vtuber "],), ([None, "VTUBER"],)], "tags array<string>"
    )
    assert [r[0] for r in df.select(has_tag_word("tags")).collect()] == [True, False, False, False, False, True]
    df = _one_col(spark, ["VTuberFR", "v-tuber", None, "MaVtuberette", "vtubeuse"])
    assert [r[0] for r in df.select(mentions_word("v")).collect()] == [True, False, False, True, False]


def test_latest_stream_row_null_end_wins(spark):
    raw = spark.createDataFrame([
        R.stream_end(1, "2025-02-10T10:00:00Z"),
        R.stream_end(1, "2025-02-10T11:00:00Z"),
        R.stream_end(1, None, viewers=0),
        R.stream_end(2, "2025-02-10T11:00:00Z", viewers=3, title="b"),
        R.stream_end(2, "2025-02-10T11:00:00Z", viewers=3, title="a"),
        R.stream_end(2, "2025-02-10T11:00:00Z", viewers=9, title="z"),
        R.stream_end(2, "2025-02-10T11:00:00Z", viewers=9, title="z"),
    ], R.STREAM_END_SCHEMA)
    out = {r["id"]: r for r in curate.curated_streams(raw).collect()}
    assert out[1]["ended_at"] is None and out[1]["viewer_count"] == 0
    assert out[2]["viewer_count"] == 9 and out[2]["title"] == "z"


def test_cohorts_never_merge(spark):
    raw = spark.createDataFrame([
        R.stream_end(1, "2025-02-10T10:00:00Z", cohort="tagIds"),
        R.stream_end(1, "2025-02-10T11:00:00Z", cohort="tagIds_tags"),
    ], R.STREAM_END_SCHEMA)
    assert curate.curated_streams(raw).count() == 2


def test_latest_video_highest_views(spark):
    raw = spark.createDataFrame([
        R.video(1, "2025-02-20T00:00:00Z", "1h", views=9, day=dt.date(2025, 3, 1)),
        R.video(1, "2025-02-20T00:00:00Z", "1h", views=7, day=dt.date(2025, 3, 2)),
        R.video(2, "2025-02-20T00:00:00Z", "1h", views=5, day=dt.date(2025, 3, 1)),
        R.video(2, "2025-02-20T00:00:00Z", "1h", views=5, day=dt.date(2025, 3, 2)),
    ], R.VIDEO_SCHEMA)
    out = {r["id"]: r for r in curate.latest_videos(raw).collect()}
    assert out[1]["listing_day"] == dt.date(2025, 3, 1) and out[1]["view_count"] == 9
    assert out[2]["listing_day"] == dt.date(2025, 3, 2)


def test_ended_sightings_counts_polls_not_time(spark):
    # A at 0,1,2; B at 0,5; C at 0,6; D twice in 1; E at 7; F at 8; polls 0..12.
    snaps = spark.createDataFrame([
        R.sighting(0, 1), R.sighting(1, 1), R.sighting(2, 1),
        R.sighting(0, 2), R.sighting(5, 2),
        R.sighting(0, 3), R.sighting(6, 3),
        R.sighting(1, 4, page=0, pos=1, viewers=1), R.sighting(1, 4, page=0, pos=7, viewers=2),
        R.sighting(7, 5), R.sighting(8, 6),
        R.sighting(3, 7, tagged=False),
    ], R.SNAPSHOT_SCHEMA)
    polls = R.polls(spark, 13)
    per_poll = sessions.last_listing(sessions.tagged(snaps))
    ended = {(r["id"], r["poll_seq"]): r for r in sessions.ended_sightings(per_poll, polls).collect()}
    assert set(ended) == {(1, 2), (2, 5), (3, 0), (3, 6), (4, 1), (5, 7)}
    assert ended[(4, 1)]["viewer_count"] == 2

    strict = {(r["id"], r["last_poll_seq"]) for r in sessions.strict_vanished(sessions.tagged(snaps), polls).collect()}
    assert strict == {(1, 2), (2, 5), (3, 0), (3, 6), (5, 7)}


def test_session_assignment_across_chunks(spark):
    # One broadcast seen every poll over several chunks, then again after a gap.
    seen = list(range(0, 40)) + list(range(46, 50))
    per_poll = spark.createDataFrame([(9, p) for p in seen], "id long, poll_seq long")
    out = sessions.assign_sessions(per_poll, 5, chunk_polls=8).groupBy("session_start").count().collect()
    assert {(r[0], r[1]) for r in out} == {(0, 40), (46, 4)}


def _streams(spark, spans):
    data = [("c", i, 1 if i < 3 else i, None if s is None else dt.datetime(2025, 1, 1) + dt.timedelta(seconds=s),
             None if e is None else dt.datetime(2025, 1, 1) + dt.timedelta(seconds=e)) for i, (s, e) in enumerate(spans)]
    return spark.createDataFrame(data, "cohort string, id long, user_id long, started_at timestamp, ended_at timestamp")


def test_concurrency_buckets(spark):
    df = _streams(spark, [(0, 300), (10, 20), (299, 601), (300, 300), (50, None)])
    curve = [(r["i"], r["live"]) for r in series.concurrency(df, 300).orderBy("i").collect()]
    assert curve == [(0, 3), (1, 1), (2, 1), (3, 0)]


def test_discovery_curves(spark):
    users = ["a", "a", "b", "a", "c"]
    data = [("c", i, ord(u), dt.datetime(2025, 1, 1, i), None) for i, u in enumerate(users)]
    df = spark.createDataFrame(data, "cohort string, id long, user_id long, started_at timestamp, ended_at timestamp")
    by_time = sorted((r["first_started"], r["discovered"]) for r in series.discovery_by_time(df).collect())
    assert [d for _, d in by_time] == [1, 2, 3]
    by_broadcast = sorted((r["first_position"], r["discovery_rank"]) for r in series.discovery_by_broadcast(df).collect())
    assert by_broadcast == [(0, 0), (2, 1), (4, 2)]


def test_ordered_positions_match_a_sort(spark):
    data = [("c", i, (i * 7919) % 101 if i % 13 else None) for i in range(500)]
    df = spark.createDataFrame(data, "g string, id long, v long")
    got = {r["id"]: r["position"] for r in series.ordered_positions(df, ["g"], F.col("v"), ["id"], chunks=8).collect()}
    expected = sorted(data, key=lambda t: (t[2] is None, t[2] if t[2] is not None else 0, t[1]))
    assert got == {t[1]: k + 1 for k, t in enumerate(expected)}


def test_duration_cdf_and_histogram(spark):
    df = spark.createDataFrame([(0,), (30,), (31,), (4000,), (None,)], "d long")
    cdf = [r["share"] for r in series.grid_cdf(df, "d", 0, 60, 30).orderBy("point_s").collect()]
    assert cdf == [1 / 5, 2 / 5, 3 / 5]
    hist = series.cumulative_histogram(spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "x double"), "x", 2)
    assert [r["cumulative_share"] for r in hist.orderBy("bin").collect()] == [1 / 3, 1.0]
    const = series.cumulative_histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x", 4)
    assert [r["upper_edge"] for r in const.orderBy("bin").collect()] == [1.75, 2.0, 2.25, 2.5]
    assert [r["cumulative_share"] for r in const.orderBy("bin").collect()] == [0.0, 0.0, 1.0, 1.0]
    empty = series.cumulative_histogram(spark.createDataFrame([(None,)], "x double"), "x", 4)
    assert empty.count() == 0


def test_window_bounds_and_cutoff(spark):
    window = spark.createDataFrame(
        [(dt.datetime(2025, 2, 10), dt.datetime(2025, 2, 20))], "window_start timestamp, window_end timestamp"
    )
    vids = spark.createDataFrame([
        R.video(1, "2025-02-10T00:00:00Z", "15m0s"),
        R.video(2, "2025-02-20T00:00:00Z", "15m1s"),
        R.video(3, "2025-02-15T00:00:00Z", "1h", kind="highlight"),
        R.video(4, "2025-02-20T00:00:01Z", "1h"),
    ], R.VIDEO_SCHEMA)
    archives = metrics.archives_in_window(curate.latest_videos(vids), window)
    assert sorted(r["id"] for r in archives.collect()) == [1, 2]
    assert [r["id"] for r in metrics.long_enough(archives).collect()] == [2]


def test_tag_coverage_counts_null_stream_as_unmatched(spark):
    streams = spark.createDataFrame([("tagIds_tags", 100), ("tagIds_tags", 101)], "cohort string, id long")
    vids = spark.createDataFrame([
        (1, 100, 7, dt.datetime(2025, 2, 11), "a", "A"),
        (2, 101, 7, dt.datetime(2025, 2, 12), "b", "B"),
        (3, 555, 7, dt.datetime(2025, 2, 13), "c", "C"),
        (4, None, 7, dt.datetime(2025, 2, 10), "d", "D"),
    ], "id long, stream_id long, user_id long, created_at timestamp, user_login string, user_name string")
    cov = metrics.tag_coverage(metrics.match_tagged(vids, streams)).collect()
    assert [(r["vtuber_tag_percentage"], r["stream_number"], r["user_login"]) for r in cov] == [(0.5, 4, "d")]


def test_profiles_full_outer_on_both_keys(spark):
    users = spark.createDataFrame(
        [(1, "old", "One", "", "VTuberFR"), (2, "two", "Two", "", None)],
        "id long, login string, display_name string, broadcaster_type string, description string",
    )
    chans = spark.createDataFrame(
        [(1, "new", ["vtuber"]), (3, "three", None)], "broadcaster_id long, broadcaster_login string, tags array<string>"
    )
    built = profiles.build_profiles(users, chans)
    assert sorted((r["id"], r["login"]) for r in built.collect()) == [(1, "new"), (1, "old"), (2, "two"), (3, "three")]
    shares = profiles.tag_shares(built).first()
    assert (shares["profiles"], shares["channel_tag_share"], shares["description_share"]) == (4, 0.25, 0.25)


def test_changed_keys_and_distinct_rows(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    b = spark.createDataFrame([(2,), (4,)], "id long")
    assert sorted(r["id"] for r in curate.changed_keys(a, b).collect()) == [1, 3, 4]
    rows = spark.createDataFrame([(1, "d1"), (1, "d2"), (2, "d1")], "id long, day string")
    assert curate.distinct_rows(rows, ["day"]).count() == 2


def test_recent_sightings_window(spark):
    snaps = spark.createDataFrame([
        R.sighting(0, 1, pos=3, viewers=7), R.sighting(0, 1, pos=1, viewers=5), R.sighting(2, 1, viewers=9),
        R.sighting(6, 2),
    ], R.SNAPSHOT_SCHEMA)
    out = {(r["as_of_poll"], r["id"]): (r["first_poll"], r["viewer_count"])
           for r in sessions.recent_sightings(sessions.tagged(snaps), R.polls(spark, 8)).collect()}
    assert out[(0, 1)] == (0, 5) and out[(4, 1)] == (0, 5) and out[(5, 1)] == (2, 9) and (7, 1) not in out
    assert out[(6, 2)] == (6, 1) and out[(7, 2)] == (6, 1)


def test_utc_handling_ignores_the_session_zone(spark):
    from livecast.functions import utc_date, utc_text

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = _one_col(spark, ["2025-01-06T03:00:00Z"]).select(
            F.unix_seconds(utc_timestamp("v")).alias("s"),
            utc_date(utc_timestamp("v")).alias("d"),
            utc_text(utc_timestamp("v")).alias("t"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["s"] == 1736132400
    assert row["d"] == dt.date(2025, 1, 6)
    assert row["t"] == "2025-01-06T03:00:00Z"
