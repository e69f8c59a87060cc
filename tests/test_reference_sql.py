"""Every job with reference SQL agrees with it, as a multiset of rows.

Runs on the smallest scale and on the copy of the tables seeded with
nulls, repeated rows and repeated keys.
"""

import os

import pytest

from compare import diff, duck
from livecast.plans import fetches, listings, profiles, refresh, reports, snapshots, streams, tags, videos

PAIRS = [
    (streams.typed_stream_ends, streams.TYPED_STREAM_ENDS_SQL),
    (streams.curate_streams, streams.CURATED_STREAMS_SQL),
    (streams.stream_duplicate_counts, streams.STREAM_DUPLICATE_COUNTS_SQL),
    (streams.stream_summary, streams.STREAM_SUMMARY_SQL),
    (streams.chronological_streams, streams.CHRONOLOGICAL_STREAMS_SQL),
    (streams.distinct_broadcasters, streams.DISTINCT_BROADCASTERS_SQL),
    (streams.broadcaster_name_history, streams.BROADCASTER_NAME_HISTORY_SQL),
    (streams.tag_rule_matches, streams.TAG_RULE_MATCHES_SQL),
    (streams.split_broadcasts, streams.SPLIT_BROADCASTS_SQL),
    (streams.cohort_overlap, streams.COHORT_OVERLAP_SQL),
    (streams.time_grid, streams.TIME_GRID_SQL),
    (streams.concurrency_curve, streams.CONCURRENCY_CURVE_SQL),
    (streams.peak_concurrency, streams.PEAK_CONCURRENCY_SQL),
    (streams.first_seen, streams.FIRST_SEEN_SQL),
    (streams.discovery_by_time, streams.DISCOVERY_BY_TIME_SQL),
    (streams.discovery_by_broadcast, streams.DISCOVERY_BY_BROADCAST_SQL),
    (streams.streams_started_between, streams.STREAMS_STARTED_BETWEEN_SQL),
    (streams.daily_broadcast_counts, streams.DAILY_BROADCAST_COUNTS_SQL),
    (streams.broadcaster_activity, streams.BROADCASTER_ACTIVITY_SQL),
    (streams.stream_parse_failures, streams.STREAM_PARSE_FAILURES_SQL),
    (streams.rename_timeline, streams.RENAME_TIMELINE_SQL),
    (videos.observation_window, videos.OBSERVATION_WINDOW_SQL),
    (videos.archives_in_window, videos.ARCHIVES_IN_WINDOW_SQL),
    (videos.long_archives, videos.LONG_ARCHIVES_SQL),
    (videos.video_stream_matches, videos.VIDEO_STREAM_MATCHES_SQL),
    (videos.tag_coverage, videos.TAG_COVERAGE_SQL),
    (videos.duration_cdf_hours, videos.DURATION_CDF_HOURS_SQL),
    (videos.duration_cdf_minutes, videos.DURATION_CDF_MINUTES_SQL),
    (videos.coverage_histogram, videos.COVERAGE_HISTOGRAM_SQL),
    (videos.stream_number_histogram, videos.STREAM_NUMBER_HISTOGRAM_SQL),
    (videos.duration_cutoff_loss, videos.DURATION_CUTOFF_LOSS_SQL),
    (videos.curate_videos, videos.CURATED_VIDEOS_SQL),
    (videos.curate_videos_incremental, videos.CURATED_VIDEOS_INCREMENTAL_SQL),
    (videos.video_duplicate_counts, videos.VIDEO_DUPLICATE_COUNTS_SQL),
    (videos.video_summary, videos.VIDEO_SUMMARY_SQL),
    (videos.video_durations, videos.VIDEO_DURATIONS_SQL),
    (videos.top_broadcasters_by_views, videos.TOP_BROADCASTERS_BY_VIEWS_SQL),
    (snapshots.game_breakdown, snapshots.GAME_BREAKDOWN_SQL),
    (snapshots.game_switches, snapshots.GAME_SWITCHES_SQL),
    (snapshots.ended_broadcasts, snapshots.ENDED_SESSIONS_SQL),
    (snapshots.poll_metrics, snapshots.POLL_METRICS_SQL),
    (snapshots.vanished_broadcasts_strict, snapshots.VANISHED_BROADCASTS_STRICT_SQL),
    (snapshots.broadcast_sessions, snapshots.BROADCAST_SESSIONS_SQL),
    (snapshots.recently_live, snapshots.RECENTLY_LIVE_SQL),
    (snapshots.tagged_snapshots, snapshots.TAGGED_SNAPSHOTS_SQL),
    (snapshots.tagged_audience_per_poll, snapshots.TAGGED_AUDIENCE_PER_POLL_SQL),
    (snapshots.repeated_in_poll, snapshots.REPEATED_IN_POLL_SQL),
    (snapshots.daily_end_files, snapshots.DAILY_END_FILES_SQL),
    (snapshots.session_end_causes, snapshots.SESSION_END_CAUSES_SQL),
    (snapshots.tag_dropout_share, snapshots.TAG_DROPOUT_SHARE_SQL),
    (streams.concurrency_by_hour, streams.CONCURRENCY_BY_HOUR_SQL),
    (streams.concurrency_by_weekday, streams.CONCURRENCY_BY_WEEKDAY_SQL),
    (videos.archive_end_lag, videos.ARCHIVE_END_LAG_SQL),
    (fetches.flatten_video_pages, fetches.FLATTENED_VIDEO_PAGES_SQL),
    (fetches.complete_user_videos, fetches.COMPLETE_USER_VIDEOS_SQL),
    (fetches.pending_video_users, fetches.PENDING_VIDEO_USERS_SQL),
    (fetches.response_fields, fetches.RESPONSE_FIELDS_SQL),
    (tags.contrasting_tag_sets, tags.CONTRASTING_TAG_SETS_SQL),
    (tags.tag_rule_contrast, tags.TAG_RULE_CONTRAST_SQL),
    (refresh.refresh_broadcasts, refresh.REFRESHED_BROADCASTS_SQL),
    (refresh.refresh_videos, refresh.REFRESHED_VIDEOS_SQL),
    (listings.channel_growth, listings.CHANNEL_GROWTH_SQL),
    (listings.listing_gaps, listings.LISTING_GAPS_SQL),
    (reports.near_miss_tags, reports.NEAR_MISS_TAGS_SQL),
    (reports.hours_watched, reports.HOURS_WATCHED_SQL),
    (reports.broadcaster_report, reports.BROADCASTER_REPORT_SQL),
    (videos.recover_archive_streams, videos.RECOVERED_ARCHIVES_SQL),
    (profiles.build_profiles, profiles.PROFILES_SQL),
    (profiles.profile_tag_shares, profiles.PROFILE_TAG_SHARES_SQL),
    (profiles.description_keyword_profiles, profiles.DESCRIPTION_KEYWORD_PROFILES_SQL),
    (profiles.channel_tag_profiles, profiles.CHANNEL_TAG_PROFILES_SQL),
]

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    return root, duck(root)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, scale, job, sql):
    root, con = scale
    problem = diff(job(spark, root), con, sql)
    assert problem is None, problem
