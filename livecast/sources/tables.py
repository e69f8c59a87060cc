"""Readers of the collector's stored tables (parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livecast.session import table_path

# Stored tables, by the name of their folder or file under a root.
SNAPSHOTS = "live_snapshots"
POLLS = "poll_log"
STREAM_ENDS = "stream_ends"
VIDEO_LISTINGS = "video_listings"
EARLIER_LISTINGS = "earlier_listings"
VIDEO_FETCHES = "video_fetches"
USERS = "broadcaster_users"
CHANNELS = "broadcaster_channels"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load table ``name`` stored as parquet under ``root``.

    Parquet keeps column pruning and filter pushdown down to the scan.
    """
    return spark.read.parquet(table_path(root, name))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SNAPSHOTS)


def polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, POLLS)


def stream_ends(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STREAM_ENDS)


def read_streams(spark: SparkSession, root: str, cohort: str | None = None) -> DataFrame:
    """Stored stream ends of one collector cohort, or of both when ``cohort`` is None.

    Cohorts are not comparable (different tag rules), so they are unioned
    only to list broadcasters; a cohort filter prunes partitions of tables
    partitioned by cohort.
    """
    df = stream_ends(spark, root)
    return df if cohort is None else df.where(df["cohort"] == cohort)


def video_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, VIDEO_LISTINGS)


def earlier_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EARLIER_LISTINGS)


def video_fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, VIDEO_FETCHES)


def users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, USERS)


def channels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHANNELS)
