"""Typing and compaction of the stored daily tables.

Compaction keeps one canonical row per key with a hash-partitioned
aggregate: each key's rows collapse map-side first (partial aggregation),
so a key that holds a large share of the rows never lands whole in one
task, unlike a sort-based window over the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livecast.functions.parse import duration_seconds, integer_id, string_list, utc_timestamp
from livecast.functions.times import utc_date

STREAM_COLUMNS = [
    "id", "user_id", "user_login", "user_name", "game_id", "game_name", "title",
    "viewer_count", "started_at", "ended_at", "tag_ids", "tags", "is_mature",
    "cohort", "file_day", "end_day",
]

CURATED_STREAM_COLUMNS = [
    "cohort", "id", "user_id", "user_login", "user_name", "game_id", "game_name", "title",
    "viewer_count", "started_at", "ended_at", "tag_ids", "tags", "is_mature",
]

CURATED_VIDEO_COLUMNS = [
    "id", "stream_id", "user_id", "user_login", "user_name", "title", "created_at",
    "view_count", "type", "duration", "duration_s", "listing_day",
]


def _typed(df: DataFrame, name: str, parser, dtype: T.DataType) -> Column:
    """Parse ``name`` when stored as text; cast it when already typed."""
    if name not in df.columns:
        return F.lit(None).cast(dtype)
    if dict(df.dtypes)[name] == "string" and not isinstance(dtype, T.StringType):
        return parser(F.col(name))
    return F.col(name).cast(dtype)


def _boolean(c: Column) -> Column:
    lowered = F.lower(F.trim(c))
    return F.when(lowered == "true", True).when(lowered == "false", False)


def typed_stream_ends(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Conform stored stream-end rows to typed columns, one row per input row.

    Works on the parquet layout (ids typed, times and lists as text) and on
    all-string rows read from daily CSV files of either header layout.
    ``_custom_ended_at`` becomes ``ended_at``; ``end_day`` is its UTC date.
    The columns in ``keep`` are passed on as they are.
    """
    ended = _typed(raw, "_custom_ended_at", utc_timestamp, T.TimestampType())
    return raw.select(
        _typed(raw, "id", integer_id, T.LongType()).alias("id"),
        _typed(raw, "user_id", integer_id, T.LongType()).alias("user_id"),
        F.col("user_login"),
        F.col("user_name"),
        integer_id(F.col("game_id").cast("string")).alias("game_id"),
        F.col("game_name"),
        F.col("title"),
        _typed(raw, "viewer_count", integer_id, T.LongType()).alias("viewer_count"),
        _typed(raw, "started_at", utc_timestamp, T.TimestampType()).alias("started_at"),
        ended.alias("ended_at"),
        _typed(raw, "tag_ids", string_list, T.ArrayType(T.StringType())).alias("tag_ids"),
        _typed(raw, "tags", string_list, T.ArrayType(T.StringType())).alias("tags"),
        _typed(raw, "is_mature", _boolean, T.BooleanType()).alias("is_mature"),
        F.col("cohort"),
        _typed(raw, "file_day", lambda c: F.try_to_date(c, "yyyy-MM-dd"), T.DateType()).alias("file_day"),
        utc_date(ended).alias("end_day"),
        *(keep or []),
    )


def parse_failures(raw: DataFrame) -> DataFrame:
    """Per column, how many non-null stored values failed to parse.

    One row per parsed column: (column, values, failed). Computed in one
    pass over the raw rows.
    """
    checks = {
        "game_id": (F.col("game_id").cast("string"), integer_id(F.col("game_id").cast("string"))),
        "started_at": (F.col("started_at"), utc_timestamp("started_at")),
        "_custom_ended_at": (F.col("_custom_ended_at"), utc_timestamp("_custom_ended_at")),
        "tag_ids": (F.col("tag_ids"), string_list("tag_ids")),
        "tags": (F.col("tags"), string_list("tags")),
    }
    aggs = []
    for name, (source, parsed) in checks.items():
        aggs.append(F.count(source).alias(f"{name}__values"))
        aggs.append(F.count_if(source.isNotNull() & parsed.isNull()).alias(f"{name}__failed"))
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__values`, `{n}__failed`" for n in checks)
    return wide.selectExpr(f"stack({len(checks)}, {stack}) as (`column`, `values`, `failed`)")


def pick_one(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per ``keys``: the smallest by ``order``, then by the whole row.

    ``order`` lists ascending, non-null sort keys. Ties on all of them are
    broken by the remaining columns, so the pick is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and not c.startswith("_o")]
    ordered = F.struct(
        *[o.alias(f"_k{i}") for i, o in enumerate(order)],
        F.struct(*rest).alias("row"),
    )
    return (
        df.groupBy(*keys)
        .agg(F.min(ordered).alias("_pick"))
        .select(*keys, *[F.col(f"_pick.row.{c}").alias(c) for c in rest])
    )


def stream_order(ended: str = "ended_at") -> list[Column]:
    """Latest end first with a null end beating every time; then the highest
    viewer_count, then the smallest title (nulls last)."""
    e = F.col(ended)
    return [
        e.isNotNull(),
        F.coalesce(-F.unix_micros(e), F.lit(0)),
        F.col("viewer_count").isNull(),
        F.coalesce(-F.col("viewer_count"), F.lit(0)),
        F.col("title").isNull(),
        F.coalesce(F.col("title"), F.lit("")),
    ]


def latest_streams(typed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One canonical row per (cohort, id) of typed stream ends.

    The row with the latest end wins, and a null end (never seen to end)
    beats every time. Cohorts are never merged; null ids are dropped.

    ``columns`` are those the caller needs besides the keys (default: all).
    Ties are broken by the columns in table order, so what comes after the
    last one needed can't change it and is neither read nor shuffled.
    """
    last = max((CURATED_STREAM_COLUMNS.index(c) for c in columns or []), default=-1)
    carried = CURATED_STREAM_COLUMNS if columns is None else CURATED_STREAM_COLUMNS[: max(last + 1, 3)]
    order = [c.alias(f"_o{i}") for i, c in enumerate(stream_order())]
    rows = typed.where(F.col("id").isNotNull()).select(*carried, *order)
    picked = pick_one(rows, ["cohort", "id"], [F.col(f"_o{i}") for i in range(len(order))])
    return picked.select(*(carried if columns is None else ["cohort", "id", *columns]))


def curated_streams(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Stored stream ends -> one typed, canonical row per broadcast and cohort."""
    return latest_streams(typed_stream_ends(raw), columns)


def typed_videos(raw: DataFrame) -> DataFrame:
    """Type a video listing: ``created_at`` as UTC time, ``duration_s`` in seconds."""
    return raw.select(
        "id", "stream_id", "user_id", "user_login", "user_name", "title",
        _typed(raw, "created_at", utc_timestamp, T.TimestampType()).alias("created_at"),
        "view_count", "type", "duration",
        duration_seconds(F.col("duration")).alias("duration_s"),
        "listing_day",
    )


def video_order() -> list[Column]:
    """Highest view_count first, then the latest listing day, then the smallest stream_id (nulls last)."""
    return [
        F.col("view_count").isNull(),
        F.coalesce(-F.col("view_count"), F.lit(0)),
        F.col("listing_day").isNull(),
        F.coalesce(-F.unix_date(F.col("listing_day")), F.lit(0)),
        F.col("stream_id").isNull(),
        F.coalesce(F.col("stream_id"), F.lit(0)),
    ]


def latest_videos(listings: DataFrame) -> DataFrame:
    """One row per video id from daily listings: its highest view count.

    A video is relisted every day with a growing (sometimes lower) count;
    the row kept is the one with the most views, not the newest.
    """
    typed = typed_videos(listings).where(F.col("id").isNotNull())
    return pick_one(typed, ["id"], video_order()).select(*CURATED_VIDEO_COLUMNS)


def surplus(df: DataFrame, key: str | list[str], by: list[str] | None = None) -> DataFrame:
    """Rows beyond one per key; a null key counts as one key."""
    keys = [key] if isinstance(key, str) else key
    grouped = df.groupBy(*by) if by else df
    return grouped.agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.struct(*keys)).alias("distinct_keys"),
    ).withColumn("surplus", F.col("rows") - F.col("distinct_keys"))


def distinct_rows(df: DataFrame, ignore: list[str] | None = None) -> DataFrame:
    """Drop rows identical in every column but ``ignore`` (e.g. the listing day)."""
    keep = [c for c in df.columns if c not in (ignore or [])]
    return df.dropDuplicates(keep)


def changed_keys(a: DataFrame, b: DataFrame, key: str = "id") -> DataFrame:
    """Keys occurring exactly once across both inputs (their symmetric
    difference when each input has unique keys)."""
    both = a.select(key).unionByName(b.select(key))
    return both.groupBy(key).count().where(F.col("count") == 1).select(key)


def started_between(streams: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Broadcasts started strictly between ``lo`` and ``hi``; null starts drop."""
    return streams.where((F.col("started_at") > lo) & (F.col("started_at") < hi))
