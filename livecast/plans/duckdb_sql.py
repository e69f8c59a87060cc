"""DuckDB spellings of the parsers and shared table definitions.

The jobs' reference SQL statements, kept beside each job as constants, are
built from these pieces. They run in DuckDB over the stored tables
registered as views under their own names, and state each result with a
formulation independent of the Spark plan (row_number instead of min over
structs, NOT EXISTS instead of anti-joins, range joins instead of deltas).
Times are naive UTC timestamps, matching Spark's UTC session.
"""

from __future__ import annotations

from livecast.config import COHORT_NEW, TAG_WORD, TARGET_TAG_ID

_TS_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z"
_INT_RE = r"\d+(\.0+)?"
_Q = r"""(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""
_LIST_RE = r"\[\s*(?:" + _Q + r"(?:\s*,\s*" + _Q + r")*\s*)?\]"
_DUR_RE = r"(\d+h)?(\d+m)?(\d+s)?"


def ts(x: str) -> str:
    """'yyyy-MM-ddTHH:mm:ssZ' text to a naive UTC timestamp, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_TS_RE}') "
        f"THEN try_strptime({x}, '%Y-%m-%dT%H:%M:%SZ') END)"
    )


def utc(x: str) -> str:
    """A stored UTC instant as a naive UTC timestamp."""
    return f"({x} AT TIME ZONE 'UTC')"


def int_id(x: str) -> str:
    """Digits with optional zero decimals to BIGINT, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(CAST({x} AS VARCHAR), '{_INT_RE}') "
        f"THEN TRY_CAST(regexp_extract(CAST({x} AS VARCHAR), '^(\\d+)', 1) AS BIGINT) END)"
    )


def str_list(x: str) -> str:
    """A list literal of quoted strings to VARCHAR[], else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_LIST_RE.replace(chr(39), chr(39) * 2)}') "
        f"THEN list_transform(regexp_extract_all({x}, '{_Q.replace(chr(39), chr(39) * 2)}'), lambda s: s[2:length(s) - 1]) END)"
    )


def duration_s(x: str) -> str:
    """'3h8m33s' to seconds, else NULL."""
    def part(unit: str) -> str:
        return f"coalesce(TRY_CAST(NULLIF(regexp_extract({x}, '(\\d+){unit}', 1), '') AS BIGINT), 0)"

    return (
        f"(CASE WHEN {x} <> '' AND regexp_full_match({x}, '{_DUR_RE}') "
        f"THEN {part('h')} * 3600 + {part('m')} * 60 + {part('s')} END)"
    )


def has_id(x: str) -> str:
    return f"coalesce(list_contains({x}, '{TARGET_TAG_ID}'), false)"


def has_word(x: str) -> str:
    return f"coalesce(len(list_filter({x}, lambda t: upper(t) = '{TAG_WORD.upper()}')) > 0, false)"


def tagged(tag_ids: str = "tag_ids", tags: str = "tags") -> str:
    return f"({has_id(tag_ids)} OR {has_word(tags)})"


# Typed stream ends and curated broadcasts: per (cohort, id) the row with the
# latest end, a NULL end first, then most viewers, then smallest title.
TYPED_STREAMS = f"""
typed AS (
  SELECT cohort, id, user_id, user_login, user_name, {int_id('game_id')} AS game_id, game_name, title,
         viewer_count, {ts('started_at')} AS started_at, {ts('_custom_ended_at')} AS ended_at,
         {str_list('tag_ids')} AS tag_ids, {str_list('tags')} AS tags, is_mature, file_day
  FROM stream_ends
)"""

CURATED_STREAMS = TYPED_STREAMS + """,
curated AS (
  SELECT * EXCLUDE (rn, file_day) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cohort, id
      ORDER BY ended_at DESC NULLS FIRST, viewer_count DESC NULLS LAST, title ASC NULLS LAST,
               user_id NULLS FIRST, user_login NULLS FIRST, user_name NULLS FIRST, game_id NULLS FIRST,
               game_name NULLS FIRST, started_at NULLS FIRST, tag_ids NULLS FIRST, tags NULLS FIRST,
               is_mature NULLS FIRST) AS rn
    FROM typed WHERE id IS NOT NULL)
  WHERE rn = 1
)"""

# Curated videos: per id the listing with the most views, then the latest day.
CURATED_VIDEOS = f"""
cv_typed AS (
  SELECT id, stream_id, user_id, user_login, user_name, title, {ts('created_at')} AS created_at,
         view_count, type, duration, {duration_s('duration')} AS duration_s, listing_day
  FROM video_listings
),
cv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY view_count DESC NULLS LAST, listing_day DESC NULLS LAST, stream_id NULLS LAST,
               user_id NULLS FIRST, user_login NULLS FIRST, user_name NULLS FIRST, title NULLS FIRST,
               created_at NULLS FIRST, type NULLS FIRST, duration NULLS FIRST) AS rn
    FROM cv_typed WHERE id IS NOT NULL)
  WHERE rn = 1
)"""

# Archives inside the newer collector's window, and the long ones matched.
ARCHIVES = CURATED_STREAMS + "," + CURATED_VIDEOS + f""",
win AS (SELECT min(started_at) AS ws, max(started_at) AS we FROM curated WHERE cohort = '{COHORT_NEW}'),
archives AS (
  SELECT cv.* FROM cv, win WHERE cv.type = 'archive' AND cv.created_at BETWEEN win.ws AND win.we
),
matched AS (
  SELECT a.*, EXISTS (SELECT 1 FROM curated c WHERE c.cohort = '{COHORT_NEW}' AND c.id = a.stream_id) AS tagged
  FROM archives a WHERE a.duration_s > 900
),
coverage AS (
  SELECT user_id,
         first(user_login ORDER BY created_at, id) AS user_login,
         first(user_name ORDER BY created_at, id) AS user_name,
         CAST(count(*) FILTER (WHERE tagged) AS DOUBLE) / count(*) AS vtuber_tag_percentage,
         count(*) AS stream_number
  FROM matched GROUP BY user_id
)"""

# Tagged snapshot rows, the last listing per (id, poll), and ended sessions.
ENDED = f"""
t AS (SELECT * FROM live_snapshots WHERE {tagged()}),
last_listing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, poll_seq ORDER BY page_no DESC, pos DESC) AS rn FROM t)
  WHERE rn = 1
),
mx AS (SELECT max(poll_seq) AS m FROM poll_log),
ended AS (
  SELECT l.*, {utc('p.polled_at')} AS _custom_ended_at
  FROM last_listing l CROSS JOIN mx LEFT JOIN poll_log p ON p.poll_seq = l.poll_seq
  WHERE l.poll_seq + 5 <= mx.m
    AND NOT EXISTS (SELECT 1 FROM t t2 WHERE t2.id = l.id AND t2.poll_seq BETWEEN l.poll_seq + 1 AND l.poll_seq + 5)
)"""


# Stored video responses: one row a page, which attempts are complete, and the videos listed.
FETCHED_PAGES = """
pages AS (
  SELECT user_id, attempt, page_no, max(body) AS body, min(fetched_at) AS fetched_at
  FROM video_fetches GROUP BY user_id, attempt, page_no),
attempts AS (
  SELECT user_id, attempt,
         min(page_no) = 0
         AND count(*) = max(page_no) + 1
         AND count(*) FILTER (WHERE json_extract(body, '$.data') IS NULL) = 0
         AND count(*) FILTER (WHERE len(json_keys(json_extract(body, '$.pagination'))) > 0) = max(page_no)
         AND count(*) FILTER (WHERE len(json_keys(json_extract(body, '$.pagination'))) = 0) = 1
         AND max(page_no) FILTER (WHERE len(json_keys(json_extract(body, '$.pagination'))) = 0) = max(page_no)
         AND bool_and(coalesce(
               json_array_length(body, '$.data') = 0
               OR list_bool_or(list_transform(range(CAST(json_array_length(body, '$.data') AS BIGINT)),
                    lambda i: json_exists(body, '$.data[' || i || '].stream_id'))), false)) AS complete
  FROM pages GROUP BY user_id, attempt
)"""

FETCHED_VIDEOS = f"""
items AS (
  SELECT user_id, attempt, page_no, CAST(idx AS INTEGER) AS item_pos,
         json_extract(body, '$.data[' || idx || ']') AS item
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS idx FROM pages WHERE body IS NOT NULL)
),
videos AS (
  SELECT user_id, attempt, page_no, item_pos,
         {int_id("json_extract_string(item, '$.id')")} AS id,
         {int_id("json_extract_string(item, '$.stream_id')")} AS stream_id,
         json_exists(item, '$.stream_id') AS has_stream_id_key,
         {int_id("json_extract_string(item, '$.user_id')")} AS video_user_id,
         {ts("json_extract_string(item, '$.created_at')")} AS created_at,
         TRY_CAST(json_extract_string(item, '$.view_count') AS BIGINT) AS view_count,
         json_extract_string(item, '$.type') AS type,
         json_extract_string(item, '$.duration') AS duration
  FROM items
)"""


def cumulative_histogram(values_cte: str, column: str) -> str:
    """Cumulative share through each of 100 bins, counted per bin edge."""
    return f"""WITH {values_cte},
v AS (SELECT CAST({column} AS DOUBLE) AS x FROM coverage WHERE {column} IS NOT NULL),
s AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
         count(*) AS n
  FROM v HAVING count(*) > 0
),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 101))
SELECT bin, lo + (bin * (hi - lo)) / 100 AS upper_edge,
       CAST((SELECT count(*) FROM v WHERE bin = 100 OR v.x < lo + (bin * (hi - lo)) / 100) AS DOUBLE) / n
         AS cumulative_share
FROM b, s"""
