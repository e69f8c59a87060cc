"""Column expressions shared by every job."""

from livecast.functions.parse import duration_seconds, integer_id, string_list, utc_timestamp
from livecast.functions.tags import has_tag_id, has_tag_word, is_tagged, mentions_word
from livecast.functions.times import seconds_between, utc_date, utc_text, utc_wall_clock

__all__ = [
    "duration_seconds",
    "integer_id",
    "string_list",
    "utc_timestamp",
    "has_tag_id",
    "has_tag_word",
    "is_tagged",
    "mentions_word",
    "seconds_between",
    "utc_date",
    "utc_text",
    "utc_wall_clock",
]
