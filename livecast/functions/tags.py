"""Tag rules as Spark column expressions.

All rules return a non-null boolean: a null list, a null element or a
missing value never matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from livecast.config import TAG_WORD, TARGET_TAG_ID


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_tag_id(tag_ids: Column | str = "tag_ids", tag_id: str = TARGET_TAG_ID) -> Column:
    """The list holds exactly ``tag_id`` (the older collector's rule)."""
    return F.coalesce(F.array_contains(_col(tag_ids), F.lit(tag_id)), F.lit(False))


def has_tag_word(tags: Column | str = "tags", word: str = TAG_WORD) -> Column:
    """Some whole element equals ``word`` ignoring case, without trimming.

    ``'vTuBeR'`` matches; ``'VtuberFR'`` and ``'Vtuber '`` do not.
    """
    target = F.lit(word.upper())
    return F.coalesce(F.exists(_col(tags), lambda t: F.upper(t) == target), F.lit(False))


def is_tagged(
    tag_ids: Column | str | None = "tag_ids",
    tags: Column | str | None = "tags",
    tag_id: str = TARGET_TAG_ID,
    word: str = TAG_WORD,
) -> Column:
    """The newer collector's rule: tag ID or tag word. A missing column is false."""
    rule = F.lit(False)
    if tag_ids is not None:
        rule = rule | has_tag_id(tag_ids, tag_id)
    if tags is not None:
        rule = rule | has_tag_word(tags, word)
    return rule


def mentions_word(text: Column | str, word: str = TAG_WORD) -> Column:
    """Case-insensitive substring match; a null text is false."""
    return F.coalesce(F.upper(_col(text)).contains(word.upper()), F.lit(False))


def is_tagged_in(df, tag_id: str = TARGET_TAG_ID, word: str = TAG_WORD) -> Column:
    """The tag rule built from the list columns ``df`` actually has."""
    return is_tagged(
        "tag_ids" if "tag_ids" in df.columns else None,
        "tags" if "tags" in df.columns else None,
        tag_id,
        word,
    )
