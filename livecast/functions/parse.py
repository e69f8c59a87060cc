"""Parsers for the collector's text values, as built-in Spark expressions.

Each parser yields null for text it cannot read, so malformed values can be
counted instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livecast.config import UTC_PARSE_FORMAT

# 'yyyy-MM-ddTHH:mm:ssZ', the only accepted time text.
UTC_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"

# Digits with optional zero decimals, e.g. '771203' or '771203.0'.
INTEGER_TEXT_PATTERN = r"^\d+(\.0+)?\z"

# A list literal of quoted strings: ['a', "b"], with backslash escapes. Every
# repetition is possessive (*+): a plain one takes stack space for each
# character, which long texts exhaust.
_QUOTED = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
LIST_LITERAL_PATTERN = rf"^\[\s*+(?:{_QUOTED}\s*+(?:,\s*+{_QUOTED}\s*+)*+)?\]\z"

# Durations like '3h8m33s', '45m2s' or '58s': optional parts, in order, at least one.
DURATION_PATTERN = r"^(?=.)(?:(\d+)h)?(?:(\d+)m)?(?:(\d+)s)?\z"

_STRING_ARRAY = T.ArrayType(T.StringType())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp(text: Column | str) -> Column:
    """Parse 'yyyy-MM-ddTHH:mm:ssZ' as a UTC instant; any other text gives null."""
    c = _col(text)
    return F.when(
        c.rlike(UTC_TEXT_PATTERN),
        F.try_to_timestamp(c, F.lit(UTC_PARSE_FORMAT)),
    )


def integer_id(text: Column | str) -> Column:
    """Digits, optionally followed by zero decimals ('771203.0'), as a long."""
    c = _col(text)
    return F.when(
        c.rlike(INTEGER_TEXT_PATTERN),
        F.regexp_extract(c, r"^(\d+)", 1).try_cast(T.LongType()),
    )


def string_list(text: Column | str) -> Column:
    """Parse a Python-style list literal of quoted strings into array<string>.

    '[]' is an empty array, distinct from null; malformed text is null.
    """
    c = _col(text)
    # Python writes control characters as \xNN, which JSON spells \u00NN; a
    # backslash that is itself escaped (an even run) is left alone.
    as_json = F.regexp_replace(c, r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    return F.when(
        c.rlike(LIST_LITERAL_PATTERN),
        F.from_json(as_json, _STRING_ARRAY, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}),
    )


def duration_seconds(text: Column | str) -> Column:
    """'3h8m33s' -> 11313. Text of any other form, or an overflow, gives null."""
    c = _col(text)

    def part(i: int) -> Column:
        digits = F.regexp_extract(c, DURATION_PATTERN, i)
        return F.when(digits == "", F.lit(0).cast("long")).otherwise(digits.try_cast(T.LongType()))

    total = F.try_add(
        F.try_add(F.try_multiply(part(1), F.lit(3600)), F.try_multiply(part(2), F.lit(60))),
        part(3),
    )
    return F.when(c.rlike(DURATION_PATTERN), total)
