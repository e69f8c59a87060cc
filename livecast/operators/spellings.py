"""Pairs of nearly equal texts, without comparing all of them.

Two short texts at most two edits apart become equal when up to two characters
are deleted from each, so they meet on one of these shorter forms. Long texts
have too many of those; they are cut into three parts instead, one of which
two edits leave as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
SHORT = 20  # characters; texts up to EDITS shorter count as long too, to meet those beyond


def _deletions(text: Column) -> Column:
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _shorter_forms(text: Column) -> Column:
    once = F.array_distinct(_deletions(text))
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _deletions))))


def _part(text: Column, length: Column, part: int, shift: int) -> Column:
    """The ``part``-th third of a text of this length, looked for ``shift`` characters further on."""
    size = F.floor(length / 3).cast("int")
    taken = length - 2 * size if part == 2 else size
    return F.concat_ws(":", length, F.lit(part), F.substring(text, size * part + 1 + shift, taken))


def _parts(text: Column, lengths: range, shifts: range) -> Column:
    return F.array_distinct(F.array(*(
        _part(text, F.length(text) + other, part, shift) for other in lengths for part in range(3) for shift in shifts
    )))


def near_pairs(texts: DataFrame, column: str) -> DataFrame:
    """``left``, ``right`` and ``distance`` of different texts at most two edits apart, each pair in both orders.

    An edit inserts, deletes or replaces one character (code point). ``column``
    holds each text once; nulls have no partners.
    """
    text = F.col(column)
    around = range(-EDITS, EDITS + 1)

    def keyed(name: str, lengths: range, shifts: range) -> DataFrame:
        short = texts.where(F.length(text) <= SHORT).select(text.alias(name), F.explode(_shorter_forms(text)).alias("key"))
        long = texts.where(F.length(text) > SHORT - EDITS).select(text.alias(name), F.explode(_parts(text, lengths, shifts)).alias("key"))
        # A hash keeps the shuffled rows small; false meetings fail the distance check.
        return short.union(long).select(name, F.xxhash64("key").alias("key"))

    met = keyed("left", range(1), range(1)).join(keyed("right", around, around), "key")
    near = met.where(F.col("left") != F.col("right")).withColumn("distance", F.levenshtein("left", "right", EDITS))
    return near.where(F.col("distance") >= 0).select("left", "right", "distance").distinct()
