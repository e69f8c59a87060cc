"""Rebuild conversations from messages that quote what they answer.

Mail and forum messages carry earlier ones as quoted lines. This finds, for
each message, the message it answers, by looking up its quoted passages among
what others wrote, and returns the conversations in reply order with every
message free of quotes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from livecast.llm.stored import checkpointed, stored

TIME_PARTS = 1024
TELLING = 30  # characters that are enough to tell what was answered
UNSURE = 1 << 40  # added to the level of quotes that may be anybody's, to rank them last

_QUOTE = re.compile(r"[ \t]*((?:>[ \t]?)+)")
_INTRODUCTION = re.compile(r"^.{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió)\s*:\s*$", re.I)


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Quote level and remaining text of each line; level 0 is the writer's own."""
    found = []
    for line in text.split("\n"):
        mark = _QUOTE.match(line)
        found.append((mark[1].count(">"), line[mark.end() :]) if mark else (0, line))
    return found


def without_introductions(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The lines without those that only say whose words follow."""
    deeper = [level for level, _ in lines[1:]] + [0]
    return [(level, line) for (level, line), below in zip(lines, deeper) if below <= level or not _INTRODUCTION.match(line)]


def passages(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Quote level and normalised text of each paragraph: white space and case don't count."""
    found, words, at = [], [], 0
    for level, line in [*lines, (-1, "")]:
        if words and (level != at or not line.strip()):
            found.append((at, " ".join(words)))
            words = []
        at = level
        words += line.lower().split()
    return found


def passage_keys(found: list[tuple[int, str]]) -> list[tuple[int, int, bool]]:
    """Level and hash of each passage: alone, with the words it answers, and with these and the passage before it.

    The words are those of the longest passage one level deeper, and of
    further levels while they are short, since short ones are common. The last
    value says whether the hash can be relied on: that of a passage alone can't
    when its writer is known to have answered something.
    """
    longest: dict[int, str] = {}
    for level, text in found:
        longest[level] = max(longest.get(level, ""), text, key=lambda t: (len(t), t))
    answered: dict[int, str] = {}
    for level in longest:
        words, deeper = "", level + 1
        while len(words) < TELLING and deeper in longest:
            words, deeper = f"{words}\n{longest[deeper]}", deeper + 1
        answered[level] = words
    keys, last = set(), {}
    for level, text in found:
        keys.add((level, _hash(text), not answered[level]))
        if level in last:
            keys.add((level, _hash(f"{last[level]}\n\n{text}\n>{answered[level]}"), True))
        if answered[level]:
            keys.add((level, _hash(f"{text}\n>{answered[level]}"), True))
        last[level] = text
    return sorted(keys)


def own_text(lines: list[tuple[int, str]]) -> str:
    """The lines a writer added, without quotes and the lines that introduce them."""
    return "\n".join(line for level, line in without_introductions(lines) if level == 0).strip("\n")


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _parse(df: DataFrame, id_col: str, time_col: str, text_col: str, role_col: str) -> DataFrame:
    names = ["id", "at", "role", "text", "written", "quoted", "ranks", "shares"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, written, quoted, ranks, shares = [], [], [], [], []
            for text in batch.column(3).to_pylist():
                lines = quote_levels(text or "")
                keys = passage_keys(passages(without_introductions(lines)))
                texts.append(own_text(lines))
                written.append([h for level, h, _ in keys if not level])
                quoted.append([h for level, h, _ in keys if level])
                ranks.append([level if sure else level + UNSURE for level, _, sure in keys if level])
                alike = Counter(ranks[-1])
                shares.append([1 / alike[rank] for rank in ranks[-1]])
            lists = [*(pa.array(x, pa.list_(pa.int64())) for x in (written, quoted, ranks)), pa.array(shares, pa.list_(pa.float64()))]
            kept = [batch.column(i) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string()), *lists], names)

    columns = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(time_col).cast("long").alias("at"),
        F.col(role_col).cast("string").alias("role"), F.col(text_col).alias("text"),
    )
    return columns.mapInArrow(run, "id long, at long, role string, text string, written array<long>, quoted array<long>, ranks array<long>, shares array<double>")


def answered_messages(parsed: DataFrame) -> DataFrame:
    """``id`` and ``parent``: for each message, the one that wrote most of what it quotes.

    Every quoted passage counts for the last message before that contains it.
    A common one ("Thanks!") leads to the message that answered the same words
    as in the quote. Where no message wrote more than half of a quote, the next
    deeper one counts, so that an answer stays in its conversation.
    If all that a message quotes is missing but for a common phrase, it is taken
    to answer whoever wrote that phrase last.
    One passage may occur in a large share of all messages, so time is cut into
    parts: the last writer is found within each part, and carried over from
    earlier parts by one row for each passage and part.
    """
    span = parsed.agg(F.min("at").alias("first"), (F.max("at") - F.min("at") + 1).alias("span")).first()
    part = F.floor((F.col("at") - (span["first"] or 0)) * TIME_PARTS / (span["span"] or 1)).alias("part")
    wrote = parsed.select(F.explode("written").alias("passage"), part, "at", F.col("id").alias("writer"), F.lit(None).cast("long").alias("reader"), F.lit(None).cast("long").alias("rank"), F.lit(None).cast("double").alias("share"))
    read = parsed.select(F.inline(F.arrays_zip("quoted", "ranks", "shares")), part, "at", "id").select(
        F.col("quoted").alias("passage"), "part", "at", F.lit(None).cast("long").alias("writer"), F.col("id").alias("reader"), F.col("ranks").alias("rank"), F.col("shares").alias("share")
    )
    quoted = read.select("passage").distinct()
    events = wrote.join(checkpointed(quoted), "passage", "left_semi").union(read)
    # At equal times a message can't answer another, so readers come first.
    within = Window.partitionBy("passage", "part").orderBy("at", F.col("writer").isNotNull(), "writer")
    last = F.last("writer", ignorenulls=True)
    seen = events.withColumn("near", last.over(within.rowsBetween(Window.unboundedPreceding, -1))).where("reader is not null")
    ends = events.where("writer is not null").groupBy("passage", "part").agg(F.max(F.struct("at", "writer"))["writer"].alias("writer"))
    asked = seen.where("near is null").select("passage", "part").distinct().withColumn("writer", F.lit(None).cast("long"))
    before = Window.partitionBy("passage").orderBy("part").rangeBetween(Window.unboundedPreceding, -1)
    carried = ends.union(asked).withColumn("far", last.over(before)).where("writer is null").select("passage", "part", "far")
    return (
        seen.join(checkpointed(carried), ["passage", "part"], "left")
        .withColumn("parent", F.coalesce("near", "far")).where("parent is not null and parent <> reader")
        .groupBy(F.col("reader").alias("id"), "parent", "rank").agg(F.sum("share").alias("share"))
        .withColumn("rank", F.when(F.col("share") > 0.5, F.col("rank")).otherwise(F.col("rank") + UNSURE))
        .groupBy("id").agg(F.max(F.struct(-F.col("rank"), "share", "parent"))["parent"].alias("parent"))
    )


def _places(parents: DataFrame) -> DataFrame:
    """First message and number of answers before it, for each message that answers one.

    Every round doubles how far back each message looks.
    """
    reach = checkpointed(parents.select("id", F.col("parent").alias("first"), F.lit(1).alias("place")))
    while True:
        further = reach.select(F.col("id").alias("first"), F.col("first").alias("_first"), F.col("place").alias("_place"))
        joined = reach.join(further, "first", "left")
        if not joined.where("_first is not null").limit(1).count():
            return reach
        reach = checkpointed(joined.select(
            "id", F.coalesce("_first", "first").alias("first"), (F.col("place") + F.coalesce("_place", F.lit(0))).alias("place")
        ))


def reply_ordered(
    df: DataFrame, id_col: str = "message_id", time_col: str = "sent_at", text_col: str = "text", role_col: str = "role"
) -> DataFrame:
    """One row per message: ``conversation_id``, ``place``, ``message_id``, ``parent_id``, ``role`` and ``text``.

    ``conversation_id`` is the id of the conversation's first message and
    ``place`` counts the answers from there; order by both, then by time. The
    text has no quotes. Messages that quote nothing known start conversations.
    Answers always follow what they answer in time, so there are no circles.
    Ids and times are whole numbers. Messages without a time neither answer nor
    are answered; null texts are empty; rows that repeat an id share its place.
    Long texts are read whole.
    """
    parsed = stored(_parse(df, id_col, time_col, text_col, role_col), "quotations")
    dated = parsed.where("id is not null and at is not null")
    # Of rows that repeat an id the first counts, or answers could run in circles.
    linked = dated.groupBy("id").agg(F.min(F.struct("at", "written", "quoted", "ranks", "shares")).alias("m")).select("id", "m.*")
    parents = checkpointed(answered_messages(stored(linked, "quoted-passages")))
    places = checkpointed(_places(parents).join(parents, "id"))
    return parsed.join(places, "id", "left").select(
        F.coalesce("first", "id").alias("conversation_id"), F.coalesce("place", F.lit(0)).alias("place"),
        F.col("id").alias("message_id"), F.col("parent").alias("parent_id"), "role", "text",
    )
