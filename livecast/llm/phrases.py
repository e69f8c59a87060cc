"""Find collocations: phrases whose words occur together more than their parts would suggest.

Phrase counts come from a suffix tree over words, cut at the longest phrase.
Such a tree is larger than any memory, so it is divided by prefix: words, with
all suffixes that begin with them, are grouped so that each group fits, and a
word with more suffixes than that has them dealt out by the words that follow.
Every group then builds its own subtree, by sorting its suffixes, and reads
the counts of inner nodes off the leaves below them.

Suffixes travel in packets: those of many texts for one group together, each
distinct one once with its count, over a list of the packet's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livecast.llm.stored import broadcast_up_to, stored
from livecast.llm.words import SpanHasher, blocks, mix

LONGEST, LEAST, TOP = 3, 10, 2000
CONTAINED = 50
NO_LANGUAGE = "und"
GROUP_SUFFIXES = 2_000_000  # what one group may hold; it needs about 100 bytes for each while it is built
PACKET_SUFFIXES = 2_000_000  # what a task gathers before it sends packets off
PREFIXES = 1 << 16  # words are weighed by hash, so that the table of weights has one size for every corpus
BROADCAST_ROWS = 1_000_000

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_GAP, _BREAK = np.zeros(256, bool), np.zeros(256, bool)
_GAP[list(b" \t" + _BREAKS)] = True
_BREAK[list(_BREAKS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.StringArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data))


class Gathered:
    """Words of several texts, and the piece of text that each lies in."""

    def __init__(self):
        self.words: list[pa.Array] = []
        self.pieces: list[np.ndarray] = []
        self.size = 0

    def add(self, texts: pa.Array) -> None:
        for block in blocks(texts, _GAP):
            if len(block.starts):
                self.words.append(_strings(_LOWER[block.data[~_GAP[block.data]]], block.ends - block.starts))
                # A piece ends at a break or with its text.
                piece = np.cumsum(_BREAK[block.data])[block.starts] + block.row_of_word()
                self.pieces.append(piece + (self.pieces[-1][-1] + 1 if self.pieces else 0))
                self.size += len(piece)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Distinct words, and the number of each word of the texts."""
        coded = pa.chunked_array(self.words, pa.string()).combine_chunks().dictionary_encode()
        return coded.dictionary, coded.indices.to_numpy()


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Gathered]]:
    """Texts by language, in portions of about ``PACKET_SUFFIXES`` words."""
    held: dict[str, Gathered] = {}
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        for k, language in enumerate(languages.dictionary.to_pylist()):
            texts = batch.column(1).filter(pa.array(languages.indices.to_numpy() == k))
            held.setdefault(language, Gathered()).add(texts)
        if sum(g.size for g in held.values()) >= PACKET_SUFFIXES:
            yield from ((language, g) for language, g in held.items() if g.size)
            held = {}
    yield from ((language, g) for language, g in held.items() if g.size)


def _hashes(words: pa.Array, language: str) -> np.ndarray:
    """A hash of each word that also depends on the language."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1]
    own = SpanHasher(np.frombuffer(words.buffers()[2], np.uint8), False).of(offsets[:-1], offsets[1:])
    return mix(own ^ np.uint64(crc32(language.encode())))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, gathered in _gathered(batches):
        words, numbers = gathered.numbered()
        prefixes = (_hashes(words, language) % PREFIXES).astype(np.int64)
        columns = [pa.repeat(language, len(words)), words, pa.array(prefixes), pa.array(np.bincount(numbers))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "prefix", "f"])


def _sorted_distinct(columns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, each once, with their total counts."""
    order = np.lexsort(columns[::-1])
    columns, counts = columns[:, order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], (columns[:, 1:] != columns[:, :-1]).any(0)]))
    return columns[:, starts], np.add.reduceat(counts, starts)


def _send(longest: int, weights: np.ndarray):
    """Cut every text into suffixes and send them to the groups of their prefixes.

    ``weights`` has the suffixes of each prefix. Prefixes follow each other and
    fill one group after the other; one that is too large for its share of a
    group is dealt out by the words that follow.
    """
    before = np.cumsum(weights) - weights
    slices = np.maximum(-(-8 * weights // GROUP_SUFFIXES), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, gathered in _gathered(batches):
            words, numbers = gathered.numbered()
            piece = np.concatenate(gathered.pieces)
            columns = np.zeros((longest, len(numbers)), np.int32)  # 0 stands for the end of a piece
            for k in range(min(longest, len(numbers))):
                columns[k, : len(numbers) - k] = np.where(piece[k:] == piece[: len(piece) - k], numbers[k:] + 1, 0)
            columns, counts = _sorted_distinct(columns, np.ones(len(numbers), np.int64))
            hashes = np.concatenate([[np.uint64(0)], _hashes(words, language)])
            rest = np.zeros(columns.shape[1], np.uint64)
            for following in columns[1:]:
                rest = mix(rest + hashes[following])
            prefix = (hashes[columns[0]] % PREFIXES).astype(np.int64)
            part = (rest % slices[prefix].astype(np.uint64)).astype(np.int64)
            group = (before[prefix] + part * (weights[prefix] // slices[prefix])) // GROUP_SUFFIXES
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
            for at in np.split(order, cuts[1:]):
                used, own = np.unique(columns[:, at], return_inverse=True)
                own = own.reshape(longest, -1) + (used[0] > 0)  # keep 0 for the end
                rows = np.vstack([own, counts[at], slices[prefix[at]] > 1]).astype(np.int32)
                listed = words.take(pa.array(used[used > 0] - 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([group[at[0]]]), pa.array([language]), pa.array([listed.to_pylist()], pa.list_(pa.string())),
                        pa.array([len(at)]), pa.array([pa.compress(rows.tobytes(), "zstd", asbytes=True)], pa.binary()),
                    ],
                    ["group", "lang", "words", "suffixes", "packed"],
                )

    return run


def _subtrees(longest: int, least: int):
    """Build the subtree of one group for each language, and list its phrases of two words or more."""

    def run(group: pa.Table) -> pa.Table:
        found = []
        languages = group["lang"].to_pylist()
        for language in sorted(set(languages)):
            packets = group.filter(pa.array([other == language for other in languages]))
            lists = packets["words"].combine_chunks()
            coded = lists.flatten().dictionary_encode()
            numbers, bounds = coded.indices.to_numpy() + 1, lists.offsets.to_numpy() - lists.offsets[0].as_py()
            parts = []
            for k, (size, packed) in enumerate(zip(packets["suffixes"].to_pylist(), packets["packed"].to_pylist())):
                raw = pa.decompress(packed, (longest + 2) * size * 4, "zstd")
                rows = np.frombuffer(raw, np.int32).reshape(-1, size)
                own = np.concatenate([[0], numbers[bounds[k] : bounds[k + 1]]])
                parts.append(np.vstack([own[rows[:longest]], rows[longest:]]))
            rows = np.hstack(parts)
            # Whether a prefix was dealt out is the same for all its suffixes, so it may sort along.
            columns, counts = _sorted_distinct(rows[[*range(longest), longest + 1]], rows[longest].astype(np.int64))
            new = np.zeros(len(counts), bool)
            new[0] = True
            for depth in range(1, longest + 1):
                new[1:] |= columns[depth - 1, 1:] != columns[depth - 1, :-1]
                starts = np.flatnonzero(new)
                total = np.add.reduceat(counts, starts)
                # Inner nodes of a prefix that was dealt out have more leaves in other groups.
                partial = (columns[longest, starts] > 0) & (depth < longest)
                keep = (columns[depth - 1, starts] > 0) & ((total >= least) | partial)
                if depth > 1 and keep.any():
                    nodes = columns[:depth, starts[keep]] - 1
                    phrases = pc.binary_join_element_wise(*(coded.dictionary.take(pa.array(n)) for n in nodes), " ")
                    found.append(pa.table(
                        [pa.repeat(language, len(phrases)), phrases, pa.repeat(depth, len(phrases)), pa.array(total[keep])],
                        ["lang", "phrase", "size", "f"],
                    ))
        return pa.concat_tables(found) if found else pa.table([[], [], [], []], _NODES)

    return run


_NODES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int64()), ("f", pa.int64())])


def phrase_counts(df: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Counts ``f`` of all words, and of phrases of two to ``longest`` words that occur ``least`` times or more.

    ``df`` has the columns ``lang`` and ``text``, without null languages.
    """
    words = df.mapInArrow(_count_words, "lang string, phrase string, prefix long, f long")
    words = stored(words.groupBy("lang", "phrase", "prefix").agg(F.sum("f").alias("f")), "phrase-words")
    weights = np.zeros(PREFIXES, np.int64)
    for prefix, weight in words.groupBy("prefix").agg(F.sum("f")).collect():  # at most PREFIXES rows
        weights[prefix] = weight
    packets = df.mapInArrow(_send(longest, weights), "group long, lang string, words array<string>, suffixes long, packed binary")
    nodes = packets.groupBy("group").applyInArrow(_subtrees(longest, least), "lang string, phrase string, size long, f long")
    phrases = nodes.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    return words.select("lang", "phrase", "f"), stored(phrases, "phrase-counts")


def _part(start: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def collocations(
    df: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, least: int = LEAST,
    top: int = TOP, contained: int = CONTAINED,
) -> DataFrame:
    """The ``top`` phrases of each language whose words are most strongly tied to each other.

    A phrase occurs ``a`` times; cut in two, its parts occur ``l`` and ``r``
    times. Its ``score`` is 1,000,000 * a * a / (l * r), rounded down, at the cut
    where that is lowest (ties: the first). Phrases that mostly
    occur inside a longer one, in ``contained`` percent of cases or more, are
    left out. ``n`` counts the words of the language.

    Phrases don't reach across the marks . , ; : ! ? or line ends, and ignore
    the case of A-Z. A null language is ``und``; null and empty texts have no
    words; repeated rows count each time.
    """
    texts = df.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    words, phrases = phrase_counts(texts, longest, least)
    split = phrases.withColumn("words", F.split("phrase", " "))

    start, size = F.col("start"), F.col("inner")
    inside = split.where("size > 2").select(
        "lang", "words", "size", "f", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("inner")
    ).withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - size + 1)))
    longer = inside.groupBy("lang", _part(start, size).alias("phrase")).agg(F.max("f").alias("longer"))
    own = split.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("f"))
    )

    parts = stored(words.where(F.col("f") >= least).union(phrases.select("lang", "phrase", "f")), "phrase-parts")
    parts = broadcast_up_to(parts, BROADCAST_ROWS)
    cuts = own.select(
        "lang", "phrase", F.col("f").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    ).select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size")).alias("right"))
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    # Products of counts pass 64 bits.
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    lowest = (
        cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    sizes = F.broadcast(words.groupBy("lang").agg(F.sum("f").alias("n")))  # one row per language
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        lowest.select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r").withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top).join(sizes, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
