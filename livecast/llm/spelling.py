"""Group spelling variants: words that one added, dropped or changed letter turns into each other.

Words are arranged in a trie by how often they hold each group of letters:
the first level has the count of the first group, the next that of the
second, and so on. One edit adds at most one letter to one group and takes at
most one from another, so a depth-first search that may spend a surplus and a
deficit of one each reaches every possible partner. Words that end at
matching leaves are compared letter by letter.

The first levels also deal the words out: each word visits the parts of the
trie that its partners may lie in, and every part is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livecast.llm.stored import checkpointed, stored

WORD = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LENGTH, MIN_COUNT, RATIO = 6, 5, 5

# Letters counted together, by level of the trie. All letters not named count at the last level.
LETTER_GROUPS = ("e", "n", "t", "i", "a", "o", "r", "s", "h", "ld", "ucm")
DEALT_LEVELS = 5
PAIRS_AT_ONCE = 1 << 18
WIDE = 64  # longer words are compared one pair at a time

_LEVELS = len(LETTER_GROUPS) + 1
_GROUP_OF = np.full(256, _LEVELS - 1)
for _level, _letters in enumerate(LETTER_GROUPS):
    _GROUP_OF[list(_letters.encode())] = _level


@dataclass
class Words:
    """Distinct words as one run of Latin-1 letters."""

    letters: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> "Words":
        sizes = np.array([len(w) for w in words], np.int64)
        return cls(np.frombuffer("".join(words).encode("latin-1"), np.uint8), np.cumsum(sizes) - sizes, sizes)

    def counts(self) -> np.ndarray:
        """How often each word holds each letter group."""
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        flat = np.bincount(owner * _LEVELS + _GROUP_OF[self.letters], minlength=len(self.sizes) * _LEVELS)
        return flat.reshape(-1, _LEVELS)

    def one(self, i: int) -> str:
        return self.letters[self.starts[i] : self.starts[i] + self.sizes[i]].tobytes().decode("latin-1")

    def _equal_run(self, x: np.ndarray, y: np.ndarray, backwards: bool) -> np.ndarray:
        """Length of the common beginning, or ending, of each pair; ``x`` are the shorter words."""
        width = int(self.sizes[x].max(initial=0))
        step = np.arange(width)
        if backwards:
            at = [(self.starts[i] + self.sizes[i] - 1)[:, None] - step for i in (x, y)]
        else:
            at = [self.starts[i][:, None] + step for i in (x, y)]
        a, b = (self.letters[np.clip(i, 0, len(self.letters) - 1)] for i in at)
        same = (a == b) & (step < self.sizes[x][:, None])
        return np.where(same.all(1), width, same.argmin(1)) if width else np.zeros(len(x), np.int64)

    def one_edit_apart(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether exactly one inserted, deleted or replaced letter separates each pair of different words."""
        swap = self.sizes[x] > self.sizes[y]
        x, y = np.where(swap, y, x), np.where(swap, x, y)
        near = self.sizes[y] - self.sizes[x] <= 1
        needed = np.where(self.sizes[x] == self.sizes[y], self.sizes[x] - 1, self.sizes[x])
        wide = self.sizes[x] > WIDE
        short = np.flatnonzero(near & ~wide)
        shared = self._equal_run(x[short], y[short], False) + self._equal_run(x[short], y[short], True)
        near[short] = shared >= needed[short]
        for k in np.flatnonzero(near & wide):
            a, b = self.one(x[k]), self.one(y[k])
            near[k] = len(commonprefix([a, b])) + len(commonprefix([a[::-1], b[::-1]])) >= needed[k]
        return near


class Trie:
    """Words below their letter-group counts, one level for each group."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        new = np.ones(len(counts), bool)
        new[1:] = False
        self.values, starts = [], []
        for level in range(counts.shape[1]):
            new[1:] |= counts[1:, level] != counts[:-1, level]
            starts.append(np.flatnonzero(new))
            self.values.append(counts[starts[-1], level])
        starts.append(np.arange(len(counts)))
        # The children of node k of a level are first[k] to first[k + 1] of the next; below the last level lie words.
        self.first = [np.append(np.searchsorted(below, here), len(below)) for here, below in zip(starts, starts[1:])]


def _pairs(a: Trie, b: Trie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of ``a`` and ``b`` that differ by at most one surplus and one deficit letter, some at a time.

    Searches both tries together, depth first; each entry of the stack holds
    the children to compare for some pairs of nodes and what they have spent.
    """
    one = lambda n: np.array([n])
    stack = [(0, one(0), one(len(a.values[0])), one(0), one(len(b.values[0])), one(0), one(0))]
    while stack:
        level, a0, a1, b0, b1, surplus, deficit = stack.pop()
        products = (a1 - a0) * (b1 - b0)
        if products.sum() > PAIRS_AT_ONCE and (len(a0) > 1 or a1[0] - a0[0] > 1):
            if len(a0) > 1:
                half = len(a0) // 2
                parts = (a0, a1, b0, b1, surplus, deficit)
                stack += [(level, *(p[:half] for p in parts)), (level, *(p[half:] for p in parts))]
            else:
                middle = (a0 + a1) // 2
                stack += [(level, a0, middle, b0, b1, surplus, deficit), (level, middle, a1, b0, b1, surplus, deficit)]
            continue
        pair = np.repeat(np.arange(len(a0)), products)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(products) - products, products)
        width = (b1 - b0)[pair]
        x, y = a0[pair] + place // width, b0[pair] + place % width
        if level == len(a.values):
            yield a.order[x], b.order[y]
            continue
        more = a.values[level][x] - b.values[level][y]
        surplus, deficit = surplus[pair] + np.maximum(more, 0), deficit[pair] + np.maximum(-more, 0)
        on = np.flatnonzero((surplus <= 1) & (deficit <= 1))
        if len(on):
            x, y = x[on], y[on]
            below = (a.first[level][x], a.first[level][x + 1], b.first[level][y], b.first[level][y + 1])
            stack.append((level + 1, *below, surplus[on], deficit[on]))


def _visits() -> np.ndarray:
    """Changes of the dealt levels that lead a word to its partners' parts, the word's own part first.

    Of two partners in different parts, the one with less at the first level where they differ visits the other.
    """
    none = [0] * DEALT_LEVELS
    found = [none]
    for i in range(DEALT_LEVELS):
        for j in (None, *range(i + 1, DEALT_LEVELS)):
            change = list(none)
            change[i] = 1
            if j is not None:
                change[j] = -1
            found.append(change)
    return np.array(found)


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each word to every part of the trie where it lives or may have partners."""
    places = np.array([4096**k for k in range(DEALT_LEVELS)])
    for batch in batches:
        counts = Words.of(batch.column(0).to_pylist()).counts()[:, :DEALT_LEVELS]
        for k, change in enumerate(_visits()):
            moved = counts + change
            rows = np.flatnonzero((moved >= 0).all(1))
            part = (moved[rows] % 4096) @ places  # partners' counts differ by one at most, so none are mixed up
            words = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), *words.columns, pa.array(np.full(len(rows), k == 0))], ["part", "word", "n", "home"]
            )


def _search(part: pa.Table) -> pa.Table:
    """Near words within one part: those at home with each other and with the visitors."""
    part = part.combine_chunks()
    words, home = Words.of(part["word"].to_pylist()), part["home"].to_numpy()
    counts, hosts = words.counts(), np.flatnonzero(home)
    found = [(np.zeros(0, np.int64),) * 2]
    if len(hosts):
        for x, y in _pairs(Trie(counts), Trie(counts[hosts])):
            y = hosts[y]
            once = ~home[x] | (x < y)
            x, y = x[once], y[once]
            near = words.one_edit_apart(x, y)
            found.append((x[near], y[near]))
    x, y = (np.concatenate(side) for side in zip(*found))
    ends, others = pa.array(np.concatenate([x, y])), pa.array(np.concatenate([y, x]))
    return pa.table([part["word"].take(ends), part["word"].take(others), part["n"].take(others)], ["word", "near", "near_n"])


def near_words(counted: DataFrame) -> DataFrame:
    """``word``, ``near`` and its count ``near_n`` for every two words one edit apart, in both directions.

    ``counted`` has distinct words of the letters in ``WORD``, and their counts ``n``.
    """
    dealt = counted.select("word", "n").mapInArrow(_deal, "part long, word string, n long, home boolean")
    return dealt.groupBy("part").applyInArrow(_search, "word string, near string, near_n long")


def word_counts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Words of all texts, with A-Z in lower case, and how often they occur."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.explode(F.regexp_extract_all(F.translate(text_col, upper, upper.lower()), F.lit(WORD), F.lit(0)))
    return df.select(words.alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to. Every step multiplies the count, so chains are short."""
    links, longer = checkpointed(forms.select("word", F.col("form").alias("root"))), True
    while longer:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = checkpointed(links.join(onward, "root", "left"))
        longer = joined.where("next is not null").limit(1).count() > 0
        links = joined.select("word", F.coalesce("next", "root").alias("root"))
    return links


def group_spellings(
    df: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """One row per word of the texts: its count ``n``, its ``form``, and the ``root`` of its group.

    Takes words of at least ``min_length`` letters that occur ``min_count``
    times or more. The form is the most frequent near word (ties: the first in
    code-point order) if it is at least ``ratio`` times as frequent, else null;
    following forms leads to the root. ``n_near`` counts near words and
    ``form_n`` is the form's count. Null and empty texts have no words; repeated rows count each time.
    """
    counted = word_counts(df, text_col).where((F.length("word") >= min_length) & (F.col("n") >= min_count))
    counted = stored(counted, "counted-words")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first")
    best = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), first)
    frequent = -F.col("first.less") >= ratio * F.col("n")
    formed = stored(
        counted.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("first.near")).alias("form"), F.when(frequent, -F.col("first.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
