"""Counts that describe how a text is written, for whole texts of any length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livecast.llm.words import Block, blocks, mix

WINDOW_WORDS = 8

METRICS = [
    "n_words",  # runs of characters other than ASCII white space
    "word_chars",  # code points in words
    "n_symbols",  # characters of #*$%&|<>
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in windows of eight words that occur twice or more
    "n_lines",  # lines with a word
    "n_same_words",  # words equal to the word before
    "n_letters",  # Latin letters, accented ones included
    "n_capitals",
    "n_digits",
    "n_marks",  # exclamation and question marks
    "n_stops",  # full stops and commas
]


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _table(b"#*$%&|<>")
_MARKS = _table(b"!?")
_STOPS = _table(b".,")
_DIGITS = _table(b"0123456789")
_CAPITALS = _table(bytes(range(65, 91)))
_SMALL = _table(bytes(range(97, 123)))


def repeated_words(block: Block, hashes: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window found more than once in it."""
    windows, at = block.windows(hashes, WINDOW_WORDS)
    rows = block.row_of_word()
    keys = mix(windows ^ mix(rows[at].astype(np.uint64) + np.uint64(1)))
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return np.zeros(block.rows, np.int64)
    twice = at[repeated[np.searchsorted(repeated, keys).clip(max=len(repeated) - 1)] == keys]
    change = np.zeros(len(hashes) + 1, np.int64)
    change[twice] += 1
    change[twice + WINDOW_WORDS] -= 1
    return np.bincount(rows[np.cumsum(change[:-1]) > 0], minlength=block.rows)


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each text, and those equal to an earlier one."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.union1d(block.bounds[:-1], breaks + 1)
    ends = np.union1d(block.bounds[1:], breaks)
    starts = starts[starts < len(block.data)]
    starts = starts[block.data[starts] != 10]  # no empty lines; each other line ends at the next bound
    ends = ends[np.searchsorted(ends, starts, "right")]
    first_word = np.searchsorted(block.starts, starts)
    filled = first_word < np.searchsorted(block.starts, ends)
    starts, ends = starts[filled], ends[filled]
    rows = np.searchsorted(block.bounds, starts, "right") - 1
    keys = mix(block.hasher().of(starts, ends) ^ mix(rows.astype(np.uint64) + np.uint64(1)))
    first = np.unique(keys, return_index=True)[1]
    total = np.bincount(rows, minlength=block.rows)
    return total, total - np.bincount(rows[first], minlength=block.rows)


def measure(block: Block) -> dict[str, np.ndarray]:
    """Every metric for each text of a block."""
    data = block.data
    hashes = block.word_hashes()
    rows = block.row_of_word()
    points = np.zeros(len(data) + 1, np.int64)  # code points so far
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    chars = np.zeros(len(hashes) + 1, np.int64)
    np.cumsum(points[block.ends] - points[block.starts], out=chars[1:])
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])) + 1
    # Accented Latin letters take two bytes, the first 0xC3; the second tells their case.
    accented = np.zeros(len(data), bool)
    accented[1:] = data[:-1] == 0xC3
    capitals = _CAPITALS[data] | (accented & (data < 0x9F))
    small = _SMALL[data] | (accented & (data >= 0x9F))
    n_lines, n_dup_lines = _lines(block)
    return {
        "n_words": block.n_words,
        "word_chars": np.diff(chars[block.word_bounds]),
        "n_symbols": block.per_text(_SYMBOLS[data]),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": repeated_words(block, hashes),
        "n_lines": n_lines,
        "n_same_words": np.bincount(rows[same], minlength=block.rows),
        "n_letters": block.per_text(capitals | small),
        "n_capitals": block.per_text(capitals),
        "n_digits": block.per_text(_DIGITS[data]),
        "n_marks": block.per_text(_MARKS[data]),
        "n_stops": block.per_text(_STOPS[data]),
    }


def text_metrics(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and every metric of its text, as long.

    A null text counts as empty and has zeros throughout. Repeated rows each
    keep their own row. Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = measure(block)
                ids = batch.column(0).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(found[m].astype(np.int64)) for m in METRICS)], [id_col, *METRICS]
                )

    schema = T.StructType([df.schema[id_col], *(T.StructField(m, T.LongType()) for m in METRICS)])
    return df.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
