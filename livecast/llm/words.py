"""Words and word windows of whole Arrow batches, computed with numpy.

A word is a run of characters other than the six ASCII white-space
characters. Texts are handled in blocks of about a megabyte, each text whole
in one block, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


# One random-looking value per byte; the second table reads A-Z as a-z.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = kept
    return kept[:n]


@dataclass
class Block:
    """Some consecutive texts of a batch: their bytes, words and bounds."""

    first: int  # row of the first text in the batch
    data: np.ndarray  # all bytes
    bounds: np.ndarray  # byte offset of each text, and the end
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    word_bounds: np.ndarray  # index of each text's first word, and the end

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.n_words)

    def hasher(self, fold_case: bool = False) -> "SpanHasher":
        return SpanHasher(self.data, fold_case)

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        return self.hasher(fold_case).of(self.starts, self.ends)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``size`` words within one text."""
        if len(hashes) < size:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(len(hashes) - size + 1, np.uint64)
        for k in range(size):
            total = total * np.uint64(_BASE) + hashes[k : len(hashes) - size + 1 + k]
        last = np.repeat(self.word_bounds[1:], self.n_words)[: len(total)] - size
        at = np.flatnonzero(np.arange(len(total)) <= last)
        return mix(total[at]), at

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags, one per byte, in each text."""
        cuts = self.bounds.tolist()
        return np.array([np.count_nonzero(flags[a:b]) for a, b in zip(cuts, cuts[1:])], np.int64)


class SpanHasher:
    """64-bit hashes of any byte spans of one block, equal for equal bytes."""

    def __init__(self, data: np.ndarray, fold_case: bool):
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(data)), out=self.total[1:])
        self.inverse = _power(_BASE_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.total[ends] - self.total[starts]) * self.inverse[starts]
        return mix(h + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def blocks(texts: pa.Array | pa.ChunkedArray, gaps: np.ndarray = WHITE) -> Iterator[Block]:
    """The texts of a batch in blocks; a null text counts as empty. ``gaps`` flags the bytes between words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield split_block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], gaps)
        first = last


def split_block(first: int, data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = WHITE) -> Block:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Block(first, data, bounds, starts, ends, np.searchsorted(starts, bounds))
