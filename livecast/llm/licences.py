"""Find licence notices in documents and tell which family of licences they name.

A linear classifier on word n-grams is trained on known notices, set among
words of the corpus, against ordinary paragraphs of the corpus. A threshold
calibrated on paragraphs it was not trained on separates notices from other
text. A notice counts as its family only when a comparison with the family's
texts confirms it; otherwise it is reported as ``unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livecast.llm.words import Block, blocks, mix, split_block

# Texts by which works usually name their licence, by family.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
}
UNKNOWN = "unknown"
# Notices of other licences; {} stands for any words.
OTHER_NOTICES = [
    "Licensed under the terms of {} License.",
    "Licensed under the {} Public Licence, version 7.",
    "This work is distributed under the {} License.",
    "All rights reserved. Use is subject to the license terms of {}.",
]
FAMILIES = [*NOTICES, UNKNOWN]

FEATURE_BITS = 16
PIECE_WORDS = 16  # long paragraphs are judged in overlapping pieces of this many words
SAMPLE_DOCUMENTS = 400
EXAMPLES = 120  # of each family
FALSE_ALARMS = 1e-4  # of ordinary pieces that the threshold may let through
MIN_LIKENESS = 0.6  # of word trigrams, to confirm a family

_MARKS = np.array([chr(i).isascii() and not chr(i).isalnum() and i not in (9, 10, 11, 12, 13, 32) for i in range(128)] + [False] * 128)


def _plain(block: Block) -> Block:
    """The block with every punctuation mark read as a space."""
    data = np.where(_MARKS[block.data], np.uint8(32), block.data)
    return split_block(block.first, data, block.bounds)


def _pieces(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every paragraph, long ones in overlapping pieces."""
    breaks = np.searchsorted(block.starts, np.flatnonzero(block.data == 10))
    cuts = np.union1d(np.union1d(block.word_bounds, breaks), [0, len(block.starts)])
    starts, sizes = cuts[:-1], np.diff(cuts)
    step = PIECE_WORDS // 2
    counts = np.maximum(-(-(sizes - step) // step), 1)
    which = np.repeat(np.arange(len(starts)), counts)
    first = starts[which] + step * (np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts))
    return first, np.minimum(first + PIECE_WORDS, cuts[1:][which])


def _features(hashes: np.ndarray) -> np.ndarray:
    """Hashed single words and word pairs; the pair at each place starts with its word.

    A word that repeats the one before says nothing new: it gets feature 0, which has no weight.
    """
    pairs = mix(hashes * np.uint64(3) + np.append(hashes[1:], np.uint64(0)))
    found = np.stack([hashes, pairs]) >> np.uint64(64 - FEATURE_BITS)
    found[:, 1:][:, hashes[1:] == hashes[:-1]] = 0
    return found


def _piece_vector(features: np.ndarray, start: int, end: int) -> np.ndarray:
    return np.concatenate([features[0, start:end], features[1, start : max(end - 1, start)]]).astype(np.int64)


class Classifier:
    """Softmax regression over ordinary text (class 0) and the licence families."""

    def __init__(self) -> None:
        self.weights = np.zeros((1 << FEATURE_BITS, len(FAMILIES) + 1))
        self.constant = np.zeros(len(FAMILIES) + 1)
        self.threshold = 0.5

    def probabilities(self, at: np.ndarray) -> np.ndarray:
        total = self.weights[at].sum(0) / np.sqrt(max(len(at), 1)) + self.constant
        total = np.exp(total - total.max())
        return total / total.sum()

    def train(self, vectors: list[np.ndarray], labels: np.ndarray, passes: int = 12, rate: float = 0.5) -> None:
        seen = np.full(self.weights.shape, 1e-2)
        order = np.random.default_rng(11)
        for _ in range(passes):
            for i in order.permutation(len(vectors)):
                at = np.unique(vectors[i])
                error = -self.probabilities(vectors[i])
                error[labels[i]] += 1
                step = error / np.sqrt(max(len(vectors[i]), 1)) - 1e-5 * self.weights[at]
                seen[at] += step * step
                self.weights[at] += rate * step / np.sqrt(seen[at])
                self.weights[0] = 0
                self.constant += 0.02 * error

    def calibrate(self, ordinary: list[np.ndarray]) -> None:
        """Set the threshold so that at most ``FALSE_ALARMS`` of ordinary pieces pass."""
        if ordinary:
            scores = np.array([1 - self.probabilities(v)[0] for v in ordinary])
            self.threshold = float(min(max(0.5, np.quantile(scores, 1 - FALSE_ALARMS)), 0.95))

    def margins(self) -> tuple[np.ndarray, float]:
        """Weights whose sum is at least every family's lead over ordinary text."""
        best = (self.weights[:, 1:] - self.weights[:, :1]).max(1)
        return best, float((self.constant[1:] - self.constant[0]).max())


def _hashes(text: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(_plain(b).word_hashes(fold_case=True) for b in blocks(pa.array([text])))])


def _trigrams(hashes: np.ndarray) -> set[int]:
    return set(mix(hashes[:-2] * np.uint64(9) + hashes[1:-1] * np.uint64(3) + hashes[2:]).tolist()) if len(hashes) > 2 else set()


TEXTS = [[_trigrams(_hashes(text)) for text in texts] for texts in [*NOTICES.values(), OTHER_NOTICES]]
WORDING = frozenset().union(*(text for texts in TEXTS for text in texts))


def likeness(piece: np.ndarray, family: int) -> float:
    """Shared word trigrams with the family's closest text, as a share of the shorter of the two."""
    own = _trigrams(piece)
    return max(len(own & text) / max(min(len(own), len(text)), 2) for text in TEXTS[family])


def confirmed_families(piece: np.ndarray, likely: int) -> Iterator[tuple[int, float]]:
    """Every family that the texts confirm in a piece, with its likeness, the likely one first.

    Families share wording, so trigrams that one family's closest text
    explains don't count for the next.
    """
    own = _trigrams(piece)
    size, rest = len(own), set(range(len(NOTICES)))

    def closest(families: set[int]) -> tuple[float, int, set[int]]:
        texts = ((f, text) for f in families for text in TEXTS[f])
        return max(((len(own & t) / max(min(size, len(t)), 2), f, t) for f, t in texts), key=lambda x: x[0], default=(0.0, 0, set()))

    alike, family, text = closest({likely})
    if alike < MIN_LIKENESS:
        alike, family, text = closest(rest)
    while alike >= MIN_LIKENESS:
        yield family, alike
        own = own - text
        rest.discard(family)
        alike, family, text = closest(rest)


def fit_classifier(sample: list[str]) -> Classifier:
    """Train on the notices, set among words of ``sample``, against its paragraphs.

    Paragraphs that share trigrams with a notice are not taken as ordinary
    text. Half of the ordinary pieces are kept for calibration.
    """
    chance = np.random.default_rng(5)
    words, ordinary = [np.zeros(0, np.uint64)], []
    for block in blocks(pa.array(sample, pa.string())):
        plain = _plain(block)
        hashes = plain.word_hashes(fold_case=True)
        features = _features(hashes)
        words.append(hashes)
        for start, end in zip(*_pieces(plain)):
            if end > start and not WORDING & _trigrams(hashes[start:end]):
                ordinary.append(_piece_vector(features, start, end))
    around = np.concatenate(words)
    vectors, labels = [], []

    def some_words(most: int) -> np.ndarray:
        start = chance.integers(0, max(len(around), 1))
        return around[start : start + chance.integers(0, most + 1)]

    for label, texts in enumerate([*NOTICES.values(), OTHER_NOTICES], 1):
        for i in range(EXAMPLES):
            before, _, after = texts[i % len(texts)].partition("{}")
            notice = np.concatenate([_hashes(before), some_words(4) if after else around[:0], _hashes(after)])[:PIECE_WORDS]
            # Most notices have ordinary words before and after them.
            most = (PIECE_WORDS - len(notice)) * min(i % 4, 1)
            piece = np.concatenate([some_words(most), notice, some_words(most)])[:PIECE_WORDS + most // 2]
            vectors.append(_piece_vector(_features(piece), 0, len(piece)))
            labels.append(label)
    chance.shuffle(ordinary)
    half = min(len(ordinary) // 2, 10 * EXAMPLES)
    classifier = Classifier()
    classifier.train(vectors + ordinary[:half], np.array(labels + [0] * half))
    classifier.calibrate(ordinary[half:])
    return classifier


def _notices(block: Block, model: Classifier, margin: tuple[np.ndarray, float]) -> Iterator[tuple]:
    plain = _plain(block)
    hashes = plain.word_hashes(fold_case=True)
    features = _features(hashes)
    first, end = _pieces(plain)
    total = np.zeros((2, len(hashes) + 1))
    np.cumsum(margin[0][features.astype(np.int64)], axis=1, out=total[:, 1:])
    pairs_end = np.maximum(end - 1, first)
    size = np.maximum(end - first + pairs_end - first, 1)
    lead = (total[0, end] - total[0, first] + total[1, pairs_end] - total[1, first]) / np.sqrt(size) + margin[1]
    # A piece with no possible lead is ordinary text; the few others are classified in full.
    open_notices: dict[str, tuple] = {}  # the last notice of each family
    for i in np.flatnonzero((lead > 0) & (end > first)):
        chances = model.probabilities(_piece_vector(features, first[i], end[i]))
        if 1 - chances[0] < model.threshold or not WORDING & _trigrams(hashes[first[i] : end[i]]):
            continue
        family = int(chances[1:].argmax())
        piece = hashes[first[i] : end[i]]
        row = int(np.searchsorted(plain.word_bounds, first[i], "right")) - 1
        a, b = int(plain.starts[first[i]] - plain.bounds[row]), int(plain.ends[end[i] - 1] - plain.bounds[row])
        for name in [n for n, x in open_notices.items() if x[0] != row or x[2] <= a]:
            yield open_notices.pop(name)
        named = {FAMILIES[f]: alike for f, alike in confirmed_families(piece, family) if FAMILIES[f] != UNKNOWN}
        if named:
            open_notices.pop(UNKNOWN, None)  # the edge of a notice that this piece shows whole
        elif open_notices.keys() - {UNKNOWN}:
            continue  # the other edge
        for name, alike in (named or {UNKNOWN: likeness(piece, family)}).items():
            found = (row, a, b, name, float(1 - chances[0]), float(alike))
            # Overlapping pieces that name the same family are one notice.
            open_notices[name] = max(open_notices.get(name, found), found, key=lambda x: (x[5], x[4]))
    yield from open_notices.values()


def find_licences(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """One row per licence notice and family it names: document id, place, ``family``, ``probability`` and ``likeness``.

    ``start`` and ``end`` are bytes of the UTF-8 text and enclose the judged
    piece. ``family`` is ``unknown`` for notices that share
    wording with known ones, but that the texts of their family don't confirm.
    The classifier is trained on about ``sample_documents`` documents, chosen
    by a hash; every document is searched whole. Null and empty texts have no
    notices, and repeated rows repeat theirs.
    """
    share = int(min(1.0, sample_documents / max(df.count(), 1)) * 1_000_000) + 1
    picked = df.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(1_000_000)) < share).limit(2 * sample_documents)
    sample = [r[0] for r in picked.where(F.col(text_col).isNotNull()).select(text_col).collect()]
    model = fit_classifier(sample)
    shared = df.sparkSession.sparkContext.broadcast((model, model.margins()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows, *columns = list(zip(*_notices(block, *shared.value))) or [[]] * 6
                ids = batch.column(0).take(pa.array([block.first + r for r in rows], pa.int64()))
                types = (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c, t) for c, t in zip(columns, types))],
                    [id_col, "start", "end", "family", "probability", "likeness"],
                )

    schema = T.StructType([
        df.schema[id_col],
        *T._parse_datatype_string("start long, end long, family string, probability double, likeness double").fields,
    ])
    return df.select(id_col, text_col).mapInArrow(run, schema)
