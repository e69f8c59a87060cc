"""A text-quality classifier trained without labelled documents.

Overlapping heuristic labellers vote on every document, a label model turns
their votes into a probability, and those probabilities train a linear
scorer on hashed features of how the text looks. The scorer generalises past
the labellers' thresholds and gives the final verdict on every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livecast.llm.label_model import fit_labellers
from livecast.llm.quality_rules import writing_rules
from livecast.llm.stored import stored
from livecast.llm.text_metrics import repeated_words, text_metrics
from livecast.llm.words import Block, blocks, mix

FEATURE_BITS = 14
GRAM = 4  # neighbouring character classes per feature
TRAIN_ROWS = 4000


def _classes() -> np.ndarray:
    """Class of each byte: small and capital letters, digits, white space; any other is its own."""
    table = np.arange(256, dtype=np.uint64)
    table[97:123] = table[128:] = 1
    table[65:91] = 2
    table[48:58] = 3
    return table


_CLASSES = _classes()
_REPEAT_BINS = 8
_NEAR_WORDS = 16


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature at each byte of a block, and two repetition features for each text.

    The first are runs of four character classes. The others say which share
    of its words equal one of the sixteen words before, and which share lies in
    passages that occur twice or more.
    """
    classes = _CLASSES[block.data]
    code = np.zeros(len(classes), np.uint64)
    for k in range(GRAM):
        code[k:] += classes[: len(classes) - k] << np.uint64(8 * k)
    grams = (mix(code) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    words, rows = block.word_hashes(), block.row_of_word()
    again = np.zeros(len(words), bool)
    for k in range(1, _NEAR_WORDS + 1):
        again[k:] |= (words[k:] == words[:-k]) & (rows[k:] == rows[:-k])
    counts = np.stack([np.bincount(rows[again], minlength=block.rows), repeated_words(block, words)], 1)
    share = counts / np.maximum(block.n_words, 1)[:, None]
    bins = np.minimum((share * _REPEAT_BINS).astype(np.int32), _REPEAT_BINS - 1)
    return grams, bins + np.array([0, _REPEAT_BINS], np.int32)


def _sample_vectors(df: DataFrame) -> tuple[list[tuple[np.ndarray, np.ndarray, int]], np.ndarray]:
    """Sparse vectors and soft labels of the sampled rows, on the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                grams, repeats = features(block)
                out = []
                for a, b in zip(block.bounds, block.bounds[1:]):
                    at, n = np.unique(grams[a:b], return_counts=True)
                    out.append((at.astype(np.int32).tobytes(), (n / max(b - a, 1)).astype(np.float32).tobytes()))
                good = batch.column(1).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x for x, _ in out], pa.binary()), pa.array([x for _, x in out], pa.binary()),
                     pa.array(repeats.tolist(), pa.list_(pa.int32())), good],
                    ["at", "share", "repeats", "p_good"],
                )

    rows = df.select("text", "p_good").mapInArrow(
        run, "at binary, share binary, repeats array<int>, p_good double"
    ).collect()
    vectors = [(np.frombuffer(r.at, np.int32), np.frombuffer(r.share, np.float32), r.repeats) for r in rows]
    return vectors, np.array([r.p_good for r in rows])


def train(vectors: list, good: np.ndarray, passes: int = 12, rate: float = 0.5, decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic scorer: hashed features, then repetition bins, then the constant."""
    size = 1 << FEATURE_BITS
    constant = size + 2 * _REPEAT_BINS
    weights, seen = np.zeros(constant + 1), np.full(constant + 1, 1e-3)
    shuffled = np.random.default_rng(7)
    for _ in range(passes):
        for i in shuffled.permutation(len(vectors)):
            at, share, repeats = vectors[i]
            at = np.concatenate([at, size + np.asarray(repeats), [constant]])
            share = np.concatenate([np.sqrt(share), [1.0, 1.0, 1.0]])
            error = good[i] - 1 / (1 + np.exp(-np.clip(weights[at] @ share, -30, 30)))
            step = error * share - decay * weights[at]
            seen[at] += step * step
            weights[at] += rate * step / np.sqrt(seen[at])
    return weights


def _score(block: Block, weights: np.ndarray) -> np.ndarray:
    """Probability of good quality for each text of a block."""
    size = 1 << FEATURE_BITS
    grams, repeats = features(block)
    total = weights[size + repeats].sum(1) + weights[-1]
    cuts = block.bounds.tolist()
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            total[i] += np.sqrt(np.bincount(grams[a:b], minlength=size) / (b - a)) @ weights[:size]
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def classify_quality(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_rows: int = TRAIN_ROWS
) -> DataFrame:
    """One row per document: its id, ``score`` and ``kept``.

    Every document gets votes and a score. The scorer is trained on about
    ``train_rows`` documents, chosen by a hash. Texts without a
    word (null, empty or blank) score 0 and are not kept. Repeated rows each
    keep a row; columns other than the id and the text are left out.
    """
    metrics = stored(text_metrics(df, id_col, text_col), "quality-votes").where("n_words > 0")
    labelling = fit_labellers(metrics, writing_rules())
    # One in a million rows at the finest; the limit is a backstop, not the sampling.
    share = F.lit(int(min(1.0, train_rows / max(metrics.count(), 1)) * 1_000_000) + 1)
    picked = df.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(1_000_000)) < share).limit(2 * train_rows)
    sample = text_metrics(picked.select(F.col(text_col).alias("text"), F.col(text_col).alias("copy")), "text", "copy")
    vectors, good = _sample_vectors(labelling.apply(sample.where("n_words > 0")))
    weights = df.sparkSession.sparkContext.broadcast(train(vectors, good))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                score = np.where(block.n_words > 0, _score(block, weights.value), 0.0)
                ids = batch.column(0).slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(score), pa.array(score >= 0.5)], [id_col, "score", "kept"])

    schema = T.StructType(
        [df.schema[id_col], T.StructField("score", T.DoubleType()), T.StructField("kept", T.BooleanType())]
    )
    return df.select(id_col, text_col).mapInArrow(run, schema)
