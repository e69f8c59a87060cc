"""Packing loses and invents no token, and leaves little room."""

import collections
import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from livecast.llm.packing import OpenSequences, encode, pack

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TOKENIZER = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=20) | st.sampled_from(["<|endoftext|>", "<|endoftext", " ", "\n"]), max_size=6).map("".join))
def test_ids_equal_those_of_the_full_tokenizer(text):
    assert np.frombuffer(encode(RANKS, text), "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_added_tokens_have_one_id():
    assert np.frombuffer(encode(RANKS, "abc <|endoftext|> def"), "<u4").tolist() == [39305, 220, 50256, 825]


def test_long_runs_equal_those_of_the_full_tokenizer():
    for text in (" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", (" " * 49_999 + "x") * 3, "ab" * 500_000):
        assert np.frombuffer(encode(RANKS, text), "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(1, 64), max_size=200), st.integers(1, 8))
def test_open_sequences_never_overflow(sizes, limit):
    windows, held = OpenSequences(64, limit, 5), collections.Counter()
    for size in sizes:
        sequence, offset = windows.place(size)
        assert held[sequence] == offset
        held[sequence] += size
        assert held[sequence] <= 64 and windows.count <= limit
    assert all(held[s] == n for s, n in windows.left())


def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(5)
    texts = {i: " ".join(rng.choices(["alpha", "Beta,", "x\n", "ünï", "42"], k=rng.randrange(0, 90))) for i in range(400)}
    texts |= {400: "word " * 3000, 401: None, 402: ""}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    documents, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in pack(df, RANKS, length=128, open_sequences=8).collect():
        assert len(r.ids) == 4 * r.length
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in texts.items():
        pieces = sorted(documents[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces[:-1]]]).tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    held = 0
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 128
        held += at
    assert held > 0.93 * 128 * len(sequences)


def test_no_rows(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
