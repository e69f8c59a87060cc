"""Writing metrics against plain code, the label model on drawn votes, and accuracy on labelled documents."""

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from livecast.llm.label_model import fit
from livecast.llm.quality_classifier import classify_quality, features
from livecast.llm.quality_rules import filter_by_rules
from livecast.llm.text_metrics import measure
from livecast.llm.words import blocks

WORD = r"[^\x20\x09-\x0D]+"


def plainly(text):
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return [
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        len(lines), sum(a == b for a, b in zip(words, words[1:])),
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "É", "#x", " ", "\n", "\t", "a b ", "a b a b a b a b\n"]), max_size=40).map("".join), max_size=6))
def test_metrics_equal_plain_code(texts):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_same_words"]
    found = []
    for block in blocks(pa.array([*texts, None], pa.string())):
        m = measure(block)
        found += np.stack([m[n] for n in names], 1).tolist()
    assert found == [plainly(t) for t in [*texts, ""]]


def test_label_model_recovers_accuracies():
    rng = np.random.default_rng(7)
    good = rng.random(20_000) < 0.8
    caught = np.array([0.9, 0.6, 0.5, 0.7])
    votes = np.where(rng.random((len(good), 4)) < np.where(good[:, None], 0.001, caught), -1, 1)
    votes[rng.random(votes.shape) < 0.2] = 0
    rows, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit(list("abcd"), rows, counts.astype(float))
    assert abs(model.good_share - 0.8) < 0.02
    assert np.abs(model.caught - caught).max() < 0.05
    assert ((model.posterior(votes) >= 0.5) == good).mean() > 0.97


def test_label_model_finds_the_rule_that_misfires():
    rng = np.random.default_rng(7)
    good = rng.random(100_000) < 0.85
    alarms = np.array([0.1, *[0.001] * 7])
    votes = np.where(rng.random((len(good), 8)) < np.where(good[:, None], alarms, 0.5), -1, 1)
    rows, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit(list("abcdefgh"), rows, counts.astype(float))
    assert abs(model.false_alarms[0] - 0.1) < 0.01
    assert model.posterior(np.array([[-1, *[1] * 7]]))[0] > 0.95


def test_label_model_trusts_rules_that_see_faults_of_their_own():
    # The first rule never agrees with the next two, which often see the same fault.
    rows = np.array([[1, 1, 1, 1, 1, 1], [-1, 1, 1, 1, 1, 1], [1, -1, -1, 1, 1, 1], [1, -1, 1, 1, 1, 1], [1, 1, -1, 1, 1, 1]])
    model = fit(list("abcdef"), rows, np.array([8500.0, 700, 500, 200, 100]))
    assert (model.posterior(rows) >= 0.5).tolist() == [True, False, False, False, False]


def test_verdicts_agree_with_labels(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    documents, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    verdicts = classify_quality(documents).join(labels, "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in verdicts) > 0.97 * len(verdicts)
    ruled = filter_by_rules(documents).join(labels, "doc_id").where("not base_failed").collect()
    assert sum(r.kept == (r.quality == 1) for r in ruled) > 0.97 * len(ruled)


def test_repetition_at_any_distance_shows():
    word = [f"w{i}" for i in range(40)]
    texts = [" ".join(word), *(" ".join(word[:n] * 10) for n in range(1, 17)), " ".join(word * 3)]
    near, passages = np.concatenate([features(block)[1] for block in blocks(pa.array(texts))]).T
    assert (near[1:17] == 7).all() and near[0] == near[17] == 0
    assert passages[17] == passages[16] > passages[0]


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 0.5), (1, "", 0.5), (None, "word " * 50_000, 0.5)], "doc_id long, text string, score double")
    for operator in (classify_quality, filter_by_rules):
        assert [r.kept for r in operator(df).orderBy(df_order()).collect()] == [False, False, False]
        assert operator(df.limit(0)).count() == 0


def df_order():
    from pyspark.sql import functions as F

    return F.col("doc_id").asc_nulls_last()
