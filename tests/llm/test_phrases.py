"""Collocations against plain counting, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from livecast.llm import phrases
from livecast.llm.phrases import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, longest, least, top):
    n, f = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            for size in range(1, longest + 1):
                f.update((lang or "und", tuple(w[k : k + size])) for k in range(len(w) - size + 1))
    frequent = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    covered = set()
    for (lang, w), a in frequent.items():
        for size in range(2, len(w)):
            for k in range(len(w) - size + 1):
                part = (lang, w[k : k + size])
                if 100 * a >= 50 * f[part]:
                    covered.add(part)
    found = {}
    for (lang, w), a in frequent.items():
        if (lang, w) not in covered:
            cuts = [(1_000_000 * a * a // (f[lang, w[:k]] * f[lang, w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    return {
        (lang, rank): (phrase.decode(), -a, l, r, n[lang], -score)
        for lang, rows in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)
    }


@pytest.mark.parametrize("longest, group", [(3, phrases.GROUP_SUFFIXES), (3, 400), (4, 3000)])
def test_matches_plain_counting(spark, monkeypatch, longest, group):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)  # small groups divide frequent words
    rng = random.Random(8)
    vocabulary = ["The", "the", "of", "old", "house", "été", "x y", "I", "i", "-"] + [f"w{k}" for k in range(30)]
    joints = [" "] * 8 + [". ", ",", "\n", "\t", " \x0b", "  "]
    rows = []
    for k in range(300):
        text = "".join(rng.choice(vocabulary[: rng.choice([5, 40])]) + rng.choice(joints) for _ in range(rng.randrange(0, 60)))
        rows.append((rng.choice(["en", "en", "de", None, "und"]), text + "of the old house" * (k % 3)))
    rows += [("fr", None), ("fr", ""), ("en", " . ,\n"), ("en", "old house " * 500)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    found = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations(df, longest=longest, top=40).collect()}
    assert found == brute_force(rows, longest, 10, 40)


def test_no_words(spark):
    assert collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0
