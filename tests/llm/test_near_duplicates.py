"""Groups of near-copies against a comparison of all pairs, on texts made up for the test."""

import random
import re

import pytest

from livecast.llm.components import connected_components
from livecast.llm.near_duplicates import near_duplicate_groups

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, words=4, percent=85):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        grams = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)}
        sets[i] = grams or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                both = len(a & b)
                if i < j and both and 100 * both >= percent * len(a | b) and group[i] != group[j]:
                    low, high = sorted((group[i], group[j]))
                    group = {k: low if g == high else g for k, g in group.items()}
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(rng, words, changes):
    words = list(words)
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def result(df, **kw):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(df, **kw).collect()}


def test_families_of_copies_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"w{k}" for k in range(4000)]
    passage = rng.choices(vocabulary, k=60)  # shared by otherwise different texts
    rows = []
    for _ in range(40):
        rows.append(" ".join(rng.choices(vocabulary, k=rng.randrange(1, 120))))
    for length in (12, 80, 150):
        base = rng.choices(vocabulary, k=length)
        rows += [edited(rng, base, rng.randrange(0, max(length // 20, 2) + 1)) for _ in range(45)]
    rows += [" ".join(passage + rng.choices(vocabulary, k=rng.randrange(0, 12))) for _ in range(40)]
    rows += [rows[3].upper(), rows[3], "  " + rows[3].replace(" ", "\n\t")]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    assert result(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == brute_force(rows)


def test_other_window_and_threshold(spark):
    rng = random.Random(2)
    base = [f"w{k}" for k in range(60)]
    rows = [(i, edited(rng, base, i % 4)) for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(df, words=5, percent=80) == brute_force(rows, 5, 80)


def test_nulls_empty_texts_repeated_rows_and_clashing_columns(spark):
    rows = [
        (1, None, 0), (2, "", 0), (3, " \n\t", 0), (4, "one two", 7), (5, "ONE  two", 7), (5, "ONE  two", 7),
        (6, "two one", 7), (None, "one two", 7), (7, "x" * 200_000, 1), (8, "x" * 200_000, 1),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, set_id int").withColumn("members", df_column())
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicate_groups(df).collect())
    assert found == [
        (0, 1, 4), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7), (8, 1, 7),
    ]


def df_column():
    from pyspark.sql import functions as F

    return F.lit("other")


def test_no_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("edges, groups", [
    ([(i, i + 1) for i in range(60)], [set(range(61))]),  # a chain
    ([(0, i) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7)], [set(range(40)), {100, 101}]),
    ([], []),
])
def test_components(spark, edges, groups):
    found = {}
    for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect():
        found.setdefault(r.root, set()).add(r.node)
    assert sorted(found.values(), key=len) == sorted(groups, key=len)
