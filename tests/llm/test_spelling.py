"""Near words against a comparison of all pairs, on words made up for the test."""

import random
from collections import Counter

from livecast.llm.spelling import WIDE, group_spellings


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts, ratio):
    rows = {}
    for w, n in counts.items():
        found = sorted((-counts[v], v) for v in counts if near(w, v))
        form = found[0][1] if found and -found[0][0] >= ratio * n else None
        rows[w] = (form, n, len(found), counts[form] if form else None)
    result = {}
    for w, (form, n, n_near, form_n) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        result[w] = (form, root, n, n_near, form_n)
    return result


def test_near_words_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("entiaolzéß", k=rng.randrange(3, 9))) for _ in range(60)]
    words += ["straße", "e" * 70, "long" * 2000]
    for w in list(words):
        for _ in range(6):
            at, letter = rng.randrange(len(w)), rng.choice("entizé")
            words.append(rng.choice([w[:at] + w[at + 1 :], w[:at] + letter + w[at:], w[:at] + letter + w[at + 1 :]]))
    assert max(map(len, words)) > WIDE
    texts = [" ".join(w for w in words for _ in range(rng.choice([1, 2, 3, 9, 50]))) for _ in range(4)]
    rows = [(t.replace("ent", "ENT"), "x") for t in texts] + [("", "x"), (None, "x"), ("12 , 7", None)]
    counts = Counter(" ".join(texts).split())
    kept = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 5}
    found = group_spellings(spark.createDataFrame(rows, "text string, word string"), min_length=4, ratio=2)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()}
    assert got == brute_force(kept, 2)
    assert any(r[0] and r[1] != r[0] for r in got.values())  # some chains have several steps


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
