"""Source targets and thresholds, on sizes worked out by hand or by plain rounds of resharing."""

import random

from livecast.llm.mixture import mix_sources, source_targets, take


def reshared(sizes, weights=(5, 2, 1), budget=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_, left = {}, set(sizes), budget * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return targets | share
        for s in over:
            targets[s] = most * sizes[s]
            left -= targets[s]
            open_.remove(s)
    return targets


def test_targets_match_rounds_of_resharing(spark):
    rng = random.Random(3)
    for n in (1, 2, 3, 7, 20):
        sizes = {f"s{i}": rng.choice([0, 1, 10, 100, 5000, 40000]) for i in range(n)} | {None: 30}
        df = spark.createDataFrame(list(sizes.items()), "source string, size long")
        found = {r.source: r.target for r in source_targets(df).collect()}
        expected = reshared(sizes)
        assert found.keys() == expected.keys()
        assert all(abs(found[s] - expected[s]) < 1e-6 * max(expected[s], 1) for s in found)


def test_takes_come_near_their_targets_and_repeat(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), "w " * rng.randrange(0, 60), 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, target int").repartition(4)
    counted, plan = mix_sources(df)
    taken, targets = {}, {}
    first = {r.doc_id: r for r in counted.collect()}
    for r in first.values():
        assert 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        targets[r.source] = r.target
    assert all(abs(taken[s] - targets[s]) <= 30 for s in taken)  # half of the longest document
    again = {r.doc_id: r.copies for r in mix_sources(df.repartition(7))[0].collect()}
    assert again == {i: r.copies for i, r in first.items()}
    rows = take(df, plan)
    assert rows.columns == df.columns
    assert rows.count() == sum(r.copies for r in first.values())


def test_no_rows_and_no_words(spark):
    schema = "doc_id long, source string, text string"
    assert mix_sources(spark.createDataFrame([], schema))[0].count() == 0
    found = mix_sources(spark.createDataFrame([(1, "a", None), (1, "a", None), (None, None, "")], schema))[0].collect()
    assert [r.size for r in found] == [0, 0, 0]
