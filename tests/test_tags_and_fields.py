"""Tag spellings against a plain comparison of all pairs, and response fields by hand. All tags and responses are made up."""

import datetime as dt
import os
import random

import duckdb

import pytest

from livecast.operators.fetches import response_fields
from livecast.plans.tags import suggest_spellings, tag_spellings
from livecast.session import checkpoint_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_suggestions(counted):
    found = set()
    for tag, n in counted.items():
        near = [(distance(tag, t), -m, t) for t, m in counted.items() if m > n and abs(len(t) - len(tag)) <= 2]
        best = min((x for x in near if x[0] <= 2), default=None)
        if best:
            found.add((tag, best[2], best[0], n, -best[1]))
    return found


def edited(rng, text):
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(text))
        text = rng.choice([text[:at] + text[at + 1 :], text[:at] + rng.choice("aé𝄞 ") + text[at:], text[:at] + "x" + text[at + 1 :]])
    return text


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choice("abcé𝄞") for _ in range(n)) for n in (5, 6, 9, 17, 18, 19, 20, 21, 22, 60, 400)]
    counted = {edited(rng, stem): rng.randrange(1, 9) for stem in stems for _ in range(12)}
    found = suggest_spellings(spark.createDataFrame(list(counted.items()), "tag string, broadcasts long"))
    assert {tuple(r) for r in found.collect()} == plain_suggestions(counted)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_tags(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    counted = dict(duckdb.sql(f"""
        SELECT lower(trim(t, ' ')) AS tag, count(DISTINCT id) AS n FROM (SELECT id, unnest(tags) AS t FROM '{root}/live_snapshots.parquet')
        WHERE length(lower(trim(t, ' '))) >= 5 AND id IS NOT NULL GROUP BY tag""").fetchall())
    found = tag_spellings(spark, root).collect()
    assert len(found) == len({r.tag for r in found}) and {tuple(r) for r in found} == plain_suggestions(counted)


def test_fields_that_come_go_and_change_type(spark):
    at = lambda day: dt.datetime(2025, 3, day, 12)
    rows = [
        (at(1), '{"data": [{"id": "1", "n": 1}, {"id": 2, "n": null}, 7]}'), (at(1), '{"data": [{"id": {"a": 1}}]}'),
        (at(2), '{"data": [{"n": 1.5, "new.field": [true]}]}'), (at(2), '{"data": []}'), (at(2), '{"data": {"id": 1}}'),
        (at(3), "cut off {"), (at(3), None), (at(3), '["data"]'),
    ]
    checkpoint_dir(spark)
    found = response_fields(spark.createDataFrame(rows, "fetched_at timestamp, body string")).collect()
    # present, absent, nulls, strings, numbers, booleans, nested, pages without
    assert {(r.day.day, r.field): tuple(r)[2:] for r in found} == {
        (1, "id"): (3, 0, 0, 1, 1, 0, 1, 0), (1, "n"): (2, 1, 1, 0, 1, 0, 0, 1), (1, "new.field"): (0, 3, 0, 0, 0, 0, 0, 2),
        (2, "id"): (0, 1, 0, 0, 0, 0, 0, 1), (2, "n"): (1, 0, 0, 0, 1, 0, 0, 0), (2, "new.field"): (1, 0, 0, 0, 0, 0, 1, 0),
    }
