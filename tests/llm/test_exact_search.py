"""The search against all scores, computed plainly."""

import numpy as np
import pytest

from livecast.llm import exact_search


def expected(queries, vectors, k):
    found = set()
    for q, a in queries:
        scored = sorted((-int(np.dot(a, b)), i) for i, b in vectors if i != q and len(a) == len(b))
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return found


@pytest.mark.parametrize("most", [3, 5000, 10**7])  # many ties; sums beyond 32 and beyond 53 bits
def test_equals_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(exact_search, "VECTOR_BLOCK", 150)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(6)
    vectors = [(i, rng.integers(-most, most + 1, 6).tolist()) for i in range(500)]
    vectors += [(900 + i, [most] * 6) for i in range(40)]
    df = spark.createDataFrame(vectors, "id long, values array<long>")
    queries = [v for v in vectors if v[0] % 10 == 0]
    found = exact_search.top_k(df, df.where("id % 10 = 0"), 7).collect()
    assert {(r.query_id, r["rank"], r.id, r.score) for r in found} == expected(queries, vectors, 7)


def test_odd_rows(spark):
    rows = [(1, [1, 2]), (2, None), (3, [1, None]), (None, [1, 1]), (4, [2, 0]), (5, [1]), (6, [])]
    df = spark.createDataFrame(rows, "id long, values array<long>")
    found = {(r.query_id, r["rank"], r.id, r.score) for r in exact_search.top_k(df, df, 3).collect()}
    assert found == {(1, 1, 4, 2), (4, 1, 1, 2)}
    assert exact_search.top_k(df.limit(0), df.limit(0), 3).count() == 0
