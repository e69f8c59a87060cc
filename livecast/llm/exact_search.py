"""Exact top-k search by inner product, reading sorted lists from their best end.

Each dimension of a block of vectors is a sorted list. For a query, the list
of a dimension is read downwards where the query is positive and upwards
where it is negative. What has been read gives every vector a lower and an
upper bound: an unread entry is at most the last one read and at least the
end of the list. Once no other vector's upper bound reaches the k-th best
lower bound, reading stops and only the vectors still in question get their
final scores. Entries are never looked up by vector while reading. A block's
bounds for many queries at once are matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livecast.llm.stored import checkpointed

QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
BATCH = 256  # queries whose bounds are in memory at a time
# Share of each list read before the bounds are looked at. With all of it read, they are the scores.
DEPTHS = (3 / 4, 7 / 8, 1)
FEW = 10  # stop reading when at most this many times k vectors a query are in question


def _exact_type(most: int, size: int) -> type:
    """The fastest number type in which all products and sums stay exact."""
    bound = most * most * max(size, 1)
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


def _bounds(queries: np.ndarray, vectors: np.ndarray, ordered: np.ndarray, read: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all scores after ``read`` entries of each list from either end."""
    low, high = ordered[read - 1], ordered[-read]
    least, most = ordered[0], ordered[-1]
    up, down = np.maximum(queries, 0), np.maximum(-queries, 0)
    upper = up @ np.maximum(vectors, high).T - down @ np.minimum(vectors, low).T
    lower = up @ np.where(vectors >= high, vectors, least).T - down @ np.where(vectors <= low, vectors, most).T
    return lower, upper


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of each query's ``k`` best vectors; ties go to smaller ids."""
    kind = _exact_type(int(max(np.abs(queries).max(initial=0), np.abs(vectors).max(initial=0))), vectors.shape[1])
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    ordered = np.sort(vectors, axis=0)
    found = []
    for start in range(0, len(queries), BATCH):
        some, some_ids = queries[start : start + BATCH], query_ids[start : start + BATCH]
        open_ = some_ids[:, None] != ids  # pairs that may still be among the best
        others = open_.sum(1)
        for depth in DEPTHS:
            if len(ids) <= FEW * k:
                break
            lower, upper = _bounds(some, vectors, ordered, max(int(depth * len(ids)), 1))
            lower = np.where(some_ids[:, None] != ids, lower, lower.min(initial=0) - 1)
            open_ &= upper >= np.partition(lower, len(ids) - k, axis=1)[:, [len(ids) - k]]
            if open_.sum() <= FEW * k * len(some):
                break
        row, at = np.nonzero(open_)
        score = np.concatenate([
            np.zeros(0, np.int64),
            *((some[r] * vectors[a]).sum(1).astype(np.int64) for r, a in _parts(row, at)),
        ])
        order = np.lexsort((ids[at], -score, row))
        row, at, score = row[order], at[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < np.minimum(k, others)[row] if len(row) else np.zeros(0, bool)
        found.append((some_ids[row[best]], ids[at[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _parts(row: np.ndarray, at: np.ndarray, size: int = 100_000):
    for start in range(0, len(row), size):
        yield row[start : start + size], at[start : start + size]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "id", values_col: str = "values") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score`` of the ``k`` best vectors for each query.

    Both tables hold a long id and an array of long values. A query never
    meets rows with its own id. Rows without an id or values, or with a null
    among the values, take no part, and only vectors of equal length meet.
    Queries and vectors meet in blocks, each pair of blocks in one task; every
    such task returns ``k`` rows a query.
    """

    def clean(df: DataFrame) -> DataFrame:
        usable = F.col(id_col).isNotNull() & F.col(values_col).isNotNull() & ~F.exists(values_col, lambda v: v.isNull())
        return df.where(usable).select(F.col(id_col).alias("id"), F.col(values_col).alias("values"), F.size(values_col).alias("dims"))

    vectors, queries = checkpointed(clean(vectors)), checkpointed(clean(queries))
    n_vectors = max(-(-vectors.count() // VECTOR_BLOCK), 1)
    n_queries = max(-(-queries.count() // QUERY_BLOCK), 1)

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = vectors.select("*", every(n_queries).alias("q"), own(n_vectors).alias("v"), F.lit(False).alias("asks")).union(
        queries.select("*", own(n_queries).alias("q"), every(n_vectors).alias("v"), F.lit(True).alias("asks"))
    )

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
        values = table["values"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = best_in_block(ids[asks], values[asks], ids[~asks], values[~asks], k)
        return pa.table({c: pa.array(x, pa.int64()) for c, x in zip(("query_id", "id", "score"), found)})

    best = rows.groupBy("q", "v", "dims").applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
